"""Page-level crawl jobs: request outcomes, missing pages, scheduling and payload decoding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.dataset import DatasetSpec
from tierlake.listings import LISTINGS
from tierlake.operators import crawls
from tierlake.operators.clean import conform, fails_cast
from tierlake.operators.crawls import CRAWL, PAGE, REQUEST
from tierlake.operators.joins import skew_join, deduplicate
from tierlake.operators.ordering import number_rows
from tierlake.session import materialise, repartition_small_scan
from tierlake.sources.inputs import read_input
from tierlake.sources.rest import (
    DEFAULT_POLICY,
    FetchPolicy,
    assign_lane,
    build_page_url,
)

ENDPOINT_PATTERN = "https://feed%d.example/list"
PAGES_PER_CHUNK = 10_000


def feed_page_url(url_pattern: str, policy: FetchPolicy) -> Column:
    return build_page_url(
        F.format_string(url_pattern, "feed_id"), F.col("page"), policy
    ).alias("url")


def page_outcomes(
    responses: DataFrame,
    url_pattern: str = ENDPOINT_PATTERN,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarise a request log per page: attempts, backoff time, and record count or last error."""
    first_success = crawls.first_success(
        "status", "record_count", attempts=policy.attempts
    )
    last_response = F.max(
        F.when(F.col("attempt") == policy.attempts, F.struct("status", "error"))
    )
    classified = crawls.classify_responses(responses)
    pages = classified.groupBy(*PAGE).agg(
        first_success.alias("answer"), last_response.alias("last")
    )
    attempts = F.coalesce("answer.attempt", F.lit(policy.attempts))
    backoff_seconds = policy.first_wait_seconds * (F.pow(2, attempts - 1) - 1)
    error = F.when(F.col("answer").isNull(), F.coalesce("last.error", F.lit("timeout")))
    return pages.select(
        *PAGE,
        feed_page_url(url_pattern, policy),
        attempts.alias("attempts"),
        backoff_seconds.cast("int").alias("waited_seconds"),
        F.coalesce("answer.status", "last.status").alias("status"),
        error.alias("error"),
        "answer.record_count",
    )


def _generate_page_numbers(last_pages: DataFrame) -> DataFrame:
    """Generate pages 1 to `last_page` for each crawl, splitting long crawls across tasks."""
    chunk_starts = F.sequence(
        F.lit(1).cast("long"), "last_page", F.lit(PAGES_PER_CHUNK).cast("long")
    )
    chunk_pages = F.sequence(
        "first", F.least("last_page", F.col("first") + PAGES_PER_CHUNK - 1)
    )
    return (
        last_pages.filter(F.col("last_page") >= 1)
        .withColumn("first", F.explode(chunk_starts))
        .repartition(*CRAWL, "first")
        .select(*CRAWL, F.explode(chunk_pages.cast("array<int>")).alias("page"))
    )


def missing_pages(
    responses: DataFrame,
    url_pattern: str = ENDPOINT_PATTERN,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the pages missing from incomplete crawls, as input for `rest.fetch_pages`.

    If a crawl has not reached an empty page, the page after its highest recorded one is included.
    """
    first_success = crawls.first_success("record_count", attempts=policy.attempts)
    pages = materialise(
        crawls.classify_responses(responses)
        .select(*REQUEST, "record_count")
        .distinct()
        .groupBy(*PAGE)
        .agg(
            first_success["record_count"].alias("record_count"),
            F.count("*").alias("attempts"),
        )
    )
    page = F.col("page").cast("long")
    first_empty = F.min(F.when((page >= 1) & (F.col("record_count") == 0), page))
    last_pages = pages.groupBy(*CRAWL).agg(
        F.coalesce(first_empty, F.max(page) + 1).alias("last_page")
    )
    return (
        _generate_page_numbers(last_pages)
        .join(pages, list(PAGE), "left")
        .filter(F.col("record_count").isNull())
        .select(
            *PAGE,
            feed_page_url(url_pattern, policy),
            F.coalesce("attempts", F.lit(0)).cast("int").alias("recorded_attempts"),
        )
    )


def request_schedule(
    responses: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Assign a `lane` and a time slot to each request required by the recorded crawls.

    Each crawl runs up to its first empty or failed page, and each page up to its first successful
    attempt. A feed's slots are assigned to lanes round-robin, as in `rest.FetchLane`, and a retry
    skips enough of its lane's slots to cover its backoff. `send_after_ms` is the offset from the
    start of the feed's schedule, so its maximum is a lower bound on the feed's crawl time.
    """
    pages = materialise(
        crawls.first_successful_responses(
            crawls.classify_responses(responses), attempts=policy.attempts
        )
    )
    required_pages = _generate_page_numbers(
        crawls.find_stop_pages(pages).withColumnRenamed("stop_page", "last_page")
    )
    slot_ms = round((policy.gap_seconds + policy.slack_seconds) * 1000)
    attempt = F.col("attempt")
    backoff_ms = F.when(
        attempt > 1, 1000 * policy.first_wait_seconds * F.pow(2, attempt - 2)
    )
    last_attempt = F.coalesce("answer", F.lit(policy.attempts))
    requests = (
        skew_join(
            required_pages, pages.withColumnRenamed("attempt", "answer"), PAGE, "left"
        )
        .withColumn("attempt", F.explode(F.sequence(F.lit(1), last_attempt)))
        .select(
            *REQUEST,
            F.when(attempt == F.col("answer"), F.col("record_count")).alias(
                "record_count"
            ),
            assign_lane(F.col("page"), policy).alias("lane"),
            F.greatest(F.ceil(backoff_ms / (slot_ms * policy.lanes)), F.lit(1)).alias(
                "turns"
            ),
        )
    )
    numbered = number_rows(
        requests, ["feed_id", "lane"], list(map(F.col, REQUEST[1:])), "turns"
    )
    slot = (F.col("running_total") - 1) * policy.lanes + F.col("lane")
    return numbered.select(
        *REQUEST, "lane", (slot * slot_ms).alias("send_after_ms"), "record_count"
    )


def decode_pages(responses: DataFrame, spec: DatasetSpec = LISTINGS) -> DataFrame:
    """Parse every response with a status below 400 into typed records.

    Nothing is dropped silently: a malformed body yields one row with `record_pos` 0, and a value
    that fails to cast becomes null. Both are flagged in `problem`.
    """
    ok_responses = deduplicate(responses.filter(F.col("status") < 400), REQUEST)
    records = (
        crawls.classify_responses(ok_responses, spec.fields)
        .filter(~F.col("record_count").eqNullSafe(0))
        .select(*REQUEST, "error", F.posexplode_outer("records").alias("at", "record"))
    )
    problem = F.coalesce(
        "error", F.when(fails_cast(F.col("record"), spec), spec.cast_problem)
    )
    position = F.coalesce(F.col("at") + 1, F.lit(0)).alias("record_pos")
    raw = records.select(*REQUEST, position, problem.alias("problem"), "record.*")
    return conform(raw, spec.schema, keep=[*REQUEST, "record_pos", "problem"])


def fetch_pages_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each recorded page after up to three attempts."""
    return page_outcomes(
        repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    )


def crawl_within_rate_limit(
    spark: SparkSession, data_dir: str, lanes: int = 4
) -> DataFrame:
    """Schedule the requests of every recorded crawl over several workers, 0.1 s apart per feed."""
    responses = repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    return request_schedule(responses, FetchPolicy(lanes=lanes))


def list_missing_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page URLs that must be fetched to finish the incomplete crawls."""
    return missing_pages(
        repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    )


def decode_page_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse recorded response bodies into typed listings, with one error row per malformed body."""
    return decode_pages(
        repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    )
