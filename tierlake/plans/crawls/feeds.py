"""Feed health reports: snapshot freshness and retry effectiveness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators import crawls
from tierlake.operators.crawls import MAX_ATTEMPTS, PAGE
from tierlake.session import materialise_measured, repartition_small_scan
from tierlake.sources.inputs import read_input

SUCCESS = "success"


def feed_freshness(responses: DataFrame) -> DataFrame:
    """Return each feed's latest complete snapshot and its age on the last day of the log.

    A failed crawl keeps the earlier snapshot, so a feed can go stale without any gap in the lake.
    """
    pages, metrics = materialise_measured(
        crawls.first_successful_responses(crawls.classify_responses(responses)),
        last_day=F.max("run_date"),
    )
    success_date = F.when(F.col("complete"), F.col("run_date"))
    return (
        crawls.crawl_status(pages)
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("crawls"),
            F.count_if("complete").alias("complete_crawls"),
            F.max(success_date).alias("snapshot_date"),
            F.max_by("record_count", success_date).alias("snapshot_records"),
        )
        .withColumn(
            "days_stale", F.datediff(F.lit(metrics["last_day"]), "snapshot_date")
        )
    )


def retry_yield(responses: DataFrame, attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Count retried pages and successful retries per failed attempt and error type.

    As in the crawler, an attempt missing from the log counts as a timeout.
    """
    outcome = F.coalesce("error", F.lit(SUCCESS))
    outcomes = [
        F.coalesce(
            F.max(F.when(F.col("attempt") == attempt_no, outcome)), F.lit("timeout")
        )
        for attempt_no in range(1, attempts + 1)
    ]
    attempt = F.col("failed_attempt")
    return (
        crawls.classify_responses(responses)
        .groupBy(*PAGE)
        .agg(F.array(*outcomes).alias("outcomes"))
        .withColumn(
            "failed_attempt",
            F.explode(F.lit(list(range(1, attempts))).cast("array<int>")),
        )
        .filter(~F.array_contains(F.slice("outcomes", 1, attempt), SUCCESS))
        .groupBy(attempt, F.element_at("outcomes", attempt).alias("error"))
        .agg(
            F.count("*").alias("pages_retried"),
            F.count_if(F.element_at("outcomes", attempt + 1) == SUCCESS).alias(
                "pages_rescued"
            ),
        )
    )


def report_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age in days of each feed's latest complete snapshot."""
    return feed_freshness(
        repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    )


def measure_retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often retries succeed, by error type and attempt."""
    return retry_yield(
        repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    )
