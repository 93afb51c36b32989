"""Streaming jobs for API responses: page ingestion, request health and crawl completion."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierlake.functions.dates import utc_date
from tierlake.operators import crawls
from tierlake.operators.counts import add_counts
from tierlake.operators.crawls import CRAWL, PAGE, REQUEST
from tierlake.operators.joins import skew_join
from tierlake.session import materialise, materialise_measured
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.partitions import collect_partition_values
from tierlake.sources.table import Table
from tierlake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    with_deduplication,
    replay_as_stream,
    start_batch_query,
    update_partitions,
)

REQUEST_DDL = "feed_id bigint, run_date date, page int, attempt int"

HEALTH_WINDOW = "10 minutes"
HEALTH_SLIDE = "5 minutes"
ALERT_MIN_REQUESTS = 10
ALERT_FAILURE_RATE = 0.25


class LandedPages:
    """Manage the bronze records of ingested pages, the page index and the failed attempts log.

    Each micro-batch adds a partition. If a page's earlier attempt arrives after a later one has
    been ingested, only the partition containing the later attempt is rewritten. Redelivered
    responses are deduplicated against the run date partitions, so no streaming state is needed.
    """

    def __init__(self, lake: Lake) -> None:
        records_schema = StructType.fromDDL(
            f"{REQUEST_DDL}, record string, batch string"
        )
        index_schema = StructType.fromDDL(f"{REQUEST_DDL}, batch string")
        failures_schema = StructType.fromDDL(
            f"{REQUEST_DDL}, requested_at timestamp, status int, error string"
        )
        self.records = lake.table(
            "bronze",
            "streamed_records",
            records_schema,
            "batch",
            "json",
            rebalanced=False,
        )
        self._index = lake.table("bronze", "streamed_pages", index_schema, "run_date")
        self.failures = lake.audit("failed_attempts", failures_schema, "run_date")

    def add(self, classified_df: DataFrame, batch_token: str) -> None:
        run_dates = collect_partition_values(classified_df, "run_date")
        failed_df = classified_df.filter(F.col("error").isNotNull()).select(
            self.failures.schema.names
        )
        existing_df = self.failures.read_for_update(run_dates)
        self.failures.append(
            failed_df.distinct().join(existing_df, list(REQUEST), "anti"), batch_token
        )
        self._land(classified_df, self._index.read_for_update(run_dates), batch_token)

    def _land(
        self, classified_df: DataFrame, index_df: DataFrame, batch_token: str
    ) -> None:
        landed_df = index_df.groupBy(*PAGE).agg(
            F.min(F.struct("attempt", "batch")).alias("landed")
        )
        upserts_df, metrics = materialise_measured(
            crawls.first_successful_responses(classified_df, "body")
            .filter(F.col("attempt").isNotNull())
            .join(landed_df, list(PAGE), "left")
            .filter(
                F.col("landed").isNull() | (F.col("attempt") < F.col("landed.attempt"))
            )
            .withColumn("batch", F.lit(batch_token)),
            outdated=F.collect_set("landed.batch"),
        )
        lines_table = self.records.as_lines()
        lines_df = crawls.record_lines(upserts_df, REQUEST, ["batch"])
        if metrics["outdated"]:
            request_cols = F.inline(F.array(F.from_json("line", REQUEST_DDL)))
            existing_df = lines_table.read_for_update(metrics["outdated"]).select(
                "*", request_cols
            )
            lines_df = lines_df.union(
                existing_df.join(upserts_df, list(PAGE), "anti").select("line", "batch")
            )
        lines_table.replace_partitions(lines_df, metrics["outdated"], batch_token)
        self._index.append(upserts_df, batch_token)

    def contents(self) -> DataFrame:
        """Return the attempt number, record count and null ID count for each ingested page."""
        pages_df = (
            self._index.read_for_update()
            .groupBy(*PAGE)
            .agg(F.min("attempt").alias("attempt"))
        )
        counts_df = (
            self.records.read_for_update()
            .groupBy(*PAGE)
            .agg(
                F.count("*").alias("record_count"),
                F.count_if(F.from_json("record", "id string")["id"].isNull()).alias(
                    "null_ids"
                ),
            )
        )
        return pages_df.join(counts_df, list(PAGE), "left").fillna(0)


def start_page_ingest(
    responses: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Ingest one successful response per page and log failures to `audit/failed_attempts`."""
    classified_df = crawls.classify_responses(responses).drop("records")
    return start_batch_query(
        classified_df, lake, "page_ingest", LandedPages(lake).add, trigger
    )


def get_health_table(lake: Lake) -> Table:
    schema = StructType.fromDDL(
        "window_start timestamp, requests bigint, timeouts bigint, http_errors bigint, "
        "retries bigint, mean_elapsed_ms double, alert boolean, "
        "timed_requests bigint, total_elapsed_ms bigint, day date"
    )
    return lake.audit("fetch_health", schema, "day")


def read_health_windows(lake: Lake) -> DataFrame:
    return (
        get_health_table(lake)
        .read_for_update()
        .drop("timed_requests", "total_elapsed_ms", "day")
    )


def start_fetch_health(
    responses: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain failure and latency metrics per sliding window in `audit/fetch_health`."""
    requests = F.col("requests")
    failures = F.col("timeouts") + F.col("http_errors")
    is_degraded = failures > ALERT_FAILURE_RATE * requests
    derived_cols = {
        "mean_elapsed_ms": F.try_divide("total_elapsed_ms", "timed_requests"),
        "alert": (requests >= ALERT_MIN_REQUESTS) & is_degraded,
    }

    def merge_windows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return add_counts(
            existing_df.drop(*derived_cols), new_df, ["day", "window_start"]
        ).withColumns(derived_cols)

    def process_batch(batch_df: DataFrame, batch_token: str) -> None:
        window_start = F.window("requested_at", HEALTH_WINDOW, HEALTH_SLIDE)["start"]
        windows_df = (
            batch_df.withColumn("window_start", window_start)
            .groupBy("window_start", utc_date(F.col("window_start")).alias("day"))
            .agg(
                F.count("*").alias("requests"),
                F.count_if(F.col("status").isNull()).alias("timeouts"),
                F.count_if(F.col("status") >= 400).alias("http_errors"),
                F.count_if(F.col("attempt") > 1).alias("retries"),
                F.count("elapsed_ms").alias("timed_requests"),
                F.sum("elapsed_ms").alias("total_elapsed_ms"),
            )
        )
        update_partitions(
            get_health_table(lake), windows_df, batch_token, merge_windows
        )

    dedup_handler = with_deduplication(
        process_batch, lake, "fetch_health", REQUEST, F.col("run_date")
    )
    timings_df = responses.select(*REQUEST, "requested_at", "status", "elapsed_ms")
    return start_batch_query(timings_df, lake, "fetch_health", dedup_handler, trigger)


def get_completion_table(lake: Lake) -> Table:
    schema = StructType.fromDDL(
        "feed_id bigint, run_date date, complete boolean, pages_ready int, records_ready bigint, "
        "ready_at timestamp"
    )
    return lake.audit("crawl_completion", schema, "run_date")


def start_crawl_completion(
    responses: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Keep each crawl's progress in `audit/crawl_completion`.

    The pages seen so far are a table rather than streaming state, so a crawl can be of any length.
    """
    classified_df = crawls.classify_responses(responses).select(
        *REQUEST, "record_count", "requested_at"
    )
    attempts_table = lake.audit("graded_attempts", classified_df.schema, "run_date")
    completion_table = get_completion_table(lake)

    def process_batch(batch_df: DataFrame, batch_token: str) -> None:
        attempts_table.append(batch_df, batch_token)
        run_dates = collect_partition_values(batch_df, "run_date")
        crawl_keys_df = batch_df.select(*CRAWL).distinct()
        attempts_df = skew_join(
            attempts_table.read(only=run_dates), crawl_keys_df, CRAWL, "semi"
        )
        last_ready_at = F.max(F.when(crawls.is_ready(), F.col("requested_at")))
        status_df = crawls.crawl_status(
            materialise(crawls.first_successful_responses(attempts_df, "requested_at")),
            F.count_if(crawls.is_ready()).cast("int").alias("pages_ready"),
            F.when(F.col("complete"), last_ready_at).alias("ready_at"),
        )
        status_df = status_df.withColumnRenamed("record_count", "records_ready").drop(
            "stop_page"
        )
        unchanged_df = completion_table.read_for_update(run_dates).join(
            crawl_keys_df, list(CRAWL), "anti"
        )
        completion_table.replace_partitions(
            unchanged_df.unionByName(status_df), run_dates, batch_token
        )

    return start_batch_query(
        classified_df, lake, "crawl_completion", process_batch, trigger
    )


def _replay_responses(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None,
    start_query: Callable[[DataFrame, Lake], StreamingQuery],
) -> Lake:
    lake = Lake(spark, lake_root)
    replay_as_stream(
        read_input(spark, data_dir, "api_responses"), "requested_at", lake, start_query
    )
    return lake


def stream_ingest_pages(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream the recorded responses into bronze and return a summary of each ingested page."""
    lake = _replay_responses(spark, data_dir, lake_root, start_page_ingest)
    return LandedPages(lake).contents()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream the recorded responses through the health monitor and return per-window metrics."""
    lake = _replay_responses(spark, data_dir, lake_root, start_fetch_health)
    return read_health_windows(lake)


def stream_crawl_completion(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream the recorded responses and return each crawl's completion status and time."""
    lake = _replay_responses(spark, data_dir, lake_root, start_crawl_completion)
    return get_completion_table(lake).read_for_update()
