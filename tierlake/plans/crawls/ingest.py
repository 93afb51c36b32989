"""Ingest the latest valid snapshot of each feed into bronze."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tierlake.dataset import DatasetSpec
from tierlake.functions.payloads import parse_record, build_string_schema
from tierlake.listings import LISTINGS
from tierlake.operators import crawls
from tierlake.operators.clean import union_batches
from tierlake.operators.counts import total
from tierlake.operators.crawls import CRAWL, MAX_ATTEMPTS, PAGE, REQUEST
from tierlake.operators.joins import skew_join, deduplicate
from tierlake.session import materialise, materialise_measured, repartition_small_scan
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.table import Table

BUCKET, FEED_BUCKETS = "feed_bucket", 16


class IngestResult(NamedTuple):
    records: int
    failed_crawls: int


def snapshot_table(
    lake: Lake, spec: DatasetSpec, record_type: DataType | None = None
) -> Table:
    """Return the bronze JSON Lines table, with `record` read as raw JSON or as `record_type`."""
    schema = StructType.fromDDL(
        "feed_id bigint, run_date date, page int, record_pos int"
    )
    schema.add("record", record_type or StringType()).add(BUCKET, "integer")
    return lake.table("bronze", spec.name, schema, BUCKET, "json", rebalanced=False)


def _feed_bucket() -> Column:
    return F.pmod("feed_id", F.lit(FEED_BUCKETS)).cast("int")


def _filter_requests(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one response body for each request in `requests`.

    A daily log has few rows to exclude, so Spark broadcasts their keys and never shuffles bodies.
    """
    excluded = skew_join(
        responses.select(*REQUEST).distinct(), requests, REQUEST, "anti"
    )
    bodies = skew_join(
        responses.select(*REQUEST, "body"), materialise(excluded), REQUEST, "anti"
    )
    return deduplicate(bodies, REQUEST)


def snapshot_records(lake: Lake, spec: DatasetSpec) -> DataFrame:
    """Read the bronze records, with the declared fields as strings."""
    return (
        snapshot_table(lake, spec, build_string_schema(spec.fields))
        .read()
        .select("record.*")
    )


def last_failures(lake: Lake) -> DataFrame:
    """Return the crawls that failed in the last ingest."""
    schema = StructType.fromDDL(
        "feed_id bigint, run_date date, stop_page int, problem string"
    )
    return lake.audit("failed_crawls", schema).read()


def ingest(
    responses: DataFrame,
    lake: Lake,
    spec: DatasetSpec = LISTINGS,
    check_casts: bool = False,
    attempts: int = MAX_ATTEMPTS,
) -> IngestResult:
    """Replace each feed's snapshot with its latest complete crawl in a live or recorded log.

    A feed whose crawls all failed, or are older than what bronze holds, keeps its snapshot. A
    complete crawl without records empties it. With `check_casts`, a crawl also fails if a value
    cannot be cast to its declared type, so one feed cannot block the refine stage for all. Failed
    crawls are written to `audit/failed_crawls`, and errors for live requests with no response to
    `audit/failed_requests`. Only the buckets of feeds with a new snapshot are rewritten.
    """
    responses = repartition_small_scan(responses)
    classified = crawls.classify_responses(
        responses, spec.typed_fields if check_casts else ()
    )
    uncastable = (
        crawls.count_uncastable_records(spec)
        if check_casts
        else F.lit(0).alias("uncastable")
    )
    pages = materialise(
        crawls.first_successful_responses(classified, uncastable, attempts=attempts)
    )
    failure_reason = F.when(~F.col("complete"), "incomplete").when(
        F.col("uncastable") > 0, spec.cast_problem
    )
    outcomes = materialise(
        crawls.crawl_status(pages, crawls.ready_total("uncastable")).withColumn(
            "problem", failure_reason
        )
    )
    failure_report = lake.report(
        "failed_crawls", outcomes.filter(F.col("problem").isNotNull())
    )
    valid_crawls = outcomes.filter(F.col("problem").isNull())

    if "failure" in responses.columns:
        lake.report("failed_requests", responses.select(*REQUEST, "failure").dropna())

    # An empty snapshot has no rows to hold its date, so dates are stored in a separate table.
    dates = lake.table(
        "bronze",
        f"{spec.name}_dates",
        valid_crawls.select(*CRAWL, "record_count").schema,
    )
    is_incoming = F.col("stop_page").isNotNull()
    latest_crawls, metrics = materialise_measured(
        union_batches(valid_crawls, dates.read_for_update())
        .groupBy("feed_id")
        .agg(F.max(F.struct("run_date", "stop_page", "record_count")).alias("crawl"))
        .select("feed_id", "crawl.*"),
        records=total("record_count"),
        touched=F.collect_set(F.when(is_incoming, _feed_bucket())),
        staying=F.collect_set(F.when(~is_incoming, _feed_bucket())),
    )
    incoming = latest_crawls.filter(is_incoming)
    record_count = metrics["records"]
    bodies = _filter_requests(responses, crawls.ready_pages(pages, incoming))
    lines = crawls.record_lines(
        bodies.withColumn(BUCKET, _feed_bucket()), PAGE, [BUCKET]
    )

    bronze = snapshot_table(lake, spec).as_lines()
    feed_id = F.regexp_extract("line", r'\A\{"feed_id":(-?\d+)', 1).cast("long")
    existing = bronze.read_for_update({*metrics["touched"]} & {*metrics["staying"]})
    unchanged = skew_join(
        existing.withColumn("feed_id", feed_id), incoming, ["feed_id"], "anti"
    )
    bronze.replace_partitions(
        lines.union(unchanged.drop("feed_id")), metrics["touched"]
    )
    dates.replace(latest_crawls)
    lake.report_figures(
        "ingest", records=record_count, failed_crawls=failure_report.rows
    )
    return IngestResult(record_count, failure_report.rows)


def ingest_raw_snapshot(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the recorded crawls, and return the resulting bronze records."""
    lake = Lake(spark, lake_root)
    ingest(read_input(spark, data_dir, "api_responses"), lake)
    bronze = snapshot_table(lake, LISTINGS).read()
    return bronze.select(
        *PAGE,
        "record_pos",
        parse_record(F.col("record"), ["id"])["id"].alias("id"),
        F.col("record").alias("record_json"),
    )
