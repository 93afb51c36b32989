"""Streaming jobs that build silver from raw lines and daily gold counts from snapshot rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tierlake.dataset import DatasetSpec
from tierlake.functions.dates import utc_date
from tierlake.listings import LISTINGS
from tierlake.operators.clean import parse_lines, to_silver
from tierlake.operators.counts import add_counts, gold_counts
from tierlake.operators.snapshots import DATE
from tierlake.plans.refresh.refine import LINE_ORIGIN, accepted_records, rejected_lines
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.table import Table
from tierlake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    with_deduplication,
    replay_as_stream,
    start_batch_query,
    update_partitions,
)

ALLOWED_LATENESS_DAYS = 3


def get_streamed_silver_table(lake: Lake, spec: DatasetSpec = LISTINGS) -> Table:
    schema = StructType([StructField("line_id", LongType()), *spec.schema])
    return lake.table("silver", f"streamed_{spec.name}", schema, spec.partition_column)


def start_refining(
    lines: DataFrame,
    lake: Lake,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    spec: DatasetSpec = LISTINGS,
) -> StreamingQuery:
    """Append valid lines to silver and invalid ones, with a reason, to `audit/streamed_quarantine`."""

    def process_batch(batch_df: DataFrame, batch_token: str) -> None:
        rejected_df = rejected_lines(batch_df, LINE_ORIGIN)
        lake.audit("streamed_quarantine", rejected_df.schema).append(
            rejected_df, batch_token
        )
        get_streamed_silver_table(lake, spec).append(
            accepted_records(batch_df, spec, ["line_id"]), batch_token
        )

    invalid_line = F.when(F.col("problem").isNotNull(), F.col("line"))
    parsed_df = parse_lines(lines, spec).withColumn("line", invalid_line)
    job_name = f"refine_{spec.name}"
    dedup_handler = with_deduplication(
        process_batch, lake, job_name, ["line_id"], F.col("run_date")
    )
    return start_batch_query(parsed_df, lake, job_name, dedup_handler, trigger)


def get_streamed_gold_table(lake: Lake, spec: DatasetSpec = LISTINGS) -> Table:
    schema = StructType([*StructType.fromDDL(f"{DATE} date"), *spec.gold_schema])
    return lake.table("gold", f"streamed_{spec.name}", schema, DATE)


def start_daily_counts(
    snapshots: DataFrame,
    lake: Lake,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    spec: DatasetSpec = LISTINGS,
    days_open: int = ALLOWED_LATENESS_DAYS,
) -> StreamingQuery:
    """Add deduplicated records to the daily gold counts, rewriting only the affected partitions.

    Records landing more than `days_open` days after their snapshot date go to `audit/too_late_rows`.
    """
    days_late = F.datediff(utc_date(F.col("landed_at")), DATE)
    late_record = F.when(days_late > days_open, F.struct(*snapshots.columns)).alias(
        "whole"
    )
    is_too_late = F.col("whole").isNotNull()
    late_rows_table = lake.audit("too_late_rows", snapshots.schema)
    group_keys = [DATE, *spec.group_keys]

    def merge_counts(existing_df: DataFrame, records_df: DataFrame) -> DataFrame:
        new_counts_df = gold_counts(
            to_silver(records_df, spec, keep=[DATE]), spec, per=[DATE]
        )
        return add_counts(existing_df, new_counts_df, group_keys)

    def process_batch(batch_df: DataFrame, batch_token: str) -> None:
        late_rows_table.append(
            batch_df.filter(is_too_late).select("whole.*"), batch_token
        )
        update_partitions(
            get_streamed_gold_table(lake, spec),
            batch_df.filter(~is_too_late),
            batch_token,
            merge_counts,
        )

    required_cols = dict.fromkeys(["record_no", *group_keys, spec.counted])
    job_name = f"count_{spec.name}"
    dedup_handler = with_deduplication(
        process_batch, lake, job_name, ["record_no"], F.col(DATE)
    )
    return start_batch_query(
        snapshots.select(*required_cols, late_record),
        lake,
        job_name,
        dedup_handler,
        trigger,
    )


def stream_refine_silver(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream the raw lines into the silver table and return its contents."""
    lake = Lake(spark, lake_root)
    replay_as_stream(
        read_input(spark, data_dir, "bronze_lines"), "run_date", lake, start_refining
    )
    return get_streamed_silver_table(lake).read_for_update()


def stream_gold_counts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream the snapshot rows by arrival time and return the daily gold counts."""
    lake = Lake(spark, lake_root)
    replay_as_stream(
        read_input(spark, data_dir, "brewery_snapshots"),
        "landed_at",
        lake,
        start_daily_counts,
    )
    return get_streamed_gold_table(lake).read_for_update()
