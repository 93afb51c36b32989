"""Collapse daily snapshots into the latest record per listing or an SCD Type 2 history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.functions.payloads import build_string_schema
from tierlake.listings import DETAILS, FIELDS
from tierlake.operators.snapshots import DATE, Calendar, id_window
from tierlake.session import materialise, materialise_measured
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.table import Table

# Ids with more rows than this are deduplicated per date before being shuffled to a single task.
HOT_KEY_ROWS = 10_000


def latest_records(snapshots: DataFrame, fields: Sequence[str] = DETAILS) -> DataFrame:
    """Return the latest record per id, with its first and last seen dates and snapshot count."""
    latest = (
        snapshots.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max_by(F.struct(*fields), F.struct(DATE, "record_no")).alias("record"),
            F.min(DATE).alias("first_seen"),
            F.max(DATE).alias("last_seen"),
            F.array_size(F.collect_set(DATE)).alias("snapshots_seen"),
        )
    )
    is_current = (F.col("last_seen") == Calendar(snapshots).last).alias("is_current")
    return latest.select(
        "id", "record.*", "first_seen", "last_seen", "snapshots_seen", is_current
    )


def history_table(lake: Lake) -> Table:
    """Return the listing history table.

    It is partitioned by `valid_to` so that a new snapshot rewrites only the open versions.
    """
    schema = build_string_schema(FIELDS).add("version_no", "integer")
    schema.add("valid_from", "date").add("valid_to", "date")
    return lake.table("silver", "listing_history", schema, "valid_to")


def _versions(daily_records: DataFrame, calendar: Calendar) -> DataFrame:
    """Merge each id's identical records in consecutive snapshots into versions, numbered from 1."""
    date_no = F.col("date_no")
    record = F.col("record")
    window = id_window("date_no")
    is_same_version = (F.lag(date_no).over(window) == date_no - 1) & (
        F.lag(record).over(window) == record
    )
    return (
        daily_records.withColumn("starts", ~F.coalesce(is_same_version, F.lit(False)))
        .withColumn("ends", F.lead("starts", default=True).over(window))
        .filter(F.col("starts") | F.col("ends"))
        .withColumn(
            "last_no",
            F.when(F.col("ends"), date_no).otherwise(F.lead(date_no).over(window)),
        )
        .filter("starts")
        .select(
            "id",
            "record.*",
            F.row_number().over(window).alias("version_no"),
            F.col(DATE).alias("valid_from"),
            calendar.date_at(F.col("last_no") + 1).alias("valid_to"),
        )
    )


def _deduplicate_hot_keys(rows: DataFrame) -> DataFrame:
    """Keep the row with the highest `record_no` per date for hot ids; leave other ids unchanged."""
    key = F.xxhash64("id")
    key_counts = rows.groupBy(key.alias("key")).count()
    hot_keys = F.broadcast(
        materialise(key_counts.filter(F.col("count") > HOT_KEY_ROWS))
    )
    hot_rows, other_rows = (
        rows.join(hot_keys, key == F.col("key"), how) for how in ("semi", "anti")
    )
    deduplicated = hot_rows.groupBy("id", DATE).agg(
        F.max_by("record", "record_no").alias("record"),
        F.max("record_no").alias("record_no"),
    )
    return other_rows.unionByName(deduplicated)


def _detect_record_changes(rows: DataFrame) -> DataFrame:
    """Keep the latest row per id and date, nulling `record` if it equals the id's previous one."""
    record = F.col("record")
    window = id_window().orderBy(DATE, "record_no")
    return (
        rows.withColumn("stands", ~F.lead(DATE).over(window).eqNullSafe(F.col(DATE)))
        .filter("stands")
        .withColumn(
            "record", F.when(~F.lag(record).over(window).eqNullSafe(record), record)
        )
        .drop("stands")
    )


def _is_valid_on(day: Column) -> Column:
    return (F.col("valid_from") <= day) & F.coalesce(
        day < F.col("valid_to"), F.lit(True)
    )


def extend_history(snapshots: DataFrame, lake: Lake) -> DataFrame:
    """Merge unprocessed rows, including late arrivals, into the history and return the full table.

    `snapshots` may be all rows or only those that have landed since the last call. A version ends
    when a field changes or the id is missing from a snapshot. Only ids affected by the new rows are
    recomputed, from their stored versions, and versions closed before the earliest date of those
    rows are not rewritten. After the new rows are shuffled by id, only records that differ from the
    previous one are materialised and passed downstream.
    """
    history = history_table(lake)
    processed_ddl = f"id string, record_no bigint, {DATE} date"
    processed_table = lake.table(
        "silver", "listing_history_records", StructType.fromDDL(processed_ddl), DATE
    )
    processed = processed_table.read_for_update(Calendar(snapshots).dates).toDF(
        "known_id", "known", "day"
    )
    is_same_key = F.col("id").eqNullSafe(F.col("known_id")) & (
        F.col(DATE) == F.col("day")
    )
    # Null ids form one group per date, so that a date counts even if it has no other rows.
    rows = _deduplicate_hot_keys(
        snapshots.select("id", DATE, F.struct(*DETAILS).alias("record"), "record_no")
    )
    unprocessed = rows.join(
        processed, is_same_key & (F.col("record_no") <= F.col("known")), "anti"
    )
    new_rows, metrics = materialise_measured(
        _detect_record_changes(unprocessed), dates=F.collect_set(DATE)
    )
    stored_versions = history.read_for_update()
    if not metrics["dates"]:
        return stored_versions

    start_date = min(metrics["dates"])
    processed_dates = {
        day
        for day in map(date.fromisoformat, processed_table.partition_labels())
        if day >= start_date
    }
    calendar = Calendar({*processed_dates, *metrics["dates"]})
    new_dates = Calendar({*metrics["dates"]} - processed_dates)
    is_closed_before_start = F.coalesce(F.col("valid_to") < start_date, F.lit(False))
    versions_to_rewrite = stored_versions.filter(~is_closed_before_start)
    incoming = new_rows.drop("record_no").dropna(subset="id")
    overlapping_versions = versions_to_rewrite.filter(
        F.exists(new_dates.all, _is_valid_on)
    )
    affected_ids = overlapping_versions.select("id").union(incoming.select("id"))

    # A version that began before `start_date` is treated as one extra snapshot before that date.
    valid_dates = F.array_union(
        F.filter(Calendar(processed_dates).all, _is_valid_on), F.array("valid_from")
    )
    stored_records = (
        versions_to_rewrite.join(affected_ids, "id", "semi")
        .select(
            "id", F.explode(valid_dates).alias(DATE), F.struct(*DETAILS).alias("stored")
        )
        .join(incoming, ["id", DATE], "anti")
    )
    forward_filled = F.last("record", ignorenulls=True).over(id_window("date_no"))
    daily_records = (
        incoming.unionByName(stored_records, allowMissingColumns=True)
        .withColumn("date_no", calendar.number_of(DATE))
        .withColumn("record", F.coalesce("stored", forward_filled))
    )
    version_offsets = (
        stored_versions.filter(is_closed_before_start)
        .groupBy("id")
        .agg(F.max("version_no").alias("closed"))
    )
    versions = (
        _versions(daily_records, calendar)
        .join(version_offsets, "id", "left")
        .withColumn("version_no", F.col("version_no") + F.coalesce("closed", F.lit(0)))
        .drop("closed")
        .unionByName(versions_to_rewrite.join(affected_ids, "id", "anti"))
    )
    history.replace_partitions(versions, [None, *calendar.dates])
    processed_table.append(new_rows)
    return history.read()


def keep_latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse all snapshots into the latest record per listing."""
    return latest_records(read_input(spark, data_dir, "brewery_snapshots"))


def build_listing_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table from the daily snapshots, with a validity period per version."""
    return extend_history(
        read_input(spark, data_dir, "brewery_snapshots"), Lake(spark, lake_root)
    )
