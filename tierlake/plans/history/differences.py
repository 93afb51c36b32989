"""Change detection between consecutive snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.listings import DETAILS, STATE_COLUMN, silver_state
from tierlake.operators.snapshots import (
    DATE,
    Calendar,
    differing_fields,
    latest_records_per_date,
    with_adjacent_snapshots,
)
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake

MOVEMENTS = (
    "previous_count",
    "added",
    "removed",
    "moved_in",
    "moved_out",
    "current_count",
)


def snapshot_changes(
    snapshots: DataFrame, fields: Sequence[str] = DETAILS
) -> DataFrame:
    """Return inserts, updates and deletes between consecutive snapshots, with their new values."""
    calendar = Calendar(snapshots)
    date_no = F.col("date_no")
    before = F.col("before")
    record = F.col("record")

    def build_change(
        event_date_no: Column, change_type: str, changed_fields: Column, values: Column
    ) -> Column:
        return F.struct(
            event_date_no.alias("date_no"),
            F.lit(change_type).alias("change_type"),
            changed_fields.cast("string").alias("changed_fields"),
            values.alias("record"),
        )

    updated_fields = F.array_join(differing_fields(before, record, fields), ",")
    null = F.lit(None)
    changes = F.array(
        F.when(
            before.isNull() & (date_no > 1),
            build_change(date_no, "insert", null, record),
        ),
        F.when(
            before != record, build_change(date_no, "update", updated_fields, record)
        ),
        F.when(F.col("leaves"), build_change(date_no + 1, "delete", null, null)),
    )
    return (
        with_adjacent_snapshots(latest_records_per_date(snapshots, *fields), calendar)
        .filter(~before.eqNullSafe(record) | F.col("leaves"))
        .select("id", F.inline(F.array_compact(changes)))
        .select(
            calendar.date_at(date_no).alias(DATE),
            "id",
            calendar.date_at(date_no - 1).alias("previous_date"),
            "change_type",
            "changed_fields",
            "record.*",
        )
    )


def state_movements(snapshots: DataFrame) -> DataFrame:
    """Break down the change in listing count per date and state into additions, removals and moves."""
    calendar = Calendar(snapshots)
    date_no = F.col("date_no")
    state = F.col("record")[STATE_COLUMN]
    previous_state = F.col("before")[STATE_COLUMN]
    has_moved = F.col("before") != F.col("record")

    def build_movement(
        event_date_no: Column, event_state: Column, movement_type: str
    ) -> Column:
        return F.struct(
            event_date_no.alias("date_no"),
            event_state.alias(STATE_COLUMN),
            F.lit(movement_type).alias("kind"),
        )

    movements = F.array(
        build_movement(date_no, state, "current_count"),
        build_movement(date_no + 1, state, "previous_count"),
        F.when(F.col("before").isNull(), build_movement(date_no, state, "added")),
        F.when(F.col("leaves"), build_movement(date_no + 1, state, "removed")),
        F.when(has_moved, build_movement(date_no, state, "moved_in")),
        F.when(has_moved, build_movement(date_no, previous_state, "moved_out")),
    )
    totals = [
        F.sum(F.when(F.col("kind") == name, F.col("count")).otherwise(0)).alias(name)
        for name in MOVEMENTS
    ]
    return (
        with_adjacent_snapshots(
            latest_records_per_date(snapshots, silver_state()), calendar
        )
        .groupBy("date_no", "before", "record", "leaves")
        .count()
        .select("count", F.inline(movements))
        .filter(date_no.between(2, len(calendar.dates)))
        .groupBy(calendar.date_at(date_no).alias(DATE), STATE_COLUMN)
        .agg(*totals)
    )


def detect_snapshot_changes(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write each day's changes to silver so that downstream jobs can run incrementally."""
    changes = snapshot_changes(read_input(spark, data_dir, "brewery_snapshots"))
    changes_table = Lake(spark, lake_root).save(
        "silver", "snapshot_changes", changes, DATE
    )
    return changes_table.read().drop(*DETAILS)


def daily_state_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each state's daily change in listing count."""
    return state_movements(read_input(spark, data_dir, "brewery_snapshots"))
