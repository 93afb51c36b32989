"""Backfill or reprocess any date range in the date-partitioned silver and gold tables."""

import logging
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tierlake.dataset import DatasetSpec
from tierlake.listings import LISTINGS
from tierlake.operators.clean import to_silver
from tierlake.operators.counts import gold_counts
from tierlake.operators.snapshots import DATE
from tierlake.plans.refresh.runs import sole_run
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.table import Table

log = logging.getLogger(__name__)

DAYS_PER_BATCH = 31


class BackfillResult(NamedTuple):
    processed: list[date]
    without_snapshot: list[date]


def _dated_table(lake: Lake, layer: str, name: str, schema: StructType) -> Table:
    dated_schema = StructType([StructField(DATE, DateType()), *schema])
    return lake.table(layer, f"{name}_by_date", dated_schema, DATE)


def dated_silver(lake: Lake, spec: DatasetSpec = LISTINGS) -> Table:
    return _dated_table(lake, "silver", spec.name, spec.schema)


def dated_gold(lake: Lake, spec: DatasetSpec = LISTINGS) -> Table:
    return _dated_table(lake, "gold", spec.name, spec.gold_schema)


def _missing_dates(
    dates: list[date], first: date | None, last: date | None
) -> list[date]:
    known = [day for day in (first, *dates, last) if day]
    if not known:
        return []
    date_range = (
        min(known) + timedelta(i) for i in range((max(known) - min(known)).days + 1)
    )
    return sorted(set(date_range) - set(dates))


def backfill(
    snapshots: DataFrame,
    lake: Lake,
    first: date | None = None,
    last: date | None = None,
    redo: bool = False,
    spec: DatasetSpec = LISTINGS,
    days_per_step: int = DAYS_PER_BATCH,
) -> BackfillResult:
    """Build missing or stale date partitions from `first` to `last`, or all of them if `redo`.

    A partition is stale if its source row count has changed since it was built. Dates are
    processed in batches, with a checkpoint after each so an interrupted backfill can resume.
    Other partitions are not modified.
    """
    in_range = snapshots.filter(F.col(DATE) >= first) if first else snapshots
    in_range = in_range.filter(F.col(DATE) <= last) if last else in_range
    row_counts = dict(in_range.groupBy(DATE).count().collect())
    dates = sorted(row_counts)
    checkpoint_dir = f"{lake.root}/_runs/backfill-{spec.name}"
    silver = dated_silver(lake, spec)
    gold = dated_gold(lake, spec)
    with sole_run(lake):
        files = lake.storage.names(checkpoint_dir, "*.json")
        checkpoint = (
            lake.storage.read_note(f"{checkpoint_dir}/{files[-1]}") if files else {}
        )
        pending = [
            day for day in dates if redo or checkpoint.get(str(day)) != row_counts[day]
        ]
        for batch_id, start in enumerate(
            range(0, len(pending), days_per_step), len(files)
        ):
            batch = pending[start : start + days_per_step]
            raw = snapshots.filter(F.col(DATE).isin(batch)).select(
                "record_no", DATE, *spec.fields
            )
            silver.replace_partitions(to_silver(raw.distinct(), spec, keep=[DATE]))
            gold.replace_partitions(
                gold_counts(silver.read(only=batch), spec, per=[DATE])
            )
            checkpoint |= {str(day): row_counts[day] for day in batch}
            lake.storage.write_note(f"{checkpoint_dir}/{batch_id:09d}.json", checkpoint)

    missing = _missing_dates(dates, first, last)
    if missing:
        log.warning(
            "%d days have no snapshot, the first being %s", len(missing), missing[0]
        )
    lake.report_figures(
        "backfill",
        processed=list(map(str, pending)),
        without_snapshot=list(map(str, missing)),
    )
    return BackfillResult(pending, missing)


def backfill_dated_snapshots(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill all dates, reprocess the earliest, and return the date-partitioned gold table."""
    snapshots = read_input(spark, data_dir, "brewery_snapshots")
    lake = Lake(spark, lake_root)
    for earliest in backfill(snapshots, lake).processed[:1]:
        backfill(snapshots, lake, earliest, earliest, redo=True)
    return dated_gold(lake).read_for_update()
