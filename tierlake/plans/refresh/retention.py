"""Retain recent daily silver snapshots and one snapshot per older week. Gold is unaffected."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.dataset import DatasetSpec
from tierlake.listings import LISTINGS
from tierlake.operators.snapshots import DATE
from tierlake.plans.refresh.backfill import backfill, dated_gold, dated_silver
from tierlake.plans.refresh.runs import sole_run
from tierlake.session import materialise, create_local_dataframe
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.partitions import parse_partition_label

RETENTION_DAYS = 7
DAILY = "daily"
WEEKLY = "weekly"
EXPIRED = "expired"


def classify_retention(
    dates: Collection[date], retention_days: int = RETENTION_DAYS
) -> dict[date, str]:
    """Classify each date as daily (recent), weekly (latest in its ISO week) or expired.

    Age is measured from the latest date rather than today, so nothing more expires if a source stalls.
    """
    latest_by_week = {day.isocalendar()[:2]: day for day in sorted(dates)}
    retained = dict.fromkeys(latest_by_week.values(), WEEKLY)
    retained |= {
        day: DAILY for day in dates if (max(retained) - day).days < retention_days
    }
    return {day: retained.get(day, EXPIRED) for day in sorted(dates)}


def expire_snapshots(
    lake: Lake, retention_days: int = RETENTION_DAYS, spec: DatasetSpec = LISTINGS
) -> dict[date, str]:
    """Remove expired silver date partitions in one write and return each date's retention class.

    As with any overwrite, the old files are moved to `_retired` rather than deleted, so this alone
    frees no storage. `audit/retention` lists every retired copy of the expired partitions.
    """
    silver = dated_silver(lake, spec)
    with sole_run(lake):
        silver.recover()
        dates = list(map(date.fromisoformat, silver.partition_labels()))
        retention_by_date = classify_retention(dates, retention_days)
        expired_dates = [
            day for day, retention in retention_by_date.items() if retention == EXPIRED
        ]
        if expired_dates:
            silver.replace_partitions(
                create_local_dataframe(lake.spark, [], silver.schema), expired_dates
            )
    expired_labels = list(map(str, expired_dates))
    retired_dir = f"_retired/{silver.name}"
    partition_dirs = lake.storage.names(f"{lake.root}/{retired_dir}", "*/*=*")
    retired_paths = [
        f"{retired_dir}/{name}"
        for name in partition_dirs
        if parse_partition_label(name) in expired_labels
    ]
    lake.report_figures(
        "retention", expired=expired_labels, retired_copies=retired_paths
    )
    return retention_by_date


def expire_old_snapshots(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill all dates, apply silver retention, and return per-date row counts before and after."""
    lake = Lake(spark, lake_root)
    backfill(read_input(spark, data_dir, "brewery_snapshots"), lake, redo=True)

    def count_rows_by_date(count_column: str) -> DataFrame:
        return (
            dated_silver(lake)
            .read_for_update()
            .groupBy(DATE)
            .agg(F.count("*").alias(count_column))
        )

    counts_before = materialise(count_rows_by_date("rows_before"))
    retention_rows = list(expire_snapshots(lake).items())
    gold_by_date = dated_gold(lake).read_for_update().groupBy(DATE)
    return (
        create_local_dataframe(spark, retention_rows, f"{DATE} date, retention string")
        .join(counts_before, DATE)
        .join(count_rows_by_date("rows_after"), DATE, "left")
        .join(
            gold_by_date.agg(F.sum(LISTINGS.measure).alias("gold_total")), DATE, "left"
        )
        .fillna(0)
    )
