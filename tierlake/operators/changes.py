"""Last-write-wins resolution of changes per ID: latest `changed_at`, then highest `change_id`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.dates import utc_date

VERSION = ("changed_at", "change_id")
BATCH_SEQUENCE_COLUMNS = ("batch", "is_first", "next_batch")


def is_delete() -> Column:
    return F.col("op") == "delete"


def assign_daily_batches(changes: DataFrame) -> DataFrame:
    """Set each change's `batch` to the UTC date on which it was received."""
    return changes.withColumn("batch", utc_date(F.col("received_at")).cast("string"))


def latest_change(*columns: Column | str) -> Column:
    """Aggregate to a struct of the latest change's version and `columns`."""
    return F.max_by(F.struct(*VERSION, *columns), F.struct(*VERSION))


def latest_changes(
    changes: DataFrame, *columns: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version, `op` and `columns` for each non-null ID and `per` group."""
    return (
        changes.filter(F.col("id").isNotNull())
        .groupBy("id", *per)
        .agg(latest_change("op", *columns).alias("winner"))
        .select("id", *per, "winner.*")
    )


def effective_changes(
    changes: DataFrame, applied: DataFrame, *columns: str
) -> DataFrame:
    """Return the changes that take effect when batches run in name order on top of `applied`.

    Each is the latest for its ID within its `batch` and newer than all preceding versions.
    `is_first` marks the change that replaces the stored row, and `next_batch` is the batch that
    supersedes a change. Each window holds one row per batch, however often the ID was updated.
    """
    version = F.struct(*VERSION)
    batch_window = Window.partitionBy("id").orderBy("batch")
    applied_versions = applied.select(
        F.col("id").alias("known_id"), version.alias("known")
    )
    is_stale = (F.col("id") == F.col("known_id")) & (version <= F.col("known"))
    return (
        latest_changes(changes, *columns, per=["batch"])
        .join(applied_versions, is_stale, "anti")
        .withColumn("leads", version == F.max(version).over(batch_window))
        .filter("leads")
        .withColumn("is_first", F.row_number().over(batch_window) == 1)
        .withColumn("next_batch", F.lead("batch").over(batch_window))
        .drop("leads")
    )
