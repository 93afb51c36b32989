"""Operators for a table of daily full snapshots.

Rows have a `snapshot_date` and a `record_no`, and rows with the same `record_no` are duplicates.
After `latest_records_per_date` reduces them to one row per id and date, a window partitioned by id
holds at most one row per day, however often the source returned that id.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DATE = "snapshot_date"


class Calendar:
    """Snapshot dates, numbered consecutively from 1. Days without a snapshot are skipped.

    There is at most one entry per day, so they are kept on the driver and inlined as a literal.
    """

    def __init__(
        self, source: DataFrame | Iterable[date], day: Column | str = DATE
    ) -> None:
        if isinstance(source, DataFrame):
            source = (row[0] for row in source.select(day).distinct().collect())
        self.dates: list[date] = sorted(source)

    @property
    def all(self) -> Column:
        dates_str = F.lit(" ".join(map(str, self.dates)))
        return F.array_remove(F.split(dates_str, " "), "").cast("array<date>")

    @property
    def last(self) -> Column:
        return self.date_at(F.lit(len(self.dates)))

    def number_of(self, day: Column | str) -> Column:
        return F.array_position(
            self.all, F.col(day) if isinstance(day, str) else day
        ).cast("int")

    def date_at(self, position: Column) -> Column:
        """Return the date at a 1-based position, or null if it is out of range."""
        return F.get(self.all, position - 1)


def distinct_records(snapshots: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `record_no`, the snapshot date and `columns`, without duplicates."""
    return snapshots.select("record_no", DATE, *columns).distinct()


def deduplicate_by_date(snapshots: DataFrame) -> DataFrame:
    """Drop duplicate rows, range-partitioning so that a write by date needs no further shuffle.

    Duplicates land in the same partition, and a large date is split across several partitions.
    """
    return snapshots.repartitionByRange(DATE, "record_no").distinct()


def latest_records_per_date(snapshots: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `columns` of the latest record per date and non-null id, as a `record` struct."""
    return (
        snapshots.filter(F.col("id").isNotNull())
        .select("id", DATE, "record_no", F.struct(*columns).alias("record"))
        .groupBy("id", DATE)
        .agg(F.max_by("record", "record_no").alias("record"))
    )


def id_window(order_by: str = DATE) -> WindowSpec:
    return Window.partitionBy("id").orderBy(order_by)


def with_adjacent_snapshots(latest_records: DataFrame, calendar: Calendar) -> DataFrame:
    """Annotate each id's latest record per date using the previous and next snapshots.

    Adds `date_no`; `before`, the id's record in the previous snapshot or null; and `leaves`, true
    if there is a next snapshot and the id is not in it.
    """
    date_no = F.col("date_no")
    window = id_window("date_no")
    in_previous = F.lag("date_no").over(window) == date_no - 1
    in_next = F.lead("date_no").over(window).eqNullSafe(date_no + 1)
    return latest_records.withColumn("date_no", calendar.number_of(DATE)).withColumns(
        {
            "before": F.when(in_previous, F.lag("record").over(window)),
            "leaves": ~in_next & (date_no < len(calendar.dates)),
        }
    )


def differing_fields(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Return the names of the fields that differ between two records, using null-safe equality."""
    names = [F.when(~old[name].eqNullSafe(new[name]), name) for name in fields]
    return F.array_compact(F.array(*names))


def fingerprint(fields: Sequence[str]) -> Column:
    """Hash the fields, so that equality checks can shuffle the digest instead of the values."""
    return F.unhex(F.sha2(F.to_json(F.array(*fields)), 256)).alias("fingerprint")
