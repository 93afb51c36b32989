"""Aggregate silver into gold, and look up rows in silver."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierlake.dataset import DatasetSpec
from tierlake.listings import LISTINGS, STATE_COLUMN, UNKNOWN_STATE
from tierlake.operators.clean import to_silver
from tierlake.operators.counts import gold_counts, sort_by_measure, total
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.table import Table

LOOKUP_STATES = ("Marrowvale", UNKNOWN_STATE, "01", "Haut/Bas Orlé")
LOOKUP_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "city",
    STATE_COLUMN,
    "country",
    "longitude",
    "latitude",
)


class SummaryResult(NamedTuple):
    rows_read: int
    groups_written: int


def summarise(lake: Lake, spec: DatasetSpec = LISTINGS) -> SummaryResult:
    """Overwrite gold with group counts from the silver table, in descending order."""
    counts = (
        lake.silver(spec)
        .read()
        .groupBy(*spec.group_keys)
        .agg(F.count(spec.counted).alias(spec.measure), F.count("*").alias("_rows"))
    )
    # Observe after the sort, because its range sampling runs the upstream stage twice.
    observation = Observation()
    sorted_df = sort_by_measure(counts, spec.measure, spec.group_keys)
    groups_written = lake.gold(spec).replace(
        sorted_df.observe(observation, total("_rows").alias("rows"))
    )
    result = SummaryResult(observation.get["rows"], groups_written)
    lake.report_figures("summarise", **result._asdict())
    return result


def count_by_type_and_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold counts from the raw listings in descending order, without writing any tables."""
    silver_df = to_silver(read_input(spark, data_dir, "breweries"), LISTINGS)
    return sort_by_measure(
        gold_counts(silver_df, LISTINGS), LISTINGS.measure, LISTINGS.group_keys
    )


def lookup_rows(
    table: Table, partitions: Collection[str], filters: Mapping[str, str]
) -> DataFrame:
    """Read only the given partitions and return the rows that match all equality `filters`."""
    df = table.read(only=partitions)
    for column, value in filters.items():
        df = df.filter(F.col(column) == value)
    return df


def lookup_by_location(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    states: Collection[str] = LOOKUP_STATES,
    brewery_type: str = "micro",
) -> DataFrame:
    """Write numbered listings partitioned by state, then look up `brewery_type` in the given states."""
    silver_df = to_silver(
        read_input(spark, data_dir, "breweries"), LISTINGS, keep=["record_no"]
    )
    table = (
        Lake(spark, lake_root)
        .save("silver", "numbered_listings", silver_df, STATE_COLUMN)
        .table
    )
    matched_df = lookup_rows(table, states, {"brewery_type": brewery_type})
    return matched_df.select("record_no", *LOOKUP_FIELDS)
