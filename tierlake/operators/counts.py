"""Grouped counts. Partial aggregation before the shuffle mitigates key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.dataset import DatasetSpec


def count_by(
    df: DataFrame, keys: Sequence[str], input_column: str, output_column: str
) -> DataFrame:
    """Count non-null `input_column` values per group, including duplicates and null-key groups."""
    return df.groupBy(*keys).agg(F.count(input_column).alias(output_column))


def gold_counts(
    silver: DataFrame, spec: DatasetSpec, per: Sequence[str] = ()
) -> DataFrame:
    """Compute the dataset's gold counts, additionally grouped by the `per` columns."""
    return count_by(silver, [*per, *spec.group_keys], spec.counted, spec.measure)


def measure_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Return a descending sort order on `measure`, with `keys` as deterministic tie-breakers."""
    return [F.desc(measure), *map(F.asc_nulls_last, keys)]


def sort_by_measure(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    return df.orderBy(*measure_order(measure, keys))


def add_counts(
    counts: DataFrame, other_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two count tables by summing every non-key column per group."""
    totals = [F.sum(name).alias(name) for name in counts.columns if name not in keys]
    return counts.unionByName(other_counts).groupBy(*keys).agg(*totals)


def most_frequent(value: Column, frequency: Column) -> Column:
    """Return the non-null `value` with the highest `frequency`, choosing the smallest on ties."""
    candidate = F.struct((-frequency).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
