"""Reconcile counts across the bronze, silver and gold layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.dataset import DatasetSpec
from tierlake.listings import LISTINGS
from tierlake.operators.clean import to_silver, union_batches
from tierlake.operators.counts import total
from tierlake.sources.lake import Lake


def _align_counts(keys: Sequence[str], *count_dfs: DataFrame) -> DataFrame:
    """Combine counts on `keys` with null-safe matching, filling missing counts with 0."""
    unioned = union_batches(*count_dfs)
    totals = [total(name).alias(name) for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(*totals)


def reconcile(
    bronze: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    spec: DatasetSpec = LISTINGS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Reconcile bronze-to-silver and silver-to-gold counts by partition and `group_cols`."""
    keys = [*group_cols, spec.partition_column]
    counts = _align_counts(
        keys,
        to_silver(bronze, spec, keep=group_cols)
        .groupBy(*keys)
        .agg(F.count("*").alias("bronze_rows")),
        silver.groupBy(*keys).agg(
            F.count("*").alias("silver_rows"), F.count(spec.counted).alias("silver_ids")
        ),
        gold.select(*keys, F.col(spec.measure).alias("gold_total")),
    )
    return counts.withColumns(
        {
            "rows_match": F.col("bronze_rows") == F.col("silver_rows"),
            "counts_match": F.col("silver_ids") == F.col("gold_total"),
        }
    )


def describe_partitions(lake: Lake, spec: DatasetSpec = LISTINGS) -> DataFrame:
    """Return the stored silver and gold row counts and the gold measure total per partition."""
    key = spec.partition_column
    return _align_counts(
        [key],
        lake.silver(spec).read().select(key, F.lit(1).alias("silver_rows")),
        lake.gold(spec)
        .read()
        .select(
            key, F.lit(1).alias("gold_rows"), F.col(spec.measure).alias("gold_total")
        ),
    )
