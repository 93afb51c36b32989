"""Deterministic stratified sampling with an exact sample size per stratum."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.operators.joins import skew_join
from tierlake.operators.ordering import number_rows


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    row_id: str,
    sample_size_fn: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample `sample_size_fn(stratum_rows)` rows from each stratum and add a sampling `weight`.

    Rows with the lowest hash of the unique `row_id` are selected, so the sample is independent of
    row order and partitioning. Only candidate rows whose hash is below a threshold are sorted
    (Meng, "Scalable simple random sampling and stratified sampling", ICML 2013).
    """
    stratum_size = F.col("stratum_rows")
    sample_size = F.col("_quota")
    stratum_counts = df.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    # By the Chernoff bound, a stratum gets too few candidates with probability below 1e-21.
    expected_candidates = sample_size + 10 * F.sqrt(sample_size) + 100
    candidates = (
        skew_join(
            df,
            stratum_counts.withColumn(
                "_quota", F.least(stratum_size, sample_size_fn(stratum_size))
            ),
            strata,
        )
        .withColumn("_lot", F.xxhash64(row_id, F.lit(seed)) / 2.0**64 + 0.5)
        .filter(F.col("_lot") * stratum_size <= expected_candidates)
    )
    return (
        number_rows(candidates, strata, [F.col("_lot"), F.col(row_id)])
        .filter(F.col("position") <= sample_size)
        .select(*df.columns, stratum_size, (stratum_size / sample_size).alias("weight"))
    )
