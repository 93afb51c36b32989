"""Joins and deduplication for skewed keys and large rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.session import materialise_measured


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join to a table with few rows per key, allowing hot keys to be split.

    Adaptive query execution broadcasts `lookup_df` if it is small at runtime. Otherwise it splits a
    hot key's rows across tasks, but only if the join shares its partitioning with no other step. A
    plain join shares it with an adjacent aggregation on the same keys, which leaves the whole key
    in one task. A null-safe join always has its own partitioning.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def deduplicate(
    df: DataFrame, keys: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Keep one row for each combination of the `keys` and `also` columns.

    Duplicate keys are found from the key columns alone. There are usually few enough for Spark to
    broadcast, which avoids shuffling the payload of rows with unique keys.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    duplicate_keys, metrics = materialise_measured(
        key_counts.filter("_rows > 1"), keys=F.count("*")
    )
    if not metrics["keys"]:
        return df
    deduplicated = skew_join(df, duplicate_keys, keys, "semi").dropDuplicates(
        [*keys, *also]
    )
    return skew_join(df, duplicate_keys, keys, "anti").union(deduplicated)
