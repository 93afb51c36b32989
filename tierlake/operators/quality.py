"""Data quality checks and column profiling for any table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.operators.counts import most_frequent, total
from tierlake.operators.joins import skew_join
from tierlake.session import create_local_dataframe


def with_duplicate_flag(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Flag rows whose non-null `key` appears more than once."""
    duplicate_keys = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg((F.count("*") > 1).alias(flag_col))
        .filter(F.col(flag_col))
    )
    return skew_join(df, duplicate_keys, [key], "left").fillna({flag_col: False})


def violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of the rules a row violates. Each rule's condition is true on violation."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )


def rule_results(
    df: DataFrame, violations_col: str, rule_names: Sequence[str]
) -> DataFrame:
    """Aggregate a `violated_rules` column in one pass to a row per rule, including passing ones."""

    def summarise_rule(name: str) -> Column:
        violation_count = F.count_if(F.array_contains(violations_col, name))
        return F.struct(
            F.lit(name).alias("rule_name"),
            F.count("*").alias("checked_rows"),
            violation_count.alias("violations"),
            (violation_count == 0).alias("passed"),
        )

    results = df.agg(F.array(*map(summarise_rule, rule_names)).alias("results"))
    return results.select(F.inline("results"))


def profile(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute exact statistics for each string field, using value counts from a single scan."""
    values = df.unpivot([], list(fields), "field_name", "value")
    value_counts = values.groupBy("field_name", "value").count()
    all_fields = create_local_dataframe(
        df.sparkSession, [(name,) for name in fields], "field_name string"
    )
    value, count = F.col("value"), F.col("count")
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            total(F.when(value.isNull(), count)).alias("null_count"),
            total(F.when(F.trim(value) == "", count)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent(value, count).alias("top_value"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )
