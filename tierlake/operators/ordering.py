"""Exact ranks, running totals and medians for groups of any size.

A window function processes a whole group in one task. Here rows are evenly range-partitioned
instead, so a large group spans many tasks, and each partition is offset by the preceding ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.session import materialise


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    amount: str | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    `order_by` must have no ties within a group. Without keys, the whole table is one group. If
    `amount` is given, `running_total` sums that column up to and including the current row.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = materialise(
        df.orderBy(*keys, *order_by).withColumns(id_cols)
    ).withColumns(
        {
            "_group": F.struct(*keys) if keys else F.lit(0),
            "_amount": F.coalesce(amount, F.lit(0)) if amount else F.lit(0),
        }
    )
    group_window = Window.partitionBy("_group")
    running_window = group_window.orderBy("_range")
    offsets = (
        sorted_df.groupBy("_group", "_range")
        .agg(
            F.count("*").alias("rows"),
            F.min("_row").alias("first_row"),
            F.sum("_amount").alias("amount"),
        )
        .select(
            "_group",
            "_range",
            (
                F.sum("rows").over(running_window)
                - F.col("rows")
                - F.col("first_row")
                + 1
            ).alias("_shift"),
            (F.sum("amount").over(running_window) - F.col("amount")).alias(
                "_amount_before"
            ),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    result_cols = [(F.col("_row") + F.col("_shift")).alias("position")]
    if amount:
        partition_window = Window.partitionBy("_group", "_range").orderBy("_row")
        running_total = F.col("_amount_before") + F.sum("_amount").over(
            partition_window
        )
        result_cols.append(running_total.alias("running_total"))
    return sorted_df.join(offsets, ["_group", "_range"]).select(
        *df.columns, "group_size", *result_cols
    )


def lower_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], row_id: str
) -> DataFrame:
    """Return each group's `group_size` and the lower medians of `columns`, which must be non-null.

    `row_id` breaks ties, so that even a run of equal values is distributed across tasks.
    """
    values = df.unpivot([*keys, row_id], list(columns), "_column", "_value")
    numbered = number_rows(values, [*keys, "_column"], [F.col("_value"), F.col(row_id)])
    medians = [
        F.max(F.when(F.col("_column") == name, F.col("_value"))).alias(name)
        for name in columns
    ]
    return (
        numbered.filter(F.col("position") == F.ceil(F.col("group_size") / 2))
        .groupBy(*keys, "group_size")
        .agg(*medians)
    )
