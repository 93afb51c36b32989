"""Compact a table's small files into as few files as the per-file row limit allows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.operators.counts import total
from tierlake.session import materialise_measured
from tierlake.sources.table import Table

ROWS_PER_FILE = 100_000


def rows_with_files(table: Table) -> DataFrame:
    """Read a Parquet table, adding each row's file path (`_file`) and row index (`_row`)."""
    df = table.read()
    metadata = df.metadataColumn("_metadata")
    return df.withColumns(
        {"_file": metadata["file_path"], "_row": metadata["row_index"]}
    )


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Compact a partitioned Parquet table and return its row count.

    Each partition is split into chunks of `rows_per_file` rows using cumulative row offsets across
    its files. This only requires sorting the file list, and lets multiple tasks write a large
    partition. Existing files are retained until the new ones are complete and row counts match.
    """
    table.recover()
    partition_col = table.partition_column
    df = rows_with_files(table)
    window = Window.partitionBy(partition_col).orderBy("_file")
    file_offsets, metrics = materialise_measured(
        df.groupBy(partition_col, "_file")
        .agg(F.count("*").alias("_size"))
        .select(
            "_file",
            "_size",
            (F.sum("_size").over(window) - F.col("_size")).alias("_before"),
        ),
        rows=total("_size"),
    )
    chunked = (
        df.join(file_offsets, "_file")
        .withColumn("_piece", F.expr(f"(_before + _row) div {rows_per_file}"))
        .repartition(partition_col, "_piece")
    )
    return table.replace(
        chunked, expected_rows=metrics["rows"], rows_per_file=rows_per_file
    )
