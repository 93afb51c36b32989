"""Build an inventory of the lake's tables and objects directly from storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.payloads import encode_record
from tierlake.listings import STATE_COLUMN
from tierlake.operators.clean import union_batches
from tierlake.session import materialise, create_local_dataframe
from tierlake.sources.formats import detect_format
from tierlake.sources.lake import LAYERS, Lake
from tierlake.sources.objects import list_objects
from tierlake.sources.table import Table

ENTRY_SCHEMA = (
    "layer string, kind string, table_name string, stored_path string, file_format string, "
    "row_count bigint, state_count bigint, size_bytes bigint, checksum bigint"
)


def _describe_table(table: Table, distinct_col: str) -> DataFrame:
    layer, _, name = table.name.partition("/")
    metadata = {
        "layer": layer,
        "kind": "table",
        "table_name": name,
        "file_format": table.file_format,
    }
    distinct_aggs = [F.count_distinct(distinct_col).alias("state_count")] * (
        distinct_col in table.schema.names
    )
    checksum = F.bit_xor(F.xxhash64(encode_record(table.schema.names)))
    stats = table.read().agg(
        F.count("*").alias("row_count"), *distinct_aggs, checksum.alias("checksum")
    )
    return stats.withColumns(
        {column: F.lit(value) for column, value in metadata.items()}
    )


def build_inventory(lake: Lake, distinct_col: str = STATE_COLUMN) -> DataFrame:
    """Return one row per table and standalone object, without modifying the layers.

    Objects report their size and the format inferred from their extension. Tables report their row
    count, the distinct count of `distinct_col` and a `checksum` that requires a full scan.
    An unreadable table or any storage error fails the job.
    """
    path = F.col("stored_path")
    objects = list_objects(lake, LAYERS).select(
        F.substring_index(path, "/", 1).alias("layer"),
        F.lit("object").alias("kind"),
        path,
        detect_format(path).alias("file_format"),
        "size_bytes",
    )
    tables = [
        _describe_table(table, distinct_col)
        for layer in LAYERS
        for table in lake.tables(layer)
    ]
    return materialise(
        union_batches(
            create_local_dataframe(lake.spark, [], ENTRY_SCHEMA), objects, *tables
        )
    )
