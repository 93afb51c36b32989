"""Land raw lines and table rows in bronze as JSON Lines."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.dataset import DatasetSpec
from tierlake.functions.payloads import (
    encode_record,
    build_string_schema,
    wrap_with_lineage,
)
from tierlake.listings import FIELDS, LISTINGS
from tierlake.session import repartition_small_scan
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.table import Table


def landed_files(lake: Lake, spec: DatasetSpec) -> Table:
    """Return the bronze JSON Lines table, partitioned by `file_id` so large files can be split."""
    schema = StructType.fromDDL("line string, file_id bigint")
    table = lake.table("bronze", f"{spec.name}_files", schema, "file_id", "text")
    return dataclasses.replace(table, many_partitions=True)


def land_lines(lines: DataFrame, lake: Lake, spec: DatasetSpec = LISTINGS) -> int:
    """Write each `line` to its `file_id` partition, including malformed lines.

    Embedded line breaks are replaced with tabs. JSON treats both as whitespace between values
    and as invalid inside a string, so the replacement does not affect a line's validity.
    """
    line = F.coalesce("line", F.lit(""))
    for line_break in "\r\n":
        line = F.replace(line, F.lit(line_break), F.lit("\t"))
    return landed_files(lake, spec).replace(lines.select(line.alias("line"), "file_id"))


def landed_rows(lake: Lake, spec: DatasetSpec) -> Table:
    """Return the bronze table of rows ingested from another table, with declared fields as strings."""
    return lake.table(
        "bronze",
        f"{spec.name}_rows",
        build_string_schema(spec.fields),
        file_format="json",
    )


def land_rows(df: DataFrame, lake: Lake, spec: DatasetSpec) -> int:
    """Write all columns of `df` to bronze as JSON, with explicit nulls."""
    table_name = landed_rows(lake, spec).name
    return lake.table("bronze", table_name, df.schema, file_format="json").replace(df)


def export_json(
    df: DataFrame,
    lake: Lake,
    name: str,
    fields: Sequence[str],
    lineage_columns: Sequence[str],
) -> DataFrame:
    """Overwrite a bronze JSON Lines export and return the stored lineage columns and `record` string."""
    schema = StructType([df.schema[column] for column in lineage_columns]).add(
        "record", "string"
    )
    export_table = lake.table("bronze", name, schema, file_format="json")
    export_table.as_lines().replace(
        df.select(
            wrap_with_lineage(encode_record(fields), lineage_columns).alias("line")
        )
    )
    return export_table.read()


def encode_records_json(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export the brewery listings as JSON Lines, then read back and parse the stored records."""
    listings = repartition_small_scan(read_input(spark, data_dir, "breweries"))
    exported_df = export_json(
        listings, Lake(spark, lake_root), "export", FIELDS, ["record_no"]
    )
    return exported_df.select(
        "record_no",
        F.col("record").alias("record_json"),
        F.array_size(F.json_object_keys("record")).alias("key_count"),
        F.inline(F.array(F.from_json("record", build_string_schema(FIELDS)))),
    )
