"""Read a table, object, directory or entire layer of a lake using Spark's native scans."""

import json
import re

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tierlake.functions import payloads
from tierlake.operators.clean import conform, union_batches, with_column_no_pushdown
from tierlake.session import create_local_dataframe
from tierlake.sources.formats import CSV_OPTIONS, read_csv_objects
from tierlake.sources.lake import Lake, resolve_layer_path
from tierlake.sources.parquet_files import read_parquet_objects
from tierlake.sources.partitions import ORIGINAL_VALUE_COLUMN
from tierlake.sources.scans import (
    PATH,
    PLAIN_LAYOUT,
    PathFilter,
    InspectionResult,
    ObjectScan,
)
from tierlake.sources.storage import literal_path
from tierlake.sources.table import Table

# File extensions for directory scans. Parquet's must be lowercase; the others are case-insensitive.
EXTENSION_PATTERNS = {
    "json": "jsonl?",
    "jsonl": "jsonl?",
    "csv": "csv",
    "parquet": "parquet",
    "text": "txt",
}
JSON_OPTIONS = {**payloads.READ_OPTIONS, "mode": "FAILFAST"}
JSON_LINES_LAYOUT = "lines"
PEEK_BYTES = 1 << 16


class UnreadableObjectsError(ValueError):
    """Raised when required objects are corrupt or malformed."""


def infer_format(path: str) -> str | None:
    """Infer the format from the file extension (case-insensitive), or return None if unknown."""
    _, dot, extension = path.rstrip("/").lower().rpartition(".")
    return extension if dot and extension in EXTENSION_PATTERNS else None


def _detect_json_layout(stream: pa.NativeFile) -> InspectionResult:
    """Classify a file as JSON Lines if its first line is a complete object, else as multiline."""
    head = stream.read(PEEK_BYTES).lstrip()
    while (
        head.startswith(b"{")
        and b"\n" not in head
        and (chunk := stream.read(len(head)))
    ):
        head += chunk
    try:
        is_json_lines = head.startswith(b"{") and isinstance(
            json.loads(head.partition(b"\n")[0]), dict
        )
    except ValueError:
        is_json_lines = False
    return InspectionResult(JSON_LINES_LAYOUT if is_json_lines else PLAIN_LAYOUT)


def _read_json(objects: ObjectScan, schema: StructType | None) -> DataFrame:
    def read_layout(layout: str) -> DataFrame:
        reader = objects.lake.spark.read.format("json").options(
            multiLine=layout == PLAIN_LAYOUT
        )
        if schema:
            # Read as strings because the JSON reader does not coerce quoted numbers.
            read_schema = payloads.build_string_schema(schema.names)
        else:
            inferred_df = reader.load(objects.locations(), recursiveFileLookup=True)
            read_schema = inferred_df.drop("_corrupt_record").schema
        return objects.read(reader.options(**JSON_OPTIONS), read_schema, layout)

    return union_batches(
        *map(read_layout, filter(objects.has, (PLAIN_LAYOUT, JSON_LINES_LAYOUT)))
    )


def _read_csv(objects: ObjectScan, schema: StructType | None, glob: str) -> DataFrame:
    if schema is None:
        reader = objects.lake.spark.read.format("csv").options(**CSV_OPTIONS)
        inferred_df = objects.lake.spark.read.options(
            **CSV_OPTIONS,
            recursiveFileLookup=True,
            inferSchema=True,
            pathGlobFilter=glob,
        ).csv(objects.locations())
        return objects.read(
            reader.options(mode="FAILFAST", enforceSchema=False), inferred_df.schema
        )
    records_df, files_df = read_csv_objects(objects, schema.names)
    if invalid_file := files_df.dropna().first():
        raise UnreadableObjectsError(f"{invalid_file[PATH]}: {invalid_file.problem}")
    return records_df


def _read_parquet(
    lake: Lake,
    location: str,
    path_filter: PathFilter,
    schema: StructType | None,
    glob: str,
) -> DataFrame | None:
    if schema is None:
        reader = lake.spark.read.options(
            recursiveFileLookup=True,
            mergeSchema=True,
            ignoreCorruptFiles=True,
            pathGlobFilter=glob,
        )
        try:
            inferred_df = reader.parquet(literal_path(f"{lake.root}/{location}"))
        except AnalysisException:
            return None
        schema = inferred_df.drop(ORIGINAL_VALUE_COLUMN, PATH).schema
    records_df, files_df = read_parquet_objects(
        lake, [location], path_filter, schema, strict=True
    )
    if files_df.isEmpty():
        return None
    corrupt_files_report = lake.report("damaged_files", files_df.dropna().select(PATH))
    if corrupt_files_report.rows and not lake.storage.is_folder(
        f"{lake.root}/{location}"
    ):
        raise UnreadableObjectsError(f"{location}: damaged")
    return records_df


def _read_objects(
    lake: Lake, location: str, file_format: str, schema: StructType | None
) -> DataFrame | None:
    """Read the objects of the given format, or return None if there are none."""
    include_all = file_format == "binary" or not lake.storage.is_folder(
        f"{lake.root}/{location}"
    )
    extension = EXTENSION_PATTERNS.get(file_format, file_format)
    if file_format != "parquet":
        extension = re.sub(
            "[a-z]", lambda match: f"[{match[0]}{match[0].upper()}]", extension
        )
    pattern, glob = (
        ("", "*") if include_all else (rf"\.{extension}\z", f"*.{extension}")
    )

    def matches_extension(path: Column) -> Column:
        return path.rlike(pattern)

    if file_format == "parquet":
        return _read_parquet(lake, location, matches_extension, schema, glob)
    inspector_args = [_detect_json_layout] if file_format == "json" else []
    objects = ObjectScan(lake, [location], matches_extension, *inspector_args)
    if not objects.has():
        return None
    if file_format == "json":
        return _read_json(objects, schema)
    if file_format == "csv":
        return _read_csv(objects, schema, glob)
    if file_format == "binary":
        return objects.contents()
    inferred_df = lake.spark.read.load(
        objects.locations(),
        file_format,
        schema,
        recursiveFileLookup=True,
        pathGlobFilter=glob,
    )
    return objects.read(lake.spark.read.format(file_format), inferred_df.schema)


def _read_table(table: Table, schema: StructType | None) -> DataFrame:
    """Read a table, parsing any missing fields from its raw `record` column if it has one."""
    df = table.read().withColumns(
        {} if PATH in table.schema.names else {PATH: F.lit(table.name)}
    )
    missing_fields = [
        name for name in (schema.names if schema else []) if name not in df.columns
    ]
    if (
        missing_fields
        and "record" in df.columns
        and df.schema["record"].dataType == StringType()
    ):
        parsed_df = with_column_no_pushdown(
            df, "_fields", payloads.parse_record(F.col("record"), missing_fields)
        )
        return parsed_df.select("*", "_fields.*")
    return df


def read_layer(
    lake: Lake,
    layer: str,
    path: str | None = None,
    file_format: str | None = None,
    schema: StructType | None = None,
    with_paths: bool = False,
    allow_empty: bool = False,
) -> DataFrame:
    """Read `path` in a layer or, if omitted, all the layer's tables and objects of one format.

    `file_format` defaults to the format of the table or extension in `path`, then to Parquet for a
    directory and binary for a file. Each table is read from its own root. Corrupt Parquet objects
    in a directory are skipped and listed in `audit/damaged_files`; any other corrupt object fails
    the job. With a schema, fields are matched by name and an uncastable value also fails the job.

    `with_paths` adds the `stored_path` of each row's source table or object. If nothing matches
    the format, `FileNotFoundError` is raised unless `allow_empty` is set.
    """
    location = resolve_layer_path(layer, path).rstrip("/")
    tables = [table for table in lake.tables(layer) if location in (layer, table.name)]
    if path and tables:
        default_format = tables[0].file_format
    else:
        is_directory = not path or lake.storage.is_folder(f"{lake.root}/{location}")
        default_format = infer_format(path or "") or (
            "parquet" if is_directory else "binary"
        )
    resolved_format = (file_format or default_format).replace("jsonl", "json")

    dfs = [
        _read_table(table, schema)
        for table in tables
        if table.file_format == resolved_format
    ]
    if not (path and tables) and (
        objects_df := _read_objects(lake, location, resolved_format, schema)
    ):
        dfs.append(objects_df)
    if not dfs and not allow_empty:
        raise FileNotFoundError(
            f"{location} holds no table or object of format {resolved_format}"
        )
    dfs = dfs or [create_local_dataframe(lake.spark, [], f"{PATH} string")]
    if schema:
        dfs = [conform(df, schema, [PATH], strict=True) for df in dfs]
    combined_df = union_batches(*dfs)
    has_stored_path = not schema and any(PATH in table.schema.names for table in tables)
    return (
        combined_df
        if with_paths or has_stored_path or resolved_format == "binary"
        else combined_df.drop(PATH)
    )
