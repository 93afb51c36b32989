"""Read potentially malformed files, accepting or rejecting each file as a whole.

Spark's readers either fail the job on a corrupt file or keep its first rows, and they apply one CSV
header to all files. So each file is validated first, and only valid files are scanned. Every reader
returns the records and one row per file with its `problem`, both with a `stored_path` column.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.functions.payloads import parse_document, build_string_schema
from tierlake.functions.text import empty_to_null
from tierlake.operators.clean import conform, union_batches, with_column_no_pushdown
from tierlake.operators.joins import skew_join
from tierlake.session import materialise, materialise_measured
from tierlake.sources.lake import Lake
from tierlake.sources.parquet_files import read_parquet_objects
from tierlake.sources.scans import PATH, ObjectScan, build_path_filter

RECORD_FORMATS = ("json", "csv", "parquet")

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_ROW_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}
IRREGULAR = "irregular"


class DecodeResult(NamedTuple):
    records: DataFrame
    files: DataFrame


def detect_format(path: Column) -> Column:
    """Detect the format from the file extension (case-insensitive), defaulting to `binary`."""
    extension = F.regexp_extract(path, rf"(?i)\.({'|'.join(RECORD_FORMATS)})\z", 1)
    return F.when(extension != "", F.lower(extension)).otherwise("binary")


def _decode_csv_text() -> Column:
    return F.regexp_replace(
        F.try_validate_utf8(F.col("content").cast("string")), r"\A\uFEFF", ""
    )


def _split_csv_row(row: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unescaped).otherwise(
            field
        )

    fields = F.regexp_extract_all(
        F.concat(row, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.transform(fields, unquote_field)


def _validate_csv(contents_df: DataFrame) -> DataFrame:
    """Return the `problem` of each invalid file, and the `line_end` and `header` of each valid one.

    Structural checks use `outline`: the file's text with each quoted field masked by a single NUL.
    """
    masked_text = F.col("outline")
    is_valid = F.col("problem").isNull()
    delimiter_counts = F.transform(
        F.array_remove(F.split(masked_text, r"\r?\n"), ""),
        lambda line: F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))),
    )
    problem = (
        F.when(masked_text.isNull(), "not_utf8")
        .when(masked_text.rlike(r'(?<![^,\n])"'), "open_quote")
        .when(F.size("widths") == 0, "no_header")
        .when(F.array_max("widths") > F.get("widths", 0), "row_too_long")
    )
    line_ending = (
        F.when(
            F.col("text").contains("\0") | masked_text.rlike(r"\x00[^,\r\n]"), IRREGULAR
        )
        .when(~masked_text.contains("\r"), "\n")
        .when(masked_text.rlike(r"\r(?!\n)|(?<!\r)\n"), IRREGULAR)
        .otherwise("\r\n")
    )
    return (
        contents_df.withColumn("text", _decode_csv_text())
        .withColumn(
            "outline", F.regexp_replace("text", rf"(?<![^,\n]){_QUOTED_PATTERN}", "\0")
        )
        .withColumn("widths", delimiter_counts)
        .withColumn("problem", problem)
        .select(
            PATH,
            "problem",
            F.when(is_valid, line_ending).alias("line_end"),
            F.when(
                is_valid, _split_csv_row(F.regexp_extract("text", _ROW_PATTERN, 1))
            ).alias("header"),
        )
    )


def read_csv_objects(objects: ObjectScan, fields: Sequence[str]) -> DecodeResult:
    """Read `fields` as strings, using each file's own header. Empty fields become null.

    A valid file is UTF-8, has a header, and has no unclosed quotes or rows longer than the header.
    Lines end in LF or CRLF; empty lines are skipped and short rows padded. Spark's CSV scan reads
    columns by position, and fields are then selected by their index in each file's header. That
    scan misreads mixed line endings, NUL characters and text after a closing quote, so the rare
    files with any of those are parsed with regular expressions instead.
    """
    field_indices = F.array(*(F.array_position("header", name) - 1 for name in fields))
    files_df, metrics = materialise_measured(
        _validate_csv(objects.contents()).withColumn(
            "places", field_indices.cast("array<int>")
        ),
        widest=F.max(F.array_size("header")),
        last=F.max(F.array_max("places")),
        line_ends=F.collect_set("line_end"),
    )
    column_names = [f"_c{index}" for index in range(max(metrics["last"] or 0, 0) + 1)]

    def read_cells(line_ending: str) -> DataFrame:
        matches_line_ending = F.col("line_end").eqNullSafe(line_ending)
        if line_ending == IRREGULAR:
            rows = F.posexplode(
                F.regexp_extract_all(_decode_csv_text(), F.lit(_ROW_PATTERN), 1)
            )
            rows_df = (
                objects.contents(build_path_filter(files_df, matches_line_ending))
                .select(PATH, rows)
                .filter("pos > 0")
            )
            return rows_df.select(PATH, _split_csv_row(F.col("col")).alias("cells"))
        reader = objects.lake.spark.read.format("csv").options(**CSV_OPTIONS)
        reader = reader.options(lineSep=line_ending, maxColumns=metrics["widest"] + 1)
        raw_df = objects.read(
            reader,
            build_string_schema(column_names),
            wanted=build_path_filter(files_df, matches_line_ending),
        )
        return raw_df.select(PATH, F.array(*column_names).alias("cells"))

    cells_df = union_batches(
        *map(read_cells, sorted(metrics["line_ends"]) or [IRREGULAR])
    )
    field_columns = [
        empty_to_null(F.get("cells", F.col("places")[index])).alias(name)
        for index, name in enumerate(fields)
    ]
    records_df = skew_join(cells_df, files_df.select(PATH, "places"), [PATH]).select(
        PATH, *field_columns
    )
    return DecodeResult(records_df, files_df.select(PATH, "problem"))


def read_json_objects(objects: ObjectScan, fields: Sequence[str]) -> DecodeResult:
    """Read `fields` as strings. A valid file is UTF-8 with one JSON object or array of objects."""
    text = F.try_validate_utf8(F.col("content").cast("string"))
    parsed_df = with_column_no_pushdown(
        objects.contents(), "records", parse_document(text, fields)
    )
    problem = F.when(F.col("records").isNull(), "not_json_records").alias("problem")
    exploded_df = materialise(
        parsed_df.select(PATH, problem, F.posexplode_outer("records"))
    )
    files_df = exploded_df.filter(F.nvl("pos", F.lit(0)) == 0).select(PATH, "problem")
    return DecodeResult(
        exploded_df.filter(F.col("pos").isNotNull()).select(PATH, "col.*"), files_df
    )


def read_objects(
    lake: Lake, paths: Sequence[str], file_format: str, schema: StructType
) -> DecodeResult:
    """Read objects under `paths` with the format's extension. Uncastable values become null."""
    if file_format not in RECORD_FORMATS:
        raise ValueError(
            f"cannot decode {file_format!r}; the formats are {RECORD_FORMATS}"
        )

    def matches_format(path: Column) -> Column:
        return detect_format(path) == file_format

    if file_format == "parquet":
        return DecodeResult(*read_parquet_objects(lake, paths, matches_format, schema))
    read_fn = read_csv_objects if file_format == "csv" else read_json_objects
    records_df, files_df = read_fn(
        ObjectScan(lake, paths, matches_format), schema.names
    )
    return DecodeResult(conform(records_df, schema, keep=[PATH]), files_df)
