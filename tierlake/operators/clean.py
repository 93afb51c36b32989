"""Parse raw records and conform them to a declared schema."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tierlake.dataset import DatasetSpec
from tierlake.functions.numbers import to_number
from tierlake.functions.payloads import parse_record
from tierlake.functions.text import empty_to_null, is_whitespace

MALFORMED = "malformed"


def cast_from_text(text: Column, data_type: DataType) -> Column:
    """Cast a string from a JSON or CSV file to `data_type`, returning null if it is invalid."""
    if isinstance(data_type, NumericType):
        return to_number(text, data_type)
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.from_json(text, data_type)
    if isinstance(data_type, BinaryType):
        return F.try_to_binary(text, F.lit("base64"))
    return text.try_cast(data_type)


def fails_cast(record: Column, spec: DatasetSpec) -> Column:
    """Return whether any string field in `record` cannot be cast to its declared type."""
    failures = [
        record[name].isNotNull()
        & cast_from_text(record[name], spec.schema[name].dataType).isNull()
        for name in spec.typed_fields
    ]
    return reduce(or_, failures, F.lit(False))


def conform(
    df: DataFrame, schema: StructType, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Select the `keep` columns, then the schema's fields, matched by exact name and cast to type.

    Missing columns are null and undeclared columns are dropped. A value that cannot be cast fails
    the job if `strict` is set, and otherwise becomes null.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_field(field: StructField) -> Column:
        if field.name not in source_types:
            return F.lit(None).cast(field.dataType).alias(field.name)
        raw = F.col("`{}`".format(field.name.replace("`", "``")))
        if source_types[field.name] == field.dataType:
            return raw
        is_string = isinstance(source_types[field.name], StringType)
        value = (
            cast_from_text(raw, field.dataType)
            if is_string
            else raw.try_cast(field.dataType)
        )
        if strict:
            error_prefix = F.lit(
                f"{field.name} is not a {field.dataType.simpleString()}: "
            )
            cast_error = F.raise_error(F.concat(error_prefix, raw.cast("string")))
            value = F.when(raw.isNotNull(), F.coalesce(value, cast_error))
        return value.alias(field.name)

    return df.select(*keep, *map(conform_field, schema))


def fill_missing(
    df: DataFrame, defaults: Mapping[str, Any], empty_as_null: bool = False
) -> DataFrame:
    """Fill nulls with per-column defaults. If `empty_as_null` is set, also fill empty strings."""

    def fill_column(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        value = (
            empty_to_null(F.col(name)) if empty_as_null and is_string else F.col(name)
        )
        return F.coalesce(value, F.lit(defaults[name]).cast(df.schema[name].dataType))

    return df.withColumns({name: fill_column(name) for name in defaults})


def to_silver(
    raw: DataFrame, spec: DatasetSpec, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Conform raw records to the dataset's schema and fill nulls with its defaults.

    Empty strings in the partition column are not filled, but cannot name a partition directory.
    They are converted to null here so that rows are unchanged by a write/read round trip.
    """
    silver = fill_missing(conform(raw, spec.schema, keep, strict), spec.fills)
    if spec.partition_column in spec.typed_fields:
        return silver
    return silver.withColumn(
        spec.partition_column, empty_to_null(F.col(spec.partition_column))
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row by blocking predicate pushdown.

    Catalyst inlines a projected expression into every filter it pushes below the projection, but
    never pushes down a filter on a generator's output.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def parse_lines(
    lines: DataFrame, spec: DatasetSpec, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse the `line` column, dropping blank lines and adding `record` and `problem` columns.

    `record` holds `fields` as strings, defaulting to all declared fields. `problem` is null for
    valid lines that can be loaded into silver.
    """
    non_blank_lines = lines.filter(~is_whitespace(F.col("line")))
    record = parse_record(F.col("line"), spec.fields if fields is None else fields)
    reject_reason = F.when(F.col("record").isNull(), MALFORMED).when(
        fails_cast(F.col("record"), spec), spec.cast_problem
    )
    return with_column_no_pushdown(non_blank_lines, "record", record).withColumn(
        "problem", reject_reason
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
