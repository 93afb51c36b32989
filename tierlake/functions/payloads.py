"""Strict JSON decoding and null-preserving encoding.

`from_json` alone is too permissive to detect malformed payloads: it ignores content after the first
value, accepts an object as a single-element array, and returns partial results for corrupt input.
These parsers return null unless the input is exactly one JSON value of the expected shape. Spark
also converts floating-point literals to doubles; these parsers preserve the original digits.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
STRING_TOKEN_PATTERN = f'(?s)"({_STRING_BODY_PATTERN})"'
# Captures the text before the next non-integer literal, then the literal itself if it ends a value.
_NEXT_FLOAT_PATTERN = (
    rf'(?s)\G((?:"{_STRING_BODY_PATTERN}"|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
# Marks content inserted by the parsers. Randomised to avoid collisions with input data.
_ESCAPE_MARKER = f"m{secrets.token_hex(8)}"


def build_string_schema(fields: Sequence[str]) -> StructType:
    """Build an all-string schema, under which non-string JSON values are read as JSON text."""
    return StructType([StructField(name, StringType()) for name in fields])


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _escape_floats(text: Column) -> Column:
    """Rewrite float literals as marker-prefixed strings so that parsing preserves their digits."""
    return F.regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{_ESCAPE_MARKER}$2"')


def _unescape_floats(value: Column) -> Column:
    nested = F.regexp_replace(value, f'"{_ESCAPE_MARKER}([^"]*+)"', "$1")
    scalar = F.when(
        value.startswith(_ESCAPE_MARKER),
        F.substr(value, F.lit(len(_ESCAPE_MARKER) + 1)),
    )
    return F.when(value.contains(_ESCAPE_MARKER), scalar.otherwise(nested)).otherwise(
        value
    )


def _parse_strict(text: Column, fields: Sequence[str], as_array: bool) -> Column:
    """Parse `[text, sentinel]`; the sentinel is second only if `text` is one complete value."""
    record_schema = build_string_schema([*fields, _ESCAPE_MARKER])
    sentinel = f'{{"{_ESCAPE_MARKER}":""}}'
    payload_type, sentinel = (
        (ArrayType(record_schema), f"[{sentinel}]")
        if as_array
        else (record_schema, sentinel)
    )
    wrapped = F.concat(
        F.lit(f'{{"{_ESCAPE_MARKER}":['),
        _escape_floats(text) if fields else text,
        F.lit(f",{sentinel}]}}"),
    )
    envelope_schema = (
        StructType()
        .add(_ESCAPE_MARKER, ArrayType(payload_type))
        .add("damage", "string")
    )

    def unescape_record(parsed: Column) -> Column:
        values = [_unescape_floats(parsed[name]).alias(name) for name in fields]
        return F.when(parsed.isNotNull(), F.struct(*values))

    def unwrap(parsed: Column) -> Column:
        value = F.get(parsed[_ESCAPE_MARKER], 0)
        second = F.get(parsed[_ESCAPE_MARKER], 1)
        is_single_value = (F.get(second, 0) if as_array else second)[
            _ESCAPE_MARKER
        ].isNotNull()
        payload = (
            F.transform(value, unescape_record) if as_array else unescape_record(value)
        )
        return F.when(parsed["damage"].isNull() & is_single_value, payload)

    options = {**READ_OPTIONS, "columnNameOfCorruptRecord": "damage"}
    return _evaluate_once(F.from_json(wrapped, envelope_schema, options), unwrap)


def parse_record(text: Column, fields: Sequence[str]) -> Column:
    """Parse one JSON object into string fields, matched by exact key; null for any other input."""
    return _parse_strict(text, fields, as_array=False)


def parse_records(text: Column, fields: Sequence[str]) -> Column:
    """Like `parse_record`, for an array of objects."""
    return _evaluate_once(
        _parse_strict(text, fields, as_array=True),
        lambda records: F.when(
            F.forall(records, lambda record: record.isNotNull()), records
        ),
    )


def parse_document(text: Column, fields: Sequence[str]) -> Column:
    """Like `parse_records`, but treat a top-level object as a single-element array."""
    as_array = _evaluate_once(
        parse_record(text, fields),
        lambda record: F.when(record.isNotNull(), F.array(record)),
    )
    return F.when(text.rlike(r"\A\s*+\{"), as_array).otherwise(
        parse_records(text, fields)
    )


def split_json_array(valid_array: Column) -> Column:
    """Split a JSON array into one single-line JSON string per element, preserving all keys."""
    return F.transform(
        F.from_json(_escape_floats(valid_array), ArrayType(StringType())),
        _unescape_floats,
    )


def _tag_strings(text: Column) -> Column:
    """Prefix every JSON string with `s`, since Spark otherwise reads `"1"` and `1` identically."""
    return F.regexp_replace(text, STRING_TOKEN_PATTERN, '"s$1"')


def _cast_tagged_value(tagged: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):

        def cast_fields(parsed: Column) -> Column:
            typed = {
                field.name: _cast_tagged_value(parsed[f"s{field.name}"], field.dataType)
                for field in data_type
            }
            return F.struct(*(value.alias(name) for name, value in typed.items()))

        parsed = F.from_json(
            tagged, build_string_schema([f"s{name}" for name in data_type.names])
        )
        return F.when(tagged.rlike(r"\A\s*+\{"), _evaluate_once(parsed, cast_fields))
    if isinstance(data_type, ArrayType):
        elements = F.when(
            tagged.startswith("["), F.from_json(tagged, ArrayType(StringType()))
        )
        return _evaluate_once(
            F.transform(
                elements,
                lambda element: _cast_tagged_value(element, data_type.elementType),
            ),
            lambda items: F.when(F.forall(items, lambda item: item.isNotNull()), items),
        )
    if isinstance(data_type, BooleanType):
        return F.when(tagged.isin("true", "false"), tagged == "true")
    if isinstance(data_type, NumericType):
        pattern = r"\A-?\d++\z" if isinstance(data_type, IntegralType) else r"\A-?\d"
        return F.when(tagged.rlike(pattern), tagged.try_cast(data_type))
    return F.when(
        tagged.startswith("s"), F.substr(tagged, F.lit(2)).try_cast(data_type)
    )


def parse_typed_record(valid_object: Column, schema: StructType) -> Column:
    """Parse a JSON object, including nested fields, requiring JSON types to match `schema`.

    A mismatched value, such as `"1"` for a number, becomes null, as does an array containing one.
    """
    return _cast_tagged_value(_tag_strings(valid_object), schema)


def key_types(valid_object: Column) -> Column:
    """Return an array with the `key_name` and `json_type` of each top-level key of a JSON object.

    For duplicate keys, the last value is used.
    """
    tagged = _tag_strings(valid_object)
    reversed_entries = F.reverse(
        F.map_entries(F.from_json(tagged, MapType(StringType(), StringType())))
    )

    def infer_key_type(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        key_name = F.substr(entry["key"], F.lit(2))
        return F.struct(key_name.alias("key_name"), json_type.alias("json_type"))

    def deduplicate_by_key(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries,
            lambda entry, index: F.array_position(keys, entry["key"]) == index + 1,
        )
        has_duplicates = F.array_size(F.array_distinct(keys)) < F.array_size(entries)
        return F.when(has_duplicates, deduplicated).otherwise(entries)

    return F.transform(
        _evaluate_once(reversed_entries, deduplicate_by_key), infer_key_type
    )


def encode_record(fields: Sequence[str]) -> Column:
    """Serialise the given columns as a single-line JSON object with explicit nulls."""
    return F.to_json(F.struct(*fields), WRITE_OPTIONS)


def wrap_with_lineage(record_text: Column, lineage_columns: Sequence[str]) -> Column:
    """Build a JSON line with `lineage_columns` as keys and the unmodified record under `record`."""
    lineage_json = encode_record(lineage_columns)
    return F.concat(
        F.left(lineage_json, F.length(lineage_json) - 1),
        F.lit(',"record":'),
        record_text,
        F.lit("}"),
    )
