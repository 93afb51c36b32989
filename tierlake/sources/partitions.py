"""Map partition values to and from partition directory names.

Spark escapes special characters in directory names, but it fails on values that are too long, reads
a literal null partition marker back as null, and skips directories named like an in-progress copy.
Such values are stored in a directory named by their hash, and the original value is preserved in an
auxiliary column of the data files, which is null for all other rows.
"""

import hashlib
import re
from collections.abc import Collection
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_PARTITION_LABEL = "__HIVE_DEFAULT_PARTITION__"
DIGEST_PREFIX = "__SHA256__"
ORIGINAL_VALUE_COLUMN = "_partition_value"

MAX_NAME_BYTES = 255
# Characters that Spark percent-encodes in directory names, taking three bytes each.
ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
RESERVED_LABEL_PATTERN = (
    rf"\A(?:{NULL_PARTITION_LABEL}|{DIGEST_PREFIX})|\x00|\._COPYING_(?![\s\S])"
)


def _escaped_byte_length(text: str) -> int:
    return len(text.encode()) + 2 * len(re.findall(ESCAPED_CHARS_PATTERN, text))


def _max_value_bytes(column: str) -> int:
    """Return the number of bytes available for the value in a `column=value` directory name."""
    return MAX_NAME_BYTES - _escaped_byte_length(column) - len("=")


def encode_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Hash strings that are unsafe as directory names, keeping them in `ORIGINAL_VALUE_COLUMN`."""
    value = F.col(column)
    escaped_bytes = F.octet_length(value) + 2 * F.regexp_count(
        value, F.lit(ESCAPED_CHARS_PATTERN)
    )
    needs_hashing = (escaped_bytes > _max_value_bytes(column)) | value.rlike(
        RESERVED_LABEL_PATTERN
    )
    digest = F.concat(F.lit(DIGEST_PREFIX), F.sha2(value, 256))
    return df.withColumns(
        {
            ORIGINAL_VALUE_COLUMN: F.when(needs_hashing, value),
            column: F.when(needs_hashing, digest).otherwise(value),
        }
    )


def restore_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Reverse `encode_partition_values` if `ORIGINAL_VALUE_COLUMN` is present."""
    if ORIGINAL_VALUE_COLUMN not in df.columns:
        return df
    original_value = F.coalesce(ORIGINAL_VALUE_COLUMN, F.col(column).cast("string"))
    return df.withColumn(column, original_value).drop(ORIGINAL_VALUE_COLUMN)


def get_partition_label(column: str, value: Any) -> str:
    """Return the unescaped directory label for a partition value."""
    if value is None or value == "":
        return NULL_PARTITION_LABEL
    text = str(value).lower() if isinstance(value, bool) else str(value)
    if _escaped_byte_length(text) > _max_value_bytes(column) or re.search(
        RESERVED_LABEL_PATTERN, text
    ):
        return DIGEST_PREFIX + hashlib.sha256(text.encode()).hexdigest()
    return text


def parse_partition_label(dir_name: str) -> str:
    return unquote(dir_name.partition("=")[2])


def build_partition_filter(column: str, values: Collection[Any]) -> Column:
    """Build a predicate on the stored partition column that enables partition pruning."""
    non_null_values = [
        value
        for value in values
        if get_partition_label(column, value) != NULL_PARTITION_LABEL
    ]
    stored_values = [
        get_partition_label(column, value) if isinstance(value, str) else value
        for value in non_null_values
    ]
    predicate = F.col(column).isin(stored_values)
    return (
        predicate | F.col(column).isNull()
        if len(non_null_values) < len(values)
        else predicate
    )


def collect_partition_values(df: DataFrame, column: str) -> list[Any]:
    """Collect the distinct partition values. The result scales with partitions, not with rows."""
    return [row[0] for row in df.select(column).distinct().collect()]
