"""Predicates, normalisation and match keys for free text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def is_whitespace(text: Column) -> Column:
    """Check whether text is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def folded(text: Column) -> Column:
    """Trim and lowercase text; null if blank."""
    return F.when(~is_blank(text), F.lower(F.trim(text)))


def _normalise_nfc(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


def standardised(text: Column) -> Column:
    """Normalise Unicode form (NFC), case and whitespace; null if the result is empty.

    Spark has no built-in NFC normalisation, so this uses a pandas UDF: apply it after aggregating.
    """
    nfc_text = F.pandas_udf(_normalise_nfc, StringType())(text)
    return empty_to_null(
        F.trim(F.regexp_replace(F.lower(nfc_text), r"[ \t\r\n]+", " "))
    )


def name_key(name: Column) -> Column:
    """Build a match key by lowercasing a name and keeping only letters and digits."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", "")


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens; null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), 0
    )


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams (substrings of three code points)."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(.{3}))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two sets; null if both are empty."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.array_size(left) + F.array_size(right) - intersection_size
    )
