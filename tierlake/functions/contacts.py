"""Normalise phone numbers and URLs for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlake.functions.text import is_blank

MIN_PHONE_DIGITS = 7


def phone_digits(phone: Column) -> Column:
    """Extract a phone number's digits; null if too short or a placeholder such as 0000000."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(
        (F.length(digits) >= MIN_PHONE_DIGITS) & ~digits.rlike(r"\A(.)\1*+\z"), digits
    )


def _strip_url_prefix(url: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(url)), r"\A(?:https?://)?(?:www\.)?", "")


def _null_if_invalid_url(url: Column) -> Column:
    return F.when(url.contains(".") & ~url.contains(" "), url)


def website_host(url: Column) -> Column:
    """Extract the lowercase host from a URL, without `www.`; null if invalid."""
    return _null_if_invalid_url(
        F.regexp_extract(_strip_url_prefix(url), r"\A[^/?#:]*", 0)
    )


def site_key(url: Column) -> Column:
    """Like `website_host`, but keep the path to distinguish businesses on a shared platform."""
    return _null_if_invalid_url(F.rtrim(_strip_url_prefix(url), F.lit("/")))


def contact_status(raw: Column, cleaned: Column) -> Column:
    return (
        F.when(is_blank(raw), "missing")
        .when(cleaned.isNull(), "invalid")
        .otherwise("ok")
    )
