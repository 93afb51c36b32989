"""String-to-number casts that return null for invalid input, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

# Stricter than Spark's cast, which also accepts Java literals such as 1.5d and 0x1p3.
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity)) *+\z"
)
NAN_PATTERN = r"\A *+[+-]?(?i:nan) *+\z"

# Above this, a double cannot represent every integer exactly.
MAX_EXACT_INTEGER = 2**53


def to_double(text: Column) -> Column:
    """Parse a decimal string as a double. Padding, sign, exponent, nan and inf are allowed."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")).when(
        text.rlike(NAN_PATTERN), float("nan")
    )


def to_whole_number(text: Column) -> Column:
    """Parse a string as a long, also accepting forms such as `12.0` and `1.2e1`."""
    number = to_double(text)
    is_exact_integer = (F.abs(number) <= MAX_EXACT_INTEGER) & (number == F.rint(number))
    return F.coalesce(
        text.try_cast("long"), F.when(is_exact_integer, number.try_cast("long"))
    )


def to_number(text: Column, data_type: DataType) -> Column:
    """Cast a string to the given numeric type, returning null on failure."""
    if isinstance(data_type, DoubleType | FloatType):
        return to_double(text).cast(data_type)
    if isinstance(data_type, IntegralType):
        return to_whole_number(text).try_cast(data_type)
    return text.try_cast(data_type)
