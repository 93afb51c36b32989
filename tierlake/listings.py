"""Schema, dataset spec and shared transformations for the brewery directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tierlake.dataset import DatasetSpec
from tierlake.functions.geo import is_valid_position
from tierlake.functions.numbers import to_double
from tierlake.functions.text import empty_to_null

# Listing fields, in source schema order.
FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)
DETAILS = FIELDS[1:]
COORDINATE_FIELDS = ("longitude", "latitude")
STATE_COLUMN = "state_province"
UNKNOWN_STATE = "UNKNOWN"

SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in COORDINATE_FIELDS else StringType())
        for name in FIELDS
    ]
)

LISTINGS = DatasetSpec(
    name="breweries",
    schema=SCHEMA,
    partition_column=STATE_COLUMN,
    group_keys=("brewery_type", "city", STATE_COLUMN, "country"),
    counted="id",
    measure="brewery_count",
    fills={STATE_COLUMN: UNKNOWN_STATE},
    cast_problem="bad_coordinate",
)


def silver_state() -> Column:
    """Normalise the raw state to match silver: null becomes UNKNOWN, an empty string null."""
    return empty_to_null(F.coalesce(STATE_COLUMN, F.lit(UNKNOWN_STATE))).alias(
        STATE_COLUMN
    )


def with_silver_state(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn(STATE_COLUMN, silver_state())


def with_coordinates(raw_df: DataFrame) -> DataFrame:
    """Cast the coordinates to double and add a `located` flag for valid positions."""
    coordinates = F.struct(
        *(to_double(F.col(name)).alias(name) for name in COORDINATE_FIELDS)
    )
    # Use a generator so that Catalyst does not duplicate the casts in every downstream filter.
    typed_df = raw_df.select(
        *raw_df.drop(*COORDINATE_FIELDS).columns, F.inline(F.array(coordinates))
    )
    return typed_df.withColumn(
        "located", is_valid_position(F.col("latitude"), F.col("longitude"))
    )


def located(raw_df: DataFrame) -> DataFrame:
    """Return the listings with a valid position, with coordinates cast to double."""
    return with_coordinates(raw_df).filter("located").drop("located")
