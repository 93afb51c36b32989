"""Normalise phone numbers, URLs and street addresses for matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions import addresses
from tierlake.functions.contacts import contact_status, phone_digits, website_host
from tierlake.functions.text import folded, is_blank
from tierlake.operators.clean import with_column_no_pushdown
from tierlake.operators.joins import skew_join
from tierlake.session import materialise, repartition_small_scan
from tierlake.sources.inputs import read_input


def clean_contacts(listings: DataFrame) -> DataFrame:
    """Extract phone digits and website hosts, flagging each as ok, missing or invalid."""
    cleaned = listings.withColumns(
        {
            "phone_digits": phone_digits(F.col("phone")),
            "website_host": website_host(F.col("website_url")),
        }
    )
    return cleaned.select(
        "record_no",
        "phone_digits",
        contact_status(F.col("phone"), F.col("phone_digits")).alias("phone_status"),
        "website_host",
        contact_status(F.col("website_url"), F.col("website_host")).alias(
            "website_status"
        ),
    )


def shared_hosts(listings: DataFrame) -> DataFrame:
    """Return website hosts shared by at least two ids across at least two cities."""
    country, city = F.col("country"), F.col("city")
    city_key = F.when(country.isNotNull() & city.isNotNull(), F.struct(country, city))
    return (
        with_column_no_pushdown(
            listings, "website_host", website_host(F.col("website_url"))
        )
        .dropna(subset=["id", "website_host"])
        .withColumns({"country": folded(country), "city": folded(city)})
        .groupBy("website_host")
        .agg(
            F.count_distinct("id").alias("listings"),
            F.count_distinct(city_key).alias("cities"),
            F.count_distinct(country).alias("countries"),
        )
        .filter((F.col("listings") >= 2) & (F.col("cities") >= 2))
    )


def standardise_addresses(
    listings: DataFrame, keep: Sequence[str] = ("record_no",)
) -> DataFrame:
    """Parse each address into house number, street and unit, and build a match key.

    The street line is `address_1`, or `street` if that is blank; a unit may be on any line. The
    key needs country, city, street and house number, but not the unit, which listings often omit.
    """
    line = F.when(is_blank(F.col("address_1")), F.col("street")).otherwise(
        F.col("address_1")
    )
    normalised = F.struct(
        addresses.remove_unit(addresses.normalise_address_line(line)).alias(
            "street_line"
        ),
        addresses.normalise_address_line(
            F.concat_ws(" / ", line, "address_2", "address_3")
        ).alias("all_lines"),
    )
    parts = F.struct(
        addresses.extract_house_number(F.col("tidied.street_line")).alias(
            "house_number"
        ),
        addresses.extract_street(F.col("tidied.street_line")).alias("street_name"),
        addresses.extract_unit(F.col("tidied.all_lines")).alias("unit"),
    )
    parsed = with_column_no_pushdown(
        with_column_no_pushdown(listings, "tidied", normalised), "address", parts
    )

    house_number = F.col("address.house_number")
    street_name = F.col("address.street_name")
    status = (
        F.when(is_blank(line), "missing")
        .when(street_name.isNull(), "no_street")
        .when(house_number.isNull(), "no_house_number")
        .otherwise("ok")
    )
    country = folded(F.col("country"))
    city = folded(F.col("city"))
    sep = F.lit("|")
    key = F.concat(country, sep, city, sep, street_name, sep, house_number)
    return parsed.select(
        *keep, "address.*", status.alias("address_status"), key.alias("address_key")
    )


def shared_addresses(listings: DataFrame) -> DataFrame:
    """Return listings whose address is shared by multiple ids, with the distinct id count."""
    listing_addresses = materialise(
        standardise_addresses(listings, keep=["record_no", "id"])
        .select("record_no", "id", "address_key", "unit")
        .dropna(subset=["id", "address_key"])
    )
    shared_keys = (
        listing_addresses.groupBy("address_key")
        .agg(F.count_distinct("id").alias("ids_at_address"))
        .filter(F.col("ids_at_address") > 1)
    )
    return skew_join(listing_addresses, shared_keys, ["address_key"])


def normalise_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the directory's phone numbers and URLs, and flag missing or invalid values."""
    return clean_contacts(read_input(spark, data_dir, "breweries"))


def chains_by_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains and shared platforms by website host."""
    return shared_hosts(read_input(spark, data_dir, "breweries"))


def standardise_street_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the directory's address lines so that listings can be matched by address."""
    return standardise_addresses(
        repartition_small_scan(read_input(spark, data_dir, "breweries"))
    )


def find_shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that share an address, such as renamed duplicates or successor businesses."""
    return shared_addresses(
        repartition_small_scan(read_input(spark, data_dir, "breweries"))
    )
