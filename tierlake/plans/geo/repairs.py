"""Impute and validate states and coordinates using other listings in the same city."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.geo import distance_km, is_valid_latitude
from tierlake.functions.text import folded, is_blank
from tierlake.listings import STATE_COLUMN, UNKNOWN_STATE, located, with_coordinates
from tierlake.operators.cells import POSITION
from tierlake.operators.counts import most_frequent
from tierlake.operators.joins import skew_join
from tierlake.operators.ordering import lower_medians
from tierlake.session import materialise
from tierlake.sources.inputs import read_input

CITY = ("country", STATE_COLUMN, "city")
POSTAL_AREA_LENGTH = 5
MIN_ROWS_FOR_CENTRE = 5
MISPLACED_KM = 100


def recover_states(listings: DataFrame) -> DataFrame:
    """Impute each missing state by majority vote among listings in the same city."""
    city_keys = ["country", "city"]
    rows = listings.select(
        "record_no",
        STATE_COLUMN,
        *(folded(F.col(name)).alias(name) for name in city_keys),
    )
    state_votes = (
        rows.filter(~is_blank(F.col(STATE_COLUMN)))
        .dropna(subset=city_keys)
        .groupBy(*city_keys, STATE_COLUMN)
        .count()
        .groupBy(*city_keys)
        .agg(
            most_frequent(F.col(STATE_COLUMN), F.col("count")).alias("leader"),
            F.sum("count").alias("witnesses"),
            F.max("count").alias("votes"),
        )
    )
    majority_state = F.when(2 * F.col("votes") > F.col("witnesses"), F.col("leader"))
    return (
        skew_join(
            rows.filter(is_blank(F.col(STATE_COLUMN))), state_votes, city_keys, "left"
        )
        .withColumn("filled_state", majority_state.otherwise(UNKNOWN_STATE))
        .select("record_no", "filled_state", "witnesses", "votes")
        .fillna(0)
    )


def _imputation_groups() -> Column:
    """Return a listing's imputation group keys in priority order, omitting keys with a null."""
    postal_area = F.substring("postal_code", 1, POSTAL_AREA_LENGTH)

    def build_group_key(basis: str, area: Column) -> Column:
        is_complete = (
            F.col("country").isNotNull() & F.col("city").isNotNull() & area.isNotNull()
        )
        key = F.struct(
            F.lit(basis).alias("basis"), "country", "city", area.alias("area")
        )
        return F.when(is_complete, key)

    return F.array_compact(
        F.array(
            build_group_key("postal_code", postal_area),
            build_group_key("city", F.col(STATE_COLUMN)),
        )
    )


def estimate_positions(listings: DataFrame) -> DataFrame:
    """Impute missing or invalid coordinates with the postal area median, else the city median."""
    groups = F.posexplode_outer(_imputation_groups()).alias("choice", "group")
    rows = materialise(
        with_coordinates(listings).select("record_no", "located", *POSITION, groups)
    )
    unlocated = rows.filter(~F.col("located")).select("record_no", "choice", "group")
    required_groups = unlocated.select("group").dropna().distinct()
    donors = skew_join(rows.filter("located"), required_groups, ["group"], "semi")
    medians = lower_medians(donors, ["group"], POSITION, "record_no")
    estimate = F.struct("group.basis", F.col("group_size").alias("donors"), *POSITION)
    best_estimate = F.min_by(
        estimate, F.when(F.col("group_size").isNotNull(), F.col("choice"))
    )
    return (
        skew_join(unlocated, medians, ["group"], "left")
        .groupBy("record_no")
        .agg(best_estimate.alias("estimate"))
        .select("record_no", "estimate.*")
        .fillna({"basis": "none", "donors": 0})
    )


def misplaced_positions(listings: DataFrame) -> DataFrame:
    """Return listings far from their city's median position, with the likely cause of the error."""
    rows = (
        located(listings)
        .dropna(subset=list(CITY))
        .select("record_no", *CITY, *POSITION)
    )
    centres = (
        lower_medians(rows, CITY, POSITION, "record_no")
        .filter(F.col("group_size") >= MIN_ROWS_FOR_CENTRE)
        .withColumnsRenamed({name: f"centre_{name}" for name in POSITION})
    )

    def distance_to_centre(lat: Column, lon: Column) -> Column:
        return distance_km(
            lat, lon, F.col("centre_latitude"), F.col("centre_longitude")
        )

    latitude, longitude = map(F.col, POSITION)
    is_swapped = is_valid_latitude(longitude) & (
        distance_to_centre(longitude, latitude) <= MISPLACED_KM
    )
    cause = (
        F.when(is_swapped, "swapped")
        .when(
            distance_to_centre(latitude, -longitude) <= MISPLACED_KM, "longitude_sign"
        )
        .otherwise("other")
    )
    return (
        skew_join(rows, centres, CITY)
        .withColumn("distance_km", distance_to_centre(latitude, longitude))
        .filter(F.col("distance_km") > MISPLACED_KM)
        .select("record_no", "distance_km", cause.alias("likely_cause"))
    )


def fill_unknown_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the directory's missing states to shrink the UNKNOWN partition."""
    return recover_states(read_input(spark, data_dir, "breweries"))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a position for every listing without usable coordinates."""
    return estimate_positions(read_input(spark, data_dir, "breweries"))


def flag_misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listings more than 100 km from their own city."""
    return misplaced_positions(read_input(spark, data_dir, "breweries"))
