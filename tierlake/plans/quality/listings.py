"""Data quality checks on decoded listings before they are loaded into silver."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.geo import is_valid_latitude, is_valid_longitude
from tierlake.functions.numbers import to_double
from tierlake.functions.text import is_blank
from tierlake.listings import FIELDS, STATE_COLUMN, silver_state
from tierlake.operators.quality import (
    violated_rules,
    profile,
    rule_results,
    with_duplicate_flag,
)
from tierlake.operators.sampling import stratified_sample
from tierlake.session import materialise
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake


def _with_degrees(listings: DataFrame) -> DataFrame:
    """Cast coordinates to doubles as `east` and `north`, flagging failed casts in `not_numeric`."""
    lon_cast_failed = F.col("longitude").isNotNull() & F.col("east").isNull()
    lat_cast_failed = F.col("latitude").isNotNull() & F.col("north").isNull()
    return listings.withColumns(
        {"east": to_double(F.col("longitude")), "north": to_double(F.col("latitude"))}
    ).withColumn("not_numeric", lon_cast_failed | lat_cast_failed)


def _out_of_range() -> Column:
    return ~is_valid_latitude(F.col("north")) | ~is_valid_longitude(F.col("east"))


def listing_rules() -> dict[str, Column]:
    """Map each listing quality rule to a predicate that is true when the rule is violated."""
    return {
        "id_null": F.col("id").isNull(),
        "id_repeated": F.col("id_repeats"),
        "type_blank": is_blank(F.col("brewery_type")),
        "city_blank": is_blank(F.col("city")),
        "state_blank": is_blank(F.col(STATE_COLUMN)),
        "coordinate_not_numeric": F.col("not_numeric"),
        "coordinate_half_missing": F.col("longitude").isNull()
        != F.col("latitude").isNull(),
        "coordinate_out_of_range": _out_of_range(),
        "state_mismatch": ~F.col("state").eqNullSafe(F.col(STATE_COLUMN)),
    }


def check_listings(listings: DataFrame, lake: Lake) -> DataFrame:
    """Write each rule's result to `audit/silver_checks` and its rows to `audit/rule_violations`."""
    rules = listing_rules()
    prepared = _with_degrees(with_duplicate_flag(listings, "id", "id_repeats"))
    checked = materialise(
        prepared.select("record_no", violated_rules(rules).alias("broken"))
    )
    violations = checked.select(F.explode("broken").alias("rule_name"), "record_no")
    lake.report("rule_violations", violations)
    results = rule_results(checked, "broken", list(rules))
    return lake.report("silver_checks", results, logging.INFO).read()


def validate_coordinates(listings: DataFrame) -> DataFrame:
    """Return each listing's coordinates as doubles, with the first failed check or `ok`."""
    lon, lat = F.col("east"), F.col("north")
    verdict = (
        F.when(F.col("not_numeric"), "not_numeric")
        .when(lon.isNull() & lat.isNull(), "missing")
        .when(lon.isNull() | lat.isNull(), "half_missing")
        .when(_out_of_range(), "out_of_range")
        .when((lon == 0) & (lat == 0), "zero_point")
        .otherwise("ok")
        .alias("verdict")
    )
    return _with_degrees(listings).select(
        "record_no", "id", lon.alias("longitude"), lat.alias("latitude"), verdict
    )


def state_sample(
    listings: DataFrame, one_in_n: int = 50, min_rows: int = 5, seed: int = 0
) -> DataFrame:
    """Sample 1/`one_in_n` of each state's rows, rounded up and at least `min_rows` if available."""

    def sample_size(row_count: Column) -> Column:
        return F.greatest(F.ceil(row_count / one_in_n), F.lit(min_rows))

    states = listings.select("record_no", silver_state())
    return stratified_sample(states, [STATE_COLUMN], "record_no", sample_size, seed)


def check_silver_quality(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count violations of each quality rule in the brewery listings."""
    return check_listings(
        read_input(spark, data_dir, "breweries"), Lake(spark, lake_root)
    )


def audit_coordinate_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and validate listing coordinates. A strict `refine` fails on `not_numeric` rows."""
    return validate_coordinates(read_input(spark, data_dir, "breweries"))


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field: null, blank and distinct counts, lengths and most frequent value."""
    return profile(read_input(spark, data_dir, "breweries"), FIELDS)


def sample_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible per-state sample for manual review, with sampling weights."""
    return state_sample(read_input(spark, data_dir, "breweries"))
