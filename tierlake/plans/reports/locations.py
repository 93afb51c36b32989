"""Exact counts of listings by type and location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.text import standardised
from tierlake.listings import LISTINGS, STATE_COLUMN, UNKNOWN_STATE, with_silver_state
from tierlake.operators.counts import (
    count_by,
    gold_counts,
    measure_order,
    most_frequent,
)
from tierlake.operators.ordering import number_rows
from tierlake.session import materialise
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake

COUNT_COLUMN = LISTINGS.measure
GROUP_KEYS = LISTINGS.group_keys
LOCATION_COLUMNS = ("country", STATE_COLUMN, "city")


def rank_groups(listings: DataFrame) -> DataFrame:
    """Rank all gold groups by descending count and add a running total."""
    counts = gold_counts(with_silver_state(listings), LISTINGS)
    ranked_df = number_rows(
        counts, [], measure_order(COUNT_COLUMN, GROUP_KEYS), amount=COUNT_COLUMN
    )
    return ranked_df.select(
        F.col("position").alias("sort_pos"), *GROUP_KEYS, COUNT_COLUMN, "running_total"
    )


def location_rollup(listings: DataFrame) -> DataFrame:
    """Count listings and distinct ids at city, state, country and world level, by type and overall."""
    levels = [LOCATION_COLUMNS[:depth] for depth in range(len(LOCATION_COLUMNS) + 1)]
    grouping_sets = [*levels, *((*level, "brewery_type") for level in levels)]
    level = (
        F.when(F.grouping("city") == 0, "city")
        .when(F.grouping(STATE_COLUMN) == 0, "state")
        .when(F.grouping("country") == 0, "country")
        .otherwise("world")
    )
    return (
        with_silver_state(listings)
        .groupingSets(grouping_sets, *LOCATION_COLUMNS, "brewery_type")
        .agg(
            level.alias("location_level"),
            (F.grouping("brewery_type") == 1).alias("all_types"),
            F.count("id").alias(COUNT_COLUMN),
            F.count_distinct("id").alias("distinct_ids"),
        )
        .select(
            "location_level",
            "all_types",
            *LOCATION_COLUMNS,
            "brewery_type",
            COUNT_COLUMN,
            "distinct_ids",
        )
    )


def compute_type_mix(listings: DataFrame) -> DataFrame:
    """Compute each brewery type's share of its state and country, and the ratio of the two.

    Totals are aggregated and joined back because a window would process a whole country in one task.
    """
    keys = ["country", STATE_COLUMN, "brewery_type"]
    valid_df = with_silver_state(listings).filter(F.col("id").isNotNull())
    mix_df = counts = materialise(count_by(valid_df, keys, "id", COUNT_COLUMN))
    keys_by_total = {
        "in_state": ("country", STATE_COLUMN),
        "of_type": ("country", "brewery_type"),
        "in_country": ("country",),
    }
    for total_column, key_columns in keys_by_total.items():
        join_key = F.struct(*key_columns).alias("scope")
        totals = counts.groupBy(join_key).agg(F.sum(COUNT_COLUMN).alias(total_column))
        mix_df = mix_df.withColumn("scope", join_key).join(totals, "scope")
    state_share = F.col(COUNT_COLUMN) / F.col("in_state")
    country_share = F.col("of_type") / F.col("in_country")
    return mix_df.select(
        *keys,
        COUNT_COLUMN,
        state_share.alias("state_share"),
        country_share.alias("country_share"),
        (state_share / country_share).alias("concentration"),
    )


def get_top_cities(listings: DataFrame, limit: int = 3) -> DataFrame:
    """Return each state's top cities by listing count, with their most frequent brewery type.

    Spark keeps only `limit` cities per state in each task before it shuffles for the ranking.
    """
    valid_df = with_silver_state(listings).filter(
        F.col("id").isNotNull() & F.col("city").isNotNull()
    )
    leading_type = most_frequent(F.col("brewery_type"), F.col("of_type")).alias(
        "leading_type"
    )
    rank_window = Window.partitionBy("country", STATE_COLUMN).orderBy(
        F.desc(COUNT_COLUMN), "city"
    )
    return (
        count_by(valid_df, GROUP_KEYS, "id", "of_type")
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.sum("of_type").alias(COUNT_COLUMN), leading_type)
        .withColumn("city_rank", F.row_number().over(rank_window))
        .filter(F.col("city_rank") <= limit)
        .select(
            "country", STATE_COLUMN, "city_rank", "city", COUNT_COLUMN, "leading_type"
        )
    )


def count_by_standardised_location(listings: DataFrame) -> DataFrame:
    """Compute gold counts with spelling variants merged, standardising only the distinct raw groups."""
    return (
        gold_counts(listings, LISTINGS)
        .withColumns({key: standardised(F.col(key)) for key in GROUP_KEYS})
        .fillna({STATE_COLUMN: UNKNOWN_STATE})
        .groupBy(*GROUP_KEYS)
        .agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN), F.count("*").alias("spellings"))
    )


def rank_gold_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all type-and-location groups in the brewery listings by count."""
    return rank_groups(read_input(spark, data_dir, "breweries"))


def rollup_counts_by_location(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the location rollup, from city to world level, to gold for drill-down reports."""
    rollup_df = location_rollup(read_input(spark, data_dir, "breweries"))
    return Lake(spark, lake_root).save("gold", "location_rollup", rollup_df).read()


def type_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's distribution of brewery types with its country's."""
    return compute_type_mix(read_input(spark, data_dir, "breweries"))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cities with the most breweries in each state."""
    return get_top_cities(read_input(spark, data_dir, "breweries"))


def counts_by_standard_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by type and location, ignoring differences in case, whitespace and Unicode form."""
    return count_by_standardised_location(read_input(spark, data_dir, "breweries"))
