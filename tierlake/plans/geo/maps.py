"""Density maps, neighbours, districts and territories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.listings import LISTINGS, located
from tierlake.operators.cells import DEFAULT_SPLIT_THRESHOLDS, POSITION, SplitThresholds
from tierlake.operators.counts import total
from tierlake.operators.density import density_clusters
from tierlake.operators.joins import skew_join
from tierlake.operators.neighbours import count_distinct_within, nearest_neighbours
from tierlake.operators.territories import place_hubs
from tierlake.session import materialise
from tierlake.sources.inputs import read_input

CELLS_PER_DEGREE = (1, 8, 64)


def grid_counts(
    points: DataFrame, zoom_levels: Sequence[int] = CELLS_PER_DEGREE
) -> DataFrame:
    """Count listings and distinct types in each non-empty grid cell, at each zoom level."""
    zoom = F.col("cells_per_degree")
    return (
        points.filter(F.col("id").isNotNull())
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            zoom,
            F.floor(F.col("longitude") * zoom).cast("int").alias("cell_x"),
            F.floor(F.col("latitude") * zoom).cast("int").alias("cell_y"),
        )
        .agg(
            F.count("*").alias(LISTINGS.measure),
            F.count_distinct("brewery_type").alias("type_count"),
        )
    )


def competitors(
    points: DataFrame,
    radius_km: float,
    thresholds: SplitThresholds = DEFAULT_SPLIT_THRESHOLDS,
) -> DataFrame:
    """Count the other distinct ids within the radius of each listing, overall and of the same type.

    Each listing is exploded into an all-types market and a market for its own type, so a single
    radius search produces both counts.
    """
    market, all_types = F.col("market"), "all"
    markets = F.array_compact(
        F.array(F.lit(all_types), F.concat(F.lit("type "), "brewery_type"))
    )
    rows = materialise(
        points.select(
            "record_no",
            F.col("id").alias("member"),
            *POSITION,
            F.explode(markets).alias("market")
        )
    )
    has_id = F.col("member").isNotNull()
    nearby_counts = count_distinct_within(
        rows, rows.filter(has_id), radius_km, ["market"], thresholds
    )
    competitor_count = F.col("members") - has_id.cast("int")
    return (
        skew_join(rows, nearby_counts, [*POSITION, "market"], "left")
        .groupBy("record_no")
        .agg(
            total(F.when(market == all_types, competitor_count)).alias("competitors"),
            total(F.when(market != all_types, competitor_count)).alias(
                "same_type_competitors"
            ),
        )
    )


def _located_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return located(read_input(spark, data_dir, "breweries"))


def map_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries in grid cells at three zoom levels, for density maps."""
    return grid_counts(_located_listings(spark, data_dir))


def nearest_breweries(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find each located listing's nearest neighbours with a different id, at any distance."""
    return nearest_neighbours(
        _located_listings(spark, data_dir), "record_no", "id", count
    )


def count_nearby_competitors(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Count the other breweries within a kilometre of each located listing."""
    return competitors(_located_listings(spark, data_dir), radius_km)


def find_brewery_districts(
    spark: SparkSession, data_dir: str, radius_km: float = 0.5, min_rows: int = 4
) -> DataFrame:
    """Find dense districts from coordinates alone, regardless of city and state borders."""
    points = _located_listings(spark, data_dir)
    districts = density_clusters(points, "record_no", radius_km, min_rows)
    return districts.withColumnRenamed("cluster", "district_no")


def place_regional_hubs(
    spark: SparkSession, data_dir: str, hubs: int = 20
) -> DataFrame:
    """Cluster the located listings into compact territories, each around a distribution hub."""
    return place_hubs(_located_listings(spark, data_dir), "record_no", hubs)
