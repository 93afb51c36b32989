"""Resolve records and ids that refer to the same business."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.contacts import phone_digits, site_key
from tierlake.listings import FIELDS, LISTINGS, with_silver_state
from tierlake.operators.changes import is_delete, latest_changes
from tierlake.operators.graphs import connected_components, resolve_pointers
from tierlake.operators.joins import skew_join
from tierlake.session import materialise
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake


def listing_clusters(listings: DataFrame) -> DataFrame:
    """Cluster records that are transitively linked by id, phone number or URL.

    Each record gets an edge only to the first record with the same key, not to every match. A
    cluster's survivor is its most complete record, with ties broken in favour of the latest.
    """
    keys = F.array("id", phone_digits(F.col("phone")), site_key(F.col("website_url")))
    completeness = F.array_size(F.array_compact(F.array(*FIELDS)))
    records = materialise(
        listings.select("record_no", keys.alias("keys"), completeness.alias("filled"))
    )

    record_keys = records.select(
        "record_no", F.posexplode("keys").alias("kind", "key")
    ).dropna()
    shared_keys = (
        record_keys.groupBy("kind", "key")
        .agg(F.min("record_no").alias("first"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    edges = skew_join(record_keys, shared_keys, ["kind", "key"]).select(
        "record_no", "first"
    )
    components = connected_components(edges).withColumnRenamed("node", "record_no")
    clustered = records.join(components, "record_no", "left").select(
        "record_no", "filled", F.coalesce("component", "record_no").alias("cluster_no")
    )
    clusters = clustered.groupBy("cluster_no").agg(
        F.count("*").alias("cluster_size"),
        F.max(F.struct("filled", "record_no")).alias("best"),
    )
    is_survivor = (F.col("record_no") == F.col("best.record_no")).alias("is_survivor")
    return skew_join(clustered, clusters, ["cluster_no"]).select(
        "record_no", "cluster_no", "cluster_size", is_survivor
    )


def business_counts(listings: DataFrame) -> DataFrame:
    """Return the gold listing count and the number of cluster survivors for each group."""
    return (
        with_silver_state(listings)
        .join(listing_clusters(listings), "record_no")
        .groupBy(*LISTINGS.group_keys)
        .agg(
            F.count("id").alias(LISTINGS.measure),
            F.count_if("is_survivor").alias("businesses"),
        )
    )


def merge_targets(changes: DataFrame) -> DataFrame:
    """Resolve each merged id to its final target and outcome (live, deleted or loop)."""
    deletes = materialise(latest_changes(changes, "merged_into").filter(is_delete()))
    is_merge = F.col("merged_into").isNotNull()
    merges = deletes.filter(is_merge).select("id", "merged_into").toDF("node", "target")
    deleted_ids = (
        deletes.filter(~is_merge).select("id", F.lit("deleted")).toDF("target", "fate")
    )
    outcome = F.when(F.col("target").isNull(), "loop").otherwise(
        F.coalesce("fate", F.lit("live"))
    )
    return skew_join(resolve_pointers(merges), deleted_ids, ["target"], "left").select(
        F.col("node").alias("id"),
        F.col("target").alias("final_id"),
        F.col("hops").cast("int"),
        outcome.alias("outcome"),
    )


def cluster_duplicate_listings(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Cluster listings by business and save the survivors as a deduplicated silver table."""
    listings = read_input(spark, data_dir, "breweries")
    lake = Lake(spark, lake_root)
    clusters = lake.save(
        "silver", "listing_clusters", listing_clusters(listings)
    ).read()
    survivors = listings.join(clusters.filter("is_survivor"), "record_no", "semi")
    lake.save("silver", "deduplicated_listings", survivors)
    return clusters


def count_distinct_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing counts with deduplicated business counts by type and location."""
    return business_counts(read_input(spark, data_dir, "breweries"))


def resolve_merged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow merge chains to map every merged id to its final target."""
    return merge_targets(read_input(spark, data_dir, "brewery_changes"))
