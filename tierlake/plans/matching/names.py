"""Fuzzy matching of listings by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.text import folded, name_key
from tierlake.listings import STATE_COLUMN, with_silver_state
from tierlake.operators.clean import with_column_no_pushdown
from tierlake.operators.edit_distance import similar_strings
from tierlake.operators.joins import skew_join
from tierlake.operators.minhash import similar_by_trigrams
from tierlake.session import materialise
from tierlake.sources.inputs import read_input

CITY = ("country", "city")
MIN_KEY_LENGTH = 5
MAX_EDITS = 2
# Split ids that share a name into slices of about this size, each matched in its own task.
IDS_PER_SLICE = 500
# Salt duplicate records because they compress so well that Spark may not detect the skew.
SALT_BUCKETS = 64


def _name_pairs(normalised: DataFrame, max_edits: int) -> DataFrame:
    """Return similar name pairs within each city, including self-pairs for duplicated names."""
    name_counts = materialise(
        normalised.groupBy(*CITY, "key").agg(F.count("*").alias("rows"))
    )
    exact_matches = name_counts.filter(F.col("rows") > 1).select(
        *CITY, "key", "key", F.lit(0)
    )
    return similar_strings(name_counts, CITY, "key", max_edits).union(exact_matches)


def _matching_groups(groups: DataFrame, name_pairs: DataFrame) -> DataFrame:
    """Pair groups with similar names in the same city, excluding pairs with the same id."""
    num_slices = F.ceil(F.count("*") / IDS_PER_SLICE).alias("slices")
    slice_counts = materialise(groups.groupBy(*CITY, "key").agg(num_slices))

    def alias_columns(side: str, df: DataFrame) -> DataFrame:
        renames = {"key": side, "id": f"{side}_id", "group": f"{side}_group"}
        return df.withColumnsRenamed(renames)

    sliced = skew_join(groups, slice_counts, [*CITY, "key"])
    sliced = sliced.withColumn("slice", F.pmod(F.xxhash64("group"), F.col("slices")))
    is_canonical_pair = (F.col("distance") > 0) | (
        F.col("left_group") <= F.col("right_group")
    )
    return (
        name_pairs.join(alias_columns("right", slice_counts), [*CITY, "right"])
        .join(alias_columns("left", groups), [*CITY, "left"])
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .join(alias_columns("right", sliced).hint("merge"), [*CITY, "right", "slice"])
        .filter(
            is_canonical_pair
            & F.coalesce(F.col("left_id") != F.col("right_id"), F.lit(True))
        )
        .select("left_group", "right_group", "distance")
    )


def duplicate_pairs(listings: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Return all same-city listing pairs with different ids and names within `max_edits` edits.

    Names are deduplicated before comparison, and rows without a matching name are filtered out
    early. Rows with the same name and id are collapsed into salted groups to avoid generating
    same-id pairs that would only be discarded.
    """
    normalised = materialise(
        with_column_no_pushdown(listings, "key", name_key(F.col("name")))
        .filter(F.length("key") >= MIN_KEY_LENGTH)
        .select(
            "record_no",
            "id",
            "key",
            *(folded(F.col(name)).alias(name) for name in CITY),
        )
        .dropna(subset=list(CITY))
    )
    name_pairs = _name_pairs(normalised, max_edits)
    paired_names = name_pairs.select(
        *CITY, F.explode(F.array("left", "right")).alias("key")
    )
    candidates = materialise(
        skew_join(normalised, paired_names.distinct(), [*CITY, "key"], "semi")
    ).withColumn("salt", F.pmod(F.xxhash64("record_no"), F.lit(SALT_BUCKETS)))
    group_keys = [*CITY, "key", "id", "salt"]
    groups = materialise(
        candidates.groupBy(*group_keys).agg(F.min("record_no").alias("group"))
    )
    members = skew_join(candidates, groups, group_keys).select("group", "record_no")
    return (
        _matching_groups(groups.drop("salt"), name_pairs)
        .join(members.toDF("left_group", "one"), "left_group")
        .join(members.toDF("right_group", "other"), "right_group")
        .filter(
            (F.col("left_group") != F.col("right_group"))
            | (F.col("one") < F.col("other"))
        )
        .select(
            F.least("one", "other").alias("left_no"),
            F.greatest("one", "other").alias("right_no"),
            F.col("distance").alias("name_distance"),
        )
    )


def similar_names(listings: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pair name keys within each state by trigram similarity. MinHash may miss a few pairs."""
    normalised = with_column_no_pushdown(
        with_silver_state(listings), "key", name_key(F.col("name"))
    )
    pairs = similar_by_trigrams(normalised, [STATE_COLUMN], "key", threshold)
    return pairs.withColumnsRenamed({"left": "left_key", "right": "right_key"})


def find_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates that inflate counts: same city, similar name and different ids."""
    return duplicate_pairs(read_input(spark, data_dir, "breweries"))


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar names within each state to catch duplicates with a missing or misspelt city."""
    return similar_names(read_input(spark, data_dir, "breweries"))
