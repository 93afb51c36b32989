"""A self-join of strings on trigram Jaccard similarity, using banded MinHash LSH.

Two strings become a candidate pair only if a whole band of their signatures matches. With the
settings below, that has probability 0.994 at similarity 0.8 and 0.02 at similarity 0.4. A cheap
bitmap filter prunes most spurious candidates and the rest are verified exactly, so there are no
false positives.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.text import jaccard, trigrams
from tierlake.operators.clean import with_column_no_pushdown
from tierlake.operators.counts import total
from tierlake.operators.joins import skew_join
from tierlake.session import materialise, materialise_measured

BANDS = 28
HASHES_PER_BAND = 8
HOT_BUCKET_SIZE = 100
# Hot buckets are split only if their total number of candidate pairs exceeds this limit.
PAIR_BUDGET = 500_000
SIGNATURE_SCHEMA = "grams int, bitmap long, bands array<long>"
# Floating-point tolerance, so that values exactly on a bound are not rejected.
EPSILON = 1e-9


def _compute_signatures(gram_hashes: pa.Array) -> pa.Array:
    """Compute the length, bitmap (one bit per hash) and band keys of each non-empty hash list."""
    values = gram_hashes.flatten().to_numpy().view(np.uint64)
    offsets = gram_hashes.offsets.to_numpy()[:-1] - gram_hashes.offsets[0].as_py()
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (BANDS, HASHES_PER_BAND), np.uint64
    )
    band_keys = np.zeros((len(gram_hashes), BANDS), np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers | np.uint64(1)):
        band_keys[:, band] += np.minimum.reduceat(values * multiplier, offsets)
    bands = pa.FixedSizeListArray.from_arrays(band_keys.view(np.int64).ravel(), BANDS)
    bitmaps = np.bitwise_or.reduceat(np.uint64(1) << (values % np.uint64(64)), offsets)
    return pa.StructArray.from_arrays(
        [
            gram_hashes.value_lengths(),
            bitmaps.view(np.int64),
            bands.cast(pa.list_(pa.int64())),
        ],
        ["grams", "bitmap", "bands"],
    )


def _split_by_rare_trigrams(entries: DataFrame, threshold: float) -> DataFrame:
    """Split buckets by prefix filtering, without losing any matching pair.

    Each string's trigrams are sorted by ascending frequency in its bucket. Two strings that meet
    the threshold share a trigram in their prefixes, and the common trigrams causing skew sort last.
    """
    grams = entries.withColumn("gram", F.explode(trigrams(F.col("text"))))
    frequencies = grams.groupBy("bucket", "gram").count()
    frequency_window = Window.partitionBy("bucket", "block", "text").orderBy(
        "count", "gram"
    )
    prefix_length = F.col("grams") - F.ceil(threshold * F.col("grams") - EPSILON) + 1
    return (
        skew_join(grams, frequencies.hint("merge"), ["bucket", "gram"])
        .withColumn("rarity", F.row_number().over(frequency_window))
        .filter(F.col("rarity") <= prefix_length)
        .withColumn("bucket", F.xxhash64("bucket", "gram"))
        .select(*entries.columns)
    )


def _passes_bitmap_filter(threshold: float) -> Column:
    """Check whether a pair can meet the threshold. Each differing bit is an unshared trigram."""
    min_unshared = F.greatest(
        F.bit_count(F.col("left_bitmap").bitwiseXOR(F.col("right_bitmap"))),
        F.abs(F.col("left_grams") - F.col("right_grams")),
    )
    allowed_unshared = (
        (F.col("left_grams") + F.col("right_grams")) * (1 - threshold) / (1 + threshold)
    )
    return min_unshared <= allowed_unshared + EPSILON


def similar_by_trigrams(
    strings: DataFrame,
    block_cols: Sequence[str],
    text: str,
    threshold: float = 0.8,
    crowded_bucket: int = HOT_BUCKET_SIZE,
    affordable_pairs: int = PAIR_BUDGET,
) -> DataFrame:
    """Return string pairs `left` < `right` in each block with `similarity` of at least `threshold`.

    Null blocking keys match each other. Recall drops for thresholds below 0.8.
    """
    hashes = F.transform(trigrams(F.col("text")), lambda gram: F.xxhash64(gram))
    signatures = materialise(
        strings.select(F.struct(*block_cols).alias("block"), F.col(text).alias("text"))
        .filter(F.length("text") >= 3)
        .distinct()
        .withColumn(
            "signature", F.arrow_udf(_compute_signatures, SIGNATURE_SCHEMA)(hashes)
        )
        .select("block", "text", "signature.*")
    )
    entries = signatures.withColumn("band", F.explode("bands")).select(
        F.xxhash64("block", "band").alias("bucket"), "block", "text", "grams", "bitmap"
    )

    hot_buckets, metrics = materialise_measured(
        entries.groupBy("bucket").count().filter(F.col("count") > crowded_bucket),
        pairs=total(F.pow("count", 2) / 2),
    )
    if metrics["pairs"] > affordable_pairs:
        hot_entries = skew_join(entries, hot_buckets, ["bucket"], "semi")
        split_entries = materialise(_split_by_rare_trigrams(hot_entries, threshold))
        entries = skew_join(entries, hot_buckets, ["bucket"], "anti").unionByName(
            split_entries
        )

    def alias_entries(name: str) -> DataFrame:
        return entries.toDF("bucket", "block", name, f"{name}_grams", f"{name}_bitmap")

    candidates = (
        alias_entries("left")
        .join(alias_entries("right").hint("merge"), ["bucket", "block"])
        .filter(_passes_bitmap_filter(threshold) & (F.col("left") < F.col("right")))
        .select("block.*", "left", "right")
        .distinct()
        .withColumns(
            {f"{name}_set": trigrams(F.col(name)) for name in ("left", "right")}
        )
    )
    return (
        with_column_no_pushdown(
            candidates, "similarity", jaccard(F.col("left_set"), F.col("right_set"))
        )
        .filter(F.col("similarity") >= threshold)
        .drop("left_set", "right_set")
    )
