"""Document sketches that keep every shingle hash below a threshold, using built-in Spark functions.

Implements FracMinHash (Irber et al., 2022). Every sketch samples the same fraction of shingles, so
its size grows with the text and it supports containment queries, such as a paragraph in a book.
The sketch of a union is the union of the sketches, so they can also be merged by source or corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.frames import evaluate_once
from tierlake.operators.joins import skew_join

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 4


def compute_sketch(
    text: Column, fraction: float = SAMPLE_FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the distinct 63-bit shingle hashes in the lowest `fraction` of the range, ascending.

    A shingle is `shingle_words` lowercased words, or all words if there are fewer. Null and blank
    texts have no shingles, and a very short text may have no hashes below the threshold.
    """
    if not 0 < fraction <= 1 or shingle_words < 1:
        raise ValueError(
            "fraction must be above 0 and at most 1, and shingle_words at least 1"
        )
    max_hash = int(fraction * 2**63) - 1

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, shingle_words)), 1
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0)
    sampled_hashes = F.filter(
        evaluate_once(words, hash_shingles), lambda value: value <= max_hash
    )
    return F.sort_array(F.array_distinct(sampled_hashes))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of the shingles of `part` that also occur in `whole`.

    An empty sketch gives no evidence, so it counts as contained only in another empty sketch.
    """
    intersection_size = F.size(F.array_intersect(part, whole))
    return F.coalesce(
        F.try_divide(intersection_size, F.size(part)),
        (F.size(whole) == 0).cast("double"),
    )


def resemblance(one: Column, other: Column) -> Column:
    """Estimate the Jaccard similarity of two sketches' shingles. Return 1 if both are empty."""
    intersection_size, union_size = (
        F.size(set_op(one, other)) for set_op in (F.array_intersect, F.array_union)
    )
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def merged(one: Column, other: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(one, other))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def sketch_documents(
    docs: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a `sketch` column. It depends only on the row's text, so no shuffle is needed."""
    return docs.withColumn(
        "sketch", compute_sketch(F.col("text"), fraction, shingle_words)
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge sketches by `keys`, returning one row per `hash` because group size is unbounded."""
    hashes = sketches.select(*keys, F.explode_outer("sketch").alias("hash"))
    return hashes.dropna(subset="hash").distinct()


def estimate_containment(sketches: DataFrame, reference: DataFrame) -> DataFrame:
    """Estimate the `containment` of each `doc_id` in the merged sketch `reference`.

    Rows that share an id count as one text. A document with an empty sketch scores 0.
    """
    doc_hashes = sketches.select("doc_id", F.explode_outer("sketch").alias("hash"))
    reference_hashes = reference.select("hash", F.lit(True).alias("known")).distinct()
    match_ratio = F.try_divide(F.count("known"), F.count("hash"))
    hashes_by_doc = skew_join(doc_hashes, reference_hashes, ["hash"], "left").groupBy(
        "doc_id"
    )
    return hashes_by_doc.agg(F.coalesce(match_ratio, F.lit(0.0)).alias("containment"))
