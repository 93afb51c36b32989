"""Deterministic, size-limited document sampling for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping nulls, other values and conflicting labels."""
    valid = labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
    per_doc = valid.groupBy("doc_id").agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("highest")
    )
    return per_doc.filter(F.col("label") == F.col("highest")).select("doc_id", "label")


def filter_labels_to_corpus(labels: DataFrame, docs: DataFrame) -> DataFrame:
    return labels.join(docs.select("doc_id"), "doc_id", "left_semi")


def sample_by_hash(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return the `size` rows with the lowest `doc_id` hashes, regardless of partitioning.

    Rows are prefiltered with a loose hash threshold; otherwise every task would emit `size` rows.
    """
    id_hash = F.xxhash64("doc_id", F.lit(seed))
    fraction = (2 * size + 100) / max(df.count(), 1)
    candidates = df.filter(id_hash <= (2 * fraction - 1) * 2.0**63)
    return candidates.orderBy(id_hash, "doc_id").limit(size)


def extract_sample_features(
    docs: DataFrame, sample: DataFrame, features: Column
) -> DataFrame:
    """Add text `features` to `sample`, which must be small enough to broadcast.

    If an id has multiple texts, the one with the lowest hash is used.
    """
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = examples.groupBy(*sample.columns).agg(
        F.min_by("text", F.xxhash64("text")).alias("text")
    )
    return texts.select(*sample.columns, features.alias("features"))
