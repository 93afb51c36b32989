"""Toxicity classifier trained on confirmed toxic and unlabelled documents, with no negative labels.

Training minimises the non-negative positive-unlabelled (nnPU) risk (Kiryo et al., NeurIPS 2017).
Given class prior p, the negative-class risk is the loss of classifying unlabelled examples as
negative, minus p times the loss of classifying positives as negative. The true risk cannot be below
zero, so a negative estimate indicates overfitting and is clamped to zero. This also holds for any
subset, so examples are stratified by feature count and each stratum is clamped separately, which
stops one stratum from masking overfitting in another.

The model is a logistic regression. Its binary features indicate whether a word or word prefix
occurs in a text, and whether it repeats; prefixes generalise to unseen inflections. Weights are
non-negative, so benign text cannot dilute a toxic passage.

A small positive set covers only part of the toxic vocabulary, so a second training pass minimises
the same risk with the unlabelled examples flagged by the first model added as pseudo-positives.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    mix64,
    ragged_indices,
    hash_spans,
)
from tierlake.llm.examples import (
    clean_binary_labels,
    extract_sample_features,
    sample_by_hash,
    filter_labels_to_corpus,
)
from tierlake.llm.frames import map_texts, broadcast_by_value
from tierlake.llm.words import Words
from tierlake.session import materialise_measured, create_local_dataframe

MAX_POSITIVES = 4_000
MAX_UNLABELLED = 20_000
PREFIX_BYTES = (4, 5, 6, 7)
# Selected features must reach this estimated precision and pass a G-test at the 1% level.
MIN_PRECISION = 0.7
MIN_SIGNIFICANCE = 6.63
STEPS = 300
LEARNING_RATE = 0.2
WEIGHT_DECAY = 0.01
# A feature is a term hash, with this bit set if the term must occur more than once.
REPEAT_SALT = np.uint64(1)


def _hash_word_prefixes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's dictionary code, and the word and prefix hashes per code (0 if absent)."""
    codes, word_indices = words.distinct
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    columns = [words.hashes[word_indices]]
    for prefix_length in PREFIX_BYTES:
        prefix_hashes = mix64(
            hash_spans(words.data, starts, np.minimum(starts + prefix_length, ends))
        )
        columns.append(prefix_hashes * (starts + prefix_length < ends))
    return codes, np.column_stack(columns) & ~REPEAT_SALT


def _count_pairs(texts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(texts << 32 | values, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _extract_features(texts: pa.Array) -> pa.Array:
    """Return the list of hashed features for each text."""
    words = Words(texts)
    codes, term_hashes = _hash_word_prefixes(words)
    terms, term_indices = np.unique(term_hashes, return_inverse=True)
    rows, term_indices, counts = _count_pairs(
        words.owners[:, None], term_indices.reshape(term_hashes.shape)[codes]
    )
    pair_indices, repeat_bits = ragged_indices(
        np.minimum(counts, 2) * (terms[term_indices] != 0)
    )
    offsets = sizes_to_offsets(np.bincount(rows[pair_indices], minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets, terms[term_indices[pair_indices]].view(np.int64) | repeat_bits
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a text's log odds are `bias` plus the `weights` of its active `features`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _terms(self) -> HashIndex:
        return HashIndex(self.features & ~REPEAT_SALT)

    def scores(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        codes, term_hashes = _hash_word_prefixes(words)
        match_positions, feature_indices = self._terms.matches(term_hashes.ravel())
        offsets = match_positions.searchsorted(
            np.arange(len(term_hashes) + 1) * term_hashes.shape[1]
        )
        word_indices, match_indices = ragged_indices(np.diff(offsets)[codes])
        feature_indices = feature_indices[offsets[codes[word_indices]] + match_indices]
        rows, feature_indices, counts = _count_pairs(
            words.owners[word_indices], feature_indices
        )
        weights = self.weights[feature_indices] * (
            counts > (self.features[feature_indices] & REPEAT_SALT)
        )
        return pa.array(_sigmoid(self.bias + np.bincount(rows, weights, len(texts))))


def risk_gradient(
    logits: np.ndarray, is_positive: np.ndarray, strata: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the nnPU risk under logistic loss with respect to each logit."""
    positive_weights = np.where(is_positive, prior / is_positive.sum(), 0.0)
    negative_weights = np.where(
        is_positive, -positive_weights, 1 / (~is_positive).sum()
    )
    negative_risks = np.bincount(strata, negative_weights * np.logaddexp(0, logits))
    probabilities = _sigmoid(logits)
    return (
        positive_weights * (probabilities - 1)
        + negative_weights * probabilities * (negative_risks > 0)[strata]
    )


def _minimise_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    n_features: int,
    is_positive: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with Adam on a sparse feature matrix with ones at (`rows`, `columns`)."""
    params = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)
    decay = WEIGHT_DECAY * prior / is_positive.sum()
    _, strata = np.frexp(np.bincount(rows, minlength=len(is_positive)))
    for step in range(1, STEPS + 1):
        logits = params[-1] + np.bincount(rows, params[columns], len(is_positive))
        logit_gradient = risk_gradient(logits, is_positive, strata, prior)
        weight_gradient = (
            np.bincount(columns, logit_gradient[rows], n_features) + decay * params[:-1]
        )
        gradient = np.append(weight_gradient, logit_gradient.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params -= LEARNING_RATE * (1 - step / STEPS) * update
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _select_features(
    examples: DataFrame, n_positives: int, n_unlabelled: int, prior: float
) -> np.ndarray:
    """Select features significantly more frequent in positive than in unlabelled examples."""
    counts = (
        examples.select("is_positive", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count_if("is_positive").alias("toxic"), F.count("*").alias("both"))
    )
    positive_count = F.col("toxic")
    unlabelled_count = F.col("both") - F.col("toxic")

    def g_test_term(observed: Column, sample_size: int) -> Column:
        expected = F.col("both") * sample_size / (n_positives + n_unlabelled)
        return F.coalesce(2 * observed * F.log(observed / expected), F.lit(0.0))

    selected_features = (
        counts.filter(
            prior * positive_count / n_positives
            >= MIN_PRECISION * unlabelled_count / n_unlabelled
        )
        .withColumn(
            "significance",
            g_test_term(positive_count, n_positives)
            + g_test_term(unlabelled_count, n_unlabelled),
        )
        .filter(F.col("significance") >= MIN_SIGNIFICANCE)
        .select("feature")
        .toArrow()
    )
    return np.sort(selected_features["feature"].to_numpy()).view(np.uint64)


def _fit_examples(
    examples: DataFrame, n_positives: int, n_unlabelled: int, prior: float
) -> tuple[ToxicityModel, list[int]]:
    """Fit a model and return it with the IDs it predicts as toxic, excluding known positives."""
    selected_features = _select_features(examples, n_positives, n_unlabelled, prior)
    feature_index = HashIndex(selected_features)

    @F.arrow_udf("array<int>")
    def to_feature_indices(features: pa.Array) -> pa.Array:
        match_positions, columns = feature_index.matches(
            features.flatten().to_numpy().view(np.uint64)
        )
        offsets = match_positions.searchsorted(
            sizes_to_offsets(features.value_lengths().to_numpy())
        )
        return pa.ListArray.from_arrays(offsets, columns)

    table = examples.withColumn("features", to_feature_indices("features")).toArrow()
    table = table.sort_by([("is_positive", "ascending"), ("doc_id", "ascending")])
    features = table["features"].combine_chunks()
    rows = features.value_parent_indices().to_numpy()
    columns = features.flatten().to_numpy()
    doc_ids = table["doc_id"].to_numpy()
    is_positive = table["is_positive"].to_numpy()
    weights, bias = _minimise_risk(
        rows, columns, len(selected_features), is_positive, prior
    )
    logits = bias + np.bincount(rows, weights[columns], len(doc_ids))
    pseudo_positive_ids = np.setdiff1d(doc_ids[logits > 0], doc_ids[is_positive])
    return ToxicityModel(selected_features, weights, bias), pseudo_positive_ids.tolist()


def fit_toxicity(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Fit a model on the `doc_id`s in `positives`, where `prior` is the toxic fraction of `docs`.

    Training samples at most `max_positives` confirmed and `max_unlabelled` arbitrary documents, and
    uses every feature that passes the significance test, with no cap. Null and unknown IDs are
    ignored, and duplicates count once. With no training examples, the model predicts the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    positive_sample = sample_by_hash(
        filter_labels_to_corpus(positives.select("doc_id").distinct(), docs),
        max_positives,
    )
    unlabelled_sample = sample_by_hash(
        docs.select("doc_id").dropna().distinct(), max_unlabelled
    )
    sample = positive_sample.withColumn("is_positive", F.lit(True))
    sample = sample.union(unlabelled_sample.withColumn("is_positive", F.lit(False)))
    examples, metrics = materialise_measured(
        extract_sample_features(
            docs, sample, map_texts(_extract_features, "array<long>")
        ),
        positives=F.count_if("is_positive"),
        unlabelled=F.count_if(~F.col("is_positive")),
    )
    n_positives = metrics["positives"]
    n_unlabelled = metrics["unlabelled"]
    if not n_positives or not n_unlabelled:
        return ToxicityModel(np.uint64([]), np.zeros(0), np.log(prior / (1 - prior)))
    model, pseudo_positive_ids = _fit_examples(
        examples, n_positives, n_unlabelled, prior
    )
    if not pseudo_positive_ids:
        return model
    ids_df = create_local_dataframe(
        docs.sparkSession,
        list(zip(pseudo_positive_ids)),
        examples.select("doc_id").schema,
    )
    pseudo_positives = examples.join(F.broadcast(ids_df), "doc_id", "left_semi")
    augmented_examples = examples.unionByName(
        pseudo_positives.withColumn("is_positive", F.lit(True))
    )
    model, _ = _fit_examples(
        augmented_examples, n_positives + len(pseudo_positive_ids), n_unlabelled, prior
    )
    return model


def fit_toxicity_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model using rows with `toxic` = 1 as positives. Other labels only inform the prior."""
    clean_labels = clean_binary_labels(labels, "toxic")
    prior = clean_labels.agg(F.avg("label")).first()[0] or 0.0
    return fit_toxicity(docs, clean_labels.filter(F.col("label") == 1), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with each text's toxicity probability, without a shuffle.

    The score depends only on the text. Null or empty text scores like text with no toxic terms.
    """
    broadcast_model = broadcast_by_value(docs.sparkSession, model)
    return docs.withColumn(
        "score", map_texts(lambda texts: broadcast_model.value.scores(texts), "double")
    )
