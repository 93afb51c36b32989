"""Score document quality by a weighted k-nearest-neighbour vote over labelled documents.

Documents are compared in a latent semantic space (Deerwester et al., 1990): TF-IDF vectors,
projected onto the leading singular vectors of the labelled set. The terms are words, word shapes
and repetition markers, since low-quality text differs more in form than in topic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tierlake.llm.arrays import sizes_to_offsets, mix64
from tierlake.llm.examples import (
    clean_binary_labels,
    extract_sample_features,
    sample_by_hash,
    filter_labels_to_corpus,
)
from tierlake.llm.frames import map_texts, broadcast_by_value
from tierlake.llm.words import NOT_BLANK, Words, window_hashes

MAX_EXAMPLES = 8_192
DIMENSIONS = 48
NEIGHBOURS = 9
EXAMPLES_PER_BLOCK = 2_048
THRESHOLD = 0.3

WORD_TERMS, SHAPE_TERMS = 512, 254
REPEATED_WORD = WORD_TERMS + SHAPE_TERMS
REPEATED_PHRASE = WORD_TERMS + SHAPE_TERMS + 1
NUM_TERMS = REPEATED_PHRASE + 1
PHRASE_WORDS = 3


def _byte_shape(byte: int) -> int:
    """Map lower-case and non-ASCII bytes to `a`, upper-case to `A`, digits to `0`; keep the rest."""
    character = chr(byte) if byte < 128 else "a"
    shape_matches = {
        "a": character.islower(),
        "A": character.isupper(),
        "0": character.isdigit(),
    }
    return ord(
        next(
            (shape for shape, is_match in shape_matches.items() if is_match), character
        )
    )


_BYTE_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.uint64)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return a matrix of hashed term counts with one row per text."""
    words = Words(texts, NOT_BLANK)
    text_ids, hashes = words.owners, words.hashes
    is_short = (words.ends - words.starts <= 4).astype(np.uint64)
    first_shape = _BYTE_SHAPES[words.raw[words.starts]]
    last_shape = _BYTE_SHAPES[words.raw[words.ends - 1]]
    shapes = first_shape << 16 | last_shape << 8 | is_short
    repeated_word_text_ids = text_ids[1:][
        (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    ngrams = window_hashes(hashes, PHRASE_WORDS)
    valid_starts = np.flatnonzero(
        text_ids[: len(ngrams)] == text_ids[PHRASE_WORDS - 1 :]
    )
    ngrams = np.sort(
        text_ids[valid_starts] << 44 | (ngrams[valid_starts] >> 20).view(np.int64)
    )
    flat_indices = [
        text_ids * NUM_TERMS + (hashes % WORD_TERMS).view(np.int64),
        text_ids * NUM_TERMS
        + WORD_TERMS
        + (mix64(shapes) % SHAPE_TERMS).view(np.int64),
        repeated_word_text_ids * NUM_TERMS + REPEATED_WORD,
        (ngrams[1:][ngrams[1:] == ngrams[:-1]] >> 44) * NUM_TERMS + REPEATED_PHRASE,
    ]
    counts = np.bincount(np.concatenate(flat_indices), minlength=len(texts) * NUM_TERMS)
    return counts.reshape(-1, NUM_TERMS).astype(np.float32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """A latent semantic projection, with the training examples' unit `vectors` and `labels`."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalise((np.sqrt(term_counts(texts)) * self.idf) @ self.axes)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cosine similarities and indices of each query's nearest examples.

        The search is brute force, in blocks. Similarities are ranked to nine decimals and then by
        index, so that floating-point error, which varies with batch shape, does not break ties.
        """
        num_examples = len(self.labels)
        top_k = np.empty((len(queries), 0))
        for start in range(0, num_examples, EXAMPLES_PER_BLOCK):
            sort_keys = (queries * -1e9) @ self.vectors[
                start : start + EXAMPLES_PER_BLOCK
            ].T
            np.rint(sort_keys, out=sort_keys)
            sort_keys *= num_examples
            sort_keys += np.arange(start, start + sort_keys.shape[1])
            sort_keys.partition(min(self.neighbours, sort_keys.shape[1]) - 1)
            top_k = np.sort(np.hstack([top_k, sort_keys[:, : self.neighbours]]))[
                :, : self.neighbours
            ]
        distances, indices = np.divmod(top_k.astype(np.int64), max(num_examples, 1))
        return distances / -1e9, indices

    def scores(self, texts: pa.Array) -> pa.Array:
        similarities, indices = self.nearest(self.embed(texts))
        weights = np.maximum(similarities, 0)
        weighted_votes = (weights * self.labels[indices]).sum(axis=1)
        total_weight = weights.sum(axis=1)
        default_scores = np.full(
            len(texts), self.labels.mean() if len(self.labels) else 0.5
        )
        return pa.array(
            np.divide(
                weighted_votes, total_weight, out=default_scores, where=total_weight > 0
            )
        )


def _term_counts_to_arrow(texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_offsets([NUM_TERMS] * len(texts)), term_counts(texts).ravel()
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_components: int = DIMENSIONS,
    num_neighbours: int = NEIGHBOURS,
) -> QualityModel:
    """Fit a model on at most `max_examples` documents whose `quality` in `labels` is 0 or 1.

    `max_examples` also limits how much data is collected and broadcast. Labels that are null,
    conflicting or have no matching document are ignored, and duplicate labels count once.
    """
    sampled_labels = sample_by_hash(
        filter_labels_to_corpus(clean_binary_labels(labels, "quality"), docs),
        max_examples,
    )
    examples = extract_sample_features(
        docs, sampled_labels, map_texts(_term_counts_to_arrow, "array<float>")
    ).toArrow()
    return _fit_examples(examples, num_components, num_neighbours)


def _fit_examples(
    examples: pa.Table, num_components: int, num_neighbours: int
) -> QualityModel:
    order = np.argsort(examples["doc_id"].to_numpy())
    rows = [row.values.to_numpy() for row in examples["features"]]
    # Convert the counts to unit vectors in place to save driver memory.
    matrix = np.array([rows[index] for index in order], np.float32).reshape(
        -1, NUM_TERMS
    )
    idf = 1 + np.log((1 + len(matrix)) / (1 + np.count_nonzero(matrix, axis=0)))
    np.sqrt(matrix, out=matrix)
    matrix *= idf
    matrix /= np.sqrt(np.maximum(np.vecdot(matrix, matrix), 1e-12))[:, None]
    _, eigenvectors = np.linalg.eigh((matrix.T @ matrix).astype(np.float64))
    components = eigenvectors[:, ::-1][:, : min(num_components, len(matrix))].astype(
        np.float32
    )
    labels = examples["label"].to_numpy()[order].astype(np.float64)
    return QualityModel(
        idf,
        components,
        _l2_normalise((matrix @ components).astype(np.float64)),
        labels,
        num_neighbours,
    )


def _score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = broadcast_by_value(docs.sparkSession, model)
    return map_texts(lambda texts: broadcast_model.value.scores(texts), "double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`: the cosine-weighted fraction of each text's nearest examples labelled positive.

    The score depends only on the text and needs no shuffle. Ties between examples go to the lower
    id. A text that is similar to no example, such as a null or empty one, scores the overall
    fraction of positive examples, or 0.5 if there are no examples.
    """
    return docs.withColumn("score", _score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of `docs` whose score from `score_quality` would be at least `threshold`."""
    return docs.filter(_score(docs, model) >= threshold)
