"""Exact token counts using a two-tier lookup, in one pass and without a shuffle.

A broadcast lookup table holds the token counts of frequent pre-tokens. Each worker encodes and
caches the rest. The table is only an optimisation: its contents do not affect the counts.
"""

from copy import deepcopy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.arrays import HashIndex, sizes_to_offsets, to_byte_buffer, hash_spans
from tierlake.llm.frames import (
    map_texts,
    broadcast_by_value,
    iter_text_slices,
    clean_text_column,
)
from tierlake.llm.pretokens import MAX_CACHED_PRETOKEN_LENGTH, PretokenEncoder

LOOKUP_TABLE_SIZE = 1 << 17
SAMPLE_DOCUMENTS = 2048
MAX_SAMPLED_TEXT_BYTES = 16 << 10
# The scan stops once the sample is full, so a minimum fraction bounds the number of texts read.
MIN_SAMPLE_FRACTION = 0.001


def _hashes(pretokens: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(pretokens)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _encoded_lengths(encoder: PretokenEncoder, pretokens: pa.Array) -> np.ndarray:
    return pc.binary_length(encoder.encode_pieces(pretokens)).to_numpy() // 4


class TokenCounter:
    """Counts tokens using a lookup table of frequent pre-tokens, falling back to the encoder."""

    def __init__(self, encoder: PretokenEncoder, frequent_pretokens: pa.Array) -> None:
        self._encoder = encoder
        self._pieces = frequent_pretokens
        self._index = HashIndex(_hashes(frequent_pretokens))
        self._lengths = _encoded_lengths(deepcopy(encoder), frequent_pretokens).astype(
            np.uint8
        )

    def count(self, texts: pa.Array) -> pa.Array:
        pretokens, offsets = self._encoder.split(texts)
        dict_encoded = pc.dictionary_encode(pretokens)
        distinct = dict_encoded.dictionary
        lengths = np.zeros(len(distinct), np.int64)
        query_indices, table_indices = self._index.matches(_hashes(distinct))
        is_match = pc.equal(
            distinct.take(query_indices), self._pieces.take(table_indices)
        )
        is_match = is_match.to_numpy(zero_copy_only=False)
        lengths[query_indices[is_match]] = self._lengths[table_indices[is_match]]
        miss_indices = np.flatnonzero(lengths == 0)
        lengths[miss_indices] = _encoded_lengths(
            self._encoder, distinct.take(miss_indices)
        )
        return pa.array(
            np.diff(sizes_to_offsets(lengths[dict_encoded.indices.to_numpy()])[offsets])
        )


def _find_frequent_pretokens(
    docs: DataFrame, encoder: PretokenEncoder, table_pieces: int, sample_size: int
) -> pa.Array:
    """Return the most frequent pre-tokens in a sample, using only short texts to bound its size."""
    fraction = min(max(sample_size / max(docs.count(), 1), MIN_SAMPLE_FRACTION), 1.0)
    sample = docs.select(clean_text_column().alias("text")).sample(fraction, seed=0)
    rows = sample.filter(F.octet_length("text") <= MAX_SAMPLED_TEXT_BYTES).take(
        sample_size
    )
    texts = pa.array([row.text for row in rows], pa.string())
    pretokens = [
        encoder.split(texts[text_slice])[0] for text_slice in iter_text_slices(texts)
    ]
    distinct, counts = pc.value_counts(
        pa.chunked_array(pretokens, pa.large_binary())
    ).flatten()
    counts = np.where(
        pc.binary_length(distinct).to_numpy() <= MAX_CACHED_PRETOKEN_LENGTH, counts, 0
    )
    top_indices = np.argsort(-counts, kind="stable")[:table_pieces]
    return distinct.take(top_indices[counts[top_indices] > 1])


def token_count(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    table_pieces: int = LOOKUP_TABLE_SIZE,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> Column:
    """Return a column with the token count of `text`, using a lookup table built from `docs`.

    No special tokens are added, but a special token's string in a text counts as one token. Null
    and empty texts have zero tokens. Rows are counted independently, so ids and duplicates have no
    effect. The table holds at most `table_pieces` pre-tokens, chosen from `sample_size` texts.
    """
    encoder = PretokenEncoder(tokenizer_path)
    frequent_pretokens = _find_frequent_pretokens(
        docs, encoder, table_pieces, sample_size
    )
    broadcast_counter = broadcast_by_value(
        docs.sparkSession, TokenCounter(encoder, frequent_pretokens)
    )
    return map_texts(lambda texts: broadcast_counter.value.count(texts), "long")


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` (see `token_count`) for each text."""
    n_bytes = F.octet_length(clean_text_column()).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(docs, tokenizer_path)}
    )
