"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each task slides windows of the
same lengths over its documents and verifies every match word by word, so hash collisions cannot
cause false positives. Documents are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.arrays import HashIndex, sizes_to_offsets, ragged_indices
from tierlake.llm.frames import (
    map_texts,
    broadcast_by_value,
    unique_column_name,
    clean_text_column,
)
from tierlake.llm.words import Words, window_hashes
from tierlake.operators.ordering import number_rows
from tierlake.session import materialise

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast. The resulting index is about eight times as large.
BROADCAST_BYTES = 8 << 20
SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"


@dataclass(frozen=True)
class _WindowIndex:
    """Index of distinct windows of one length, with their start positions and containing items."""

    length: int
    index: HashIndex
    first_words: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    def items_with(self, windows: np.ndarray) -> np.ndarray:
        parents, offsets = ragged_indices(
            self.item_bounds[windows + 1] - self.item_bounds[windows]
        )
        return self.items[self.item_bounds[windows][parents] + offsets]


class _BenchmarkIndex:
    """Lookup index over the word windows in a table of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = Words(items["text"].combine_chunks())
        self._item_ids = items["item_id"].combine_chunks()
        self._spellings = words.spellings(np.arange(len(words)))
        lengths = np.minimum(words.counts, window_words)
        self._windows = [
            self._gather(words, np.flatnonzero(lengths == length), int(length))
            for length in np.unique(lengths[lengths > 0])
        ]

    def _same(
        self, words: Words, text_pos: np.ndarray, benchmark_pos: np.ndarray, length: int
    ) -> np.ndarray:
        """Check whether windows at the given positions in `words` and the benchmark are equal."""
        text_pos, benchmark_pos = (
            np.add.outer(pos, np.arange(length)).ravel()
            for pos in (text_pos, benchmark_pos)
        )
        equal = pc.equal(words.spellings(text_pos), self._spellings.take(benchmark_pos))
        return equal.to_numpy(zero_copy_only=False).reshape(-1, length).all(axis=1)

    def _gather(self, words: Words, items: np.ndarray, length: int) -> _WindowIndex:
        parents, offsets = ragged_indices(words.counts[items] - length + 1)
        starts = words.bounds[items[parents]] + offsets
        hashes = window_hashes(words.hashes, length)[starts]
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        is_new = np.ones(len(starts), bool)
        repeats = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        is_new[repeats] = ~self._same(
            words, starts[repeats], starts[repeats - 1], length
        )
        bounds = np.append(np.flatnonzero(is_new), len(starts))
        columns = (starts[is_new], bounds, words.owners[starts])
        return _WindowIndex(
            length, HashIndex(hashes[is_new]), *(np.int32(col) for col in columns)
        )

    def _hits(
        self, words: Words, windows: _WindowIndex
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions (ascending) and window ids of verified matches in `words`."""
        starts, window_ids = windows.index.matches(
            window_hashes(words.hashes, windows.length)
        )
        is_match = words.owners[starts] == words.owners[starts + windows.length - 1]
        is_match &= self._same(
            words, starts, windows.first_words[window_ids], windows.length
        )
        return starts[is_match], window_ids[is_match]

    def scan(self, texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        """Find benchmark matches in `texts` and merge in `previous_spans` from other shards."""
        words = Words(texts)
        flat_spans = previous_spans.flatten()
        text_offsets = words.bounds[pc.list_parent_indices(previous_spans).to_numpy()]
        starts = [text_offsets + flat_spans.field("first_word").to_numpy()]
        ends = [starts[0] + flat_spans.field("n_words").to_numpy()]
        items = [np.empty(0, np.int32)] * len(texts)
        for windows in self._windows:
            match_starts, window_ids = self._hits(words, windows)
            starts.append(match_starts)
            ends.append(match_starts + windows.length)
            bounds = match_starts.searchsorted(words.bounds)
            for row in np.flatnonzero(np.diff(bounds)):
                row_windows = np.unique(window_ids[bounds[row] : bounds[row + 1]])
                items[row] = np.union1d(items[row], windows.items_with(row_windows))
        spans, clean_texts = _merge_and_remove_spans(
            words, np.concatenate(starts), np.concatenate(ends)
        )
        item_ids = pa.ListArray.from_arrays(
            sizes_to_offsets([len(row_items) for row_items in items]),
            self._item_ids.take(np.concatenate(items)),
        )
        names = ["n_words", "spans", "items", "remainder"]
        return pa.StructArray.from_arrays(
            [words.counts, spans, item_ids, clean_texts], names
        )


def _merge_and_remove_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Merge overlapping or adjacent word ranges and remove them from the texts.

    Return each text's merged spans and its cleaned text, which is null if it has no spans.
    """
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (np.diff(words.owners[starts]) > 0)
    first_words = starts[is_span_start]
    last_words = ends[np.roll(is_span_start, -1)] - 1
    rows = words.owners[first_words]
    byte_ranges = np.stack([words.starts[first_words], words.ends[last_words]])
    fields = [
        *words.code_points(rows, byte_ranges),
        first_words - words.bounds[rows],
        last_words - first_words + 1,
    ]
    spans = pa.StructArray.from_arrays(
        fields, ["start", "end", "first_word", "n_words"]
    )
    bounds = first_words.searchsorted(words.bounds)
    clean_texts = [None] * len(words.counts)
    for row in np.unique(rows):
        row_ranges = byte_ranges[:, bounds[row] : bounds[row + 1]].T
        clean_texts[row] = words.rewrite(
            row, [(start, end, b"") for start, end in row_ranges]
        )
    return pa.ListArray.from_arrays(bounds, spans), pa.array(clean_texts, pa.string())


def _shard_benchmark(benchmark: DataFrame, broadcast_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards, each exceeding `broadcast_bytes` by less than one item."""
    items = benchmark.select("item_id", clean_text_column().alias("text"))
    sized = items.withColumn(
        "bytes", F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    )
    total_bytes = sized.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= broadcast_bytes:
        return [items]
    numbered = number_rows(
        sized.distinct(), [], [F.col("item_id"), F.col("text")], "bytes"
    )
    shard = F.floor((F.col("running_total") - F.col("bytes")) / broadcast_bytes)
    shard_ids = numbered.select(shard).distinct().collect()
    return [
        numbered.filter(shard == shard_id).select(*items.columns)
        for (shard_id,) in shard_ids
    ]


def _scan_shard(
    docs: DataFrame, name: str, shard: DataFrame, window_words: int
) -> DataFrame:
    """Scan `docs` against one benchmark shard and merge the matches into findings column `name`."""
    broadcast_index = broadcast_by_value(
        docs.sparkSession, _BenchmarkIndex(shard.toArrow(), window_words)
    )
    item_type = shard.schema["item_id"].dataType.simpleString()
    findings = map_texts(
        lambda texts, previous_spans: broadcast_index.value.scan(texts, previous_spans),
        f"n_words long, spans {SPANS_TYPE}, items array<{item_type}>, remainder string",
        F.col(name)["spans"],
    )
    items = F.array_union(F.col(name)["items"], findings["items"])
    return docs.withColumn(name, findings.withField("items", items))


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of contamination findings, and return the DataFrame and that column's name."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    name = unique_column_name(docs, "findings")
    empty_findings = F.struct(
        F.array().cast(SPANS_TYPE).alias("spans"), F.array().alias("items")
    )
    docs = docs.withColumn(name, empty_findings)
    for shard_index, shard in enumerate(_shard_benchmark(benchmark, broadcast_bytes)):
        docs = _scan_shard(
            materialise(docs) if shard_index else docs, name, shard, window_words
        )
    return docs, name


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with `benchmark`, a table of `item_id` and `text`.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if shorter. The added columns are
    `n_words`, `n_hit` (words covered by a matching window), `spans` (runs of those words, as
    character and word ranges), `items` (sorted ids) and `clean_text` (the text without the spans).

    Rows are processed independently of their ids, so duplicate rows get identical results. Null and
    empty texts in either table have no words. Item ids are deduplicated; null ids are omitted, but
    their windows still match. A benchmark over `broadcast_bytes` requires one scan per shard.
    """
    marked, name = _with_findings(docs, benchmark, window_words, broadcast_bytes)
    findings = F.col(name)
    result_columns = {
        "n_words": findings["n_words"],
        "n_hit": F.aggregate(
            findings["spans"]["n_words"], F.lit(0).cast("long"), lambda acc, x: acc + x
        ),
        "spans": findings["spans"],
        "items": F.sort_array(F.array_compact(findings["items"])),
        "clean_text": F.coalesce(findings["remainder"], "text"),
    }
    return marked.withColumns(result_columns).drop(name)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the contaminated "documents" or "spans" that `mark_contamination` detects.

    All other texts and columns are unchanged, including nulls.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    marked, name = _with_findings(docs, benchmark, window_words, broadcast_bytes)
    clean_text = F.col(name)["remainder"]
    if remove == "spans":
        return marked.withColumn("text", F.coalesce(clean_text, "text")).drop(name)
    return marked.filter(clean_text.isNull()).drop(name)
