"""Redact personal identifiers and the words that disclose them through corpus co-occurrence.

Implements C-sanitisation (Sánchez and Batet, JASIST 2016). An entity c has information content
IC(c) = -log p(c), of which a term t reveals PMI(c, t) = log(p(c, t) / (p(c) p(t))). The term's
disclosure is the ratio PMI / IC: 0 if it is independent of the entity, and 1 if it never occurs
without it. Probabilities are fractions of all documents, and co-occurrence is per document.

A word above the disclosure threshold is generalised to its stem, such as `Mar*`. The stem is
scored in the same way, and if it also exceeds the threshold, the word is removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    mix64,
    ragged_indices,
    hash_spans,
)
from tierlake.llm.frames import (
    join_lookup,
    map_texts,
    broadcast_by_value,
    unique_column_name,
    iter_text_slices,
    clean_text_column,
)
from tierlake.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from tierlake.llm.words import Words
from tierlake.operators.joins import skew_join
from tierlake.session import materialise, materialise_measured

STEM_CHARACTERS = 3
BROADCAST_TERMS = 1 << 21
SPAN_KINDS = (*IDENTIFIER_KINDS, "generalised", "removed")
COUNT_KEYS = ("entity", "term", "document")
RESULT_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>, text string"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Defines the protected entities and the maximum disclosure allowed per term.

    Every identifier and each of `protected_words` is an entity. A term is redacted in all
    documents if its disclosure of an entity exceeds `max_disclosure` and the two co-occur in at
    least `min_support` documents. The default support is 1, because a name that only appears with
    a phone number discloses that number.
    """

    max_disclosure: float = 0.95
    min_support: int = 1
    protected_words: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if (self.protected().counts != 1).any():
            raise ValueError(
                "each protected word must be one run of letters and digits"
            )

    def protected(self) -> Words:
        return Words(pa.array(self.protected_words, pa.string()))


class _ParsedTexts:
    """A slice of texts parsed into identifiers and dictionary-encoded words.

    Row `codes[i]` of `terms` holds the hashes of word `i` and its stem.
    """

    def __init__(self, texts: pa.Array, policy: DisclosurePolicy) -> None:
        words = self.words = Words(texts)
        self.identifiers = [
            (row, match._replace(start=match.start + offset, end=match.end + offset))
            for row, (text, offset) in enumerate(
                zip(texts.cast(pa.binary()), words.text_starts)
            )
            for match in find_identifiers(text.as_py())
        ]
        start_words = words.ends.searchsorted(
            [m.start for _, m in self.identifiers], "right"
        )
        end_words = words.starts.searchsorted([m.end for _, m in self.identifiers])
        identifier_indices, word_offsets = ragged_indices(end_words - start_words)
        self.is_plain = np.ones(len(words), bool)
        self.is_plain[start_words[identifier_indices] + word_offsets] = False
        self.is_protected = self.is_plain & np.isin(
            words.hashes, policy.protected().hashes
        )

        self.codes, unique_indices = words.distinct
        stem_hashes = hash_spans(
            words.data, words.starts[unique_indices], self.stem_ends(unique_indices)
        )
        self.terms = np.column_stack([words.hashes[unique_indices], mix64(stem_hashes)])

    def stem_ends(self, word_indices: np.ndarray) -> np.ndarray:
        offsets = self.words.starts[word_indices]
        ends = self.words.ends[word_indices]
        for _ in range(STEM_CHARACTERS):
            lead_bytes = self.words.data[offsets]
            widths = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], lead_bytes, side="right")
            offsets = np.minimum(offsets + widths, ends)
        return offsets

    def terms_by_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct terms and the text and term index of each distinct text-term pair."""
        terms, term_indices = np.unique(self.terms.view(np.int64), return_inverse=True)
        rows = self.words.owners[self.is_plain]
        codes = self.codes[self.is_plain]
        pairs = np.sort(
            rows[:, None] << 32 | term_indices.reshape(-1, 2)[codes], axis=None
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return terms, pairs >> 32, pairs & 0xFFFFFFFF

    def entities_by_text(self) -> np.ndarray:
        """Return the distinct (text index, entity hash) pairs as a 2 x N array."""
        protected_indices = np.flatnonzero(self.is_protected)
        hashes = [
            xxhash.xxh64_intdigest(m.kind.encode() + m.value)
            for _, m in self.identifiers
        ]
        rows = np.append(
            np.int64([row for row, _ in self.identifiers]),
            self.words.owners[protected_indices],
        )
        entities = np.append(
            np.array(hashes, np.uint64), self.words.hashes[protected_indices]
        ).view(np.int64)
        return np.unique(np.stack([rows, entities]), axis=1)

    def hide(self, disclosing_terms: HashIndex) -> pa.Array:
        """Return each text's redaction spans and redacted text (null if it has no spans)."""
        words = self.words
        term_discloses = np.zeros(self.terms.size, bool)
        term_discloses[disclosing_terms.matches(self.terms.ravel())[0]] = True
        word_discloses, stem_discloses = term_discloses.reshape(-1, 2).T
        redact_indices = np.flatnonzero(
            word_discloses[self.codes] & self.is_plain | self.is_protected
        )
        edits = [
            (
                match.start,
                IDENTIFIER_KINDS.index(match.kind),
                match.end,
                row,
                f"[{match.kind.upper()}]".encode(),
            )
            for row, match in self.identifiers
        ]
        for word_index, stem_end in zip(redact_indices, self.stem_ends(redact_indices)):
            start = words.starts[word_index]
            end = words.ends[word_index]
            if (
                stem_end == end
                or stem_discloses[self.codes[word_index]]
                or self.is_protected[word_index]
            ):
                kind, replacement = "removed", b"[REMOVED]"
            else:
                kind = "generalised"
                replacement = words.raw[start:stem_end].tobytes() + b"*"
            edits.append(
                (
                    start,
                    SPAN_KINDS.index(kind),
                    end,
                    words.owners[word_index],
                    replacement,
                )
            )
        edits.sort()

        starts, kinds, ends, rows = (
            np.int64([edit[:4] for edit in edits]).reshape(-1, 4).T
        )
        char_offsets = words.code_points(rows, np.stack([starts, ends]))
        fields = [pa.array(SPAN_KINDS).take(kinds), *char_offsets]
        edit_offsets = starts.searchsorted(words.text_starts)
        spans = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
        redacted_texts = [None] * len(words.counts)
        for row in np.unique(rows):
            row_edits = edits[edit_offsets[row] : edit_offsets[row + 1]]
            redacted_texts[row] = words.rewrite(row, [edit[::2] for edit in row_edits])
        columns = [
            pa.ListArray.from_arrays(edit_offsets, spans),
            pa.array(redacted_texts, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "text"])


def _build_count_batch(counts: np.ndarray, **keys: np.ndarray) -> pa.RecordBatch:
    columns = [keys.get(name, pa.nulls(len(counts), pa.int64())) for name in COUNT_KEYS]
    return pa.record_batch(
        [*columns, counts.astype(np.int64)], [*COUNT_KEYS, "documents"]
    )


def _count_cooccurrences(
    batches: Iterator[pa.RecordBatch], policy: DisclosurePolicy
) -> Iterator[pa.RecordBatch]:
    """Yield per-slice document counts for each term and entity. A null key is a wildcard.

    Documents that contain an entity are emitted individually; the rest are pre-aggregated.
    """
    for chunk in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        parsed = _ParsedTexts(chunk["text"], policy)
        doc_ids = chunk["document"].to_numpy()
        yield _build_count_batch(np.array([len(chunk)]))
        entity_rows, entities = parsed.entities_by_text()
        yield _build_count_batch(
            np.ones(len(entity_rows)), entity=entities, document=doc_ids[entity_rows]
        )

        terms, term_rows, term_indices = parsed.terms_by_text()
        has_entity = np.isin(term_rows, entity_rows)
        yield _build_count_batch(
            np.ones(has_entity.sum()),
            term=terms[term_indices[has_entity]],
            document=doc_ids[term_rows[has_entity]],
        )
        other_counts = np.bincount(term_indices[~has_entity], minlength=len(terms))
        yield _build_count_batch(
            other_counts[other_counts > 0], term=terms[other_counts > 0]
        )


def _distinct_mentions(counts: DataFrame) -> DataFrame:
    """Return (`entity`, `document`) pairs with the entity's document frequency, `with_entity`.

    Entities that occur in exactly the same documents have the same disclosure scores, so only one
    representative is kept. This avoids a cross product of entries and words for documents such as
    phone directories.
    """
    mentions = counts.filter(F.col("entity").isNotNull()).select("entity", "document")
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"),
        F.bit_xor(F.xxhash64("document")).alias("holders"),
    )
    representatives = entity_stats.groupBy("with_entity", "holders").agg(
        F.min("entity").alias("entity")
    )
    return materialise(skew_join(mentions, representatives.drop("holders"), ["entity"]))


def compute_term_disclosures(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    above: float = -np.inf,
) -> DataFrame:
    """Return the maximum entity `disclosure` for each hashed `term` that meets the minimum support.

    Only disclosures greater than `above` are returned. A term-entity pair is pruned early if the
    term is too frequent to exceed that threshold even if it occurred in all of the entity's
    documents. Pruning does not change the result.
    """
    entity = F.col("entity")
    term = F.col("term")
    doc_count = F.col("documents")
    indexed_docs = docs.select(
        clean_text_column(), F.monotonically_increasing_id()
    ).toDF("text", "document")
    raw_counts = indexed_docs.mapInArrow(
        partial(_count_cooccurrences, policy=policy),
        "entity long, term long, document long, documents long",
    )
    counts, metrics = materialise_measured(
        raw_counts, corpus=F.sum(F.when(entity.isNull() & term.isNull(), doc_count))
    )

    def compute_disclosure(joint_count: Column) -> Column:
        information_content = F.log(
            F.lit(metrics["corpus"] or 1) / F.col("with_entity")
        )
        mutual_information = information_content + F.log(
            joint_count / F.col("with_term")
        )
        return F.coalesce(
            F.try_divide(mutual_information, information_content), F.lit(0.0)
        )

    def meets_thresholds(joint_count: Column) -> Column:
        return (joint_count >= policy.min_support) & (
            compute_disclosure(joint_count) > above
        )

    term_totals = (
        counts.filter(term.isNotNull())
        .groupBy(term)
        .agg(F.sum(doc_count).alias("with_term"))
    )
    doc_terms = skew_join(
        counts.select(term, "document").dropna(), term_totals, ["term"]
    )
    pairs = skew_join(doc_terms, _distinct_mentions(counts), ["document"])
    candidates = pairs.filter(meets_thresholds(F.least("with_entity", "with_term")))
    cooccurrences = candidates.groupBy(entity, term, "with_entity", "with_term").count()
    max_disclosure = F.max(compute_disclosure(F.col("count"))).alias("disclosure")
    return (
        cooccurrences.filter(meets_thresholds(F.col("count")))
        .groupBy(term)
        .agg(max_disclosure)
    )


def _extract_term_lists(texts: pa.Array, policy: DisclosurePolicy) -> pa.Array:
    terms, rows, term_indices = _ParsedTexts(texts, policy).terms_by_text()
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets, terms[term_indices])


def _redact_via_join(
    docs: DataFrame, output_col: str, terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Redact texts by joining each to its disclosing terms when there are too many to broadcast."""
    digest = F.unhex(F.md5(clean_text_column()))
    term_lists = map_texts(partial(_extract_term_lists, policy=policy), "array<long>")
    doc_terms = docs.select(digest.alias("digest"), term_lists.alias("terms"))
    doc_terms = doc_terms.select("digest", F.explode_outer("terms").alias("term"))
    terms_by_digest = skew_join(doc_terms, terms, ["term"], "left_semi").groupBy(
        "digest"
    )
    docs = join_lookup(
        docs,
        digest,
        terms_by_digest.agg(F.collect_set("term")),
        lambda matched: {output_col: matched},
    )

    def redact(texts: pa.Array, matched_terms: pa.Array) -> pa.Array:
        disclosing_terms = np.unique(matched_terms.flatten().to_numpy()).view(np.uint64)
        return _ParsedTexts(texts, policy).hide(HashIndex(disclosing_terms))

    return docs.withColumn(
        output_col, map_texts(redact, RESULT_SCHEMA, F.col(output_col))
    )


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    broadcast_terms: int = BROADCAST_TERMS,
) -> DataFrame:
    """Add each text's redaction `spans` and its `sanitised_text`.

    A span has a `kind` from `SPAN_KINDS` and `start` and `end` character offsets. Spans are sorted
    by start, then kind. Identifiers are replaced with placeholders such as `[EMAIL]`. Texts without
    spans, including null and empty ones, are unchanged. Ids are ignored, and duplicate rows are
    counted separately. An entity that occurs in every document has no information content, so no
    term discloses it.

    Disclosing terms are broadcast if there are at most `broadcast_terms`, and joined otherwise.
    """
    disclosures = compute_term_disclosures(docs, policy, above=policy.max_disclosure)
    terms, metrics = materialise_measured(
        disclosures.select("term"), terms=F.count("*")
    )
    temp_col = unique_column_name(docs, "hidden")
    if metrics["terms"] <= broadcast_terms:
        index = HashIndex(terms.toArrow()["term"].to_numpy().view(np.uint64))
        broadcast_index = broadcast_by_value(docs.sparkSession, index)
        redact_expr = map_texts(
            lambda texts: _ParsedTexts(texts, policy).hide(broadcast_index.value),
            RESULT_SCHEMA,
        )
        redacted_docs = docs.withColumn(temp_col, redact_expr)
    else:
        redacted_docs = _redact_via_join(docs, temp_col, terms, policy)
    redaction = F.col(temp_col)
    output_columns = {
        "spans": redaction["spans"],
        "sanitised_text": F.coalesce(redaction["text"], "text"),
    }
    return redacted_docs.withColumns(output_columns).drop(temp_col)
