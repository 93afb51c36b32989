"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and a self-join on a binary trie."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.frames import map_texts, unique_column_name
from tierlake.llm.hamming_trie import SUBTREE_SIZE, find_hamming_edges
from tierlake.operators.graphs import connected_components
from tierlake.operators.joins import skew_join
from tierlake.session import materialise, materialise_measured

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Maximum number of ids to broadcast when dropping documents, which avoids shuffling the texts.
BROADCAST_IDS = 1 << 21


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = [
        _fingerprint(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of `text` as a long.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of `shingle_words`
    words (or all words, if there are fewer) is hashed with XXH64. A fingerprint bit is set if it is
    set in more than half of the hashes, so a text without words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(partial(_fingerprints, shingle_words=shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component` and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are linked. `component` is the minimum
    fingerprint in the connected component, and `component_id` is its minimum id. Fingerprints are
    deduplicated before the join, and no text is shuffled.

    Null and empty texts share fingerprint zero. Duplicate rows are preserved. A row with a null id
    is linked like any other, but is ignored when choosing `component_id`.
    """
    fingerprints = materialise(
        docs.select("doc_id", simhash(shingle_words).alias("fingerprint"))
    )
    nodes = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_hamming_edges(nodes, max_distance, subtree_size)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    linked_nodes = nodes.join(components, "fingerprint")
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("linked_id")
    )
    labelled_components = skew_join(components, component_ids, ["component"])
    assignments = nodes.join(labelled_components, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("component", "fingerprint").alias("component"),
        F.coalesce("linked_id", "first_id").alias("component_id"),
    )
    return skew_join(fingerprints, assignments, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping the document with the minimum id in each near-duplicate group.

    Exactly one row per group is kept. If several rows share that id, or all ids are null, the
    lowest text hash breaks the tie. Null and empty texts form one group.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or(is_canonical).alias("stays")
    )
    is_duplicate_id = F.col("rows") > 1
    flagged, metrics = materialise_measured(
        id_stats.filter(is_duplicate_id | ~F.col("stays")),
        ids=F.count("*"),
        shared=F.count_if(is_duplicate_id),
    )
    join_key = unique_column_name(docs, "chosen")
    flagged_ids = flagged.select(F.col("doc_id").alias(join_key))
    flagged_ids = (
        F.broadcast(flagged_ids) if metrics["ids"] <= BROADCAST_IDS else flagged_ids
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(join_key))
    retained_docs = docs.join(flagged_ids, join_condition, "left_anti")
    if not metrics["shared"]:
        return retained_docs
    candidates = docs.join(flagged_ids, join_condition, "left_semi").select(
        "doc_id",
        simhash(shingle_words).alias("fingerprint"),
        F.struct("*").alias("row"),
    )
    canonical_rows = (
        skew_join(
            candidates,
            groups.filter(is_canonical).distinct(),
            ["doc_id", "fingerprint"],
        )
        .groupBy("component")
        .agg(F.min_by("row", F.xxhash64("row.text")).alias("row"))
    )
    return retained_docs.union(canonical_rows.select("row.*"))
