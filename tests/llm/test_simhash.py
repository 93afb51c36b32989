"""Tests for SimHash and the trie join against per-bit majority voting and all-pairs search."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.comparison import read_raw_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    corpus,
    prose,
    reference_connected_components,
    create_docs_df,
)
from tierlake.llm.hamming_trie import find_hamming_edges
from tierlake.llm.queries import group_near_duplicates
from tierlake.llm.simhash import drop_near_duplicates, simhash
from tierlake.session import create_local_dataframe


def voted(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def brute_force_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_simhash_bits_are_majority_vote_of_shingle_hashes(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a a a a a b", prose(1, 700)]
    actual = collect_ordered_by_id(
        corpus(spark, texts).withColumn("bits", simhash()), "bits"
    )
    assert [value % 2**64 for value in actual] == list(map(voted, texts))


@pytest.mark.parametrize(
    ("distance", "subtree_size"), [(2, 10_000), (3, 120), (0, 10_000)]
)
def test_trie_connected_components_match_brute_force(spark, distance, subtree_size):
    rng, hashes = random.Random(distance), {0, -1, -(2**63), 2**63 - 1}
    for cluster_size, varying_bits in [
        (400, range(54, 64)),
        (60, range(64)),
        *[(3, range(64))] * 60,
    ]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(varying_bits, rng.randint(0, 4))
            )
            hashes.add((centre ^ flip_mask) - 2**63)
    hashes |= {(5 << 57) + (i << 47) for i in range(300)}
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in hashes], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, distance, subtree_size).collect()
    expected = brute_force_near_pairs(hashes, distance)
    assert reference_connected_components(
        hashes, edges
    ) == reference_connected_components(hashes, expected)
    assert len(edges) <= len(expected) / 2


def test_group_near_duplicates_labels_groups_by_min_doc_id(spark, sample_dir):
    hashes = {
        row["doc_id"]: voted(row["text"])
        for row in read_raw_rows(sample_dir, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    groups = reference_connected_components(hashes, edges)
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", groups[doc_id]) for doc_id in sorted(hashes)
    ]
    assert sorted(group_near_duplicates(spark, sample_dir).collect()) == expected


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = prose(1, 4000)
    assert (voted(long_text) ^ voted(f"{long_text} more")).bit_count() <= 2
    expected = [(3, long_text), (5, prose(2)), (5, prose(3)), (8, None)]
    expected += [(None, prose(4)), (None, prose(5))]
    duplicates = [
        (4, f"{long_text} more"),
        (None, long_text),
        (5, prose(2)),
        (None, prose(4)),
        (9, ""),
        (5, long_text),
    ]
    actual = drop_near_duplicates(
        create_docs_df(spark, duplicates + expected)
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
