"""Test fuzzy line deduplication against a brute-force pairwise reference."""

import random
from collections import defaultdict
from itertools import combinations

import regex
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    corpus,
    prose,
    reference_connected_components,
    create_docs_df,
)
from tierlake.llm import line_dedup
from tierlake.llm.anchors import build_anchor_buckets
from tierlake.llm.line_dedup import dedup_lines
from tierlake.llm.pigeonhole import build_hamming_buckets, simhash_rows
from tierlake.llm.similarity import is_edit_similar
from tierlake.session import create_local_dataframe


def voted(words) -> int:
    hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in set(words)]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def is_similar(left: str, right: str) -> bool:
    return 5 * levenshtein(left, right) <= max(len(left), len(right))


def reference_line_dedup(texts: list[str | None]) -> list[str | None]:
    def normalise(line: str) -> str:
        return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))

    lines = {normalise(line) for text in texts for line in (text or "").split("\n")} - {
        ""
    }
    edges = [pair for pair in combinations(lines, 2) if is_similar(*pair)]
    components = reference_connected_components(lines, edges)
    seen = set()

    def should_keep(line: str) -> bool:
        component = components.get(normalise(line))
        is_first = component not in seen
        seen.add(component)
        return component is None or is_first

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def run_bucket_grouping(
    spark, monkeypatch, texts, buckets
) -> tuple[list[int], list[list[tuple]]]:
    """Return the first index in each text's group and the candidate pairs from each pass."""
    original_each_once = line_dedup._each_once
    pairs_by_pass = []

    def spy_each_once(pairs):
        pairs_by_pass.append([tuple(sorted(pair)) for pair in pairs.collect()])
        return original_each_once(pairs)

    monkeypatch.setattr(line_dedup, "_each_once", spy_each_once)
    line_rows = [(i, i, i, text, i) for i, text in enumerate(texts)]
    bucket_rows = [
        (i, len(texts[i]), bucket)
        for bucket, members in enumerate(buckets)
        for i in members
    ]
    schema = "fingerprint long, digest long, first long, text string, line long"
    first_occurrences_df = line_dedup._find_group_first_occurrences(
        create_local_dataframe(spark, line_rows, schema),
        create_local_dataframe(spark, [], "fingerprint long, bucket long"),
        create_local_dataframe(
            spark, bucket_rows, "digest long, length int, bucket long"
        ),
        line_dedup.MAX_DISTANCE,
        line_dedup.MIN_SIMILARITY,
    )
    return [
        row["first"] for row in sorted(first_occurrences_df.collect())
    ], pairs_by_pass


def test_packed_simhash_matches_reference_at_every_counter_width(spark):
    word_lists = [
        [f"w{n}" for n in range(size)] * 2 for size in (0, 1, 2, 3, 256, 32_767, 65_536)
    ]
    words_df = create_local_dataframe(
        spark, list(enumerate(word_lists)), "doc_id long, words array<string>"
    )
    fingerprints = collect_ordered_by_id(simhash_rows(words_df, "words"), "fingerprint")
    assert [value % 2**64 for value in fingerprints] == list(map(voted, word_lists))


def test_splitting_oversized_buckets_preserves_near_duplicate_pairs(spark):
    rng = random.Random(4)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 7)) for n in range(150)
    ]
    fingerprints = {(0x9E3779B97F4A7C15 ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    buckets = defaultdict(list)
    for fingerprint, bucket in build_hamming_buckets(
        fingerprints_df, 3, bucket_size=40
    ).collect():
        buckets[bucket].append(fingerprint)

    def find_near_pairs(values) -> set:
        pairs = combinations(sorted(values), 2)
        return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 3}

    assert set().union(*map(find_near_pairs, buckets.values())) == find_near_pairs(
        fingerprints
    )
    assert max(map(len, buckets.values())) <= 40


def test_edit_similarity_is_exact_for_misaligned_segments(spark):
    long_text = prose(1, 130)
    pairs = [("abcde", "abcdx"), ("abcde", "abcxx"), ("", ""), ("a", "")]
    pairs += [
        (long_text, long_text[offset:] + long_text[:offset]) for offset in (3, 55, 120)
    ]
    pairs += [(prose(2, 230), "x " + prose(2, 230).replace("a", "y"))]
    rng = random.Random(1)
    vocabulary = ["a", "é", "abc", "abcd", ""]
    for _ in range(400):
        words = rng.choices(vocabulary, k=rng.randint(1, 14))
        edited_words = [rng.choice([word] * 12 + ["", "b a", "abd"]) for word in words]
        pairs.append((" ".join(words), " ".join(edited_words)))
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    actual = pairs_df.select(is_edit_similar(F.col("a"), F.col("b"), 0.8)).collect()
    assert [row[0] for row in actual] == [is_similar(*pair) for pair in pairs]


def test_edit_similarity_is_exact_at_threshold_with_common_prefix_and_suffix(spark):
    pairs, expected = [], []
    for prefix_len, suffix_len in ((0, 1600), (800, 800), (1600, 0)):
        for old, new in ("xy", "éñ", "aé"):
            for n_edits in (400, 401):
                pairs.append(
                    tuple(
                        "a" * prefix_len + char * n_edits + "ü" * suffix_len
                        for char in (old, new)
                    )
                )
                expected.append(n_edits == 400)
    pairs = [*pairs, ("ab" * 5, "ab" * 4)]
    expected = [*expected, True]
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    actual = pairs_df.select(is_edit_similar(F.col("a"), F.col("b"), 0.8)).collect()
    assert [row[0] for row in actual] == expected


def test_edit_similarity_is_exact_with_common_substring(spark):
    rng = random.Random(3)
    passage = prose(0, 12) + " 𠮷野家"
    pairs = []
    for seed in range(1, 600, 2):
        contexts = [prose(text_seed, 6).split() for text_seed in (seed, seed + 1)]
        parts = [
            [*words[: rng.randint(0, 3)], passage, *words[rng.randint(3, 6) :]]
            for words in contexts
        ]
        pairs.append(tuple(map(" ".join, parts)))
    expected = [is_similar(*pair) for pair in pairs]
    assert 50 < sum(expected) < 250
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    actual = pairs_df.select(is_edit_similar(F.col("a"), F.col("b"), 0.8)).collect()
    assert [row[0] for row in actual] == expected


def test_skips_full_levenshtein_for_scattered_edits_and_dissimilar_ends(
    spark, monkeypatch
):
    original_call = F.call_function

    def reject_long_levenshtein(name, *args):
        if name != "levenshtein":
            return original_call(name, *args)
        is_short = F.length(args[0]) < 400
        return F.when(is_short, original_call(name, *args)).otherwise(
            F.raise_error("measured whole")
        )

    monkeypatch.setattr(F, "call_function", reject_long_levenshtein)
    words = prose(1, 160).split()
    passage = prose(2, 90)
    edited_words = [
        "new",
        *("xyz" if i % 7 == 3 else word for i, word in enumerate(words)),
    ]
    left, right = (
        f"{prose(seed, 5)} {passage} {prose(seed + 1, 65)}" for seed in (3, 5)
    )
    pairs = [
        (" ".join(words), " ".join(edited_words)),
        (left, right),
        (left[::-1], right[::-1]),
    ]
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    actual = pairs_df.select(is_edit_similar(F.col("a"), F.col("b"), 0.8)).collect()
    expected = [is_similar(*pair) for pair in pairs]
    assert [row[0] for row in actual] == expected == [True, False, False]


def test_lines_sharing_many_anchors_are_assigned_to_one_bucket(spark):
    words = prose(1, 60).split()
    lines = [
        (1, words),
        (2, [*words, "coda"]),
        (4, [*words[:30], *prose(2, 30).split()]),
    ]
    buckets_df = build_anchor_buckets(
        create_local_dataframe(spark, lines, "digest long, words array<string>"), 0.8
    )
    rows = buckets_df.collect()
    assert sorted(row["digest"] for row in rows) == [1, 2]
    assert len({row["bucket"] for row in rows}) == 1


def test_dissimilar_lines_in_same_bucket_are_compared_once(spark, monkeypatch):
    original_merge = line_dedup._merge
    compared_pairs = []

    def spy_merge(grouped, pairs, *args):
        compared_pairs.extend(
            {frozenset(pair) for pair in pairs.collect() if pair[0] != pair[1]}
        )
        return original_merge(grouped, pairs, *args)

    monkeypatch.setattr(line_dedup, "_merge", spy_merge)
    texts = ["subscribe to our weekly", "subscribe to all papers"]
    assert collect_ordered_by_id(dedup_lines(corpus(spark, texts)), "text") == texts
    assert len(compared_pairs) == 1


def test_candidate_pairs_are_unique_across_buckets_and_filtered_by_character_counts(
    spark, monkeypatch
):
    suffixes = [
        "ab" * 5,
        "a" * 5 + "b" * 5,
        "b" * 5 + "a" * 5,
        "é" * 10,
        "é" * 7 + "xyz",
    ]
    texts = ["menu", *(f"see this {suffix}" for suffix in suffixes)]
    buckets = [range(6), range(5), range(4), [0, 2, 3, 4, 5]]
    first_occurrences, pairs_by_pass = run_bucket_grouping(
        spark, monkeypatch, texts, buckets
    )
    assert first_occurrences == [0, 1, 2, 3, 4, 4]
    assert sorted(pairs_by_pass[-1]) == [(1, 2), (1, 3), (2, 3), (4, 5)]


def test_large_bucket_avoids_all_pairs_comparison_and_preserves_single_edges(
    spark, monkeypatch
):
    near_duplicates = [f"{prose(1, 12)[:46]}{chr(0x4E00 + n) * 4}" for n in range(400)]
    outliers = [str(n) * 10 + near_duplicates[50 * n][10:] for n in range(8)]
    assert sum(is_similar(outliers[3], text) for text in near_duplicates) == 1
    texts = ["menu", *near_duplicates, *outliers, near_duplicates[0][::-1]]
    first_occurrences, pairs_by_pass = run_bucket_grouping(
        spark, monkeypatch, texts, [range(len(texts))]
    )
    assert first_occurrences == [0, *[1] * 408, 409]
    assert sum(map(len, pairs_by_pass)) < 25 * len(texts)


def test_bucket_arrays_are_exploded_once_across_passes(spark, monkeypatch):
    original_posexplode = F.posexplode
    exploded_columns = []

    def spy_posexplode(column):
        exploded_columns.append(column)
        return original_posexplode(column)

    monkeypatch.setattr(F, "posexplode", spy_posexplode)
    texts = ["menu", *(f"you are now on page {page}" for page in range(300))]
    first_occurrences, pairs_by_pass = run_bucket_grouping(
        spark, monkeypatch, texts, [range(len(texts))]
    )
    assert first_occurrences == [0, *[1] * 300]
    assert (len(pairs_by_pass), len(exploded_columns)) == (3, 1)


def test_keeps_first_line_of_each_connected_component(spark):
    rng, lines = random.Random(2), []
    for seed in range(5):
        words = prose(seed, 24).split()
        lines += [
            " ".join(words),
            ", ".join(words).upper() + "!",
            " ".join(reversed(words)),
        ]
        lines += [" ".join([*words[::-1][1:], words[-1]])]
        lines += [" ".join([*words, str(n)]) for n in range(12)]
    texts = [
        "\n".join(rng.choices([*lines, "", "***"], k=5)) for _ in range(50)
    ] + EDGE_CASE_TEXTS * 2
    expected = reference_line_dedup(texts)
    assert collect_ordered_by_id(dedup_lines(corpus(spark, texts)), "text") == expected
    assert (
        sum(len(line) > 80 for text in expected[:50] for line in text.split("\n")) < 60
    )


def test_deduplicates_similar_lines_regardless_of_hamming_distance(spark):
    unspaced_text = "".join(map(chr, range(0x4E00, 0x4E00 + 120)))
    pairs = [
        ("colour", "color"),
        ("subscribe now", "xubscribe nov"),
        (unspaced_text, unspaced_text[1:]),
    ]
    for n_words in (6, 8, 11, 15, 25, 40):
        for position in (0, n_words // 2, n_words - 1):
            words = prose(100 * n_words + position, n_words).split()
            pairs.append(
                (
                    " ".join(words),
                    " ".join([*words[:position], "hesh", *words[position + 1 :]]),
                )
            )
    pairs = [pair for pair in pairs if is_similar(*pair)]
    assert (
        sum((voted(a.split()) ^ voted(b.split())).bit_count() > 3 for a, b in pairs)
        > 15
    )
    original_text, variant_text = map("\n".join, zip(*pairs))
    dissimilar_text = "subscribe today\ncolder"
    deduped_df = dedup_lines(
        corpus(spark, [original_text, variant_text, dissimilar_text])
    )
    assert collect_ordered_by_id(deduped_df, "text") == [
        original_text,
        "",
        dissimilar_text,
    ]


def test_orders_null_ids_first_and_handles_duplicate_rows_and_long_lines(spark):
    long_line = " ".join(f"w{n}" for n in range(15_000))
    rows = [
        (1, "menu\nown\nown"),
        (1, "menu\nown\nown"),
        (None, "Menu"),
        (2, long_line),
    ]
    actual = dedup_lines(
        create_docs_df(spark, [*rows, (3, f"{long_line} coda\nrest")])
    ).collect()
    expected = [
        (1, "own", [0, 2]),
        (1, "own", [0, 2]),
        (2, long_line, []),
        (3, "rest", [0]),
    ]
    assert sorted(map(tuple, actual), key=repr) == [*expected, (None, "Menu", [])]
