"""Tests for threshold sketches against the full shingle sets."""

import re
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    corpus,
    get_executed_plan,
    prose,
)
from tierlake.llm import sketches
from tierlake.session import create_local_dataframe


def low_hashes(text: str | None) -> list[int]:
    words = [
        word.encode() for word in re.findall(r"\S+", (text or "").lower(), re.ASCII)
    ]
    shingles = [words[i : i + 5] for i in range(max(len(words) - 4, bool(words)))]
    hashes = {
        reduce(lambda seed, word: xxhash.xxh64_intdigest(word, seed), shingle, 42) >> 1
        for shingle in shingles
    }
    return sorted(value for value in hashes if value < 2**63 // 4)


@pytest.fixture
def compare(spark):
    def apply_to_pairs(sketch_fn, *pairs):
        pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
        sketch_cols = [sketches.compute_sketch(F.col(name)) for name in "ab"]
        return [row[0] for row in pairs_df.select(sketch_fn(*sketch_cols)).collect()]

    return apply_to_pairs


def test_sketch_keeps_all_hashes_below_threshold_without_python_udf(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(size, size) for size in range(12)),
        prose(1, 3000) * 2,
    ]
    sketches_df = sketches.sketch_documents(corpus(spark, texts).repartition(2))
    actual = collect_ordered_by_id(
        sketches_df.withColumn("hex", sketches.sketch_to_hex(F.col("sketch"))),
        "sketch",
        "hex",
    )
    expected = list(map(low_hashes, texts))
    assert actual == [
        (sketch, "".join(f"{value:016x}" for value in sketch)) for sketch in expected
    ]
    assert "Python" not in get_executed_plan(sketches_df)


def test_excerpt_has_high_containment_and_low_resemblance(compare):
    page, book = prose(1, 400), prose(2, 40_000)
    full = f"{book} {page} {book}"
    half = f"{book} {page[: len(page) // 2]}"
    actual = compare(
        sketches.containment, (page, full), (page, half), (page, book), (full, page)
    )
    assert actual == pytest.approx([1, 0.5, 0, 0.01], abs=0.1)
    assert actual[0] == 1
    assert compare(sketches.resemblance, (page, full))[0] == pytest.approx(
        0.01, abs=0.003
    )


def test_empty_sketch_matches_only_empty_sketches(compare):
    pairs = [
        (None, ""),
        (None, prose(1)),
        (prose(1), " "),
        (prose(1), prose(1).upper()),
    ]
    for metric in (sketches.containment, sketches.resemblance):
        assert compare(metric, *pairs) == [1, 0, 0, 1]


def test_merged_sketch_equals_sketch_of_shingle_union(spark, compare):
    text_a, text_b = prose(1, 300), prose(2, 300)
    expected = sorted({*low_hashes(text_a), *low_hashes(text_b)})
    assert compare(sketches.merged, (text_a, text_b)) == [expected]
    sketches_df = sketches.sketch_documents(
        corpus(spark, [text_a, text_b, text_a, None])
    )
    merged_df = sketches.merge_sketches(sketches_df)
    assert sorted(row.hash for row in merged_df.collect()) == expected

    query_df = sketches.sketch_documents(
        corpus(spark, [f"{text_a} {text_b}", prose(3), None])
    )
    actual = collect_ordered_by_id(
        sketches.estimate_containment(query_df, merged_df), "containment"
    )
    assert actual == pytest.approx([1, 0, 0], abs=0.03)
