"""Test decontamination against a naive sliding-window reference. Benchmark items are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.comparison import find_first_difference, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    corpus,
    get_executed_plan,
    prose,
)
from tierlake.llm import decontamination, sql
from tierlake.llm.decontamination import decontaminate, mark_contamination
from tierlake.llm.queries import find_benchmark_contamination
from tierlake.session import create_local_dataframe


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(
    text: str | None, items: list[tuple], window_size: int
) -> tuple[int, int, list[int]]:
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(len(item_words), window_size)
        windows = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if item_words
        ]
        for start in range(len(words) - size + 1):
            if words[start : start + size] in windows:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.fixture(scope="module")
def tangle():
    """Build texts and items from a tiny vocabulary so windows overlap, repeat and span documents."""
    rng = random.Random(5)
    vocabulary = ["a", "B", "b", "É", "é", "7", "longer-than-eight"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(80)]
    items = [
        (n % 9, ", ".join(rng.choices(vocabulary, k=rng.randint(2, 9))))
        for n in range(12)
    ]
    return texts + EDGE_CASE_TEXTS, [
        *items,
        items[0],
        (20, None),
        (21, "..."),
        (None, "word"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [200, 1 << 20])
def test_contamination_matches_reference_regardless_of_broadcast_size(
    spark, tangle, broadcast_bytes
):
    texts, items = tangle
    marked_df = mark_contamination(
        corpus(spark, texts), benchmark(spark, items), 4, broadcast_bytes
    )
    assert collect_ordered_by_id(marked_df, "n_words", "n_hit", "items") == [
        reference_contamination(text, items, 4) for text in texts
    ]


def test_hash_collisions_do_not_cause_false_positives(spark, tangle, monkeypatch):
    texts, items = tangle
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, size: hashes[size - 1 :] & np.uint64(1),
    )
    marked_df = mark_contamination(corpus(spark, texts), benchmark(spark, items), 4)
    assert collect_ordered_by_id(marked_df, "n_words", "n_hit", "items") == [
        reference_contamination(text, items, 4) for text in texts
    ]


def test_removes_spans_or_whole_documents_without_shuffle(spark):
    question = prose(1, 14)
    docs = corpus(spark, [f"🍺 Quiz: {question}? Done", prose(2), None, question[:30]])
    benchmark_df = benchmark(spark, [(1, question)])
    marked_df = mark_contamination(docs, benchmark_df)
    assert collect_ordered_by_id(marked_df, "spans") == [
        [(8, 8 + len(question), 2, 14)],
        [],
        [],
        [],
    ]
    clean_texts = [prose(2), None, question[:30]]
    assert collect_ordered_by_id(
        decontaminate(docs, benchmark_df, "spans"), "text"
    ) == ["🍺 Quiz: ? Done", *clean_texts]
    assert (
        collect_ordered_by_id(decontaminate(docs, benchmark_df), "text") == clean_texts
    )
    assert "Exchange" not in get_executed_plan(marked_df)
    assert get_executed_plan(marked_df).count("by_slice(") == 1


def test_empty_benchmark_keeps_all_documents(spark):
    assert decontaminate(
        corpus(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_job_matches_reference_sql(spark, sample_dir):
    actual = find_benchmark_contamination(spark, sample_dir).toArrow()
    assert (
        find_first_difference(actual, run_sql(sample_dir, sql.BENCHMARK_CONTAMINATION))
        is None
    )
    assert any(actual["contaminated"].to_pylist())
