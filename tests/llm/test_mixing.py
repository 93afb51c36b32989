"""Test budgets against hand-computed values and sampling against a sequential scan of each epoch."""

import struct
from collections import Counter

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import row_multiset
from tests.llm.corpus import get_executed_plan
from tierlake.llm.mixing import MixtureConfig, allocate_token_budget, mix_sources
from tierlake.session import create_local_dataframe

A = ("web", "en", "a")
B = ("web", "en", "b")
C = ("web", "de", "c")
D = ("books", "en", "d")
SCHEMA = "doc_id long, lang string, source string, tokens long"


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        ({A: 999, B: 999, C: 999, D: 999}, {A: 100, B: 100, C: 200, D: 400}),
        ({A: 40, B: 999, C: 999, D: 999}, {A: 40, B: 160, C: 200, D: 400}),
        ({A: 40, B: 60, C: 999, D: 999}, {A: 40, B: 60, C: 300, D: 400}),
        ({A: 40, B: 60, C: 50, D: 999}, {A: 40, B: 60, C: 50, D: 650}),
        ({A: 40, B: 60, C: 50, D: 0}, {A: 40, B: 60, C: 50, D: 0}),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(supply, expected):
    assert allocate_token_budget(supply, 800, MixtureConfig(max_epochs=1)) == expected


def test_allocation_respects_value_weights_node_weights_and_max_epochs():
    config = MixtureConfig(
        weights={"lang": {"en": 3}}, node_weights={B: 0, ("books",): 0.25}
    )
    assert allocate_token_budget({A: 500, B: 500, C: 500, D: 60}, 1000, config) == {
        A: 660,
        B: 0,
        C: 220,
        D: 120,
    }


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.tuples(*[st.sampled_from(["x", "y", None])] * 3), st.integers(0, 10**15)
    ),
    st.integers(0, 10**16),
)
def test_allocation_loses_no_tokens_to_rounding(supply, budget):
    allocations = allocate_token_budget(
        supply, budget, MixtureConfig(weights={"source": {"x": 0.3}, "lang": {None: 7}})
    )
    assert sum(allocations.values()) == min(budget, 2 * sum(supply.values()))
    assert all(0 <= allocations[leaf] <= 2 * supply[leaf] for leaf in supply)


def lot(doc_id: int, epoch: int, seed: int) -> int:
    hash_value = 42
    for packed in (
        struct.pack("<q", doc_id),
        struct.pack("<q", epoch),
        struct.pack("<i", seed),
    ):
        hash_value = xxhash.xxh64_intdigest(packed, hash_value)
    return hash_value ^ 1 << 63


def test_samples_prefix_of_seeded_epoch_order_for_each_leaf(spark):
    lang_source_pairs = [("en", "hot")] * 6 + [
        ("en", "rare"),
        ("de", "hot"),
        (None, None),
        ("en", "novel"),
    ]
    rows = [
        (doc_id, *lang_source_pairs[doc_id % 10], 1 + doc_id * 7 % 23)
        for doc_id in range(400)
    ]
    config = MixtureConfig(
        {"books": ("novel",)}, weights={"lang": {"en": 4}}, max_epochs=3, seed=9
    )
    tokens_by_leaf = {}
    for doc_id, lang, source, tokens in rows:
        domain = "books" if source == "novel" else "web"
        tokens_by_leaf.setdefault((domain, lang, source), {})[doc_id] = tokens
    supply = {
        leaf: sum(tokens_by_doc.values())
        for leaf, tokens_by_doc in tokens_by_leaf.items()
    }
    expected = Counter()
    for leaf, remaining_budget in allocate_token_budget(
        supply, sum(supply.values()), config
    ).items():
        for epoch in range(3):
            for doc_id in sorted(
                tokens_by_leaf[leaf], key=lambda doc_id: lot(doc_id, epoch, 9)
            ):
                expected[doc_id, leaf[0], epoch] = int(
                    tokens_by_leaf[leaf][doc_id] <= 2 * remaining_budget
                )
                remaining_budget -= tokens_by_leaf[leaf][doc_id]

    mixed_df = mix_sources(
        create_local_dataframe(spark, rows, SCHEMA), config, F.col("tokens")
    )
    assert row_multiset(mixed_df.select("doc_id", "domain", "epoch")) == +expected
    assert "Exchange hashpartitioning" not in get_executed_plan(mixed_df)


def test_samples_duplicate_ids_together_and_skips_empty_leaves(spark):
    rows = [(None, "en", "a", 5)] * 2 + [(1, "en", "b", 5)] * 2 + [(2, "en", "c", None)]
    mixed_df = mix_sources(
        create_local_dataframe(spark, rows, SCHEMA),
        MixtureConfig(token_budget=14),
        F.col("tokens"),
    )
    assert row_multiset(mixed_df.select("doc_id", "epoch")) == {(None, 0): 2, (1, 0): 2}


@pytest.mark.parametrize(
    "fault", [{"weights": {"topic": {}}}, {"node_weights": {A: -1}}, {"max_epochs": 0}]
)
def test_rejects_invalid_mixture_config(fault):
    with pytest.raises(ValueError):
        MixtureConfig(**fault)
