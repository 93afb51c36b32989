"""Tests for duplicate listing detection and its shuffle behaviour. All names are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import listings, written_plans
from tests.comparison import row_multiset
from tierlake.operators.edit_distance import similar_strings
from tierlake.plans.matching import names
from tierlake.plans.matching.names import duplicate_pairs
from tierlake.session import create_local_dataframe

TEXTS = [
    "",
    "a",
    "ab",
    "bca",
    "oakbrewing",
    "oakbrewin",
    "elkbrewing",
    "elmbrewing",
    "soakbrewing",
]
SMALL_BLOCKS = [(block, text) for block in [None, *range(6)] for text in TEXTS]
LARGE_BLOCK = [(9, f"{i**3}brewing") for i in range(80)]


def brute_force_close_pairs(strings_df):
    left, right = F.col("left"), F.col("right")
    pairs_df = strings_df.toDF("block", "left").join(
        strings_df.toDF("block", "right"), "block"
    )
    pairs_df = pairs_df.withColumn("distance", F.levenshtein(left, right))
    return row_multiset(pairs_df.filter((left < right) & (F.col("distance") <= 2)))


def collect_unordered_pairs(pairs_df):
    sorted_pair = [F.least("left", "right"), F.greatest("left", "right")]
    return row_multiset(pairs_df.select("block", *sorted_pair, "distance"))


def create_listings_df(spark, rows):
    fields = ["record_no", "id", "name", "city"]
    return listings(spark, [dict(zip(fields, row), country="Norland") for row in rows])


def test_small_blocks_are_shuffled_before_bucketing(spark):
    strings_df = create_local_dataframe(spark, SMALL_BLOCKS, "block int, text string")
    with written_plans(spark) as plans:
        pairs_df = similar_strings(strings_df, ["block"], "text", 2)
        pairs_df.write.format("noop").mode("append").save()
    (comparison_plan,) = [plan for plan in plans if "levenshtein" in plan]
    assert not re.search(r"Exchange hashpartitioning\(.*bucket", comparison_plan)
    assert collect_unordered_pairs(pairs_df) == brute_force_close_pairs(strings_df)


@pytest.mark.parametrize("limits", [{}, {"crowded_bucket": 2, "affordable_pairs": 300}])
def test_large_block_is_partitioned_by_bucket(spark, limits):
    strings_df = create_local_dataframe(
        spark, SMALL_BLOCKS + LARGE_BLOCK, "block int, text string"
    )
    with written_plans(spark) as plans:
        pairs_df = similar_strings(strings_df, ["block"], "text", 2, **limits)
    assert re.search(r"Exchange hashpartitioning\(bucket#\w+, block", plans[-1])
    assert collect_unordered_pairs(pairs_df) == brute_force_close_pairs(strings_df)


def test_listings_without_a_similar_name_are_not_grouped(spark, monkeypatch):
    group_counts = []
    original_matching_groups = names._matching_groups

    def matching_groups_spy(groups_df, *args):
        group_counts.append(groups_df.count())
        return original_matching_groups(groups_df, *args)

    monkeypatch.setattr(names, "_matching_groups", matching_groups_spy)
    unique_city_rows = [(i, str(i), "Oak Brewing", f"Town {i}") for i in range(20)]
    pairs_df = duplicate_pairs(
        create_listings_df(
            spark, [*unique_city_rows, (20, "20", "Oak Brewin", "Town 0")]
        )
    )
    assert (row_multiset(pairs_df), group_counts) == ({(0, 20, 1): 1}, [2])


def test_handles_nulls_repeated_ids_and_duplicate_rows(spark):
    rows = [
        (1, "a", "Oak Brewing", "Portwick"),
        (2, "a", "OAK BREWING", " portwick"),
        *[(3, None, "Oak Brewin", "Portwick")] * 2,
        (4, None, "Elm Taproom", "Portwick"),
        (5, None, "Elm Taproom", "Portwick"),
        *[(6, "b", "Lone Cellar", "Portwick")] * 2,
        (7, "c", None, "Portwick"),
        (8, "d", "", "Portwick"),
        (9, "e", "Oak Brewing", None),
        (10, "f", "Oak Brewing", " "),
    ]
    expected = Counter([(1, 3, 1), (2, 3, 1)] * 2 + [(4, 5, 0)])
    assert row_multiset(duplicate_pairs(create_listings_df(spark, rows))) == expected
    assert duplicate_pairs(create_listings_df(spark, [])).count() == 0
