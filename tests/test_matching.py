"""Check similarity joins, graphs and addresses against brute force. All names are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise, product

from pyspark.sql import functions as F

from tests.builders import listings
from tests.comparison import row_multiset, read_raw_rows
from tierlake.functions.addresses import DIRECTIONS, STREET_TYPES, UNIT_TYPES
from tierlake.operators.edit_distance import similar_strings
from tierlake.operators.graphs import connected_components, resolve_pointers
from tierlake.operators.minhash import similar_by_trigrams
from tierlake.plans.matching.contacts import shared_addresses, standardise_addresses
from tierlake.plans.matching.names import approx_similar_names
from tierlake.session import create_local_dataframe


def brute_force_similar_pairs(keys: set[tuple]) -> dict[tuple, float]:
    """Return all key pairs within a block whose trigram Jaccard similarity is at least 0.8."""
    trigrams = {key: {key[i : i + 3] for i in range(len(key) - 2)} for _, key in keys}
    return {
        (left_block, *sorted([left, right])): similarity
        for (left_block, left), (right_block, right) in combinations(keys, 2)
        if left_block == right_block and trigrams[left] and trigrams[right]
        if (
            similarity := len(trigrams[left] & trigrams[right])
            / len(trigrams[left] | trigrams[right])
        )
        >= 0.8
    }


def assert_precision_and_recall(actual, expected):
    pairs = {tuple(row[:3]): row[3] for row in actual}
    assert len(pairs) == len(actual)
    assert pairs.items() <= expected.items()
    assert len(pairs) >= 9 * len(expected) // 10


def test_edit_distance_join_is_exact_when_buckets_are_split(spark):
    rng = random.Random(5)
    prefixes = ["".join(rng.choices("ab𠮷", k=rng.randint(0, 6))) for _ in range(150)]
    texts = {
        prefix + suffix for prefix in prefixes for suffix in ("", "brewingcompany")
    }
    strings_df = create_local_dataframe(
        spark, [(0, text) for text in texts], "block int, text string"
    )
    actual_df = similar_strings(
        strings_df, ["block"], "text", 2, crowded_bucket=30, affordable_pairs=2000
    )
    all_pairs_df = create_local_dataframe(
        spark, list(combinations(texts, 2)), "left string, right string"
    )
    expected_df = all_pairs_df.withColumn("distance", F.levenshtein("left", "right"))

    pair_cols = [F.least("left", "right"), F.greatest("left", "right"), "distance"]
    assert row_multiset(actual_df.select(pair_cols)) == row_multiset(
        expected_df.filter("distance <= 2").select(pair_cols)
    )


def test_similar_names_have_perfect_precision_and_high_recall(spark, data_dir):
    keys = {
        (
            (
                "UNKNOWN"
                if row["state_province"] is None
                else row["state_province"] or None
            ),
            re.sub(r"[\W_]", "", row["name"].lower()),
        )
        for row in read_raw_rows(data_dir, "breweries")
        if row["name"]
    }
    actual = approx_similar_names(spark, data_dir).collect()
    assert_precision_and_recall(actual, brute_force_similar_pairs(keys))


def test_splitting_skewed_buckets_preserves_similar_pairs(spark):
    keys = {(None, f"thegreatnorthernbrewingcompany{i**3}") for i in range(60)}
    strings_df = create_local_dataframe(spark, list(keys), "state string, key string")
    pairs_df = similar_by_trigrams(
        strings_df, ["state"], "key", crowded_bucket=3, affordable_pairs=0
    )
    assert row_multiset(pairs_df) == row_multiset(
        similar_by_trigrams(strings_df, ["state"], "key")
    )
    assert_precision_and_recall(pairs_df.collect(), brute_force_similar_pairs(keys))


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(7).sample(range(-100, 200), 300)
    star = [(1000, leaf) for leaf in range(900, 1000)]
    edges_df = create_local_dataframe(
        spark, [*pairwise(chain), *star, *star, (5000, 5000)], "a long, b long"
    )
    expected = dict.fromkeys(chain, -100) | dict.fromkeys(range(900, 1001), 900)
    assert row_multiset(connected_components(edges_df)) == Counter(expected.items())


def test_graph_with_only_self_loops_has_no_components(spark):
    components_df = connected_components(
        create_local_dataframe(spark, [(1, 1)], "a long, b long")
    )
    assert (components_df.columns, components_df.count()) == (["node", "component"], 0)


def test_resolve_pointers_follows_chains_and_detects_cycles(spark):
    chain = [(node, node + 1) for node in range(40)]
    cycles = [(50, 51), (51, 52), (52, 51), (60, 60)]
    resolved_df = resolve_pointers(
        create_local_dataframe(spark, chain + cycles, "node long, target long")
    )
    expected = [(node, 40, 40 - node) for node, _ in chain]
    expected += [(node, None, None) for node, _ in cycles]
    assert row_multiset(resolved_df) == Counter(expected)


def test_address_lines_are_parsed_and_standardised(spark):
    expected = {
        "12 N. Main St., Ste #4": ("12", "north main street", "suite 4", "ok"),
        " 012 NORTH MAIN STREET": ("12", "north main street", None, "ok"),
        "7b St Mary's Rd": ("7b", "saint marys road", None, "ok"),
        "Hopfenweg 3": ("3", "hopfenweg", None, "ok"),
        "Highway 9": (None, "highway 9", None, "no_house_number"),
        "15": ("15", None, None, "no_street"),
        " ": (None, None, None, "missing"),
        None: (None, None, None, "missing"),
    }
    parsed_df = standardise_addresses(
        listings(spark, [{"address_1": line} for line in expected])
    )
    assert [row[1:5] for row in parsed_df.orderBy("record_no").collect()] == list(
        expected.values()
    )


def test_address_variants_parse_to_canonical_components(spark):
    rng = random.Random(11)
    lines, expected = [], []
    for street_type, direction, unit in product(STREET_TYPES, DIRECTIONS, UNIT_TYPES):
        house_no = str(rng.randint(1, 9999))
        unit_no = rng.randint(1, 99)
        street = f"{DIRECTIONS[direction]} höpfen {STREET_TYPES[street_type]}"
        expected.append((house_no, street, f"{UNIT_TYPES[unit]} {unit_no}"))
        variant = rng.choice([street, f"{direction}. Höpfen  {street_type}."])
        lines.append(
            rng.choice([str.upper, str.title])(
                f" {house_no} {variant}, {unit} {unit_no}"
            )
        )
    parsed_df = standardise_addresses(
        listings(spark, [{"street": line} for line in lines])
    )
    assert [row[1:4] for row in parsed_df.orderBy("record_no").collect()] == expected


def test_ids_are_matched_by_address_within_a_city(spark):
    rows = [
        ("a", "Portwick", "12 N Main St"),
        ("a", "Portwick", "12 N Main St"),
        ("b", " PORTWICK", "12 North Main Street, Suite 4"),
        (None, "Portwick", "12 N Main St"),
        ("c", "Elsewhere", "12 N Main St"),
        ("c", "Elsewhere", "12 N Main St"),
        ("d", None, "1 Oak Ave"),
        ("e", None, "1 Oak Ave"),
    ]
    fields = ["id", "city", "address_1"]
    listings_df = listings(
        spark, [dict(zip(fields, row), country="Norland") for row in rows]
    )
    actual_df = shared_addresses(listings_df).select(
        "record_no", "unit", "ids_at_address"
    )
    assert row_multiset(actual_df) == Counter(
        [(0, None, 2), (1, None, 2), (2, "suite 4", 2)]
    )
