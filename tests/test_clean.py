"""Tests for schema conformance, null filling, count aggregation and row ordering."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.builders import frame, listings
from tests.comparison import row_multiset
from tierlake import LISTINGS, DatasetSpec
from tierlake.operators.clean import conform, fill_missing, to_silver, union_batches
from tierlake.operators.counts import gold_counts, sort_by_measure
from tierlake.operators.ordering import number_rows
from tierlake.session import session_settings


def test_conform_casts_adds_and_drops_columns(spark):
    raw_df = frame(
        spark, "extra int, latitude string, id int", [{"latitude": "45.5152", "id": 7}]
    )
    conformed_df = conform(raw_df, LISTINGS.schema, strict=True)
    assert conformed_df.columns == LISTINGS.fields
    expected = dict.fromkeys(LISTINGS.fields) | {"id": "7", "latitude": 45.5152}
    assert conformed_df.first().asDict() == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("bad", ["", "1,5"])
def test_invalid_cast_raises_in_strict_mode_and_returns_null_otherwise(
    spark, ansi, bad
):
    raw_df = listings(spark, [{"latitude": bad}])
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert to_silver(raw_df, LISTINGS).first()["latitude"] is None
        with pytest.raises(SparkRuntimeException, match="latitude is not a double"):
            to_silver(raw_df, LISTINGS, strict=True).collect()


@pytest.mark.parametrize(("empty_as_null", "empty"), [(False, ""), (True, "?")])
def test_fill_missing_respects_empty_as_null(spark, empty_as_null, empty):
    df = frame(
        spark, "state string, city string", [{}, {"state": ""}, {"state": "Tavu"}]
    )
    filled_df = fill_missing(df, {"state": "?"}, empty_as_null)
    assert filled_df.collect() == [("?", None), (empty, None), ("Tavu", None)]


def test_union_batches_aligns_columns_by_name_and_keeps_duplicates(spark):
    left_df = frame(spark, "id string, taps int", [{"id": "a", "taps": 1}] * 2)
    right_df = frame(spark, "note string, id string", [{"id": "a", "note": "n"}])
    assert row_multiset(union_batches(left_df, right_df)) == Counter(
        {("a", 1, None): 2, ("a", None, "n"): 1}
    )


def test_gold_counts_duplicates_skips_null_ids_and_sorts_ties_by_key(spark):
    rows = [
        ("1", "Elm"),
        ("1", "Elm"),
        ("2", "Elm"),
        ("3", None),
        ("4", "Oak"),
        (None, "Ash"),
    ]
    raw_df = listings(
        spark, [{"id": listing_id, "city": city} for listing_id, city in rows]
    )
    gold_df = sort_by_measure(
        gold_counts(raw_df, LISTINGS), LISTINGS.measure, LISTINGS.group_keys
    )
    expected = [("Elm", 3), ("Oak", 1), (None, 1), ("Ash", 0)]
    assert gold_df.select("city", LISTINGS.measure).collect() == expected


def test_row_numbers_are_contiguous_when_group_spans_partitions(spark):
    df = spark.range(200).withColumn("key", F.when(F.col("id") >= 180, "small"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(df, ["key"], [F.desc("id")], amount="id")
        actual = numbered_df.filter("key IS NULL").orderBy("position").collect()
    assert [row["position"] for row in actual] == list(range(1, 181))
    assert [row["running_total"] for row in actual] == list(
        accumulate(range(179, -1, -1))
    )
    assert {row["group_size"] for row in actual} == {180}


def test_dataset_spec_rejects_fields_missing_from_schema():
    with pytest.raises(ValueError, match="region"):
        DatasetSpec("shops", LISTINGS.schema, "region", ("city",), "id", "shops")
