"""Physical plan tests for scalability: pruning, partial aggregation and skew handling."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tierlake import catalog
from tierlake.operators.joins import skew_join
from tierlake.plans.refresh.summarise import (
    count_by_type_and_location,
    lookup_by_location,
)
from tierlake.plans.reports.locations import rank_gold_groups, top_cities_per_state
from tierlake.session import session_settings


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_gold_uses_column_pruning_and_partial_aggregation(spark, odd_dir, plan_of):
    plan = plan_of(count_by_type_and_location(spark, odd_dir))
    columns = (
        "id:string,brewery_type:string,city:string,state_province:string,country:string"
    )
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "partial_count" in plan


def test_lookup_uses_partition_pruning_and_predicate_pushdown(spark, odd_dir, plan_of):
    plan = plan_of(lookup_by_location(spark, odd_dir))
    assert "PartitionFilters: [state_province" in plan
    assert "EqualTo(brewery_type,micro)" in plan


def test_top_cities_are_limited_before_the_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 3, Partial" in plan_of(top_cities_per_state(spark, odd_dir))


@pytest.mark.parametrize(
    "name",
    [
        "decode_page_payloads",
        "fetch_pages_with_retry",
        "audit_coordinate_casts",
        "detect_schema_drift",
        "standardise_street_addresses",
        "flag_volume_anomalies",
        "keep_latest_per_id",
    ],
)
def test_plan_avoids_python_udfs_single_partitions_and_cross_joins(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(catalog.jobs()[name](spark, odd_dir))
    for node in ("Python", "MapInArrow", "SinglePartition", "Cartesian", "NestedLoop"):
        assert node not in plan


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_uploaded_records_use_native_file_scan(spark, odd_dir, plan_of, file_format):
    plan = plan_of(catalog.jobs()[f"read_{file_format}_files"](spark, odd_dir))
    assert re.search(rf"FileScan {file_format} .*/deliveries/", plan)
    assert "Python" not in plan and "MapIn" not in plan


def test_page_body_is_not_a_shuffle_key(spark, odd_dir, plan_of):
    plan = plan_of(catalog.jobs()["decode_page_payloads"](spark, odd_dir))
    assert not re.search(r"hashpartitioning\([^)]*body", plan)


def test_global_ranking_shuffles_one_row_per_range_to_single_partition(
    spark, odd_dir, plan_of
):
    nodes = plan_of(rank_gold_groups(spark, odd_dir)).splitlines()
    (exchange_input,) = [
        child for node, child in pairwise(nodes) if "SinglePartition" in node
    ]
    assert re.search(r"HashAggregate\(keys=\[0#\d+, _range#\d+\]", exchange_input)
    assert any(
        "windowspecdefinition(_range" in node and "_row#" in node for node in nodes
    )


def test_skew_join_splits_hot_key_despite_aggregation_on_join_key(spark, plan_of):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    join_key = F.when(F.col("id") % 20 == 0, F.col("id")).otherwise(-1)
    skewed_df = spark.range(100_000, numPartitions=6).withColumn("key", join_key)
    with session_settings(spark, settings):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        checksum_df = joined_df.agg(F.sum(F.col("id") % F.col("count")))
        checksum_df.collect()
        assert "skew=true" in plan_of(checksum_df)
