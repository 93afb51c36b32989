"""Tests for side tables that jobs write alongside their results. Malformed lines are synthetic."""

from collections import Counter

import pytest

from tests.builders import frame, listings
from tests.comparison import row_multiset
from tierlake.plans.crawls.monitoring import alert_failed_crawls
from tierlake.plans.matching.identity import cluster_duplicate_listings
from tierlake.plans.quality.listings import check_listings
from tierlake.plans.quality.loads import gate_snapshot_publication
from tierlake.plans.refresh.landing import land_lines
from tierlake.plans.refresh.refine import refine_files


@pytest.fixture
def stored(spark, lake):
    return lambda name: spark.read.parquet(f"{lake.root}/{name}")


def test_rejected_files_are_recorded_with_reason(spark, lake, stored):
    files = {1: ["{}", " "], 2: ["{}", '{"id": '], 3: ['{"latitude": ""}', "{}"]}
    rows = [
        {"file_id": file_id, "line": line}
        for file_id, lines in files.items()
        for line in lines
    ]
    land_lines(frame(spark, "file_id long, line string", rows), lake)
    assert refine_files(lake) == 1
    rejected_files = sorted(stored("audit/refused_files").collect())
    assert rejected_files == [(2, "malformed", 1), (3, "bad_coordinate", 1)]


def test_rerun_does_not_duplicate_alerts(spark, odd_dir, lake):
    alerts = row_multiset(alert_failed_crawls(spark, odd_dir, lake.root))
    assert (
        alerts
        and row_multiset(alert_failed_crawls(spark, odd_dir, lake.root)) == alerts
    )


def test_violating_records_are_listed_per_rule(spark, lake, stored):
    valid_row = {
        "brewery_type": "micro",
        "city": "Elm",
        "state_province": "Tavu",
        "state": "Tavu",
    }
    overrides = [{"id": "a"}, {"id": "b"}, {"id": "b", "city": " "}]
    check_listings(
        listings(spark, [valid_row | override for override in overrides]), lake
    )
    expected = [("city_blank", 2), ("id_repeated", 1), ("id_repeated", 2)]
    assert sorted(stored("audit/rule_violations").collect()) == expected


def test_every_snapshot_is_published_or_quarantined(spark, odd_dir, lake, stored):
    verdicts_df = gate_snapshot_publication(spark, odd_dir, lake.root)
    accepted_df = verdicts_df.filter("verdict = 'accepted'").select(
        "snapshot_date", "row_count"
    )
    rejected_df = verdicts_df.filter("verdict <> 'accepted'").select(
        "snapshot_date", "verdict", "row_count"
    )
    published_df = stored("silver/accepted_snapshots").groupBy("snapshot_date").count()
    quarantined_df = (
        stored("audit/held_snapshots").groupBy("snapshot_date", "verdict").count()
    )
    assert (row_multiset(published_df), row_multiset(quarantined_df)) == (
        row_multiset(accepted_df),
        row_multiset(rejected_df),
    )


def test_deduplicated_listings_contain_only_survivor_records(
    spark, sample_dir, lake, stored
):
    clusters = cluster_duplicate_listings(spark, sample_dir, lake.root).collect()
    survivors = Counter((row["record_no"],) for row in clusters if row["is_survivor"])
    assert (
        row_multiset(stored("silver/deduplicated_listings").select("record_no"))
        == survivors
    )
