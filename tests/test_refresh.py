"""Tests for end-to-end refreshes, backfills, compaction and exports."""

import json
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    crash_before_moving_to,
    list_data_files,
    read_audit_metrics,
    frame,
    listings,
    local,
)
from tests.comparison import row_multiset, find_first_difference, read_raw_rows, run_sql
from tests.odd_tables import FIRST_DAY
from tierlake import LISTINGS
from tierlake.listings import FIELDS, STATE_COLUMN
from tierlake.operators.clean import to_silver
from tierlake.plans.quality.layers import describe_partitions, reconcile
from tierlake.plans.refresh import sql
from tierlake.plans.refresh.backfill import backfill, dated_gold
from tierlake.plans.refresh.compaction import compact, rows_with_files
from tierlake.plans.refresh.daily import (
    refresh_from_crawls,
    refresh_from_lines,
    refresh_from_rows,
)
from tierlake.plans.refresh.landing import encode_records_json, landed_rows
from tierlake.plans.refresh.refine import refine
from tierlake.plans.refresh.runs import LakeBusy, Run, run_stages, sole_run
from tierlake.plans.refresh.summarise import summarise
from tierlake.sources.inputs import RAW_SCHEMAS, read_input


def create_state_listings(spark, *states):
    return listings(spark, [{"id": "a", STATE_COLUMN: state} for state in states])


def test_refresh_keeps_only_latest_snapshot(spark, lake):
    refresh_from_rows(create_state_listings(spark, "Gone", "Kept"), lake)
    row_counts = refresh_from_rows(
        create_state_listings(spark, "Kept", "Kept", None), lake
    )
    assert row_counts == {"bronze": 3, "silver": 3, "gold": 2}
    assert row_multiset(describe_partitions(lake)) == Counter(
        [("Kept", 2, 1, 2), ("UNKNOWN", 1, 1, 1)]
    )


@pytest.mark.parametrize(
    ("refresh", "source"),
    [
        (refresh_from_crawls, "api_responses"),
        (refresh_from_lines, "bronze_lines"),
        (refresh_from_rows, "breweries"),
    ],
)
def test_empty_source_produces_empty_layers_with_schemas(spark, lake, refresh, source):
    empty_df = frame(spark, RAW_SCHEMAS[source], [])
    assert refresh(empty_df, lake) == {"bronze": 0, "silver": 0, "gold": 0}
    assert lake.silver(LISTINGS).read().columns == LISTINGS.fields
    assert lake.gold(LISTINGS).read().columns == LISTINGS.gold_schema.names


def test_invalid_coordinate_fails_run_and_preserves_silver(spark, lake):
    refine(create_state_listings(spark, "Kept"), lake)
    with pytest.raises(Exception, match="latitude is not a double"):
        refresh_from_rows(
            listings(spark, [{"latitude": "n/a"}]), lake, run=Run(retries=0)
        )
    assert lake.silver(LISTINGS).read().select(STATE_COLUMN).collect() == [("Kept",)]
    assert not lake.gold(LISTINGS).exists()


def test_resumed_run_skips_completed_stages(spark, lake):
    source_df = create_state_listings(spark, "A", "B")
    run = Run(retries=0)
    with crash_before_moving_to("lake/silver/"):
        refresh_from_rows(source_df, lake, run=run)
    bronze_files = list_data_files(landed_rows(lake, LISTINGS).path)
    assert refresh_from_rows(source_df, lake, run=run) == {
        "bronze": 2,
        "silver": 2,
        "gold": 2,
    }
    assert list_data_files(landed_rows(lake, LISTINGS).path) == bronze_files


def test_failing_stage_retries_twice_and_blocks_downstream_stages(lake):
    stages = {"first": lambda: 1 // 0, "second": lambda: pytest.fail("must not run")}
    with pytest.raises(ZeroDivisionError):
        run_stages(lake, stages, Run(retry_wait_seconds=0))
    events = [entry["event"] for entry in read_audit_metrics(lake, "stage_failures")]
    assert events == ["retry", "retry", "failure"]


def test_lake_lock_prevents_concurrent_runs(lake):
    with sole_run(lake), pytest.raises(LakeBusy):
        run_stages(lake, {"only": lambda: 1})
    assert run_stages(lake, {"only": lambda: 1}) == {"only": 1}


def test_gold_is_sorted_descending_and_reconciliation_detects_stale_counts(spark, lake):
    refine(create_state_listings(spark, *"ABBCCC"), lake)
    assert summarise(lake) == (6, 3)
    gold = lake.gold(LISTINGS)
    assert pq.read_table(local(gold.path))[LISTINGS.measure].to_pylist() == [3, 2, 1]

    refine(create_state_listings(spark, *"ABCCC"), lake)
    checks_df = reconcile(
        create_state_listings(spark, *"AABCCC"),
        lake.silver(LISTINGS).read(),
        gold.read(),
    )
    expected = [("A", False, True), ("B", True, False), ("C", True, True)]
    assert row_multiset(
        checks_df.select(STATE_COLUMN, "rows_match", "counts_match")
    ) == Counter(expected)


def test_backfill_resumes_and_reprocesses_individual_days(spark, odd_dir, lake):
    snapshots_df = read_input(spark, odd_dir, "brewery_snapshots")
    gold = dated_gold(lake)
    days = [FIRST_DAY + timedelta(offset) for offset in range(7)]
    assert backfill(snapshots_df, lake, last=days[5]) == (
        [*days[:4], days[5]],
        [days[4]],
    )
    assert min(backfill(snapshots_df, lake, days_per_step=3).processed) == days[6]

    files_before = list_data_files(gold.path)
    backfill(snapshots_df, lake, days[1], days[1], redo=True)
    rewritten_partitions = {
        file.partition("/")[0] for file in files_before ^ list_data_files(gold.path)
    }
    assert rewritten_partitions == {f"snapshot_date={days[1]}"}
    assert (
        find_first_difference(
            gold.read().toArrow(), run_sql(odd_dir, sql.DATED_GOLD_COUNTS)
        )
        is None
    )


def test_backfill_reprocesses_completed_day_with_new_rows(spark, odd_dir, lake):
    snapshots_df = read_input(spark, odd_dir, "brewery_snapshots")
    backfill(snapshots_df.filter("record_no > 5"), lake)
    assert backfill(snapshots_df, lake).processed == [FIRST_DAY]
    actual = dated_gold(lake).read().toArrow()
    assert (
        find_first_difference(actual, run_sql(odd_dir, sql.DATED_GOLD_COUNTS)) is None
    )


def test_compaction_minimises_file_count_and_preserves_rows(spark, lake):
    table = lake.silver(LISTINGS)
    for _ in range(3):
        table.append(to_silver(create_state_listings(spark, *"AAAAAAA", ""), LISTINGS))
    rows_before = row_multiset(table.read())
    assert compact(table, rows_per_file=10) == 24
    assert row_multiset(table.read()) == rows_before
    rows_per_file_df = (
        rows_with_files(table).groupBy(STATE_COLUMN, "_file").count().drop("_file")
    )
    assert row_multiset(rows_per_file_df) == Counter(
        [("A", 10), ("A", 10), ("A", 1), (None, 3)]
    )


def test_exported_records_round_trip(spark, data_dir):
    source = {row.pop("record_no"): row for row in read_raw_rows(data_dir, "breweries")}
    exported = encode_records_json(spark, data_dir).collect()
    assert sorted(row["record_no"] for row in exported) == sorted(source)
    for row in exported:
        original = [(name, source[row["record_no"]][name]) for name in FIELDS]
        assert list(json.loads(row["record_json"]).items()) == original
        assert [(name, row[name]) for name in FIELDS] == original
        assert row["key_count"] == len(FIELDS)
