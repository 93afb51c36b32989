"""Tests that streaming results are unaffected by arrival order or a crash during a micro-batch."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    CHANGE,
    change,
    crash_before_moving_to,
    list_data_files,
    frame,
    local,
)
from tests.comparison import find_first_difference, run_sql
from tierlake.plans.changes.incremental import IncrementalGold
from tierlake.plans.sql import CRAWL_TABLES, PARSED_LINES, SILVER_SNAPSHOTS
from tierlake.sources.inputs import read_input
from tierlake.streaming import changes, crawls, layers, sql
from tierlake.streaming.runner import read_parquet_stream


@pytest.fixture
def run_roughly(spark, odd_dir, lake, tmp_path):
    """Return a runner that streams randomly ordered rows from two overlapping files.

    The second file is backdated by 30 days. The query crashes while processing it and is restarted.
    """

    def run(source: str, start_query, crash_at: str) -> None:
        table = pq.read_table(f"{odd_dir}/{source}.parquet")
        shuffled_rows = table.take(
            random.Random(0).sample(range(len(table)), len(table))
        )
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream = read_parquet_stream(
            spark, str(input_dir), read_input(spark, odd_dir, source).schema
        )

        pq.write_table(
            shuffled_rows[: len(shuffled_rows) // 2], input_dir / "first.parquet"
        )
        start_query(stream, lake).awaitTermination()
        pq.write_table(
            shuffled_rows[len(shuffled_rows) // 4 :], input_dir / "second.parquet"
        )
        os.utime(input_dir / "second.parquet", (0, time.time() - 30 * 24 * 3600))
        with crash_before_moving_to(crash_at):
            start_query(stream, lake).awaitTermination()
        start_query(stream, lake).awaitTermination()

    return run


@pytest.fixture
def differs(odd_dir):
    return lambda df, expected_sql: find_first_difference(
        df.toArrow(), run_sql(odd_dir, expected_sql)
    )


@pytest.fixture
def side_table_matches(odd_dir, lake):
    """Return a check that an audit table and a reference query have the same non-zero row count."""

    def row_counts_match(table_name: str, expected_sql: str) -> bool:
        audit_table = pq.read_table(local(f"{lake.root}/audit/{table_name}"))
        return len(audit_table) == len(run_sql(odd_dir, expected_sql)) > 0

    return row_counts_match


def test_pages_are_ingested_exactly_once(
    lake, run_roughly, differs, side_table_matches
):
    run_roughly(
        "api_responses", crawls.start_page_ingest, "_journal/bronze/streamed_pages"
    )
    assert not differs(crawls.LandedPages(lake).contents(), sql.LANDED_PAGES)
    failed_attempts_sql = (
        f"WITH {CRAWL_TABLES} FROM requests WHERE record_count IS NULL"
    )
    assert side_table_matches("failed_attempts", failed_attempts_sql)


def test_requests_are_counted_once_per_window(lake, run_roughly, differs):
    run_roughly("api_responses", crawls.start_fetch_health, "fetch_health/done/")
    assert not differs(crawls.read_health_windows(lake), sql.FETCH_HEALTH)


def test_crawl_completion_handles_out_of_order_pages(lake, run_roughly, differs):
    run_roughly(
        "api_responses",
        crawls.start_crawl_completion,
        "_journal/audit/crawl_completion",
    )
    assert not differs(crawls.get_completion_table(lake).read(), sql.CRAWL_COMPLETION)


def test_lines_are_refined_or_quarantined_exactly_once(
    lake, run_roughly, differs, side_table_matches
):
    run_roughly("bronze_lines", layers.start_refining, "lake/silver/")
    assert not differs(layers.get_streamed_silver_table(lake).read(), sql.REFINED_LINES)
    invalid_lines_sql = (
        f"FROM {PARSED_LINES} WHERE outcome IN ('malformed', 'bad_coordinate')"
    )
    assert side_table_matches("streamed_quarantine", invalid_lines_sql)


def test_replaying_same_or_extended_input_adds_no_duplicates(
    spark, odd_dir, lake, differs, tmp_path
):
    initial_rows = pq.read_table(f"{odd_dir}/bronze_lines.parquet")[::4]
    pq.write_table(initial_rows, tmp_path / "bronze_lines.parquet")
    layers.stream_refine_silver(spark, str(tmp_path), lake.root)
    layers.stream_refine_silver(spark, odd_dir, lake.root)
    assert not differs(
        layers.stream_refine_silver(spark, odd_dir, lake.root), sql.REFINED_LINES
    )


def test_snapshot_rows_are_counted_exactly_once(
    lake, run_roughly, differs, side_table_matches
):
    run_roughly("brewery_snapshots", layers.start_daily_counts, "lake/gold/")
    assert not differs(
        layers.get_streamed_gold_table(lake).read(), sql.TIMELY_DAILY_COUNTS
    )
    assert side_table_matches(
        "too_late_rows", f"FROM {SILVER_SNAPSHOTS} WHERE days_late > 3"
    )


def test_stale_changes_do_not_overwrite_newer_records(
    lake, run_roughly, differs, side_table_matches
):
    run_roughly("brewery_changes", changes.start_applying_changes, "lake/silver/")
    assert not differs(changes.LatestEdits(lake).read(), sql.LATEST_EDITS)
    missing_id_sql = "SELECT DISTINCT change_id FROM brewery_changes WHERE id IS NULL"
    assert side_table_matches("changes_without_id", missing_id_sql)


def test_small_upsert_applies_without_rewriting_base_files(spark, lake):
    latest_edits = changes.LatestEdits(lake, merge_at_share=10)
    latest_edits.upsert(
        frame(spark, CHANGE, [change(2, "insert", "a"), change(3, "insert", "b")]),
        "one",
    )
    base_files = list_data_files(latest_edits.table.path)
    latest_edits.upsert(
        frame(spark, CHANGE, [change(1, "delete", "a"), change(4, "delete", "b")]),
        "two",
    )
    assert base_files < list_data_files(latest_edits.table.path)
    actual = (
        latest_edits.read()
        .select("id", "change_id", "deleted", "changes_seen")
        .collect()
    )
    assert sorted(actual) == [("a", 2, False, 2), ("b", 4, True, 2)]


def test_incremental_gold_matches_full_recompute(
    spark, odd_dir, lake, run_roughly, differs
):
    counts = IncrementalGold(lake)
    counts.start_from(read_input(spark, odd_dir, "breweries"))
    run_roughly("brewery_changes", changes.start_live_gold, "_journal/gold/")
    assert not differs(counts.gold.read(), sql.GOLD_AFTER_CHANGES)


def test_activity_counts_redelivered_changes_once(
    lake, run_roughly, differs, side_table_matches
):
    run_roughly("brewery_changes", changes.start_change_activity, "_journal/gold/")
    assert not differs(
        changes.get_activity_table(lake).read().drop("day"), sql.CHANGE_ACTIVITY
    )
    late_predicate = "epoch(received_at) - epoch(changed_at) > 24 * 3600"
    assert side_table_matches(
        "overdue_changes",
        f"SELECT DISTINCT change_id FROM brewery_changes WHERE {late_predicate}",
    )
