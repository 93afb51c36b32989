"""Tests for incremental silver, gold and history updates, including replays and crash recovery."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    CHANGE,
    change,
    crash_before_moving_to,
    list_data_files,
    frame,
    listings,
)
from tests.comparison import row_multiset, find_first_difference, run_sql
from tests.odd_tables import FIRST_DAY
from tierlake.listings import STATE_COLUMN
from tierlake.plans.changes.incremental import IncrementalGold
from tierlake.plans.changes.merge import MergedSilver
from tierlake.plans.history.sql import LISTING_VERSIONS
from tierlake.plans.history.versions import extend_history, history_table
from tierlake.sources.inputs import read_input
from tierlake.sources.partitions import NULL_PARTITION_LABEL


@pytest.fixture
def directory(spark):
    rows = [
        ("mover", "Old"),
        ("mover", "Older"),
        ("closer", "Shut"),
        ("stayer", "Calm"),
    ]
    return listings(
        spark, [{"id": listing_id, STATE_COLUMN: state} for listing_id, state in rows]
    )


@pytest.fixture
def edits(spark):
    rows = [change(5, "update", "mover", "New"), change(6, "delete", "closer")]
    return frame(spark, CHANGE, rows * 2).withColumn("batch", F.lit("monday"))


@pytest.fixture
def outdated_edits(spark):
    rows = [
        change(1, "update", "mover", "Stale"),
        change(2, "insert", "closer", "Stale"),
    ]
    return frame(spark, CHANGE, rows).withColumn("batch", F.lit("tuesday"))


def test_merge_rewrites_only_affected_partitions(
    lake, directory, edits, outdated_edits
):
    silver = MergedSilver(lake)
    silver.start_from(directory)
    unaffected_files = list_data_files(f"{silver.table.path}/{STATE_COLUMN}=Calm")
    assert silver.merge(edits) == ["monday"]
    assert silver.table.partition_labels() == {"Calm", "New"}
    assert (
        list_data_files(f"{silver.table.path}/{STATE_COLUMN}=Calm") == unaffected_files
    )

    files_before_replay = list_data_files(silver.table.path)
    assert silver.merge(edits.union(outdated_edits)) == []
    assert list_data_files(silver.table.path) == files_before_replay


@pytest.mark.parametrize("step", ["lake/silver/breweries", "breweries_versions"])
def test_merge_can_be_retried_after_crash(lake, directory, edits, step):
    silver = MergedSilver(lake)
    silver.start_from(directory)
    with crash_before_moving_to(step):
        silver.merge(edits)
    silver.merge(edits)
    merged_df = silver.table.read().select("id", STATE_COLUMN, "change_id")
    assert row_multiset(merged_df) == Counter(
        [("mover", "New", 5), ("stayer", "Calm", None)]
    )


def test_applying_batch_to_gold_is_idempotent(lake, directory, edits, outdated_edits):
    updater = IncrementalGold(lake)
    updater.start_from(directory)
    with crash_before_moving_to("_journal/gold/"):
        updater.apply(edits)
    updater.apply(edits)
    updater.apply(edits)
    updater.apply(edits.union(outdated_edits).withColumn("batch", F.lit("tuesday")))
    gold_df = updater.gold.read().select(STATE_COLUMN, "brewery_count")
    assert row_multiset(gold_df) == Counter([("New", 1), ("Calm", 1)])


def test_single_id_update_rewrites_one_file_in_partition(spark, lake):
    silver = MergedSilver(lake, rows_per_file=10)
    silver.start_from(
        listings(spark, [{"id": str(i), STATE_COLUMN: "Big"} for i in range(50)])
    )
    before = list_data_files(silver.table.path)
    update_df = frame(spark, CHANGE, [change(1, "update", "7", "Big")])
    silver.merge(update_df.withColumn("batch", F.lit("monday")))
    after = list_data_files(silver.table.path)
    assert (len(before), len(before - after), len(after - before)) == (5, 1, 1)
    assert row_multiset(silver.table.read().select("change_id")) == {
        (None,): 49,
        (1,): 1,
    }


@pytest.mark.parametrize("kind", [MergedSilver, IncrementalGold])
def test_table_is_reinitialised_only_when_snapshot_differs(
    lake, directory, edits, kind
):
    updater = kind(lake)
    is_silver = kind is MergedSilver
    apply, table = (
        (updater.merge, updater.table) if is_silver else (updater.apply, updater.gold)
    )

    def read_states() -> list[str]:
        return sorted(row[STATE_COLUMN] for row in table.read().collect())

    updater.start_from(directory)
    apply(edits)
    updater.start_from(directory.repartition(2))
    assert read_states() == ["Calm", "New"]
    updater.start_from(directory.filter("id <> 'stayer'"))
    assert read_states() == ["Old", "Older", "Shut"]
    apply(edits)
    assert read_states() == ["New"]


def test_history_with_late_arriving_data_matches_full_rebuild(spark, odd_dir, lake):
    snapshots_df = read_input(spark, odd_dir, "brewery_snapshots")
    is_late_day = F.col("snapshot_date") == FIRST_DAY + timedelta(5)
    is_late_row = F.col("record_no") % 3 == 0
    extend_history(snapshots_df.filter(~is_late_day & ~is_late_row), lake)
    with crash_before_moving_to("listing_history_records"):
        extend_history(snapshots_df.filter(is_late_day), lake)
    extend_history(snapshots_df.filter(is_late_day), lake)
    history_df = extend_history(snapshots_df.filter(is_late_row), lake)
    assert (
        find_first_difference(history_df.toArrow(), run_sql(odd_dir, LISTING_VERSIONS))
        is None
    )


def test_extend_history_does_not_rewrite_closed_versions(spark, odd_dir, lake):
    snapshots_df = read_input(spark, odd_dir, "brewery_snapshots")
    extend_history(
        snapshots_df.filter(F.col("snapshot_date") < FIRST_DAY + timedelta(6)), lake
    )
    closed_files = {
        file
        for file in list_data_files(history_table(lake).path)
        if NULL_PARTITION_LABEL not in file
    }
    history_df = extend_history(snapshots_df, lake)
    assert closed_files and closed_files <= list_data_files(history_table(lake).path)
    assert (
        find_first_difference(history_df.toArrow(), run_sql(odd_dir, LISTING_VERSIONS))
        is None
    )
