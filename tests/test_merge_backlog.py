"""Tests for merging multiple change batches in a single call."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    CHANGE,
    change,
    crash_before_moving_to,
    list_data_files,
    frame,
    listings,
    written_plans,
)
from tests.comparison import row_multiset
from tierlake.listings import STATE_COLUMN
from tierlake.plans.changes.merge import MergedSilver
from tierlake.session import session_settings


def create_backlog_df(spark, *batches):
    changes = [
        {**row, "batch": f"day {day}"}
        for day, batch in enumerate(batches, 1)
        for row in batch
    ]
    return frame(spark, f"{CHANGE}, batch string", changes)


def test_backlog_merge_joins_only_ids_of_existing_rows(spark, lake):
    rows = [
        ("a", "Old"),
        ("a", "Old"),
        (None, "Old"),
        ("b", "Old"),
        ("c", "Late"),
        ("d", "Late"),
    ]
    silver = MergedSilver(lake)
    silver.start_from(
        listings(
            spark,
            [{"id": listing_id, STATE_COLUMN: state} for listing_id, state in rows],
        )
    )
    batches = {
        "day 1": [change(1, "update", "a", "New")],
        "day 2": [change(2, "delete", "a"), change(3, "update", "b", "New")],
        "day 3": [change(4, "insert", "a", "Back"), change(5, "delete", "c")],
    }
    changes = [{**row, "batch": day} for day, batch in batches.items() for row in batch]
    with written_plans(spark) as plans:
        assert silver.merge(frame(spark, f"{CHANGE}, batch string", changes)) == list(
            batches
        )
    rewrite_plans = [
        plan for plan in plans if re.search(r"FileScan parquet \[id#\d+,name#", plan)
    ]
    assert len(rewrite_plans) == len(batches) and not any(
        "Join" in plan for plan in rewrite_plans
    )
    expected = [
        ("a", "Back", 4),
        (None, "Old", None),
        ("b", "New", 3),
        ("d", "Late", None),
    ]
    assert row_multiset(
        silver.table.read().select("id", STATE_COLUMN, "change_id")
    ) == Counter(expected)


def test_initial_load_reads_snapshot_once(spark, lake):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    snapshot_df = listings(
        spark, [{"id": listing_id, STATE_COLUMN: "Old"} for listing_id in "abc"]
    )
    MergedSilver(lake).start_from(
        snapshot_df.mapInArrow(count_rows, snapshot_df.schema)
    )
    assert rows_read.value == 3


@pytest.mark.parametrize("ids", [[], ["a", "a", None]])
def test_later_batch_skips_range_partitioning_and_survives_restart(spark, lake, ids):
    snapshot_df = listings(spark, [{"id": listing_id} for listing_id in ids])
    silver = MergedSilver(lake)
    silver.start_from(snapshot_df)
    changes_df = create_backlog_df(
        spark, [change(1, "insert", "b", "New")], [change(2, "update", "b", "Newer")]
    )
    with written_plans(spark) as plans:
        silver.merge(changes_df)
    assert sum("rangepartitioning" in plan for plan in plans) == 1
    silver.start_from(snapshot_df)
    assert silver.merge(create_backlog_df(spark)) == []
    expected = [*((listing_id, None) for listing_id in ids), ("b", 2)]
    assert row_multiset(silver.table.read().select("id", "change_id")) == Counter(
        expected
    )


def test_interrupted_backlog_resumes_with_pending_edge_case_rows(spark, lake):
    rows = [
        ("a", None),
        ("b", None),
        ("b", ""),
        (None, ""),
        ("c", "50% a/b+c"),
        ("d", "Calm"),
    ]
    silver = MergedSilver(lake)
    silver.start_from(
        listings(
            spark,
            [{"id": listing_id, STATE_COLUMN: state} for listing_id, state in rows * 2],
        )
    )
    unaffected_files = list_data_files(f"{silver.table.path}/{STATE_COLUMN}=Calm")
    changes_df = create_backlog_df(
        spark,
        [change(1, "update", "a", "New"), change(2, "delete", None)] * 2,
        [change(3, "insert", "e", "")],
        [
            change(4, "delete", "b"),
            change(5, "update", "a"),
            change(6, "update", "c", "New"),
        ],
    )
    with crash_before_moving_to("breweries_versions"):
        silver.merge(changes_df)
    silver.merge(changes_df)
    expected = [("a", "UNKNOWN", 5), ("c", "New", 6), ("e", None, 3)]
    expected += [(None, None, None), ("d", "Calm", None)] * 2
    assert row_multiset(
        silver.table.read().select("id", STATE_COLUMN, "change_id")
    ) == Counter(expected)
    assert (
        list_data_files(f"{silver.table.path}/{STATE_COLUMN}=Calm") == unaffected_files
    )


@pytest.mark.parametrize("state", ["Big", ""])
def test_upserts_skewed_to_one_state_are_spread_across_tasks(spark, lake, state):
    silver = MergedSilver(lake, rows_per_file=100)
    silver.start_from(listings(spark, []))
    first_batch = [change(1, "insert", "0", state)]
    second_batch = [change(2, "update", str(i), state) for i in range(1000)]
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ):
        silver.merge(create_backlog_df(spark, first_batch, second_batch))
    assert (
        len(
            {
                re.search(r"part-\d+", file)[0]
                for file in list_data_files(silver.table.path)
            }
        )
        > 1
    )
    merged_df = silver.table.read().select(F.col("id").cast("int"), "change_id")
    assert row_multiset(merged_df) == Counter((i, 2) for i in range(1000))
