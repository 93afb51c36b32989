"""Tests for quarantine replay, schema evolution and retention. Invalid lines are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql.types import StructType

from tests.builders import (
    crash_before_moving_to,
    list_data_files,
    read_audit_metrics,
    frame,
)
from tests.odd_tables import FIRST_DAY
from tierlake.plans.refresh.backfill import backfill, dated_gold, dated_silver
from tierlake.plans.refresh.evolution import (
    append_evolving,
    evolving_silver,
    column_added_dates,
)
from tierlake.plans.refresh.quarantine import release_repaired
from tierlake.plans.refresh.refine import refine_lines
from tierlake.plans.refresh.retention import expire_snapshots, classify_retention
from tierlake.sources.inputs import RAW_SCHEMAS, read_input


def create_bronze_lines(spark, *daily_lines: list[str]):
    dated_lines = [
        (FIRST_DAY + timedelta(offset), line)
        for offset, lines in enumerate(daily_lines)
        for line in lines
    ]
    rows = [
        {"line_id": i, "run_date": day, "line": line}
        for i, (day, line) in enumerate(dated_lines)
    ]
    return frame(spark, RAW_SCHEMAS["bronze_lines"], rows)


@pytest.mark.parametrize("step", ["lake/silver/", "_journal/audit/quarantine"])
def test_interrupted_quarantine_replay_resumes_without_loss_or_duplicates(
    spark, lake, step
):
    values = ["1.5", '"2,5"', '"n/a"', "true", '"1,2,3"', "{"]
    lines_df = create_bronze_lines(
        spark, [f'{{"latitude": {value}}}' for value in values]
    )
    silver, quarantine = refine_lines(lines_df, lake)
    files_before = list_data_files(silver.path)
    with crash_before_moving_to(step):
        release_repaired(lake)
    release_repaired(lake)
    result_df = silver.read().select("line_id", "latitude")
    assert sorted(result_df.collect()) == [(0, 1.5), (1, 2.5), (2, None)]
    assert sorted(row["line_id"] for row in quarantine.read().collect()) == [3, 4, 5]
    assert files_before < list_data_files(silver.path)


def test_schema_evolution_adds_columns_on_first_value_without_rewriting_files(
    spark, lake
):
    approved_schema = StructType.fromDDL(
        "taps int, owner struct<id: bigint>, never string"
    )
    daily_lines = [
        ['{"taps": "2"}', "cut {"],
        ['{"taps": 3}'],
        ['{"owner": {"id": 7}}'],
    ]
    initial_table = append_evolving(
        create_bronze_lines(spark, *daily_lines[:2]), lake, approved_schema
    )
    files_before = list_data_files(initial_table.path)
    append_evolving(create_bronze_lines(spark, *daily_lines), lake, approved_schema)

    table = evolving_silver(lake)
    assert files_before < list_data_files(table.path)
    assert column_added_dates(table) == {"taps": "2024-02-27", "owner": "2024-02-28"}
    result_df = table.read().select("line_id", "taps", "owner.id", "schema_fields")
    assert sorted(result_df.collect()) == [
        (0, None, None, 16),
        (2, 3, None, 17),
        (3, None, 7, 18),
    ]
    assert read_audit_metrics(lake, "evolution")[-1]["lines_left_out"] == 1


def test_retention_uses_iso_weeks_across_year_boundary():
    expected = {
        date(2024, 12, 29): "weekly",
        date(2024, 12, 30): "expired",
        date(2025, 1, 2): "weekly",
        date(2025, 1, 7): "expired",
        date(2025, 1, 8): "daily",
        date(2025, 1, 14): "daily",
    }
    assert classify_retention(expected.keys()) == expected
    assert classify_retention([]) == {}


def test_snapshot_expiry_recovers_from_crash_and_preserves_retained_files(
    spark, odd_dir, lake
):
    snapshots_df = read_input(spark, odd_dir, "brewery_snapshots")
    silver = dated_silver(lake)
    backfill(snapshots_df, lake)
    silver_files = list_data_files(silver.path)
    gold_files = list_data_files(dated_gold(lake).path)
    with crash_before_moving_to("/done/"):
        expire_snapshots(lake)
    retained_dates = {FIRST_DAY + timedelta(offset) for offset in (6, 12, 16)}
    assert {row["snapshot_date"] for row in silver.read().collect()} == retained_dates
    assert expire_snapshots(lake).keys() == retained_dates
    assert backfill(snapshots_df, lake).processed == []
    assert (
        list_data_files(silver.path) < silver_files
        and list_data_files(dated_gold(lake).path) == gold_files
    )
