"""Tests for table overwrites, edge-case partition values, idempotent writes and crash recovery."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import crash_before_moving_to, list_data_files, local
from tests.comparison import row_multiset
from tests.odd_tables import EDGE_CASE_STATES
from tierlake.session import CHECKPOINT_SETTING, materialise, create_local_dataframe
from tierlake.sources.table import RowCountMismatchError

SCHEMA = "state string, n int"


@pytest.fixture
def table(lake):
    return lake.table("silver", "places", StructType.fromDDL(SCHEMA), "state")


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


def test_edge_case_partition_values_round_trip(table, rows):
    input_rows = [(state, n) for n, state in enumerate(EDGE_CASE_STATES)]
    assert table.replace(rows(*input_rows)) == len(input_rows)
    assert row_multiset(table.read()) == Counter(
        (state or None, n) for state, n in input_rows
    )
    partition_values = ["01", EDGE_CASE_STATES[-1], None]
    assert {row["state"] for row in table.read(only=partition_values).collect()} == set(
        partition_values
    )


def test_replace_removes_old_rows_and_partitions(table, rows):
    table.replace(rows(("a", 1), ("b", 2)))
    table.replace(rows(("b", 3)))
    assert table.read().collect() == [("b", 3)]
    assert table.partition_labels() == {"b"}


def test_empty_table_preserves_schema(table, rows):
    assert table.replace(rows()) == 0
    assert (table.read().columns, table.read().count()) == (["state", "n"], 0)


def test_read_ignores_non_data_files(table, rows):
    table.replace(rows(("a", 1)))
    for subdir in ("", "state=a"):
        (local(table.path) / subdir / "metadata.json").write_text("{}")
    assert table.read().collect() == [("a", 1)]


def test_failed_write_preserves_existing_rows(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            table.read().withColumn("n", F.raise_error("bad row").cast("int"))
        )
    with pytest.raises(RowCountMismatchError):
        table.replace(rows(("b", 2)), expected_rows=2)
    assert table.read().collect() == [("a", 1)]


def test_only_specified_partitions_are_overwritten(table, rows):
    table.replace(rows(("a", 1), ("b", 2), ("c", 3)))
    files_before = list_data_files(f"{table.path}/state=a")
    table.replace_partitions(rows(("b", 4)), ["b", "c"])
    assert row_multiset(table.read()) == Counter([("a", 1), ("b", 4)])
    assert list_data_files(f"{table.path}/state=a") == files_before


def test_write_with_duplicate_idempotency_token_is_skipped(table, rows):
    for token in ("first", "second", "second"):
        table.append(rows(("a", 1)), token)
    assert table.read().count() == 2


WRITE_OPERATIONS = {
    "whole": lambda table, df: table.replace(df.union(table.read(only=["a"]))),
    "partitions": lambda table, df: table.replace_partitions(df),
    "files": lambda table, df: table.replace_files(
        df, table.files_holding(df, ["state"])
    ),
}


@pytest.mark.parametrize("write", WRITE_OPERATIONS)
@pytest.mark.parametrize("step", ["/_retired/", "lake/silver/places", "/done/"])
def test_table_is_consistent_after_crash_between_renames(table, rows, step, write):
    table.replace(rows(("a", 1), ("b", 2)))
    with crash_before_moving_to(step):
        WRITE_OPERATIONS[write](table, rows(("b", 3), ("c", 4)))
    expected = Counter([("a", 1), ("b", 3), ("c", 4)])
    assert row_multiset(table.read()) == expected
    assert row_multiset(table.read_for_update()) == expected


def test_finds_and_replaces_files_in_edge_case_partitions(table, rows):
    table.replace(rows(*((state, 1) for state in EDGE_CASE_STATES), ("kept", 2)))
    matched_files = table.files_holding(rows(("any", 1)), ["n"])
    table.replace_files(
        table.read_files(matched_files).withColumn("n", F.lit(3)), matched_files
    )
    expected = [*((state or None, 3) for state in EDGE_CASE_STATES), ("kept", 2)]
    assert row_multiset(table.read()) == Counter(expected)


def test_partition_values_within_name_limit_round_trip_with_native_reader(
    spark, table, rows
):
    within_limit = ["州" * 25, "x" * 249, "/" * 83]
    too_long = ["x" * 250, "/" * 84]
    table.replace(rows(*((state, 1) for state in within_limit + too_long)))
    native_values = {row["state"] for row in spark.read.parquet(table.path).collect()}
    assert native_values.issuperset(within_limit) and native_values.isdisjoint(too_long)
    assert table.read(only=within_limit + too_long).count() == 5


def test_materialise_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    files = materialise(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)
