"""Tests for landing delivered files. All lines, including the malformed ones, are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.builders import local
from tierlake.listings import LISTINGS
from tierlake.plans.refresh.landing import land_lines, landed_files
from tierlake.session import create_local_dataframe

LINES_SCHEMA = "line string, file_id long"


def test_landing_writes_exactly_one_file_per_source_file(spark, lake):
    lines = [("{}", 1), ("{}", 1), (None, 1), ('{"é":\n', -2), ("{}", None)]
    assert (
        land_lines(
            create_local_dataframe(spark, lines, LINES_SCHEMA).repartition(3), lake
        )
        == 5
    )
    table = landed_files(lake, LISTINGS)
    assert [
        len(list(folder.iterdir())) for folder in local(table.path).glob("*=*")
    ] == [1, 1, 1]
    expected = [("{}", 1), ("{}", 1), ("", 1), ('{"é":\t', -2), ("{}", None)]
    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_failed_landing_preserves_existing_files_and_empty_landing_overwrites_them(
    spark, lake
):
    lines_df = create_local_dataframe(spark, [("{}", 1)], LINES_SCHEMA)
    table = landed_files(lake, LISTINGS)
    land_lines(lines_df, lake)
    with pytest.raises(Exception, match="bad row"):
        land_lines(
            table.read().withColumn("line", F.raise_error("bad row").cast("string")),
            lake,
        )
    assert table.read().collect() == [("{}", 1)]
    assert (land_lines(lines_df.limit(0), lake), table.read().count()) == (0, 0)
