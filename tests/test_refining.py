"""Tests for file scans when refining landed files. All lines, valid or malformed, are synthetic."""

from tests.builders import written_plans
from tierlake.listings import LISTINGS
from tierlake.plans.refresh.landing import land_lines
from tierlake.plans.refresh.refine import refine_files
from tierlake.session import create_local_dataframe


def test_landed_files_are_scanned_once(spark, lake):
    lines = [('{"id": "a", "latitude": 1.50}', 1), ('{"id": "b"}', 2), ('{"id": ', 2)]
    land_lines(create_local_dataframe(spark, lines, "line string, file_id long"), lake)
    with written_plans(spark) as plans:
        refine_files(lake)
    assert sum(plan.count("FileScan text") for plan in plans) == 1
    assert lake.silver(LISTINGS).read().select("id", "latitude").collect() == [
        ("a", 1.5)
    ]
