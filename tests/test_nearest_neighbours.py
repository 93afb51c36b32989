"""Tests for nearest-neighbour search: edge cases and shuffle behaviour."""

import pytest

from tests.builders import listings, written_plans
from tierlake.listings import located
from tierlake.operators import cells
from tierlake.operators.cells import AXES, DEFAULT_SPLIT_THRESHOLDS, SplitThresholds
from tierlake.operators.neighbours import nearest_neighbours

LOW_SKEW_THRESHOLDS = SplitThresholds(targets=8, pairs=0)
STREET_ROWS = [(i, f"id {i // 2}", "45", f"10.{i:03}") for i in range(30)]


def nearest(spark, rows, thresholds=DEFAULT_SPLIT_THRESHOLDS):
    fields = ["record_no", "id", "latitude", "longitude"]
    points = located(listings(spark, [dict(zip(fields, row)) for row in rows]))
    return nearest_neighbours(points, "record_no", "id", 3, thresholds)


def collect_neighbours_by_record(neighbours_df) -> dict[int, list[int]]:
    neighbours = {}
    for record_no, _, neighbour_no, _ in sorted(neighbours_df.collect()):
        neighbours.setdefault(record_no, []).append(neighbour_no)
    return neighbours


def test_materialised_cell_probes_exclude_id_and_axis_columns(spark, monkeypatch):
    columns = set()
    original_materialise = cells.materialise_measured

    def materialise_spy(probes_df, **metrics):
        columns.update(probes_df.dtypes)
        return original_materialise(probes_df, **metrics)

    monkeypatch.setattr(cells, "materialise_measured", materialise_spy)
    nearest(spark, STREET_ROWS, LOW_SKEW_THRESHOLDS)
    assert columns and not [
        name for name, dtype in columns if name in AXES or dtype == "string"
    ]


def test_plan_prefilters_targets_and_avoids_partial_collect_list(spark):
    with written_plans(spark) as plans:
        nearest(spark, STREET_ROWS).write.format("noop").mode("append").save()
    assert any(
        "region_cell_x" in node and "LeftSemi" in node
        for node in plans[-1].splitlines()
    )
    assert "partial_collect_list" not in plans[-1]


@pytest.mark.parametrize("crowding", [DEFAULT_SPLIT_THRESHOLDS, LOW_SKEW_THRESHOLDS])
def test_handles_null_and_duplicate_ids_at_same_location(spark, crowding):
    ids = ["chain", "chain", None, "a", "b", None, "c", "d"]
    colocated = [
        (record_no, listing_id, "45", "10") for record_no, listing_id in enumerate(ids)
    ]
    distant = [(8, "chain", "-45", "-170"), (9, "e", "-44", "-170")]
    unlocated = [(10, "a", None, "10"), (11, "f", "0", "0"), (12, None, "north", "")]
    assert collect_neighbours_by_record(
        nearest(spark, colocated + distant + unlocated, crowding)
    ) == {
        **dict.fromkeys([0, 1], [2, 3, 4]),
        2: [0, 1, 3],
        **dict.fromkeys([3, 4, 5, 6, 7], [0, 1, 2]),
        8: [9, 2, 3],
        9: [8, 0, 1],
    }


def test_duplicate_rows_count_twice_as_queries_and_targets(spark):
    rows = [(0, "a", "45", "10")] * 2 + [(1, "b", "45", "11")]
    assert collect_neighbours_by_record(nearest(spark, rows)) == {0: [1, 1], 1: [0, 0]}


@pytest.mark.parametrize("rows", [0, 1])
def test_returns_no_neighbours_for_fewer_than_two_rows(spark, rows):
    assert nearest(spark, STREET_ROWS[:rows]).count() == 0
