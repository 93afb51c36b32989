"""Tests for the intermediate results materialised while building the version history."""

from datetime import timedelta

import pytest

from tests.builders import frame
from tests.odd_tables import FIRST_DAY
from tierlake.plans.history import versions
from tierlake.sources.inputs import RAW_SCHEMAS


@pytest.mark.parametrize("outdated_rows", [1, 12_000])
def test_unchanged_record_is_materialised_once(spark, lake, monkeypatch, outdated_rows):
    days = [FIRST_DAY + timedelta(offset) for offset in range(6)]
    observations = [*[(days[1], "Outdated")] * outdated_rows, *zip(days, "AAABBA")]
    rows = [
        {"record_no": record_no, "snapshot_date": day, "id": "a", "name": name}
        for record_no, (day, name) in enumerate(observations)
    ]
    original_materialise = versions.materialise_measured
    materialised = []

    def materialise_spy(df, **metrics):
        materialised.append(original_materialise(df, **metrics))
        return materialised[-1]

    monkeypatch.setattr(versions, "materialise_measured", materialise_spy)
    history_df = versions.extend_history(
        frame(spark, RAW_SCHEMAS["brewery_snapshots"], rows), lake
    )
    actual = history_df.select("version_no", "name", "valid_from", "valid_to").collect()
    expected = [
        (1, "A", days[0], days[3]),
        (2, "B", days[3], days[5]),
        (3, "A", days[5], None),
    ]
    assert sorted(actual) == expected
    assert [df.dropna(subset="record").count() for df, _ in materialised] == [3]
