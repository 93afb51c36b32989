"""Tests for reports using small synthetic inputs and hand-calculated expected results."""

from datetime import timedelta

from tests.builders import CHANGE, RESPONSE, change, crawl, frame, listings
from tests.odd_tables import FIRST_DAY, make_timestamp
from tierlake.listings import STATE_COLUMN
from tierlake.plans.changes.as_of import state_counts_over_time
from tierlake.plans.crawls.feeds import feed_freshness, retry_yield
from tierlake.plans.crawls.pages import page_outcomes
from tierlake.plans.history.differences import snapshot_changes, state_movements
from tierlake.plans.history.lifecycles import presence_gaps, transitions
from tierlake.plans.quality.loads import late_row_restatements, volume_anomalies
from tierlake.sources.inputs import RAW_SCHEMAS

DAYS = [FIRST_DAY + timedelta(offset) for offset in range(9)]


def snapshots(spark, field: str, *daily_values: dict[str, str]):
    """Build one snapshot per day from mappings of listing ID to the value of `field`."""
    rows = [
        {
            "snapshot_date": DAYS[day],
            "landed_at": make_timestamp(day),
            "id": listing_id,
            field: value,
        }
        for day, values_by_id in enumerate(daily_values)
        for listing_id, value in values_by_id.items()
    ]
    numbered_rows = (
        {"record_no": record_no, **row} for record_no, row in enumerate(rows)
    )
    return frame(spark, RAW_SCHEMAS["brewery_snapshots"], numbered_rows)


def test_late_change_restates_counts_for_its_event_date(spark):
    listings_df = listings(
        spark, [{"id": "a", STATE_COLUMN: "Old"}, {"id": "b", STATE_COLUMN: "Old"}]
    )
    late_update = change(1, "update", "a", "New")
    deletion = change(2, "delete", "b") | {
        "changed_at": make_timestamp(1),
        "received_at": make_timestamp(1),
    }
    counts_df = state_counts_over_time(
        listings_df, frame(spark, CHANGE, [late_update, deletion])
    )
    assert sorted(counts_df.collect()) == [
        (DAYS[0], "New", 0, 1),
        (DAYS[0], "Old", 2, 1),
        (DAYS[1], "New", 1, 1),
    ]


def test_inserts_deletes_and_moves_reconcile_state_counts(spark):
    snapshots_df = snapshots(
        spark,
        STATE_COLUMN,
        {"a": "X", "b": "X", "c": "X"},
        {"a": "X", "b": "Y", "d": "Y"},
    )
    assert sorted(state_movements(snapshots_df).collect()) == [
        (DAYS[1], "X", 3, 0, 1, 0, 1, 1),
        (DAYS[1], "Y", 0, 1, 0, 1, 0, 2),
    ]
    changes_df = snapshot_changes(snapshots_df).select(
        "id", "change_type", "changed_fields"
    )
    expected = [
        ("b", "update", STATE_COLUMN),
        ("c", "delete", None),
        ("d", "insert", None),
    ]
    assert sorted(changes_df.collect()) == expected


def test_type_duration_spans_first_seen_date_to_next_transition(spark):
    daily_types = [
        {"a": "plan", "b": "plan"},
        {"a": "micro"},
        {"a": "shut"},
        {"a": "shut", "b": "micro"},
    ]
    snapshots_df = snapshots(spark, "brewery_type", *daily_types)
    expected = [("micro", "shut", 1, 1, 1.0), ("plan", "micro", 2, 2, 2.0)]
    assert sorted(transitions(snapshots_df).collect()) == expected
    assert presence_gaps(snapshots_df).collect() == [("b", DAYS[0], DAYS[3], 2, True)]


def test_volume_anomaly_requires_absolute_and_relative_deviation_from_median(spark):
    daily_states = [
        dict.fromkeys(map(str, range(size)), "X") for size in (20, 24, 22, 27, 12)
    ]
    actual = sorted(
        volume_anomalies(snapshots(spark, STATE_COLUMN, *daily_states)).collect()
    )
    assert [row[3:] for row in actual] == [
        *[(None, False)] * 3,
        (22.0, False),
        (23.0, True),
    ]


def test_late_arriving_rows_restate_daily_count(spark):
    arrivals = [
        ("a", make_timestamp(0, 23.9)),
        ("b", make_timestamp(1)),
        (None, make_timestamp(3)),
    ]
    rows = [
        {
            "record_no": record_no,
            "snapshot_date": DAYS[0],
            "id": listing_id,
            "landed_at": landed_at,
        }
        for record_no, (listing_id, landed_at) in enumerate(arrivals)
    ]
    restated_df = late_row_restatements(
        frame(spark, RAW_SCHEMAS["brewery_snapshots"], rows * 2)
    )
    assert restated_df.collect() == [(DAYS[0], "UNKNOWN", 2, 1, 2, 3)]


def test_retries_are_attributed_to_preceding_failure(spark):
    page_1, page_2, page_3 = crawl(1, 0, [{}], [{}], [])
    response_log = [page_1, page_2 | {"status": 503}, page_2 | {"attempt": 2}]
    response_log += [page_3 | {"body": "cut"}, page_3 | {"attempt": 3}]
    responses_df = frame(spark, RESPONSE, response_log)
    expected = [(1, "bad_body", 1, 0), (1, "http", 1, 1), (2, "timeout", 1, 1)]
    assert sorted(retry_yield(responses_df).collect()) == expected
    outcomes_df = page_outcomes(responses_df).select(
        "page", "attempts", "waited_seconds"
    )
    assert sorted(outcomes_df.collect()) == [(1, 1, 0), (2, 2, 1), (3, 3, 3)]


def test_feed_freshness_uses_latest_complete_crawl(spark):
    response_log = (
        crawl(1, 0, [{}, {}], [])
        + crawl(1, 3, [{}])
        + crawl(2, 3, [])
        + crawl(3, 2, [{}])
    )
    assert sorted(feed_freshness(frame(spark, RESPONSE, response_log)).collect()) == [
        (1, 2, 1, DAYS[0], 2, 3),
        (2, 1, 1, DAYS[3], 0, 0),
        (3, 1, 0, None, None, None),
    ]
