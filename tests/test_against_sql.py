"""Tests that each job with an exact result matches its reference SQL on edge-case and sample data."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from tests.comparison import find_first_difference, run_sql
from tierlake import catalog
from tierlake.plans.changes import sql as changes_sql
from tierlake.plans.crawls import sql as crawls_sql
from tierlake.plans.geo import sql as geo_sql
from tierlake.plans.history import sql as history_sql
from tierlake.plans.matching import sql as matching_sql
from tierlake.plans.objects import sql as objects_sql
from tierlake.plans.quality import sql as quality_sql
from tierlake.plans.refresh import sql as refresh_sql
from tierlake.plans.reports import sql as reports_sql
from tierlake.streaming import sql as streaming_sql

JOBS = catalog.jobs()
REFERENCE_SQL = {
    "count_by_type_and_location": refresh_sql.GOLD_COUNTS,
    "refine_silver_table": refresh_sql.SILVER_FROM_FILES,
    "full_refresh": refresh_sql.GOLD_FROM_CRAWLS,
    "backfill_dated_snapshots": refresh_sql.DATED_GOLD_COUNTS,
    "refine_with_quarantine": refresh_sql.LINE_OUTCOMES,
    "lookup_by_location": refresh_sql.MICROBREWERIES_IN_CHOSEN_STATES,
    "refresh_other_dataset": refresh_sql.ORDER_COUNTS,
    "refine_bronze_arrays": refresh_sql.SILVER_FROM_ARRAYS,
    "evolve_silver_schema": refresh_sql.EVOLVED_SILVER,
    "replay_quarantine": refresh_sql.REPLAYED_LINES,
    "expire_old_snapshots": refresh_sql.SNAPSHOT_RETENTION,
    "refresh_stage_counts": crawls_sql.RUN_LEDGER,
    "fetch_pages_with_retry": crawls_sql.PAGE_OUTCOMES,
    "list_missing_page_urls": crawls_sql.MISSING_PAGES,
    "decode_page_payloads": crawls_sql.DECODED_PAGES,
    "audit_page_overlap": crawls_sql.PAGE_OVERLAP,
    "alert_failed_crawls": crawls_sql.CRAWL_ALERTS,
    "report_feed_freshness": crawls_sql.FEED_FRESHNESS,
    "measure_retry_yield": crawls_sql.RETRY_YIELD,
    "publish_to_layers": objects_sql.UPLOAD_OUTCOMES,
    "read_binary_objects": objects_sql.BINARY_OBJECTS,
    "audit_coordinate_casts": quality_sql.COORDINATE_VERDICTS,
    "check_bronze_quality": quality_sql.FILE_CHECKS,
    "check_silver_quality": quality_sql.RULE_RESULTS,
    "gate_snapshot_publication": quality_sql.SNAPSHOT_VERDICTS,
    "profile_fields": quality_sql.FIELD_PROFILES,
    "detect_schema_drift": quality_sql.OBSERVED_KEYS,
    "flag_volume_anomalies": quality_sql.VOLUME_ANOMALIES,
    "restate_counts_for_late_rows": quality_sql.LATE_ROW_RESTATEMENTS,
    "detect_snapshot_changes": history_sql.SNAPSHOT_CHANGES,
    "keep_latest_per_id": history_sql.LATEST_RECORDS,
    "build_listing_history": history_sql.LISTING_VERSIONS,
    "daily_state_movements": history_sql.STATE_MOVEMENTS,
    "type_transitions": history_sql.TYPE_TRANSITIONS,
    "find_presence_gaps": history_sql.PRESENCE_GAPS,
    "merge_changes_into_silver": changes_sql.MERGED_SILVER,
    "update_gold_incrementally": changes_sql.COUNT_MOVEMENTS,
    "counts_as_of_time": changes_sql.STATE_COUNTS_OVER_TIME,
    "resolve_merged_ids": changes_sql.MERGE_TARGETS,
    "rank_gold_groups": reports_sql.RANKED_GROUPS,
    "rollup_counts_by_location": reports_sql.LOCATION_ROLLUP,
    "type_mix_by_state": reports_sql.TYPE_MIX,
    "top_cities_per_state": reports_sql.TOP_CITIES,
    "counts_by_standard_location": reports_sql.STANDARD_LOCATION_COUNTS,
    "fill_unknown_states": geo_sql.RECOVERED_STATES,
    "fill_missing_coordinates": geo_sql.ESTIMATED_POSITIONS,
    "flag_misplaced_coordinates": geo_sql.MISPLACED_POSITIONS,
    "map_grid_counts": geo_sql.GRID_COUNTS,
    "nearest_breweries": geo_sql.NEAREST_NEIGHBOURS,
    "count_nearby_competitors": geo_sql.NEARBY_COMPETITORS,
    "find_brewery_districts": geo_sql.DISTRICTS,
    "normalise_contacts": matching_sql.CLEAN_CONTACTS,
    "chains_by_website": matching_sql.SHARED_HOSTS,
    "find_duplicate_listings": matching_sql.DUPLICATE_PAIRS,
    "cluster_duplicate_listings": matching_sql.LISTING_CLUSTERS,
    "count_distinct_businesses": matching_sql.BUSINESS_COUNTS,
    "stream_ingest_pages": streaming_sql.LANDED_PAGES,
    "stream_refine_silver": streaming_sql.REFINED_LINES,
    "stream_gold_counts": streaming_sql.TIMELY_DAILY_COUNTS,
    "stream_apply_changes": streaming_sql.LATEST_EDITS,
    "stream_gold_from_changes": streaming_sql.GOLD_AFTER_CHANGES,
    "stream_change_activity": streaming_sql.CHANGE_ACTIVITY,
    "stream_fetch_health": streaming_sql.FETCH_HEALTH,
    "stream_crawl_completion": streaming_sql.CRAWL_COMPLETION,
}


@pytest.fixture(scope="module")
def differences(request, spark):
    """Run the selected comparisons in a thread pool, since jobs on tiny tables are mostly idle."""

    def compare_with_sql(name: str, data_dir: str) -> str | None:
        actual = JOBS[name](spark.newSession(), data_dir).toArrow()
        return find_first_difference(actual, run_sql(data_dir, REFERENCE_SQL[name]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            compare_with_sql, name, request.getfixturevalue(tables)
        )
        for name, tables in map(itemgetter("name", "tables"), cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_job_matches_reference_sql(differences, name, tables):
    assert differences[name, tables].result() is None
