"""DuckDB batch queries that define the expected final output of each streaming job."""

from tierlake.listings import DETAILS
from tierlake.plans.changes.sql import MERGED_SILVER
from tierlake.plans.sql import (
    CRAWL_TABLES,
    PARSED_LINES,
    SILVER_SNAPSHOTS,
    gold_counts_sql,
    json_field,
    typed_fields,
    latest_changes_sql,
)

_DETAILS_UNLESS_DELETED = ", ".join(
    f"if(op = 'delete', NULL, {name}) AS {name}" for name in DETAILS
)

LANDED_PAGES = f"""
WITH {CRAWL_TABLES}
SELECT feed_id, run_date, page, attempt, CAST(record_count AS BIGINT) AS record_count,
    len([1 FOR record IN json_extract(parsed, '$[*]') IF {json_field("id")} IS NULL]) AS null_ids
FROM answers
"""

FETCH_HEALTH = """
SELECT window_start, count(*) AS requests, count(*) - count(status) AS timeouts,
    count(*) FILTER (status >= 400) AS http_errors, count(*) FILTER (attempt > 1) AS retries,
    avg(elapsed_ms) AS mean_elapsed_ms,
    requests >= 10 AND 4 * (timeouts + http_errors) > requests AS alert
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(requested_at)))
        - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
    FROM (SELECT DISTINCT * FROM api_responses))
GROUP BY window_start
"""

CRAWL_COMPLETION = f"""
WITH {CRAWL_TABLES}
SELECT feed_id, run_date, crawls.complete, CAST(count(page) AS INTEGER) AS pages_ready,
    CAST(coalesce(sum(record_count), 0) AS BIGINT) AS records_ready,
    CASE WHEN crawls.complete THEN make_timestamp(epoch_us(max(requested_at))) END AS ready_at
FROM crawls LEFT JOIN ready USING (feed_id, run_date) GROUP BY feed_id, run_date, crawls.complete
"""

REFINED_LINES = f"""
SELECT line_id, {typed_fields(json_field)} FROM {PARSED_LINES} WHERE outcome = 'accepted'
"""

TIMELY_DAILY_COUNTS = gold_counts_sql(
    f"{SILVER_SNAPSHOTS} WHERE days_late <= 3", ["snapshot_date"]
)

LATEST_EDITS = f"""
SELECT id, {_DETAILS_UNLESS_DELETED}, change_id, op = 'delete' AS deleted, changes_seen
FROM {latest_changes_sql()}
JOIN (SELECT id, count(DISTINCT change_id) AS changes_seen FROM brewery_changes GROUP BY id)
    USING (id)
"""

GOLD_AFTER_CHANGES = gold_counts_sql(f"({MERGED_SILVER}) WHERE id IS NOT NULL")

CHANGE_ACTIVITY = """
SELECT date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS window_start, op,
    count(*) FILTER (NOT overdue) AS changes, count(DISTINCT id) FILTER (NOT overdue) AS listings,
    count(*) FILTER (overdue) AS overdue_changes
FROM (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(changed_at) > 86400000000 AS overdue
    FROM brewery_changes)
GROUP BY ALL
"""
