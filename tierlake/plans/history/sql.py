"""DuckDB reference queries for the history jobs, run against the raw tables."""

from tierlake.listings import DETAILS
from tierlake.plans.sql import ALL_FIELDS, DETAIL_FIELDS, filled_state

_TABLES = f"""
dates AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
    FROM (SELECT DISTINCT snapshot_date FROM brewery_snapshots)),
standing AS (
    SELECT *, to_json([{DETAIL_FIELDS}]) AS details, {filled_state()} AS place
    FROM (
        FROM brewery_snapshots WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY record_no DESC) = 1)
    JOIN dates USING (snapshot_date))"""

_DIFFERING_FIELDS = ", ".join(
    f"if(old.{f} IS DISTINCT FROM new.{f}, '{f}', NULL)" for f in DETAILS
)

SNAPSHOT_CHANGES = f"""
WITH {_TABLES}
SELECT later.snapshot_date, coalesce(new.id, old.id) AS id, earlier.snapshot_date AS previous_date,
    CASE WHEN old.id IS NULL THEN 'insert' WHEN new.id IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    CASE WHEN change_type = 'update' THEN concat_ws(',', {_DIFFERING_FIELDS}) END AS changed_fields
FROM standing old FULL JOIN standing new ON new.id = old.id AND new.n = old.n + 1
JOIN dates later ON later.n = coalesce(new.n, old.n + 1)
JOIN dates earlier ON earlier.n = later.n - 1
WHERE old.details IS DISTINCT FROM new.details
"""

STATE_MOVEMENTS = f"""
WITH {_TABLES},
sides AS (
    SELECT a.n, a.place, true AS is_current, b.id IS NULL AS alone,
        b.id IS NOT NULL AND a.place IS DISTINCT FROM b.place AS moved
    FROM standing a LEFT JOIN standing b ON b.id = a.id AND b.n = a.n - 1
    UNION ALL
    SELECT a.n + 1, a.place, false, b.id IS NULL,
        b.id IS NOT NULL AND a.place IS DISTINCT FROM b.place
    FROM standing a LEFT JOIN standing b ON b.id = a.id AND b.n = a.n + 1)
SELECT snapshot_date, place AS state_province,
    count(*) FILTER (NOT is_current) AS previous_count,
    count(*) FILTER (is_current AND alone) AS added,
    count(*) FILTER (NOT is_current AND alone) AS removed,
    count(*) FILTER (is_current AND moved) AS moved_in,
    count(*) FILTER (NOT is_current AND moved) AS moved_out,
    count(*) FILTER (is_current) AS current_count
FROM sides JOIN dates USING (n) WHERE n > 1 GROUP BY ALL
"""

LATEST_RECORDS = f"""
WITH {_TABLES}
SELECT {ALL_FIELDS}, min(snapshot_date) OVER listing AS first_seen, snapshot_date AS last_seen,
    CAST(count(*) OVER listing AS INTEGER) AS snapshots_seen,
    n = (SELECT max(n) FROM dates) AS is_current
FROM standing WINDOW listing AS (PARTITION BY id) QUALIFY n = max(n) OVER listing
"""

LISTING_VERSIONS = f"""
WITH {_TABLES},
runs AS (
    SELECT {ALL_FIELDS}, min(snapshot_date) AS valid_from, max(n) + 1 AS n
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY id, details ORDER BY n) AS run FROM standing)
    GROUP BY {ALL_FIELDS}, run)
SELECT {ALL_FIELDS},
    CAST(row_number() OVER (PARTITION BY id ORDER BY valid_from) AS INTEGER) AS version_no,
    valid_from, snapshot_date AS valid_to
FROM runs LEFT JOIN dates USING (n)
"""

TYPE_TRANSITIONS = f"""
WITH {_TABLES},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY n) AS sighting,
        sighting - row_number() OVER (PARTITION BY id, brewery_type ORDER BY n) AS run
    FROM standing),
runs AS (
    SELECT id, brewery_type, min(snapshot_date) AS since, min(sighting) AS opens,
        max(sighting) AS closes
    FROM marked GROUP BY id, brewery_type, run)
SELECT old.brewery_type AS from_type, new.brewery_type AS to_type, count(*) AS transitions,
    count(DISTINCT old.id) AS listings, avg(new.since - old.since) AS mean_stay_days
FROM runs old JOIN runs new ON new.id = old.id AND new.opens = old.closes + 1 GROUP BY ALL
"""

PRESENCE_GAPS = f"""
WITH {_TABLES}
SELECT id, snapshot_date AS last_seen, lead(snapshot_date) OVER timeline AS back_on,
    CAST(lead(n) OVER timeline - n - 1 AS INTEGER) AS missed_snapshots,
    lead(details) OVER timeline <> details AS came_back_changed
FROM standing WINDOW timeline AS (PARTITION BY id ORDER BY n) QUALIFY missed_snapshots > 0
"""
