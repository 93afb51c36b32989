"""DuckDB SQL equivalents of the data quality checks, run against the raw tables."""

from tierlake.listings import FIELDS
from tierlake.plans.sql import (
    PARSED_LINES,
    SILVER_SNAPSHOTS,
    is_blank_sql,
    json_field,
    not_numeric,
    number,
)

_DECLARED_FIELDS = str(list(FIELDS))
_NOT_NUMERIC = f"{not_numeric('longitude')} OR {not_numeric('latitude')}"
_OUT_OF_RANGE = f"abs({number('latitude')}) > 90 OR abs({number('longitude')}) > 180"
_VIOLATIONS = {
    "id_null": "id IS NULL",
    "id_repeated": "id IN (SELECT id FROM breweries GROUP BY id HAVING count(*) > 1)",
    "type_blank": is_blank_sql("brewery_type"),
    "city_blank": is_blank_sql("city"),
    "state_blank": is_blank_sql("state_province"),
    "coordinate_not_numeric": _NOT_NUMERIC,
    "coordinate_half_missing": "(longitude IS NULL) <> (latitude IS NULL)",
    "coordinate_out_of_range": _OUT_OF_RANGE,
    "state_mismatch": "state IS DISTINCT FROM state_province",
}

FILE_CHECKS = f"""
SELECT file_id,
    count(*) FILTER (outcome = 'blank') AS blank_lines,
    count(record) AS records,
    count(*) FILTER (outcome = 'malformed') AS malformed_lines,
    count(record) FILTER ({json_field("id")} IS NULL) AS null_ids,
    count(*) FILTER (outcome = 'bad_coordinate') AS bad_coordinates,
    count(*) FILTER (NOT list_has_all(json_keys(record), {_DECLARED_FIELDS})) AS missing_keys,
    count(*) FILTER (NOT list_has_all({_DECLARED_FIELDS}, json_keys(record))) AS extra_keys,
    malformed_lines + bad_coordinates = 0 AS passed
FROM {PARSED_LINES} GROUP BY file_id
"""

OBSERVED_KEYS = f"""
SELECT key_name, json_type, count(*) AS records, count(DISTINCT file_id) AS files,
    min(run_date) AS first_date, max(run_date) AS last_date, key_name IN {_DECLARED_FIELDS} AS declared
FROM (
    SELECT file_id, run_date, entry.key AS key_name,
        CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type
    FROM {PARSED_LINES}, json_each(record) entry
    QUALIFY row_number() OVER (PARTITION BY line_id, entry.key ORDER BY entry.id DESC) = 1)
GROUP BY key_name, json_type
"""

RULE_RESULTS = "\nUNION ALL".join(f"""
    SELECT '{name}' AS rule_name, count(*) AS checked_rows, count(*) FILTER ({predicate}) AS violations,
        violations = 0 AS passed
    FROM breweries""" for name, predicate in _VIOLATIONS.items())

COORDINATE_VERDICTS = f"""
SELECT record_no, id, east AS longitude, north AS latitude, verdict
FROM (
    SELECT *, {number("longitude")} AS east, {number("latitude")} AS north,
        CASE WHEN {_NOT_NUMERIC} THEN 'not_numeric'
            WHEN east IS NULL AND north IS NULL THEN 'missing'
            WHEN east IS NULL OR north IS NULL THEN 'half_missing'
            WHEN {_OUT_OF_RANGE} THEN 'out_of_range'
            WHEN east = 0 AND north = 0 THEN 'zero_point' ELSE 'ok' END AS verdict
    FROM breweries)
"""

FIELD_PROFILES = "\nUNION ALL".join(
    f"""
    SELECT '{name}' AS field_name, count(*) - count(v) AS null_count,
        count(*) FILTER (trim(v, ' ') = '') AS blank_count, count(DISTINCT v) AS distinct_count,
        CAST(min(length(v)) AS INTEGER) AS min_length,
        CAST(max(length(v)) AS INTEGER) AS max_length,
        first(v ORDER BY n DESC, v) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT {name} AS v, count({name}) OVER (PARTITION BY {name}) AS n FROM breweries)"""
    for name in FIELDS
)

SNAPSHOT_VERDICTS = f"""
WITH RECURSIVE sizes AS (
    SELECT snapshot_date, count(*) AS row_count, count(*) - count(id) AS null_ids,
        row_number() OVER (ORDER BY snapshot_date) AS n
    FROM {SILVER_SNAPSHOTS} GROUP BY snapshot_date),
rated AS (
    SELECT 0 AS n, '' AS verdict, CAST(NULL AS DATE) AS serving_date, CAST(NULL AS BIGINT) AS usual
    UNION ALL
    SELECT s.n,
        CASE WHEN 10 * null_ids > row_count THEN 'too_many_null_ids'
            WHEN 4 * row_count < 3 * usual THEN 'too_small'
            WHEN 2 * row_count > 3 * usual THEN 'too_large' ELSE 'accepted' END AS rating,
        if(rating = 'accepted', snapshot_date, serving_date),
        if(rating = 'accepted', row_count, usual)
    FROM rated r JOIN sizes s ON s.n = r.n + 1)
SELECT snapshot_date, row_count, null_ids, verdict, serving_date FROM sizes JOIN rated USING (n)
"""

VOLUME_ANOMALIES = f"""
WITH silver AS {SILVER_SNAPSHOTS},
grid AS (
    SELECT state_province,
        unnest((SELECT list(DISTINCT snapshot_date) FROM silver)) AS snapshot_date
    FROM (SELECT DISTINCT state_province FROM silver)),
counts AS (
    SELECT g.snapshot_date, g.state_province, count(record_no) AS row_count
    FROM grid g LEFT JOIN silver s
        ON s.snapshot_date = g.snapshot_date
        AND s.state_province IS NOT DISTINCT FROM g.state_province
    GROUP BY ALL)
SELECT *, CASE WHEN count(*) OVER recent >= 3 THEN median(row_count) OVER recent END AS baseline,
    coalesce(abs(row_count - baseline) >= 5 AND abs(row_count - baseline) > baseline / 4, false)
        AS anomalous
FROM counts
WINDOW recent AS (
    PARTITION BY state_province ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

LATE_ROW_RESTATEMENTS = f"""
SELECT snapshot_date, state_province, count(*) FILTER (days_late > 0) AS late_rows,
    count(id) FILTER (days_late <= 0) AS on_time_count, count(id) AS final_count,
    CAST(max(days_late) AS INTEGER) AS max_days_late
FROM {SILVER_SNAPSHOTS} GROUP BY ALL HAVING late_rows > 0
"""
