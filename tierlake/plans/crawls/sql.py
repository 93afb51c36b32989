"""DuckDB reference queries for the crawl jobs, run against the raw tables."""

from tierlake.plans.sql import (
    BAD_COORDINATE,
    CRAWL_TABLES,
    GROUP_KEYS,
    json_field,
    typed_fields,
)

_URL = "format('https://feed{}.example/list?page={}&per_page=200', feed_id, page)"

# Whitespace and escaping in `record_json` are unspecified, so compare it as parsed JSON.
RAW_SNAPSHOTS = f"""
WITH {CRAWL_TABLES}
SELECT feed_id, run_date, page, record_pos, {json_field("id")} AS id,
    CAST(record AS VARCHAR) AS record_json
FROM served
JOIN (SELECT feed_id, max(run_date) AS run_date FROM crawls WHERE complete GROUP BY ALL)
    USING (feed_id, run_date)
"""

PAGE_OUTCOMES = f"""
WITH {CRAWL_TABLES}
SELECT feed_id, run_date, page, {_URL} AS url,
    coalesce(a.attempt, 3) AS attempts,
    [0, 1, 3][attempts] AS waited_seconds,
    coalesce(a.status, third.status) AS status,
    CASE WHEN a.attempt IS NOT NULL THEN NULL WHEN third.status IS NULL THEN 'timeout'
        WHEN third.status >= 400 THEN 'http' ELSE 'bad_body' END AS error,
    a.record_count
FROM (SELECT DISTINCT feed_id, run_date, page FROM api_responses)
LEFT JOIN answers a USING (feed_id, run_date, page)
LEFT JOIN (FROM requests WHERE attempt = 3) third USING (feed_id, run_date, page)
"""

MISSING_PAGES = f"""
WITH {CRAWL_TABLES},
ends AS (
    SELECT feed_id, run_date, min(page) AS empty_page FROM answers
    WHERE record_count = 0 AND page >= 1 GROUP BY ALL)
SELECT feed_id, run_date, page, {_URL} AS url, CAST(count(attempt) AS INTEGER) AS recorded_attempts
FROM page_numbers
ANTI JOIN answers USING (feed_id, run_date, page)
LEFT JOIN ends USING (feed_id, run_date)
LEFT JOIN requests USING (feed_id, run_date, page)
WHERE coalesce(page <= empty_page, true)
GROUP BY ALL
"""

DECODED_PAGES = f"""
WITH {CRAWL_TABLES},
elements AS (
    SELECT feed_id, run_date, page, attempt, unnest(range(1, record_count + 1)) AS record_pos,
        unnest(json_extract(parsed, '$[*]')) AS record
    FROM requests WHERE record_count IS NOT NULL
    UNION ALL
    SELECT feed_id, run_date, page, attempt, 0, NULL
    FROM requests WHERE status < 400 AND record_count IS NULL)
SELECT feed_id, run_date, page, attempt, CAST(record_pos AS INTEGER) AS record_pos,
    CASE WHEN record IS NULL THEN 'bad_body' WHEN {BAD_COORDINATE} THEN 'bad_coordinate' END
        AS problem,
    {typed_fields(json_field, fill=False)}
FROM elements
"""

RUN_LEDGER = f"""
WITH {CRAWL_TABLES},
sizes AS (
    SELECT feed_id, run_date, count(*) AS records, bool_or(bad) AS bad,
        count(DISTINCT ({GROUP_KEYS})) AS gold_groups, count(id) AS ids
    FROM (SELECT feed_id, run_date, {BAD_COORDINATE} AS bad, {typed_fields(json_field)} FROM served)
    GROUP BY ALL)
SELECT feed_id, run_date,
    CASE WHEN NOT complete THEN 'ingest_failed' WHEN bad THEN 'refine_failed' ELSE 'done' END
        AS outcome,
    CASE WHEN complete THEN coalesce(records, 0) END AS bronze_rows,
    CASE WHEN outcome = 'done' THEN coalesce(records, 0) END AS silver_rows,
    CASE WHEN outcome = 'done' THEN coalesce(gold_groups, 0) END AS gold_rows,
    CASE WHEN outcome = 'done' THEN coalesce(ids, 0) END AS gold_total
FROM crawls LEFT JOIN sizes USING (feed_id, run_date)
"""

CRAWL_ALERTS = f"""
WITH {CRAWL_TABLES},
failed AS (
    SELECT feed_id, run_date, stop_page AS failed_page,
        (SELECT CAST(coalesce(sum(record_count), 0) AS BIGINT) FROM ready r
         WHERE r.feed_id = c.feed_id AND r.run_date = c.run_date) AS records_before,
        (SELECT max(run_date) FROM crawls g
         WHERE g.feed_id = c.feed_id AND g.complete AND g.run_date < c.run_date) AS last_good_date
    FROM crawls c WHERE NOT complete)
SELECT *,
    (SELECT CAST(count(*) AS INTEGER) FROM crawls c
     WHERE c.feed_id = f.feed_id AND c.run_date <= f.run_date
        AND coalesce(c.run_date > f.last_good_date, true)) AS failures_in_a_row
FROM failed f
"""

PAGE_OVERLAP = f"""
WITH {CRAWL_TABLES},
ids AS (
    SELECT feed_id, run_date, page, {json_field("id")} AS id,
        count(DISTINCT page) OVER (PARTITION BY feed_id, run_date, {json_field("id")}) AS pages
    FROM served)
SELECT feed_id, run_date, count(DISTINCT page) AS page_count, count(page) AS records,
    count(DISTINCT id) AS distinct_ids, count(id) - count(DISTINCT id) AS surplus_records,
    count(DISTINCT id) FILTER (pages > 1) AS ids_on_several_pages
FROM crawls LEFT JOIN ids USING (feed_id, run_date) WHERE complete GROUP BY ALL
"""

FEED_FRESHNESS = f"""
WITH {CRAWL_TABLES},
feeds AS (
    SELECT feed_id, count(*) AS crawls, count(*) FILTER (complete) AS complete_crawls,
        max(run_date) FILTER (complete) AS snapshot_date
    FROM crawls GROUP BY ALL),
sizes AS (
    SELECT feed_id, run_date AS snapshot_date, CAST(sum(record_count) AS BIGINT) AS snapshot_records
    FROM ready GROUP BY ALL)
SELECT feeds.*, snapshot_records,
    CAST((SELECT max(run_date) FROM api_responses) - feeds.snapshot_date AS INTEGER) AS days_stale
FROM feeds LEFT JOIN sizes USING (feed_id, snapshot_date)
"""

RETRY_YIELD = f"""
WITH {CRAWL_TABLES},
retried AS (
    SELECT feed_id, run_date, page, answers.attempt AS answered_by,
        CAST(unnest(range(1, coalesce(answers.attempt, 3))) AS INTEGER) AS attempt
    FROM (SELECT DISTINCT feed_id, run_date, page FROM requests)
    LEFT JOIN answers USING (feed_id, run_date, page))
SELECT attempt AS failed_attempt,
    CASE WHEN status IS NULL THEN 'timeout' WHEN status >= 400 THEN 'http' ELSE 'bad_body' END
        AS error,
    count(*) AS pages_retried, count(*) FILTER (answered_by = attempt + 1) AS pages_rescued
FROM retried LEFT JOIN requests USING (feed_id, run_date, page, attempt) GROUP BY 1, 2
"""
