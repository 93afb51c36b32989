"""DuckDB reference queries that fully recompute the change jobs' results from the raw tables."""

from tierlake.plans.sql import (
    ALL_FIELDS,
    GROUP_KEYS,
    typed_fields,
    utc_date_sql,
    latest_changes_sql,
)

_MADE = utc_date_sql("changed_at")
_RECEIVED = utc_date_sql("received_at")


def _daily_silver_sql(condition: str) -> str:
    """Build a subquery for silver on each of `days`, applying changes that match `condition`."""
    return f"""(
    WITH won AS (
        SELECT * FROM days JOIN brewery_changes ON {condition} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY day, id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT day, {typed_fields()} FROM (
        SELECT day, {ALL_FIELDS}
        FROM (SELECT *, unnest((SELECT list(day) FROM days)) AS day FROM breweries)
        ANTI JOIN won USING (day, id) WHERE id IS NOT NULL
        UNION ALL
        SELECT day, {ALL_FIELDS} FROM won WHERE op <> 'delete'))"""


MERGED_SILVER = f"""
WITH won AS {latest_changes_sql()}
SELECT {typed_fields()}, change_id FROM (
    SELECT {ALL_FIELDS}, NULL AS change_id FROM breweries ANTI JOIN won USING (id)
    UNION ALL
    SELECT {ALL_FIELDS}, change_id FROM won WHERE op <> 'delete')
"""

COUNT_MOVEMENTS = f"""
WITH days AS (SELECT DISTINCT {_RECEIVED} AS day FROM brewery_changes)
SELECT day AS batch_date, {GROUP_KEYS}, CAST(sum(sign) AS BIGINT) AS delta,
    count(*) FILTER (sign = 1) AS brewery_count
FROM (
    SELECT *, 1 AS sign FROM {_daily_silver_sql(f"{_RECEIVED} <= day")}
    UNION ALL
    SELECT *, -1 FROM {_daily_silver_sql(f"{_RECEIVED} < day")})
GROUP BY ALL HAVING delta <> 0
"""

STATE_COUNTS_OVER_TIME = f"""
WITH days AS (SELECT DISTINCT {_MADE} AS day FROM brewery_changes)
SELECT day AS as_of_date, state_province, count(*) FILTER (known) AS known_count,
    count(*) FILTER (NOT known) AS true_count
FROM (
    SELECT *, true AS known FROM {_daily_silver_sql(f"{_MADE} <= day AND {_RECEIVED} <= day")}
    UNION ALL
    SELECT *, false FROM {_daily_silver_sql(f"{_MADE} <= day")})
GROUP BY ALL
"""

MERGE_TARGETS = f"""
WITH RECURSIVE won AS {latest_changes_sql()},
retired AS (SELECT id, merged_into FROM won WHERE op = 'delete' AND merged_into IS NOT NULL),
ended AS (
    SELECT id, merged_into AS final_id, 1 AS hops FROM retired
    WHERE merged_into NOT IN (SELECT id FROM retired)
    UNION ALL
    SELECT retired.id, final_id, hops + 1 FROM retired JOIN ended ON ended.id = merged_into)
SELECT retired.id, final_id, hops,
    CASE WHEN final_id IS NULL THEN 'loop' WHEN op = 'delete' THEN 'deleted' ELSE 'live' END
        AS outcome
FROM retired LEFT JOIN ended ON ended.id = retired.id LEFT JOIN won ON won.id = final_id
"""
