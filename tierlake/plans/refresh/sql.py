"""DuckDB SQL equivalents of the refresh jobs, computed from the raw tables."""

from tierlake.listings import COORDINATE_FIELDS, FIELDS
from tierlake.plans.objects.sql import STORED_OBJECTS
from tierlake.plans.sql import (
    BAD_COORDINATE,
    CRAWL_TABLES,
    PARSED_LINES,
    SILVER_LISTINGS,
    SILVER_SNAPSHOTS,
    filled_state,
    gold_counts_sql,
    json_field,
    not_numeric,
    typed_fields,
)

GOLD_COUNTS = gold_counts_sql(SILVER_LISTINGS)

DATED_GOLD_COUNTS = gold_counts_sql(SILVER_SNAPSHOTS, ["snapshot_date"])

SILVER_FROM_FILES = f"""
WITH parsed AS {PARSED_LINES}
SELECT {typed_fields(json_field)} FROM parsed
WHERE outcome = 'accepted'
    AND file_id NOT IN (SELECT file_id FROM parsed WHERE outcome IN ('malformed', 'bad_coordinate'))
"""

LINE_OUTCOMES = f"""
WITH parsed AS {PARSED_LINES}
SELECT line_id, file_id, outcome, id, state_province, longitude, latitude,
    CASE WHEN outcome <> 'accepted' THEN line END AS raw_line
FROM parsed
LEFT JOIN (SELECT line_id, {typed_fields(json_field)} FROM parsed WHERE outcome = 'accepted')
    USING (line_id)
WHERE outcome <> 'blank'
"""

GOLD_FROM_CRAWLS = f"""
WITH {CRAWL_TABLES},
chosen AS (
    SELECT feed_id, max(run_date) AS run_date
    FROM crawls ANTI JOIN (FROM served WHERE {BAD_COORDINATE}) USING (feed_id, run_date)
    WHERE complete GROUP BY ALL),
silver AS (SELECT {typed_fields(json_field)} FROM served JOIN chosen USING (feed_id, run_date))
{gold_counts_sql("silver")}
"""

MICROBREWERIES_IN_CHOSEN_STATES = f"""
SELECT record_no, id, name, brewery_type, city, state_province, country, longitude, latitude
FROM {SILVER_LISTINGS}
WHERE brewery_type = 'micro' AND state_province IN ('Marrowvale', 'UNKNOWN', '01', 'Haut/Bas Orlé')
"""

ORDER_COUNTS = f"""
SELECT o_orderstatus, {filled_state("o_orderpriority")} AS o_orderpriority,
    count(o_custkey) AS order_count
FROM orders GROUP BY 1, 2
"""

SILVER_FROM_ARRAYS = f"""
WITH files AS (
    SELECT stored_path, try_cast(try(decode(content)) AS JSON) AS parsed FROM {STORED_OBJECTS}
    WHERE layer = 'bronze' AND ends_with(lower(stored_path), '.json')),
elements AS (
    SELECT stored_path, unnest(json_extract(parsed, '$[*]')) AS record,
        CAST(generate_subscripts(json_extract(parsed, '$[*]'), 1) AS INTEGER) AS record_pos
    FROM files WHERE json_type(parsed) = 'ARRAY'),
refused AS (FROM elements WHERE json_type(record) IS DISTINCT FROM 'OBJECT' OR {BAD_COORDINATE})
SELECT stored_path, record_pos, {typed_fields(json_field)}
FROM elements ANTI JOIN refused USING (stored_path)
"""


def _repair_field_sql(name: str) -> str:
    field_sql = json_field(name)
    if name not in COORDINATE_FIELDS:
        return field_sql
    cast_failed = (
        f"json_type(record, '$.{name}') = 'VARCHAR' AND {not_numeric(field_sql)}"
    )
    repaired = f"if(regexp_matches({field_sql}, '[0-9]'), replace({field_sql}, ',', '.'), NULL)"
    return f"if({cast_failed}, {repaired}, {field_sql})"


REPLAYED_LINES = f"""
WITH mended AS (
    SELECT line_id, outcome AS reason, {", ".join(f"{_repair_field_sql(name)} AS {name}" for name in FIELDS)}
    FROM {PARSED_LINES} WHERE outcome IN ('malformed', 'bad_coordinate')),
passing AS (
    SELECT line_id, {typed_fields()} FROM mended
    WHERE reason <> 'malformed' AND NOT ({" OR ".join(map(not_numeric, COORDINATE_FIELDS))}))
SELECT line_id, reason, passing.line_id IS NOT NULL AS released,
    passing.id, passing.state_province, passing.longitude, passing.latitude
FROM mended LEFT JOIN passing USING (line_id)
"""

EVOLVED_SILVER = f"""
WITH objects AS (
    SELECT line_id, run_date, {json_field("id")} AS id,
        {filled_state(json_field("state_province"))} AS state_province,
        if(json_type(record, '$.district') = 'VARCHAR', record ->> 'district', NULL) AS district,
        CASE WHEN json_type(record, '$.tags') = 'ARRAY'
            AND len(list_filter(json_type(record, '$.tags[*]'), lambda t: t <> 'VARCHAR')) = 0
            THEN coalesce(array_to_string(record ->> '$.tags[*]', ','), '') END AS tag_list,
        CASE WHEN json_type(record, '$.owner.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.owner.id' AS BIGINT) END AS owner_id,
        CASE WHEN json_type(record, '$.owner.verified') = 'BOOLEAN'
            THEN CAST(record ->> '$.owner.verified' AS BOOLEAN) END AS owner_verified,
        nullif(json_type(record, '$.owner') = 'OBJECT', false) AS owner
    FROM {PARSED_LINES} WHERE record IS NOT NULL)
SELECT * EXCLUDE (owner),
    CAST(16 + sign(count(district) OVER so_far) + sign(count(tag_list) OVER so_far)
        + sign(count(owner) OVER so_far) AS INTEGER) AS schema_fields
FROM objects WINDOW so_far AS (ORDER BY run_date)
"""

SNAPSHOT_RETENTION = f"""
WITH days AS (
    SELECT snapshot_date, count(*) AS rows_before, count(id) AS gold_total,
        CASE WHEN max(snapshot_date) OVER () - snapshot_date < 7 THEN 'daily'
            WHEN snapshot_date = max(snapshot_date) OVER (PARTITION BY yearweek(snapshot_date))
            THEN 'weekly' ELSE 'expired' END AS retention
    FROM {SILVER_SNAPSHOTS} GROUP BY snapshot_date)
SELECT snapshot_date, retention, rows_before,
    if(retention = 'expired', 0, rows_before) AS rows_after, gold_total
FROM days
"""
