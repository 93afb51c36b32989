"""Exact, brute-force DuckDB reference queries for the matching jobs. For small tables only."""

from tierlake.plans.sql import (
    ALL_FIELDS,
    GROUP_KEYS,
    SILVER_LISTINGS,
    is_blank_sql,
    normalise_text_sql,
)

_CONTACTS = r"""(
    SELECT *,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
        CASE WHEN length(digits) >= 7 AND replace(digits, digits[1], '') <> '' THEN digits END
            AS phone_digits,
        regexp_replace(lower(trim(website_url, ' ')), '^https?://', '') AS address,
        regexp_replace(regexp_extract(address, '^[^/?#:]*'), '^www\.', '') AS host,
        CASE WHEN host LIKE '%.%' AND host NOT LIKE '% %' THEN host END AS website_host,
        rtrim(regexp_replace(address, '^www\.', ''), '/') AS site,
        CASE WHEN site LIKE '%.%' AND site NOT LIKE '% %' THEN site END AS site_key
    FROM breweries)"""


def _status(raw_col: str, cleaned_col: str) -> str:
    return f"if({is_blank_sql(raw_col)}, 'missing', if({cleaned_col} IS NULL, 'invalid', 'ok'))"


CLEAN_CONTACTS = f"""
SELECT record_no, phone_digits, {_status("phone", "phone_digits")} AS phone_status,
    website_host, {_status("website_url", "website_host")} AS website_status
FROM {_CONTACTS}
"""

SHARED_HOSTS = f"""
SELECT website_host, count(DISTINCT id) AS listings,
    count(DISTINCT (land, town)) FILTER (land IS NOT NULL AND town IS NOT NULL) AS cities,
    count(DISTINCT land) AS countries
FROM (SELECT *, {normalise_text_sql("country")} AS land, {normalise_text_sql("city")} AS town FROM {_CONTACTS})
WHERE website_host IS NOT NULL AND id IS NOT NULL
GROUP BY website_host HAVING listings >= 2 AND cities >= 2
"""

DUPLICATE_PAIRS = rf"""
WITH keyed AS (
    SELECT record_no, id, {normalise_text_sql("country")} AS land, {normalise_text_sql("city")} AS town,
        regexp_replace(lower(name), '[^\p{{L}}\p{{Nd}}]', '', 'g') AS name_key
    FROM breweries WHERE length(name_key) >= 5),
pairs AS (
    SELECT a.record_no AS left_no, b.record_no AS right_no, a.name_key AS one, b.name_key AS other,
        -- DuckDB counts edits in bytes, so each letter of a pair is first given a byte of its own.
        array_to_string(list_distinct(regexp_extract_all(one || other, '.')), '') AS letters,
        array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], '') AS bytes
    FROM keyed a JOIN keyed b USING (land, town)
    WHERE a.record_no < b.record_no AND coalesce(a.id <> b.id, true)
        AND abs(length(a.name_key) - length(b.name_key)) <= 2)
SELECT left_no, right_no,
    CAST(levenshtein(translate(one, letters, bytes), translate(other, letters, bytes)) AS INTEGER)
        AS name_distance
FROM (FROM pairs OFFSET 0) WHERE name_distance <= 2
"""

LISTING_CLUSTERS = f"""
WITH RECURSIVE mentions AS (
    SELECT record_no, unnest(['id ' || id, 'phone ' || phone_digits, 'site ' || site_key]) AS link
    FROM {_CONTACTS}),
links AS (
    SELECT DISTINCT a.record_no, b.record_no AS other
    FROM mentions a JOIN mentions b USING (link)),
reached AS (
    SELECT record_no, record_no AS origin FROM breweries
    WHERE record_no NOT IN (SELECT record_no FROM links WHERE other < record_no)
    UNION
    SELECT other, origin FROM reached JOIN links USING (record_no))
SELECT record_no, cluster_no, count(*) OVER (PARTITION BY cluster_no) AS cluster_size,
    row_number() OVER (
        PARTITION BY cluster_no ORDER BY list_count([{ALL_FIELDS}]) DESC, record_no DESC) = 1
        AS is_survivor
FROM breweries
JOIN (SELECT record_no, min(origin) AS cluster_no FROM reached GROUP BY ALL) USING (record_no)
"""

BUSINESS_COUNTS = f"""
SELECT {GROUP_KEYS}, count(id) AS brewery_count, count(*) FILTER (is_survivor) AS businesses
FROM {SILVER_LISTINGS} JOIN ({LISTING_CLUSTERS}) USING (record_no) GROUP BY ALL
"""
