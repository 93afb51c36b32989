"""DuckDB SQL equivalents of the exact-count reports, computed from the raw tables."""

from tierlake.plans.sql import GROUP_KEYS, SILVER_LISTINGS


def _standardise_sql(text: str) -> str:
    normalised = (
        rf"regexp_replace(lower(nfc_normalize({text})), '[ \t\r\n]+', ' ', 'g')"
    )
    return f"nullif(trim({normalised}, ' '), '')"


RANKED_GROUPS = f"""
SELECT row_number() OVER ordered AS sort_pos, {GROUP_KEYS}, count(id) AS brewery_count,
    CAST(sum(count(id)) OVER ordered AS BIGINT) AS running_total
FROM {SILVER_LISTINGS} GROUP BY {GROUP_KEYS}
WINDOW ordered AS (ORDER BY count(id) DESC, {GROUP_KEYS})
"""

LOCATION_ROLLUP = f"""
SELECT
    CASE grouping(country, state_province, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'world'
    END AS location_level,
    grouping(brewery_type) = 1 AS all_types, country, state_province, city, brewery_type,
    count(id) AS brewery_count, count(DISTINCT id) AS distinct_ids
FROM {SILVER_LISTINGS}
GROUP BY ROLLUP (country, state_province, city), ROLLUP (brewery_type) HAVING count(*) > 0
"""

TYPE_MIX = f"""
SELECT country, state_province, brewery_type, count(*) AS brewery_count,
    count(*) / sum(count(*)) OVER (PARTITION BY country, state_province) AS state_share,
    sum(count(*)) OVER (PARTITION BY country, brewery_type)
        / sum(count(*)) OVER (PARTITION BY country) AS country_share,
    state_share / country_share AS concentration
FROM {SILVER_LISTINGS} WHERE id IS NOT NULL GROUP BY country, state_province, brewery_type
"""

TOP_CITIES = f"""
SELECT country, state_province,
    CAST(row_number() OVER (PARTITION BY country, state_province ORDER BY sum(n) DESC, city)
        AS INTEGER) AS city_rank,
    city, CAST(sum(n) AS BIGINT) AS brewery_count,
    first(brewery_type ORDER BY n DESC, brewery_type) FILTER (brewery_type IS NOT NULL)
        AS leading_type
FROM (
    SELECT {GROUP_KEYS}, count(*) AS n FROM {SILVER_LISTINGS}
    WHERE id IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
GROUP BY country, state_province, city QUALIFY city_rank <= 3
"""

STANDARD_LOCATION_COUNTS = f"""
SELECT {GROUP_KEYS}, count(id) AS brewery_count, count(DISTINCT spelling) AS spellings
FROM (
    SELECT id, ({GROUP_KEYS}) AS spelling, {_standardise_sql("brewery_type")} AS brewery_type,
        {_standardise_sql("city")} AS city,
        coalesce({_standardise_sql("state_province")}, 'UNKNOWN') AS state_province,
        {_standardise_sql("country")} AS country
    FROM breweries)
GROUP BY ALL
"""
