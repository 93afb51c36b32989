"""DuckDB reference queries for the geospatial jobs.

The neighbour queries compute pairwise distances by brute force. This makes them a simple check on
the spatial searches, but suitable only for small tables.
"""

from tierlake.plans.sql import LOCATED_LISTINGS, is_blank_sql, normalise_text_sql


def _distance(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
            * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"""


def _lower_median(column: str) -> str:
    return f"list({column} ORDER BY {column})[(count(*) + 1) // 2]"


_DISTANCE_KM = _distance("a.latitude", "a.longitude", "b.latitude", "b.longitude")
_CLOSE_LATITUDE = "b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01"

RECOVERED_STATES = f"""
WITH tallies AS (
    SELECT a.record_no, b.state_province, count(b.record_no) AS n
    FROM breweries a LEFT JOIN (FROM breweries WHERE NOT {is_blank_sql("state_province")}) b
        ON {normalise_text_sql("a.country")} = {normalise_text_sql("b.country")} AND {normalise_text_sql("a.city")} = {normalise_text_sql("b.city")}
    WHERE {is_blank_sql("a.state_province")} GROUP BY ALL)
SELECT record_no, if(2 * max(n) > sum(n), arg_max(state_province, n), 'UNKNOWN') AS filled_state,
    CAST(sum(n) AS BIGINT) AS witnesses, max(n) AS votes
FROM tallies GROUP BY record_no
"""

ESTIMATED_POSITIONS = f"""
WITH located AS {LOCATED_LISTINGS},
wanting AS (FROM breweries ANTI JOIN located USING (record_no)),
donations AS (
    SELECT a.record_no, 'postal_code' AS basis, b.latitude, b.longitude
    FROM wanting a JOIN located b USING (country, city)
    WHERE left(a.postal_code, 5) = left(b.postal_code, 5)
    UNION ALL
    SELECT a.record_no, 'city', b.latitude, b.longitude
    FROM wanting a JOIN located b USING (country, state_province, city)),
estimates AS (
    SELECT record_no, basis, count(*) AS donors, {_lower_median("latitude")} AS north,
        {_lower_median("longitude")} AS east
    FROM donations GROUP BY record_no, basis
    QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY basis = 'city') = 1)
SELECT record_no, coalesce(basis, 'none') AS basis, coalesce(donors, 0) AS donors,
    north AS latitude, east AS longitude
FROM wanting LEFT JOIN estimates USING (record_no)
"""

MISPLACED_POSITIONS = f"""
WITH located AS {LOCATED_LISTINGS},
centres AS (
    SELECT country, state_province, city, {_lower_median("latitude")} AS north,
        {_lower_median("longitude")} AS east
    FROM located GROUP BY country, state_province, city HAVING count(*) >= 5)
SELECT record_no, {_distance("latitude", "longitude", "north", "east")} AS distance_km,
    CASE WHEN abs(longitude) <= 90 AND {_distance("longitude", "latitude", "north", "east")} <= 100
            THEN 'swapped'
        WHEN {_distance("latitude", "(-longitude)", "north", "east")} <= 100 THEN 'longitude_sign'
        ELSE 'other' END AS likely_cause
FROM located JOIN centres USING (country, state_province, city) WHERE distance_km > 100
"""

GRID_COUNTS = f"""
SELECT cells_per_degree, CAST(floor(longitude * cells_per_degree) AS INTEGER) AS cell_x,
    CAST(floor(latitude * cells_per_degree) AS INTEGER) AS cell_y, count(*) AS brewery_count,
    count(DISTINCT brewery_type) AS type_count
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM {LOCATED_LISTINGS})
WHERE id IS NOT NULL GROUP BY ALL
"""

NEAREST_NEIGHBOURS = f"""
WITH located AS {LOCATED_LISTINGS},
nearest AS (
    SELECT record_no, min([round(km * 1e6), other, km], 3) AS found
    FROM (
        SELECT a.record_no, b.record_no AS other, {_DISTANCE_KM} AS km
        FROM located a JOIN located b
            ON a.record_no <> b.record_no AND coalesce(a.id <> b.id, true))
    GROUP BY record_no)
SELECT record_no, CAST(generate_subscripts(found, 1) AS INTEGER) AS neighbour_rank,
    CAST(unnest(found)[2] AS BIGINT) AS neighbour_no, unnest(found)[3] AS distance_km
FROM nearest
"""

NEARBY_COMPETITORS = f"""
WITH located AS {LOCATED_LISTINGS}
SELECT a.record_no, count(DISTINCT b.id) FILTER (b.id IS DISTINCT FROM a.id) AS competitors,
    count(DISTINCT b.id) FILTER (b.id IS DISTINCT FROM a.id AND b.brewery_type = a.brewery_type)
        AS same_type_competitors
FROM located a JOIN located b ON {_CLOSE_LATITUDE} WHERE {_DISTANCE_KM} <= 1 GROUP BY ALL
"""

DISTRICTS = f"""
WITH RECURSIVE located AS {LOCATED_LISTINGS},
near AS (
    SELECT a.record_no, b.record_no AS other
    FROM located a JOIN located b ON {_CLOSE_LATITUDE} WHERE {_DISTANCE_KM} <= 0.5),
core AS (SELECT record_no FROM near GROUP BY ALL HAVING count(*) >= 4),
near_core AS (FROM near WHERE other IN (FROM core)),
reached AS (
    SELECT record_no, record_no AS origin FROM core
    WHERE record_no NOT IN (SELECT record_no FROM near_core WHERE other < record_no)
    UNION
    SELECT near_core.record_no, origin FROM reached JOIN near_core ON other = reached.record_no)
SELECT record_no,
    CASE WHEN record_no IN (FROM core) THEN 'core' WHEN min(origin) IS NULL THEN 'noise'
        ELSE 'border' END AS point_role,
    min(origin) AS district_no
FROM located LEFT JOIN reached USING (record_no) GROUP BY record_no
"""
