"""DuckDB SQL fragments shared by the `sql` modules of the plan subpackages."""

from collections.abc import Callable, Sequence

from tierlake.listings import COORDINATE_FIELDS, DETAILS, FIELDS, STATE_COLUMN

ALL_FIELDS = ", ".join(FIELDS)
DETAIL_FIELDS = ", ".join(DETAILS)
GROUP_KEYS = "brewery_type, city, state_province, country"


def number(text: str) -> str:
    pattern = (
        r"(?i) *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity) *"
    )
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast(trim({text}) AS DOUBLE), NULL)"


def not_numeric(text: str) -> str:
    return f"({text} IS NOT NULL AND {number(text)} IS NULL)"


def filled_state(text: str = STATE_COLUMN) -> str:
    return f"nullif(coalesce({text}, 'UNKNOWN'), '')"


def normalise_text_sql(text: str) -> str:
    return f"nullif(lower(trim({text}, ' ')), '')"


def is_blank_sql(text: str) -> str:
    return f"coalesce(trim({text}, ' ') = '', true)"


def utc_date_sql(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def json_field(name: str) -> str:
    """Build SQL to extract a key from the JSON `record` as text, using the last value if duplicated."""
    reverse_position = f"list_position(list_reverse(json_keys(record)), '{name}')"
    return f"json_extract_string(record, '$.*')[-{reverse_position}]"


def typed_fields(get_raw_sql: Callable[[str], str] = str, fill: bool = True) -> str:
    """Build a typed SELECT list of the declared fields; `get_raw_sql` returns SQL for a field's raw text."""

    def build_typed_sql(name: str) -> str:
        if name in COORDINATE_FIELDS:
            return number(get_raw_sql(name))
        return (
            filled_state(get_raw_sql(name))
            if fill and name == STATE_COLUMN
            else get_raw_sql(name)
        )

    return ", ".join(f"{build_typed_sql(name)} AS {name}" for name in FIELDS)


def gold_counts_sql(silver_table: str, extra_keys: Sequence[str] = ()) -> str:
    keys = ", ".join([*extra_keys, GROUP_KEYS])
    return f"SELECT {keys}, count(id) AS brewery_count FROM {silver_table} GROUP BY ALL"


def latest_changes_sql(changes_table: str = "brewery_changes") -> str:
    return f"""(
    SELECT * FROM {changes_table} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)"""


BAD_COORDINATE = (
    f"({' OR '.join(not_numeric(json_field(name)) for name in COORDINATE_FIELDS)})"
)

SILVER_LISTINGS = f"(SELECT record_no, {typed_fields()} FROM breweries)"

LOCATED_LISTINGS = f"""(
    SELECT * FROM (SELECT record_no, {typed_fields(fill=False)} FROM breweries)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0))"""

SILVER_SNAPSHOTS = f"""(
    SELECT DISTINCT record_no, snapshot_date, {typed_fields()},
        {utc_date_sql("landed_at")} - snapshot_date AS days_late
    FROM brewery_snapshots)"""

# All bronze lines, with `record` (null unless a JSON object) and the validation `outcome`.
PARSED_LINES = rf"""(
    SELECT *, CASE
        WHEN line IS NULL OR regexp_full_match(line, '\s*') THEN 'blank'
        WHEN record IS NULL THEN 'malformed'
        WHEN {BAD_COORDINATE} THEN 'bad_coordinate'
        ELSE 'accepted' END AS outcome
    FROM (
        SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line END AS record
        FROM bronze_lines))"""

# CTEs that extract the records of completed crawls from the request log.
CRAWL_TABLES = """
requests AS (
    SELECT *, CASE WHEN status < 400 AND json_type(parsed) = 'ARRAY'
            AND len(list_filter(json_type(parsed, '$[*]'), lambda t: t <> 'OBJECT')) = 0
        THEN CAST(json_array_length(parsed) AS INTEGER) END AS record_count
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS parsed FROM api_responses)),
answers AS (
    SELECT * FROM requests WHERE attempt BETWEEN 1 AND 3 AND record_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, run_date, page ORDER BY attempt) = 1),
page_numbers AS (
    SELECT feed_id, run_date, CAST(unnest(range(1, greatest(max(page), 0) + 2)) AS INTEGER) AS page
    FROM api_responses GROUP BY feed_id, run_date),
crawls AS (
    SELECT feed_id, run_date, page AS stop_page, record_count IS NOT NULL AS complete
    FROM page_numbers LEFT JOIN answers USING (feed_id, run_date, page)
    WHERE coalesce(record_count, 0) = 0
    QUALIFY row_number() OVER (PARTITION BY feed_id, run_date ORDER BY page) = 1),
ready AS (
    SELECT * FROM answers JOIN crawls USING (feed_id, run_date) WHERE page BETWEEN 1 AND stop_page),
served AS (
    SELECT feed_id, run_date, page,
        CAST(unnest(range(1, record_count + 1)) AS INTEGER) AS record_pos,
        unnest(json_extract(parsed, '$[*]')) AS record
    FROM ready WHERE complete)"""
