"""Raw input tables for jobs, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.listings import FIELDS

RAW_LISTING_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)

RAW_SCHEMAS = {
    "api_responses": (
        "feed_id bigint, run_date date, page int, attempt int, requested_at timestamp, "
        "elapsed_ms int, status int, body string"
    ),
    "bronze_lines": "line_id bigint, file_id bigint, run_date date, line string",
    "breweries": f"record_no bigint, {RAW_LISTING_SCHEMA}",
    "brewery_snapshots": (
        f"record_no bigint, snapshot_date date, landed_at timestamp, {RAW_LISTING_SCHEMA}"
    ),
    "brewery_changes": (
        "change_id bigint, op string, changed_at timestamp, received_at timestamp, "
        f"merged_into string, {RAW_LISTING_SCHEMA}"
    ),
    "lake_uploads": (
        "upload_id bigint, layer string, blob_path string, uploaded_at timestamp, content binary"
    ),
    "match_labels": "pair_id bigint, left_no bigint, right_no bigint, is_same boolean",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if none is declared."""
    return spark.read.load(
        f"{data_dir}/{name}.parquet", "parquet", RAW_SCHEMAS.get(name)
    )
