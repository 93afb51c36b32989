"""DuckDB reference queries for the object jobs that do not decode file contents."""

UPLOAD_OUTCOMES = """
WITH resolved AS (
    SELECT *, coalesce(octet_length(content), 0) = 0 AS is_empty,
        CASE WHEN NOT is_empty AND layer IN ('bronze', 'silver', 'gold') THEN
            if(starts_with(blob_path, layer || '/'), blob_path, layer || '/' || blob_path)
        END AS stored_path
    FROM lake_uploads),
decided AS (
    SELECT *, CASE WHEN is_empty THEN 'empty' WHEN stored_path IS NULL THEN 'bad_layer'
        WHEN row_number() OVER (
            PARTITION BY stored_path ORDER BY uploaded_at DESC, upload_id DESC) = 1 THEN 'stored'
        ELSE 'replaced' END AS outcome
    FROM resolved)
SELECT upload_id, outcome, stored_path,
    CASE WHEN outcome = 'stored' THEN octet_length(content) END AS size_bytes,
    CASE WHEN outcome = 'stored' THEN sha256(content) END AS sha256
FROM decided
"""

BINARY_OBJECTS = r"""
SELECT upload_id, string_split(blob_path, '/')[-1] AS file_name,
    octet_length(content) AS size_bytes,
    sha256(content) AS sha256, count(*) OVER (PARTITION BY content) AS copies
FROM lake_uploads
WHERE octet_length(content) > 0 AND NOT regexp_matches(lower(blob_path), '\.(json|csv|parquet)$')
"""

STORED_OBJECTS = """(
    SELECT layer, content,
        if(starts_with(blob_path, layer || '/'), '', layer || '/') || blob_path AS stored_path
    FROM lake_uploads WHERE octet_length(content) > 0 AND layer IN ('bronze', 'silver', 'gold')
    QUALIFY row_number() OVER (
        PARTITION BY stored_path ORDER BY uploaded_at DESC, upload_id DESC) = 1)"""
