"""Test upload parsing against a per-file Python reference. The malformed files are synthetic."""

import csv
import io
import json
import random
from collections import Counter
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import local
from tests.comparison import row_multiset, read_raw_rows
from tierlake.functions.payloads import build_string_schema
from tierlake.listings import COORDINATE_FIELDS, FIELDS
from tierlake.plans.objects import publish, uploads
from tierlake.session import create_local_dataframe
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import LAYERS

ALL_FIELDS = (*FIELDS, "taps", "note")


def json_records(content):
    document = json.loads(content.decode())
    records = document if isinstance(document, list) else [document]
    return records if all(isinstance(record, dict) for record in records) else None


def csv_records(content):
    lines = io.StringIO(content.decode(), newline="")
    header, *rows = [row for row in csv.reader(lines, strict=True) if row]
    if any(len(row) > len(header) for row in rows):
        return None
    return [{name: value or None for name, value in zip(header, row)} for row in rows]


def parquet_records(content):
    return pq.read_table(io.BytesIO(content)).to_pylist()


DECODERS = {"json": json_records, "csv": csv_records, "parquet": parquet_records}


def get_upload_format(upload):
    _, dot, extension = upload["blob_path"].lower().rpartition(".")
    return extension if dot and extension in DECODERS else "binary"


def decode_upload_records(upload):
    """Return the upload's records, or None if it is unreadable."""
    try:
        return DECODERS[get_upload_format(upload)](upload["content"] or b"")
    except (ValueError, OSError, csv.Error):
        return None


def cast_record(record, fields):
    def cast_field(name):
        raw = record.get(name)
        if name not in (*COORDINATE_FIELDS, "taps"):
            return (
                raw
                if isinstance(raw, str | None)
                else json.dumps(raw, separators=(",", ":"))
            )
        try:
            return float(raw)
        except (TypeError, ValueError):
            return None

    return tuple(map(cast_field, fields))


@pytest.mark.parametrize(
    ("job", "file_format"),
    [
        (uploads.read_json_documents, "json"),
        (uploads.read_csv_files, "csv"),
        (uploads.read_parquet_files, "parquet"),
    ],
)
def test_files_are_fully_read_or_rejected(spark, data_dir, lake, job, file_format):
    files = [
        row
        for row in read_raw_rows(data_dir, "lake_uploads")
        if get_upload_format(row) == file_format
    ]

    def get_expected_values(record):
        return (
            tuple(map(record.get, FIELDS))
            if file_format == "csv"
            else cast_record(record, FIELDS)
        )

    expected = [
        (file["upload_id"], *get_expected_values(record))
        for file in files
        for record in decode_upload_records(file) or []
    ]
    assert row_multiset(job(spark, data_dir, lake.root)) == Counter(expected)
    rejected_ids = pq.read_table(local(f"{lake.root}/audit/refused_uploads"))[
        "upload_id"
    ].to_pylist()
    assert sorted(rejected_ids) == sorted(
        row["upload_id"] for row in files if decode_upload_records(row) is None
    )


def test_reports_format_status_and_count_for_every_upload(spark, data_dir):
    def get_expected_outcome(upload):
        if upload["layer"] not in LAYERS:
            return "bad_layer", None
        records = (
            [upload]
            if get_upload_format(upload) == "binary"
            else decode_upload_records(upload)
        )
        return ("unreadable", None) if records is None else ("read", len(records))

    files = read_raw_rows(data_dir, "lake_uploads")
    expected = [
        (file["upload_id"], get_upload_format(file), *get_expected_outcome(file))
        for file in files
    ]
    assert row_multiset(uploads.read_by_detected_format(spark, data_dir)) == Counter(
        expected
    )


def test_explicit_format_overrides_file_extension(spark, odd_dir, lake):
    uploads_df = read_input(spark, odd_dir, "lake_uploads").filter("layer = 'gold'")
    result_df = uploads.count_records(uploads_df, lake, F.lit("binary")).drop(
        "upload_id"
    )
    assert set(row_multiset(result_df)) == {("binary", "read", 1)}


def test_batches_are_unioned_by_column_name(spark, data_dir):
    expected = [
        (file["upload_id"], get_upload_format(file), *cast_record(record, ALL_FIELDS))
        for file in read_raw_rows(data_dir, "lake_uploads")
        if file["layer"] == "bronze" and get_upload_format(file) != "binary"
        for record in decode_upload_records(file) or []
    ]
    assert row_multiset(uploads.union_uneven_batches(spark, data_dir)) == Counter(
        expected
    )


def test_layer_read_uses_latest_parquet_objects_and_skips_corrupt_ones(spark, data_dir):
    files = read_raw_rows(data_dir, "lake_uploads")
    latest_by_path = {
        "silver/" + file["blob_path"].removeprefix("silver/"): file
        for file in sorted(
            files, key=lambda file: (file["uploaded_at"], file["upload_id"])
        )
        if file["layer"] == "silver" and file["content"]
    }
    expected = [
        (path, *cast_record(record, ALL_FIELDS))
        for path, file in latest_by_path.items()
        if path.endswith(".parquet")
        for record in decode_upload_records(file) or []
    ]
    assert row_multiset(publish.read_whole_layer(spark, data_dir)) == Counter(expected)


def test_publish_is_idempotent(spark, odd_dir, lake):
    def publish_and_list():
        outcomes = row_multiset(publish.publish_to_layers(spark, odd_dir, lake.root))
        paths = [
            path for layer in LAYERS for path in local(lake.path(layer)).rglob("*")
        ]
        return outcomes, {path: path.read_bytes() for path in paths if path.is_file()}

    assert publish_and_list() == publish_and_list()


def read_csv(spark, lake, contents: list[bytes]) -> list:
    """Return each file's `(id, name)` rows, or its rejection reason."""
    rows = [
        (upload_id, "bronze", "a.csv", content)
        for upload_id, content in enumerate(contents)
    ]
    schema = "upload_id long, layer string, blob_path string, content binary"
    uploads_df = create_local_dataframe(spark, rows, schema)
    results = [[] for _ in contents]
    for row in uploads.upload_records(
        uploads_df, lake, ["csv"], build_string_schema(FIELDS[:2])
    ).collect():
        results[row["upload_id"]].append((row["id"], row["name"]))
    for row in spark.read.parquet(f"{lake.root}/audit/refused_uploads").collect():
        results[row["upload_id"]] = results[row["upload_id"]] or row["problem"]
    return results


def test_csv_edge_cases_return_expected_rows_or_rejections(spark, lake):
    expected = {
        b"": "no_header",
        b"\r\n\n": "no_header",
        b'id\n"open': "open_quote",
        b'id\n"open""': "open_quote",
        b"id\n1,2": "row_too_long",
        b"id\n\xff": "not_utf8",
        b'id\n"a\0"\n': [("a\0", None)],
        b"id,name\n1,a\rb\n": [("1", "a\rb")],
        b'\xef\xbb\xbf"name",id\r\n"a\r\nb",1\n"c\r",2\r\n': [
            ("1", "a\r\nb"),
            ("2", "c\r"),
        ],
        b'\n\nid\n""\n \n#x\n5" nail': [
            (None, None),
            (" ", None),
            ("#x", None),
            ('5" nail', None),
        ],
        b"ID,x,id,id\n1,2,3,4\n,\n": [("3", None), (None, None)],
    }
    assert read_csv(spark, lake, list(expected)) == list(expected.values())


def test_random_text_round_trips_through_csv(spark, lake):
    rng, tokens = random.Random(1), [*'ab ,"\\\r\n\t#é\x01', "\r\n", '""']

    def format_csv_line(values, line_endings) -> str:
        quoted = [
            (
                '"{}"'.format(value.replace('"', '""'))
                if set(value) & set(',"\r\n') or rng.random() < 0.3
                else value
            )
            for value in values
        ]
        return ",".join(quoted) + "".join(
            rng.choices(line_endings, k=rng.choice([1, 1, 2]))
        )

    def generate_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randint(0, 4)))

    tables = [
        [(generate_text(), generate_text()) for _ in range(100)] for _ in range(20)
    ]
    contents = [
        "".join(
            format_csv_line(row, line_endings) for row in [FIELDS[:2], *rows]
        ).encode()
        for rows, line_endings in zip(tables, cycle([["\n"], ["\r\n"], ["\n", "\r\n"]]))
    ]
    expected = [
        [(record_id or None, name or None) for record_id, name in rows]
        for rows in tables
    ]
    for actual_rows, expected_rows in zip(read_csv(spark, lake, contents), expected):
        assert actual_rows == expected_rows
