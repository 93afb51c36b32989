"""Tests for reading layer files with native Spark scans. The truncated file is synthetic."""

import io
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import RESPONSE, crawl, frame, listings
from tests.comparison import row_multiset
from tests.odd_tables import to_parquet_bytes
from tierlake import Lake
from tierlake.listings import LISTINGS, STATE_COLUMN
from tierlake.plans.crawls.ingest import ingest
from tierlake.plans.objects.inventory import build_inventory
from tierlake.plans.objects.publish import read_whole_layer
from tierlake.plans.refresh.daily import refresh_from_rows
from tierlake.plans.refresh.refine import refine
from tierlake.session import session_settings
from tierlake.sources.objects import ObjectStore, object_name
from tierlake.sources.parquet_files import StorageReadError, inspect_parquet
from tierlake.sources.readers import read_layer


@pytest.fixture
def store(lake):
    return ObjectStore(lake.storage.root_uri)


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("id string, latitude double")


@pytest.mark.parametrize(
    ("name", "content"),
    [
        (
            "a.JSON",
            b'[\n{"id": "01", "latitude": "37.5"},\n{"id": "NA", "extra": 1}\n]',
        ),
        ("a.jsonl", b'{"id": "01", "latitude": 37.5}\n{"id": "NA"}\n'),
        ("[a].csv", b"latitude,id\n37.5,01\n,NA\n"),
        (
            "a.b.parquet",
            to_parquet_bytes({"latitude": [37.5, None], "id": ["01", "NA"]}),
        ),
    ],
    ids=["json", "jsonl", "csv", "parquet"],
)
def test_infers_format_from_file_extension(lake, store, schema, name, content):
    store.put(f"bronze/{name}", content)
    for path in (name, f"bronze/{name}"):
        result_df = read_layer(lake, "bronze", path, schema=schema)
        assert row_multiset(result_df) == Counter([("01", 37.5), ("NA", None)])


def test_explicit_format_overrides_extension_and_unknown_extension_reads_as_binary(
    lake, store
):
    content = b'name,taps\n"x ""y"",\nz",3\n'
    store.put("gold/list.txt", content)
    assert read_layer(lake, "gold", "list.txt", "csv").collect() == [('x "y",\nz', 3)]
    assert read_layer(lake, "gold", "list.txt").first()["content"] == content


def test_read_layer_finds_parquet_files_recursively(lake, store):
    store.put("silver/a.parquet", to_parquet_bytes({"id": ["a"]}))
    store.put("silver/x/y/b.parquet", to_parquet_bytes({"taps": [2], "id": ["b"]}))
    store.put("silver/x/metadata.json", b"{}")
    result_df = read_layer(lake, "silver").select("id", "taps")
    assert row_multiset(result_df) == Counter([("a", None), ("b", 2)])


def test_read_layer_preserves_partition_column(spark, lake):
    states = ["01", "1", "A/B=c", "long " * 80]
    refine(listings(spark, [{STATE_COLUMN: state} for state in states]), lake)
    for schema in (None, LISTINGS.schema):
        result_df = read_layer(lake, "silver", schema=schema)
        assert sorted(result_df.columns) == sorted(LISTINGS.fields)
        assert sorted(row[STATE_COLUMN] for row in result_df.collect()) == states


def test_read_layer_combines_tables_and_objects(spark, lake, store):
    refresh_from_rows(
        listings(
            spark, [{"id": "a", STATE_COLUMN: "01"}, {"id": "b", STATE_COLUMN: "1"}]
        ),
        lake,
    )
    ingest(
        frame(spark, RESPONSE, crawl(1, 0, [{"id": "c", STATE_COLUMN: "C"}], [])), lake
    )
    store.put("bronze/lines.json", b'{"id": "d"}\n{"id": "e"}\n')
    store.put("bronze/_x/whole.JSON", b'{\n"id": "f"\n}')
    store.put(
        "silver/breweries/x.parquet",
        to_parquet_bytes({"ID": ["no"], "id": [7], STATE_COLUMN: ["G"]}),
    )

    def read_states_by_id(layer: str, file_format: str | None) -> dict:
        df = read_layer(lake, layer, None, file_format, LISTINGS.schema).dropna(
            subset="id"
        )
        return dict(df.select("id", STATE_COLUMN).collect())

    assert read_states_by_id("bronze", "json") == {
        "a": "01",
        "b": "1",
        "c": "C",
    } | dict.fromkeys("def")
    assert read_states_by_id("silver", None) == {"a": "01", "b": "1", "7": "G"}
    assert read_layer(lake, "silver", "breweries").count() == 2
    with pytest.raises(FileNotFoundError, match="format csv"):
        read_layer(lake, "bronze", None, "csv")


def test_large_parquet_object_is_split_across_tasks(spark, lake, store, schema):
    with store.create("silver/big.parquet") as stream:
        pq.write_table(pa.table({"id": list(map(str, range(40_000)))}), stream, 5_000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        rows_per_task = row_multiset(
            read_layer(lake, "silver", schema=schema).select(F.spark_partition_id())
        )
    assert rows_per_task.total() == 40_000 and len(rows_per_task) > 2


def test_timeout_is_not_treated_as_corruption():
    class TimeoutStream(io.BytesIO):
        def read(self, *_):
            raise TimeoutError("made-up timeout")

    with pytest.raises(StorageReadError, match="made-up timeout"):
        inspect_parquet(TimeoutStream(to_parquet_bytes({"id": ["a"]})), pa.schema([]))


def test_reads_and_lists_objects_under_viewfs_root(spark, odd_dir, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.lakes.link./all", tmp_path.as_uri())
    viewfs_lake = Lake(spark, "viewfs://lakes/all/one")
    expected = row_multiset(read_whole_layer(spark, odd_dir))
    assert row_multiset(read_whole_layer(spark, odd_dir, viewfs_lake.root)) == expected
    inventory_paths = {
        row["stored_path"] for row in build_inventory(viewfs_lake).collect()
    }
    assert inventory_paths > {row[0] for row in expected}


def test_read_fails_on_truncated_json(lake, store, schema):
    store.put("bronze/cut.json", b'[{"id": "1"}, {"id":')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_layer(lake, "bronze", "cut.json", schema=schema).collect()


def test_rejects_unknown_layer(lake):
    with pytest.raises(ValueError, match="unknown layer"):
        read_layer(lake, "Silver")


def test_arbitrary_object_names_round_trip_within_their_layer(store):
    names = [
        "gold/a",
        "gold/a/b",
        "gold/../up",
        "gold//x/",
        "gold/" + "é" * 300,
        "gold/%=a",
    ]
    for name in names:
        store.put(name, name.encode())
    assert [store.open(name).read().decode() for name in names] == names
    files = [path for path, size in store.entries("gold") if size is not None]
    assert sorted(map(object_name, files)) == sorted(names)
