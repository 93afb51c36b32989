"""Store each upload as a separate file and read the files by format."""

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.functions.payloads import build_string_schema
from tierlake.listings import FIELDS, LISTINGS
from tierlake.operators.clean import union_batches
from tierlake.operators.joins import skew_join
from tierlake.plans.objects.publish import UPLOAD_SCHEMA, has_content, has_known_layer
from tierlake.session import materialise, repartition_small_scan
from tierlake.sources.formats import (
    RECORD_FORMATS,
    DecodeResult,
    detect_format,
    read_objects,
)
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import LAYERS, Lake
from tierlake.sources.objects import put_objects
from tierlake.sources.scans import PATH, ObjectScan

ORIGIN = ["upload_id", "file_format"]


def _with_origin(df: DataFrame) -> DataFrame:
    name_parts = F.split(F.substring_index(PATH, "/", -1), r"\.")
    origin_cols = [
        name_parts[0].cast("long").alias("upload_id"),
        name_parts[1].alias("file_format"),
    ]
    return df.select(*origin_cols, "*").drop(PATH)


class Delivery:
    """A batch of uploads stored as `<layer>/deliveries/<delivery>/<upload_id>.<file_format>`.

    Files are named by upload ID, so uploads with the same path do not overwrite each other.
    Uploads with an unknown layer are treated as raw input and written to bronze.
    """

    def __init__(self, uploads: DataFrame, lake: Lake) -> None:
        folder = f"deliveries/{uuid.uuid4().hex}"
        self.lake = lake
        self._folders = [f"{layer}/{folder}" for layer in LAYERS]
        layer = F.when(has_known_layer(), F.col("layer")).otherwise("bronze")
        target_path = F.format_string(f"%s/{folder}/%d.%s", layer, *ORIGIN).alias(PATH)
        files = uploads.select(*ORIGIN, "blob_path", target_path, "content")
        self.receipts = materialise(put_objects(repartition_small_scan(files), lake))

    def binary_files(self) -> DataFrame:
        """Read the stored `content` of files with an unknown format."""
        scan = ObjectScan(
            self.lake, self._folders, lambda path: path.endswith(".binary")
        )
        return _with_origin(scan.contents())

    def decode(self, formats: Sequence[str], schema: StructType) -> DecodeResult:
        """Return typed records from readable files, and every file with its `problem`, if any."""
        read_format = partial(read_objects, self.lake, self._folders, schema=schema)
        with ThreadPoolExecutor() as pool:
            decoded = list(pool.map(read_format, formats))
        return DecodeResult(
            *(_with_origin(union_batches(*dfs)) for dfs in zip(*decoded))
        )

    def records(self, formats: Sequence[str], schema: StructType) -> DataFrame:
        """The typed records of the readable files; `audit/refused_uploads` lists the others."""
        records, files = self.decode(formats, schema)
        self.lake.report("refused_uploads", files.filter(F.col("problem").isNotNull()))
        return records


def with_format(uploads: DataFrame, file_format: Column | None = None) -> DataFrame:
    """Add `file_format`, inferring it from the file extension where no format is given."""
    detected = detect_format(F.col("blob_path"))
    resolved = detected if file_format is None else F.coalesce(file_format, detected)
    return uploads.withColumn(
        "file_format",
        F.when(resolved.isin(*RECORD_FORMATS), resolved).otherwise("binary"),
    )


def count_records(
    uploads: DataFrame, lake: Lake, file_format: Column | None = None
) -> DataFrame:
    """Store each upload in its layer and return its read outcome and record count."""
    requests = with_format(uploads, file_format)
    delivery = Delivery(requests.filter(has_known_layer()), lake)
    records, files = delivery.decode(RECORD_FORMATS, build_string_schema(FIELDS[:1]))
    is_readable = F.col("problem").isNull()
    decoded = files.join(
        records.groupBy("upload_id").count(), "upload_id", "left"
    ).select(
        *ORIGIN,
        F.when(is_readable, "read").otherwise("unreadable").alias("outcome"),
        F.when(is_readable, F.coalesce("count", F.lit(0))).alias("record_count"),
    )
    binary = delivery.receipts.filter(F.col("file_format") == "binary").select(
        *ORIGIN, F.lit("read").alias("outcome"), F.lit(1).alias("record_count")
    )
    rejected = requests.filter(~has_known_layer()).select(*ORIGIN)
    return union_batches(
        decoded, binary, rejected.withColumn("outcome", F.lit("bad_layer"))
    )


def upload_records(
    uploads: DataFrame, lake: Lake, formats: Sequence[str], schema: StructType
) -> DataFrame:
    """Store uploads matching `formats` and read their records with the given schema."""
    matching_uploads = with_format(uploads).filter(F.col("file_format").isin(*formats))
    return Delivery(matching_uploads, lake).records(formats, schema)


def describe_binary_objects(uploads: DataFrame, lake: Lake) -> DataFrame:
    """Store uploads of unknown format and return their size, checksum and copy count."""
    binary_uploads = with_format(uploads).filter(
        (F.col("file_format") == "binary") & has_content()
    )
    delivery = Delivery(binary_uploads, lake)
    file_stats = materialise(
        delivery.binary_files().select(
            "upload_id",
            F.length("content").cast("long").alias("size_bytes"),
            F.sha2("content", 256).alias("sha256"),
        )
    )
    file_name = F.substring_index("blob_path", "/", -1).alias("file_name")
    copy_counts = file_stats.groupBy("sha256").agg(F.count("*").alias("copies"))
    return (
        skew_join(file_stats, copy_counts, ["sha256"])
        .join(delivery.receipts.select("upload_id", file_name), "upload_id")
        .select("upload_id", "file_name", "size_bytes", "sha256", "copies")
    )


def _read_format(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None,
    file_format: str,
    schema: StructType,
) -> DataFrame:
    uploads = read_input(spark, data_dir, "lake_uploads")
    lake = Lake(spark, lake_root)
    return upload_records(uploads, lake, [file_format], schema).drop("file_format")


def read_json_documents(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Read typed listings from all uploaded JSON documents."""
    return _read_format(spark, data_dir, lake_root, "json", LISTINGS.schema)


def read_csv_files(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Read listings from all uploaded CSV files, keeping values as raw strings."""
    return _read_format(spark, data_dir, lake_root, "csv", build_string_schema(FIELDS))


def read_parquet_files(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Read typed listings from all uploaded Parquet files."""
    return _read_format(spark, data_dir, lake_root, "parquet", LISTINGS.schema)


def read_binary_objects(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return the size, checksum and number of identical copies for uploads of unknown format."""
    uploads = read_input(spark, data_dir, "lake_uploads")
    return describe_binary_objects(uploads, Lake(spark, lake_root))


def read_by_detected_format(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Read each upload according to its file extension and return its outcome and record count."""
    return count_records(
        read_input(spark, data_dir, "lake_uploads"), Lake(spark, lake_root)
    )


def union_uneven_batches(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Union all bronze JSON, CSV and Parquet uploads into one table by column name."""
    lake = Lake(spark, lake_root)
    batches = read_input(spark, data_dir, "lake_uploads").filter(
        F.col("layer") == "bronze"
    )
    records = upload_records(batches, lake, RECORD_FORMATS, UPLOAD_SCHEMA)
    return lake.save("bronze", "uploaded_listings", records).read()
