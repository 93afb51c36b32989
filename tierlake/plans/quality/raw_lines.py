"""Data quality checks on raw JSON lines before they are loaded into silver."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.dataset import DatasetSpec
from tierlake.functions.payloads import key_types, parse_record
from tierlake.functions.text import is_whitespace
from tierlake.listings import LISTINGS
from tierlake.operators.clean import fails_cast, with_column_no_pushdown
from tierlake.session import repartition_small_scan
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake


def file_checks(lines: DataFrame) -> DataFrame:
    """Count quality issues per `file_id` and flag whether the silver load would accept the file."""
    record = F.col("record")
    keys = F.col("keys")
    expected_keys = F.lit(LISTINGS.fields)
    parsed = with_column_no_pushdown(
        lines, "record", parse_record(F.col("line"), ["id", *LISTINGS.typed_fields])
    )
    parsed = with_column_no_pushdown(
        parsed, "keys", F.when(record.isNotNull(), F.json_object_keys("line"))
    )
    is_blank = is_whitespace(F.col("line"))
    counts = parsed.groupBy("file_id").agg(
        F.count_if(is_blank).alias("blank_lines"),
        F.count(record).alias("records"),
        F.count_if(record.isNull() & ~is_blank).alias("malformed_lines"),
        F.count_if(record.isNotNull() & record["id"].isNull()).alias("null_ids"),
        F.count_if(fails_cast(record, LISTINGS)).alias("bad_coordinates"),
        F.count_if(F.array_size(F.array_except(expected_keys, keys)) > 0).alias(
            "missing_keys"
        ),
        F.count_if(F.array_size(F.array_except(keys, expected_keys)) > 0).alias(
            "extra_keys"
        ),
    )
    return counts.withColumn(
        "passed", F.col("malformed_lines") + F.col("bad_coordinates") == 0
    )


def observed_schema(lines: DataFrame, spec: DatasetSpec = LISTINGS) -> DataFrame:
    """Return the record count, file count and date range per top-level key and JSON type."""
    json_objects = lines.filter(parse_record(F.col("line"), ()).isNotNull())
    return (
        json_objects.select("file_id", "run_date", F.inline(key_types(F.col("line"))))
        .groupBy("key_name", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("file_id").alias("files"),
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
        )
        .withColumn("declared", F.col("key_name").isin(spec.fields))
    )


def check_bronze_quality(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Check every bronze file and write the results to `audit/bronze_checks`."""
    checks = file_checks(
        repartition_small_scan(read_input(spark, data_dir, "bronze_lines"))
    )
    return Lake(spark, lake_root).report("bronze_checks", checks, logging.INFO).read()


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and types observed in the raw JSON, with first and last seen dates."""
    return observed_schema(
        repartition_small_scan(read_input(spark, data_dir, "bronze_lines"))
    )
