"""Refine bronze into silver. On invalid input, fail the job, reject the file or quarantine the line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierlake.dataset import DatasetSpec
from tierlake.listings import LISTINGS, STATE_COLUMN
from tierlake.operators.clean import MALFORMED, parse_lines, to_silver, union_batches
from tierlake.plans.refresh.landing import land_lines, landed_files
from tierlake.session import materialise, repartition_small_scan
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake, WriteResult
from tierlake.sources.table import Table

LINE_ORIGIN = ("line_id", "file_id")


def refine(
    raw_df: DataFrame, lake: Lake, spec: DatasetSpec = LISTINGS, strict: bool = True
) -> int:
    """Overwrite silver with all records in `raw_df`, after casting types and filling defaults.

    If `strict`, a value that cannot be cast fails the job and leaves silver unchanged.
    """
    return lake.silver(spec).replace(to_silver(raw_df, spec, strict=strict))


def refine_files(lake: Lake, spec: DatasetSpec = LISTINGS) -> int:
    """Overwrite silver from the landed files, rejecting an entire file if any line is invalid.

    Rejected files are recorded with their reason in `audit/refused_files`. Each file is read and
    parsed only once.
    """
    parsed_df = materialise(
        parse_lines(landed_files(lake, spec).read(), spec).drop("line")
    )
    invalid_df = parsed_df.filter(F.col("problem").isNotNull())
    reason = F.when(F.bool_or(F.col("problem") == MALFORMED), MALFORMED)
    rejected_files_df = invalid_df.groupBy("file_id").agg(
        reason.otherwise(spec.cast_problem).alias("reason"),
        F.count("*").alias("bad_lines"),
    )
    rejection_report = lake.report("refused_files", rejected_files_df)
    accepted_df = parsed_df.join(rejection_report.read(), "file_id", "anti")
    rows_written = refine(accepted_df.select("record.*"), lake, spec)
    lake.report_figures(
        "refine", rows_written=rows_written, refused_files=rejection_report.rows
    )
    return rows_written


def accepted_records(
    parsed_df: DataFrame, spec: DatasetSpec, lineage_columns: Sequence[str]
) -> DataFrame:
    """Convert the valid lines from `parse_lines` to silver rows."""
    valid_df = parsed_df.filter(F.col("problem").isNull())
    return to_silver(
        valid_df.select(*lineage_columns, "record.*"), spec, lineage_columns
    )


def rejected_lines(parsed_df: DataFrame, lineage_columns: Sequence[str]) -> DataFrame:
    """Return the invalid lines, with the original text in `raw_line` and a rejection `reason`."""
    invalid_df = parsed_df.filter(F.col("problem").isNotNull())
    return invalid_df.select(
        *lineage_columns,
        F.col("problem").alias("reason"),
        F.col("line").alias("raw_line")
    )


def refine_lines(
    lines: DataFrame,
    lake: Lake,
    spec: DatasetSpec = LISTINGS,
    lineage_columns: Sequence[str] = LINE_ORIGIN,
) -> tuple[Table, WriteResult]:
    """Overwrite silver with valid lines and `audit/quarantine` with invalid lines, and return both.

    Silver is published only if the two row counts add up to the number of non-blank input lines.
    """
    observation = Observation()
    validated_df = parse_lines(lines, spec, spec.typed_fields).observe(
        observation, F.count("*").alias("lines")
    )
    quarantine = lake.report(
        "quarantine", rejected_lines(validated_df, lineage_columns)
    )
    expected_rows = observation.get["lines"] - quarantine.rows
    accepted_df = accepted_records(parse_lines(lines, spec), spec, lineage_columns)
    silver = lake.table("silver", spec.name, accepted_df.schema, spec.partition_column)
    silver.replace(accepted_df, expected_rows=expected_rows)
    lake.report_figures(
        "refine", rows_written=expected_rows, quarantined_lines=quarantine.rows
    )
    return silver, quarantine


def refine_silver_table(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land the raw JSON files, refine the valid ones, and return the silver table."""
    lake = Lake(spark, lake_root)
    land_lines(read_input(spark, data_dir, "bronze_lines"), lake)
    refine_files(lake)
    return lake.silver(LISTINGS).read()


def refine_with_quarantine(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refine raw JSON line by line and return the outcome of each non-blank line."""
    lines = repartition_small_scan(read_input(spark, data_dir, "bronze_lines"))
    silver, quarantine = refine_lines(lines, Lake(spark, lake_root))
    accepted_df = silver.read().select(
        *LINE_ORIGIN,
        F.lit("accepted").alias("outcome"),
        "id",
        STATE_COLUMN,
        "longitude",
        "latitude"
    )
    return union_batches(
        accepted_df, quarantine.read().withColumnRenamed("reason", "outcome")
    )
