"""Build silver and gold from existing JSON array files in bronze, regardless of their producer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.dataset import DatasetSpec
from tierlake.functions.payloads import parse_records
from tierlake.listings import LISTINGS
from tierlake.operators.clean import (
    MALFORMED,
    fails_cast,
    to_silver,
    with_column_no_pushdown,
)
from tierlake.plans.objects.publish import publish
from tierlake.plans.refresh.runs import sole_run
from tierlake.plans.refresh.summarise import summarise
from tierlake.session import materialise_measured
from tierlake.sources.formats import detect_format
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake, resolve_layer_path
from tierlake.sources.readers import read_layer
from tierlake.sources.scans import PATH, ObjectScan


def refresh_from_arrays(
    lake: Lake, path: str | None = None, spec: DatasetSpec = LISTINGS
) -> dict[str, int]:
    """Overwrite silver and gold from the `.json` files in bronze, or from one bronze `path`.

    A file is rejected entirely unless it is a single UTF-8 array of objects whose values all cast
    to their declared types. Rejected files are reported to `audit/refused_files`. Silver retains
    each record's `stored_path` and `record_pos`. Bronze is not modified. Returns the row count of
    each stage.
    """
    location = resolve_layer_path("bronze", path)
    if path and not lake.storage.exists(f"{lake.root}/{location}"):
        raise FileNotFoundError(f"{location} is not in the lake")

    def is_input_file(file_path: Column) -> Column:
        return (file_path == location) | (detect_format(file_path) == "json")

    text = F.try_validate_utf8(F.col("content").cast("string"))
    reject_reason = (
        F.when(text.isNull(), "not_utf8")
        .when(F.col("records").isNull(), MALFORMED)
        .when(
            F.exists("records", lambda record: fails_cast(record, spec)),
            spec.cast_problem,
        )
    )
    valid_records = F.posexplode_outer(
        F.when(F.col("reason").isNull(), F.col("records"))
    )
    with sole_run(lake):
        contents = ObjectScan(lake, [location], is_input_file).contents()
        parsed = with_column_no_pushdown(
            contents, "records", parse_records(text, spec.fields)
        )
        rows, metrics = materialise_measured(
            parsed.withColumn("reason", reject_reason).select(
                PATH, "reason", valid_records
            ),
            records=F.count("pos"),
        )
        rejected = lake.report("refused_files", rows.select(PATH, "reason").dropna())
        numbered = rows.dropna(subset="pos").select(
            PATH, F.expr("pos + 1 AS record_pos"), "col.*"
        )
        silver = to_silver(numbered, spec, keep=[PATH, "record_pos"])
        counts = {
            "bronze": metrics["records"],
            "silver": lake.save(
                "silver", spec.name, silver, spec.partition_column
            ).rows,
            "gold": summarise(lake, spec).groups_written,
            "refused_files": rejected.rows,
        }
    lake.report_figures("stage_rows", **counts)
    return counts


def refine_bronze_arrays(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the bronze uploads, rebuild silver and gold from their arrays, and return silver."""
    lake = Lake(spark, lake_root)
    publish(
        read_input(spark, data_dir, "lake_uploads").filter(F.col("layer") == "bronze"),
        lake,
    )
    refresh_from_arrays(lake)
    return read_layer(lake, "silver", LISTINGS.name)
