"""Repair quarantined lines and move those that pass validation into silver."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.dataset import DatasetSpec
from tierlake.functions.payloads import (
    parse_record,
    build_string_schema,
    parse_typed_record,
)
from tierlake.listings import COORDINATE_FIELDS, LISTINGS, STATE_COLUMN
from tierlake.operators.clean import (
    fails_cast,
    cast_from_text,
    to_silver,
    with_column_no_pushdown,
)
from tierlake.plans.refresh.refine import LINE_ORIGIN, refine_lines
from tierlake.plans.refresh.runs import sole_run
from tierlake.session import materialise_measured, repartition_small_scan
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.partitions import collect_partition_values
from tierlake.sources.table import Table


def _repair_field(name: str, spec: DatasetSpec) -> Column:
    """Return a field of `record`, repairing strings that cannot be cast to the declared type.

    Such strings become null if they have no digits; otherwise commas become decimal points.
    """
    value = F.col("record")[name]
    if name not in spec.typed_fields:
        return value.alias(name)
    raw_string = F.col("strings")[name]
    cast_failed = (
        raw_string.isNotNull()
        & cast_from_text(raw_string, spec.schema[name].dataType).isNull()
    )
    repaired = F.when(
        raw_string.rlike("[0-9]"), F.replace(raw_string, F.lit(","), F.lit("."))
    )
    return F.when(cast_failed, repaired).otherwise(value).alias(name)


def _load_table(lake: Lake, name: str) -> Table:
    table = Table.stored(lake.spark, lake.storage, name)
    if table is None or "line_id" not in table.schema.names:
        raise FileNotFoundError(f"{name} was not written by refining line by line")
    return table


def release_repaired(lake: Lake, spec: DatasetSpec = LISTINGS) -> DataFrame:
    """Replay the quarantine table and return each `line_id` with its `reason` and `released` flag.

    Bronze is not read. Lines missing from silver are appended before being removed from
    quarantine, so an interrupted or repeated replay neither loses nor duplicates lines.
    """
    quarantine = _load_table(lake, "audit/quarantine")
    silver = _load_table(lake, f"silver/{spec.name}")
    line = F.col("raw_line")
    record = F.col("record")
    is_released = F.col("released")
    repaired = F.when(
        record.isNotNull(),
        F.struct(*(_repair_field(name, spec) for name in spec.fields)),
    )
    with sole_run(lake):
        quarantined_df = quarantine.read_for_update()
        replayed_df, metrics = materialise_measured(
            with_column_no_pushdown(
                quarantined_df, "record", parse_record(line, spec.fields)
            )
            .withColumn(
                "strings",
                parse_typed_record(line, build_string_schema(spec.typed_fields)),
            )
            .withColumn("record", repaired)
            .withColumn("released", record.isNotNull() & ~fails_cast(record, spec)),
            released_lines=F.count_if(is_released),
            quarantined_lines=F.count_if(~is_released),
        )
        released_df = to_silver(
            replayed_df.filter(is_released).select(*LINE_ORIGIN, "record.*"),
            spec,
            LINE_ORIGIN,
        )
        existing_df = silver.read_for_update(
            collect_partition_values(released_df, spec.partition_column)
        )
        silver.append(released_df.join(existing_df, "line_id", "anti"))
        quarantine.replace(replayed_df.filter(~is_released))
    lake.report_figures("quarantine_replay", **metrics)
    return replayed_df.select("line_id", "reason", "released")


def replay_quarantine(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refine the raw lines, replay the quarantine, and return each quarantined line's outcome."""
    lake = Lake(spark, lake_root)
    silver, _ = refine_lines(
        repartition_small_scan(read_input(spark, data_dir, "bronze_lines")), lake
    )
    outcomes = release_repaired(lake)
    silver_df = silver.read().select("line_id", "id", STATE_COLUMN, *COORDINATE_FIELDS)
    return outcomes.join(silver_df, "line_id", "left")
