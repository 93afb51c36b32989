"""Schema evolution for silver: add approved columns as they appear in the source."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.dataset import DatasetSpec
from tierlake.functions.payloads import parse_record, parse_typed_record
from tierlake.listings import LISTINGS, STATE_COLUMN
from tierlake.operators.clean import conform, to_silver, with_column_no_pushdown
from tierlake.plans.refresh.runs import sole_run
from tierlake.session import materialise, repartition_small_scan
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.table import Table

APPROVED_ADDITIONS = (
    "district string, tags array<string>, owner struct<id: bigint, verified: boolean>"
)
METADATA_SCHEMA = "line_id bigint, run_date date, schema_fields int"
JOINED_ON = "joined_on"


def evolving_silver(lake: Lake, spec: DatasetSpec = LISTINGS) -> Table:
    """Return the table with its current schema. Added columns read as null in older files."""
    schema = StructType([*StructType.fromDDL(METADATA_SCHEMA), *spec.schema])
    initial_table = lake.table(
        "silver", f"evolving_{spec.name}", schema, spec.partition_column
    )
    return Table.stored(lake.spark, lake.storage, initial_table.name) or initial_table


def append_evolving(
    lines: DataFrame, lake: Lake, additions: StructType, spec: DatasetSpec = LISTINGS
) -> Table:
    """Append lines that are not yet loaded, one `run_date` at a time, and return the table.

    A column in `additions` is added permanently on the first date it has a value of the declared
    type, and that date is stored in its metadata. Existing files are not rewritten. Each row's
    `schema_fields` holds the field count at load time. Lines that are not JSON objects are
    reported to `audit/lines_left_out`.
    """
    lineage_cols = ["line_id", "run_date"]
    line = F.col("line")
    is_object = F.col("record").isNotNull()
    with sole_run(lake):
        table = evolving_silver(lake, spec)
        min_date, max_date = lines.agg(F.min("run_date"), F.max("run_date")).first()
        loaded = table.read_for_update().filter(
            F.col("run_date").between(min_date, max_date)
        )
        new_lines = lines.join(loaded, "line_id", "anti")
        parsed = materialise(
            with_column_no_pushdown(
                new_lines, "record", parse_record(line, spec.fields)
            )
            .withColumn("added", F.when(is_object, parse_typed_record(line, additions)))
            .select(*lineage_cols, "record", "added")
            .hint("rebalance", "run_date"),
            "run_date",
        )
        rejected = lake.report(
            "lines_left_out", parsed.filter(~is_object).select(*lineage_cols)
        )
        records = parsed.filter(is_object).select(*lineage_cols, "record.*", "added.*")
        rows = to_silver(records, spec, keep=[*lineage_cols, *additions.names])

        count_struct = F.struct(
            *(F.count(name).alias(name) for name in additions.names)
        )
        for day, non_null_counts in sorted(
            rows.groupBy("run_date").agg(count_struct).collect()
        ):
            schema = StructType(list(table.schema))
            for field in additions:
                if non_null_counts[field.name] and field.name not in schema.names:
                    schema.add(
                        field.name, field.dataType, metadata={JOINED_ON: str(day)}
                    )
            table = dataclasses.replace(table, schema=schema)
            n_fields = F.lit(len(spec.schema) + len(column_added_dates(table)))
            table.append(
                rows.filter(F.col("run_date") == day).withColumn(
                    "schema_fields", n_fields
                )
            )
    lake.report_figures(
        "evolution", joined=column_added_dates(table), lines_left_out=rejected.rows
    )
    return table


def column_added_dates(table: Table) -> dict[str, str]:
    """Map each column added by schema evolution to the date it was added."""
    added_fields = [field for field in table.schema if JOINED_ON in field.metadata]
    return {field.name: field.metadata[JOINED_ON] for field in added_fields}


def evolve_silver_schema(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load raw lines by date, adding district, tags and owner as they appear, and return silver."""
    lines = read_input(spark, data_dir, "bronze_lines")
    additions = StructType.fromDDL(APPROVED_ADDITIONS)
    silver = append_evolving(
        repartition_small_scan(lines), Lake(spark, lake_root), additions
    ).read()
    base_cols = ["line_id", "run_date", "id", STATE_COLUMN]
    return conform(silver, additions, keep=[*base_cols, "schema_fields"]).select(
        *base_cols,
        "district",
        F.array_join("tags", ",").alias("tag_list"),
        F.col("owner.id").alias("owner_id"),
        F.col("owner.verified").alias("owner_verified"),
        "schema_fields",
    )
