"""A data lake with three layers of tables and objects, plus an audit area, under one root."""

import logging
import time
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierlake.dataset import DatasetSpec
from tierlake.session import new_scratch_path
from tierlake.sources.storage import Storage
from tierlake.sources.table import Table

log = logging.getLogger(__name__)

# Medallion layers: raw records, typed tables and aggregates.
LAYERS = ("bronze", "silver", "gold")


def resolve_layer_path(layer: str, path: str | None = None) -> str:
    """Return a layer path relative to the lake root. The layer prefix in `path` is optional."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; the layers are {', '.join(LAYERS)}")
    return layer if path is None else f"{layer}/{path.removeprefix(layer + '/')}"


class WriteResult(NamedTuple):
    """A newly written table and its row count."""

    table: Table
    rows: int

    def read(self) -> DataFrame:
        return self.table.read()


class Lake:
    """A data lake at `root`, which can be any path or URI that Spark can write to.

    If `root` is omitted, a new lake is created in the session's shared scratch directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.storage = Storage(spark, root or new_scratch_path(spark, "lake"))
        self.root = self.storage.root

    def path(self, layer: str, path: str | None = None) -> str:
        return f"{self.root}/{resolve_layer_path(layer, path)}"

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType,
        partition_column: str | None = None,
        file_format: str = "parquet",
        rebalanced: bool = True,
    ) -> Table:
        location = resolve_layer_path(layer, name)
        return Table(
            self.spark,
            self.storage,
            location,
            schema,
            partition_column,
            file_format,
            rebalanced,
        )

    def tables(self, layer: str) -> list[Table]:
        """List the tables written to a layer, each with the metadata from its latest write."""
        layer_dir = resolve_layer_path(layer)
        names = self.storage.names(f"{self.root}/_journal/{layer_dir}")
        stored_tables = (
            Table.stored(self.spark, self.storage, f"{layer_dir}/{name}")
            for name in names
        )
        return [table for table in stored_tables if table]

    def silver(self, spec: DatasetSpec) -> Table:
        return self.table("silver", spec.name, spec.schema, spec.partition_column)

    def gold(self, spec: DatasetSpec) -> Table:
        return self.table("gold", spec.name, spec.gold_schema)

    def audit(
        self, name: str, schema: StructType, partition_column: str | None = None
    ) -> Table:
        """Return an audit table, used for job checks, alerts, ledgers and quarantined rows."""
        return Table(
            self.spark, self.storage, f"audit/{name}", schema, partition_column
        )

    def save(
        self, layer: str, name: str, df: DataFrame, partition_column: str | None = None
    ) -> WriteResult:
        """Overwrite a Parquet table with `df`."""
        table = self.table(layer, name, df.schema, partition_column)
        return WriteResult(table, table.replace(df))

    def report(
        self, name: str, df: DataFrame, level: int = logging.WARNING
    ) -> WriteResult:
        """Overwrite an audit table with `df` and log the row count if it is non-zero."""
        table = self.audit(name, df.schema)
        if row_count := table.replace(df):
            log.log(
                level,
                "%s: %d, listed in %s",
                name.replace("_", " "),
                row_count,
                table.path,
            )
        return WriteResult(table, row_count)

    def report_figures(self, name: str, **metrics: Any) -> None:
        """Log job metrics and write them to a new JSON file in `audit/<name>`."""
        log.info("%s: %s", name.replace("_", " "), metrics)
        self.storage.write_note(
            f"{self.root}/audit/{name}/{time.time_ns()}.json", metrics
        )
