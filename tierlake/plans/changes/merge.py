"""Merge batches of changes into the silver table."""

import dataclasses
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.dataset import DatasetSpec
from tierlake.listings import LISTINGS
from tierlake.operators.changes import (
    VERSION,
    effective_changes,
    assign_daily_batches,
    is_delete,
)
from tierlake.operators.clean import to_silver, union_batches
from tierlake.operators.joins import skew_join
from tierlake.plans.changes.starts import fingerprint, row_hash, start_token
from tierlake.session import materialise, materialise_measured, create_local_dataframe
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.partitions import collect_partition_values
from tierlake.sources.storage import uri_to_relative_path

ROWS_PER_FILE = 250_000
# A task can write to this many shuffle partitions without buffering its rows in memory.
UNBUFFERED_PARTITIONS = 200
FILE = ("_file", "_uri")


class MergedSilver:
    """Maintains silver with each row's latest `change_id`, and the versions merged so far.

    Versions of deleted ids are kept as tombstones, so that an older, late-arriving change can
    neither overwrite a listing nor restore a deleted one.
    """

    def __init__(
        self,
        lake: Lake,
        spec: DatasetSpec = LISTINGS,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        self.spec = spec
        self.rows_per_file = rows_per_file
        schema = StructType(list(spec.schema)).add("change_id", "long")
        table = lake.table("silver", spec.name, schema, spec.partition_column)
        self.table = dataclasses.replace(table, sorted_by="id")
        self._versions = lake.table(
            "silver",
            f"{spec.name}_versions",
            StructType.fromDDL("id string, changed_at timestamp, change_id bigint"),
        )

    def start_from(self, raw: DataFrame) -> None:
        """Load the baseline snapshot, resetting all state if it differs from the last one."""
        hashed = to_silver(raw.withColumn("_hash", row_hash()), self.spec, ["_hash"])
        baseline = self._laid_out(
            hashed.withColumn("change_id", F.lit(None).cast("long"))
        )
        if self.table.tokens():
            token = start_token(self.table, raw)
            self.table.replace(baseline, token, rows_per_file=self.rows_per_file)
        else:
            # A new table is always loaded, so its token can be computed in the same pass.
            observation = Observation()
            baseline = baseline.observe(observation, *fingerprint(F.col("_hash")))
            self.table.replace(baseline, rows_per_file=self.rows_per_file)
            token = start_token(self.table, raw, observation)
            self.table.append(
                create_local_dataframe(raw.sparkSession, [], self.table.schema), token
            )
        self._versions.replace(
            create_local_dataframe(raw.sparkSession, [], self._versions.schema), token
        )

    def merge(self, changes: DataFrame) -> list[str]:
        """Merge each `batch` copy-on-write, and return the batches that had effective changes.

        Only files containing a batch's ids are rewritten. Rows that a later batch will change go
        into separate files, so a backlog rewrites any other row at most once. A batch's versions
        are committed last: a merge interrupted before that can be rerun, and a rerun after it is a
        no-op. Pre-existing files are scanned for matching ids once for the whole backlog.
        """
        effective = self._steps(changes)
        file_count = F.ceil(F.count_if(~is_delete()) / self.rows_per_file).alias("lots")
        file_counts, metrics = materialise_measured(
            effective.groupBy("batch", self.spec.partition_column).agg(file_count),
            large=F.collect_list(F.when(F.col("lots") > 1, F.struct("*"))),
        )
        batches = sorted(collect_partition_values(file_counts, "batch"))
        large_partitions = metrics["large"]
        if not batches:
            return batches
        scanned_files = set(self.table.files())
        old_markers = materialise(
            self._marks(sorted(scanned_files), effective, batches[0])
        )
        # Deduplicate first, since min() on a string column would sort all the markers.
        file_batches = old_markers.select(*FILE, "_due").distinct()
        first_batches = file_batches.groupBy(*FILE).agg(F.min("_due")).collect()
        for batch in batches:
            old_files = {
                file: uri
                for file, uri, first_batch in first_batches
                if first_batch == batch
            }
            new_files = {}
            markers = [old_markers] if old_files else []
            if files_to_scan := [
                file for file in self.table.files() if file not in scanned_files
            ]:
                new_markers, metrics = materialise_measured(
                    self._marks(files_to_scan, effective, batch),
                    marked=F.collect_set("_file"),
                    outdated=F.collect_set(
                        F.when(F.col("_due") == batch, F.struct(*FILE))
                    ),
                )
                scanned_files |= set(files_to_scan) - set(metrics["marked"])
                new_files = dict(metrics["outdated"])
                markers = [*markers, new_markers]
            stale_files = old_files | new_files
            batch_changes = effective.filter(F.col("batch") == batch)
            rows = self._in_lots(stale_files, markers, batch_changes)
            # Pre-existing files can be any size, so balancing tasks requires sampling their rows.
            if len(old_files) >= len(new_files):
                rows = rows.repartitionByRange(self.spec.partition_column, "_lot")
            else:
                splits = {
                    value: count
                    for name, value, count in large_partitions
                    if name == batch
                }
                rows = self._dealt_by_hash(rows, stale_files, splits)
            merged = self._merged(rows, batch)
            self.table.replace_files(
                merged, sorted(stale_files), rows_per_file=self.rows_per_file
            )
            self._versions.append(batch_changes)
        return batches

    def _steps(self, changes: DataFrame) -> DataFrame:
        """Return the effective changes as silver rows, materialised by batch."""
        value_columns = [name for name in self.spec.fields if name != "id"]
        effective = effective_changes(
            changes, self._versions.read_for_update(), *value_columns
        )
        previous = F.lag("batch").over(Window.partitionBy("id").orderBy("batch"))
        cdc_columns = ["op", *VERSION, "previous_batch", "batch", "next_batch"]
        typed = to_silver(
            effective.withColumn("previous_batch", previous), self.spec, cdc_columns
        )
        return materialise(typed, "batch")

    def _marks(self, files: list[str], changes: DataFrame, batch: str) -> DataFrame:
        """Mark ids in `files` that change from `batch` on, with the first such batch as `_due`."""
        is_next = F.coalesce(F.col("previous_batch") < batch, F.lit(True))
        pending = changes.filter((F.col("batch") >= batch) & is_next)
        locations = self.table.read_located(files).select(
            self.spec.partition_column, "_uri", "id"
        )
        markers = skew_join(
            locations, pending.select("id", F.col("batch").alias("_due")), ["id"]
        )
        return markers.withColumn(
            "_file", uri_to_relative_path(self.table.path, F.col("_uri"))
        )

    def _in_lots(
        self, uris: dict[str, str], markers: list[DataFrame], batch_changes: DataFrame
    ) -> DataFrame:
        """Union the rows of the files in `uris`, their change markers and the batch's upserts.

        A single shuffle co-locates rows with their markers and groups them by partition. A `_lot`
        is a chunk of at most one file's rows, so a large partition is split across many tasks.
        """
        is_rewritten = F.col("_uri").isin(list(uris.values()))
        existing = union_batches(
            self.table.read_located(sorted(uris)).withColumn("_mark", F.lit(None)),
            *(
                df.filter(is_rewritten).withColumnRenamed("_due", "_mark")
                for df in markers
            ),
        )
        upserts = batch_changes.filter(~is_delete()).select(
            *self.table.schema.names,
            "batch",
            "next_batch",
            F.xxhash64("id").alias("_lot"),
        )
        return union_batches(existing.withColumn("_lot", F.xxhash64("_uri")), upserts)

    def _dealt_by_hash(
        self, rows: DataFrame, uris: dict[str, str], splits: dict[Any, int]
    ) -> DataFrame:
        """Hash-partition the chunks, avoiding the sampling pass of range partitioning.

        To limit small files, a partition's upserts are grouped with one of its existing files, or
        divided into one chunk per file they would fill, as given by `splits`.
        """
        partition = F.col(self.spec.partition_column)
        uri_by_partition = {file.partition("/")[0]: uris[file] for file in sorted(uris)}
        counts = [
            F.when(partition.eqNullSafe(value), count)
            for value, count in splits.items()
        ]
        chunk_id = (
            F.when(
                F.col("batch").isNotNull(),
                F.pmod("_lot", F.coalesce(*counts, F.lit(1))),
            )
            .when(F.col("_uri").isin(list(uri_by_partition.values())), 0)
            .otherwise(F.col("_lot"))
        )
        # With about one shuffle partition per chunk, Spark can coalesce them into balanced tasks.
        configured = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            configured, min(len(uris) + sum(splits.values()), UNBUFFERED_PARTITIONS)
        )
        return rows.withColumn("_lot", chunk_id).hint(
            "rebalance", num_partitions, partition, "_lot"
        )

    def _merged(self, chunks: DataFrame, batch: str) -> DataFrame:
        """Return the rows that remain after `batch`, separating those with pending changes."""
        marker = F.max("_mark").over(
            Window.partitionBy(self.spec.partition_column, "_lot", "id")
        )
        next_change_batch = F.nvl2("batch", "next_batch", marker)
        rows = chunks.withColumn("_due", next_change_batch).filter(
            F.col("_mark").isNull()
        )
        final = rows.filter(F.col("_due").isNull())
        pending = rows.filter(F.col("_due") > batch)
        return final.union(pending).select(*self.table.schema.names)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", self.spec.partition_column)


def merge_changes_into_silver(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load the directory into silver, merge each day's changes, and return the table."""
    silver = MergedSilver(Lake(spark, lake_root))
    silver.start_from(read_input(spark, data_dir, "breweries"))
    silver.merge(assign_daily_batches(read_input(spark, data_dir, "brewery_changes")))
    return silver.table.read()
