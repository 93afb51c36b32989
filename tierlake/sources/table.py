"""A table stored as a directory of Parquet or JSON files, modified only by successful writes.

Spark's overwrite mode clears the target before the job runs, so a failed job would lose the last
good data. Instead, Spark writes to a staging directory, which is then committed by renaming it into
place. The renames are journaled first. After a crash mid-commit, readers use the journal entry to
find all the new rows, and the next writer completes the commit. Replaced data is moved to the
lake's `_retired` directory and never deleted. Only one writer per table is supported at a time.
"""

import dataclasses
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierlake.functions import payloads
from tierlake.operators.joins import skew_join
from tierlake.session import parallel_listing, session_settings, create_local_dataframe
from tierlake.sources import partitions
from tierlake.sources.line_files import write_line_files
from tierlake.sources.storage import Storage, literal_path, uri_to_relative_path

log = logging.getLogger(__name__)

READ_OPTIONS = {
    "parquet": {"pathGlobFilter": "*.parquet"},
    "json": {**payloads.READ_OPTIONS, "mode": "FAILFAST"},
    "text": {},
}
WRITE_OPTIONS = {"parquet": {}, "json": payloads.WRITE_OPTIONS, "text": {}}

# Per-file overhead dominates when writing many small partitions, so keep all cores busy.
# Each input of a union keeps its own tasks, and therefore its own output files.
PARALLEL_WRITE = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.unionOutputPartitioning": "false",
}


class RowCountMismatchError(RuntimeError):
    """A write or scan did not produce the expected number of rows."""


def _get_top_level_path(file: str) -> str:
    """Return a data file's partition directory, or the file itself in an unpartitioned table."""
    return file.partition("/")[0]


@dataclasses.dataclass(frozen=True)
class Table:
    """A table with a declared schema, stored at the path `name` relative to the lake root.

    Every write returns the number of rows written and takes an optional idempotency `token`. A
    write whose token has already been committed is skipped, which makes replays safe.

    Writes to a partitioned table are `rebalanced`: a small partition is coalesced into one task and
    a large one is split across many. Tables that write one partition at a time can skip this
    shuffle. `sorted_by` sorts each file within a partition by that column.
    `many_partitions` marks an integer-partitioned text table whose partition count grows with its
    row count.
    """

    spark: SparkSession
    storage: Storage
    name: str
    schema: StructType
    partition_column: str | None = None
    file_format: str = "parquet"
    rebalanced: bool = True
    sorted_by: str | None = None
    view_of: "Table | None" = None
    many_partitions: bool = False

    @classmethod
    def stored(cls, spark: SparkSession, storage: Storage, name: str) -> "Table | None":
        """Load the table at `name` from its last write's metadata. Return None if never written."""
        journal = f"{storage.root}/_journal/{name}"
        if storage.exists(f"{journal}/pending.json"):
            layout = storage.read_note(f"{journal}/pending.json")["layout"]
        elif layouts := storage.names(f"{journal}/layouts", "*.json"):
            layout = storage.read_note(f"{journal}/layouts/{layouts[-1]}")
        else:
            return None
        return cls(
            spark, storage, name, StructType.fromJson(layout.pop("schema")), **layout
        )

    @property
    def path(self) -> str:
        return f"{self.storage.root}/{self.name}"

    def exists(self) -> bool:
        return self.storage.exists(self.path) or self.storage.exists(self._pending)

    def as_lines(self) -> "Table":
        """Return a raw text view of this JSON table, with one `line` per row."""
        schema = StructType([StructField("line", StringType())])
        if self.partition_column:
            schema.add(self.schema[self.partition_column])
        return dataclasses.replace(
            self, schema=schema, file_format="text", view_of=self
        )

    def with_stored_columns(self) -> "Table":
        """Return this partitioned Parquet table with any undeclared columns found in its files."""
        if not self._folders(self.path):
            return self
        reader = self.spark.read.options(mergeSchema=True, **READ_OPTIONS["parquet"])
        stored_df = reader.parquet(literal_path(self.path))
        extra_fields = stored_df.drop(
            partitions.ORIGINAL_VALUE_COLUMN, *self.schema.names
        ).schema
        return dataclasses.replace(
            self, schema=StructType([*self.schema, *extra_fields])
        )

    def read(self, only: Collection[Any] | None = None) -> DataFrame:
        """Read the table in declared column order, optionally `only` the given partition values."""
        if not self.storage.exists(self._pending):
            return self._scan(self.path, only=only)
        commit = self.storage.read_note(self._pending)
        staging_dir = self._side_folder("_staging", commit["write_id"])
        stale_paths = set(self._outstanding(commit)[0])
        retained_files = [
            file
            for file in self._files(self.path)
            if not {"", _get_top_level_path(file), file} & stale_paths
        ]
        staged_df = self._scan(staging_dir, self._files(staging_dir), only)
        return self._scan(self.path, retained_files, only).union(staged_df)

    def read_files(self, files: Sequence[str]) -> DataFrame:
        return self._scan(self.path, files)

    def files(self) -> list[str]:
        """Recover any pending commit, then list the data files. For use by the table's writer."""
        self.recover()
        return self._files(self.path)

    def read_located(self, files: Sequence[str]) -> DataFrame:
        """Read the given files, adding each row's source file URI as `_uri`."""
        df = self.read_files(files)
        uri = df.metadataColumn("_metadata")["file_path"] if files else F.lit("")
        return df.withColumn("_uri", uri)

    def files_holding(self, lookup_df: DataFrame, keys: Sequence[str]) -> list[str]:
        """List the files with rows matching `lookup_df` on `keys`. Reads only the key columns."""
        self.recover()
        if not self.exists():
            return []
        df = self.read()
        file_keys_df = df.select(
            *keys, df.metadataColumn("_metadata")["file_path"].alias("_file")
        )
        matched_df = (
            skew_join(file_keys_df, lookup_df, keys, "semi").select("_file").distinct()
        )
        paths_df = matched_df.select(uri_to_relative_path(self.path, F.col("_file")))
        return sorted(path for (path,) in paths_df.collect())

    def read_for_update(self, only: Collection[Any] | None = None) -> DataFrame:
        """Run recovery, then read as the table's writer. Empty before the first write."""
        self.recover()
        return (
            self.read(only)
            if self.exists()
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def partition_labels(self) -> set[str]:
        """Return the stored partition values as strings."""
        return {
            partitions.parse_partition_label(directory)
            for directory in self._folders(self.path)
        }

    def replace(
        self,
        df: DataFrame,
        token: str | None = None,
        expected_rows: int | None = None,
        rows_per_file: int | None = None,
    ) -> int:
        """Overwrite the whole table with `df`, dropping any partitions not present in it.

        If `expected_rows` is set, the write is committed only if the row count matches. If
        `rows_per_file` is set, the caller's partitioning of `df` determines the output files.
        """
        return self._write(
            df,
            token,
            lambda _: ([""] if self.exists() else [], [""]),
            expected_rows,
            rows_per_file,
        )

    def replace_partitions(
        self, df: DataFrame, values: Collection[Any] = (), token: str | None = None
    ) -> int:
        """Overwrite the partitions present in `df`, and clear any others listed in `values`."""
        labels = {
            partitions.get_partition_label(self.partition_column, value)
            for value in values
        }

        def plan_commit(staging_dir: str) -> tuple[list[str], list[str]]:
            new_dirs = self._folders(staging_dir)
            replaced = labels | {
                partitions.parse_partition_label(directory) for directory in new_dirs
            }
            existing_dirs = self._folders(self.path)
            return [
                name
                for name in existing_dirs
                if partitions.parse_partition_label(name) in replaced
            ], new_dirs

        return self._write(df, token, plan_commit)

    def append(self, df: DataFrame, token: str | None = None) -> int:
        """Append the rows of `df` as new files."""
        return self.replace_files(df, [], token)

    def replace_files(
        self,
        df: DataFrame,
        files: Sequence[str],
        token: str | None = None,
        rows_per_file: int | None = None,
    ) -> int:
        """Replace `files` with new files containing the rows of `df`."""

        def plan_commit(staging_dir: str) -> tuple[list[str], list[str]]:
            retained_files = {*self._files(self.path)} - {*files} if files else ()
            in_use = {_get_top_level_path(file) for file in retained_files}
            to_retire = {
                (
                    file
                    if _get_top_level_path(file) in in_use
                    else _get_top_level_path(file)
                )
                for file in files
            }
            return sorted(to_retire), self._files(staging_dir)

        return self._write(df, token, plan_commit, None, rows_per_file)

    def tokens(self) -> list[str]:
        """Return the tokens of all committed writes."""
        self.recover()
        return self.storage.names(f"{self._journal}/done")

    def recover(self) -> None:
        """Complete any commit that was journaled but interrupted. Idempotent."""
        if self.storage.exists(self._pending):
            self._publish(self.storage.read_note(self._pending), resumed=True)

    @property
    def _has_text_partitions(self) -> bool:
        column = self.partition_column
        is_string = column is not None and self.schema[column].dataType == StringType()
        return is_string and self.file_format != "text"

    @property
    def _journal(self) -> str:
        return f"{self.storage.root}/_journal/{self.name}"

    @property
    def _pending(self) -> str:
        return f"{self._journal}/pending.json"

    @property
    def _layout(self) -> dict[str, Any]:
        return {
            "schema": self.schema.toNullable().jsonValue(),
            "partition_column": self.partition_column,
            "file_format": self.file_format,
        }

    def _side_folder(self, area: str, write_id: str) -> str:
        return f"{self.storage.root}/{area}/{self.name}/{write_id}"

    def _folders(self, path: str) -> list[str]:
        return self.storage.names(path, "*=*")

    def _files(self, path: str) -> list[str]:
        return self.storage.names(
            path, "*=*/part-*" if self.partition_column else "part-*"
        )

    def _scan(
        self,
        base_dir: str,
        files: Sequence[str] | None = None,
        only: Collection[Any] | None = None,
    ) -> DataFrame:
        """Read a directory with this table's layout, optionally limited to the given files."""
        # The text source rejects the partition column unless a partition directory exists.
        needs_partition_dir = self.file_format == "text" and self.partition_column
        missing_partition_dir = needs_partition_dir and not self.storage.holds(
            base_dir, "*=*"
        )
        if files is not None and not files or missing_partition_dir:
            return create_local_dataframe(self.spark, [], self.schema)
        has_digests = self._has_text_partitions and bool(
            self.storage.names(base_dir, f"*={partitions.DIGEST_PREFIX}*")
        )
        extra_fields = (
            [StructField(partitions.ORIGINAL_VALUE_COLUMN, StringType())]
            if has_digests
            else []
        )
        reader = self.spark.read.schema(StructType([*self.schema, *extra_fields]))
        paths = [literal_path(f"{base_dir}/{file}") for file in files or [""]]
        options = READ_OPTIONS[self.file_format] | (
            {"basePath": base_dir} if files else {}
        )
        with parallel_listing(self.spark):
            df = reader.load(paths, self.file_format, **options)
        if only is not None:
            df = df.filter(
                partitions.build_partition_filter(self.partition_column, only)
            )
        return partitions.restore_partition_values(df, self.partition_column).select(
            *self.schema.names
        )

    def _outstanding(self, commit: dict[str, Any]) -> tuple[list[str], list[str]]:
        """Return the paths that an interrupted commit still has to retire and promote."""
        staging_dir = self._side_folder("_staging", commit["write_id"])
        retired_dir = self._side_folder("_retired", commit["write_id"])
        return (
            [
                path
                for path in commit["retire"]
                if not self.storage.exists(f"{retired_dir}/{path}")
            ],
            [
                path
                for path in commit["promote"]
                if self.storage.exists(f"{staging_dir}/{path}")
            ],
        )

    def _write(
        self,
        df: DataFrame,
        token: str | None,
        plan_commit: Callable[[str], tuple[list[str], list[str]]],
        expected_rows: int | None = None,
        rows_per_file: int | None = None,
    ) -> int:
        """Stage and commit `df`. `plan_commit` returns the paths to retire and to promote."""
        self.recover()
        if token and self.storage.exists(f"{self._journal}/done/{token}"):
            return self.storage.read_note(f"{self._journal}/done/{token}")["rows"]
        write_id = uuid.uuid4().hex
        staging_dir = self._side_folder("_staging", write_id)
        row_count = self._stage(df, staging_dir, rows_per_file)
        if expected_rows not in (None, row_count):
            raise RowCountMismatchError(
                f"{self.name}: staged {row_count} rows, expected {expected_rows}"
            )
        to_retire, to_promote = (
            plan_commit(staging_dir) if self.exists() else ([], [""])
        )
        commit = {
            "write_id": write_id,
            "token": token or write_id,
            "rows": row_count,
            "retire": to_retire,
            "promote": to_promote,
            "layout": (self.view_of or self)._layout,
        }
        self.storage.write_note(self._pending, commit)
        self._publish(commit, resumed=False)
        log.info("wrote %d rows to %s", row_count, self.name)
        return row_count

    def _stage(self, df: DataFrame, staging_dir: str, rows_per_file: int | None) -> int:
        df = df.select(*self.schema.names)
        column = self.partition_column
        if self._has_text_partitions:
            df = partitions.encode_partition_values(df, column)
        is_multi_partition = bool(column) and self.rebalanced
        if is_multi_partition and not rows_per_file:
            df = df.hint("rebalance", column)
        if self.many_partitions and not rows_per_file and self.storage.mounted_root:
            return self._stage_line_files(df, staging_dir)
        if self.sorted_by:
            df = df.sortWithinPartitions(column, self.sorted_by)
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        with session_settings(
            df.sparkSession, PARALLEL_WRITE if is_multi_partition else {}
        ):
            options = WRITE_OPTIONS[self.file_format]
            writer.save(staging_dir, self.file_format, partitionBy=column, **options)
        return observation.get["rows"]

    def _stage_line_files(self, df: DataFrame, staging_dir: str) -> int:
        mounted_dir = self.storage.mounted_root + staging_dir.removeprefix(
            self.storage.root
        )
        with session_settings(df.sparkSession, PARALLEL_WRITE):
            row_count = write_line_files(df, mounted_dir, self.partition_column)
        self.storage.touch(f"{staging_dir}/_SUCCESS")
        return row_count

    def _publish(self, commit: dict[str, Any], resumed: bool) -> None:
        staging_dir = self._side_folder("_staging", commit["write_id"])
        retired_dir = self._side_folder("_retired", commit["write_id"])
        to_retire, to_promote = (
            self._outstanding(commit)
            if resumed
            else (commit["retire"], commit["promote"])
        )
        self.storage.move(self.path, retired_dir, to_retire)
        self.storage.move(staging_dir, self.path, to_promote)
        layouts_dir = f"{self._journal}/layouts"
        versions = self.storage.names(layouts_dir, "*.json")
        if (
            not versions
            or self.storage.read_note(f"{layouts_dir}/{versions[-1]}")
            != commit["layout"]
        ):
            self.storage.write_note(
                f"{layouts_dir}/{len(versions):09d}.json", commit["layout"]
            )
        self.storage.rename(self._pending, f"{self._journal}/done/{commit['token']}")
