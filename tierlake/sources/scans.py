"""Read exactly the selected lake objects with Spark's native scans, regardless of their names.

Executors list the objects and inspect each one to determine its `layout`, which says how to scan it
or that it must be skipped. Most objects are then scanned in place. The few that Spark would ignore
or misread are scanned from a copy in the scratch directory.
"""

import hashlib
import shutil
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.session import (
    materialise_measured,
    parallel_listing,
    new_scratch_path,
    create_local_dataframe,
)
from tierlake.sources.lake import LAYERS, Lake
from tierlake.sources.objects import ObjectStore, list_objects
from tierlake.sources.storage import Storage, literal_path, uri_to_relative_path

PLAIN_LAYOUT = "plain"
PATH = "stored_path"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
INSPECTION_SCHEMA = "struct<layout: string, rows: long, copy: string>"
# Paths that Spark's file listing skips, or that differ from the actual object name.
UNSCANNABLE_PATH_PATTERN = r"/[_.]|/%[=+]|:[^/]*+\z|\._COPYING_(/|\z)"

# Builds a filter predicate from a path column.
PathFilter = Callable[[Column], Column]


class InspectionResult(NamedTuple):
    """An object's layout, row count if known, and rewrite function if Spark would misread it."""

    layout: str = PLAIN_LAYOUT
    rows: int | None = None
    rewrite: Callable[[pa.NativeFile, pa.NativeFile], None] | None = None


def everything(path: Column) -> Column:
    return F.lit(True)


def build_path_filter(
    files: DataFrame, condition: Column, path_col: str = PATH
) -> PathFilter:
    """Build a path filter for `condition` from an include or exclude list, whichever is shorter."""
    num_included, num_excluded = files.agg(
        F.count_if(condition), F.count_if(~condition)
    ).first()
    path_rows = (
        files.filter(condition == (num_included < num_excluded))
        .select(path_col)
        .collect()
    )
    return lambda path: path.isin([row[0] for row in path_rows]) == (
        num_included < num_excluded
    )


class ObjectScan:
    """A scan of the objects at or under `paths` that match `path_filter`, listed in `files`."""

    def __init__(
        self,
        lake: Lake,
        paths: Sequence[str],
        path_filter: PathFilter,
        inspect: Callable[
            [pa.NativeFile], InspectionResult
        ] = lambda _: InspectionResult(),
    ) -> None:
        self.lake, self._chosen = lake, path_filter
        self._paths = [
            path for path in paths if lake.storage.exists(f"{lake.root}/{path}")
        ]
        self._copies = Storage(lake.spark, new_scratch_path(lake.spark, "copies"))
        root_uri = lake.storage.root_uri
        copies_uri = self._copies.root_uri

        def prepare_object(store: ObjectStore, name: str, is_hidden: bool) -> tuple:
            with store.open(name) as stream:
                layout, row_count, rewrite = inspect(stream)
            if not (is_hidden or rewrite):
                return layout, row_count, None
            copy_path = f"{layout}/{hashlib.sha256(name.encode()).hexdigest()}"
            with store.open(name) as source, ObjectStore(copies_uri).create(
                copy_path
            ) as target:
                (rewrite or shutil.copyfileobj)(source, target)
            return layout, row_count, copy_path

        def inspect_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            store = ObjectStore(root_uri)
            dtype = pa.struct(
                {"layout": pa.string(), "rows": pa.int64(), "copy": pa.string()}
            )
            for batch in batches:
                results = [
                    prepare_object(store, row[PATH], row["hidden"])
                    for row in batch.to_pylist()
                ]
                yield batch.drop_columns("hidden").append_column(
                    "found", pa.array(results, dtype)
                )

        hidden = F.col("file_path").rlike(UNSCANNABLE_PATH_PATTERN).alias("hidden")
        objects_df = list_objects(lake, self._paths).filter(path_filter(F.col(PATH)))
        inspected_df = objects_df.select(PATH, "size_bytes", hidden).mapInArrow(
            inspect_partition,
            f"{PATH} string, size_bytes long, found {INSPECTION_SCHEMA}",
        )
        self.files, metrics = materialise_measured(
            inspected_df.select(PATH, "size_bytes", "found.*"),
            kinds=F.collect_set(F.struct("layout", F.col("copy").isNotNull())),
            rows=F.sum("rows"),
        )
        self._kinds = set(map(tuple, metrics["kinds"]))
        self.rows = metrics["rows"] or 0

    def has(self, layout: str | None = None) -> bool:
        """Return whether there are any objects, optionally restricted to one `layout`."""
        return any(layout in (None, file_layout) for file_layout, _ in self._kinds)

    def locations(self) -> list[str]:
        """Return the paths covering all objects and copies, for schema inference."""
        copy_dirs = (
            [self._copies.root] if any(is_copy for _, is_copy in self._kinds) else []
        )
        return list(
            map(
                literal_path,
                [*(f"{self.lake.root}/{p}" for p in self._paths), *copy_dirs],
            )
        )

    def read(
        self,
        reader: DataFrameReader,
        schema: StructType,
        layout: str = PLAIN_LAYOUT,
        wanted: PathFilter = everything,
    ) -> DataFrame:
        """Read the objects of one layout that match `wanted`, adding a `stored_path` column.

        Spark prunes all other files from its listing before opening any.
        """
        reader = reader.schema(schema).options(
            recursiveFileLookup=True, ignoreCorruptFiles=False
        )
        df = create_local_dataframe(
            self.lake.spark, [], StructType(list(schema)).add(PATH, "string")
        )
        has_layout = F.col("layout") == layout
        if (layout, False) in self._kinds:
            with parallel_listing(self.lake.spark):
                scan = reader.load(
                    [literal_path(f"{self.lake.root}/{p}") for p in self._paths]
                )
            path = uri_to_relative_path(
                self.lake.root, scan.metadataColumn("_metadata")["file_path"]
            )
            tables = [
                table.name for layer in LAYERS for table in self.lake.tables(layer)
            ]
            is_object = ~F.substring_index(path, "/", 2).isin(tables) & ~path.rlike(
                UNSCANNABLE_PATH_PATTERN
            )
            scan = scan.filter(is_object & self._chosen(path) & wanted(path))
            if any(file_layout != layout for file_layout, _ in self._kinds):
                scan = scan.filter(build_path_filter(self.files, has_layout)(path))
            df = df.union(scan.withColumn(PATH, path))
        if (layout, True) in self._kinds:
            copies_df = self.files.filter(has_layout).select("copy", PATH).dropna()
            scan = reader.load(literal_path(f"{self._copies.root}/{layout}"))
            copy_path = uri_to_relative_path(
                self._copies.root, scan.metadataColumn("_metadata")["file_path"]
            )
            scan = scan.filter(
                build_path_filter(copies_df, wanted(F.col(PATH)), "copy")(copy_path)
            )
            joined_df = scan.withColumn("_copy", copy_path).join(
                copies_df.toDF("_copy", PATH), "_copy"
            )
            df = df.union(joined_df.drop("_copy"))
        return df

    def contents(self, wanted: PathFilter = everything) -> DataFrame:
        """Read each plain object's `content`, including empty files that Spark's listing skips."""
        reader = self.lake.spark.read.format("binaryFile")
        files_df = self.read(
            reader, StructType.fromDDL(BINARY_FILE_SCHEMA), wanted=wanted
        )
        empty_files_df = self.files.filter(
            (F.col("size_bytes") == 0) & wanted(F.col(PATH))
        )
        return files_df.select(PATH, "content").union(
            empty_files_df.select(PATH, F.lit(b""))
        )
