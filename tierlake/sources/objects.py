"""Write, read and list individual named objects. I/O runs on executors, one object at a time.

Spark has no whole-file writer and its listings hide names such as `_SUCCESS`, so this module uses
Arrow's file systems. Object names are arbitrary strings, as in a blob store. Nearly all are stored
unchanged; path segments that a file system cannot represent, such as `..`, are escaped. Table names
are escaped too, because a table's directory is reserved for that table.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierlake.session import create_local_dataframe
from tierlake.sources.lake import LAYERS, Lake
from tierlake.sources.partitions import MAX_NAME_BYTES

ESCAPE_PREFIX = "%="
CONTINUATION_PREFIX = "%+"
OBJECT_LISTING_SCHEMA = "file_path string, stored_path string, size_bytes long"
# Directories are repartitioned at each of these top levels, then listed recursively, one task each.
SHARED_LEVELS = 2


def _escape_segment(part: str) -> str:
    encoded = quote(part, safe="")
    chunk_size = MAX_NAME_BYTES - len(ESCAPE_PREFIX)
    chunks = [
        encoded[start : start + chunk_size]
        for start in range(0, len(encoded), chunk_size)
    ]
    return ESCAPE_PREFIX + f"/{CONTINUATION_PREFIX}".join(chunks)


def _escape_segment_if_needed(part: str) -> str:
    is_special = (
        part in ("", ".", "..")
        or "\0" in part
        or part.startswith((ESCAPE_PREFIX, CONTINUATION_PREFIX))
    )
    return (
        _escape_segment(part)
        if is_special or len(part.encode()) > MAX_NAME_BYTES
        else part
    )


def object_name(file_path: str) -> str:
    """Decode a file path relative to the root into the original object name."""
    parts = file_path.replace(f"/{CONTINUATION_PREFIX}", "").split("/")
    return "/".join(
        (
            unquote(part.removeprefix(ESCAPE_PREFIX))
            if part.startswith(ESCAPE_PREFIX)
            else part
        )
        for part in parts
    )


class ObjectStore:
    """A client for the objects under a root URI, usable on the driver or on executors."""

    def __init__(self, root_uri: str) -> None:
        self._fs, self._root = arrow_fs.FileSystem.from_uri(root_uri)

    def put(self, name: str, content: bytes) -> None:
        with self.create(name) as stream:
            stream.write(content)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a stream that writes an object atomically, so task retries are safe."""
        staging_path = f"{self._root}/_staging/objects/{uuid.uuid4().hex}"
        self._fs.create_dir(staging_path.rpartition("/")[0])
        with self._fs.open_output_stream(staging_path, compression=None) as stream:
            yield stream
        try:
            self._move(staging_path, self._plain_path(name))
        except OSError:
            self._move(staging_path, self._path_around_clashes(name))

    def open(self, name: str) -> pa.NativeFile:
        try:
            return self._fs.open_input_file(self._plain_path(name))
        except OSError:
            return self._fs.open_input_file(self._path_around_clashes(name))

    def entries(
        self, path: str, recursive: bool = True
    ) -> list[tuple[str, int | None]]:
        """List (path, size) for a file or a directory's contents. Directories have size None."""
        file_infos = [self._fs.get_file_info(f"{self._root}/{path}")]
        if not file_infos[0].is_file:
            file_infos = self._fs.get_file_info(
                arrow_fs.FileSelector(file_infos[0].path, True, recursive)
            )
        return [
            (info.path.removeprefix(f"{self._root}/"), info.size) for info in file_infos
        ]

    @cached_property
    def tables(self) -> set[str]:
        journals = (
            entry
            for layer in LAYERS
            for entry in self.entries(f"_journal/{layer}", False)
        )
        return {path.removeprefix("_journal/") for path, _ in journals}

    def _move(self, source: str, target: str) -> None:
        self._fs.create_dir(target.rpartition("/")[0])
        self._fs.move(source, target)

    def _spelt(self, parts: list[str], depth: int) -> str:
        is_table = depth == 2 and "/".join(parts[:depth]) in self.tables
        return (_escape_segment if is_table else _escape_segment_if_needed)(
            parts[depth - 1]
        )

    def _plain_path(self, name: str) -> str:
        parts = name.split("/")
        return "/".join(
            [
                self._root,
                *(self._spelt(parts, index + 1) for index in range(len(parts))),
            ]
        )

    def _path_around_clashes(self, name: str) -> str:
        """Resolve file/directory conflicts: of `a` and `a/b`, the later one has its `a` escaped."""
        path, parts = self._root, name.split("/")
        for depth, part in enumerate(parts, 1):
            conflicting_type = (
                arrow_fs.FileType.Directory
                if depth == len(parts)
                else arrow_fs.FileType.File
            )
            encoded_part = self._spelt(parts, depth)
            has_conflict = (
                self._fs.get_file_info(f"{path}/{encoded_part}").type
                == conflicting_type
            )
            path = f"{path}/{_escape_segment(part) if has_conflict else encoded_part}"
        return path


def put_objects(objects_df: DataFrame, lake: Lake) -> DataFrame:
    """Return a lazy DataFrame that writes each row's `content` to its `stored_path` in the lake.

    The result has the remaining columns, plus the `size_bytes` and `sha256` of each object as read
    back. The writes are a side effect of evaluation, so evaluate it only once, by saving it.
    """
    root_uri = lake.storage.root_uri
    passthrough_fields = [
        field for field in objects_df.schema if field.name != "content"
    ]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ObjectStore(root_uri)
        for batch in batches:
            sizes, digests = [], []
            for name, content in zip(
                batch["stored_path"].to_pylist(), batch["content"]
            ):
                store.put(name, content.as_py() or b"")
                with store.open(name) as stream:
                    stored_content = stream.read()
                sizes.append(len(stored_content))
                digests.append(hashlib.sha256(stored_content).hexdigest())
            yield (
                batch.drop_columns("content")
                .append_column("size_bytes", pa.array(sizes, pa.int64()))
                .append_column("sha256", pa.array(digests, pa.string()))
            )

    output_schema = (
        StructType(passthrough_fields).add("size_bytes", "long").add("sha256", "string")
    )
    return objects_df.mapInArrow(write_partition, output_schema)


def list_objects(lake: Lake, paths: Sequence[str]) -> DataFrame:
    """Lazily list the objects at or under `paths` on executors, skipping tables.

    Each row has an object's root-relative `file_path`, its name as `stored_path`, and `size_bytes`.
    """
    root_uri = lake.storage.root_uri
    schema = to_arrow_schema(StructType.fromDDL(OBJECT_LISTING_SCHEMA))

    def expand_dirs(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        store = ObjectStore(root_uri)
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid())
            for directory in (
                batch["file_path"].filter(batch["size_bytes"].is_null()).to_pylist()
            ):
                entries = (
                    []
                    if directory in store.tables
                    else store.entries(directory, recursive)
                )
                rows = [
                    dict(zip(schema.names, (path, object_name(path), size)))
                    for path, size in entries
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    listing_df = create_local_dataframe(
        lake.spark, [(path, None, None) for path in paths], OBJECT_LISTING_SCHEMA
    )
    num_partitions = lake.spark.sparkContext.defaultParallelism
    for _ in range(SHARED_LEVELS):
        listing_df = listing_df.mapInArrow(
            partial(expand_dirs, recursive=False), OBJECT_LISTING_SCHEMA
        ).repartition(num_partitions)
    return listing_df.mapInArrow(
        partial(expand_dirs, recursive=True), OBJECT_LISTING_SCHEMA
    ).dropna(subset="size_bytes")
