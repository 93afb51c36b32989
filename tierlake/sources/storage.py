"""Directory operations on the Hadoop file system that Spark uses for a path."""

import json
import re
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import cached_property
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_CONCURRENT_RENAMES = 16


def literal_path(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_to_relative_path(base_dir: str, uri: Column) -> Column:
    """Decode a scanned file's URI into a path relative to `base_dir`, preserving plus signs."""
    return F.substr(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), F.lit(len(base_dir) + 2)
    )


class Storage:
    """File listing, renames and small JSON metadata files. Never reads or writes table rows."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root: str = self._fs.makeQualified(self._path(root)).toString()

    @cached_property
    def root_uri(self) -> str:
        """The root URI for Python workers, with mounts resolved and an Arrow-compatible scheme."""
        path, missing_suffix = self._path(self.root), ""
        while not self._fs.exists(path):
            path, missing_suffix = (
                path.getParent(),
                f"/{path.getName()}{missing_suffix}",
            )
        resolved = self._path(
            self._fs.resolvePath(path).toString().rstrip("/") + missing_suffix
        )
        return re.sub(r"\As3[an]:", "s3:", resolved.toUri().toASCIIString())

    @cached_property
    def mounted_root(self) -> str | None:
        """The root as a local file system path, or None for other storage schemes."""
        uri = urlsplit(self.root_uri)
        return unquote(uri.path) if uri.scheme == "file" else None

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path) and self._fs.getFileStatus(self._path(path)).isDirectory()
        )

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """List the paths matching a glob pattern, sorted and relative to `directory`."""
        depth = pattern.count("/") + 1
        matches = (
            self._fs.globStatus(self._path(f"{literal_path(directory)}/{pattern}"))
            or []
        )
        return sorted(
            "/".join(item.getPath().toString().split("/")[-depth:]) for item in matches
        )

    def holds(self, directory: str, pattern: str) -> bool:
        """Return whether any path under `directory` matches a glob, without fetching the names."""
        return bool(
            self._fs.globStatus(self._path(f"{literal_path(directory)}/{pattern}"))
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files under a path, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def modified(self, path: str) -> float:
        """Return a file's modification time in epoch seconds, by the storage system's clock."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000

    def rename(self, source: str, target: str) -> None:
        self.move(source, target, [""])

    def move(self, source: str, target: str, subpaths: Collection[str]) -> None:
        """Move each relative path in `subpaths` from `source` to `target` by renaming it."""
        moves = {
            f"{source}/{p}".rstrip("/"): f"{target}/{p}".rstrip("/") for p in subpaths
        }
        for parent in {dst.rpartition("/")[0] for dst in moves.values()}:
            self._fs.mkdirs(self._path(parent))

        def rename(src: str) -> None:
            if not self._fs.rename(self._path(src), self._path(moves[src])):
                raise OSError(f"could not rename {src} to {moves[src]}")

        with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
            list(
                (pool.map if len(moves) > MAX_CONCURRENT_RENAMES else map)(
                    rename, moves
                )
            )

    def touch(self, path: str) -> None:
        self._fs.create(self._path(path)).close()

    def write_note(self, path: str, content: dict[str, Any]) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path))) as stream:
            stream.write(json.dumps(content).encode())
        self.rename(temp_path, path)

    def read_note(self, path: str) -> dict[str, Any]:
        with closing(self._fs.open(self._path(path))) as stream:
            return json.loads(bytes(stream.readAllBytes()))
