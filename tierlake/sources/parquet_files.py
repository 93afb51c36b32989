"""Read Parquet objects with case-sensitive column matching, skipping corrupt files entirely."""

import io
import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierlake.functions.payloads import build_string_schema
from tierlake.operators.clean import conform
from tierlake.sources.lake import Lake
from tierlake.sources.scans import (
    PATH,
    PLAIN_LAYOUT,
    PathFilter,
    InspectionResult,
    ObjectScan,
)
from tierlake.sources.table import RowCountMismatchError

DAMAGED, IRREGULAR = "damaged", "irregular"
ROWS_PER_BATCH = 8192
READ_BUFFER_BYTES = 1 << 20


class StorageReadError(RuntimeError):
    """Raised on a storage I/O failure, which does not imply that the object is corrupt."""


class _ErrorWrappingStream(io.RawIOBase):
    """Wraps a stream's I/O errors to distinguish them from decoder errors (also `OSError`s)."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.read, self.seek, self.tell = (
            partial(self._call, method)
            for method in (stream.read, stream.seek, stream.tell)
        )

    def readable(self) -> bool:
        return True

    @staticmethod
    def _call(method: Callable, *args: int) -> bytes | int:
        try:
            return method(*args)
        except OSError as error:
            raise StorageReadError(str(error)) from error


def _read_batches(stream: pa.NativeFile) -> tuple[pa.Schema, Iterator[pa.RecordBatch]]:
    parquet_file = pq.ParquetFile(
        _ErrorWrappingStream(stream),
        buffer_size=READ_BUFFER_BYTES,
        page_checksum_verification=True,
    )
    return parquet_file.schema_arrow, parquet_file.iter_batches(
        ROWS_PER_BATCH, use_threads=False
    )


def _normalise_arrow_type(data_type: pa.DataType) -> pa.DataType:
    """Map Arrow type variants that Parquet does not distinguish to their base type."""
    if pa.types.is_dictionary(data_type):
        return _normalise_arrow_type(data_type.value_type)
    base_types = {pa.large_string(): pa.string(), pa.large_binary(): pa.binary()}
    return base_types.get(data_type, data_type)


def _column_as_text(batch: pa.RecordBatch, name: str) -> pa.Array:
    if name not in batch.schema.names:
        return pa.nulls(batch.num_rows, pa.string())
    values = batch.column(batch.schema.names.index(name))
    if not pa.types.is_nested(values.type):
        return values.cast(pa.string(), safe=False)
    encode = json.JSONEncoder(
        ensure_ascii=False, separators=(",", ":"), default=str
    ).encode
    json_strings = [
        None if value is None else encode(value) for value in values.to_pylist()
    ]
    return pa.array(json_strings, pa.string())


def _rewrite_as_text(
    source: pa.NativeFile, target: pa.NativeFile, names: list[str]
) -> None:
    with pq.ParquetWriter(
        target, pa.schema(dict.fromkeys(names, pa.string()))
    ) as writer:
        for batch in _read_batches(source)[1]:
            writer.write(
                pa.record_batch([_column_as_text(batch, name) for name in names], names)
            )


def inspect_parquet(stream: pa.NativeFile, declared: pa.Schema) -> InspectionResult:
    """Validate a file in one streaming pass. A column type or case mismatch makes it irregular."""
    row_count = 0
    try:
        file_schema, batches = _read_batches(stream)
        for batch in batches:
            batch.validate(full=True)
            row_count += batch.num_rows
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError, UnicodeDecodeError):
        return InspectionResult(DAMAGED)
    expected = {field.name.lower(): (field.name, field.type) for field in declared}
    actual = [(field.name, _normalise_arrow_type(field.type)) for field in file_schema]
    if all(expected.get(field[0].lower(), field) == field for field in actual):
        return InspectionResult(PLAIN_LAYOUT, row_count)
    return InspectionResult(
        IRREGULAR, row_count, partial(_rewrite_as_text, names=declared.names)
    )


def read_parquet_objects(
    lake: Lake,
    paths: Sequence[str],
    path_filter: PathFilter,
    schema: StructType,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of valid objects and each object's `problem`, both with a `stored_path`.

    Rows are read with Spark's Parquet scan, so large files are split and columns pruned. The job
    fails on a storage error, or if the scan's row count differs from the count during validation.
    """
    objects = ObjectScan(
        lake,
        paths,
        path_filter,
        partial(inspect_parquet, declared=to_arrow_schema(schema)),
    )
    regular_df = objects.read(lake.spark.read.format("parquet"), schema)
    irregular_df = objects.read(
        lake.spark.read.format("parquet"), build_string_schema(schema.names), IRREGULAR
    )
    records_df = conform(irregular_df, schema, [PATH], strict).unionByName(regular_df)
    if (scanned_count := records_df.count()) != objects.rows:
        raise RowCountMismatchError(
            f"scanned {scanned_count} rows of objects that hold {objects.rows}"
        )
    problem = F.when(F.col("layout") == DAMAGED, DAMAGED).alias("problem")
    return records_df, objects.files.select(PATH, problem)
