"""DataFrame helpers for adding results to a corpus while preserving its existing columns."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Batches are processed in slices of this size to limit Python worker memory use.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 1024


def clean_text_column(name: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_lookup(
    docs: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `lookup` on `key` and add the columns that `build_columns` derives from the value.

    `lookup` has two columns: a unique key and a value. The join is null-safe, and unmatched keys
    get a null value.
    """
    key_col = unique_column_name(docs, "key")
    value_col = unique_column_name(docs, "value")
    joined = docs.join(
        lookup.toDF(key_col, value_col), key.eqNullSafe(F.col(key_col)), "left"
    )
    return joined.withColumns(build_columns(F.col(value_col))).drop(key_col, value_col)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


class _PickleByValue:
    """Wrapper that pickles a value with its class definitions and unpickles as the value itself."""

    def __init__(self, value: object) -> None:
        self._content = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size without requiring this package on the workers."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices within the size limits. An oversized text gets its own slice."""
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right"))
            - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[..., pa.Array], result_type: str, *extra_cols: Column
) -> Column:
    """Apply `func(texts, *extra_cols)` as a UDF that takes and returns Arrow arrays."""

    def by_slice(*columns: pa.Array) -> pa.Array:
        slices = iter_text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    return F.arrow_udf(by_slice, result_type)(clean_text_column(), *extra_cols)
