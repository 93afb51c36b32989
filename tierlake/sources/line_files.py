"""Write text lines to a large number of small partitions on a mounted file system.

On such file systems, Spark's text writer creates a checksum file per data file, may spawn a process
to set permissions on each file and directory, and has the driver move every directory on commit.
Here Spark distributes the lines, and each task writes its files directly to the staging directory.
"""

import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.counts import total
from tierlake.sources.partitions import NULL_PARTITION_LABEL


def write_line_files(
    lines_df: DataFrame, output_dir: str, partition_column: str
) -> int:
    """Write each `line` to a new directory, partitioned by an integer column, and return the count.

    Files are written atomically and named by Spark partition ID, so task retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context, row_count = TaskContext.get(), 0
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for label, partition_rows in groupby(rows, itemgetter(0)):
            partition_dir = f"{output_dir}/{partition_column}={NULL_PARTITION_LABEL if label is None else label}"
            temp_path = f"{partition_dir}/_draft-{task_context.taskAttemptId()}"
            os.makedirs(partition_dir, exist_ok=True)
            with open(temp_path, "wb") as file:
                for _, line in partition_rows:
                    file.write((line or b"") + b"\n")
                    row_count += 1
            os.replace(
                temp_path, f"{partition_dir}/part-{task_context.partitionId():05d}.txt"
            )
        yield pa.RecordBatch.from_pydict({"rows": [row_count]})

    sorted_df = lines_df.sortWithinPartitions(partition_column).select(
        partition_column, F.col("line").cast("binary")
    )
    return (
        sorted_df.mapInArrow(write_partition, "rows long").agg(total("rows")).first()[0]
    )
