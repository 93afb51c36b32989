"""Run micro-batch streaming jobs with exactly-once semantics, and replay tables as streams."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierlake.operators.joins import skew_join
from tierlake.session import materialise, new_scratch_path
from tierlake.sources.lake import Lake
from tierlake.sources.partitions import parse_partition_label, collect_partition_values
from tierlake.sources.table import Table

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Micro-batch input size limit per cluster core, so a backlog is split across batches.
BATCH_BYTES_PER_CORE = 256 * 2**20
# By default, Spark ignores files more than a week older than the newest file it has seen.
UNBOUNDED_FILE_AGE = "100000d"
REPLAY_DELIVERY_COUNT = 3

BatchHandler = Callable[[DataFrame, str], None]


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Recursively read the Parquet files under `path` as a streaming DataFrame."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).option("maxFileAge", UNBOUNDED_FILE_AGE)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(path)


def with_deduplication(
    handler: BatchHandler,
    lake: Lake,
    job_name: str,
    keys: Sequence[str],
    date_col: Column,
) -> BatchHandler:
    """Wrap `handler` to deduplicate rows by key across batches, however late duplicates arrive.

    Duplicates must have the same `date_col` value. Seen keys are stored in `audit/seen_<job_name>`,
    partitioned by date, so each batch reads only its own dates and no streaming state is needed.
    Keys are written last, so a batch retried after that has already committed all its other writes.
    """

    def dedup_handler(batch_df: DataFrame, batch_token: str) -> None:
        dated_df = batch_df.withColumn("key_day", date_col)
        seen_keys_table = lake.audit(
            f"seen_{job_name}", dated_df.select(*keys, "key_day").schema, "key_day"
        )
        seen_keys_df = seen_keys_table.read_for_update(
            collect_partition_values(dated_df, "key_day")
        )
        new_df = materialise(
            skew_join(dated_df.dropDuplicates(list(keys)), seen_keys_df, keys, "anti")
        )
        handler(new_df.drop("key_day"), batch_token)
        seen_keys_table.append(new_df, batch_token)

    return dedup_handler


def start_batch_query(
    stream_df: DataFrame,
    lake: Lake,
    job_name: str,
    handler: BatchHandler,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and an idempotency token.

    The checkpoint is stored in the lake alongside the job's output tables. After a restart, Spark
    retries an incomplete batch with the same token, and tables skip any writes that were
    already committed.
    """
    scratch_path = new_scratch_path(lake.spark, job_name)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialise the batch so upstream transformations are not recomputed on every read.
        batch_df.write.mode("overwrite").parquet(scratch_path)
        handler(
            lake.spark.read.schema(batch_df.schema).parquet(scratch_path),
            f"{job_name}-{batch_id:09d}",
        )

    return (
        stream_df.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", f"{lake.root}/_checkpoints/{job_name}")
        .trigger(**trigger)
        .start()
    )


def update_partitions(
    table: Table,
    df: DataFrame,
    batch_token: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by `df` with `merge_fn(existing_rows, df)`."""
    partitions = collect_partition_values(df, table.partition_column)
    table.replace_partitions(
        merge_fn(table.read_for_update(partitions), df), partitions, batch_token
    )


def replay_as_stream(
    df: DataFrame,
    arrival_col: str,
    lake: Lake,
    start_query: Callable[[DataFrame, Lake], StreamingQuery],
    delivery_count: int = REPLAY_DELIVERY_COUNT,
) -> None:
    """Replay a stored table as a file stream, split into equal time intervals by `arrival_col`.

    Simulates scheduled runs: for each delivery, the job resumes from its checkpoint and stops
    once it has caught up. Replaying the same table skips deliveries that were already made.
    If the table has grown, it is redelivered in full and the job drops the duplicates.
    """
    arrival_seconds = F.unix_seconds(F.col(arrival_col).cast("timestamp"))
    min_seconds, max_seconds, row_count = df.agg(
        F.min(arrival_seconds), F.max(arrival_seconds), F.count("*")
    ).first()
    if not row_count:
        return
    delivery_index = F.floor(
        (arrival_seconds - min_seconds)
        * delivery_count
        / (max_seconds - min_seconds + 1)
    )
    staging_path = f"{lake.root}/_staging/replay/{uuid.uuid4().hex}"
    inbox_path = f"{lake.root}/_inbox/{start_query.__name__}"
    df.withColumn("delivery", delivery_index).write.partitionBy("delivery").parquet(
        staging_path
    )

    source_id = uuid.uuid5(
        uuid.NAMESPACE_URL,
        repr([sorted(df.inputFiles()), min_seconds, max_seconds, row_count]),
    )
    for partition_dir in lake.storage.names(staging_path, "delivery=*"):
        delivery_path = (
            f"{inbox_path}/{source_id}-{parse_partition_label(partition_dir)}"
        )
        if not lake.storage.exists(delivery_path):
            lake.storage.rename(f"{staging_path}/{partition_dir}", delivery_path)
        start_query(
            read_parquet_stream(lake.spark, inbox_path, df.schema), lake
        ).awaitTermination()
