"""Spark session setup and helpers for materialising intermediate results in shared scratch storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARALLEL_LISTING_THRESHOLD = 100
# Upstream shuffle files are no longer needed once a result has been written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if a downstream aggregation could reuse the partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("tierlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, without overriding any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in reversed(unset_keys):
            spark.conf.unset(key)


def parallel_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure partition discovery to use one task per core instead of one per directory."""
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    settings = {
        f"{prefix}.threshold": str(PARALLEL_LISTING_THRESHOLD),
        f"{prefix}.parallelism": str(spark.sparkContext.defaultParallelism),
    }
    return session_settings(spark, settings)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, which all executors share."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, partition_column: str | None = None) -> DataFrame:
    """Write `df` to scratch Parquet and read it back, to truncate lineage and survive executor loss."""
    path = new_scratch_path(df.sparkSession, "step")
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, partitionBy=partition_column)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_measured(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise `df` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialise(df.observe(observation, *metric_columns)), observation.get


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan if it has fewer partitions than cores, to parallelise costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a small sequence of tuples without starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
