"""Publish uploads to their target paths and read a layer's objects as one table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.listings import LISTINGS
from tierlake.session import materialise, repartition_small_scan
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import LAYERS, Lake
from tierlake.sources.objects import put_objects
from tierlake.sources.readers import read_layer

# Uploads may include two optional columns that are not in the listings schema.
UPLOAD_SCHEMA = (
    StructType(list(LISTINGS.schema)).add("taps", "long").add("note", "string")
)


def has_content() -> Column:
    return F.coalesce(F.length("content") > 0, F.lit(False))


def has_known_layer() -> Column:
    return F.coalesce(F.col("layer").isin(*LAYERS), F.lit(False))


def resolve_uploads(uploads: DataFrame) -> DataFrame:
    """Add a rejection reason (`refusal`) to invalid uploads and a `stored_path` to valid ones."""
    reject_reason = F.when(~has_content(), "empty").when(
        ~has_known_layer(), "bad_layer"
    )
    prefix = F.concat("layer", F.lit("/"))
    path = F.col("blob_path")
    stored_path = F.when(path.startswith(prefix), path).otherwise(
        F.concat(prefix, path)
    )
    return uploads.withColumns(
        {
            "refusal": reject_reason,
            "stored_path": F.when(reject_reason.isNull(), stored_path),
        }
    )


def publish(uploads: DataFrame, lake: Lake) -> DataFrame:
    """Write the latest valid upload for each path and return the outcome of every upload.

    Objects at other paths are left unchanged, and republishing the same uploads is idempotent.
    """
    resolved = resolve_uploads(uploads)
    metadata = materialise(
        resolved.select("upload_id", "refusal", "stored_path", "uploaded_at")
    )
    latest_id = F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias(
        "upload_id"
    )
    valid = metadata.filter(F.col("refusal").isNull())
    latest_uploads = valid.groupBy("stored_path").agg(latest_id)
    # Usually small enough for Spark to broadcast, which avoids shuffling the content column.
    superseded = materialise(
        valid.select("upload_id").join(latest_uploads, "upload_id", "anti")
    )
    to_write = (
        repartition_small_scan(resolved)
        .filter(F.col("refusal").isNull())
        .join(superseded, "upload_id", "anti")
    )
    payloads = to_write.select("stored_path", "upload_id", "content")
    write_results = materialise(put_objects(payloads, lake)).drop("stored_path")
    write_status = F.when(F.col("sha256").isNull(), "replaced").otherwise("stored")
    return (
        metadata.join(write_results, "upload_id", "left")
        .withColumn("outcome", F.coalesce("refusal", write_status))
        .select("upload_id", "outcome", "stored_path", "size_bytes", "sha256")
    )


def publish_to_layers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish all uploads and return their outcomes, with a checksum for each stored object."""
    return publish(read_input(spark, data_dir, "lake_uploads"), Lake(spark, lake_root))


def read_whole_layer(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    layer: str = "silver",
) -> DataFrame:
    """Publish one layer's uploads, and read all its Parquet objects as one table."""
    lake = Lake(spark, lake_root)
    publish(
        read_input(spark, data_dir, "lake_uploads").filter(F.col("layer") == layer),
        lake,
    )
    return read_layer(
        lake, layer, schema=UPLOAD_SCHEMA, with_paths=True, allow_empty=True
    )
