"""Store a tokenised corpus in seekable shards, sorted by `doc_id`.

Tasks write shards under unique file names, then Spark commits a manifest listing them. Readers
only open files in the manifest, so orphan files from failed or retried tasks are never read.
"""

import uuid
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.llm.frames import broadcast_by_value, iter_text_slices, clean_text_column
from tierlake.llm.pretokens import PretokenEncoder
from tierlake.llm.token_shards import ShardReader, ShardWriter
from tierlake.session import materialise
from tierlake.sources.storage import Storage, literal_path

SHARD_TOKENS = 1 << 27
SHARD_DOCUMENTS = 1 << 18
TOKENS_PER_BATCH = 1 << 21
WRITE_BUFFER_BYTES = 1 << 20
SHARDS_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: PretokenEncoder, eos_token_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id)
            documents = np.split(
                ids_with_eos, (offsets + np.arange(len(offsets)))[1:-1]
            )
            yield from zip(batch["doc_id"][row_slice].to_pylist(), documents)


def _write_shards(
    documents: Iterator[tuple[int | None, np.ndarray]],
    uri: str,
    id_bytes: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents and yield a metadata row for each completed shard."""
    filesystem, root = arrow_fs.FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    for shard_index, first_document in enumerate(documents):
        shard_path = f"shards/{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex[:12]}.tokens.zst"
        filesystem.create_dir(f"{root}/shards")
        with filesystem.open_output_stream(
            f"{root}/{shard_path}", None, WRITE_BUFFER_BYTES
        ) as stream:
            writer = ShardWriter(stream, id_bytes)
            for doc_id, token_ids in chain([first_document], documents):
                writer.add(doc_id, token_ids)
                if (
                    writer.n_tokens >= shard_tokens
                    or len(writer.doc_ids) >= SHARD_DOCUMENTS
                ):
                    break
            writer.finish()
        metadata = {
            "first_doc_id": writer.doc_ids[0],
            "last_doc_id": writer.doc_ids[-1],
            "n_documents": len(writer.doc_ids),
            "n_tokens": writer.n_tokens,
            "place": partition_id << 32 | shard_index,
        }
        columns = {
            key: pa.array([value], pa.int64()) for key, value in metadata.items()
        }
        yield pa.record_batch({"file": [shard_path], **columns})


def write_token_store(
    docs: DataFrame,
    store_path: str,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenise documents into a new store at `store_path`, which all executors must share.

    Each row becomes one document ending in `eos_token_id`, so null or empty text yields only that
    token. Null document IDs sort first. Rows with duplicate IDs are all written, ordered by text
    hash. Other columns are not stored.

    Returns the manifest: one row per shard, with its `start` offset in the global token stream.
    Raises `FileExistsError` if the path already contains a store.
    """
    spark = docs.sparkSession
    encoder = PretokenEncoder(tokenizer_path)
    if not 0 <= eos_token_id < 1 << 32:
        raise ValueError("end_id must fit an unsigned 32-bit integer")
    storage = Storage(spark, store_path)
    if storage.exists(f"{storage.root}/manifest"):
        raise FileExistsError(f"{store_path} already holds a token store")
    uri = storage.root_uri
    id_bytes = 2 if max(encoder.highest_id, eos_token_id) < 1 << 16 else 4
    broadcast_encoder = broadcast_by_value(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shards(
            _encode_documents(batches, broadcast_encoder.value, eos_token_id),
            uri,
            id_bytes,
            shard_tokens,
        )

    texts = docs.select(F.col("doc_id").cast("long"), clean_text_column().alias("text"))
    texts = texts.withColumn("tie", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    shards = materialise(
        sorted_texts.mapInArrow(write_partition, f"{SHARDS_SCHEMA}, place long")
    )
    shard_offset = F.sum("n_tokens").over(Window.orderBy("place")) - F.col("n_tokens")
    shards.withColumn("start", shard_offset).drop("place").write.parquet(
        f"{storage.root}/manifest"
    )
    return read_manifest(spark, store_path)


def read_manifest(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(f"{SHARDS_SCHEMA}, start long").parquet(
        literal_path(f"{store_path}/manifest")
    )


def _read_document_batches(
    reader: ShardReader, frame_indices: np.ndarray, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    batch_numbers = reader.starts[frame_indices] // TOKENS_PER_BATCH
    for batch_frames in np.split(
        frame_indices, np.flatnonzero(np.diff(batch_numbers)) + 1
    ):
        documents = [
            reader.read(frame_index).astype("<u4") for frame_index in batch_frames
        ]
        columns = {
            "doc_id": reader.doc_ids.take(batch_frames),
            "start": shard_offset + reader.starts[batch_frames],
            "n_tokens": pa.array(map(len, documents), pa.int64()),
            "token_ids": pa.array(
                [token_ids.tobytes() for token_ids in documents], pa.binary()
            ),
        }
        yield pa.record_batch(columns)


def read_token_store(
    spark: SparkSession, store_path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and `token_ids`.

    `token_ids` is a binary column of little-endian unsigned 32-bit integers. If `doc_ids` is given,
    shards are pruned by ID range and only matching frames are decompressed. A checksum mismatch
    fails the job.
    """
    uri = Storage(spark, store_path).root_uri
    broadcast_ids = broadcast_by_value(
        spark, None if doc_ids is None else np.int64(sorted(doc_ids))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            requested_ids = broadcast_ids.value
            if requested_ids is not None and not len(
                requested_ids := _ids_in_shard_range(requested_ids, entry)
            ):
                continue
            with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                reader = ShardReader(file)
                frame_indices = np.arange(len(reader.doc_ids))
                if requested_ids is not None:
                    frame_indices = np.flatnonzero(
                        pc.is_in(reader.doc_ids, pa.array(requested_ids))
                    )
                yield from _read_document_batches(reader, frame_indices, entry["start"])

    manifest = read_manifest(spark, store_path)
    shards = manifest.repartition(max(manifest.count(), 1))
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _ids_in_shard_range(sorted_ids: np.ndarray, shard: dict) -> np.ndarray:
    """Return the slice of `sorted_ids` within the shard's document ID range."""
    first_id = shard["first_doc_id"]
    last_id = shard["last_doc_id"]
    start = 0 if first_id is None else sorted_ids.searchsorted(first_id)
    return sorted_ids[
        start : 0 if last_id is None else sorted_ids.searchsorted(last_id, side="right")
    ]
