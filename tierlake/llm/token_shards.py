"""Token shard file format: the Zstandard seekable format with one frame per document.

    document frames   token IDs as little-endian integers of 2 or 4 bytes
    skippable frame   token ID width, followed by each document's ID and null flag
    seek table        compressed size, uncompressed size and checksum per frame, then a footer

Checksums are the low 32 bits of the XXH64 of the uncompressed bytes. Any Zstandard tool can
decompress a shard into the raw token stream; the seek table allows random access to documents.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and checksum flag from the seekable format specification.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

HEADER, HEADER_BYTES = "<II", 8
FOOTER, FOOTER_BYTES = "<IBI", 9
SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
DIRECTORY, DIRECTORY_BYTES = "<IB", 5
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
COMPRESSION_LEVEL = 3


class CorruptShardError(ValueError):
    """Raised when a shard fails an integrity check."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class ShardWriter:
    """Streams documents into a shard, keeping only their index entries in memory."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._compress = zstandard.ZstdCompressor(COMPRESSION_LEVEL).compress
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        compressed_size = self._stream.write(self._compress(uncompressed))
        self._entries.append(
            (compressed_size, len(uncompressed), _checksum(uncompressed))
        )
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document directory and the seek table."""
        doc_index = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], DOCUMENT_DTYPE
        ).tobytes()
        checksum = _checksum(bytes([self._id_bytes]) + doc_index)
        directory = struct.pack(DIRECTORY, checksum, self._id_bytes) + doc_index
        frame_size = self._write_skippable(SKIPPABLE_MAGIC, directory)
        entries = np.array(
            [*self._entries, (frame_size, 0, _checksum(b""))], SEEK_ENTRY_DTYPE
        )
        footer = struct.pack(FOOTER, len(entries), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self._write_skippable(SEEK_TABLE_MAGIC, entries.tobytes() + footer)

    def _write_skippable(self, magic: int, payload: bytes) -> int:
        return self._stream.write(struct.pack(HEADER, magic, len(payload)) + payload)


class ShardReader:
    """Loads a shard's `doc_ids` and token offsets up front, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._read_seek_table()
        frame_sizes, content_sizes = (
            self._entries[name].astype(np.int64) for name in ("stored", "plain")
        )
        self._offsets = np.cumsum(frame_sizes) - frame_sizes
        if (
            frame_sizes.sum() + HEADER_BYTES + self._entries.nbytes + FOOTER_BYTES
            != file.size()
        ):
            raise CorruptShardError(
                "the seek table does not match the size of the file"
            )
        directory = self._stored_frame(len(frame_sizes) - 1)[HEADER_BYTES:]
        checksum, self._id_bytes = struct.unpack_from(DIRECTORY, directory)
        doc_index = directory[DIRECTORY_BYTES:]
        if _checksum(bytes([self._id_bytes]) + doc_index) != checksum:
            raise CorruptShardError("the list of documents fails its checksum")
        documents = np.frombuffer(doc_index, DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.starts = (np.cumsum(content_sizes) - content_sizes) // self._id_bytes

    def _read_seek_table(self) -> np.ndarray:
        footer_offset = self._file.size() - FOOTER_BYTES
        if footer_offset >= 0:
            n_frames, flags, magic = struct.unpack(
                FOOTER, self._file.read_at(FOOTER_BYTES, footer_offset)
            )
            size = n_frames * SEEK_ENTRY_DTYPE.itemsize
            if (flags, magic) == (
                CHECKSUM_FLAG,
                SEEKABLE_MAGIC,
            ) and 0 < size <= footer_offset:
                return np.frombuffer(
                    self._file.read_at(size, footer_offset - size), SEEK_ENTRY_DTYPE
                )
        raise CorruptShardError("the file does not end in a seek table")

    def _stored_frame(self, frame_index: int) -> bytes:
        return self._file.read_at(
            self._entries["stored"][frame_index], self._offsets[frame_index]
        )

    def read(self, frame_index: int) -> np.ndarray:
        """Decompress and verify one document's frame, and return its token IDs."""
        _, expected_size, checksum = self._entries[frame_index].item()
        compressed = self._stored_frame(frame_index)
        try:
            size_matches = zstandard.frame_content_size(compressed) == expected_size
            uncompressed = (
                self._decompressor.decompress(compressed) if size_matches else b""
            )
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"frame {frame_index} cannot be unpacked"
            ) from error
        if not size_matches or _checksum(uncompressed) != checksum:
            raise CorruptShardError(f"frame {frame_index} fails its checksum")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")
