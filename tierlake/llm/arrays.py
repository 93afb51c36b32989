"""NumPy and Arrow helpers for processing batches of texts within a task."""

import numpy as np
import pyarrow as pa


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's parent list index and position, given the list sizes."""
    parents = np.repeat(np.arange(len(sizes)), sizes)
    return parents, np.arange(len(parents)) - (np.cumsum(sizes) - sizes)[parents]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to distribute unsigned 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets into that buffer."""
    values = values.cast(pa.large_binary())
    _, raw_offsets, data = values.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and `offsets` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in eight-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    byte_masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
    sizes = ends - starts
    hashes = mix64(blocks[starts] & byte_masks[np.minimum(sizes, 8)]) + sizes.astype(
        np.uint64
    )
    long_spans = np.flatnonzero(sizes > 8)
    parents, block_indices = ragged_indices((sizes[long_spans] - 1) // 8)
    span_indices = long_spans[parents]
    positions = starts[span_indices] + 8 * (block_indices + 1)
    tail_blocks = (
        blocks[positions] & byte_masks[np.minimum(ends[span_indices] - positions, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(mix64(tail_blocks) + block_indices.astype(np.uint64)),
    )
    return hashes


class HashIndex:
    """A hash table stored as three flat arrays for compact broadcasts and vectorised lookups."""

    def __init__(self, hashes: np.ndarray) -> None:
        slot_bits = max(len(hashes).bit_length(), 16)
        self._shift = np.uint64(64 - slot_bits)
        self._entries = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._entries]
        slot_sizes = np.bincount(
            (hashes >> self._shift).astype(np.int64), minlength=1 << slot_bits
        )
        self._slots = sizes_to_offsets(slot_sizes).astype(np.int32)

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices (ascending) and entry indices of all matching hashes."""
        slots = (probes >> self._shift).view(np.int64)
        starts = self._slots[slots]
        sizes = self._slots[1:][slots] - starts
        candidates = np.flatnonzero(sizes)
        parents, offsets = ragged_indices(sizes[candidates])
        probe_indices = candidates[parents]
        positions = starts[probe_indices] + offsets
        is_match = self._hashes[positions] == probes[probe_indices]
        return probe_indices[is_match], self._entries[positions[is_match]]
