"""Split a batch of texts into words, stored as offsets into one buffer rather than as objects."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlake.llm.arrays import from_byte_buffer, to_byte_buffer, hash_spans

# Lookup tables marking the bytes that are part of a word, including all non-ASCII bytes.
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
NOT_BLANK = bytes(not bytes([byte]).isspace() for byte in range(256))


class Words:
    """Word offsets for a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains words `bounds[t]:bounds[t + 1]`.
    `raw` holds the newline-terminated texts at offsets `text_starts`. `data` is a copy of `raw`
    with ASCII letters lowercased.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = ALPHANUMERIC) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b"\n"
        )
        self.raw, self.text_starts = to_byte_buffer(terminated_texts)
        lowercased = self.raw.tobytes().lower()
        self.data = np.frombuffer(lowercased, np.uint8)
        in_word = np.frombuffer(b"\0" + lowercased.translate(word_bytes), np.bool_)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The dictionary code of each word, and the index of one occurrence of each code."""
        encoded = pc.dictionary_encode(pa.array(self.hashes))
        codes = encoded.indices.to_numpy()
        word_indices = np.empty(len(encoded.dictionary), np.int64)
        word_indices[codes] = np.arange(len(self))
        return codes, word_indices

    def spellings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the lowercased bytes of the words at the given indices."""
        return from_byte_buffer(self.data, np.append(self._edges, len(self.data))).take(
            2 * word_indices
        )

    def code_points(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to character offsets from the start of each text."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.text_starts[text_indices]
        return (
            byte_offsets
            - starts
            - continuations.searchsorted(byte_offsets)
            + continuations.searchsorted(starts)
        )

    def rewrite(self, text_index: int, edits: list[tuple[int, int, bytes]]) -> str:
        """Return a text with the given spans of `raw` replaced.

        Overlapping spans are merged and use the first span's replacement.
        """
        parts, cursor = [], self.text_starts[text_index]
        for start, end, replacement in edits:
            if start >= cursor:
                parts += [self.raw[cursor:start].tobytes(), replacement]
            cursor = max(cursor, end)
        parts.append(self.raw[cursor : self.text_starts[text_index + 1] - 1].tobytes())
        return b"".join(parts).decode()


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive word hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    ngram_hashes = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes += hashes[offset : offset + n_windows]
    return ngram_hashes
