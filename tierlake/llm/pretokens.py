"""Byte-level BPE with pre-token caching, so a repeated pre-token is encoded only once.

A byte-level tokenizer first splits text into words, numbers, punctuation and whitespace, and never
merges across those boundaries. This module splits a whole batch of texts at once and encodes the
distinct pre-tokens with the tokenizers library. The ids match its output for the full texts.
"""

import json
import os
import re
import sys
from array import array
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tierlake.llm.arrays import sizes_to_offsets, from_byte_buffer, to_byte_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHED_PRETOKENS = 600_000
MAX_CACHED_PRETOKEN_LENGTH = 64
# English contractions that byte-level tokenizers treat as separate pre-tokens.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
UNSEEN, LETTER, NUMBER, SYMBOL, BLANK = range(5)


def _byte_alphabet() -> dict[int, int]:
    """Map space and unprintable bytes to code points from 256 up, as byte-level vocabularies do."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {byte: 256 + index for index, byte in enumerate(remapped_bytes)}


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    )


class PretokenEncoder:
    """A tokenizer with a bounded cache. Broadcast it so each worker reuses its cache across tasks.

    `path` is a byte-level BPE file for the tokenizers library. It defaults to `DEFAULT_TOKENIZER`
    in the directory set by `TOKENIZER_DIR`, and is read only on the driver.
    """

    def __init__(
        self, path: str | None = None, cached_pieces: int = MAX_CACHED_PRETOKENS
    ) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        if not _is_plain_byte_level(definition):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self.highest_id = max(
            [*definition["model"]["vocab"].values(), *self._special.values()]
        )
        self._alphabet = _byte_alphabet()
        self._cache: dict[bytes, bytes] = {}
        self._cached_pieces = cached_pieces

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, UNSEEN, np.uint8)

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing the tokenizers library, to match its Unicode version."""
        categories = self._known_kinds[code_points]
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        probes = {"a": LETTER, "1": NUMBER, "!": SYMBOL}
        unseen = np.unique(code_points[categories == UNSEEN])
        for code_point in unseen:
            matches = (
                category
                for probe, category in probes.items()
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            self._known_kinds[code_point] = next(matches, BLANK)
        return self._known_kinds[code_points] if len(unseen) else categories

    def _special_spans(
        self, texts: list[str], text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._special:
            return []
        pattern = re.compile(
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
        )
        return [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(texts, text_offsets)
            for match in pattern.finditer(text)
        ]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts in order, as bytes, and each text's offsets."""
        strings = texts.to_pylist()
        text_offsets = sizes_to_offsets([len(text) for text in strings])
        code_points = np.frombuffer(
            "".join([*strings, "   "]).encode("utf-32-le"), "<u4"
        )
        special_spans = self._special_spans(strings, text_offsets)
        hard_boundaries = np.zeros(len(code_points), bool)
        hard_boundaries[
            [*text_offsets, *(offset for span in special_spans for offset in span)]
        ] = True

        categories = self._kinds(code_points)
        boundaries = hard_boundaries.copy()
        boundaries[1:] |= categories[1:] != categories[:-1]
        # Split off the last whitespace character before a word; if it is a space, it joins the word.
        is_last_whitespace = (
            (categories[:-1] == BLANK)
            & (categories[1:] != BLANK)
            & ~hard_boundaries[1:]
        )
        boundaries[:-1] |= is_last_whitespace
        boundaries[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(boundaries & (code_points == ord("'")))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(contraction[1:], 1):
                matches = matches[
                    (code_points[matches + i] == ord(letter))
                    & ~hard_boundaries[matches + i]
                ]
            boundaries[matches + 1], boundaries[matches + len(contraction)] = (
                False,
                True,
            )
        for start, end in special_spans:
            boundaries[start + 1 : end] = False

        data, _ = to_byte_buffer(texts)
        char_byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        pretoken_offsets = np.flatnonzero(boundaries[: text_offsets[-1] + 1])
        return from_byte_buffer(
            data, char_byte_offsets[pretoken_offsets]
        ), pretoken_offsets.searchsorted(text_offsets)

    def encode_pieces(self, pretokens: pa.Array) -> pa.Array:
        """Return each pre-token's token ids, packed into bytes as unsigned 32-bit integers."""
        if len(self._cache) > self._cached_pieces:
            # Frequent pre-tokens tend to appear early, so evict the newer half of the cache.
            self._cache = dict(islice(self._cache.items(), self._cached_pieces // 2))
        pretoken_bytes = pretokens.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._cache.get, pretoken_bytes))
        tokenize = self._tokenizer.model.tokenize
        special_ids = {
            text.encode(): [token_id] for text, token_id in self._special.items()
        }
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            pretoken = pretoken_bytes[index]
            byte_level_text = pretoken.decode("latin-1").translate(self._alphabet)
            ids = special_ids.get(pretoken) or [
                token.id for token in tokenize(byte_level_text)
            ]
            encoded[index] = array("I", ids).tobytes()
            if len(pretoken) <= MAX_CACHED_PRETOKEN_LENGTH:
                self._cache[pretoken] = encoded[index]
        return pa.array(encoded, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets."""
        pretokens, text_offsets = self.split(texts)
        dict_encoded = pc.dictionary_encode(pretokens)
        data, pretoken_offsets = to_byte_buffer(
            self.encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return data.view(np.uint32), pretoken_offsets[text_offsets] // 4
