"""Tests for token counts and shards against full-text encoding. Corruption is simulated."""

import io
import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import read_raw_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    corpus,
    get_executed_plan,
    prose,
    create_docs_df,
)
from tierlake.llm.pretokens import DEFAULT_TOKENIZER, PretokenEncoder
from tierlake.llm.queries import count_document_tokens, export_token_ids
from tierlake.llm.token_counts import TokenCounter, token_count
from tierlake.llm.token_shards import CorruptShardError, ShardReader, ShardWriter
from tierlake.llm.token_store import read_token_store, write_token_store

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 'stdmSa1٣½!é́𠮷🍺<|",
    "re",
    "ll",
    "ve",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return PretokenEncoder(cached_pieces=50)


@settings(max_examples=700, deadline=None, derandomize=True, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=5))
def test_pretoken_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(encode, texts))


def test_only_pretokens_missing_from_lookup_table_are_encoded(encode, monkeypatch):
    encoder, calls = PretokenEncoder(), []
    counter = TokenCounter(encoder, pa.array([b" zymurgy", b"of"], pa.large_binary()))
    original = encoder.encode_pieces
    monkeypatch.setattr(
        encoder,
        "encode_pieces",
        lambda pieces: calls.append(pieces) or original(pieces),
    )
    text = "of zymurgy zymurgy wort wort"
    assert counter.count(pa.array([text])).to_pylist() == [len(encode(text))]
    assert [pieces.to_pylist() for pieces in calls] == [[b" wort"]]


def test_non_byte_level_tokenizer_is_rejected():
    with pytest.raises(ValueError, match="byte-level"):
        PretokenEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("table_pieces", [0, 1000])
def test_token_counts_are_exact_for_any_lookup_table_size_without_shuffle(
    spark, encode, table_pieces
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(30)), "ab" * 20_000]
    docs_df = corpus(spark, texts)
    counts_df = docs_df.withColumn(
        "tokens", token_count(docs_df, table_pieces=table_pieces)
    )
    assert collect_ordered_by_id(counts_df, "tokens") == [
        len(encode(text)) for text in texts
    ]
    assert "Exchange" not in get_executed_plan(counts_df)


def test_count_and_export_jobs_match_reference_tokenizer(spark, sample_dir, encode):
    documents = sorted(
        (row["doc_id"], row["text"]) for row in read_raw_rows(sample_dir, "documents")
    )
    expected_counts = []
    expected_exports = []
    offset = 0
    for doc_id, text in documents:
        ids = encode(text)
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 1024))
        expected_exports.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert sorted(count_document_tokens(spark, sample_dir).collect()) == expected_counts
    assert sorted(export_token_ids(spark, sample_dir).collect()) == expected_exports


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Write a store with many small shards; return its path and documents in expected order."""
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twin"),
        (50, "twin"),
    ]
    rows += [(2**40 + i, prose(i)) for i in range(20)]
    store_dir = tmp_path_factory.mktemp("tokens") / "a [store]"
    write_token_store(
        create_docs_df(spark, rows[::-1]), str(store_dir), 70_000, shard_tokens=200
    )
    return store_dir, rows


def test_token_store_round_trips_documents_in_id_order(spark, store, encode):
    store_dir, rows = store
    expected = [[*encode(text), 70_000] for _, text in rows]
    actual = read_token_store(spark, str(store_dir)).orderBy("start").collect()
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in actual] == expected
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in actual] == [
        *accumulate(map(len, expected), initial=0)
    ][:-1]


def test_shards_decompress_to_token_ids_with_standard_zstd_reader(store, encode):
    store_dir, rows = store
    shard_paths = sorted((store_dir / "shards").glob("*.tokens.zst"))
    compressed = io.BytesIO(b"".join(path.read_bytes() for path in shard_paths))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(shard_paths) > 5
    expected = [token_id for _, text in rows for token_id in [*encode(text), 70_000]]
    assert np.frombuffer(decompressed, "<u4").tolist() == expected


def test_token_store_filters_by_doc_id_and_ignores_orphan_files(spark, store):
    store_dir, rows = store
    (store_dir / "shards" / "000000-0000-lost-task").write_bytes(b"half a shard")
    actual = read_token_store(spark, str(store_dir), [50, 3, 49, 2**40 + 7]).collect()
    assert sorted(row.doc_id for row in actual) == [3, 50, 50, 2**40 + 7]
    with pytest.raises(FileExistsError):
        write_token_store(create_docs_df(spark, rows), str(store_dir), 2)


@pytest.fixture
def shard() -> bytearray:
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, id_bytes=2)
    for doc_id in range(3):
        writer.add(doc_id, np.arange(doc_id, 9))
    writer.finish()
    return bytearray(stream.getvalue())


def test_corrupt_frame_is_detected_and_other_frames_remain_readable(shard):
    shard[12] ^= 1
    reader = ShardReader(pa.BufferReader(bytes(shard)))
    assert reader.read(2).tolist() == list(range(2, 9))
    with pytest.raises(CorruptShardError, match="frame 0"):
        reader.read(0)


@pytest.mark.parametrize("kept", [slice(0), slice(-1), slice(1, None)])
def test_truncated_shard_is_rejected(shard, kept):
    with pytest.raises(CorruptShardError):
        ShardReader(pa.BufferReader(bytes(shard[kept])))
