"""Tests for encoding, packing and token files, using full-text tokenization as the reference."""

from __future__ import annotations

import random
import zlib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from lyricmill.llm import tokenizing
from lyricmill.llm.packing import pack_documents, write_buckets
from lyricmill.llm.queries import EXPORT_TOKENIZER, PACKING_TOKENIZER
from lyricmill.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from lyricmill.llm.tokenizing import TextEncoder
from lyricmill.sources.outputs import Output
from tests.llm.corpora import EDGE_CASE_ROWS, table, get_texts_by_id
from tests.support import assert_rows_equal

FRAGMENTS = [*"aZ9.,'é語😀Σ\n\t\x1c\x85\xa0    　́   ", "'s", "<|endoftext|>"]


def reference_token_ids(encoder: TextEncoder, texts) -> list[list[int]]:
    encodings = Tokenizer.from_str(encoder.definition).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, encoder.end_id] for encoding in encodings]


def encode_token_ids(encoder: TextEncoder, texts) -> list[list[int]]:
    blocks = encoder.encode(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    return [
        ids.tolist()
        for block in blocks
        for ids in np.split(block.ids, block.offsets[1:-1])
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, EXPORT_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_BLOCK_BYTES", 5000)
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 50_000)
    rng = random.Random(1)
    encoder = TextEncoder.from_file(name, end_id=1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(6000)]
    assert encode_token_ids(encoder, texts) == reference_token_ids(encoder, texts)
    assert encode_token_ids(encoder, ["", ""]) == [[1], [1]]
    assert (
        len(
            encode_token_ids(
                replace(encoder, plain_special_tokens=True), ["<|endoftext|>"]
            )[0]
        )
        > 2
    )


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsafe():
    tokenizer = Tokenizer.from_str(
        TextEncoder.from_file(PACKING_TOKENIZER, 1).definition
    )
    tokenizer.normalizer = normalizers.Prepend("_")
    encoder = TextEncoder(tokenizer.to_str(), end_id=70_000)
    texts = ["one two, three", ""]
    assert encode_token_ids(encoder, texts) == reference_token_ids(encoder, texts)
    assert encoder.id_type() == np.uint32


def test_splits_documents_into_power_of_two_chunks(spark, tmp_path):
    encoder = TextEncoder.from_file(PACKING_TOKENIZER, 1)
    texts = get_texts_by_id(EDGE_CASE_ROWS)
    chunks = []
    for doc_id, ids in zip(texts, reference_token_ids(encoder, list(texts.values()))):
        start = 0
        while start < len(ids):
            length = min(2048, 2 ** ((len(ids) - start).bit_length() - 1))
            packed = np.array(ids[start : start + length], "<u4").tobytes()
            chunks.append((length, doc_id, start, len(ids), packed))
            start += length
    expected = [
        (
            doc_id,
            start,
            length,
            zlib.crc32(packed),
            total_tokens,
            sequence_index,
            0,
            packed,
        )
        for sequence_index, (length, doc_id, start, total_tokens, packed) in enumerate(
            sorted(chunks)
        )
    ]
    sequences = pack_documents(table(spark, EDGE_CASE_ROWS), encoder)
    assert_rows_equal(write_buckets(sequences, Output(spark, str(tmp_path))), expected)
    buckets = {partition_dir.name for partition_dir in tmp_path.glob("*/length=*")}
    assert buckets == {f"length={chunk[0]}" for chunk in chunks}
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(table(spark, []), encoder, max_length=1000)


def test_token_files_round_trip_documents_and_sequences(spark, tmp_path):
    encoder = TextEncoder.from_file(EXPORT_TOKENIZER, 1)
    texts = get_texts_by_id(EDGE_CASE_ROWS)
    output = Output(spark, str(tmp_path / "token files"))
    path = write_token_files(
        table(spark, EDGE_CASE_ROWS), encoder, output, 16, batch_sequences=7
    )
    # Simulate a partial file left by a task attempt on a lost executor.
    Path(path, "part-000000000-lost.arrows").write_bytes(b"torn")

    expected, token_stream = [], []
    for doc_id, ids in zip(texts, reference_token_ids(encoder, list(texts.values()))):
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert_rows_equal(read_token_files(spark, path), expected)

    allocated_before = pa.total_allocated_bytes()
    sequences = list(reversed(TokenSequences(path)))[::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask), ids.type) for ids, mask in sequences} == {
        (16, 16, pa.uint16())
    }
    assert [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ] == token_stream
