"""Tests for the suffix index against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from lyricmill.llm import suffix_arrays
from lyricmill.llm.queries import repeated_passages
from lyricmill.llm.suffix_index import SuffixIndex, remove_spans
from lyricmill.sources.outputs import Output
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table, get_texts_by_id
from tests.support import assert_rows_equal, stopping_at


def reference_remove_duplicate_spans(texts: dict[int, str], length: int) -> list[tuple]:
    """Return (doc ID, size in bytes, removed spans, remaining bytes) for each document."""
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}

    def hash_windows(data: bytes) -> list[int]:
        return [
            hash(data[offset : offset + length])
            for offset in range(len(data) - length + 1)
        ]

    counts = Counter(
        window_hash for data in encoded.values() for window_hash in hash_windows(data)
    )
    rows = []
    for doc_id, data in encoded.items():
        mask = bytearray(len(data))
        for offset, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                mask[offset : offset + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, is_duplicate in zip(data, mask) if not is_duplicate),
            )
        )
    return rows


def test_matches_reference_on_edge_cases_and_boundary_length_duplicates(
    spark, tmp_path
):
    def generate_letters(count: int, seed: int) -> str:
        return "".join(random.Random(seed).choices("abcdefgh", k=count))

    rows = EDGE_CASE_ROWS + [
        (20, f"<{generate_letters(399, 1)}>{generate_letters(400, 2)}é"),
        (21, f"[{generate_letters(399, 1)}]{generate_letters(400, 2)}è"),
        (22, "z" * 400),
        (23, "y" * 401),
        (24, generate_letters(450, 3) + "-" + generate_letters(450, 3)),
        (25, generate_letters(500, 4)[:250]),
        (26, generate_letters(500, 4)[250:]),
        (27, generate_letters(500, 4)),
        (28, generate_text(30_000, 3)[-900:]),
    ]
    index = SuffixIndex(Output(spark, str(tmp_path)))
    documents = table(spark, rows)
    index.add(documents, "all")
    spans = index.repeated_spans(documents)
    assert_rows_equal(
        remove_spans(documents, spans),
        reference_remove_duplicate_spans(get_texts_by_id(rows), 400),
    )


def test_batches_merge_geometrically_and_skewed_prefixes_lose_no_spans(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(suffix_arrays, "_WINDOWS_AT_ONCE", 500)
    monkeypatch.setattr(suffix_arrays, "_RUN_BYTES", 1000)
    monkeypatch.setattr(suffix_arrays, "_CHECK_BYTES", 1)
    rng = random.Random(9)
    passages = [generate_text(size, size) for size in (3, 5, 6, 8, 12)] + ["ab" * 14]

    def generate_document() -> str:
        padding = ["".join(rng.choices("abc", k=20)) for _ in range(2)]
        return generate_text(40, rng.random()) + rng.choice(passages).join(padding)

    def open_index() -> SuffixIndex:
        return SuffixIndex(
            Output(spark, str(tmp_path / "index")), 32, depth=12, buckets=3
        )

    rows = [(doc_id, generate_document()) for doc_id in range(160)]
    level_counts = []
    with stopping_at("index"):
        open_index().add(table(spark, [(-1, rows[0][1])]), "lost")
    for batch in (0, 1, 1, 2, 3):
        open_index().add(table(spark, rows[batch::4]), f"batch {batch}")
        level_counts.append(len(open_index().level_sizes))
    assert level_counts == [1, 1, 1, 2, 1]

    spans = open_index().repeated_spans(table(spark, rows), crowd=5)
    assert_rows_equal(
        remove_spans(table(spark, rows), spans),
        reference_remove_duplicate_spans(get_texts_by_id(rows), 32),
    )
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(Output(spark, str(tmp_path / "index")))


def test_repeated_passages_matches_reference_on_sample_documents(spark, sample):
    rows = [
        (record["doc_id"], record["text"]) for record in sample.records("documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_remove_duplicate_spans(
            get_texts_by_id(rows), 400
        )
    ]
    assert_rows_equal(repeated_passages(spark, sample.path), expected)
