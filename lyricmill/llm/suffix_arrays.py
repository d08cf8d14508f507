"""Sparse suffix arrays and exact window matching for the texts within a single task.

Suffixes are sampled at minimizers (Grabowski and Raniszewski 2015). Based only on its content,
each window of `min_length` bytes selects one suffix whose `depth`-byte prefix (its "head") lies
inside the window. Identical windows therefore select suffixes with identical heads, which are
adjacent in a suffix array. The consecutive windows that select the same suffix form that suffix's
"segment".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from lyricmill.llm.blocks import (
    begins_run,
    binary_array,
    get_bytes_and_offsets,
    combine_hashes,
    segment_positions,
    has_adjacent_duplicate,
    rebatch_by_size,
)

# A suffix starts at byte offset `place`. Its segment starts at `place - before` and is `length`
# bytes long.
SUFFIX_SCHEMA = (
    "head binary, doc_id bigint, place bigint, before int, length int, digest bigint"
)
SORTED_RUN_SCHEMA = f"{SUFFIX_SCHEMA}, leads boolean, shares_head boolean"
SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"
WINDOW_SCHEMA = (
    "shard bigint, prints array<bigint>, doc_ids array<bigint>, starts array<bigint>"
)

GRAM_BYTES = 8

_TEXT_BYTES = 4 * 2**20
_RUN_BYTES = 16 * 2**20
_CHECK_BYTES = 2**18
_WINDOWS_AT_ONCE = 2**17
_POSITION_MASK = np.uint64(2**32 - 1)
_RANK_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Sentinel start offset for a window that has already been reported as a duplicate.
_REPORTED = -1


def sorted_runs(
    batches: Iterator[pa.RecordBatch], min_length: int, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sampled suffixes of a task's texts as sorted runs of bounded size.

    `shares_head` flags suffixes whose head is duplicated within the run, and `leads` flags the
    first suffix for each head.
    """
    blocks = rebatch_by_size(batches, "text", _TEXT_BYTES)
    sampled = (
        batch
        for block in blocks
        for batch in _sample_suffixes(block, min_length, depth)
    )
    for run in rebatch_by_size(sampled, "head", _RUN_BYTES):
        run = run.sort_by("head")
        is_first = begins_run(get_bytes_and_offsets(run["head"])[0].view(f"S{depth}"))
        run = run.append_column("leads", pa.array(is_first))
        yield run.append_column(
            "shares_head", pa.array(has_adjacent_duplicate(is_first))
        )


def repeats_in_groups(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by windows that occur more than once in each row's `segments`."""
    for block in rebatch_by_size(batches, "bytes", _CHECK_BYTES):
        fingerprints, doc_ids, starts = _fingerprint_windows(
            block["segments"].flatten(), min_length
        )
        is_repeated = _is_repeated(fingerprints)
        yield _merge_windows_to_spans(
            doc_ids[is_repeated], starts[is_repeated], min_length
        )


def scatter_windows(
    batches: Iterator[pa.RecordBatch], min_length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition the distinct windows of each row's `segments` into shards by fingerprint."""
    for block in rebatch_by_size(batches, "bytes", 1):
        fingerprints, doc_ids, starts = _fingerprint_windows(
            block["segments"].flatten(), min_length
        )
        starts[_is_repeated(fingerprints)] = _REPORTED
        fingerprints, indices = np.unique(fingerprints, return_index=True)
        shard_ids = (fingerprints >> 32) * shards >> 32
        shard_starts = np.flatnonzero(begins_run(shard_ids))
        offsets = np.append(shard_starts, len(fingerprints)).astype(np.int32)
        fields = dict(
            prints=fingerprints.view(np.int64),
            doc_ids=doc_ids[indices],
            starts=starts[indices],
        )
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in fields.items()
        }
        yield pa.record_batch(
            {"shard": shard_ids[shard_starts].astype(np.int64), **list_columns}
        )


def repeats_in_shard(windows: pa.Table, min_length: int) -> pa.Table:
    """Return the spans of windows that were unique in their source row but repeat across rows."""
    fingerprints, doc_ids, starts = (
        windows[name].combine_chunks().flatten().to_numpy()
        for name in ("prints", "doc_ids", "starts")
    )
    is_new_repeat = _is_repeated(fingerprints) & (starts != _REPORTED)
    return pa.Table.from_batches(
        [
            _merge_windows_to_spans(
                doc_ids[is_new_repeat], starts[is_new_repeat], min_length
            )
        ]
    )


def _sample_suffixes(
    texts: pa.RecordBatch, min_length: int, depth: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = get_bytes_and_offsets(texts["text"])
    doc_ids = texts["doc_id"].to_numpy()
    content = memoryview(data)
    window_ends = offsets[1:] - min_length + 1
    boundaries = np.union1d(offsets, window_ends)
    for chunk_start in range(0, window_ends[-1], _WINDOWS_AT_ONCE):
        chunk_end = min(chunk_start + _WINDOWS_AT_ONCE, window_ends[-1])
        chunk = data[chunk_start : chunk_end + min_length - 1]
        minimizers = _minimizers(chunk, chunk_end - chunk_start, min_length - depth + 1)
        is_segment_start = begins_run(minimizers)
        is_segment_start[
            boundaries[(boundaries > chunk_start) & (boundaries < chunk_end)]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_segment_start) + chunk_start
        lengths = np.diff(starts, append=chunk_end) + min_length - 1
        doc_indices = np.searchsorted(offsets, starts, side="right") - 1

        in_bounds = starts < window_ends[doc_indices]
        starts, lengths, doc_indices = (
            starts[in_bounds],
            lengths[in_bounds],
            doc_indices[in_bounds],
        )
        positions = (minimizers[starts - chunk_start] & _POSITION_MASK).astype(
            np.int64
        ) + chunk_start
        heads = sliding_window_view(data, depth)[positions].ravel()
        segments = (
            content[start : start + size]
            for start, size in zip(starts.tolist(), lengths.tolist())
        )
        yield pa.record_batch(
            {
                "head": binary_array(heads, np.arange(len(positions) + 1) * depth),
                "doc_id": doc_ids[doc_indices],
                "place": positions - offsets[doc_indices],
                "before": (positions - starts).astype(np.int32),
                "length": lengths.astype(np.int32),
                "digest": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, segments), "u8"
                ).view("i8"),
            }
        )


def _byte_ngrams(data: np.ndarray) -> np.ndarray:
    """Return a view of the 8-byte n-gram at each offset as a little-endian uint64."""
    return np.ndarray((len(data) - GRAM_BYTES + 1,), "<u8", data, strides=(1,))


def _minimizers(data: np.ndarray, windows: int, num_candidates: int) -> np.ndarray:
    """Return each window's minimum `rank << 32 | offset` over its first `num_candidates` offsets."""
    ranks = _byte_ngrams(data)[: windows + num_candidates - 1] * _RANK_MULTIPLIER
    ranks &= ~_POSITION_MASK
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width = width + step
    return ranks


def _fingerprint_windows(
    segments: pa.StructArray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the 64-bit fingerprint, `doc_id` and start offset of every window in the segments."""
    data, offsets = get_bytes_and_offsets(segments.field("content"))
    fingerprints = _byte_ngrams(data)
    width = GRAM_BYTES
    while width < min_length:
        step = min(width, min_length - width)
        fingerprints = combine_hashes(fingerprints[:-step], fingerprints[step:])
        width = width + step
    window_counts = np.diff(offsets) - min_length + 1
    relative_offsets = segment_positions(window_counts)
    return (
        fingerprints[np.repeat(offsets[:-1], window_counts) + relative_offsets],
        np.repeat(segments.field("doc_id").to_numpy(), window_counts),
        np.repeat(segments.field("start").to_numpy(), window_counts) + relative_offsets,
    )


def _is_repeated(prints: np.ndarray) -> np.ndarray:
    sort_order = np.argsort(prints)
    is_repeated = np.empty(len(prints), bool)
    is_repeated[sort_order] = has_adjacent_duplicate(begins_run(prints[sort_order]))
    return is_repeated


def _merge_windows_to_spans(
    doc_ids: np.ndarray, starts: np.ndarray, min_length: int
) -> pa.RecordBatch:
    """Merge each run of windows at consecutive byte offsets in a document into one span."""
    is_span_start = begins_run(doc_ids) | begins_run(starts - np.arange(len(starts)))
    ends = starts[np.roll(is_span_start, -1)] + min_length
    return pa.record_batch(
        {"doc_id": doc_ids[is_span_start], "start": starts[is_span_start], "end": ends}
    )
