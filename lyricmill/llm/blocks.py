"""Utilities for processing Arrow batches within a task, in size-bounded blocks."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The golden-ratio constant and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_ROW_OVERHEAD_BYTES = 16


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a task's generator to release unused pool memory to the OS when it finishes.

    Python workers are reused, and memory cached by one allocator is unavailable to the others.
    """

    @functools.wraps(task)
    def wrapper(*args, **kwargs) -> Iterator:
        yield from task(*args, **kwargs)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches in order, emitting a block each time it reaches `target_bytes`.

    Args:
        column: the column containing each row's payload, or its size in bytes.
    """
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        values = batch[column]
        lengths = (
            values if pa.types.is_integer(values.type) else pc.binary_length(values)
        )
        offsets = lengths_to_offsets(
            lengths.fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield _concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield _concat_batches(buffered)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `values` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated ranges `0 .. length - 1` for each segment length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def begins_run(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def has_adjacent_duplicate(is_run_start: np.ndarray) -> np.ndarray:
    """Given a `begins_run` mask, return a mask of the values equal to an adjacent value."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a well-mixed 64-bit hash of each ordered pair of 64-bit values."""
    mixed = first * _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    for multiplier in _MIX_MULTIPLIERS:
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
