"""Compress integer arrays into binary values to reduce shuffle and storage size."""

from __future__ import annotations

from functools import partial

import numpy as np
import zstandard


def pack(numbers: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so unused high bytes take almost no space."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=numbers.nbytes)
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    flush = partial(stream.flush, zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return (
        b"".join(stream.compress(plane.tobytes()) + flush() for plane in planes)
        + stream.flush()
    )


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of `pack` into an integer array of type `dtype`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return (
        np.stack(np.split(planes, np.dtype(dtype).itemsize), axis=1).view(dtype).ravel()
    )


def pack_ascending(numbers: np.ndarray) -> bytes:
    """Delta-encode and compress unsigned 64-bit integers that are sorted in ascending order."""
    return pack(np.diff(numbers, prepend=np.uint64(0)))


def unpack_ascending(packed: bytes) -> np.ndarray:
    """Decompress and delta-decode the output of `pack_ascending`."""
    return np.cumsum(unpack(packed, np.uint64))
