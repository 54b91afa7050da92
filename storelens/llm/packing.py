"""Whole numbers in few bytes, for columns of counts and keys that are shuffled or stored."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

_HEADER = struct.Struct("<QB")


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative numbers: all their lowest bytes come first, then the next ones, as far as any is needed."""
    values = values.astype("<u8", copy=False)
    width = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)
    return _HEADER.pack(len(values), width) + (pa.Codec("zstd", 1).compress(planes, asbytes=True) if width else b"")


def unpack(data: bytes) -> np.ndarray:
    count, width = _HEADER.unpack_from(data)
    values = np.zeros((count, 8), np.uint8)
    if width:
        planes = pa.Codec("zstd", 1).decompress(memoryview(data)[_HEADER.size :], count * width)
        values[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
    return values.view("<u8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Compress ascending numbers by their distances."""
    return pack(np.diff(keys, prepend=keys.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)
