"""Helpers for Arrow batches of texts: bounded slices, words, word hashes.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. The
arrays of one slice stay small because a slice holds about ``SLICE_BYTES`` of
text; a longer document forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15


_BUILT: dict[tuple[str, int], Any] = {}


def built_once(kind: str, key: int, build: Callable[[], Any]) -> Any:
    """What ``build`` gave for the key, kept between the tasks of a Python worker; one of each kind."""
    if (kind, key) not in _BUILT:
        for old in [k for k in _BUILT if k[0] == kind]:
            del _BUILT[old]
        _BUILT[kind, key] = build()
    return _BUILT[kind, key]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column (null as empty) and each text's bounds in them."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``slice_bytes`` of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes) // slice_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's bounds in the list of words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edge = inside[1:] != inside[:-1]
    starts, ends = edge & inside[1:], edge & inside[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    starts[inner] |= inside[inner + 1]
    ends[inner] |= inside[inner]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    return first, last, np.searchsorted(first, bounds)


def word_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """XXH64 of each byte range."""
    import xxhash

    raw = data.tobytes()
    words = map(raw.__getitem__, map(slice, first.tolist(), last.tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mix(total)
