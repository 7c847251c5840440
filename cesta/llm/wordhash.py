"""Vectorised word hashing over Arrow string columns.

Words are the maximal runs of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), the same split as ``bytes.split()``.  Hashes depend
on a word's bytes alone, so every task and every run names a word alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20  # texts are hashed in groups of about this size, to bound memory
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: nearby inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A random-looking 64-bit value per byte; 0 marks white space."""
    code = np.arange(256, dtype=np.uint64)
    if fold_case:
        code[65:91] += np.uint64(32)
    values = mix((code + np.uint64(1)) * GOLDEN) | np.uint64(1)
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


@lru_cache(maxsize=4)
def _powers(size: int) -> np.ndarray:
    base = np.full(size, 0xD6E8FEB86659FD93, dtype=np.uint64)
    base[0] = 1
    return np.multiply.accumulate(base)


def chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a string column of about CHUNK_BYTES each, with the row each starts at."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    part = np.cumsum(sizes) // CHUNK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield start, texts.slice(start, end - start)


def hash_words(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text.

    Returns the hashes in order and row offsets (``len(texts) + 1``): words of row ``i`` are
    ``hashes[offsets[i]:offsets[i + 1]]``.  Null and blank texts have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    if last == first:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:last]
    bounds = bounds - first
    values = _byte_values(fold_case)[data]
    inside = values != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    row_starts = bounds[:-1][bounds[:-1] < len(data)]
    opens[row_starts] = inside[row_starts]
    start = np.flatnonzero(opens)
    offsets = np.searchsorted(start, bounds)
    if not len(start):
        return np.empty(0, np.uint64), offsets
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(np.concatenate(([0], start)), np.diff(np.concatenate(([0], start, [len(data)]))))
    place[: start[0]] = 0
    longest = int(place[inside].max()) + 1
    values *= _powers(1 << max(8, (longest - 1).bit_length()))[np.where(inside, place, 0)]
    return mix(np.add.reduceat(values, start)), offsets


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive values; entry i covers i .. i + width - 1."""
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[i:len(hashes) - width + 1 + i]
    return mix(total)
