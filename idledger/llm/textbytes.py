"""Vectorised bytes, words and rolling hashes of a column of texts.

Arrow hands a batch of texts over as one buffer with offsets.  The functions here
cut that buffer into chunks of a few hundred kilobytes, which stay in the CPU
cache, and find or hash all words of a chunk with a handful of numpy passes.
A text is never cut: a chunk holds whole texts, one at least.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
MASK = (1 << 64) - 1
INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Chunk(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a batch: their bytes, and where each starts in them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a chunk in order; text ``i`` has those from ``of[i]`` to ``of[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    of: np.ndarray


def chunks(column: pa.Array | pa.ChunkedArray, size: int = 1 << 19) -> Iterator[Chunk]:
    """The texts of a string or binary column as UTF-8 bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        own = offsets[first : last + 1]
        yield Chunk(first, last, data[own[0] : own[-1]], own - own[0])
        first = last


def split(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Longest runs of bytes for which ``inside`` is true, never across two texts."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(offsets), dtype=np.int64))
    held = inside[data]
    begins = held.copy()
    begins[1:] &= ~held[:-1]
    ends = held.copy()
    ends[:-1] &= ~held[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = held[inner]
    ends[inner - 1] = held[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


_powers = {BASE: np.ones(1, dtype=np.uint64), INVERSE: np.ones(1, dtype=np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; the table is kept for the next chunk."""
    if len(_powers[base]) < n:
        table = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` gets the hash of any span."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(BASE, len(values)), out=out[1:])
    return out


def byte_sums(data: np.ndarray) -> np.ndarray:
    return sums(_byte_values()[data])


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; equal spans have equal hashes wherever they are."""
    return mix((running[ends] - running[starts]) * _power(INVERSE, len(running))[starts])


def rolling(running: np.ndarray, length: int) -> np.ndarray:
    """Like ``gram_hashes``, but only the high bits are well spread."""
    n = max(0, len(running) - length)
    return (running[length : length + n] - running[:n]) * _power(INVERSE, len(running))[:n]


def gram_hashes(running: np.ndarray, length: int) -> np.ndarray:
    """Hash of the span of ``length`` from every start that has one."""
    return mix(rolling(running, length))
