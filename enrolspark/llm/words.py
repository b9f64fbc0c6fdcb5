"""Split and hash the words of whole Arrow batches with numpy.

Words are found on the UTF-8 bytes of a batch at once, without a Python object per word. A
word's hash depends only on its bytes, so it is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: white space only, or everything that is no letter, digit or non-ASCII.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
NON_WORD = np.ones(256, bool)
NON_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_STEP))
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(kind: str, n: int) -> np.ndarray:
    if len(_POWERS[kind]) < n:
        base = np.full(1 << max(20, (n - 1).bit_length()), _STEP if kind == "up" else _BACK, np.uint64)
        base[0] = 1
        _POWERS[kind] = np.cumprod(base)
    return _POWERS[kind][:n]


class Words(NamedTuple):
    """Words of several texts in order; ``start`` and ``end`` are byte offsets into ``data``."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    #: Byte offsets of the texts, one more than texts.
    offsets: np.ndarray
    #: Index of the first word of each text, one more than texts.
    first: np.ndarray


def scan(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = True) -> Words:
    """Words of every text in an Arrow string array; null texts have none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    off = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = (np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8))[off[0]: off[-1]]
    off = off - off[0]
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[off] = True
    here, before = inside[1:], inside[:-1]
    start = np.flatnonzero(here & (~before | edge))
    end = np.flatnonzero(before & (~here | edge))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers("up", len(data)), out=total[1:])
    code = mix((total[end] - total[start]) * _powers("down", len(data) + 1)[start]
               + (end - start).astype(np.uint64))
    first = np.searchsorted(start, off)
    doc = np.repeat(np.arange(n), np.diff(first))
    return Words(doc, start, end, code, data, off, first)


def slices(batch: pa.RecordBatch, column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, one row at least."""
    sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0), np.int64)
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
