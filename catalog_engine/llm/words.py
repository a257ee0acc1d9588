"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. Its hash is a polynomial over
random values of its bytes, modulo 2**64, so all words of a block of text are
hashed by a few array operations. Equal words have equal hashes everywhere;
two different words agree with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Words(NamedTuple):
    """Words of the texts ``first`` to ``last`` of a column: those of text i
    are ``hashes[offsets[i - first]:offsets[i - first + 1]]``."""

    first: int
    last: int
    hashes: np.ndarray
    offsets: np.ndarray


@cache
def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64, endpoint=False)
    values[65:91] = values[97:123]
    return values


@cache
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        return np.multiply.accumulate(table)

    return powers(_BASE), powers(pow(_BASE, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each text in them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``size`` bytes each, or one longer text."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


#: Bytes that end a word where punctuation does too: all of ASCII but letters and digits.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def words(column: pa.Array, between: np.ndarray = _SPACE) -> Iterator[Words]:
    """Hashed words of a text column, one block of texts at a time; ``between`` tells which bytes are in no word."""
    raw, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        part = raw[offsets[first] : offsets[last]]
        begin = offsets[first : last + 1] - offsets[first]
        inside = ~between[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[begin] = True
        before = np.concatenate(([False], inside[:-1])) if len(part) else inside
        after = np.concatenate((inside[1:], [False])) if len(part) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        powers, inverse = _power_table(1 << max(20, int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_byte_values()[part] * powers[: len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        yield Words(first, last, hashes, np.searchsorted(starts, begin))

