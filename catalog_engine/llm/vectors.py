"""Embeddings as integer vectors, and running lists of the best scores: what the vector searches share.

A component x counts as floor(256 * x), held within +-2**26 so that inner products of up to 2,048 components fit
64 bits. A vector takes part if it is there and all its components are finite numbers. Where vectors differ in
length, the shorter ones count as ending in zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, LARGEST = 256, 1 << 26
#: Queries that one pass over the rows answers; they are sent to every task.
QUERIES_PER_PASS = 16_384
#: Scores or bounds that a task holds at a time.
CELLS_PER_STEP = 2_000_000
_NONE, _LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def usable(vector: Column) -> Column:
    """Whether a vector is there and has finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def integers(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as rows of ``width`` integers."""
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.clip(values, -LARGEST, LARGEST).astype(np.int64)
    return out


def ranges(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest integer of each component over ``vectors``, a table of that one column."""
    longest = vectors.agg(F.max(F.size(vectors.columns[0]))).first()[0] or 1

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                part = integers(batch.column(0), longest)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.arange(longest), part.min(0), part.max(0))], names=["at", "low", "high"])

    found = vectors.mapInArrow(extremes, "at long, low long, high long").groupBy("at").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    rows = sorted(found.collect())  # one for each component
    if not rows:
        return np.zeros(longest, np.int64), np.zeros(longest, np.int64)
    return np.array([r.low for r in rows]), np.array([r.high for r in rows])


def product_type(low: np.ndarray, high: np.ndarray) -> type:
    """The fastest type in which inner products of such integers are exact."""
    most = float((np.maximum(np.abs(low), np.abs(high)).astype(np.float64) ** 2).sum())
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def as_binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as bytes."""
    width = rows.dtype.itemsize * rows.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def from_binary(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The matrix whose rows ``as_binary`` stored."""
    _, offsets, data = column.cast(pa.binary()).buffers()
    first = np.frombuffer(offsets, np.int32)[column.offset] if len(column) else 0
    size = len(column) * width
    return np.frombuffer(data, kind, size, int(first)).reshape(-1, width) if size else np.zeros((0, width), kind)


def passes(queries: DataFrame, key: str) -> Iterator[pa.Table]:
    """``queries`` in parts of about QUERIES_PER_PASS rows, so that each can be sent to every task. Of rows that repeat
    a key the first by the other columns counts."""
    parts = -(-queries.count() // QUERIES_PER_PASS)
    for i in range(parts):
        part = queries.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).toArrow()
        if len(part):
            part = part.sort_by([(name, "ascending") for name in (key, *(c for c in part.column_names if c != key))])
            keys = part.column(key).to_numpy()
            yield part.take(np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))).combine_chunks()


class Leaders:
    """For each of some lists, the ``size`` best (score, id) seen so far: higher scores first, ties to smaller ids."""

    def __init__(self, lists: int, size: int) -> None:
        self.scores = np.full((lists, size), _NONE)
        self.ids = np.full((lists, size), _LAST)

    @property
    def least(self) -> np.ndarray:
        """What a score must reach to enter each list."""
        return self.scores[:, -1]

    def add(self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed, place = np.unique(lists, return_inverse=True)
        size = self.scores.shape[1]
        place = np.concatenate((np.repeat(np.arange(len(changed)), size), place))
        ids = np.concatenate((self.ids[changed].ravel(), ids))
        scores = np.concatenate((self.scores[changed].ravel(), scores))
        order = np.lexsort((ids, ~scores, place))
        first = np.searchsorted(place[order], np.arange(len(changed)))
        kept = order[first[:, None] + np.arange(size)]
        self.ids[changed], self.scores[changed] = ids[kept], scores[kept]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, id and score of all that is kept."""
        at = np.nonzero(self.scores != _NONE)
        return at[0], self.ids[at], self.scores[at]
