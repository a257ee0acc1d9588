"""Exact nearest vectors by inner product, through a vector-approximation file.

The file holds each vector twice: as cells, one byte a component that says in which of 64 equal steps of the
component's range it lies, and exactly. A task first scans the cells of its rows. For a query q, the middle of a
vector's cells gives its score up to half a cell a component, so up to the same error for all vectors. Then exact
vectors are read in the order of the highest score that their cells allow, until the kth best exact score
is certain: no vector left could reach it. The tasks' best rows are merged for each query.

Each pass over the file answers a bounded number of queries, which is sent to all tasks. Nothing else is broadcast, no vector is
shuffled, and a vector that very many rows share costs no more than others.

Rows without an id or with an unusable vector take no part (see ``vectors``). A query is never its own neighbour, nor are other
rows with its id. Further rows that repeat an id are neighbours of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_engine.llm.tables import read_table, stored
from catalog_engine.llm.vectors import (
    CELLS_PER_STEP, Leaders, as_binary, from_binary, integers, passes, product_type, ranges, usable)

CELLS = 64


class ApproximationFile(NamedTuple):
    """``rows`` (vec_id, cells, exact) with the lower end of each component's range and the width of its cells."""

    rows: DataFrame
    low: np.ndarray
    width: np.ndarray
    #: A type in which scores of these vectors are exact.
    kind: type


def write_file(vectors: DataFrame) -> ApproximationFile:
    """The approximation file of ``vectors`` (vec_id, embedding)."""
    part = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    low, high = ranges(part.select("embedding"))
    width = (high - low) // CELLS + 1

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = integers(batch.column(1), len(low))
            cells = ((exact - low) // width).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(0), as_binary(cells), as_binary(exact.astype(np.int32))], names=["vec_id", "cells", "exact"])

    rows = part.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(approximate, "vec_id long, cells binary, exact binary")
    return ApproximationFile(stored(rows), low, width, product_type(low, high))


def _pair_scores(left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the rows i of one matrix with the rows j of another."""
    step = max(1, CELLS_PER_STEP // left.shape[1])
    parts = [np.einsum("nd,nd->n", left[i[k : k + step]], right[j[k : k + step]]) for k in range(0, len(i), step)]
    return np.concatenate(parts or [np.zeros(0)]).astype(np.int64)


def _read_in_order(best: Leaders, ids: np.ndarray, exact: np.ndarray, queries: np.ndarray, highest: np.ndarray) -> None:
    """Read exact vectors by the highest score they can have for each query, until its list is certain."""
    query, row = np.nonzero(highest >= best.least[:, None])
    bound = highest[query, row]
    order = np.lexsort((-bound, query))
    query, row, bound, step = query[order], row[order], bound[order], best.scores.shape[1]
    while len(query):
        now = np.arange(len(query)) - np.searchsorted(query, query) < step
        best.add(query[now], ids[row[now]], _pair_scores(queries, query[now], exact, row[now]))
        left = ~now & (bound >= best.least[query])
        query, row, bound, step = query[left], row[left], bound[left], step * 2


def _search(file: ApproximationFile, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """(query_id, vec_id, score): for each query the k best rows of each task."""
    kind, width = file.kind, len(file.low)
    queries = queries.astype(kind)
    scaled = queries.astype(np.float64) * file.width
    middle = queries.astype(np.float64) @ (file.low + (file.width - 1) / 2)
    size = np.abs(queries.astype(np.float64))
    # Half a cell a component, and more than floating-point sums can be off.
    error = size @ ((file.width - 1) / 2) + size @ (np.abs(file.low) + CELLS * file.width) * 2.0**-40
    scan_kind = np.float32 if np.abs(scaled).sum(1).max(initial=0) * CELLS < 2**24 else np.float64
    scaled = scaled.astype(scan_kind)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = Leaders(len(queries), k), max(1, CELLS_PER_STEP // len(queries))
        for batch in batches:
            all_ids = batch.column(0).to_numpy()
            all_cells, all_exact = from_binary(batch.column(1), np.uint8, width), from_binary(batch.column(2), np.int32, width)
            for first in range(0, len(batch), step):
                ids, cells, exact = (x[first : first + step] for x in (all_ids, all_cells, all_exact))
                highest = scaled @ cells.T.astype(scan_kind) + (middle + error)[:, None]
                place = np.minimum(np.searchsorted(query_ids, ids), len(query_ids) - 1)
                own = np.flatnonzero(query_ids[place] == ids)
                highest[place[own], own] = -np.inf
                _read_in_order(best, ids, exact.astype(kind), queries, highest)
        place, ids, scores = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[place]), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"])

    return file.rows.mapInArrow(search, "query_id long, vec_id long, score long")


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id, embedding) that ``is_query`` marks, the k
    other rows with the highest integer inner product, or all where there are fewer. Ties go to the smaller vec_id."""
    file = write_file(vectors)
    found = [
        _search(file, part.column("vec_id").to_numpy(), from_binary(part.column("exact").combine_chunks(), np.int32, len(file.low)), k)
        for part in passes(file.rows.where(is_query).select("vec_id", "exact"), "vec_id")
    ]
    empty = file.rows.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionAll, found or [empty]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best neighbours of every 50th embedding."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)
