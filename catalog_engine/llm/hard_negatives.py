"""Hard negatives for contrastive training, with angles that rule most scoring out.

Each row is stored with its norm and its angles to a few reference directions. By the triangle inequality, the angle
between two vectors is at least the difference of their angles to any reference, and at most their sum. So for an anchor and
a row the stored angles give an interval for the cosine. Times both norms, and widened by more than rounding can be
off, it is an interval for the score. Only where it meets a window of wanted scores is the integer inner product made.

An anchor's positives are the rows of its label with the highest scores. Each positive then opens a window from one share
of its score to another. A row of another label in that window is hard to tell from the positive, yet unlikely to be
an unlabelled positive itself. Both searches keep the best rows of each task and merge them, so neither a large label nor
a vector that many rows share meets in one task.

Rows without an id or a label or with an unusable vector take no part (see ``vectors``). Other rows with the anchor's
id are never its positives. Further rows that repeat an id count as rows of their own. A
positive without a row in its window has no negatives, and so has one with a negative score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.llm.tables import bounded_sample, stored
from catalog_engine.llm.vectors import (
    CELLS_PER_STEP, Leaders, as_binary, from_binary, integers, passes, product_type, ranges, usable)

REFERENCES = 8
#: Rows that the reference directions are chosen by.
SAMPLED_ROWS = 4_096
_FOUND = "anchor_id long, place int, vec_id long, score long"


class AngleTable(NamedTuple):
    """``rows`` (vec_id, label, exact, norm, angles) and the type in which their scores are exact."""

    rows: DataFrame
    width: int
    kind: type


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    exact: np.ndarray
    norms: np.ndarray
    angles: np.ndarray


def _anchors(part: pa.Table, width: int) -> Anchors:
    column = lambda name: part.column(name).combine_chunks()
    return Anchors(column("vec_id").to_numpy(), column("label").to_numpy(), from_binary(column("exact"), np.int32, width),
                   column("norm").to_numpy(), from_binary(column("angles"), np.float32, REFERENCES))


def write_angles(vectors: DataFrame) -> AngleTable:
    """The angle table of ``vectors`` (vec_id, label, embedding). The references are the main axes of a sample."""
    part = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    part = part.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    low, high = ranges(part.select("embedding"))
    width = len(low)
    sample = bounded_sample(part, "vec_id", SAMPLED_ROWS).select("embedding").toArrow().column(0).combine_chunks()
    axes = np.linalg.svd(integers(sample, width).astype(np.float64), full_matrices=False)[2][:REFERENCES] if len(sample) else np.zeros((0, width))
    axes = np.vstack([axes, np.zeros((REFERENCES - len(axes), width))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = integers(batch.column(2), width)
            norm = np.sqrt((exact.astype(np.float64) ** 2).sum(1))
            angles = np.arccos(np.clip(exact @ axes.T / np.maximum(norm, 1)[:, None], -1, 1)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], as_binary(exact.astype(np.int32)), pa.array(norm), as_binary(angles)],
                                             names=["vec_id", "label", "exact", "norm", "angles"])

    rows = part.mapInArrow(measure, "vec_id long, label long, exact binary, norm double, angles binary")
    return AngleTable(stored(rows), width, product_type(low, high))


def score_bounds(norms: np.ndarray, angles: np.ndarray, other_norms: np.ndarray, other_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each pair of a row of one side and a row of the other can have."""
    least = np.zeros((len(norms), len(other_norms)), np.float32)
    most = np.full_like(least, np.pi)
    for i in range(angles.shape[1]):
        mine, theirs = angles[:, i, None], other_angles[None, :, i]
        np.maximum(least, np.abs(mine - theirs), out=least)
        total = mine + theirs
        np.minimum(most, np.minimum(total, np.float32(2 * np.pi) - total), out=most)
    size = np.outer(norms, other_norms)
    margin = size * 1e-5 + 1  # angles and cosines have 7 digits
    return size * np.cos(most) - margin, size * np.cos(least) + margin


def _best_in_windows(table: AngleTable, anchors: Anchors, windows: np.ndarray, same_label: bool, keep: int) -> DataFrame:
    """For each anchor and each of its score windows, the first ``keep`` rows of each task in it, of the anchor's label or of
    others. ``windows`` has the lowest and highest score for each anchor and place; empty ones have a low end above the high one."""
    places, width, kind = windows.shape[1], table.width, table.kind
    own = anchors.exact.astype(kind)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = Leaders(len(own) * places, keep), max(1, CELLS_PER_STEP // len(own))
        for batch in batches:
            ids, labels, norms = (batch.column(i).to_numpy() for i in (0, 1, 3))
            exact, angles = from_binary(batch.column(2), np.int32, width), from_binary(batch.column(4), np.float32, REFERENCES)
            for first in range(0, len(batch), step):
                part = slice(first, first + step)
                lowest, highest = score_bounds(anchors.norms, anchors.angles, norms[part], angles[part])
                wanted = np.maximum(windows[:, :, 0], best.least.reshape(-1, places))
                open_ = wanted <= windows[:, :, 1]
                from_ = np.where(open_, wanted, np.inf).min(1)
                to = np.where(open_, windows[:, :, 1], -np.inf).max(1)
                meets = (highest >= from_[:, None]) & (lowest <= to[:, None]) & ((anchors.labels[:, None] == labels[part]) == same_label)
                if same_label:
                    meets &= anchors.ids[:, None] != ids[part]
                found = [_first_in_windows(i, np.flatnonzero(meets[i]), own[i], exact[part].astype(kind), ids[part], windows[i], keep)
                         for i in np.flatnonzero(meets.any(1))]
                if found:
                    best.add(*(np.concatenate(column) for column in zip(*found)))
        lists, found_ids, scores = best.found()
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.ids[lists // places]), pa.array((lists % places).astype(np.int32)), pa.array(found_ids), pa.array(scores)],
            names=["anchor_id", "place", "vec_id", "score"])

    return _first(table.rows.mapInArrow(search, _FOUND), keep)


def _first_in_windows(anchor: int, rows: np.ndarray, own: np.ndarray, exact: np.ndarray, ids: np.ndarray, windows: np.ndarray,
                      keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """List, id and score of the first rows in each window of one anchor, scored exactly."""
    scores = (exact[rows] @ own).astype(np.int64)
    order = np.lexsort((ids[rows], ~scores))
    rows, scores = rows[order], scores[order]
    starts, ends = (np.searchsorted(-scores, -windows[:, side], side=kind) for side, kind in ((1, "left"), (0, "right")))
    ends = np.maximum(np.minimum(ends, starts + keep), starts)
    taken = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)])
    return anchor * len(windows) + np.repeat(np.arange(len(windows)), ends - starts), ids[rows[taken]], scores[taken]


def _first(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors`` (vec_id, label, embedding).

    Each row that ``is_anchor`` marks has its first ``positives`` rows of the same label as positives. Each of these has the
    first ``negatives`` rows of other labels that score between ``low`` and ``high`` percent of it. Higher scores come first,
    ties by the smaller vec_id; all rows count where there are fewer."""
    table, parts = write_angles(vectors), []
    for part in passes(table.rows.where(is_anchor), "vec_id"):
        anchors = _anchors(part, table.width)
        everything = np.tile(np.array([[[-2**62, 2**62]]]), (len(anchors.ids), 1, 1))
        chosen = stored(_best_in_windows(table, anchors, everything, True, positives))
        rows = chosen.toArrow()  # a few for each anchor of the pass
        score = rows.column("score").to_numpy()
        windows = np.tile(np.array([1, 0]), (len(anchors.ids), positives, 1))
        place = np.searchsorted(anchors.ids, rows.column("anchor_id").to_numpy()), rows.column("rank").to_numpy() - 1
        windows[place] = np.column_stack((-(-low * score // 100), high * score // 100))
        found = _best_in_windows(table, anchors, windows, False, negatives)
        named = chosen.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        parts.append(found.join(named, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    if not parts:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionAll, parts)
