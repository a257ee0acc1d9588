"""Vector searches against plain versions, on small rows that the tests build."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_engine.llm import hard_negatives, vector_files, vectors

SCHEMA = "vec_id long, label int, embedding array<double>, score string, rank int"  # the last two: clashing names


def made_vectors():
    """Random directions, a third of them close to one another, with repeats, ties and unusable rows."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 12)) / 4
    points[::3] = points[0] + rng.normal(size=(100, 12)) / 100
    rows = [(int(i), int(rng.integers(0, 4)), [float(x) for x in p], "x", 1) for i, p in enumerate(points)]
    rows[7] = (7, rows[7][1], rows[50][2], "x", 1)  # a tie
    rows[9] = (9, 0, [3000.0] + rows[9][2][:5], "x", 1)  # short, and far out
    odd = [(None, 1, rows[3][2]), (400, None, rows[3][2]), (500, 1, None), (600, 1, [0.1, None]), (700, 1, [float("nan")] * 12),
           (800, 1, [float("-inf")] * 12), (900, 2, []), (50, rows[50][1], rows[50][2])]
    return rows + [(*r, "x", 1) for r in odd]


def usable_rows(rows, labelled):
    for vec_id, label, vector, *_ in rows:
        if vec_id is not None and vector is not None and None not in vector and np.isfinite(vector).all() and (label is not None or not labelled):
            yield vec_id, label, np.floor(256 * np.array(vector + [0.0] * (12 - len(vector)))).astype(int)


def in_order(rows, vector):
    return sorted(((-int(other @ vector), i, label) for i, label, other in rows), key=lambda r: r[:2])


def test_nearest_vectors_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES_PER_PASS", 4)
    monkeypatch.setattr(vector_files, "CELLS_PER_STEP", 900)
    rows = made_vectors()
    got = vector_files.nearest(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 50 == 0, 5).collect()
    able, want = list(usable_rows(rows, False)), []
    for query, vector in {i: v for i, _, v in able if i % 50 == 0}.items():
        best = in_order([r for r in able if r[0] != query], vector)[:5]
        want += [(query, n + 1, i, -s) for n, (s, i, _) in enumerate(best)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_hard_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELLS_PER_STEP", 900)
    rows = made_vectors()
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 30 == 0, 3, 4).collect()
    able, want = list(usable_rows(rows, True)), []
    for anchor, (label, vector) in {i: (lab, v) for i, lab, v in able if i % 30 == 0}.items():
        ranked = in_order(able, vector)
        for plus, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:3]:
            window = [r for r in ranked if r[2] != label and 30 * -plus <= 100 * -r[0] <= 90 * -plus][:4]
            want += [(anchor, positive, n + 1, i, -plus, -s) for n, (s, i, _) in enumerate(window)]
    assert sorted(tuple(r) for r in got) == sorted(want) and want


def test_bounds_hold_every_score():
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.normal(size=(6, 6)))[0][:3]
    points = rng.integers(-300, 300, (80, 6)) * rng.integers(0, 2, (80, 1))
    norms = np.linalg.norm(points, axis=1)
    angles = np.arccos(np.clip(points @ axes.T / np.maximum(norms, 1)[:, None], -1, 1)).astype(np.float32)
    low, high = hard_negatives.score_bounds(norms, angles, norms, angles)
    assert (low <= points @ points.T).all() and (points @ points.T <= high).all()
    assert (high - low < 2 * np.outer(norms, norms)).any()


@pytest.mark.parametrize("rows", [[], [(1, 1, None, "x", 1)]], ids=["no rows", "no vectors"])
def test_nothing_to_search(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert vector_files.nearest(table, F.lit(True), 5).collect() == []
    assert hard_negatives.mine(table, F.lit(True)).collect() == []
