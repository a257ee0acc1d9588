"""Quality scores learned from good texts and unlabelled ones (positive-unlabelled learning).

Texts known to be good are the positives; ordinary web text is unlabelled, a mix
of good and bad. With the share of good text in that mix (the class prior), the
risk on bad text equals the risk on unlabelled text less the prior times the risk
on positives. That difference can turn negative on a finite sample, which means
the model overfits, so it is held at 0 or above (the non-negative risk).
The model is a small neural network over measures of a text's form: shares of letter
cases, digits, white space and each ASCII symbol, word lengths and repetition.

Null and empty texts are scored like any other, from all-zero measures.
Repeated rows get equal scores, and other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from catalog_engine.llm.tables import bounded_sample, fold, read_table, with_fields
from catalog_engine.llm.words import text_bytes, words

TRAINING_TEXTS = 20_000

_SYMBOLS = [i for i in range(33, 127) if not chr(i).isalnum()]
#: Class of each byte: 0 lower case and bytes beyond ASCII, 1 A-Z, 2 digits, 3 blanks, 4 line ends, 5 controls, then each symbol.
_CLASS = np.zeros(256, np.int64)
_CLASS[:32] = 5
_CLASS[65:91], _CLASS[48:58], _CLASS[[9, 32]], _CLASS[[10, 13]] = 1, 2, 3, 4
_CLASS[_SYMBOLS] = 6 + np.arange(len(_SYMBOLS))
_CLASSES = 6 + len(_SYMBOLS)


def measures(column: pa.Array) -> np.ndarray:
    """One row of numbers per text, in order."""
    raw, offsets = text_bytes(column)
    out = []
    for block in words(column):
        part = raw[offsets[block.first] : offsets[block.last]]
        count = block.last - block.first
        size = np.diff(offsets[block.first : block.last + 1])
        owner = np.repeat(np.arange(count), size)
        shares = np.bincount(owner * _CLASSES + _CLASS[part], minlength=count * _CLASSES).reshape(count, -1)
        n = np.diff(block.offsets)
        word_owner = np.repeat(np.arange(count), n)
        repeats = np.zeros(count)
        if len(block.hashes) > 1:
            same = (block.hashes[1:] == block.hashes[:-1]) & (word_owner[1:] == word_owner[:-1])
            repeats = np.bincount(word_owner[1:][same], minlength=count)
        order = np.lexsort((block.hashes, word_owner))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(block.hashes[order]) != 0) | (np.diff(word_owner[order]) != 0)
        distinct = np.bincount(word_owner[order][new], minlength=count)
        some = np.maximum(n, 1)
        out.append(np.column_stack([
            np.sqrt(shares / np.maximum(size, 1)[:, None]), np.log1p(size) / 10, np.log1p(n) / 10,
            size / some / 10, repeats / some, distinct / some, np.log1p(n) * distinct / some / 10,
        ]))
    return np.concatenate(out) if out else np.zeros((0, _CLASSES + 6))


class Network(NamedTuple):
    """Standardised measures, one hidden layer, one output before the logistic function."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        inner = np.maximum(np.clip((rows - self.mean) / self.scale, -8, 8) @ self.hidden + self.hidden_bias, 0)
        return 1 / (1 + np.exp(-np.clip(inner @ self.out + self.out_bias, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, width: int = 16, steps: int = 3000,
        batch: int = 1024, rate: float = 0.003, seed: int = 1) -> Network:
    """Minimise the non-negative risk with logistic loss by Adam over random batches."""
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    positive, unlabelled = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    weights = [rng.normal(0, (2 / positive.shape[1]) ** 0.5, (positive.shape[1], width)), np.zeros(width),
               rng.normal(0, width**-0.5, width), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), batch)]
        u = unlabelled[rng.integers(0, len(unlabelled), batch)]
        rows = np.concatenate([p, u])
        inner = np.maximum(rows @ weights[0] + weights[1], 0)
        logit = inner @ weights[2] + weights[3]
        chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        as_bad = np.logaddexp(0, logit)
        # Risk on bad text; where it is negative, step back on it alone.
        bad = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
        slope = np.concatenate([-prior * chance[:batch], chance[batch:]]) / batch
        slope = -slope if bad < 0 else slope + np.concatenate([prior * (chance[:batch] - 1), np.zeros(batch)]) / batch
        back = slope[:, None] * weights[2] * (inner > 0)
        grads = [rows.T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ slope + 1e-4 * weights[2], slope.sum(keepdims=True)]
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] = weights[i] - rate * (1 - step / (steps + 1)) * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Network(mean, scale, *weights)


def undecided() -> Network:
    """A model that scores every text 0.5."""
    inputs = _CLASSES + 6
    return Network(np.zeros(inputs), np.ones(inputs), np.zeros((inputs, 1)), np.zeros(1), np.zeros(1), np.zeros(1))


def score_quality(df: DataFrame, model: Network, text: str = "text") -> DataFrame:
    """``df`` with ``score``, the chance that the text is good; a column of that name is replaced."""
    kept = df.drop("score")
    at = kept.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(measures(batch.column(at)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "score"])

    return kept.mapInArrow(predict, with_fields(kept, score=DoubleType()))


def measured(df: DataFrame, text: str = "text") -> np.ndarray:
    """Measures of every row of a bounded sample, on the caller's side."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = measures(batch.column(0)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float32()))], names=["m"])

    rows = [row.m for row in df.select(text).mapInArrow(measure, "m array<float>").collect()]
    return np.array(rows, dtype=np.float64).reshape(-1, _CLASSES + 6)


def fit_on_documents(spark: SparkSession, folder: str) -> Network:
    """A model from documents outside the held-out fold 1 of 3.

    Positives are up to ``TRAINING_TEXTS`` documents labelled good; the unlabelled
    texts are as many documents of any kind, without their labels. The class prior
    is the share of good ones among the labelled documents. Where no document is
    known to be good, there is nothing to learn from and every text scores 0.5."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text").where(fold(F.col("doc_id"), 3) != 1)
    labels = read_table(spark, folder, "labels").where(F.col("quality").isNotNull() & (fold(F.col("doc_id"), 3) != 1))
    prior = labels.agg(F.avg("quality")).first()[0]
    good = bounded_sample(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", TRAINING_TEXTS)
    positive = measured(documents.join(F.broadcast(good), "doc_id", "left_semi"))
    unlabelled = measured(bounded_sample(documents, "doc_id", TRAINING_TEXTS))
    if not len(positive) or not len(unlabelled):
        return undecided()
    return fit(positive, unlabelled, prior)


def run_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with whether it was held out when the model was made."""
    scored = score_quality(read_table(spark, folder, "documents").select("doc_id", "text"), fit_on_documents(spark, folder))
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
