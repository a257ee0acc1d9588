"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector: the letters' vectors are shifted by their place in the run
(a permutation) and multiplied. A text's profile is the sum of the vectors of all
its runs, and a language's prototype is the sum of the profiles, each scaled to
length 1, of labelled texts in it. A text has the language whose prototype lies
closest by cosine. Adding a language adds one vector; nothing is trained again.

Null texts and texts without a letter have language ``und`` and score 0. On a tie the
language first in the alphabet wins. Rows keep their other columns, and repeated rows
get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from catalog_engine.llm.tables import fold, read_table, with_fields

UNDETERMINED = "und"
DIMENSIONS = 512
_SYMBOLS = 128
_BLOCK_CHARS = 1 << 18


@cache
def _symbol_of() -> np.ndarray:
    """Symbol of each code point: 0 for all but letters, a to z their own, other letters shared."""
    table = np.zeros(0x110000, np.int32)
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    points = np.flatnonzero(letters)
    table[points] = 27 + points % (_SYMBOLS - 27)
    table[97:123] = np.arange(1, 27)
    return table


@cache
def _codebook() -> np.ndarray:
    """Letter vectors, shifted for each of the three places in a run."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (_SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(letters, place, axis=1) for place in (2, 1, 0)])


def profiles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Profile of each text, scaled to length 1 (all 0 without letters), and whether it has a letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    has_letter = np.zeros(len(texts), bool)
    first = 0
    while first < len(texts):
        parts, size, last = [], 0, first
        while last < len(texts) and (not parts or size < _BLOCK_CHARS and last - first < 64):
            points = np.frombuffer((texts[last] or "").lower().encode("utf-32-le", "replace"), np.uint32)
            symbols = np.zeros(len(points) + 2, np.int32)
            symbols[1:-1] = _symbol_of()[points]
            parts.append(symbols)
            size += len(symbols)
            last += 1
        symbols = np.concatenate(parts)
        row = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        run = (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:]
        keep = (symbols[1:-1] > 0) & (row[:-2] == row[2:])
        run, row = run[keep], row[:-2][keep]
        has_letter[first:last] = np.bincount(row, minlength=last - first) > 0
        seen = np.zeros(_SYMBOLS**3, bool)
        seen[run] = True
        distinct = np.flatnonzero(seen)
        place = np.cumsum(seen) - 1
        counts = np.bincount(row * len(distinct) + place[run], minlength=(last - first) * len(distinct))
        a, b, c = distinct // _SYMBOLS**2, distinct // _SYMBOLS % _SYMBOLS, distinct % _SYMBOLS
        book = _codebook()
        out[first:last] = counts.reshape(last - first, -1).astype(np.float32) @ (book[0][a] * book[1][b] * book[2][c])
        first = last
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length > 0, length, 1), has_letter


def fit_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One prototype per language. Rows with a null text or language are left out.

    Each task returns one sum per language it has seen, so what reaches the
    caller grows with languages and tasks, not with rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors, _ = profiles(batch.column(0).to_pylist())
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for value in set(langs):
                total[value] = total.get(value, 0) + vectors[langs == value].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()), pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))],
            names=["lang", "total"],
        )

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    prototypes: dict[str, np.ndarray] = {}
    for value, total in rows.mapInArrow(sums, "lang string, total array<double>").collect():
        prototypes[value] = prototypes.get(value, 0) + np.array(total)
    return {value: total / (np.linalg.norm(total) or 1) for value, total in sorted(prototypes.items())}


def identify(df: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the cosine to that language's prototype, 0 to 1.

    Columns of these names that ``df`` already has are replaced."""
    names = [*prototypes] or [UNDETERMINED]
    matrix = np.stack([*prototypes.values()] or [np.zeros(DIMENSIONS)]).astype(np.float32)
    kept = df.drop("lang_pred", "score")
    at = kept.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, has_letter = profiles(batch.column(at).to_pylist())
            cosines = vectors @ matrix.T
            best = cosines.argmax(axis=1)
            score = np.where(has_letter, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
            langs = [names[i] if known else UNDETERMINED for i, known in zip(best, has_letter)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(score)],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(predict, with_fields(kept, lang_pred=StringType(), score=DoubleType()))


def fit_on_documents(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    """Prototypes from all labelled documents outside the held-out fold 2 of 4."""
    known = read_table(spark, folder, "documents").where(F.col("lang").isNotNull() & (fold(F.col("doc_id"), 4) != 2))
    return fit_prototypes(known)


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with whether it was held out when the prototypes were made."""
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    found = identify(texts, fit_on_documents(spark, folder))
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
