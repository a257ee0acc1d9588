"""Benchmark passages in documents, also reworded ones, by latent semantic retrieval.

Documents are read as passages of ``PASSAGE_WORDS`` words that overlap by half. Over the words of the
benchmark, passages and benchmark items become TF-IDF vectors, and a randomised singular value decomposition
finds the few directions that carry most of them. Its one large product runs over the passages of all documents in
tasks. An item is a candidate for each passage whose cosine with it in that latent space is high enough, and
whose part along the item is as long as a reworded copy's would be (one shared rare word is not).

Candidates are then compared word by word. The longest common subsequence of the item and the text around
the passage must cover ``COPIED`` of the item's words. ``REWORDED`` of them are enough if they hold as much of what
is rare in the item and if the item's answer is there too: the words of its answer column, or else of its last
sentence. So an item of common words counts only when it is copied.

The benchmark is a fixed list of test questions, small next to any corpus, and goes to every task: about 0.3 KB for
each of its distinct words and 0.1 KB for each word of an item, so 10,000 items of 50 words take some 60 MB. Null and
empty texts match nothing, nor do items without letters or digits. An item that occurs several times in a document
is reported once, from its best match. Repeated rows of an id are taken as one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.tables import read_table
from catalog_engine.llm.words import NOT_ALPHANUMERIC, Words, words

PASSAGE_WORDS = 32
DIRECTIONS = 64
LEAST_WEIGHT = 0.01
LEAST_COSINE = 0.5
COPIED, REWORDED, ANSWERED = 0.7, 0.5, 0.8
#: A candidate has at least the share of an item's weight that a reworded copy keeps.
LEAST_PART = REWORDED
#: A word is rare if fewer of the half passages than this have it.
RARE = 0.02


class Sequence(NamedTuple):
    """Words of a text by their places, and how many there are."""

    places: dict[int, int]
    size: int


class Latent(NamedTuple):
    """The benchmark in latent space: its known words in order, the direction and weight of each, and its items."""

    known: np.ndarray
    places: np.ndarray
    item_ids: list[int]
    item_words: list[Sequence]
    answers: list[Sequence]
    #: How much each rare word of an item weighs, as shares of all its rare words.
    rare: list[dict[int, float]]
    items: np.ndarray
    least: np.ndarray


def _word_blocks(column: pa.Array) -> Iterator[Words]:
    return words(pc.utf8_lower(pc.fill_null(column, "").cast(pa.large_string())), NOT_ALPHANUMERIC)


def word_lists(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashed words of each text, in lower case and without punctuation."""
    for block in _word_blocks(column):
        yield from np.split(block.hashes, block.offsets[1:-1]) if block.last - block.first else []


def _find(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Number of each word among the known ones, or -1."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def _passages(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Known words of a text's half passages: the number of the half, and the word."""
    at = np.flatnonzero(found >= 0)
    return at // (PASSAGE_WORDS // 2), found[at]


def passage_vectors(found: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One row per passage: the sum of its words' vectors."""
    halves = -(-len(found) // (PASSAGE_WORDS // 2))
    half, word = _passages(found)
    sums = np.zeros((halves + 1, vectors.shape[1]), np.float32)
    if len(half):
        edge = np.flatnonzero(np.concatenate(([True], half[1:] != half[:-1])))
        sums[half[edge]] = np.add.reduceat(vectors[word], edge, axis=0)
    return sums[:-1] + sums[1:]


def _sums(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ones of some sorted keys, and the sum of each one's rows."""
    edge = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[edge], np.add.reduceat(rows, edge, axis=0)


def passage_product(block: Words, known: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Known words of a block of texts, and for each the sum of the passages that it has a place in the first half of."""
    found = _find(known, block.hashes)
    size = np.diff(block.offsets)
    halves = -(-size // (PASSAGE_WORDS // 2)) + 1  # an empty one ends each text
    place = np.arange(len(found)) - np.repeat(block.offsets[:-1], size)
    half = np.repeat(np.cumsum(halves) - halves, size) + place // (PASSAGE_WORDS // 2)
    at = np.flatnonzero(found >= 0)
    half, word = half[at], found[at]
    if not len(word):
        return word, np.zeros((0, vectors.shape[1]), np.float32)
    sums = np.zeros((halves.sum() + 1, vectors.shape[1]), np.float32)
    held, totals = _sums(half, vectors[word])
    sums[held] = totals
    order = np.argsort(word, kind="stable")
    return _sums(word[order], (sums[:-1] + sums[1:])[half[order]])


def fit(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> Latent | None:
    """Latent space of the benchmark. All documents weigh its words and, with the items themselves, give the directions."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", "text", answer).dropna(subset=["item_id", "text"]).dropDuplicates(["item_id"]).orderBy("item_id").collect()
    lists = list(word_lists(pa.array([row[1] for row in rows], pa.string())))
    held = [len(w) > 0 and re.search(r"\w", row[1]) is not None for row, w in zip(rows, lists)]
    rows, lists = ([x for x, kept in zip(side, held) if kept] for side in (rows, lists))
    if not rows:
        return None
    last = [row[2] or [s for s in re.split(r"(?<=[.?!])\s+", row[1]) if re.search(r"\w", s)][-1] for row in rows]
    known = np.unique(np.concatenate(lists))
    start = np.random.default_rng(5).normal(size=(len(known), DIRECTIONS)).astype(np.float32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many half passages each known word is; the last number has how many there are."""
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for hashes in word_lists(batch.column(0)):
                half, word = _passages(_find(known, hashes))
                total += np.bincount(np.unique(half * len(known) + word) % len(known), minlength=len(known) + 1)
                total[-1] += -(-len(hashes) // (PASSAGE_WORDS // 2))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["word", "count"])

    total = np.zeros(len(known) + 1, np.int64)
    for word, times in documents.select(text).mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count")).collect():
        total[word] = times
    # Even a word of every passage has some weight: an item may have no others.
    weight = np.maximum(np.log((total[-1] + 1) / (total[:-1] + 1)), LEAST_WEIGHT).astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The passages' matrix, transposed, times itself times the random start."""
        out = np.zeros(start.shape)
        vectors = weight[:, None] * start
        for batch in batches:
            for block in _word_blocks(batch.column(0)):
                word, sums = passage_product(block, known, vectors)
                out[word] += weight[word, None] * sums
        yield by_word(out)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(start.shape)
        for batch in batches:
            for word, row in zip(*(column.to_pylist() for column in batch.columns)):
                out[word] += np.frombuffer(row)
        yield by_word(out)

    def by_word(out: np.ndarray) -> pa.RecordBatch:
        some = np.flatnonzero(out.any(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(some), pa.array([row.tobytes() for row in out[some]], pa.binary())], names=["word", "row"])

    kind = "word long, row binary"
    product = np.zeros(start.shape)
    for word, row in documents.select(text).mapInArrow(multiply, kind).repartition("word").mapInArrow(add, kind).collect():
        product[word] = np.frombuffer(row)
    answers = list(word_lists(pa.array(last, pa.string())))
    word, starts = _find(known, np.concatenate(lists)), np.cumsum([0, *map(len, lists)])[:-1]
    item = np.repeat(np.arange(len(lists)), [len(w) for w in lists])

    # The items count as much as all documents, so that the space tells them apart.
    mine = np.zeros_like(start)
    np.add.at(mine, word, weight[word, None] * np.add.reduceat(weight[word, None] * start[word], starts)[item])
    basis, _ = np.linalg.qr(product / (np.linalg.norm(product) or 1) + mine / (np.linalg.norm(mine) or 1))
    items = np.add.reduceat(weight[word, None] * basis[word], starts)
    length = np.maximum(np.linalg.norm(items, axis=1), 1e-9)
    # A passage holds at least this share of a longer item, wherever the item begins.
    whole = np.minimum(1, PASSAGE_WORDS * 0.75 / np.array([len(w) for w in lists]))
    sequences = [[Sequence(word_places(w.tolist()), len(w)) for w in side] for side in (lists, answers)]
    rare = [rare_words(w, weight[_find(known, w)]) for w in lists]
    return Latent(known, (weight[:, None] * basis).astype(np.float32), [row[0] for row in rows], *sequences, rare,
                  (items / length[:, None]).astype(np.float32), LEAST_PART * whole * length)


def rare_words(hashes: np.ndarray, weights: np.ndarray) -> dict[int, float]:
    """The rare ones among an item's words, with their shares of the weight of all of them."""
    found = {word: float(weight) for word, weight in zip(hashes.tolist(), weights) if weight > -np.log(RARE)}
    return {word: weight / sum(found.values()) for word, weight in found.items()}


def word_places(text: list[int]) -> dict[int, int]:
    """For each word of a text, its places as bits of a number."""
    places: dict[int, int] = {}
    for i, word in enumerate(text):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(places: dict[int, int], size: int, other: list[int]) -> int:
    """Length of the longest common subsequence of ``other`` and a text of ``size`` words at ``places``."""
    row = full = (1 << size) - 1
    for word in other:
        if hit := row & places.get(word, 0):
            row = ((row + hit) | (row - hit)) & full
    return size - row.bit_count()


def _matches(hashes: np.ndarray, latent: Latent) -> dict[int, tuple[float, float]]:
    """Items found in one text, with cosine and share of the item's words."""
    rows = passage_vectors(_find(latent.known, hashes), latent.places)
    size = np.linalg.norm(rows, axis=1)
    some = np.flatnonzero(size > 0)
    best: dict[int, tuple[float, float]] = {}
    for first in range(0, len(some), 4096):
        part = some[first : first + 4096]
        along = rows[part] @ latent.items.T
        cosines = along / size[part, None]
        for i, item in zip(*np.nonzero((cosines >= LEAST_COSINE) & (along >= latent.least))):
            wanted, answer = latent.item_words[item], latent.answers[item]
            start = int(part[i]) * (PASSAGE_WORDS // 2)
            near = hashes[max(0, start - wanted.size) : start + PASSAGE_WORDS + wanted.size].tolist()
            shared = wanted.places.keys() & near
            rare = latent.rare[item]
            least = REWORDED if sum(rare[word] for word in shared & rare.keys()) >= REWORDED else COPIED
            if sum(wanted.places[word].bit_count() for word in shared) < least * wanted.size:
                continue  # too few of its words are here, in whatever order
            share = common_subsequence(wanted.places, wanted.size, near) / wanted.size
            if share >= COPIED or share >= least and common_subsequence(answer.places, answer.size, near) >= ANSWERED * answer.size:
                best[item] = max(best.get(item, (0.0, 0.0)), (share, float(cosines[i, item])))
    return best


def find_leaks(documents: DataFrame, latent: Latent | None, text: str = "text") -> DataFrame:
    """(doc_id, item_id, overlap, cosine) of every benchmark item found in a document; clean documents have no row."""
    shared = documents.sparkSession.sparkContext.broadcast(latent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent = shared.value
        for batch in batches:
            found = [] if latent is None else [
                (key, latent.item_ids[item], share, cosine)
                for key, hashes in zip(batch.column(0).to_pylist(), word_lists(batch.column(1))) if len(hashes)
                for item, (share, cosine) in sorted(_matches(hashes, latent).items())
            ]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 4, kinds)],
                                             names=["doc_id", "item_id", "overlap", "cosine"])

    return documents.select("doc_id", text).mapInArrow(run, "doc_id long, item_id long, overlap double, cosine double")


def drop_leaks(documents: DataFrame, latent: Latent | None, text: str = "text") -> DataFrame:
    """``documents`` without those in which a benchmark item is found."""
    if latent is None:
        return documents
    at = documents.columns.index(text)
    shared = documents.sparkSession.sparkContext.broadcast(latent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [not (len(hashes) and _matches(hashes, shared.value)) for hashes in word_lists(batch.column(at))]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it is there."""
    documents = read_table(spark, folder, "documents")
    return find_leaks(documents, fit(documents, read_table(spark, folder, "benchmark")))
