"""Scores of texts under an n-gram model, read as a weighted automaton from left to right.

Tokens are words with A-Z in lower case, then one end per text. Every n-gram of up to ``ORDER`` tokens is counted,
however rare. A state of the automaton is a context that occurs in the corpus. Reading a word takes the state's arc
for it, or else failure arcs to ever shorter contexts until one has the word. Chances are smoothed by a Dirichlet
prior: each context's counts are joined by ``PRIOR`` tokens that follow the shorter context.

No machine holds the model. Texts are stored in blocks. One size of n-gram after the other, each block sends its distinct ones,
with their counts in the texts to learn from, to buckets by hash. A bucket adds them up and answers with the totals in the order
asked, from which each block builds the arcs that its own texts need. Words are told apart by 64 bits. Longer n-grams keep 40 bits beside
their bucket, whose size does not grow, so about one in 500,000 takes another's count at any size of the corpus.

Every row gets its own score, also where an id is missing or repeated. Null and empty texts are one end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.tables import fold, read_table, stored
from catalog_engine.llm.words import blocks, mix, text_bytes, words

ORDER = 3
PRIOR = 2.0
BLOCK_BYTES = 4 << 20
#: The end and the start of a text; no word has these hashes but by a chance of 2**-63.
END, START = 7, 8
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW, _HIGH = np.uint64(40), np.uint64(24)
_ANSWER = "size long, bucket long, block long, totals binary, tokens long, distinct long"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of about ``BLOCK_BYTES`` of text each, with their documents as lists."""
    for batch in batches:
        for first, last in blocks(text_bytes(batch["text"])[1], BLOCK_BYTES):
            part = batch.slice(first, last - first)
            lists = [pa.ListArray.from_arrays(pa.array([0, last - first], pa.int32()), column) for column in part.columns]
            yield pa.RecordBatch.from_arrays(lists, names=part.schema.names)


def _tokens(texts: pa.Array, longest: int = ORDER) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """All tokens of some texts: the first token of each text (and the end), each token's text, and by size the hashes
    of the n-grams that end at each token and whether there is one."""
    hashes, lengths = [], []
    for block in words(texts):
        edges = np.column_stack((block.offsets[:-1], block.offsets[1:])).ravel()
        hashes.append(np.insert(block.hashes, edges, np.tile(np.array([START, END], np.uint64), len(edges) // 2)))
        lengths.append(np.diff(block.offsets) + 2)
    lengths = np.concatenate(lengths)
    first = np.concatenate(([0], np.cumsum(lengths)))
    text = np.repeat(np.arange(len(lengths)), lengths)
    sizes = [np.concatenate(hashes)]
    for _ in range(1, longest):
        longer = np.zeros_like(sizes[0])
        longer[1:] = mix(sizes[-1][:-1] * _STEP + sizes[0][1:])
        sizes.append(longer)
    place = np.arange(len(text)) - first[text]
    return first, text, sizes, [place >= size for size in range(longest)]


def _buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> _LOW) * np.uint64(buckets) >> _HIGH


def _keys(grams: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """What tells n-grams apart, in the order of their buckets."""
    return grams if size == 1 else _buckets(grams, buckets) << _LOW | grams & np.uint64((1 << 40) - 1)


def _high(size: int) -> type:
    """The type of a key's part above 32 bits."""
    return np.uint32 if size == 1 else np.uint8


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of an array as binary values."""
    ends = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in a row, and where each row's begin."""
    column = pa.concat_arrays(column.chunks)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    return values.view(kind), (ends - ends[0]) // np.dtype(kind).itemsize


def _ask(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct n-grams of one size by bucket, with their counts in the texts to learn from."""
    bounds = np.arange(buckets + 1, dtype=np.uint64)
    for batch in batches:
        for row in range(len(batch)):
            _, text, sizes, whole = _tokens(batch["text"][row].values, size)
            learned = batch["learn"][row].values.to_numpy(zero_copy_only=False).astype(bool)[text][whole[-1]]
            keys, at = np.unique(_keys(sizes[-1][whole[-1]], size, buckets), return_inverse=True)
            counts = np.bincount(at, learned, len(keys)).astype(np.int32)
            offsets = np.searchsorted(_buckets(keys, buckets) if size == 1 else keys >> _LOW, bounds)
            lists = keys.astype(np.uint32), (keys >> np.uint64(32)).astype(_high(size)), counts
            block = pa.array(np.full(buckets, batch["block"][row].as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(bounds[:-1].astype(np.int64)), block, *(_packed(x, offsets) for x in lists)],
                                             names=["bucket", "block", "low", "high", "counts"])


def _add_up(asked: pa.Table, size: int) -> pa.Table:
    """The answers of one bucket: totals of what each block asks for, and the bucket's own tokens and distinct ones."""
    low, offsets = _unpacked(asked["low"], np.uint32)
    keys, at = np.unique(_unpacked(asked["high"], _high(size))[0].astype(np.uint64) << np.uint64(32) | low, return_inverse=True)
    totals = np.bincount(at, _unpacked(asked["counts"], np.int32)[0], len(keys)).astype(np.int64)
    known, once = totals[keys != START], np.arange(len(asked)) == 0
    columns = np.full(len(asked), size), asked["bucket"], asked["block"], _packed(totals[at], offsets), once * known.sum(), once * np.count_nonzero(known)
    return pa.table([*columns], names=["size", "bucket", "block", "totals", "tokens", "distinct"])


def _walk(arcs: list[list[float]], known: list[list[bool]], fails: list[list[float]]) -> float:
    """The weight of a text's path. By size of the state, the lists hold each word's arc, whether there is one, and the failure arc."""
    total, state = 0.0, 1
    for at in range(len(arcs[0])):
        while state and not known[state][at]:
            total += fails[state][at]
            state -= 1
        total += arcs[state][at]
        if state < ORDER - 1:
            state += 1
    return total


def _score(block: pa.Table, answers: pa.Table, buckets: int, tokens: int, distinct: int) -> pa.Table:
    """Scores of the documents of one block."""
    ids, texts = (block[name].combine_chunks().flatten() for name in ("doc_id", "text"))
    first, text, sizes, whole = _tokens(texts)
    counts = []
    for size, there in enumerate(whole, 1):
        totals, _ = _unpacked(answers.filter(pc.field("size") == size).sort_by("bucket")["totals"], np.int64)
        counts.append(np.zeros(len(text), np.int64))
        counts[-1][there] = totals[np.unique(_keys(sizes[size - 1][there], size, buckets), return_inverse=True)[1]]
    chance = (counts[0] + 1) / (tokens + distinct + 1)
    read = whole[1]  # all tokens but the starts
    base = np.log10(chance)
    arcs, fails = [base], [np.zeros_like(base)]
    for size in range(1, ORDER):
        seen = np.concatenate(([0], counts[size - 1][:-1])) * whole[size]
        chance = (counts[size] + PRIOR * chance) / (seen + PRIOR)
        arcs.append(np.log10(chance))
        fails.append(np.log10(PRIOR / (seen + PRIOR)))
    known = [count > 0 for count in counts]
    scores = []
    for begin, end in zip(first[:-1] + 1, first[1:]):
        scores.append(_walk(*([column[begin:end].tolist() for column in part] for part in (arcs, known, fails))))
    sums = partial(np.bincount, text, minlength=len(ids))
    columns = ids, np.diff(first) - 1, sums(read & known[0]).astype(np.int64), sums(base * read), np.array(scores)
    return pa.table([*columns], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])


def _totals(texts: DataFrame, size: int, buckets: int) -> DataFrame:
    """How often the corpus has the n-grams of one size that each block holds."""
    asked = texts.select("block", "text", "learn").mapInArrow(
        partial(_ask, size=size, buckets=buckets), "bucket long, block long, low binary, high binary, counts binary")
    found = asked.groupBy("bucket").applyInArrow(lambda rows: _add_up(rows, size), _ANSWER)
    return stored(found, drop_shuffles=True, codec="zstd")


def score(documents: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of each row of ``documents`` (doc_id, text).

    ``learn`` tells which rows the model learns from. ``score`` is the log10 probability of the text, ``base_score`` that by single words with one added to each count."""
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    cut = rows.mapInArrow(_cut, "doc_id array<long>, text array<string>, learn array<boolean>")
    texts = stored(cut.withColumn("block", F.monotonically_increasing_id()), codec="zstd")
    buckets = texts.count() // 2 + 1
    answers = [_totals(texts, size, buckets) for size in range(1, ORDER + 1)]
    tokens, distinct = answers[0].agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("tokens", "distinct"))).first()
    replies = reduce(DataFrame.unionAll, answers).select("size", "bucket", "block", "totals").groupBy("block")
    run = lambda block, found: _score(block, found, buckets, tokens, distinct)
    scores = texts.select("block", "doc_id", "text").groupBy("block").cogroup(replies).applyInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scores.withColumn("train_tokens", F.lit(tokens).cast("long"))


def run_document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of the documents outside the held-out fold 2 of 7."""
    held_out = fold(F.col("doc_id"), 7) == 2
    return score(read_table(spark, folder, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
