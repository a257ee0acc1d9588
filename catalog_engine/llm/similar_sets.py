"""Documents whose sets of word shingles are alike, found by partition signatures (PartEnum).

Two documents link when the Jaccard similarity of their sets reaches a threshold t. Sets that can link have
sizes within a factor t of each other, so they share a size band. A band splits the domain of shingles
into parts, and the signature of a part is a hash of the set's shingles in it. Sets that link differ in at
most (|A| + |B|)(1 - t)/(1 + t) shingles and hence in no more parts. If each set ranks its parts by how many
shingles they hold (ties by hash), the best part on which both agree is among the first so many plus one of each.
So only those signatures are made, no link is lost, and the weakest signatures are left out.

Equal sets count as one from the start. Sets that share a signature are tied to the smallest of them. Most sets of such
a star are not alike, so it is first looked through by parity sketches: two sets differ in at least as many
shingles as their sketches do in bits, which rules most pairs out and loses no link. What may still link forms
clusters, and only their texts are sent on and compared exactly, in blocks of bounded size. Of the links only a spanning forest is kept,
so copies of copies never become pairs. Its components are the groups of near duplicates.

A cluster of several blocks is first compared within each block, together with one text that all blocks get. Then only
the texts outside its largest group meet all the others, so a large family of near copies is sent about twice.

Texts without words have an empty set and link with nothing. Fewer words than a shingle has make one shingle.
Each row gets its own result, also where its id is repeated with another text; sets found only in rows without an id
link with nothing. Other columns are not carried.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.components import connected_components
from catalog_engine.llm.tables import read_table, stored
from catalog_engine.llm.words import mix, words

WORDS_PER_SHINGLE = 5
SIMILARITY = Fraction(3, 4)
#: Shingles and sets that are compared in one step of a task.
BLOCK_SHINGLES, BLOCK_SETS = 1_500_000, 1_500
_STEP = np.uint64(0xA0761D6478BD642F)


def shingle_sets(column: pa.Array, size: int = WORDS_PER_SHINGLE) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, hashed and sorted."""
    for block in words(column):
        hashes, offsets = block.hashes, block.offsets
        rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
        for i in range(size):
            rolled = rolled * _STEP + hashes[i : i + len(rolled)]
        rolled = mix(rolled)
        for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if last - first >= size:
                found = np.sort(rolled[first : last - size + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                whole = np.full(1, last - first, np.uint64)
                for i in range(first, last):
                    whole = mix(whole * _STEP + hashes[i : i + 1])
                yield whole[: last - first]


def set_key(shingles: np.ndarray) -> int:
    """One number for a set; equal sets have equal ones."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _bands(size: int, t: Fraction) -> list[int]:
    """Bands of a set: its own, of sizes from 2**b on, and the next one if a larger partner can be there."""
    own = size.bit_length()
    return [own, own + 1] if int(size / t) >= 1 << own else [own]


def signatures(shingles: np.ndarray, t: Fraction = SIMILARITY) -> list[np.ndarray]:
    """Signatures of a set, one array for each of its bands: 40 bits of a hash, and the band in the last six."""
    size, out = len(shingles), []
    mixed = mix(shingles ^ _STEP)
    for band in _bands(size, t):
        largest = min(int(size / t), (1 << band) - 1)
        apart = int((size + largest) * (1 - t) / (1 + t))
        parts = int((1 << band) / 2.4) + 8
        part = (shingles % np.uint64(parts)).astype(np.int64)
        count = np.bincount(part, minlength=parts)
        order = np.argsort(part, kind="stable")
        held = np.flatnonzero(count)
        sums = np.add.reduceat(mixed[order], np.concatenate(([0], np.cumsum(count[held])[:-1])))
        found = mix(sums + mix(held.astype(np.uint64) + np.uint64(band << 40)))
        if len(found) > apart + 1:
            found = found[np.lexsort((found, -count[held]))[: apart + 1]]
        elif len(found) < apart + 1:
            found = np.append(found, np.uint64(0))  # agreement may be on empty parts alone
        out.append(found >> np.uint64(24) << np.uint64(6) | np.uint64(band))
    return out


def _sketch_bytes(band: int) -> int:
    return max(8, 1 << band >> 3)


def sketch(shingles: np.ndarray) -> bytes:
    """Parities of how many shingles of a set fall on each of some bits, as many as its upper band needs."""
    bits = 8 * _sketch_bytes(len(shingles).bit_length() + 1)
    place = (mix(shingles + _STEP) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=bits) & 1).astype(np.uint8)).tobytes()


def folded(data: bytes, band: int) -> np.ndarray:
    """A sketch in the size of a band, as numbers of 64 bits."""
    numbers = np.frombuffer(data, np.uint64)
    while 8 * len(numbers) > _sketch_bytes(band):
        numbers = numbers[: len(numbers) // 2] ^ numbers[len(numbers) // 2 :]
    return numbers


def may_link(sketches: np.ndarray, sizes: np.ndarray, t: Fraction = SIMILARITY) -> list[tuple[int, int]]:
    """A spanning forest of all pairs that their sketches and sizes leave possible, as pairs of places."""
    forest, left = [], np.arange(len(sizes))
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            one = reached.pop()
            apart = np.bitwise_count(sketches[left] ^ sketches[one]).sum(axis=1, dtype=np.int64)
            low, high = np.minimum(sizes[left], sizes[one]), np.maximum(sizes[left], sizes[one])
            near = (low + high) * (t.denominator - t.numerator) >= apart * (t.denominator + t.numerator)
            near &= low * t.denominator >= high * t.numerator
            found = left[near].tolist()
            forest += [(one, other) for other in found]
            reached += found
            left = left[~near]
    return forest


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), set_key(s), sketch(s)) for s in shingle_sets(batch.column(1))]
        sizes, keys, sketches = zip(*sets) if sets else ((), (), ())
        columns = [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "n_shingles", "set_key", "sketch"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()  # a set is signed once in a task, however many copies it has there
    for batch in batches:
        found, keys, counts = [], [], []
        for shingles in shingle_sets(batch.column(0)):
            if len(shingles) and (key := set_key(shingles)) not in seen:
                seen.add(key)
                part = np.concatenate(signatures(shingles))
                found.append(part)
                keys.append(key)
                counts.append(len(part))
        columns = [np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64), np.repeat(np.array(keys, np.int64), np.array(counts, np.int64))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["signature", "set_key"])


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature and set, each set with the first one of its signature."""
    last, root = None, None
    for batch in batches:
        if not len(batch):
            continue
        signature, key = (c.to_numpy() for c in batch.columns)
        new = np.concatenate(([signature[0] != last], signature[1:] != signature[:-1]))
        group = np.cumsum(new)
        roots = np.concatenate(([root if root is not None else 0], key[new]))[group]
        last, root = signature[-1], roots[-1]
        tied = np.flatnonzero(roots != key)
        pairs = np.unique(np.rec.fromarrays([roots[tied], key[tied], (signature[tied] & 63).astype(np.int32)], names="r,k,b"))
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[n])) for n in "rkb"], names=["root", "set_key", "band"])


def link(sets: list[np.ndarray], t: Fraction = SIMILARITY) -> list[tuple[int, int]]:
    """A spanning forest of all links among some sets, as pairs of their places."""
    count, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(count), sizes)
    shared = np.bincount(column) > 1
    column = (np.cumsum(shared) - 1)[column[keep := shared[column]]]
    row, width = row[keep], int(shared.sum())
    common = np.zeros((count, count), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step = max(1, 8_000_000 // count)
    for first in range(0, width, step):
        low, high = np.searchsorted(column, [first, first + step])
        block = np.zeros((count, min(step, width - first)), np.float32)
        block[row[low:high], column[low:high] - first] = 1
        common += block @ block.T
    both = np.rint(common).astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - both
    linked = (both * t.denominator >= union * t.numerator) & (both > 0)
    forest, left = [], np.ones(count, bool)
    for start in range(count):
        if left[start]:
            left[start], reached = False, [start]
            while reached:
                for other in np.flatnonzero(linked[reached.pop()] & left).tolist():
                    left[other] = False
                    reached.append(other)
                    forest.append((start, other))
    return forest


def _blocks(batches: Iterator[pa.RecordBatch], places: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of each block, from rows sorted by block and set; the first ``places`` columns tell the block, the next one the set."""
    current, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:places] != current:
                if len(rows) > 1:
                    yield current, rows
                current, rows = row[:places], []
            if not rows or row[places] != rows[-1][0]:  # a repeated row brings its set again
                rows.append(row[places:])
    if len(rows) > 1:
        yield current, rows


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], []))], names=["a", "b"])


def _look_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Possible links within each block of a star."""
    found: list[tuple[int, int]] = []
    for (_, band, *_), rows in _blocks(batches, 4):
        keys, sizes, sketches = zip(*rows)
        found += [(keys[a], keys[b]) for a, b in may_link(np.stack([folded(s, band) for s in sketches]), np.array(sizes, np.int64))]
        if len(found) > 50_000:
            yield _pairs(found)
            found = []
    yield _pairs(found)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each block of a cluster."""
    found: list[tuple[int, int]] = []
    for _, rows in _blocks(batches, 3):
        keys, texts = zip(*rows)
        found += [(keys[a], keys[b]) for a, b in link(list(shingle_sets(pa.array(texts, pa.large_string()))))]
        if len(found) > 50_000:
            yield _pairs(found)
            found = []
    yield _pairs(found)


def _part(cuts: str) -> Column:
    return F.pmod(F.xxhash64("set_key"), F.col(cuts)).cast("int")


def _cuts(sizes: Column) -> Column:
    """Into how many parts some sets are cut, so that a task can hold two parts."""
    return (F.floor(F.greatest(F.count(sizes) / BLOCK_SETS, F.sum(sizes) / BLOCK_SHINGLES)) + 1).cast("int")


def _every(cuts: str) -> Column:
    return F.sequence(F.lit(0), F.col(cuts) - 1)


def possible_links(stars: DataFrame, sets: DataFrame, described: DataFrame) -> DataFrame:
    """(a, b): pairs that connect all sets which may link, from ``stars`` (root, band, set_key)."""
    cuts = stars.groupBy("root", "band").agg((F.floor(F.count("*") / BLOCK_SETS) + 1).cast("int").alias("cuts"))
    members = stars.unionByName(cuts.select("root", "band", F.col("root").alias("set_key"))).join(cuts, ["root", "band"])
    met = F.transform(_every("cuts"), lambda i: F.struct(F.least(i, _part("cuts")).alias("one"), F.greatest(i, _part("cuts")).alias("other")))
    placed = members.select("root", "band", "set_key", F.explode(met).alias("block")).join(sets.select("set_key", "doc_id", "text_hash"), "set_key")
    sketches = described.select("doc_id", "text_hash", "n_shingles", "sketch")
    order = ["root", "band", "one", "other"]
    blocks = placed.join(sketches, ["doc_id", "text_hash"]).select("root", "band", "block.one", "block.other", "set_key", "n_shingles", "sketch")
    return blocks.repartition(*order).sortWithinPartitions(*order, "set_key").mapInArrow(_look_through, "a long, b long")


def exact_links(clusters: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b): links that connect all sets of ``clusters`` (root, set_key, doc_id, text_hash, n_shingles) which do link."""

    def compared(placed: DataFrame) -> DataFrame:
        order = ["root", "one", "other"]
        blocks = placed.join(texts, ["doc_id", "text_hash"]).select(*order, "set_key", "text").repartition(*order)
        return stored(blocks.sortWithinPartitions(*order, "set_key").mapInArrow(_compare, "a long, b long"), drop_shuffles=True)

    cuts = stored(clusters.groupBy("root").agg(_cuts(F.col("n_shingles")).alias("cuts")))
    members = clusters.join(cuts, "root").withColumn("own", _part("cuts"))
    shared = F.when(F.col("set_key") == F.col("root"), _every("cuts")).otherwise(F.array("own"))
    links = compared(members.withColumn("one", F.explode(shared)).withColumn("other", F.lit(0)))
    if cuts.where("cuts > 1").isEmpty():
        return links

    groups = connected_components(links).select(F.col("node").alias("set_key"), F.col("root").alias("group"))
    large = stored(members.where("cuts > 1").join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key")))
    largest = large.groupBy("root", "group").agg(F.count("*").alias("n")).groupBy("root").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    apart = large.join(largest, "root").where(F.col("group") != F.col("largest")).drop("largest")
    asked = apart.groupBy("root").agg(_cuts(F.col("n_shingles")).alias("asked"))
    # Each text outside the largest group meets every text of the cluster in one block.
    all_ = large.join(asked, "root").withColumn("one", F.col("own")).withColumn("other", F.explode(_every("asked")))
    few = apart.join(asked, "root").withColumn("one", F.explode(_every("cuts"))).withColumn("other", _part("asked"))
    return links.unionByName(compared(all_.unionByName(few)))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document in ``documents`` (doc_id, text).

    ``component_id`` is the smallest id that links lead to, the document's own included."""
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    described = stored(texts.mapInArrow(_describe, "doc_id long, text_hash long, n_shingles long, set_key long, sketch binary"))
    # One row stands for each set; the hash tells it from other texts under its id.
    sets = described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("text_hash", "doc_id").alias("text_hash"), F.min("n_shingles").alias("n_shingles"))
    signed = texts.select("text").mapInArrow(_sign, "signature long, set_key long")
    sorted_rows = signed.repartition("signature").sortWithinPartitions("signature", "set_key")
    stars = stored(sorted_rows.mapInArrow(_tie, "root long, set_key long, band int").distinct(), drop_shuffles=True)

    possible = stored(possible_links(stars, sets, described), drop_shuffles=True)
    clusters = connected_components(possible).select("root", F.col("node").alias("set_key"))
    links = exact_links(stored(clusters.join(sets, "set_key"), drop_shuffles=True), texts)

    roots = connected_components(links)
    grouped = sets.join(roots, sets["set_key"] == roots["node"], "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(least, "root").select("set_key", "component_id")
    return described.join(found, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def run_document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"))
