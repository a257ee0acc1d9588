"""Byte-level BPE encoding and decoding by a rank file, with the same ids as its own library.

A text is split by a pattern into pre-tokens, and each is encoded alone, in two tiers:

1. a minimal perfect hash over the vocabulary finds pre-tokens that are one token;
2. the others are merged pair by pair. Their bytes are a linked list, and a heap gives
   the pair of lowest rank, the leftmost first among equals.

Words repeat, so each Python worker remembers the ids of up to ``REMEMBERED`` stretches of
text between blanks and starts afresh beyond that; what it remembers changes no result.
Null texts count as empty and have no tokens. Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from catalog_engine.llm.tables import read_table, with_fields

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED = 700_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a ``.tiktoken`` file: base64 of the bytes, a space and the rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys, n places, no two keys in one.

    Keys fall into buckets. From the largest bucket on, each gets the first shift that
    sends all its keys to free places; buckets of one key get a free place outright."""

    def __init__(self, keys: list[bytes]):
        self.size = max(len(keys), 1)
        self.buckets = self.size // 4 + 1
        hashes = self.hash(keys)
        self.shifts = np.zeros(self.buckets, np.int64)
        self.key_at = np.full(self.size, -1, np.int64)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        parts.sort(key=len, reverse=True)
        alone = [part[0] for part in parts if len(part) == 1]
        for part in parts[: len(parts) - len(alone)]:
            first = 1
            while True:
                shifts = np.arange(first, first + 64)
                places = np.sort(self._places(hashes[part][:, None], shifts), axis=0)
                fits = (self.key_at[places] < 0).all(axis=0) & (np.diff(places, axis=0) > 0).all(axis=0)
                if fits.any():
                    break
                first += len(shifts)
            shift = shifts[fits.argmax()]
            self.shifts[bucket[part[0]]] = shift
            self.key_at[self._places(hashes[part], shift)] = part
        free = np.flatnonzero(self.key_at < 0)[: len(alone)]
        self.shifts[bucket[alone]] = -free - 1
        self.key_at[free] = alone

    @staticmethod
    def hash(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    def _places(self, hashes: np.ndarray, shift: np.ndarray | int) -> np.ndarray:
        mixed = (hashes ^ (hashes >> np.uint64(29))) * (np.uint64(2) * np.asarray(shift, np.uint64) + np.uint64(1))
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Index of the only key that each of ``keys`` can be equal to; the caller compares them."""
        hashes = self.hash(keys)
        shifts = self.shifts[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        return self.key_at[np.where(shifts < 0, -shifts - 1, self._places(hashes, np.maximum(shifts, 0)))]


class Encoder:
    """Encodes and decodes texts by a table of token ranks, which are also the ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.tokens = list(ranks)
        self.ids = list(ranks.values())
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.whole = PerfectHash(self.tokens)
        self._start()

    def _start(self) -> None:
        self.split = regex.compile(self.pattern).findall
        self.pieces: dict[str, bytes] = {}
        self.stretches: dict[str, bytes | None] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("split", "pieces", "stretches")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token that is no token itself."""
        ranks, size = self.ranks, len(piece)
        end = list(range(1, size + 1))  # where the part that starts here ends; 0 once merged away
        before = list(range(-1, size - 1))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, left, stop = heappop(heap)
            middle = end[left]
            if not middle or middle >= size or end[middle] != stop:
                continue  # one of the two has merged with another part since
            end[left], end[middle] = stop, 0
            if stop < size:
                before[stop] = left
                if (rank := ranks.get(piece[left : end[stop]])) is not None:
                    heappush(heap, (rank, left, end[stop]))
            if left and (rank := ranks.get(piece[before[left] : stop])) is not None:
                heappush(heap, (rank, before[left], stop))
        ids, i = [], 0
        while i < size:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, four bytes each, by its pre-tokens."""
        split = [self.split(text) for text in texts]
        if new := list(set(chain.from_iterable(split)).difference(self.pieces)):
            keys = [part.encode("utf-8", "replace") for part in new]
            for part, key, at in zip(new, keys, self.whole.find(keys).tolist()):
                ids = [self.ids[at]] if self.tokens[at] == key else self.merge(key)
                self.pieces[part] = array("i", ids).tobytes()
        return [b"".join(map(self.pieces.__getitem__, parts)) for parts in split]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text.

        A pre-token never runs on from a visible character into white space. So the
        stretches between blanks, each with the blank before it, can be encoded
        alone, unless one ends in white space itself."""
        if len(self.pieces) + len(self.stretches) > REMEMBERED:
            self.pieces.clear()
            self.stretches.clear()
        first, *rest = (text or "").replace("\n", " \n").split(" ")
        if new := set(rest).difference(self.stretches):
            whole = [part for part in new if part and not part[-1].isspace()]
            self.stretches.update(dict.fromkeys(new))
            self.stretches.update(zip(whole, self._encode_all([p if p[0] == "\n" else " " + p for p in whole])))
        try:
            if first and first[-1].isspace():
                raise TypeError
            ids = b"".join([*self._encode_all([first]), *map(self.stretches.__getitem__, rest)])
        except TypeError:  # a stretch without ids of its own
            [ids] = self._encode_all([text])
        return np.frombuffer(ids, np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


def encode(df: DataFrame, encoder: Encoder, text: str = "text") -> DataFrame:
    """``df`` with the token ids of each text in ``ids``; a column of that name is replaced."""
    kept = df.drop("ids")
    at = kept.columns.index(text)
    shared = df.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [shared.value.encode(text.as_py()) for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32()))], names=[*batch.schema.names, "ids"])

    return kept.mapInArrow(run, with_fields(kept, ids=ArrayType(IntegerType())))


def decode(df: DataFrame, encoder: Encoder, ids: str = "ids") -> DataFrame:
    """``df`` with the bytes that each row's ids stand for in ``decoded``; null ids give no bytes."""
    kept = df.drop("decoded")
    at = kept.columns.index(ids)
    shared = df.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pc.fill_null(batch.column(at), [])
            flat, ends = rows.flatten().to_numpy(), np.cumsum(pc.list_value_length(rows).to_numpy())
            texts = [shared.value.decode(part) for part in np.split(flat, ends[:-1])] if len(rows) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, with_fields(kept, decoded=BinaryType()))


def run_document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoder = Encoder(read_ranks(path))
    encoded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), encoder)
    return decode(encoded.drop("text"), encoder).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
