"""Document fingerprints that add up: a homomorphic multiset hash of a text's paragraphs.

Each paragraph (a line) is hashed into a wide vector and a document's fingerprint is the sum
of its paragraphs' vectors. The order of paragraphs does not matter, and adding or
subtracting a paragraph's own fingerprint inserts or deletes it without reading the rest.

The vector has two parts. ``IDENTITY`` lanes hold random numbers drawn from the whole paragraph,
summed modulo 2**64: equal sums mean equal multisets of paragraphs. ``PROFILE`` lanes, summed
modulo 2**32, count the paragraph's runs of 16 bytes, each as +1 or -1 in a lane of its
own choice, so that the cosine of two sums estimates how much text two documents share. A
shorter paragraph counts as one run. No text is long enough for a lane to overflow.

Null and empty texts have no paragraphs and an all-zero fingerprint. Equal texts have equal
fingerprints, in whichever row they stand.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType

from catalog_engine.llm.tables import with_fields
from catalog_engine.llm.words import blocks, mix, text_bytes

IDENTITY, PROFILE = 16, 256
_RUN = 16
_WIDTH = IDENTITY * 8 + PROFILE * 4
_BYTE = np.random.default_rng(16).integers(0, 2**64, 256, dtype=np.uint64, endpoint=False)
_LANE = np.random.default_rng(17).integers(0, 2**64, IDENTITY, dtype=np.uint64, endpoint=False)
_BASE = 0xD6E8FEB86659FD93


def _runs(part: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes from each position on, by doubling the length four times."""
    hashes, size = _BYTE[part], 1
    while size < _RUN:
        hashes = hashes[:-size] * np.uint64(pow(_BASE, size, 2**64)) + hashes[size:]
        size *= 2
    return mix(hashes)


def _profile(hashes: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """Profile lanes of ``count`` texts from the hashes of their runs."""
    sign = 1 - 2 * ((hashes >> np.uint64(40)) & np.uint64(1)).astype(np.int64)
    lane = (hashes % np.uint64(PROFILE)).astype(np.int64)
    return np.bincount(row * PROFILE + lane, weights=sign, minlength=count * PROFILE).astype(np.int64)


def fingerprints(column: pa.Array) -> np.ndarray:
    """One fingerprint per text, as a row of ``_WIDTH`` bytes: the identity lanes, then the profile."""
    raw, offsets = text_bytes(column)
    out = np.zeros((len(column), _WIDTH), np.uint8)
    for first, last in blocks(offsets):
        part, begin = raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        count = last - first
        owner = np.repeat(np.arange(count), np.diff(begin))
        # Lines: a new one starts at each text and after each line feed.
        new = np.zeros(len(part), bool)
        new[begin[:-1][np.diff(begin) > 0]] = True
        new[1:] |= part[:-1] == 10
        feed = part == 10
        line = np.cumsum(new) + np.cumsum(feed)  # a line feed is in no run
        profile = np.zeros(count * PROFILE, np.int64)
        if len(part) >= _RUN:
            whole = line[: 1 - _RUN] == line[_RUN - 1 :]
            profile += _profile(_runs(part)[whole], owner[: 1 - _RUN][whole], count)
        starts = np.flatnonzero(new)
        if len(starts):
            sizes = np.diff(np.append(starts, len(part)))
            # Polynomial of each line, by position within it; line feeds count 0 there.
            place = np.arange(len(part)) - np.repeat(starts, sizes)
            powers = np.full(int(sizes.max()), _BASE, np.uint64)
            powers[0] = 1
            sums = np.add.reduceat(np.where(feed, np.uint64(0), _BYTE[part]) * np.multiply.accumulate(powers)[place], starts)
            feeds = np.add.reduceat(feed.astype(np.uint64), starts)[:, None]
            filled = (sizes.astype(np.uint64)[:, None] > feeds).astype(np.uint64)
            length = sizes - feeds[:, 0].astype(np.int64)
            short = (length > 0) & (length < _RUN)
            profile += _profile(mix(sums[short]), owner[starts][short], count)
            # An empty line is a paragraph too: each line feed adds the same vector.
            lanes = filled * mix(mix(sums)[:, None] ^ _LANE) + feeds * _LANE
            texts = owner[starts]
            edge = np.flatnonzero(np.append(True, np.diff(texts) > 0))
            out[first:last][texts[edge], : IDENTITY * 8] = np.add.reduceat(lanes, edge, axis=0).view(np.uint8)
        out[first:last, IDENTITY * 8 :] = profile.astype(np.uint32).reshape(count, -1).view(np.uint8)
    return out


def combine(one: np.ndarray, other: np.ndarray, sign: int = 1) -> np.ndarray:
    """Fingerprints of ``one`` with the paragraphs of ``other`` inserted (``sign`` 1) or deleted (-1)."""
    one, other = np.ascontiguousarray(one), np.ascontiguousarray(other)
    cut = IDENTITY * 8
    wide = [np.ascontiguousarray(x[..., :cut]).view(np.uint64) for x in (one, other)]
    narrow = [np.ascontiguousarray(x[..., cut:]).view(np.uint32) for x in (one, other)]
    add = np.add if sign > 0 else np.subtract
    return np.concatenate([add(*wide).view(np.uint8), add(*narrow).view(np.uint8)], axis=-1)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How much text each pair of fingerprints shares, 0 to 1; equal fingerprints give 1."""
    a, b = (np.ascontiguousarray(x[:, IDENTITY * 8 :]).view(np.int32).astype(np.float64) for x in (one, other))
    size = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = np.clip((a * b).sum(axis=1) / np.where(size > 0, size, 1), 0, 1)
    return np.where((one == other).all(axis=1), 1.0, cosine)


def as_text(rows: np.ndarray) -> list[str]:
    return [base64.b64encode(row).decode() for row in rows]


def fingerprint(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the ``fingerprint`` of each text in base64; a column of that name is replaced."""
    kept = df.drop("fingerprint")
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(as_text(fingerprints(batch.column(at))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "fingerprint"])

    return kept.mapInArrow(run, with_fields(kept, fingerprint=StringType()))


def compare(df: DataFrame, one: str, other: str, to: str) -> DataFrame:
    """``df`` with column ``to``: the likeness of two columns of fingerprints; null where either is."""
    kept = df.drop(to)
    places = [kept.columns.index(one), kept.columns.index(other)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [batch.column(i).to_pylist() for i in places]
            known = np.array([None not in pair for pair in zip(*pairs)], bool)
            rows = [np.frombuffer(b"".join(base64.b64decode(x) if k else bytes(_WIDTH) for x, k in zip(side, known)),
                                  np.uint8).reshape(-1, _WIDTH) for side in pairs]
            found = pa.array(likeness(*rows), mask=~known)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, to])

    return kept.mapInArrow(run, with_fields(kept, **{to: DoubleType()}))
