"""Token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer cuts a text into the pieces with the highest sum of scores. An
Aho-Corasick automaton gives every piece that ends at each character, and dynamic
programming carries two numbers per position: the best score so far and how many tokens
reach it. Ties follow the tokenizer: of equal scores, the path whose last piece
starts first wins. A character that no piece covers alone may stand as an unknown one at
the lowest score less 10, and counts as its UTF-8 bytes (byte fallback).

Blanks become ``▁`` and one is put before the text. No piece runs on into a
``▁`` or over a character that is in no piece, so each stretch up to there is counted
alone and remembered, up to ``REMEMBERED`` of them in a Python worker. Scores are summed
exactly, where the tokenizer rounds its sum over a whole text to 32 bits.

Null and empty texts have 0 tokens; repeated rows get equal counts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from catalog_engine.llm.tables import read_table, with_fields

VOCABULARY_FILE = "piece_bpe_32k.model"
REMEMBERED = 700_000
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Model files give pieces without a rank a score below this; they get the lowest score of the others.
UNRANKED = -1e8


class Vocabulary(NamedTuple):
    scores: dict[str, float]
    has_bytes: bool


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and scores of a SentencePiece model file, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    lowest = min((score for score in scores.values() if score > UNRANKED), default=0.0)
    return Vocabulary({piece: max(score, lowest) for piece, score in scores.items()}, any(map(model.is_byte, ids)))


class Counter:
    """Counts tokens of texts; made once in each task from the vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.has_bytes = vocabulary.has_bytes
        self.unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        joined = any(SPACE in piece.lstrip(SPACE) for piece in vocabulary.scores)
        line = "" if any("\n" in piece for piece in vocabulary.scores) else "\n"
        self.split = (lambda text: [text]) if joined else re.compile(f"{SPACE}*[^{SPACE}{line}]+|{line or SPACE}|{SPACE}+").findall
        self.known: dict[str, int] = {}

    def best(self, text: str) -> int:
        """Number of tokens on the best path through one stretch."""
        score, count = [0.0] + [None] * len(text), [0] * (len(text) + 1)
        alone = [False] * len(text)
        matches: list[list[tuple[int, float]]] = [[] for _ in text]
        for last, (size, value) in self.pieces.iter(text):
            matches[last].append((size, value))
            alone[last] |= size == 1
        for last, found in enumerate(matches):
            most, tokens = None, 0
            for size, value in found:  # longest first, so the earliest start wins a tie
                total = score[last + 1 - size] + value
                if most is None or total > most:
                    most, tokens = total, count[last + 1 - size] + 1
            if not alone[last] and (most is None or score[last] + self.unknown > most):
                most = score[last] + self.unknown
                tokens = count[last] + (len(text[last].encode("utf-8", "replace")) if self.has_bytes else 1)
            score[last + 1], count[last + 1] = most, tokens
        return count[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.split(SPACE + text.replace(" ", SPACE))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for part in set(parts).difference(self.known):
            self.known[part] = self.best(part)
        return sum(map(self.known.__getitem__, parts))


def count_tokens(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens`` of each text; a column of that name is replaced."""
    kept = df.drop("n_tokens")
    at = kept.columns.index(text)
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, "n_tokens"])

    return kept.mapInArrow(run, with_fields(kept, n_tokens=LongType()))


def run_document_unigram_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document under the unigram reading of the piece vocabulary."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
