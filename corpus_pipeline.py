"""From crawled documents to token ids for training, in five stages.

Each stage is a function of the session, the documents that the stage before kept, and the folder of the
other tables. ``run`` writes what a stage returns to the shared folder and reads it again for the next one,
so a lost executor never sends the work back by more than a stage. The shuffle files of a stage are freed with that.

Documents have columns doc_id, text, lang, source and n_chars. Rows without text leave at
the first stage. All other rows, also those without an id, are kept unless a stage finds a reason not to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm import byte_bpe, decontaminate, language_id, secret_scan, similar_sets
from catalog_engine.llm.tables import read_table, stored


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents that have none given, and drop those whose language cannot be told, as they
    have no letters. Without any labelled document to learn languages from, all stay as they are."""
    prototypes = language_id.fit_prototypes(docs)
    if not prototypes:
        return docs
    found = language_id.identify(docs, prototypes)
    named = found.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return named.where(F.col("lang_pred") != language_id.UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id. Rows without an id stay,
    and so does each text of an id that stands for several."""
    named = docs.where("doc_id IS NOT NULL")
    groups = similar_sets.near_duplicates(named)
    texts = named.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("least"), F.max(F.xxhash64("text")).alias("most"))
    kept = groups.where("component_id = doc_id").select("doc_id").union(texts.where("least < most").select("doc_id"))
    one = named.join(kept.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return one.unionAll(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or reworded."""
    return decontaminate.drop_leaks(docs, decontaminate.fit(docs, read_table(spark, sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret by a mark and count the characters of changed texts anew."""
    found = secret_scan.scan(docs)
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    size = F.when(F.size("secrets") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", size).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, with their number."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    encoded = byte_bpe.encode(docs, byte_bpe.Encoder(byte_bpe.read_ranks(path)))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), drop_shuffles=True)
    return docs
