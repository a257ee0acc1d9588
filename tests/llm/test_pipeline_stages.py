"""Stages of the corpus pipeline on small rows that the tests build."""

import time

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
EN = "the cat sat on the mat and then it went out of the house with the other cats"
DE = "die Katze saß auf der Matte und dann ging sie mit den anderen Katzen aus dem Haus"


def test_missing_languages_are_named(spark):
    rows = [(1, EN, "en", "a", 1), (2, DE, "de", "a", 1), (3, DE + " heraus", None, "a", 1), (4, "12 !", None, "a", 1)]
    kept = corpus_pipeline.keep_identified(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert {row.doc_id: row.lang for row in kept.collect()} == {1: "en", 2: "de", 3: "de"}


def test_no_text_is_lost_for_its_id(spark):
    rows = [(1, EN, "en", "a", 1), (2, EN, "en", "a", 1), (3, EN, "en", "a", 1), (3, DE, "de", "a", 1), (3, DE, "de", "a", 1), (None, "no id", "en", "a", 1)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted((row.doc_id or 0, row.text) for row in kept.collect()) == [(0, "no id"), (1, EN), (3, DE), (3, EN)]


def test_every_labelled_document_teaches_its_language(spark):
    common = spark.range(40_000).selectExpr("id AS doc_id", "'the cat' AS text", "'en' AS lang", "'a' AS source", "7L AS n_chars")
    rare = [(50_000 + i, 3 * f"{letter}{letter}q ", lang, "a", 12) for i, letter in enumerate("bdfgjklmnp") for lang in (f"x{letter}", None)]
    kept = corpus_pipeline.keep_identified(spark, common.unionByName(spark.createDataFrame(rare, COLUMNS)), "")
    assert {(row.doc_id, row.lang) for row in kept.where("doc_id >= 50000").collect()} == {(row[0], row[2]) for row in rare if row[2]}


def test_no_stage_leaves_shuffle_files(spark, tmp_path, monkeypatch):
    """Disk for a whole run is that of its largest stage."""
    shuffles = lambda: spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").count("shuffle_")
    spark.range(1000).selectExpr("id AS doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("spread", lambda spark, docs, folder: docs.repartition(8, "doc_id"))] * 3)
    before = shuffles()
    kept = corpus_pipeline.run(spark, str(tmp_path))
    deadline = time.monotonic() + 20  # files go shortly after the write
    while shuffles() > before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert shuffles() <= before
    assert kept.count() == 1000
