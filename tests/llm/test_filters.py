"""Language, quality, secrets and benchmark leaks on small rows that the tests build."""

import math
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from catalog_engine.llm import decontaminate, language_id, quality, secret_scan
from catalog_engine.llm.trigram_queries import trigram_query

EN = "the cat sat on the mat and then it went out of the house with the other cats "
DE = "die Katze saß auf der Matte und dann ging sie mit den anderen Katzen aus dem Haus "


def test_languages_of_odd_texts(spark):
    labelled = spark.createDataFrame([(EN, "en"), (DE, "de"), (None, "fr"), ("x", None)], "text string, lang string")
    prototypes = language_id.fit_prototypes(labelled)
    assert list(prototypes) == ["de", "en"]
    rows = spark.createDataFrame([(1, EN * 900, 5.0), (2, DE, 5.0), (3, None, 5.0), (4, "", 5.0), (5, "12 !", 5.0)],
                                 "doc_id long, text string, score double")  # score: a clashing name
    found = {row.doc_id: row for row in language_id.identify(rows, prototypes).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= row.score <= 1 for row in found.values()) and found[3].score == 0
    assert {row.lang_pred for row in language_id.identify(rows, {}).collect()} == {"und"}


def test_languages_of_held_out_documents(spark, small_dir):
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    found = language_id.run_document_languages(spark, small_dir).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_quality_of_held_out_documents(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.run_document_quality(spark, folder)
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) / (len(good) * len(bad)) > 0.95


def test_quality_without_known_good_texts(spark, tmp_path):
    rows = [(1, EN, 5.0), (2, None, 5.0), (3, "", 5.0), (None, DE * 900, 5.0), (1, EN, 5.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")  # score: a clashing name
    labels = spark.createDataFrame([(1, None), (2, 0), (None, 0)], "doc_id long, quality int")
    for name, docs, known in (("bad", documents, labels), ("none", documents, labels.limit(0)), ("empty", documents.limit(0), labels.limit(0))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        known.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        found = quality.run_document_quality(spark, f"{tmp_path}/{name}").collect()
        assert [row.score for row in found] == [0.5] * docs.count()


def test_trigram_queries():
    assert trigram_query("[0-9a-f]{24,}") is None
    assert trigram_query("ab?c") is None
    assert set(trigram_query("(hello|help)x+")) == {frozenset({"hel", "elp"}), frozenset({"hel", "ell", "llo"})}
    assert set(trigram_query("(?i)(TOKEN|tokens)=")) == {frozenset({"en="}), frozenset({"ns="})}
    assert trigram_query("(?i)(abcd)+[0-9]*efg") == [frozenset({"abc", "bcd", "efg"})]


def test_secrets_with_odd_rows(spark):
    # Made-up credentials for the test.
    key = "AKIA" + "Z9" * 8
    texts = ['secret=token": abcdefgh', f"é {key} and api_key:'abc123'", None, "", "token=abc", "f" * 24 + " PASSWD : zzzzzz", "token=aaaaaa"]
    rows = spark.createDataFrame([(i if i < 6 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = secret_scan.scan(rows).select(
        "text", secret_scan.listed(F.col("secrets")).alias("spans"), secret_scan.redact(F.col("text"), F.col("secrets")).alias("clean")).collect()
    by_text = {row.text: row for row in found}
    assert len(found) == len(texts)
    assert by_text[texts[0]].spans == ""  # a short secret is passed over with all it covers
    assert by_text[texts[1]].spans == "access:2:22,assign:27:42"
    assert by_text[texts[1]].clean == "é [secret] and [secret]'"
    assert by_text[None].clean is None and by_text[texts[4]].clean == "token=abc"
    assert by_text[texts[5]].spans == "hex:0:24,assign:25:40"
    assert by_text["token=aaaaaa"].spans == "assign:0:12"


def test_private_keys_are_redacted_whole(spark):
    # Made-up keys for the test.
    begin, end, line = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "MIIEow+/" * 8
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n"
    body = f"{line}\n{line}\nab12=="
    texts = {
        f"see\n{begin}\n{body}\n{end}\nthe end": "see\n[secret]\nthe end",
        f"{begin}\n{headers}\n{body}\n{end} x": "[secret] x",
        f"{begin}\n{headers}\n{body}\nno last line": "[secret]\nno last line",
        f"{begin}\r\nMIIEow\r\nab==\r\n\r\nmore text - here": "[secret]\r\n\r\nmore text - here",
        f"{begin}\n{line}\ncut off\n{begin}\n{body}\n{end}.": "[secret]\ncut off\n[secret].",
        f'"key": "{begin}\n{body}\n{end}\n"'.replace("\n", "\\n"): '"key": "[secret]\\n"',
        f"-{begin}\n{body}\n{end}\n+none".replace("\n", "\n-"): "-[secret]\n-+none",
        f"{begin} is how a key begins": "[secret] is how a key begins",
        f"{begin}\n{(line + chr(10)) * 20_000}{end}": "[secret]",
        f"{begin}\n{(line + chr(10)) * 20_000}- {'a - b ' * 50_000}": f"[secret]\n- {'a - b ' * 50_000}",
    }
    found = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.text: r.clean for r in found.select("text", secret_scan.redact(F.col("text"), F.col("secrets")).alias("clean")).collect()} == texts


def test_leaks_are_found_whole_and_reworded_and_clean_texts_are_left(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    items = [" ".join(word() for _ in range(30)) + ". " + " ".join(word() for _ in range(4)) + "." for _ in range(8)]
    filler = lambda n: " ".join(word() for _ in range(n))
    reworded = " ".join(w if i % 4 else word() for i, w in enumerate(items[2].split()[:30])) + " " + " ".join(items[2].split()[30:])
    quote = " ".join(items[3].split()[:8])
    texts = [filler(500), f"{filler(300)} {items[1].upper()} {filler(200)}", f"{filler(90)} {reworded} {filler(70)}",
             f"{filler(60)} {quote} {filler(60)}", None, "", items[4]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, " ")], "item_id long, text string")
    latent = decontaminate.fit(documents, benchmark)
    found = {(row.doc_id, row.item_id) for row in decontaminate.find_leaks(documents, latent).collect()}
    assert found == {(1, 1), (2, 2), (6, 4)}
    assert {row.doc_id for row in decontaminate.drop_leaks(documents, latent).collect()} == {0, 3, 4, 5}
    assert decontaminate.find_leaks(documents, decontaminate.fit(documents, benchmark.limit(0))).count() == 0


def test_leaks_are_found_where_their_words_are_common(spark):
    rng = random.Random(6)
    filler = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))
    items = [filler(30) + "." for _ in range(5)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    often = [f"{filler(30)} {items[1]} {filler(30)}" if i % 3 == 0 else filler(90) for i in range(60)]
    for texts, leaks in ((often, {(i, 1) for i in range(0, 60, 3)}), ([f"{filler(20)} {items[2]} {filler(9)}"], {(0, 2)}), ([items[3]] * 3, {(0, 3), (1, 3), (2, 3)})):
        documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = decontaminate.find_leaks(documents, decontaminate.fit(documents, benchmark)).collect()
        assert {(row.doc_id, row.item_id) for row in found} == leaks


def test_words_are_weighted_by_all_documents(spark):
    documents = spark.createDataFrame([(i, "exam" if i < 9 else "other") for i in range(99)], "doc_id long, text string")
    latent = decontaminate.fit(documents, spark.createDataFrame([(1, "Exam")], "item_id long, text string"))
    # An item of one word is as long as the word's weight.
    assert math.isclose(latent.least[0], decontaminate.LEAST_PART * math.log(100 / 10), rel_tol=1e-5)


def test_directions_come_from_all_documents(spark):
    count, both = 12_000, 0.3
    documents = spark.range(count).selectExpr("id AS doc_id", f"CASE WHEN id < {both * count} THEN 'Exam hall' WHEN id % 3 = 0 THEN 'hall' ELSE 'exam' END AS text")
    latent = decontaminate.fit(documents, spark.createDataFrame([(1, "exam hall")], "item_id long, text string"))
    pairs, hall = int(both * count), sum(i % 3 == 0 for i in range(int(both * count), count))
    exam = count - pairs - hall
    first, second = (next(decontaminate.word_lists(pa.array([w])))[0] for w in ("exam", "hall"))
    places = [int(np.flatnonzero(latent.known == w)[0]) for w in (first, second)]
    weight = np.log([(count + 1) / (pairs + n + 1) for n in (exam, hall)])
    start = weight[:, None] * np.random.default_rng(5).normal(size=(2, decontaminate.DIRECTIONS))[places]
    product = weight[:, None] * (np.array([[pairs + exam, pairs], [pairs, pairs + hall]]) @ start)
    mine = weight[:, None] * start.sum(axis=0)
    whole = np.zeros_like(product)
    whole[places] = product / np.linalg.norm(product) + mine / np.linalg.norm(mine)
    assert np.allclose(latent.places[places], weight[:, None] * np.linalg.qr(whole)[0][places], atol=1e-4)


def test_items_of_common_words_count_only_as_copies(spark):
    rng = random.Random(7)
    common = "the of and to in is was that it for on are as with his they at be this from".split()
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    text = lambda n: " ".join(rng.choice(common) if i % 3 else word() for i in range(n))
    items = [" ".join(rng.choice(common) for _ in range(18)) + ". " + "Is the was that of.", "\u2026", "\u2026 !"]
    texts = [text(400) for _ in range(40)] + [f"{text(50)} {items[0]} {text(50)}", "\u2026 and so on"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_leaks(documents, decontaminate.fit(documents, benchmark)).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(40, 0)}
    none = spark.createDataFrame([], documents.schema)
    assert decontaminate.find_leaks(none, decontaminate.fit(none, benchmark)).count() == 0


def test_reworded_items_share_their_rare_words(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    rare, common = [word() for _ in range(12)], ["the", "of", "and", "to", "in", "is"] * 2
    item = " ".join(w for pair in zip(common, rare) for w in pair) + ". Forty two."
    kept = " ".join(w if i % 3 else word() for i, w in enumerate(rare)) + " so Forty two."  # no common word is left
    lost = " ".join(f"{w} {word()}" for w in common) + ". Forty two."  # no rare word is left
    texts = [f"{' '.join(common)} {word()} {' '.join(common)}" for _ in range(60)] + [f"{' '.join(common[:6])} {kept}", lost]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    latent = decontaminate.fit(documents, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {row.doc_id for row in decontaminate.find_leaks(documents, latent).collect()} == {60}
