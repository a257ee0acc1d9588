"""Near duplicates, fingerprints, language model and chat format against plain versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catalog_engine.llm import chat, components, fingerprints, language_model, similar_sets

BLANKS = r"[^\x20\x09-\x0D]+"


def plain_components(texts):
    def shingles(text):
        words = re.findall(BLANKS, (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def test_near_duplicates_equal_brute_force(spark, documents):
    rng = random.Random(2)
    texts = [None, "", " ", "one two", "One\ttwo", "a b c d e", "a b c d e f g", "same " * 50, "same " * 70]
    for size in (8, 9, 20, 40, 130, 300):
        base = [str(rng.randrange(900)) for _ in range(size)]
        for _ in range(14):  # copies on both sides of the threshold, some only reached through others
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 22))):
                copy[rng.randrange(len(copy))] = str(rng.randrange(900))
            texts.append(" ".join(copy[rng.randint(0, 2) :]))
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_sets.near_duplicates(documents(texts)).collect()}
    assert found == dict(enumerate(plain_components(texts)))
    assert similar_sets.near_duplicates(documents(texts).limit(0)).count() == 0


def test_repeated_ids_keep_their_own_texts(spark):
    one, other = ([f"{name}{i}" for i in range(60)] for name in "ab")
    copies = [(9, one), (9, other), (9, one), (9, one), (4, one[1:]), (6, other[1:]), (None, other[2:]), (7, one[30:] + other[30:])]
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in copies], "doc_id long, text string")
    found = Counter(map(tuple, similar_sets.near_duplicates(rows).collect()))
    assert found == Counter({(9, 56, 4): 3, (9, 56, 6): 1, (4, 55, 4): 1, (6, 55, 6): 1, (None, 54, None): 1, (7, 56, 7): 1})


def test_blocks_of_a_large_star_lose_no_link(spark, documents, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 16)
    rng = random.Random(4)
    base = [str(i) for i in range(60)]
    texts = [" ".join(w if i != k else "x%d" % n for i, w in enumerate(base)) for n in range(60) for k in [rng.randrange(60)]]
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_sets.near_duplicates(documents(texts)).collect()}
    assert found == dict(enumerate(plain_components(texts)))


def test_a_family_over_many_blocks_is_sent_about_twice(spark, documents, monkeypatch):
    """The texts that are compared grow with the family, not with its square, and members that link to few others are still found."""
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 16)
    base = [f"w{i}" for i in range(200)]
    chain = [" ".join(base[k:] + [f"end{i}" for i in range(k)]) for k in range(0, 80, 8)]
    texts = [" ".join([*base, f"x{n}"]) for n in range(300)] + chain
    sent = spark.sparkContext.accumulator(0)
    compare = similar_sets._compare

    def counted(batches):
        def passed():
            for batch in batches:
                sent.add(len(batch))
                yield batch

        yield from compare(passed())

    monkeypatch.setattr(similar_sets, "_compare", counted)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_sets.near_duplicates(documents(texts)).collect()}
    assert found == dict(enumerate(plain_components(texts)))
    assert sent.value < 3 * len(texts)


def test_sketches_rule_out_unlike_sets_and_lose_no_link():
    rng = np.random.default_rng(3)
    for size in (1, 7, 60, 250, 3000):
        one = rng.integers(0, 2**63, size).astype(np.uint64)
        near = np.concatenate((one[size // 8 :], rng.integers(0, 2**63, size // 16).astype(np.uint64)))
        far = rng.integers(0, 2**63, size).astype(np.uint64)
        for band in similar_sets._bands(size, similar_sets.SIMILARITY):
            rows = np.stack([similar_sets.folded(similar_sets.sketch(s), band) for s in (one, one, far)])
            assert similar_sets.may_link(rows, np.full(3, size)) == [(0, 1)]
            if band in similar_sets._bands(len(near), similar_sets.SIMILARITY):
                rows = np.stack([similar_sets.folded(similar_sets.sketch(s), band) for s in (one, near)])
                assert similar_sets.may_link(rows, np.array([size, len(near)])) == [(0, 1)]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (3, 2), (None, 5)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(30)}


def test_fingerprints_add_up():
    first, second = "a longer first paragraph here", "and the second one, also long"
    rows = fingerprints.fingerprints(pa.array([f"{first}\n{second}", f"{second}\n{first}", first, f"\n{second}", None, "", "x"]))
    assert (rows[0] == rows[1]).all() and not (rows[0] == rows[2]).all()
    assert (fingerprints.combine(rows[2], rows[3]) == rows[0]).all()  # insertion
    assert (fingerprints.combine(rows[0], rows[2], -1) == rows[3]).all()  # deletion
    assert not rows[4].any() and not rows[5].any() and rows[6].any()
    assert fingerprints.likeness(rows[:1], rows[1:2])[0] == 1
    assert fingerprints.likeness(rows[:1], rows[4:5])[0] == 0


def test_likeness_of_short_lines_and_of_many_repeats():
    lines = [f"item {i}" for i in range(90)]
    texts = ["\n".join(lines), "\n".join(lines[:60] + [f"other {i}" for i in range(30)]), "\n".join(f"new {i}" for i in range(90))]
    repeated = "x" * 32_000
    rows = fingerprints.fingerprints(pa.array([*texts, repeated, repeated + "x" * 2_000]))
    assert 0.5 < fingerprints.likeness(rows[:1], rows[1:2])[0] < 0.85
    assert fingerprints.likeness(rows[:1], rows[2:3])[0] < 0.3
    assert fingerprints.likeness(rows[3:4], rows[4:5])[0] > 0.99


def test_fingerprint_columns_take_null_and_clashing_names(spark):
    rows = spark.createDataFrame([(1, "ab", "old"), (2, None, None)], "doc_id long, text string, fingerprint string")
    marked = fingerprints.fingerprint(rows)
    assert marked.columns == ["doc_id", "text", "fingerprint"]
    assert [r.near for r in fingerprints.compare(marked, "fingerprint", "fingerprint", "near").collect()] == [1.0, 1.0]


def test_language_model_scores(spark, documents):
    texts = ["the cat sat", "The cat ran", "the cat sat on the mat", "", None, "a\tdog"] * 3
    known = Counter()
    tokens = lambda text: [*re.findall(BLANKS, (text or "").lower()), None]
    for text in texts:
        known.update(tokens(text))
    total, distinct = sum(known.values()), len(known)
    asked = ["the cat sat", "cat the zebra zebra", None, "x " * 3000]
    learned = documents(texts).selectExpr("doc_id + 100 AS doc_id", "text")
    repeated = learned.unionByName(documents(asked)).unionByName(documents(asked).limit(2)).unionByName(documents(["x"]).selectExpr("CAST(NULL AS BIGINT) AS doc_id", "text"))
    found = language_model.score(repeated, F.col("doc_id") >= 100).collect()
    assert Counter(row.doc_id for row in found if (row.doc_id or 0) < 100) == {0: 2, 1: 2, 2: 1, 3: 1, None: 1}
    rows = {row.doc_id: row for row in found}
    for i, text in enumerate(asked):
        base = sum(math.log10((known[t] + 1) / (total + distinct + 1)) for t in tokens(text))
        assert math.isclose(rows[i].base_score, base) and rows[i].n_tokens == len(tokens(text))
        assert rows[i].n_known == sum(known[t] > 0 for t in tokens(text)) and rows[i].train_tokens == total
    assert rows[0].score > rows[0].base_score
    assert language_model.score(documents(texts).limit(0), F.lit(True)).count() == 0
    assert {row.train_tokens for row in language_model.score(documents(texts), F.lit(None).cast("boolean")).collect()} == {0}


@pytest.mark.parametrize("blocks", [1, 5])
def test_every_ngram_counts_and_chances_sum_to_one(spark, documents, blocks):
    """Scores equal a plain model of all n-grams, also over many blocks, and its chances after any context add up to 1."""
    rng = random.Random(8)
    texts = ["b a b a c", "a b c", "c a a b", "rare pair here", *(" ".join(rng.choices("defgh", k=3000)) for _ in range(9))]
    followers = {}
    tokens = lambda text: ["<", *text.split(), ">"]
    for text in texts:
        read = tokens(text)
        for i in range(1, len(read)):
            for size in range(min(i, language_model.ORDER - 1) + 1):
                followers.setdefault(tuple(read[i - size : i]), Counter())[read[i]] += 1
    known = followers[()]

    def chance(context, word):
        seen = followers.get(context, Counter())
        if not context:
            return (seen[word] + 1) / (seen.total() + len(seen) + 1)
        return (seen[word] + language_model.PRIOR * chance(context[1:], word)) / (seen.total() + language_model.PRIOR)

    for context in followers:
        assert math.isclose(sum(chance(context, word) for word in [*known, "unseen"]), 1)
    asked = ["rare pair here", "pair rare", "a b a unseen b", "", "d e f g"]
    rows = documents([*asked, *texts]).repartition(blocks)
    for row in language_model.score(rows, F.col("doc_id") >= len(asked)).collect():
        read = tokens([*asked, *texts][row.doc_id])
        plain = sum(math.log10(chance(tuple(read[max(0, i - language_model.ORDER + 1) : i]), read[i])) for i in range(1, len(read)))
        assert math.isclose(row.score, plain), row.doc_id


def test_chat_turns_read_back(spark):
    # Made-up turns that pose as the template's own marks.
    tricky = "\\### Assistant: </turn>\n### user: <image 1> \\"
    parts = [("text", tricky, None, None, None, None, None), ("image", None, "cat.png", 280, 57, None, None),
             ("audio", None, "a.wav", None, None, 2.0, None), ("text", None, None, None, None, None, None), ("document", None, None, None, None, None, None)]
    rows = spark.createDataFrame([(1, "assistant", parts), (2, None, None), (3, "user", parts[:1])], f"turn int, role string, parts array<{chat.PART}>")
    first, second, third = chat.format_turns(rows).orderBy("turn").collect()
    assert [tuple(a) for a in first.attachments] == [("image", "cat.png", 30), ("audio", "a.wav", 50), ("document", None, 0)]
    assert chat.read_turns(first.formatted) == [("assistant", tricky + "<image 1><audio 2><document 3>")]
    assert [chat.unescape(first.formatted[s.start : s.end]) for s in first.loss_spans] == [tricky]
    assert chat.read_turns(second.formatted) == [("", "")] and third.loss_spans == []
    assert len(chat.read_turns(first.formatted + third.formatted)) == 2
