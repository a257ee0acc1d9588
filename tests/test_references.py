"""Course references, suggestions for missing codes, and pages saved as files, on rows that the tests build."""

import random
import re

from catalog_engine.operators import references, requirements
from catalog_engine.sources import pages

CATEGORIES = [(1, "Earth and Planetary  Science", "earth sci", "eps"), (2, "science", "sci", None), (3, "eps", "late", "l/s"), (4, "mathematics", "math", None)]
CODES = [(1, 10, "sci", "50"), (2, 11, "Earth Sci ", "50"), (3, 12, "earth sci", "50"), (4, 12, "earth sci", "1a"), (5, 13, "math", "1b"), (6, 14, "math", "53"), (7, 14, "math", "53")]
TEXTS = [(14, "Earth and planetary science 50, or science 50 (53)"), (14, "eps 1a-1c, l/s 7 and 3 units"), (99, "7"), (14, None), (14, "")]


def found(spark):
    categories = spark.createDataFrame(CATEGORIES, "ord INT, long_s STRING, short STRING, alt STRING")
    codes = spark.createDataFrame([(k, i, f"{d} {n}", d, n) for k, i, d, n in CODES], "course_code_id BIGINT, id BIGINT, full_code STRING, code1 STRING, code2 STRING")
    texts = requirements.texts_with_home(spark.createDataFrame(TEXTS * 2, "id BIGINT, prereq STRING"), codes)
    return references.course_references(texts, codes, categories), codes


def test_references_take_the_longest_name(spark):
    rows, _ = found(spark)
    assert sorted((r.id, r.word_pos, r.token, r.name, r.short, r.ids) for r in rows.collect()) == [
        (14, 2, "1a-1c", "eps", "earth sci", [12]),
        (14, 5, "50", "earth and planetary science", "earth sci", [11, 12]),
        (14, 6, "7", "l / s", "late", []),
        (14, 8, "50", "science", "sci", [10]),
        (14, 9, "53", None, "math", [14]),
        (99, 1, "7", None, None, []),
    ]


def test_words_before_tokens_are_looked_up_without_the_texts(spark):
    text = found(spark)[0]._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[before#\d+\]", text) and not re.search(r"Aggregate \[id#\d+L?, prereq#\d+, home", text)


def test_names_are_looked_up_by_the_number_of_a_text(spark):
    text = found(spark)[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "before#" in text and not [line for line in text.splitlines() if "before#" in line and "prereq#" in line]


def test_texts_without_an_id_and_repeated_ones_are_kept_apart(spark):
    texts = spark.createDataFrame([(None, "math 53", None)] * 2 + [(1, "53, 1b", "math"), (1, "7", None)], "id BIGINT, prereq STRING, home STRING")
    codes = spark.createDataFrame([(i, d, n) for _, i, d, n in CODES], "id BIGINT, code1 STRING, code2 STRING")
    rows = references.course_references(texts, codes, spark.createDataFrame(CATEGORIES, "ord INT, long_s STRING, short STRING, alt STRING"))
    assert sorted((r.prereq, r.word_pos, r.id, r.short, r.ids) for r in rows.collect()) == [
        ("53, 1b", 1, 1, "math", [14]), ("53, 1b", 2, 1, "math", [13]), ("7", 1, 1, None, []), *[("math 53", 2, None, "math", [14])] * 2]


def test_missing_codes_get_near_ones(spark):
    rows, codes = found(spark)
    assert references.code_suggestions(rows, codes).collect() == [("late 7", 1, [])]
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("aab é") for _ in range(rng.randint(0, 4))) for _ in range(150)})
    table = spark.createDataFrame([(w,) for w in words], "code STRING")

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    assert {(r.code, r.near) for r in references.one_edit_apart(table, table).collect()} == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_saved_pages_are_read_whole(spark, tmp_path):
    texts = {"1.html": "<p>\r\n\r\n é </p>\n", "22.html": "", "x3.html": "odd name", "4.txt": "no page"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    rows = {(r.page_id, r.html, r.n_bytes) for r in pages.saved_pages(spark, str(tmp_path)).collect()}
    assert rows == {(1, texts["1.html"], len(texts["1.html"].encode())), (22, "", 0), (None, "odd name", 8)}
