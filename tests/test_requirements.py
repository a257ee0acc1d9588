"""Prerequisite parsing against hand-traced cases and structural properties."""

import pytest
from pyspark.sql import functions as F

from catalog_engine.operators import requirements as R
from tests.requirement_cases import CASES, DEPARTMENTS


@pytest.fixture(scope="module")
def parsed(spark):
    categories = spark.createDataFrame(DEPARTMENTS, "ord INT, long_s STRING, short STRING, alt STRING")
    prereqs = spark.createDataFrame([(i, t, True) for i, (t, _) in enumerate(CASES)],
                                    "id BIGINT, prereq STRING, flag BOOLEAN")
    codes = spark.createDataFrame([(10 * i, i, f"math {i}", "math", str(i)) for i in range(len(CASES))],
                                  "course_code_id BIGINT, id BIGINT, full_code STRING, code1 STRING, code2 STRING")
    texts = R.texts_with_home(prereqs, codes)
    leaves = R.leaves(texts, categories).cache()
    return texts, leaves


def test_hand_traced_renderings(parsed):
    texts, leaves = parsed
    got = {r.id: r.requirement for r in R.render_requirements(texts, leaves).collect()}
    wrong = [(t, got[i], want) for i, (t, want) in enumerate(CASES) if got[i] != want]
    assert not wrong, wrong


def test_edges_list_every_leaf_in_order(parsed):
    _, leaves = parsed
    edges = R.prereq_edges(leaves)
    assert edges.count() == leaves.count()
    ranged = {r.leaf_pos: r.code2 for r in edges.where(F.col("prereq") == "1a-1c").collect()}
    assert ranged == {1: "1a", 2: "1b", 3: "1c"}


def test_evaluation_follows_and_or(spark, parsed):
    texts, leaves = parsed
    idx = [t for t, _ in CASES].index("53 or 54 and 55")
    case = leaves.where(F.col("id") == idx)

    def met(done):
        valued = case.withColumn("met", F.col("code2").isin(done))
        return R.evaluate(valued, ["id", "tkey"]).first().met

    assert met(["53", "55"]) is True
    assert met(["54", "55"]) is True
    assert met(["53", "54"]) is False


def test_carry_department_fills_bare_numbers(spark):
    categories = spark.createDataFrame(DEPARTMENTS, "ord INT, long_s STRING, short STRING, alt STRING")
    prereqs = spark.createDataFrame([(1, "physics 1, 2, and 3", True)], "id BIGINT, prereq STRING, flag BOOLEAN")
    codes = spark.createDataFrame([(1, 1, "math 1", "math", "1")],
                                  "course_code_id BIGINT, id BIGINT, full_code STRING, code1 STRING, code2 STRING")
    leaves = R.leaves(R.texts_with_home(prereqs, codes), categories)
    carried = {r.code2: r.dept for r in R.carry_department(leaves).collect()}
    assert carried == {"1": "physics", "2": "physics", "3": "physics"}


def test_expand_ranges_shapes(spark):
    rows = [(1, "math 1a-1c."), (2, "10-12"), (3, "1c-1a"), (4, "see 61a-61b, or 1a-1c")]
    texts = spark.createDataFrame(rows, "id BIGINT, prereq STRING")
    got = {}
    for r in R.expand_ranges(texts).collect():
        got.setdefault(r.id, []).append((r.member_pos, r.member))
    assert got == {1: [(1, "1a"), (2, "1b"), (3, "1c")], 4: [(1, "61a"), (2, "61b")]}


def test_resolution_prefers_two_words(spark):
    categories = spark.createDataFrame(DEPARTMENTS, "ord INT, long_s STRING, short STRING, alt STRING")
    texts = spark.createDataFrame(
        [(1, "Integrative\u00a0Biology 1a, or (CS 61a-61b)", "math"), (2, "10 units/ 53.", "math"), (3, None, None)],
        "id BIGINT, prereq STRING, home STRING")
    rows = R.token_departments(texts, categories).orderBy("id", "word_pos").collect()
    assert [(r.id, r.word_pos, r.token, r.two, r.one, r.short) for r in rows] == [
        (1, 3, "1a", "integrative biology", "biology", "integbi"),
        (1, 6, "61a-61b", "or cs", "cs", "compsci"),
        (2, 4, "53", "units /", "/", "math")]


def test_pruned_requirements_keep_only_real_groups(spark):
    categories = spark.createDataFrame(DEPARTMENTS, "ord INT, long_s STRING, short STRING, alt STRING")
    # Made-up prerequisite texts.
    texts = spark.createDataFrame([(1, "math 1", "math"), (2, "math 1 and math 2 or math 3; consent of instructor", "math")],
                                  "id BIGINT, prereq STRING, home STRING")
    rows = R.prune_requirements(R.leaves(texts, categories)).orderBy("id", "code2").collect()
    assert [(r.id, r.code2, r.path, r.ops) for r in rows] == [
        (1, "1", [], []), (2, "1", [1], ["and"]), (2, "2", [2, 1], ["and", "or"]), (2, "3", [2, 2], ["and", "or"])]


def test_unresolved_words_are_counted_per_word(spark):
    categories = spark.createDataFrame(DEPARTMENTS, "ord INT, long_s STRING, short STRING, alt STRING")
    # Made-up prerequisite texts: "astro" and "calculus" name no department.
    prereqs = spark.createDataFrame(
        [(1, "astro 7a and physics 7b", True), (2, "calculus 1a; astro 10", True), (3, "53 or 54", True),
         (4, "calculus 1b", True)],
        "id BIGINT, prereq STRING, flag BOOLEAN")
    codes = spark.createDataFrame([(10 * i, i, f"math {i}", "math", str(i)) for i in range(1, 5)],
                                  "course_code_id BIGINT, id BIGINT, full_code STRING, code1 STRING, code2 STRING")
    got = {r.word: (r.n_leaves, r.n_courses) for r in
           R.unresolved_department_words(R.texts_with_home(prereqs, codes), categories).collect()}
    assert got == {"astro": (2, 2), "calculus": (2, 2)}


def test_parse_coverage_counts_texts_with_a_course(spark):
    categories = spark.createDataFrame(DEPARTMENTS, "ord INT, long_s STRING, short STRING, alt STRING")
    # Made-up prerequisite texts: two name a course, two name none.
    prereqs = spark.createDataFrame(
        [(1, "53 and 54", True), (1, "53 and 54", True), (2, "consent of instructor", True),
         (3, "physics 7a", True), (4, "none", True)],
        "id BIGINT, prereq STRING, flag BOOLEAN")
    codes = spark.createDataFrame(
        [(10, 1, "math 1", "math", "1"), (20, 2, "math 2", "math", "2"),
         (30, 3, "physics 3", "physics", "3"), (40, 4, "physics 4", "physics", "4")],
        "course_code_id BIGINT, id BIGINT, full_code STRING, code1 STRING, code2 STRING")
    texts = R.pending_prereqs(prereqs, codes)
    got = {r.home: (r.n_texts, r.n_parsed, r.share_parsed)
           for r in R.parse_coverage(texts, R.leaves(texts, categories)).collect()}
    assert got == {"math": (2, 1, 0.5), "physics": (2, 1, 0.5)}
