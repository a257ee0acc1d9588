"""Courses stored twice, against SQL and against all pairs."""

import random
import re

import pytest

from catalog_engine.operators import duplicates
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_duplicates_match_sql(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(duplicates.run_duplicate_courses(spark, folder), folder, duplicates.DUPLICATE_COURSES_SQL)


@pytest.mark.parametrize("many", [5, duplicates.MANY])
@pytest.mark.parametrize("least", [0.3, 0.5, 1.0])
def test_a_code_that_many_courses_share(spark, least, many):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("a b c d e f g h i J".split(), weights=range(1, 11), k=rng.randint(0, 7))) for _ in range(70)] + [None, " "]
    codes = [(rng.choice(["x 1", "x 1", "x 2", None]), i) for i in [*range(80)] * 2]
    words = [set((t or "").lower().split(" ")) - {""} for t in texts]
    held = [{c for c, k in codes if k == i and c} for i in range(len(texts))]
    want = {(i, j): len(words[i] & words[j]) / len(words[i] | words[j]) for j in range(len(texts)) for i in range(j) if held[i] & held[j] and words[i] | words[j]}
    found = duplicates.duplicate_courses(
        spark.createDataFrame(list(enumerate(texts)), "id BIGINT, description STRING"), spark.createDataFrame(codes, "full_code STRING, id BIGINT"), least, many)
    got = [tuple(r) for r in found.collect()]
    assert sorted(got) == sorted((i, j, s) for (i, j), s in want.items() if s >= least) and got


def test_texts_are_sent_to_their_codes_once(spark):
    courses = spark.createDataFrame([(1, "a b"), (2, "b A"), (3, None), (4, " "), (None, "a b")], "id BIGINT, description STRING")
    codes = spark.createDataFrame([("x 1", i) for i in (1, 2, 2, 3, 4, 9, None)], "full_code STRING, id BIGINT")
    found = duplicates.duplicate_courses(courses.union(courses), codes)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1.0)]
    assert re.search(r"ReusedExchange.* Exchange hashpartitioning\(full_code#\d+, word#", found._jdf.queryExecution().executedPlan().toString())
