"""Depth, first terms, missing requirements and the enrolment audit."""

import random

import pytest

from catalog_engine.operators import curriculum
from tests.oracle import assert_same

COURSES = "id BIGINT, fall BOOLEAN, spring BOOLEAN, summer BOOLEAN"
REQUIREMENTS = "id BIGINT, group_no INT, required_id BIGINT, concurrent BOOLEAN"


def depths(ids, edges):
    """Longest chains by plain recursion; None where a chain comes back to a course it has passed."""
    below = {i: {b for a, b in edges if a == i and b in ids} for i in ids}

    def depth(i, path):
        if i in path:
            return None
        found = [depth(j, path | {i}) for j in below[i]]
        return None if None in found else max(found, default=-1) + 1

    return {i: depth(i, frozenset()) for i in ids}


def first_terms(courses, rows, last=60):
    """Terms by playing them out one after the other."""
    taken, groups = {}, {}
    for i, group, required, concurrent in rows:
        groups.setdefault(i, {}).setdefault(group, []).append((required, concurrent))
    for term in range(1, last):
        found = True
        while found:
            found = [i for i, *offered in courses if i not in taken and offered[(term - 1) % 3] and all(
                any(r in taken and (taken[r] < term or c) for r, c in group) for group in groups.get(i, {}).values())]
            taken.update(dict.fromkeys(found, term))
    return {i: taken.get(i) for i, *_ in courses}


def made_curricula():
    rng = random.Random(3)
    for n, m, back in [(8, 8, 0), (14, 18, 1), (14, 30, 4), (5, 0, 0)]:
        courses = [(i, *(rng.choice([True, True, False, None]) for _ in range(3))) for i in range(1, n + 1)]
        rows = []
        for k in range(m):
            low, high = sorted(rng.sample(range(1, n + 3), 2))  # some ids are not stored
            pair = (low, high) if k < back else (high, low)
            rows.append((pair[0], rng.randint(1, 2), pair[1], rng.choice([True, False, None])))
        yield courses, rows + rows[:2]
    yield [(1, True, True, True), (2, True, True, True), (3, True, True, True)], [(1, 1, 2, True), (2, 1, 1, True), (3, 1, 3, True)]


def test_depth_and_first_terms_match_plain_versions(spark):
    for courses, rows in made_curricula():
        stored, needed = spark.createDataFrame(courses, COURSES), spark.createDataFrame(rows, REQUIREMENTS)
        got = {r.id: r.depth for r in curriculum.prerequisite_depth(stored, needed).collect()}
        assert got == depths({c[0] for c in courses}, {(r[0], r[2]) for r in rows})
        got = {r.id: r.term_no for r in curriculum.earliest_term(stored, needed).collect()}
        assert got == first_terms(courses, rows)


@pytest.mark.parametrize("fn,sql", [
    (curriculum.run_missing_requirements, curriculum.MISSING_REQUIREMENTS_SQL),
    (curriculum.run_prerequisite_audit, curriculum.PREREQUISITE_AUDIT_SQL),
], ids=["missing requirements", "audit"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_student_jobs_match_sql(spark, small_dir, odd_dir, fn, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(fn(spark, folder), folder, sql)


def test_audit_of_odd_records(spark):
    codes = spark.createDataFrame([(1, "m", "1"), (1, "n", "1"), (3, "m", "1"), (2, "m", "2"), (4, "m", "4"), (5, None, "5")], "id BIGINT, code1 STRING, code2 STRING")
    needed = spark.createDataFrame([(1, 1, 2, None), (1, 1, 2, False), (4, 1, 9, True), (5, 1, 2, False)], REQUIREMENTS)
    rows = [(1, "M ", "2", "fall 2019", "A"), (1, "m", "1", "spring 2020", "F"), (1, "n", "1", "spring 2020", "A"), (1, "m", "1", "spring 02020", "A"),
            (1, "m", "4", "fall 2021", "A"), (2, "m", "1", "fall 2019", "A"), (2, "m", "2", "fall 2019", "A"), (2, None, "5", "fall 2019", "A"), (2, "m", "1", None, "A"),
            (None, "m", "2", "fall 2019", "A"), (None, "m", "1", "fall 2020", "A")]
    records = spark.createDataFrame([(i, d, n, t, False, g, None) for i, d, n, t, g in rows * 2],
                                    "student_id BIGINT, dept STRING, code2 STRING, term STRING, in_progress BOOLEAN, grade STRING, recorded_at TIMESTAMP")
    audit = curriculum.prerequisite_audit(records, codes, needed)
    assert sorted(tuple(r) for r in audit.collect()) == [(1, 5, 2), (4, 1, 1)]
    # Records are matched by the numbers of their codes, not by the texts.
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "student_id#" in line and "code1#" in line]
