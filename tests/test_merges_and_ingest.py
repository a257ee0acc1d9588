"""Merges, department ingest and approximate counts on rows built here.

The stored tables hold no year-long sequence with two members and no
directory department that is not already known, so those paths are checked
on small made-up catalogs.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from catalog_engine.operators import merge, students
from catalog_engine.sources.tables import SCHEMAS, Catalog

YEAR_LONG = "this is part one of a year long series course"


def made_up_catalog(spark):
    courses = [
        (1, "Physics 7A", "d", 4, "undergraduate", True, False, None, YEAR_LONG, "final exam required", None),
        (2, "Physics 7B", "d", 4, "undergraduate", False, True, None, YEAR_LONG, None, None),
        (3, "Physics 7C", "d", 3, "undergraduate", False, False, True, "letter grade", "final exam required", None),
        (4, "Calculus", "d", 4, "undergraduate", True, False, False, "letter grade", None, None),
        (5, "Calculus", "d", 4, "undergraduate", False, True, False, "letter grade", None, None),
        (6, "Chemistry", "d", 3, "undergraduate", True, True, False, None, None, None),
        (7, "Chemistry Lab", "d", 1, "undergraduate", True, True, False, None, None, None),
        (8, "Biology Lab", "d", 1, "undergraduate", True, False, False, None, None, None),
    ]
    codes = [
        (10, 1, "physics 7a", "physics", "7a"), (11, 2, "physics 7b", "physics", "7b"),
        (12, 3, "physics 7c", "physics", "7c"), (13, 4, "math 1a", "math", "1a"),
        (14, 5, "math 1b", "math", "1b"), (15, 6, "chem 10", "chem", "10"),
        (16, 7, "chem 10l", "chem", "10l"), (17, 8, "bio 5l", "bio", "5l"),
        (18, 2, "astron c7b", "astron", "c7b"),
    ]
    prereqs = [(2, "physics 7a", True), (7, "chem 10 may be taken concurrently", True), (3, "physics 7b", False)]
    return Catalog(
        spark.createDataFrame(courses, SCHEMAS["courses"]),
        spark.createDataFrame(codes, SCHEMAS["course_codes"]),
        spark.createDataFrame(prereqs, SCHEMAS["prereqs"]),
    )


def test_multi_term_and_year_long(spark):
    cat = made_up_catalog(spark)
    every = {r.stem: (r.id, r.title, r.units, r.fall, r.spring, r.summer, r.n_members)
             for r in merge.merge_multi_term(cat.courses, cat.course_codes).collect()}
    assert every == {
        "physics 7": (1, "Physics 7A", 11, True, True, True, 3),
        "math 1": (4, "Calculus", 8, True, True, False, 2),
    }
    year_long = [tuple(r) for r in merge.merge_multi_term(cat.courses, cat.course_codes, YEAR_LONG[-16:]).collect()]
    assert year_long == [("physics 7", 1, "Physics 7A", 8, True, True, False, 2)]


def test_year_long_merge_moves_child_rows(spark):
    merged = merge.merged_multi_term_catalog(made_up_catalog(spark), "year long series")
    assert sorted(r.id for r in merged.courses.collect()) == [1, 3, 4, 5, 6, 7, 8]
    assert sorted((r.course_code_id, r.id) for r in merged.course_codes.where(F.col("course_code_id") <= 12).collect()) \
        == [(10, 1), (11, 1), (12, 3)]
    assert sorted((r.id, r.prereq) for r in merged.prereqs.collect())[:2] == [(1, "physics 7a"), (3, "physics 7b")]


def test_labs_fold_into_base_course(spark):
    cat = made_up_catalog(spark)
    assert [tuple(r) for r in merge.merge_labs(cat.courses, cat.course_codes).collect()] == [(7, 6, 4)]
    merged = merge.merged_labs_catalog(cat)
    assert 7 not in {r.id for r in merged.courses.collect()}
    assert {r.id for r in merged.prereqs.where(F.col("prereq").contains("chem")).collect()} == {6}


def test_distinct_students_within_stated_error(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    transcripts = spark.read.parquet(os.path.join(folder, "transcripts.parquet"))
    approx = students.distinct_students_approx(transcripts)
    exact = students.normalized(transcripts).groupBy("dept", "code2").agg(
        F.count_distinct("student_id").alias("exact"))
    rows = approx.join(exact, ["dept", "code2"], "full_outer").collect()
    assert all(r.n_students is not None and r.exact is not None for r in rows)
    assert all(r.n_students == r.exact for r in rows if r.exact < 100)
    close = sum(abs(r.n_students - r.exact) <= 0.05 * r.exact for r in rows)
    assert close >= 0.95 * len(rows)


def test_upsert_refreshes_matched_keeps_unmatched_and_inserts_new(spark):
    from catalog_engine.operators import load

    cat = made_up_catalog(spark)
    crawled = spark.createDataFrame(
        [
            ("math 1a", 1, "New Calculus", "new text", 5, "undergraduate", False, False, True, "g", "f"),
            ("math 1a", 2, "Newer Calculus", "newer text", 6, "graduate", True, True, True, "g2", "f2"),
            ("geo 3", 1, "Rocks", "about rocks", 2, "undergraduate", True, False, False, None, None),
        ],
        "own_code STRING, order INT, title STRING, description STRING, units INT, level STRING, "
        "fall BOOLEAN, spring BOOLEAN, summer BOOLEAN, grading STRING, final STRING",
    )
    merged = {(r.own_code, r.id): r for r in load.upsert_courses(cat.courses, cat.course_codes, crawled).collect()}
    updated = merged[("math 1a", 4)]
    assert (updated.title, updated.units, updated.level, updated.action) == ("Calculus", 6, "graduate", "update")
    assert merged[("math 1b", 5)].action == "keep" and merged[("math 1b", 5)].units == 4
    new = merged[("geo 3", None)]
    assert (new.title, new.division, new.action) == ("Rocks", None, "insert")
    assert len(merged) == 8 + 1


def test_dangling_prereqs_lists_only_missing_courses(spark, tmp_path):
    from catalog_engine.operators import requirements

    cat = made_up_catalog(spark)
    prereqs = spark.createDataFrame(
        [(1, "math 1a and physics 99z", True), (4, "chem r10 or chem 10ac; astron 5", True)],
        SCHEMAS["prereqs"])
    categories = spark.createDataFrame(
        [(1, "mathematics", "math", None), (2, "physics", "physics", None), (3, "chemistry", "chem", None),
         (4, "astronomy", "astron", None)], SCHEMAS["categories"])
    folder = str(tmp_path)
    cat.courses.write.parquet(os.path.join(folder, "courses.parquet"))
    cat.course_codes.write.parquet(os.path.join(folder, "course_codes.parquet"))
    prereqs.write.parquet(os.path.join(folder, "prereqs.parquet"))
    categories.write.parquet(os.path.join(folder, "categories.parquet"))
    got = sorted((r.id, r.required_code, r.cleaned_code)
                 for r in requirements.run_dangling_prereqs(spark, folder).collect())
    assert got == [(1, "physics 99z", "physics 99z"), (4, "astron 5", "astron 5")]
