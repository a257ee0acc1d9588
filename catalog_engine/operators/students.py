"""Student course records and eligibility.

Transcripts are the largest table, and one department holds a large share of
its rows, so every aggregation here is keyed by student (or pre-aggregated
per student before a department-level step) to keep shuffle partitions even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_engine import rules
from catalog_engine.functions.codes import join_code, strip_ws
from catalog_engine.operators import requirements as req
from catalog_engine.session import cut_lineage
from catalog_engine.sources.tables import read_table


def normalized(transcripts: DataFrame) -> DataFrame:
    """Department and number trimmed and lower-cased, as in the catalog."""
    return transcripts.withColumn("dept", F.lower(strip_ws("dept"))).withColumn(
        "code2", F.lower(strip_ws("code2"))
    )


def transcript_dedup(transcripts: DataFrame) -> DataFrame:
    """One record per (student, dept, code2, term): the latest by
    ``recorded_at``, ties by in-progress first, then by grade ascending with
    NULL last.

    All records of a student and course meet in one task, so a job that groups or joins by these next does not shuffle them again."""
    n = normalized(transcripts).repartition("student_id", "dept", "code2")
    ip_rank = F.when(F.col("in_progress"), 0).when(~F.col("in_progress"), 1).otherwise(2)
    key = F.struct(
        (-F.unix_micros("recorded_at")).alias("k1"),
        ip_rank.alias("k2"),
        F.col("grade").isNull().alias("k3"),
        F.col("grade").alias("k4"),
        F.col("in_progress").alias("in_progress"),
        F.col("recorded_at").alias("recorded_at"),
    )
    best = n.groupBy("student_id", "dept", "code2", "term").agg(F.min(key).alias("b"))
    return best.select(
        "student_id", "dept", "code2", "term",
        F.col("b.in_progress").alias("in_progress"),
        F.col("b.k4").alias("grade"),
        F.col("b.recorded_at").alias("recorded_at"),
    )


def completed_courses(transcripts: DataFrame, failing=rules.FAILING_GRADES) -> DataFrame:
    """Leaf truth values per student and course: ``completed`` (a finished
    record with a passing grade) and ``in_progress``.

    Students rarely repeat a course, so that a table of all groups would keep nearly all records in memory, in each task that
    reads a file. Instead each task sorts its share of the records and sees one group at a time."""
    key = ["student_id", "dept", "code2"]
    done = (F.col("in_progress") == F.lit(False)) & F.col("grade").isNotNull() & ~F.col("grade").isin(failing)
    flags = normalized(transcripts).select(
        *key, F.coalesce(done, F.lit(False)).alias("completed"), F.coalesce("in_progress", F.lit(False)).alias("in_progress"))
    group = Window.partitionBy(*key).orderBy("completed")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return flags.select(*key, F.bool_or("completed").over(whole).alias("completed"), F.bool_or("in_progress").over(whole).alias("in_progress"),
                        F.row_number().over(group).alias("nth")).where("nth = 1").drop("nth")


def department_enrollment(transcripts: DataFrame) -> DataFrame:
    """Distinct students and distinct records per department and term.

    Rows are hash-partitioned once by (dept, term, student). That one
    shuffle serves both the removal of exact repeats and the per-student
    counts (both group by a superset of those keys), and it spreads the hot
    department over many students' keys rather than one task. Only the
    per-student partials are shuffled again, by (dept, term), for the sums.
    """
    rows = (
        transcripts.withColumn("dept", F.lower(strip_ws("dept")))
        .repartition("dept", "term", "student_id")
        .distinct()
    )
    per_student = rows.groupBy("dept", "term", "student_id").agg(F.count(F.lit(1)).alias("n"))
    return per_student.groupBy("dept", "term").agg(
        F.count(F.lit(1)).alias("n_students"), F.sum("n").alias("n_records")
    )


def distinct_students_approx(transcripts: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct students per (dept, code2).

    Each group has a theta sketch of up to ``2 ** log_size`` hashed ids. Counts below that size
    are exact and larger ones have a standard error of about ``2 ** (-log_size / 2)``, under 1 percent.
    Sketches are merged after the map side, so no student ids are shuffled."""
    sketch = F.theta_sketch_agg("student_id", log_size)
    return normalized(transcripts).groupBy("dept", "code2").agg(
        F.theta_sketch_estimate(sketch).cast("long").alias("n_students"))


# --- eligibility ------------------------------------------------------------------


def requested_texts(requests: DataFrame, prereqs: DataFrame, codes: DataFrame) -> DataFrame:
    """Prerequisite texts of the requested courses only, with their home
    departments."""
    wanted = requests.select(F.col("course_id").alias("id")).distinct()
    return req.texts_with_home(prereqs.join(wanted, "id", "left_semi"), codes)


def evaluate_requests(
    requests: DataFrame,
    transcripts: DataFrame,
    course_leaves: DataFrame,
    courses: DataFrame,
) -> DataFrame:
    """Per request: ``eligible`` (NULL when the course is unknown; true when
    it has no requirement), the leaf count and the unmet required codes.

    ``course_leaves`` are the parsed leaves of the requested courses' texts.
    A leaf is met when the student completed the course, or when it may be
    taken concurrently and the student is taking it now. A course with
    several prerequisite texts needs all of them. Of the transcripts, only
    records of courses that a request asks about are grouped.
    """
    key = ["student_id", "dept", "code2"]
    leaves = cut_lineage(
        requests.select("request_id", "student_id", F.col("course_id").alias("id")).join(course_leaves, "id")
        .select("request_id", "tkey", *req.PATH, "list_op", *key, "concurrent"))
    records = completed_courses(normalized(transcripts).join(leaves.select(*key).distinct(), key, "left_semi"))
    valued = cut_lineage(leaves.join(records, key, "left").withColumn(
        "met",
        F.coalesce(F.col("completed"), F.lit(False))
        | (F.col("concurrent") & F.coalesce(F.col("in_progress"), F.lit(False))),
    ))
    per_text = req.evaluate(valued, ["request_id", "tkey"])
    per_request = per_text.groupBy("request_id").agg(F.bool_and("met").alias("met"))
    detail = valued.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_leaves"),
        F.array_sort(F.collect_set(F.when(~F.col("met"), join_code(F.col("dept"), F.col("code2"))))).alias("unmet"),
    )
    known = courses.select(F.col("id").alias("course_id"), F.lit(True).alias("known"))
    return (
        requests.join(known, "course_id", "left")
        .join(per_request, "request_id", "left")
        .join(detail, "request_id", "left")
        .select(
            "request_id", "student_id", "course_id",
            F.when(F.col("known").isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.coalesce(F.col("met"), F.lit(True))).alias("eligible"),
            F.coalesce(F.col("n_leaves"), F.lit(0)).alias("n_leaves"),
            F.coalesce(F.col("unmet"), F.array().cast("array<string>")).alias("unmet"),
            F.col("known").isNotNull().alias("known_course"),
        )
    )


def eligibility_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each request answered with a status, the course's own code, its
    rendered requirement and the required courses still missing."""
    t = {name: read_table(spark, folder, name) for name in
         ("eligibility_requests", "transcripts", "prereqs", "course_codes", "categories", "courses")}
    texts = cut_lineage(requested_texts(t["eligibility_requests"], t["prereqs"], t["course_codes"]))
    # Parsed once, materialised, and used both to evaluate and to render.
    course_leaves = cut_lineage(req.leaves(texts, t["categories"]))
    answers = evaluate_requests(t["eligibility_requests"], t["transcripts"], course_leaves, t["courses"])
    rendered = req.render_requirements(texts, course_leaves)
    per_course = rendered.groupBy("id").agg(
        F.array_join(F.array_sort(F.collect_list("requirement")), " ; ").alias("requirement")
    )
    own = t["course_codes"].groupBy("id").agg(F.min_by("full_code", "course_code_id").alias("full_code"))
    status = (
        F.when(~F.col("known_course"), "unknown course")
        .when(F.col("n_leaves") == 0, "no requirement")
        .when(F.col("eligible"), "eligible")
        .otherwise("not eligible")
    )
    return (
        answers.join(own.withColumnRenamed("id", "course_id"), "course_id", "left")
        .join(per_course.withColumnRenamed("id", "course_id"), "course_id", "left")
        .select("request_id", "student_id", "course_id", "full_code",
                F.coalesce("requirement", F.lit("None")).alias("requirement"),
                status.alias("status"), "eligible", "unmet")
    )


# --- jobs over a table folder ------------------------------------------------


def run_transcript_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Student course records normalized, with one latest record per student, course and term."""
    return transcript_dedup(read_table(spark, folder, "transcripts"))


def run_completed_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Per student and course, whether it was completed with a passing grade or is in progress."""
    return completed_courses(read_table(spark, folder, "transcripts"))


def run_department_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct students and distinct records per department and term."""
    return department_enrollment(read_table(spark, folder, "transcripts"))


def run_distinct_students_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct students per department and course number, exact for small counts."""
    return distinct_students_approx(read_table(spark, folder, "transcripts"))


def run_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """For each eligibility request, whether the student meets the course's parsed requirement."""
    t = {name: read_table(spark, folder, name) for name in
         ("eligibility_requests", "transcripts", "prereqs", "course_codes", "categories", "courses")}
    texts = requested_texts(t["eligibility_requests"], t["prereqs"], t["course_codes"])
    course_leaves = req.leaves(texts, t["categories"])
    return evaluate_requests(t["eligibility_requests"], t["transcripts"], course_leaves, t["courses"]).select(
        "request_id", "student_id", "course_id", "eligible", "n_leaves")


def run_eligibility_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligibility request answered with a status, the requirement and the missing courses."""
    return eligibility_report(spark, folder)


TRANSCRIPT_DEDUP_SQL = """
WITH n AS (
  SELECT student_id, lower(trim(dept)) AS dept, lower(trim(code2)) AS code2, term,
         in_progress, grade, recorded_at FROM transcripts),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY student_id, dept, code2, term
    ORDER BY recorded_at DESC,
             CASE WHEN in_progress THEN 0 WHEN NOT in_progress THEN 1 ELSE 2 END,
             grade ASC NULLS LAST) AS rn
  FROM n)
SELECT student_id, dept, code2, term, in_progress, grade, recorded_at FROM r WHERE rn = 1
"""

COMPLETED_COURSES_SQL = """
SELECT student_id, lower(trim(dept)) AS dept, lower(trim(code2)) AS code2,
  coalesce(bool_or(in_progress = false AND grade IS NOT NULL AND grade NOT IN ('F', 'NP', 'I')), false) AS completed,
  coalesce(bool_or(in_progress = true), false) AS in_progress
FROM transcripts GROUP BY 1, 2, 3
"""

DEPARTMENT_ENROLLMENT_SQL = """
WITH d AS (
  SELECT DISTINCT student_id, lower(trim(dept)) AS dept, code2, term, in_progress, grade, recorded_at
  FROM transcripts)
SELECT dept, term, count(DISTINCT student_id) AS n_students, count(*) AS n_records
FROM d GROUP BY dept, term
"""
