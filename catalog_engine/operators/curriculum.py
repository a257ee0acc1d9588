"""What the reviewed requirements say about courses and students.

The ``requirements`` table lists, per course, groups of required courses. Every
group must be met, and any one course of a group meets it. From it follow how
deep a course lies in the curriculum, when a new student can first take it,
what a student still lacks for a course, and how often courses were taken
without their requirements.

The two jobs on the graph of courses run in rounds that read each requirement
at most once per step of the longest chain. Every round is checkpointed. The
two jobs on students look each required course up under its own codes, so a
code that very many courses share never pairs those courses with its records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine import rules
from catalog_engine.operators.students import completed_courses, transcript_dedup
from catalog_engine.session import cut_lineage
from catalog_engine.sources.tables import read_table

SEASONS = ("fall", "spring", "summer")


def options(requirements: DataFrame) -> DataFrame:
    """Distinct (id, group_no, required_id), with ``concurrent`` true if any repeat of the row allows it."""
    return requirements.groupBy("id", "group_no", "required_id").agg(
        F.coalesce(F.bool_or("concurrent"), F.lit(False)).alias("concurrent"))


# --- the graph of courses -----------------------------------------------------------


def prerequisite_depth(courses: DataFrame, requirements: DataFrame) -> DataFrame:
    """(id, depth) of every course: the longest chain of stored courses that it requires.

    Each round takes away the requirements whose required course requires nothing any more. A course that
    loses its last requirement in round n has depth n. Courses that keep some when a round
    takes nothing away lie on a cycle or above one, and have no depth."""
    ids = courses.select("id")
    left = cut_lineage(
        requirements.select("id", "required_id").distinct()
        .join(ids, "id", "left_semi")
        .join(ids.withColumnRenamed("id", "required_id"), "required_id", "left_semi"))
    count, above = left.count(), []
    above.append(left.select("id").distinct().withColumn("depth", F.lit(1)))
    while count:
        open_ids = left.select(F.col("id").alias("required_id")).distinct()
        left = cut_lineage(left.join(open_ids, "required_id", "left_semi"))
        before, count = count, left.count()
        endless = count == before
        depth = F.lit(None if endless else len(above) + 1).cast("int")
        above.append(left.select("id").distinct().withColumn("depth", depth))
        if endless:
            break
    # A course is in every round up to its depth; one without an end is also in the last, without a number.
    found = reduce(DataFrame.unionByName, above).groupBy("id").agg(
        F.max("depth").alias("depth"), F.bool_or(F.col("depth").isNull()).alias("endless"))
    return courses.select("id").join(found, "id", "left").select(
        "id", F.when(F.coalesce("endless", F.lit(False)), None).otherwise(F.coalesce("depth", F.lit(0))).alias("depth"))


def next_offered(ready: Column) -> Column:
    """The first term from ``ready`` on in which a course is offered, or NULL if it never is."""
    return F.least(*(
        F.when(F.col(season), ready + F.pmod(F.lit(i) - (ready - 1), F.lit(len(SEASONS)))) for i, season in enumerate(SEASONS)))


def earliest_term(courses: DataFrame, requirements: DataFrame) -> DataFrame:
    """(id, term_no) of every course: the first term in which a new student can take it, counted from 1 in
    fall through spring and summer. NULL where that never happens.

    At first only courses without requirements have a term. Each round gives every other course the best term that
    the terms known so far allow, until a round changes nothing. So courses that only wait for
    each other never get one."""
    offered = courses.select("id", *SEASONS)
    needed = cut_lineage(options(requirements).join(courses.select("id"), "id", "left_semi"))
    free = offered.join(needed.select("id").distinct(), "id", "left_anti")
    free = cut_lineage(free.select("id", next_offered(F.lit(1)).alias("term_no")))
    bound = cut_lineage(offered.join(free, "id", "left_anti"))
    terms, before = free, None
    while True:
        known = terms.where("term_no IS NOT NULL").withColumnRenamed("id", "required_id")
        from_term = F.col("term_no") + F.when(F.col("concurrent"), 0).otherwise(1)
        groups = needed.join(known, "required_id", "left").groupBy("id", "group_no").agg(F.min(from_term).alias("ready"))
        ready = groups.groupBy("id").agg(F.max("ready").alias("ready"), F.bool_and(F.col("ready").isNotNull()).alias("met"))
        placed = cut_lineage(bound.join(ready.where("met"), "id").select("id", next_offered(F.col("ready")).alias("term_no")))
        # Terms only ever appear or fall, so equal counts and sums mean that none changed.
        state = placed.agg(F.count("term_no"), F.sum("term_no")).first()
        if state == before:
            return courses.select("id").join(terms, "id", "left")
        terms, before = free.unionByName(placed), state


# --- students -----------------------------------------------------------------------


def missing_requirements(requests: DataFrame, requirements: DataFrame, transcripts: DataFrame, codes: DataFrame) -> DataFrame:
    """(request_id, group_no, options) of every requirement group that a requesting student has not met,
    with the courses that would meet it."""
    asked = requests.select("request_id", "student_id", F.col("course_id").alias("id"))
    listed = codes.select(F.col("id").alias("required_id"), F.col("code1").alias("dept"), "code2").distinct()
    records = completed_courses(transcripts.join(asked.select("student_id").distinct(), "student_id", "left_semi"))
    met = F.col("completed") | (F.col("concurrent") & F.col("in_progress"))
    return (
        asked.join(options(requirements).join(listed, "required_id", "left"), "id")
        .join(records, ["student_id", "dept", "code2"], "left")
        .groupBy("request_id", "group_no")
        .agg(F.bool_or(F.coalesce(met, F.lit(False))).alias("met"), F.array_sort(F.collect_set("required_id")).alias("options"))
        .where(~F.col("met"))
        .select("request_id", "group_no", "options")
    )


def term_number(term: Column) -> Column:
    """Terms in order of time, from texts like ``fall 2021``; NULL for any other text."""
    part = F.split(term, " ")
    season = F.array_position(F.array(*map(F.lit, ("spring", "summer", "fall"))), part[0])
    return F.when(term.rlike("^(spring|summer|fall) [0-9]+$"), F.try_multiply(part[1].try_cast("long"), F.lit(3)) + season)


def prerequisite_audit(transcripts: DataFrame, codes: DataFrame, requirements: DataFrame, failing=rules.FAILING_GRADES) -> DataFrame:
    """(id, n_taken, n_unmet) of every course with requirements that was taken: how often, and how often
    without having met them by then. A record counts for the smallest course id with its code."""
    needed = cut_lineage(options(requirements))
    numbered = cut_lineage(codes.groupBy("code1", "code2").agg(F.min("id").alias("id")).withColumn("code", F.monotonically_increasing_id()))
    holder = numbered.join(needed.select("id").distinct(), "id", "left_semi").select("id", "code")
    listed = codes.join(numbered.drop("id"), ["code1", "code2"]).select(F.col("id").alias("required_id"), F.col("code").alias("required")).distinct()
    asked = cut_lineage(needed.join(listed, "required_id").join(holder, "id").select("code", "group_no", "required", "concurrent"))

    # Records are sent on several times, so they first get the number of their code instead of its texts, and whether
    # courses under that code have requirements (asks) or are required (counts).
    used = holder.select("code", F.lit(True).alias("asks"), F.lit(False).alias("counts")).union(asked.select("required", F.lit(False), F.lit(True)))
    used = numbered.drop("id").join(used.groupBy("code").agg(F.bool_or("asks").alias("asks"), F.bool_or("counts").alias("counts")), "code")
    passed = ~F.col("in_progress") & F.col("grade").isNotNull() & ~F.col("grade").isin(failing)
    records = transcript_dedup(transcripts).withColumn("at", term_number(F.col("term"))).where("at IS NOT NULL")
    records = records.groupBy("student_id", F.col("dept").alias("code1"), "code2", "at").agg(
        F.count("*").alias("n"), F.coalesce(F.bool_or(passed), F.lit(False)).alias("passed"))
    records = cut_lineage(records.join(used, ["code1", "code2"]).select("student_id", "code", "at", "n", "passed", "asks", "counts"))
    asking = records.where("asks").select("student_id", "code", "at", "n")
    past = records.where("counts").select("student_id", F.col("code").alias("required"), F.col("at").alias("past_at"), "passed")

    # Only groups that are met go on: most options are courses of which a student has no record.
    met = (F.col("passed") & (F.col("past_at") < F.col("at"))) | (F.col("concurrent") & (F.col("past_at") == F.col("at")))
    groups = (
        asking.join(asked, "code").join(past, ["student_id", "required"]).where(met)
        .select("student_id", "code", "at", "n", "group_no").repartition("student_id", "code").distinct()
        .groupBy("student_id", "code", "at", "n").agg(F.count("*").alias("n_groups"))
        .groupBy("code", "n_groups").agg(F.sum("n").alias("n_met"))
    )
    every = needed.groupBy("id").agg(F.count_distinct("group_no").alias("n_groups"))
    allowed = groups.join(holder, "code").join(every, ["id", "n_groups"]).groupBy("id").agg(F.sum("n_met").alias("n_met"))
    taken = asking.groupBy("code").agg(F.sum("n").alias("n")).join(holder, "code").groupBy("id").agg(F.sum("n").alias("n_taken"))
    return taken.join(allowed, "id", "left").select(
        "id", "n_taken", (F.col("n_taken") - F.coalesce("n_met", F.lit(0))).alias("n_unmet"))


# --- jobs over a table folder ---------------------------------------------------------


def run_prerequisite_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Each course with the length of the longest chain of courses it requires."""
    return prerequisite_depth(read_table(spark, folder, "courses"), read_table(spark, folder, "requirements"))


def run_earliest_term(spark: SparkSession, folder: str) -> DataFrame:
    """The first term in which a new student can take each course."""
    return earliest_term(read_table(spark, folder, "courses"), read_table(spark, folder, "requirements"))


def run_missing_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """What students still need for the courses they asked for."""
    return missing_requirements(*(
        read_table(spark, folder, name) for name in ("eligibility_requests", "requirements", "transcripts", "course_codes")))


def run_prerequisite_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often each course was taken without its requirements."""
    return prerequisite_audit(*(read_table(spark, folder, name) for name in ("transcripts", "course_codes", "requirements")))


MISSING_REQUIREMENTS_SQL = """
WITH done AS (
  SELECT student_id, lower(trim(dept)) AS code1, lower(trim(code2)) AS code2,
         bool_or(in_progress = false AND grade IS NOT NULL AND grade NOT IN ('F', 'NP', 'I')) AS completed,
         bool_or(in_progress) AS taking
  FROM transcripts GROUP BY ALL),
has AS (SELECT d.student_id, c.id, bool_or(completed) AS completed, bool_or(taking) AS taking
        FROM done d JOIN course_codes c USING (code1, code2) GROUP BY ALL)
SELECT q.request_id, r.group_no, list_sort(list(DISTINCT r.required_id)) AS options
FROM eligibility_requests q JOIN requirements r ON r.id = q.course_id
LEFT JOIN has h ON h.student_id = q.student_id AND h.id = r.required_id
GROUP BY ALL HAVING NOT bool_or(coalesce(h.completed, false) OR coalesce(r.concurrent AND h.taking, false))
"""

PREREQUISITE_AUDIT_SQL = """
WITH ranked AS (
  SELECT student_id, lower(trim(dept)) AS code1, lower(trim(code2)) AS code2, term, in_progress, grade,
         row_number() OVER (PARTITION BY student_id, lower(trim(dept)), lower(trim(code2)), term
           ORDER BY recorded_at DESC, CASE WHEN in_progress THEN 0 WHEN NOT in_progress THEN 1 ELSE 2 END, grade NULLS LAST) AS nth
  FROM transcripts WHERE regexp_full_match(term, '(fall|spring|summer) [0-9]+')),
rec AS (
  SELECT *, row_number() OVER () AS rec_no, coalesce(in_progress = false AND grade NOT IN ('F', 'NP', 'I'), false) AS passed,
         split_part(term, ' ', 2)::BIGINT * 10 + CASE split_part(term, ' ', 1) WHEN 'spring' THEN 1 WHEN 'summer' THEN 2 ELSE 3 END AS at
  FROM ranked WHERE nth = 1),
named AS (SELECT rec.rec_no, rec.student_id, rec.at, min(c.id) AS id FROM rec JOIN course_codes c USING (code1, code2) GROUP BY ALL),
past AS (SELECT DISTINCT rec.student_id, c.id, rec.at, rec.passed FROM rec JOIN course_codes c USING (code1, code2)),
judged AS (
  SELECT n.rec_no, n.id, r.group_no, bool_or(coalesce((p.passed AND p.at < n.at) OR (r.concurrent AND p.at = n.at), false)) AS met
  FROM named n JOIN requirements r USING (id) LEFT JOIN past p ON p.student_id = n.student_id AND p.id = r.required_id GROUP BY ALL),
whole AS (SELECT rec_no, id, bool_and(met) AS met FROM judged GROUP BY ALL)
SELECT id, count(*) AS n_taken, count(*) FILTER (NOT met) AS n_unmet FROM whole GROUP BY id
"""
