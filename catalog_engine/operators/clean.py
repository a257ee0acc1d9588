"""Cleaning rules for the stored catalog.

A rule that matches any code of a course removes the whole course from all
three tables. Drop rules look at the codes as stored, before any rewrite.

All per-course facts about codes are computed in a single aggregation over
``course_codes`` grouped by course id (``code_facts``), so the cleaning reads
the code table once and shuffles it once, whatever the number of rules.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine import rules
from catalog_engine.functions.codes import (
    course_number,
    cut_suffix,
    join_code,
    strip_one_prefix,
)
from catalog_engine.session import cut_lineage, run_dir
from catalog_engine.sources.tables import Catalog, read_table

RULE_ORDER = ["number", "prefix", "division_drop", "field_drop"]


def number_pattern(numbers: list[str] = rules.DROP_NUMBERS, match: str = "number") -> str:
    """Regex selecting seminar and study codes.

    ``match="number"`` drops the number with any prefix or suffix letters;
    ``match="suffixed"`` requires the number first and a letter or space after
    it, as the original database query did.
    """
    alternation = "|".join(numbers)
    if match == "number":
        return f"^[a-z]*(?:{alternation})[a-z]*$"
    if match == "suffixed":
        return f"^(?:{alternation})[a-z ]"
    raise ValueError(f"match must be 'number' or 'suffixed', not {match!r}")


def prefix_pattern(prefixes: list[str] = rules.DROP_PREFIXES) -> str:
    return "^(?:" + "|".join(prefixes) + ")"


def division_of(number: Column, divisions=rules.DIVISIONS) -> Column:
    """Division label of an integer course number; NULL outside all buckets."""
    out = None
    for label, low, high in divisions:
        cond = number.between(low, high)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Exact-match recode; other values and NULL pass through."""
    out = None
    for key, value in mapping.items():
        out = F.when(c == key, value) if out is None else out.when(c == key, value)
    return c if out is None else out.otherwise(c)


def code_facts(
    codes: DataFrame,
    numbers: list[str] = rules.DROP_NUMBERS,
    match: str = "number",
    prefixes: list[str] = rules.DROP_PREFIXES,
) -> DataFrame:
    """One row per course id with everything the rules need from its codes."""
    code2 = F.col("code2")
    return codes.groupBy("id").agg(
        F.min(F.when(code2.rlike(number_pattern(numbers, match)), code2)).alias("number_code"),
        F.min(F.when(code2.rlike(prefix_pattern(prefixes)), code2)).alias("prefix_code"),
        F.max(course_number(code2)).alias("max_number"),
        F.max_by(code2, F.col("course_code_id")).alias("last_code2"),
        F.count(F.lit(1)).alias("n_codes"),
    )


# --- single rules -----------------------------------------------------------


def drop_by_number(
    courses: DataFrame,
    codes: DataFrame,
    numbers: list[str] = rules.DROP_NUMBERS,
    match: str = "number",
) -> DataFrame:
    """Courses with a seminar or study number: ``id``, smallest matching ``code2``."""
    hits = codes.where(F.col("code2").rlike(number_pattern(numbers, match)))
    per_id = hits.groupBy("id").agg(F.min("code2").alias("code2"))
    return per_id.join(courses.select("id"), "id", "left_semi")


def drop_by_prefix(
    courses: DataFrame, codes: DataFrame, prefixes: list[str] = rules.DROP_PREFIXES
) -> DataFrame:
    """Courses with any code starting with a dropped prefix: ``id``, smallest such ``code2``."""
    hits = codes.where(F.col("code2").rlike(prefix_pattern(prefixes)))
    per_id = hits.groupBy("id").agg(F.min("code2").alias("code2"))
    return per_id.join(courses.select("id"), "id", "left_semi")


def assign_division(
    courses: DataFrame, codes: DataFrame, divisions=rules.DIVISIONS
) -> DataFrame:
    """Stored division, else the bucket of the number of the course's code
    with the highest ``course_code_id``: ``id``, ``division``."""
    last = codes.groupBy("id").agg(
        F.max_by("code2", "course_code_id").alias("last_code2")
    )
    derived = division_of(course_number(F.col("last_code2")), divisions)
    return (
        courses.select("id", "division")
        .join(last, "id", "left")
        .select("id", F.coalesce(F.col("division"), derived).alias("division"))
    )


def drop_by_division(
    courses: DataFrame, codes: DataFrame, limit: int = rules.DIVISION_DROP_FROM
) -> DataFrame:
    """Courses with no stored division and a number of ``limit`` or more:
    ``id``, ``max_number``."""
    numbers = codes.select("id", course_number("code2").alias("n")).where(
        F.col("n") >= limit
    )
    per_id = numbers.groupBy("id").agg(F.max("n").alias("max_number"))
    undivided = courses.where(F.col("division").isNull()).select("id")
    return per_id.join(undivided, "id", "left_semi")


def strip_prefix(codes: DataFrame, prefixes: list[str] = rules.STRIP_PREFIXES) -> DataFrame:
    """Every code with one leading prefix letter removed and its full code rebuilt."""
    new = strip_one_prefix("code2", prefixes)
    return codes.select(
        "course_code_id",
        new.alias("code2"),
        join_code(F.col("code1"), new).alias("full_code"),
    )


def strip_suffix(codes: DataFrame, suffixes: list[str] = rules.STRIP_SUFFIXES) -> DataFrame:
    """Every code with everything after the number cut when a suffix follows
    the digits, and its full code rebuilt."""
    new = cut_suffix("code2", suffixes)
    return codes.select(
        "course_code_id",
        new.alias("code2"),
        join_code(F.col("code1"), new).alias("full_code"),
    )


def recode_fields(courses: DataFrame, recodes=rules.FIELD_RECODES) -> DataFrame:
    """``id`` and the recoded ``level``, ``grading``, ``final``."""
    return courses.select(
        "id",
        *[recode(F.col(name), recodes.get(name, {})).alias(name) for name in ("level", "grading", "final")],
    )


def deleted_values(recodes=rules.FIELD_RECODES) -> dict[str, list[str]]:
    return {
        name: [k for k, v in mapping.items() if v == "delete"]
        for name, mapping in recodes.items()
    }


def field_drop_condition(recodes=rules.FIELD_RECODES) -> Column:
    cond = F.lit(False)
    for name, values in deleted_values(recodes).items():
        if values:
            cond = cond | F.col(name).isin(values)
    return cond


def drop_by_field(courses: DataFrame, recodes=rules.FIELD_RECODES) -> DataFrame:
    """Courses whose field value recodes to ``delete``: ``id``, ``title``."""
    return courses.where(field_drop_condition(recodes)).select("id", "title")


def drop_exact_codes(codes: DataFrame, numbers: list[str] = rules.DROP_NUMBERS) -> DataFrame:
    """Code rows kept when rows whose ``code2`` equals a study number, as
    text, are deleted (only the code rows, not their courses)."""
    return codes.where(~F.col("code2").isin(numbers)).select(
        "course_code_id", "id", "code2"
    )


def cascade_delete(catalog: Catalog, ids: DataFrame) -> Catalog:
    """Remove the course ids in ``ids`` (column ``id``) from all three tables."""
    doomed = ids.select("id").distinct()
    return Catalog(
        catalog.courses.join(doomed, "id", "left_anti"),
        catalog.course_codes.join(doomed, "id", "left_anti"),
        catalog.prereqs.join(doomed, "id", "left_anti"),
    )


# --- the whole cleaning ---------------------------------------------------------


#: Fields whose wordings are recoded.
RECODED = ["level", "grading", "final"]


def _entry(rule: Column | str, key: Column, before: Column, after: Column) -> Column:
    """One entry of the change log."""
    rule = F.lit(rule) if isinstance(rule, str) else rule
    return F.struct(rule.alias("rule"), key.cast("bigint").alias("key"), before.cast("string").alias("before"), after.cast("string").alias("after"))


@dataclass(frozen=True)
class Cleaned:
    """Result of the cleaning: the new tables and what changed."""

    catalog: Catalog
    change_log: DataFrame
    summary: DataFrame  # one row per kept course: id, division, level, grading, final, n_codes


def clean_catalog(
    catalog: Catalog,
    numbers: list[str] = rules.DROP_NUMBERS,
    match: str = "number",
    drop_prefixes: list[str] = rules.DROP_PREFIXES,
    divisions=rules.DIVISIONS,
    division_drop_from: int = rules.DIVISION_DROP_FROM,
    strip_prefixes: list[str] = rules.STRIP_PREFIXES,
    strip_suffixes: list[str] = rules.STRIP_SUFFIXES,
    recodes=rules.FIELD_RECODES,
    drop_on_assigned: bool = False,
    judge_once: bool = False,
) -> Cleaned:
    """Run all cleaning rules in order.

    Drops, in order of reason: seminar numbers, dropped prefixes, no division
    with a number of ``division_drop_from`` or more, fields recoding to
    ``delete``. Then a missing division is derived from the number of the
    code with the highest ``course_code_id``, one prefix letter is removed,
    a suffix after the digits is cut, and the fields are recoded. Code and
    prerequisite rows of dropped courses, and orphan rows whose course does
    not exist, are removed; prerequisites are marked for review.

    With ``drop_on_assigned`` the third drop looks at the division after it was derived, so a
    course whose last code gives it one is kept. ``judge_once`` stores the judged courses, for
    callers that write more than one of the results.
    """
    courses, codes, prereqs = catalog.courses, catalog.course_codes, catalog.prereqs
    facts = code_facts(codes, numbers, match, drop_prefixes)
    c = courses.join(facts, "id", "left")

    derived = division_of(course_number(F.col("last_code2")), divisions)
    assigned = F.coalesce(F.col("division"), derived)
    reason = (
        F.when(F.col("number_code").isNotNull(), "number")
        .when(F.col("prefix_code").isNotNull(), "prefix")
        .when(
            (assigned if drop_on_assigned else F.col("division")).isNull() & (F.col("max_number") >= division_drop_from),
            "division_drop",
        )
        .when(field_drop_condition(recodes), "field_drop")
    )
    changed = ["division", *RECODED]
    judged = c.select(
        *[n for n in courses.columns if n not in changed],
        reason.alias("drop_rule"),
        *[F.col(n).alias(f"{n}_before") for n in changed],
        assigned.alias("division"),
        *[recode(F.col(n), recodes.get(n, {})).alias(n) for n in RECODED],
        F.coalesce(F.col("n_codes"), F.lit(0)).cast("int").alias("n_codes"),
    )
    if judge_once:
        judged = cut_lineage(judged)
    kept = judged.where(F.col("drop_rule").isNull())

    kept_ids = kept.select("id")
    after_prefix = strip_one_prefix("code2", strip_prefixes)
    rewritten = codes.join(kept_ids, "id", "left_semi").select(
        "course_code_id",
        "id",
        "code1",
        F.col("code2").alias("code2_raw"),
        after_prefix.alias("code2_mid"),
        cut_suffix(after_prefix, strip_suffixes).alias("code2"),
    )
    new_codes = rewritten.select(
        "course_code_id",
        "id",
        join_code(F.col("code1"), F.col("code2")).alias("full_code"),
        "code1",
        "code2",
    )
    new_prereqs = prereqs.join(kept_ids, "id", "left_semi").select(
        "id", "prereq", F.lit(True).alias("flag")
    )

    null = F.lit(None)
    dropped = F.when(F.col("drop_rule").isNotNull(), F.array(_entry(F.col("drop_rule"), null, null, null)))
    divided = F.when(F.col("division_before").isNull() & F.col("division").isNotNull(), _entry("division", null, null, F.col("division")))
    recoded = [F.when(~F.col(f"{n}_before").eqNullSafe(F.col(n)), _entry(n, null, F.col(f"{n}_before"), F.col(n))) for n in RECODED]
    of_courses = F.coalesce(dropped, F.array_compact(F.array(divided, *recoded)))
    of_codes = F.array_compact(F.array(*(
        F.when(F.col(old) != F.col(new), _entry(rule, F.col("course_code_id"), F.col(old), F.col(new)))
        for rule, old, new in (("strip_prefix", "code2_raw", "code2_mid"), ("strip_suffix", "code2_mid", "code2")))))
    logs = [rows.select("id", F.explode(entries).alias("entry")).select("id", "entry.*") for rows, entries in ((judged, of_courses), (rewritten, of_codes))]

    summary = kept.select("id", "division", "level", "grading", "final", "n_codes")
    return Cleaned(Catalog(kept.select(*courses.columns), new_codes, new_prereqs), logs[0].unionByName(logs[1]), summary)


# --- jobs over a table folder ------------------------------------------------


def run_drop_by_number(spark: SparkSession, folder: str, match: str = "number") -> DataFrame:
    """Seminar, field-study and independent-study courses, matched on their course numbers."""
    return drop_by_number(read_table(spark, folder, "courses"),
                          read_table(spark, folder, "course_codes"), match=match)


def run_drop_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Honors and summer-session courses: those with a code starting with h or n."""
    return drop_by_prefix(read_table(spark, folder, "courses"),
                          read_table(spark, folder, "course_codes"))


def run_assign_division(spark: SparkSession, folder: str) -> DataFrame:
    """Every course's division, derived from its last code's number where none is stored."""
    return assign_division(read_table(spark, folder, "courses"),
                           read_table(spark, folder, "course_codes"))


def run_drop_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Courses without a division that have a number of 500 or more."""
    return drop_by_division(read_table(spark, folder, "courses"),
                            read_table(spark, folder, "course_codes"))


def run_strip_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Code rows with the reading-and-composition prefix r removed."""
    return strip_prefix(read_table(spark, folder, "course_codes"))


def run_strip_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Code rows with the American-cultures suffix and what follows it cut."""
    return strip_suffix(read_table(spark, folder, "course_codes"))


def run_recode_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Level, grading and final of every course after mapping long wordings to short labels."""
    return recode_fields(read_table(spark, folder, "courses"))


def run_drop_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """Courses whose level is marked for deletion (graduate examination preparation)."""
    return drop_by_field(read_table(spark, folder, "courses"))


def run_drop_exact_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code rows left after removing those whose number is exactly a seminar or study number."""
    return drop_exact_codes(read_table(spark, folder, "course_codes"))


def run_clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned code table. The cleaned courses and prerequisites and the change log are written beside it."""
    cleaned, out = clean_catalog(Catalog.read(spark, folder), judge_once=True), run_dir(spark, "clean-catalog")
    cleaned.catalog.write(out)
    cleaned.change_log.write.parquet(os.path.join(out, "change_log"))
    return spark.read.parquet(os.path.join(out, "course_codes"))


def run_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every change the cleaning makes: dropped courses with their first reason and rewritten values."""
    return clean_catalog(Catalog.read(spark, folder)).change_log


# --- reference SQL (DuckDB, tables as views) ----------------------------------

_NUMBER_RE = "^[a-z]*(24|39|84|97|98|99|197|198|199)[a-z]*$"
_NUM_OF = "TRY_CAST(NULLIF(regexp_replace(code2, '^[a-z]+|[a-z]+$', '', 'g'), '') AS INTEGER)"

DROP_BY_NUMBER_SQL = f"""
SELECT cc.id, min(cc.code2) AS code2
FROM course_codes cc
WHERE regexp_matches(cc.code2, '{_NUMBER_RE}') AND cc.id IN (SELECT id FROM courses)
GROUP BY cc.id
"""

DROP_BY_PREFIX_SQL = """
SELECT cc.id, min(cc.code2) AS code2
FROM course_codes cc
WHERE (starts_with(cc.code2, 'h') OR starts_with(cc.code2, 'n'))
  AND cc.id IN (SELECT id FROM courses)
GROUP BY cc.id
"""

_DIVISION_CASE = """CASE WHEN n BETWEEN 0 AND 99 THEN 'lower'
     WHEN n BETWEEN 100 AND 199 THEN 'upper'
     WHEN n BETWEEN 200 AND 299 THEN 'graduate'
     WHEN n BETWEEN 300 AND 499 THEN 'professional' END"""

ASSIGN_DIVISION_SQL = f"""
WITH last AS (
  SELECT id, arg_max(code2, course_code_id) AS code2 FROM course_codes GROUP BY id
), num AS (
  SELECT id, {_NUM_OF} AS n FROM last
)
SELECT c.id, coalesce(c.division, {_DIVISION_CASE}) AS division
FROM courses c LEFT JOIN num USING (id)
"""

DROP_BY_DIVISION_SQL = f"""
WITH num AS (SELECT id, {_NUM_OF} AS n FROM course_codes)
SELECT id, max(n) AS max_number
FROM num
WHERE n >= 500 AND id IN (SELECT id FROM courses WHERE division IS NULL)
GROUP BY id
"""

STRIP_PREFIX_SQL = """
SELECT course_code_id,
       regexp_replace(code2, '^r', '') AS code2,
       code1 || ' ' || regexp_replace(code2, '^r', '') AS full_code
FROM course_codes
"""

STRIP_SUFFIX_SQL = """
SELECT course_code_id,
       regexp_replace(code2, '^([a-z]*[0-9]+)ac.*$', '\\1') AS code2,
       code1 || ' ' || regexp_replace(code2, '^([a-z]*[0-9]+)ac.*$', '\\1') AS full_code
FROM course_codes
"""

RECODE_FIELDS_SQL = """
SELECT id,
  CASE level
    WHEN 'professional course for teachers or prospective teachers' THEN 'professional'
    WHEN 'other professional' THEN 'professional'
    WHEN 'graduate examination preparation' THEN 'delete'
    ELSE level END AS level,
  CASE grading
    WHEN 'offered for satisfactory/unsatisfactory grade only' THEN 'pass/fail'
    WHEN 'offered for pass/not pass grade only' THEN 'pass/fail'
    WHEN 'the grading option will be decided by the instructor when the class is offered' THEN 'undecided'
    ELSE grading END AS grading,
  CASE final
    WHEN 'final exam to be decided by the instructor when the class is offered' THEN 'undecided'
    WHEN 'final exam required, with common exam group' THEN 'group final exam'
    ELSE final END AS final
FROM courses
"""

DROP_BY_FIELD_SQL = """
SELECT id, title FROM courses WHERE level = 'graduate examination preparation'
"""

DROP_EXACT_CODES_SQL = """
SELECT course_code_id, id, code2 FROM course_codes
WHERE code2 NOT IN ('24', '39', '84', '97', '98', '99', '197', '198', '199')
"""

KEPT_COURSES_SQL = f"""
WITH facts AS (
  SELECT id,
         bool_or(regexp_matches(code2, '{_NUMBER_RE}')) AS by_number,
         bool_or(starts_with(code2, 'h') OR starts_with(code2, 'n')) AS by_prefix,
         max({_NUM_OF}) AS max_number
  FROM course_codes GROUP BY id
)
SELECT c.id FROM courses c LEFT JOIN facts f USING (id)
WHERE NOT coalesce(f.by_number, false)
  AND NOT coalesce(f.by_prefix, false)
  AND NOT (c.division IS NULL AND coalesce(f.max_number, 0) >= 500)
  AND c.level IS DISTINCT FROM 'graduate examination preparation'
"""

# The same with the division derived first; ``div`` holds each course's id and division.
KEPT_ON_ASSIGNED_SQL = KEPT_COURSES_SQL.replace("LEFT JOIN facts", "JOIN div USING (id) LEFT JOIN facts").replace(
    "c.division IS NULL", "div.division IS NULL")

CLEAN_CATALOG_SQL = f"""
WITH kept AS ({KEPT_COURSES_SQL}), rw AS (
  SELECT course_code_id, id, code1,
         regexp_replace(regexp_replace(code2, '^r', ''), '^([a-z]*[0-9]+)ac.*$', '\\1') AS code2
  FROM course_codes WHERE id IN (SELECT id FROM kept)
)
SELECT course_code_id, id, code1 || ' ' || code2 AS full_code, code1, code2 FROM rw
"""


def clean_catalog_from(spark: SparkSession, folder: str) -> Cleaned:
    """The cleaning applied to the tables stored in ``folder``."""
    return clean_catalog(Catalog.read(spark, folder))

CHANGE_LOG_SQL = f"""
WITH facts AS (
  SELECT id,
         bool_or(regexp_matches(code2, '{_NUMBER_RE}')) AS by_number,
         bool_or(starts_with(code2, 'h') OR starts_with(code2, 'n')) AS by_prefix,
         max({_NUM_OF}) AS max_number
  FROM course_codes GROUP BY id
), judged AS (
  SELECT c.id, c.division AS division_before, c.level AS level_before,
         c.grading AS grading_before, c.final AS final_before,
         CASE WHEN coalesce(f.by_number, false) THEN 'number'
              WHEN coalesce(f.by_prefix, false) THEN 'prefix'
              WHEN c.division IS NULL AND coalesce(f.max_number, 0) >= 500 THEN 'division_drop'
              WHEN c.level = 'graduate examination preparation' THEN 'field_drop' END AS drop_rule
  FROM courses c LEFT JOIN facts f USING (id)
), div AS ({ASSIGN_DIVISION_SQL}),
rec AS ({RECODE_FIELDS_SQL}),
kept AS (SELECT * FROM judged JOIN div USING (id) JOIN rec USING (id) WHERE drop_rule IS NULL),
rw AS (
  SELECT course_code_id, id, code2 AS raw, regexp_replace(code2, '^r', '') AS mid,
         regexp_replace(regexp_replace(code2, '^r', ''), '^([a-z]*[0-9]+)ac.*$', '\\1') AS cut
  FROM course_codes WHERE id IN (SELECT id FROM kept)
)
SELECT id, drop_rule AS rule, NULL::BIGINT AS key, NULL AS before, NULL AS after
FROM judged WHERE drop_rule IS NOT NULL
UNION ALL
SELECT id, 'division', NULL, NULL, division FROM kept WHERE division_before IS NULL AND division IS NOT NULL
UNION ALL
SELECT id, 'strip_prefix', course_code_id, raw, mid FROM rw WHERE raw <> mid
UNION ALL
SELECT id, 'strip_suffix', course_code_id, mid, cut FROM rw WHERE mid <> cut
UNION ALL
SELECT id, 'level', NULL, level_before, level FROM kept WHERE level_before IS DISTINCT FROM level
UNION ALL
SELECT id, 'grading', NULL, grading_before, grading FROM kept WHERE grading_before IS DISTINCT FROM grading
UNION ALL
SELECT id, 'final', NULL, final_before, final FROM kept WHERE final_before IS DISTINCT FROM final
"""
