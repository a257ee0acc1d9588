"""Merging courses that are parts of one another.

Multi-term sequences (``1a``, ``1b``, ``1c``) and labs (``10l`` beside
``10``) are found by a stem computed from each course's own code (its code
row with the lowest ``course_code_id``) and grouped on that stem; a remap
table sends child rows of merged courses to the surviving id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.session import cut_lineage, run_dir
from catalog_engine.sources.tables import Catalog, read_table

MULTI_TERM = r"^[a-z]*[0-9]+[abc]$"
LAB = r"^[a-z]*[0-9]+[a-z]*l$"


def own_codes(courses: DataFrame, codes: DataFrame) -> DataFrame:
    own = codes.groupBy("id").agg(F.min_by(F.struct("full_code", "code1", "code2"), "course_code_id").alias("c"))
    return courses.join(own.select("id", "c.*"), "id")


def multi_term_members(courses: DataFrame, codes: DataFrame, pattern: str | None = None) -> DataFrame:
    """Courses whose own code is a term of a sequence, with their ``stem``
    (department, a space, the number without its term letter). With
    ``pattern``, only courses whose grading or final text contains it
    (case-insensitive) are members."""
    members = own_codes(courses, codes).where(F.col("code2").rlike(MULTI_TERM))
    if pattern is not None:
        p = pattern.lower()
        members = members.where(
            F.coalesce(F.lower("grading").contains(p), F.lit(False))
            | F.coalesce(F.lower("final").contains(p), F.lit(False))
        )
    stem = F.concat(F.col("code1"), F.lit(" "), F.regexp_replace("code2", "[abc]$", ""))
    return members.withColumn("stem", stem)


def merge_multi_term(courses: DataFrame, codes: DataFrame, pattern: str | None = None) -> DataFrame:
    """One row per stem with two or more member courses: the smallest id
    and its title, summed units, OR-ed term flags and the member count."""
    return (
        multi_term_members(courses, codes, pattern)
        .groupBy("stem")
        .agg(
            F.min("id").alias("id"),
            F.min_by("title", "id").alias("title"),
            F.sum("units").cast("long").alias("units"),
            F.bool_or(F.coalesce("fall", F.lit(False))).alias("fall"),
            F.bool_or(F.coalesce("spring", F.lit(False))).alias("spring"),
            F.bool_or(F.coalesce("summer", F.lit(False))).alias("summer"),
            F.count(F.lit(1)).cast("int").alias("n_members"),
        )
        .where(F.col("n_members") >= 2)
    )


def multi_term_remap(courses: DataFrame, codes: DataFrame, pattern: str | None = None) -> DataFrame:
    """``old_id`` -> ``new_id`` for every member of a merged stem. Members
    are joined to their stem's survivor rather than collected into a list,
    so a stem shared by very many courses is never held in one row."""
    survivors = merge_multi_term(courses, codes, pattern).select("stem", F.col("id").alias("new_id"))
    return multi_term_members(courses, codes, pattern).select(F.col("id").alias("old_id"), "stem").join(
        survivors, "stem").select("old_id", "new_id")


def merged_multi_term_catalog(catalog: Catalog, pattern: str | None = None) -> Catalog:
    """The catalog after merging sequences: child rows moved to the survivors, which have the
    summed units and combined terms."""
    merged = merge_multi_term(catalog.courses, catalog.course_codes, pattern).drop("title", "stem", "n_members")
    new = remap_children(catalog, multi_term_remap(catalog.courses, catalog.course_codes, pattern))
    return Catalog(with_values(new.courses, merged), new.course_codes, new.prereqs)


def merge_labs(courses: DataFrame, codes: DataFrame) -> DataFrame:
    """Labs whose base code (the own code without the final ``l``) is the
    own code of another course: ``lab_id``, ``base_id`` (smallest), summed units."""
    own = own_codes(courses, codes)
    labs = own.where(F.col("code2").rlike(LAB)).select(
        F.col("id").alias("lab_id"),
        F.col("units").alias("lab_units"),
        F.regexp_replace("full_code", "l$", "").alias("base_code"),
    )
    # One base per code, so that labs and courses of a much-used code are never paired.
    bases = own.groupBy(F.col("full_code").alias("base_code")).agg(
        F.min("id").alias("base_id"), F.min_by("units", "id").alias("base_units"))
    return labs.join(bases, "base_code").select(
        "lab_id", "base_id", (F.col("base_units") + F.col("lab_units")).cast("long").alias("units"))


def remap_children(catalog: Catalog, remap: DataFrame) -> Catalog:
    """Child rows of merged courses moved to the surviving id (``remap`` has
    ``old_id`` and ``new_id``); merged courses other than survivors removed."""
    def moved(df: DataFrame) -> DataFrame:
        return df.join(remap, df.id == remap.old_id, "left").select(
            *[F.coalesce("new_id", "id").alias("id") if c == "id" else F.col(c) for c in df.columns])

    gone = remap.where(F.col("old_id") != F.col("new_id")).select(F.col("old_id").alias("id"))
    return Catalog(catalog.courses.join(gone, "id", "left_anti"), moved(catalog.course_codes), moved(catalog.prereqs))


def merged_labs_catalog(catalog: Catalog) -> Catalog:
    """The catalog after folding labs: child rows moved to the base course, which has its labs' units too."""
    labs = merge_labs(catalog.courses, catalog.course_codes)
    new = remap_children(catalog, labs.select(F.col("lab_id").alias("old_id"), F.col("base_id").alias("new_id")))
    own = catalog.courses.select("id", F.col("units").alias("own"))
    added = labs.join(own.withColumnRenamed("id", "base_id"), "base_id").groupBy(F.col("base_id").alias("id")).agg(
        (F.sum(F.col("units") - F.col("own")) + F.first("own")).alias("units"))
    return Catalog(with_values(new.courses, added), new.course_codes, new.prereqs)


def with_values(courses: DataFrame, new: DataFrame) -> DataFrame:
    """``courses`` with the columns of ``new`` in place of their own where ``new`` has the id."""
    fresh = new.select("id", *(F.col(c).alias(f"new_{c}") for c in new.columns if c != "id"))
    kinds = dict(courses.dtypes)
    return courses.join(fresh, "id", "left").select(*(
        F.coalesce(F.col(f"new_{c}").cast(kinds[c]), F.col(c)).alias(c) if c in new.columns and c != "id" else F.col(c)
        for c in courses.columns))


def merged_ids(catalog: Catalog) -> DataFrame:
    """``old_id`` -> ``new_id`` of every course that goes into another one: first labs into their bases,
    a lab's lab into the last base, then the courses left into the first term of their sequence."""
    labs = merge_labs(catalog.courses, catalog.course_codes)
    folds = cut_lineage(labs.select(F.col("lab_id").alias("old_id"), F.col("base_id").alias("new_id")))
    while True:
        onward = folds.select(F.col("old_id").alias("new_id"), F.col("new_id").alias("last_id"))
        if folds.join(onward, "new_id", "left_semi").isEmpty():
            break
        folds = cut_lineage(folds.join(onward, "new_id", "left").select("old_id", F.coalesce("last_id", "new_id").alias("new_id")))
    left = catalog.courses.join(folds.select(F.col("old_id").alias("id")), "id", "left_anti")
    terms = cut_lineage(multi_term_remap(left, catalog.course_codes).where("old_id <> new_id"))
    onward = terms.select(F.col("old_id").alias("new_id"), F.col("new_id").alias("last_id"))
    return folds.join(onward, "new_id", "left").select("old_id", F.coalesce("last_id", "new_id").alias("new_id")).unionByName(terms)


def merged_catalog(catalog: Catalog) -> Catalog:
    """The catalog with labs and sequences merged. Each course left has the units and terms of all courses that
    went into it, their number as ``n_folded``, and their code and prerequisite rows."""
    ids = cut_lineage(merged_ids(catalog))
    new = remap_children(catalog, ids)
    offered = {term: F.coalesce(F.bool_or(term), F.lit(False)).alias(term) for term in ("fall", "spring", "summer")}
    whole = (
        catalog.courses.join(ids.withColumnRenamed("old_id", "id"), "id", "left")
        .groupBy(F.coalesce("new_id", "id").alias("id"))
        .agg(F.sum("units").alias("units"), *offered.values(), (F.count("*") - 1).alias("n_folded"))
    )
    return Catalog(new.courses.drop("units", *offered).join(whole, "id"), new.course_codes, new.prereqs)


def run_merged_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The courses left after merging labs and sequences, with what each has gathered. The merged
    catalog is written; the stored tables stay as they are."""
    out = run_dir(spark, "merged-catalog")
    merged_catalog(Catalog.read(spark, folder)).write(out)
    new = Catalog.read(spark, out)
    n_codes, n_prereqs = (
        rows.groupBy("id").agg(F.count("*").alias(name)) for rows, name in ((new.course_codes, "n_codes"), (new.prereqs, "n_prereqs")))
    return new.courses.join(n_codes, "id", "left").join(n_prereqs, "id", "left").select(
        "id", "title", "units", "fall", "spring", "summer", "n_folded",
        F.coalesce("n_codes", F.lit(0)).alias("n_codes"), F.coalesce("n_prereqs", F.lit(0)).alias("n_prereqs"))


def run_merge_multi_term(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-term sequences (same department and number, terms a to c) merged into one course.
    The merged catalog is written too."""
    merged_multi_term_catalog(Catalog.read(spark, folder)).write(run_dir(spark, "merged-terms"))
    return merge_multi_term(read_table(spark, folder, "courses"), read_table(spark, folder, "course_codes"))


def run_merge_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Lab courses folded into the course with the same code without the l. The merged catalog is written too."""
    merged_labs_catalog(Catalog.read(spark, folder)).write(run_dir(spark, "merged-labs"))
    return merge_labs(read_table(spark, folder, "courses"), read_table(spark, folder, "course_codes"))


def run_merge_year_long(spark: SparkSession, folder: str, pattern: str = "year long series") -> DataFrame:
    """Multi-term sequences merged only where grading or final marks a year-long series."""
    return merge_multi_term(read_table(spark, folder, "courses"), read_table(spark, folder, "course_codes"),
                            pattern=pattern)


_OWN = """(SELECT c.*, o.full_code, o.code1, o.code2 FROM courses c JOIN (
  SELECT id, arg_min(full_code, course_code_id) AS full_code, arg_min(code1, course_code_id) AS code1,
         arg_min(code2, course_code_id) AS code2 FROM course_codes GROUP BY id) o USING (id))"""

MERGE_MULTI_TERM_SQL = f"""
WITH m AS (SELECT *, code1 || ' ' || regexp_replace(code2, '[abc]$', '') AS stem FROM {_OWN}
           WHERE regexp_matches(code2, '^[a-z]*[0-9]+[abc]$'))
SELECT stem, min(id) AS id, arg_min(title, id) AS title, sum(units)::BIGINT AS units,
       bool_or(coalesce(fall, false)) AS fall, bool_or(coalesce(spring, false)) AS spring,
       bool_or(coalesce(summer, false)) AS summer, count(*)::INTEGER AS n_members
FROM m GROUP BY stem HAVING count(*) >= 2
"""

MERGE_YEAR_LONG_SQL = f"""
WITH m AS (SELECT *, code1 || ' ' || regexp_replace(code2, '[abc]$', '') AS stem FROM {_OWN}
           WHERE regexp_matches(code2, '^[a-z]*[0-9]+[abc]$')
             AND (coalesce(contains(lower(grading), 'year long series'), false)
                  OR coalesce(contains(lower(final), 'year long series'), false)))
SELECT stem, min(id) AS id, arg_min(title, id) AS title, sum(units)::BIGINT AS units,
       bool_or(coalesce(fall, false)) AS fall, bool_or(coalesce(spring, false)) AS spring,
       bool_or(coalesce(summer, false)) AS summer, count(*)::INTEGER AS n_members
FROM m GROUP BY stem HAVING count(*) >= 2
"""

MERGE_LABS_SQL = f"""
WITH o AS {_OWN},
l AS (SELECT id AS lab_id, units AS lab_units, regexp_replace(full_code, 'l$', '') AS base_code
      FROM o WHERE regexp_matches(code2, '^[a-z]*[0-9]+[a-z]*l$')),
j AS (SELECT l.lab_id, o.id AS base_id, o.units + l.lab_units AS units
      FROM l JOIN o ON o.full_code = l.base_code WHERE o.id <> l.lab_id)
SELECT lab_id, min(base_id) AS base_id, arg_min(units, base_id)::BIGINT AS units FROM j GROUP BY lab_id
"""
