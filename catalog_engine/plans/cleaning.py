"""Batch jobs that rewrite the working catalog.

Parquet tables are not updated in place: each run writes complete new tables
into a fresh folder, and the folder is used only after all of its tables are
written, so readers never see a half-cleaned catalog and the raw tables are
never touched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.operators.clean import (
    ASSIGN_DIVISION_SQL,
    KEPT_ON_ASSIGNED_SQL,
    RECODE_FIELDS_SQL,
    cascade_delete,
    clean_catalog,
)
from catalog_engine.session import run_dir
from catalog_engine.sources import storage
from catalog_engine.sources.tables import Catalog


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    return Catalog(
        spark.read.parquet(os.path.join(folder, "courses")),
        spark.read.parquet(os.path.join(folder, "course_codes")),
        spark.read.parquet(os.path.join(folder, "prereqs")),
    )


def publish(catalog: Catalog, folder: str) -> Catalog:
    """Write the three tables and return them as read back from ``folder``."""
    catalog.write(folder)
    return read_catalog(catalog.courses.sparkSession, folder)


def working_copy(catalog: Catalog) -> Catalog:
    """Working tables equal to the raw ones, every prerequisite pending."""
    return Catalog(
        catalog.courses,
        catalog.course_codes,
        catalog.prereqs.select("id", "prereq", F.lit(True).alias("flag")),
    )


def catalog_cleaning(spark: SparkSession, raw: Catalog, out_dir: str) -> tuple[Catalog, DataFrame, DataFrame]:
    """Working copy, then the cleaning rules. All tables and the change log are written to a
    staging folder, which becomes ``cleaned/`` under ``out_dir`` with one rename. Returns the cleaned catalog, the
    change log and the per-course summary, read back.

    The working copy is not written: it is the raw tables with every
    prerequisite pending, which the cleaning reads directly, so a run writes
    only its results and not a second copy of the catalog."""
    cleaned = clean_catalog(working_copy(raw), drop_on_assigned=True, judge_once=True)
    staged, final = os.path.join(out_dir, "_staging"), os.path.join(out_dir, "cleaned")
    cleaned.catalog.write(staged)
    cleaned.change_log.write.parquet(os.path.join(staged, "change_log"))
    storage.publish(spark, staged, final)
    new, log = read_catalog(spark, final), spark.read.parquet(os.path.join(final, "change_log"))
    summary = (
        new.courses.select("id", "division", "level", "grading", "final")
        .join(new.course_codes.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("n_codes")), "id", "left")
        .select("id", "division", "level", "grading", "final",
                F.coalesce("n_codes", F.lit(0)).cast("int").alias("n_codes"))
    )
    return new, log, summary


def run_catalog_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned working catalog written as new tables with its change log; one summary row per kept course."""
    _, _, summary = catalog_cleaning(spark, Catalog.read(spark, folder), run_dir(spark, "catalog-cleaning"))
    return summary


def run_working_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Working tables written from the raw ones with every prerequisite pending; returns the prerequisites."""
    out = run_dir(spark, "working-copy")
    return publish(working_copy(Catalog.read(spark, folder)), out).prereqs


def run_cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the courses with zero units from all three tables (twice, to
    show the deletion is idempotent) and count what remains."""
    raw = Catalog.read(spark, folder)
    ids = raw.courses.where(F.col("units") == 0).select("id")
    out = run_dir(spark, "cascade-delete")
    once = publish(cascade_delete(raw, ids), os.path.join(out, "once"))
    twice = publish(cascade_delete(once, ids), os.path.join(out, "twice"))
    return (
        twice.courses.select(F.lit("courses").alias("table_name"))
        .unionByName(twice.course_codes.select(F.lit("course_codes").alias("table_name")))
        .unionByName(twice.prereqs.select(F.lit("prereqs").alias("table_name")))
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))
    )


CASCADE_DELETE_SQL = """
WITH ids AS (SELECT id FROM courses WHERE units = 0)
SELECT 'courses' AS table_name, count(*) AS n_rows FROM courses WHERE id NOT IN (SELECT id FROM ids)
UNION ALL
SELECT 'course_codes', count(*) FROM course_codes WHERE id NOT IN (SELECT id FROM ids)
UNION ALL
SELECT 'prereqs', count(*) FROM prereqs WHERE id NOT IN (SELECT id FROM ids)
"""

WORKING_COPY_SQL = "SELECT id, prereq, true AS flag FROM prereqs"

CATALOG_CLEANING_SQL = f"""
WITH div AS ({ASSIGN_DIVISION_SQL}),
kept AS ({KEPT_ON_ASSIGNED_SQL}),
rec AS ({RECODE_FIELDS_SQL}),
codes AS (SELECT id FROM course_codes),
n AS (SELECT id, count(*)::INTEGER AS n_codes FROM codes GROUP BY id)
SELECT k.id, div.division, rec.level, rec.grading, rec.final, coalesce(n.n_codes, 0)::INTEGER AS n_codes
FROM kept k JOIN div USING (id) JOIN rec USING (id) LEFT JOIN n USING (id)
"""
