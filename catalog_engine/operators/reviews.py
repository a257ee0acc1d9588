"""Review verdicts on parsed prerequisites.

Verdicts arrive as a log with repeats and late rows; the current verdict of a
course is the one reviewed last (ties by the larger verdict id), whatever the
order of arrival. It is found with one aggregation of a struct maximum, which
Spark pre-aggregates on the map side.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.session import run_dir
from catalog_engine.sources.tables import read_table


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    latest = verdicts.groupBy("id").agg(
        F.max(F.struct("reviewed_at", "verdict_id", "approved", "reviewer")).alias("v"),
        F.count(F.lit(1)).cast("int").alias("n_verdicts"),
    )
    return latest.select(
        "id",
        F.col("v.approved").alias("approved"),
        F.col("v.reviewed_at").alias("reviewed_at"),
        F.col("v.reviewer").alias("reviewer"),
        "n_verdicts",
    )


def apply_reviews(prereqs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every prerequisite row (repeats kept) with ``flag`` cleared when the
    course's current verdict approves the parse; otherwise unchanged."""
    current = latest_verdicts(verdicts).select("id", "approved")
    return prereqs.join(current, "id", "left").select(
        "id", "prereq",
        F.when(F.col("approved") == F.lit(True), F.lit(False)).otherwise(F.col("flag")).alias("flag"),
    )


def review_cycle(prereqs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row per distinct text: not pending when approved, otherwise
    pending unless every stored row of the text is marked reviewed (a NULL
    stored flag counts as pending)."""
    current = latest_verdicts(verdicts).select("id", "approved")
    texts = prereqs.groupBy("id", "prereq").agg(
        F.bool_or(F.coalesce(F.col("flag"), F.lit(True))).alias("stored")
    )
    return texts.join(current, "id", "left").select(
        "id", "prereq",
        F.when(F.col("approved") == F.lit(True), F.lit(False)).otherwise(F.col("stored")).alias("flag"),
    )


def run_latest_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The current review verdict per course from the verdict log."""
    return latest_verdicts(read_table(spark, folder, "verdicts"))


def run_apply_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Prerequisite rows with the review flag cleared where the latest verdict approved the parse."""
    return apply_reviews(read_table(spark, folder, "prereqs"), read_table(spark, folder, "verdicts"))


def run_review_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Write the updated prerequisite table to a new folder and return it."""
    out = run_dir(spark, "review-cycle")
    review_cycle(read_table(spark, folder, "prereqs"), read_table(spark, folder, "verdicts")).write.parquet(
        os.path.join(out, "prereqs"))
    return spark.read.parquet(os.path.join(out, "prereqs"))


LATEST_VERDICTS_SQL = """
SELECT id, approved, reviewed_at, reviewer, n_verdicts::INTEGER AS n_verdicts FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY reviewed_at DESC, verdict_id DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS n_verdicts
  FROM verdicts) WHERE rn = 1
"""

_CURRENT = """(SELECT id, approved FROM (
  SELECT id, approved, row_number() OVER (PARTITION BY id ORDER BY reviewed_at DESC, verdict_id DESC) AS rn
  FROM verdicts) WHERE rn = 1)"""

APPLY_REVIEWS_SQL = f"""
SELECT p.id, p.prereq, CASE WHEN v.approved THEN false ELSE p.flag END AS flag
FROM prereqs p LEFT JOIN {_CURRENT} v USING (id)
"""

REVIEW_CYCLE_SQL = f"""
WITH t AS (SELECT id, prereq, bool_or(coalesce(flag, true)) AS stored FROM prereqs GROUP BY id, prereq)
SELECT t.id, t.prereq, CASE WHEN v.approved THEN false ELSE t.stored END AS flag
FROM t LEFT JOIN {_CURRENT} v USING (id)
"""
