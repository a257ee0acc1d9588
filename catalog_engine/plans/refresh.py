"""The whole batch: ingest, working copy, cleaning, review and parsing.

Every stage writes complete tables into its own folder of one run folder and
the next stage reads them back, so a failed run leaves earlier outputs
intact and a finished run can be switched to as a unit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from catalog_engine.operators import requirements as req
from catalog_engine.operators.reviews import review_cycle
from catalog_engine.plans.cleaning import catalog_cleaning
from catalog_engine.plans.ingest import after_ingest, append_new_departments, course_ingest, department_ingest
from catalog_engine.session import run_dir
from catalog_engine.sources.tables import Catalog, read_table


def catalog_refresh(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Run every stage over the tables in ``folder``; returns one row per
    written table with its row count."""
    pages = read_table(spark, folder, "catalog_pages")
    categories = read_table(spark, folder, "categories")

    new_departments = department_ingest(pages, categories)
    append_new_departments(categories, new_departments).write.parquet(os.path.join(out_dir, "categories"))
    categories = spark.read.parquet(os.path.join(out_dir, "categories"))

    base = Catalog.read(spark, folder)
    course_ingest(spark, pages, base, os.path.join(out_dir, "ingest"))
    ingested = after_ingest(spark, base, os.path.join(out_dir, "ingest"))

    cleaned, _, _ = catalog_cleaning(spark, ingested, os.path.join(out_dir, "cleaning"))
    reviewed = review_cycle(cleaned.prereqs, read_table(spark, folder, "verdicts"))
    reviewed.write.parquet(os.path.join(out_dir, "reviewed_prereqs"))
    reviewed = spark.read.parquet(os.path.join(out_dir, "reviewed_prereqs"))

    texts = req.pending_prereqs(reviewed, cleaned.course_codes)
    req.leaves(texts, categories).write.parquet(os.path.join(out_dir, "leaves"))
    leaves = spark.read.parquet(os.path.join(out_dir, "leaves"))
    req.render_requirements(texts, leaves).write.parquet(os.path.join(out_dir, "requirements"))

    outputs = {
        "categories": os.path.join(out_dir, "categories"),
        "ingest_rejects": os.path.join(out_dir, "ingest", "rejects"),
        "courses": os.path.join(out_dir, "cleaning", "cleaned", "courses"),
        "course_codes": os.path.join(out_dir, "cleaning", "cleaned", "course_codes"),
        "prereqs": os.path.join(out_dir, "reviewed_prereqs"),
        "change_log": os.path.join(out_dir, "cleaning", "cleaned", "change_log"),
        "leaves": os.path.join(out_dir, "leaves"),
        "requirements": os.path.join(out_dir, "requirements"),
    }
    counts = [(name, spark.read.parquet(path).count()) for name, path in outputs.items()]
    return spark.createDataFrame(counts, "table_name STRING, n_rows BIGINT")


def run_catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch over a table folder; one row per written table with its row count."""
    return catalog_refresh(spark, folder, run_dir(spark, "catalog-refresh"))
