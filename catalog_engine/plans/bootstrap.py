"""A first catalog from nothing but the stored crawl.

Departments are numbered in the order of the directory page. Their pages are then read in that order, so
that a course listed by two departments belongs to the one that the directory names first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine import rules
from catalog_engine.operators import extract
from catalog_engine.plans import ingest
from catalog_engine.session import run_dir
from catalog_engine.sources.pages import page_scan, without_query
from catalog_engine.sources.tables import SCHEMAS, Catalog, read_table


def linked_pages(current: DataFrame, root_url: str = rules.ROOT_URL) -> DataFrame:
    """Pages that the directory links to, with ``page_order``: the place of the first such link, then the url."""
    directory = current.where(F.col("url").endswith("/courses/"))
    links = (
        extract.placed_links(directory).where("href IS NOT NULL")
        .groupBy(F.concat(F.lit(root_url), F.col("href")).alias("target"))
        .agg(F.min(F.struct("page_id", "list_pos", "link_pos")).alias("link"))
    )
    pages = current.withColumn("target", without_query(F.col("url"))).join(links, "target")
    return pages.withColumn("page_order", F.struct("link", "url")).drop("target", "link")


def bootstrap(pages: DataFrame, categories: DataFrame, catalog: Catalog) -> tuple[DataFrame, Catalog, DataFrame]:
    """All departments, the course rows to append, and the rejected blocks with their reasons.

    The given tables are empty at first. Given those that an earlier run made from the same pages, nothing is added."""
    current = page_scan(pages)
    departments = ingest.append_new_departments(categories, ingest.department_ingest(current, categories))
    _, new_rows, rejects = ingest.ingest_pages(linked_pages(current), catalog)
    return departments, new_rows, rejects


def run_catalog_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """A catalog built from the stored crawl alone; one row per department with its courses and listings."""
    out = run_dir(spark, "bootstrap")
    nothing = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("categories", "courses", "course_codes", "prereqs")}
    categories = nothing.pop("categories")
    departments, courses, rejects = bootstrap(read_table(spark, folder, "catalog_pages"), categories, Catalog(**nothing))
    departments.write.parquet(os.path.join(out, "categories"))
    rejects.write.parquet(os.path.join(out, "rejects"))
    courses.write(out)

    own = read_table(spark, out, "course_codes").groupBy("id").agg(
        F.min_by("code1", "course_code_id").alias("short"), F.count("*").alias("n"))
    counts = own.groupBy("short").agg(F.count("*").alias("n_courses"), F.sum("n").alias("n_codes"))
    return read_table(spark, out, "categories").join(counts, "short", "left").select(
        "ord", "short", "long_s", F.coalesce("n_courses", F.lit(0)).alias("n_courses"), F.coalesce("n_codes", F.lit(0)).alias("n_codes"))
