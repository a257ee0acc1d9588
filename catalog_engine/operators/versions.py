"""Differences between two versions of a table, whatever made them, and between two crawls of the catalog site.

Rows are cut into buckets by key, and each bucket has a digest of all its rows. Only buckets whose digests differ are compared row by
row, so two large versions that differ in little cost little more than reading them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.functions.html import start_tag, without_comments_and_scripts
from catalog_engine.operators.clean import clean_catalog
from catalog_engine.operators.extract import extracted_blocks
from catalog_engine.session import cut_lineage
from catalog_engine.sources.tables import Catalog, read_table

BUCKETS = 4_096
CRAWLED_FIELDS = ["title", "units", "level", "description", "grading", "final", "prereq"]


def table_changes(old: DataFrame, new: DataFrame, key: str, fields: list[str], buckets: int = BUCKETS) -> DataFrame:
    """(``key``, change, field, before, after) for every difference between two tables with one row per ``key``.

    A key of one side gives one row, ``delete`` or ``insert``, without a field. Otherwise each field that differs gives an ``update``
    with its values as text. Two NULLs are equal."""
    marked = [F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("-")) for name in (key, *fields)]

    def side(table: DataFrame) -> DataFrame:
        texts = F.struct(*(F.col(name).cast("string").alias(name) for name in fields))
        return table.select(key, texts.alias("row"), F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket"), F.xxhash64(*marked).alias("digest"))

    def digests(rows: DataFrame, name: str) -> DataFrame:
        whole = F.struct(F.count("*").alias("n"), F.bit_xor("digest").alias("xor"), F.sum(F.col("digest").cast("decimal(20,0)")).alias("sum"))
        return rows.groupBy("bucket").agg(whole.alias(name))

    old, new = side(old), side(new)
    differ = digests(old, "a").join(digests(new, "b"), "bucket", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("bucket")
    before, after = (rows.join(differ, "bucket", "left_semi").select(key, F.col("row").alias(name)) for rows, name in ((old, "a"), (new, "b")))
    both = before.join(after, key, "full")

    def change(name: str, field: str | None = None) -> Column:
        values = (F.col(f"{side}.{field}") if field else F.lit(None).cast("string") for side in "ab")
        return F.struct(F.lit(name).alias("change"), F.lit(field).cast("string").alias("field"), *(v.alias(n) for v, n in zip(values, ("before", "after"))))

    updates = F.filter(F.array(*(change("update", name) for name in fields)), lambda u: ~u["before"].eqNullSafe(u["after"]))
    found = F.when(F.col("a").isNull(), F.array(change("insert"))).when(F.col("b").isNull(), F.array(change("delete"))).otherwise(updates)
    return both.select(key, F.explode(found).alias("found")).select(key, "found.*")


def crawled_courses(pages: DataFrame) -> DataFrame:
    """One row (full_code, then CRAWLED_FIELDS) per course code in ``pages`` (crawl, page_id, url, fetched_at, html).

    A url counts with its latest fetch that holds a course block, so a failed fetch removes nothing; of fetches at the same time the
    later crawl's counts. Of several blocks with a code the first by url and place counts."""
    fetch = F.struct("fetched_at", "crawl", "page_id")
    blocks = without_comments_and_scripts("html").rlike(start_tag("div", "courseblock"))
    latest = pages.where(blocks).groupBy("url").agg(F.max(fetch).alias("v")).select("url", "v.crawl", "v.page_id")
    found = extracted_blocks(pages.join(latest, ["url", "crawl", "page_id"], "left_semi")).where("full_code <> ''")
    first = found.groupBy("full_code").agg(F.min_by(F.struct(*CRAWLED_FIELDS), F.struct("url", "block_pos")).alias("row"))
    return first.select("full_code", "row.*")


def crawl_changes(pages: DataFrame, later: DataFrame) -> DataFrame:
    """What a later crawl changes in the catalog that an earlier one gave."""
    fields = ["page_id", "url", "fetched_at", "html"]
    first, second = (table.select(F.lit(i).alias("crawl"), *fields) for i, table in enumerate((pages, later)))
    # Extraction is dear, and both the digests and the comparison read its rows.
    return table_changes(cut_lineage(crawled_courses(first)), cut_lineage(crawled_courses(first.unionAll(second))), "full_code", CRAWLED_FIELDS)


def catalog_changes(old: Catalog, new: Catalog) -> DataFrame:
    """(table_name, id, change, field, before, after) between two catalogs. ``id`` is the key of the table: ``id`` of courses and
    ``course_code_id`` of codes."""
    parts = []
    for name, key in (("courses", "id"), ("course_codes", "course_code_id")):
        before, after = getattr(old, name), getattr(new, name)
        fields = [c for c in before.columns if c != key and c in after.columns]
        parts.append(table_changes(before, after, key, fields).select(F.lit(name).alias("table_name"), F.col(key).alias("id"), "change", "field", "before", "after"))
    return parts[0].unionAll(parts[1])


# --- jobs over a table folder ---------------------------------------------------------


def run_crawl_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Courses that a second crawl added, removed or changed."""
    return crawl_changes(read_table(spark, folder, "catalog_pages"), read_table(spark, folder, "recrawl_pages"))


def run_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What cleaning changed in the stored catalog, told from the two versions alone."""
    old = Catalog.read(spark, folder)
    return catalog_changes(old, clean_catalog(old).catalog)
