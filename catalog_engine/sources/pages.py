"""The stored crawl: current page versions, changed pages, department pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine import rules
from catalog_engine.functions.html import start_tag, without_comments_and_scripts
from catalog_engine.operators.extract import directory_links
from catalog_engine.sources import storage
from catalog_engine.sources.tables import read_table


def has_html() -> F.Column:
    return F.col("html").isNotNull() & (F.col("html") != "")


def page_scan(pages: DataFrame) -> DataFrame:
    """One current version per url among fetches with markup: the latest
    ``fetched_at``, ties broken by the larger ``page_id``; ``n_fetches``
    counts every fetch of the url, failed ones included.

    One grouping on the small columns counts the fetches and picks the winner, and the
    markup is then joined once on ``page_id``, so large page bodies are not
    carried through the aggregation.
    """
    latest = F.max(F.when(has_html(), F.struct("fetched_at", "page_id")))
    picked = pages.groupBy("url").agg(F.count(F.lit(1)).cast("int").alias("n_fetches"), latest.alias("v")).where("v IS NOT NULL")
    bodies = pages.select("page_id", "html", "fetched_at")
    return picked.select("url", "n_fetches", F.col("v.page_id").alias("page_id")).join(bodies, "page_id").select(
        "url", "page_id", "html", "n_fetches", "fetched_at")


def stale_pages(pages: DataFrame) -> DataFrame:
    """Urls whose latest fetch has no course blocks (failed, empty or
    without catalog markup) although an earlier fetch had them: pages to
    crawl again before their courses are ingested from an older version.

    One row per such url: ``url``, ``latest_page_id``, ``latest_fetched_at``
    and the last fetch with blocks (``good_page_id``, ``good_fetched_at``).
    One grouping by url; the markup test runs once per fetch."""
    version = F.struct("fetched_at", "page_id")
    has_blocks = F.coalesce(
        without_comments_and_scripts(F.col("html")).rlike(start_tag("div", "courseblock")), F.lit(False)
    )
    per_url = pages.select("url", "page_id", "fetched_at", has_blocks.alias("has_blocks")).groupBy("url").agg(
        F.max_by(F.struct(version.alias("v"), F.col("has_blocks").alias("ok")), version).alias("latest"),
        F.max(F.when(F.col("has_blocks"), version)).alias("good"),
    )
    return per_url.where(~F.col("latest.ok") & F.col("good").isNotNull()).select(
        "url",
        F.col("latest.v.page_id").alias("latest_page_id"),
        F.col("latest.v.fetched_at").alias("latest_fetched_at"),
        F.col("good.page_id").alias("good_page_id"),
        F.col("good.fetched_at").alias("good_fetched_at"),
    )


def page_version_diff(pages: DataFrame) -> DataFrame:
    """Urls whose re-fetch changed the content. Versions are compared by a
    SHA-256 digest of the markup, so page bodies are never shuffled."""
    return (
        pages.where(has_html())
        .select("url", "fetched_at", F.sha2("html", 256).alias("digest"))
        .groupBy("url")
        .agg(
            F.count_distinct("digest").cast("int").alias("n_versions"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
        .where(F.col("n_versions") >= 2)
    )


def saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A crawl saved as one file per page, named ``<page_id>.html``: ``page_id``, ``html`` (the whole file, unchanged),
    ``n_bytes`` and ``path``. It can stand in for the stored crawl wherever a job reads page_id and html.

    Each file is read whole by one task. Spark passes over empty files, so these are listed and added.
    A file with another name has no page_id."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.html").select(
        F.col("value").alias("html"), F.col("_metadata.file_size").alias("n_bytes"), F.col("_metadata.file_path").alias("path"))
    empty = [("", 0, path) for path in storage.empty_files(spark, f"{folder}/*.html")]
    files = files.unionByName(spark.createDataFrame(empty, "html STRING, n_bytes BIGINT, path STRING"))
    name = F.regexp_extract("path", r"([0-9]+)\.html$", 1)
    return files.select(F.when(F.substring_index("path", "/", -1) == F.concat(name, F.lit(".html")), name.try_cast("bigint")).alias("page_id"),
                        "html", "n_bytes", "path")


def without_query(url: F.Column) -> F.Column:
    return F.regexp_replace(url, r"\?.*$", "")


def department_pages(
    pages: DataFrame, letters: str = rules.LETTERS, root_url: str = rules.ROOT_URL
) -> DataFrame:
    """Stored pages that the enabled directory letters link to: one row per
    (href, page_id) whose url without its query string is the link target."""
    links = (
        directory_links(pages)
        .select(F.lower("letter").alias("letter"), "href")
        .where(F.col("letter").isin(list(letters)) & F.col("href").isNotNull())
        .groupBy("href")
        .agg(F.min("letter").alias("letter"))
        .select("letter", "href", F.concat(F.lit(root_url), F.col("href")).alias("target"))
    )
    targets = pages.select("page_id", "url", without_query(F.col("url")).alias("target"))
    return links.join(targets, "target").select("letter", "href", "page_id", "url")


def run_page_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every crawled url."""
    return page_scan(read_table(spark, folder, "catalog_pages")).drop("fetched_at")


def run_stale_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Urls whose latest fetch lost the course blocks an earlier fetch had, for re-crawl."""
    return stale_pages(read_table(spark, folder, "catalog_pages"))


def run_page_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Urls whose re-fetch changed the content."""
    return page_version_diff(read_table(spark, folder, "catalog_pages"))


def run_department_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored department pages that the enabled directory letters link to."""
    return department_pages(read_table(spark, folder, "catalog_pages"))


PAGE_SCAN_SQL = """
WITH good AS (SELECT * FROM catalog_pages WHERE html IS NOT NULL AND html <> ''),
ranked AS (
  SELECT url, page_id, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM good)
SELECT r.url, r.page_id, r.html, n.n_fetches::INTEGER AS n_fetches
FROM ranked r JOIN (SELECT url, count(*) AS n_fetches FROM catalog_pages GROUP BY url) n USING (url)
WHERE rn = 1
"""

PAGE_VERSION_DIFF_SQL = """
SELECT url, count(DISTINCT html)::INTEGER AS n_versions,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM catalog_pages WHERE html IS NOT NULL AND html <> ''
GROUP BY url HAVING count(DISTINCT html) >= 2
"""
