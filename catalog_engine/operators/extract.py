"""Extraction of departments and course blocks from stored catalog pages.

Everything here is a narrow, per-page transformation: a page is split into its
course blocks with one ``posexplode(split(...))`` and every field is read from
the block with built-in regular-expression functions, so extraction runs
inside the scan stage, without a shuffle. Label/value details are kept as an
array per block and read with higher-order functions, which avoids a pivot
(and its shuffle) when a field is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine import rules
from catalog_engine.functions.codes import (
    code_department,
    code_number,
    normalize_code,
    rstrip_ws,
    strip_ws,
)
from catalog_engine.functions.html import (
    inner_of,
    start_tag,
    text_of,
    without_comments_and_scripts,
)
from catalog_engine.sources.tables import read_table

BLOCK_START = start_tag("div", "courseblock")
SECTION = rf"(?s){start_tag('div', 'course-section')}(.*?)</div\s*>"
PARAGRAPH = r"(?s)<p\b[^>]*>(.*?)</p\s*>"
STRONG_FIRST = r"(?s)^\s*<strong\b[^>]*>(.*?)</strong\s*>(.*)$"
ATOZ = r"""(?is)<div\b[^>]*\sid\s*=\s*["']atozindex["'][^>]*>(.*?)</div\s*>"""

PREREQ_LABEL = "Prerequisites:"
LEVEL_LABEL = "Subject/Course Level:"
GRADING_FINAL_LABEL = "Grading/Final exam status:"
GRADING_LABEL = "Grading:"
LISTED_LABEL = "Also listed as:"


# --- blocks --------------------------------------------------------------------


def course_blocks(pages: DataFrame) -> DataFrame:
    """One row per course block: the page's columns (without ``html``),
    ``block_pos`` from 1 in page order and the block's ``block`` markup.

    Comments and scripts are removed first, so blocks inside them do not
    count. NULL or empty pages give no rows.
    """
    keep = [c for c in pages.columns if c != "html"]
    pieces = F.split(without_comments_and_scripts("html"), BLOCK_START, -1)
    return (
        pages.select(*keep, F.posexplode(pieces).alias("block_pos", "block"))
        .where(F.col("block_pos") > 0)
        .withColumn("block_pos", F.col("block_pos").cast("int"))
    )


def _details(block: Column) -> Column:
    """Array of (label, value) detail pairs of a block in page order.

    In each course section the first paragraph is a heading and skipped;
    every later paragraph that starts with a ``strong`` element gives the
    strong text as label and the rest, minus its first character, as value.
    """
    sections = F.regexp_extract_all(block, F.lit(SECTION), 1)

    def pairs(section: Column) -> Column:
        paras = F.regexp_extract_all(section, F.lit(PARAGRAPH), 1)
        labelled = F.filter(paras, lambda p, i: (i > 0) & p.rlike(STRONG_FIRST))
        return F.transform(
            labelled,
            lambda p: F.struct(
                text_of(F.regexp_extract(p, STRONG_FIRST, 1)).alias("label"),
                strip_ws(F.substr(text_of(F.regexp_extract(p, STRONG_FIRST, 2)), F.lit(2))).alias("value"),
            ),
        )

    return F.flatten(F.transform(sections, pairs))


def _last_value(details: Column, label: str) -> Column:
    """Value of the last detail with ``label``; NULL when there is none."""
    hits = F.filter(details, lambda d: d["label"] == F.lit(label))
    return F.try_element_at(hits, F.lit(-1))["value"]


def block_fields(blocks: DataFrame, year: int = rules.SCHOOL_YEAR) -> DataFrame:
    """Every field the ingest needs, read from each block."""
    b = F.col("block")
    code_raw = inner_of(b, "span", "code")
    hours = strip_ws(text_of(inner_of(b, "span", "hours")))
    desc = text_of(inner_of(b, "p", "courseblockdesc"))
    lines = F.split(desc, "\n", -1)
    first_line = F.lower(F.try_element_at(lines, F.lit(1)))
    second = F.try_element_at(lines, F.lit(2))
    third = F.try_element_at(lines, F.lit(3))
    out = blocks.select(
        *[c for c in blocks.columns if c != "block"],
        code_raw.alias("code_raw"),
        normalize_code(text_of(code_raw)).alias("full_code"),
        text_of(inner_of(b, "span", "title")).alias("title"),
        hours.alias("hours"),
        F.round(F.substring_index(hours, " ", 1).try_cast("decimal(20,6)"), 0)
        .try_cast("int")
        .alias("units"),
        F.when(second != "", second).otherwise(third).alias("description"),
        F.coalesce(first_line.contains(f"fall {year}"), F.lit(False)).alias("fall"),
        F.coalesce(first_line.contains(f"spring {year + 1}"), F.lit(False)).alias("spring"),
        F.coalesce(first_line.contains(f"summer {year + 1}"), F.lit(False)).alias("summer"),
        _details(b).alias("details"),
    )
    d = F.col("details")
    level_value = _last_value(d, LEVEL_LABEL)
    gf = rstrip_ws(F.lower(_last_value(d, GRADING_FINAL_LABEL)))
    final_only = (F.regexp_count(gf, F.lit(r"\.")) == 1) | gf.contains("e.g.")
    after_first = strip_ws(
        F.when(F.instr(gf, ".") > 0, F.substr(gf, F.instr(gf, ".") + 1))
    )
    split_final = F.regexp_replace(after_first, r"\.$", "")
    grading_alone = F.regexp_replace(rstrip_ws(F.lower(_last_value(d, GRADING_LABEL))), r"\.$", "")
    listed = F.flatten(
        F.transform(
            F.filter(d, lambda x: x["label"] == F.lit(LISTED_LABEL)),
            lambda x: F.split(x["value"], "/", -1),
        )
    )
    return out.select(
        "*",
        F.lower(strip_ws(_last_value(d, PREREQ_LABEL))).alias("prereq"),
        F.when(level_value.isNotNull(), strip_ws(F.lower(F.substring_index(level_value, "/", -1)))).alias("level"),
        F.coalesce(
            F.when(gf.isNotNull() & ~final_only, F.substring_index(gf, ".", 1)), grading_alone
        ).alias("grading"),
        F.when(gf.isNotNull() & final_only, gf)
        .when(gf.isNotNull(), F.when(split_final != "", split_final))
        .alias("final"),
        F.concat(
            F.array(F.col("full_code")), F.transform(listed, lambda c: normalize_code(c))
        ).alias("listings"),
    )


def extracted_blocks(pages: DataFrame, year: int = rules.SCHOOL_YEAR) -> DataFrame:
    """Blocks of ``pages`` with all their fields."""
    return block_fields(course_blocks(pages), year)


# --- per-field views (one row per block) ------------------------------------


def course_header(pages: DataFrame) -> DataFrame:
    return extracted_blocks(pages).select("page_id", "block_pos", "full_code", "title")


def course_units(pages: DataFrame) -> DataFrame:
    return extracted_blocks(pages).select("page_id", "block_pos", "hours", "units")


def term_flags(pages: DataFrame, year: int = rules.SCHOOL_YEAR) -> DataFrame:
    return extracted_blocks(pages, year).select("page_id", "block_pos", "fall", "spring", "summer")


def course_description(pages: DataFrame) -> DataFrame:
    return extracted_blocks(pages).select("page_id", "block_pos", "description")


def detail_fields(pages: DataFrame) -> DataFrame:
    """One row per block and label; when a label repeats the last one wins."""
    blocks = extracted_blocks(pages).select("page_id", "block_pos", "details")
    last_only = F.filter(
        F.col("details"),
        lambda d, i: F.size(
            F.filter(F.col("details"), lambda e, j: (j > i) & (e["label"] == d["label"]))
        )
        == 0,
    )
    return blocks.select("page_id", "block_pos", F.explode(last_only).alias("d")).select(
        "page_id", "block_pos", F.col("d.label").alias("label"), F.col("d.value").alias("value")
    )


def prereq_text(pages: DataFrame) -> DataFrame:
    return (
        extracted_blocks(pages)
        .where(F.col("prereq").isNotNull())
        .select("page_id", "block_pos", "prereq")
    )


def course_level(pages: DataFrame) -> DataFrame:
    return extracted_blocks(pages).select("page_id", "block_pos", "level")


def grading_final(pages: DataFrame) -> DataFrame:
    return extracted_blocks(pages).select("page_id", "block_pos", "grading", "final")


def cross_listings(pages: DataFrame) -> DataFrame:
    """One row per listing: the block's own code first, then the codes it is
    also listed as, in written order; repeats kept."""
    return extracted_blocks(pages).select(
        "page_id",
        "block_pos",
        F.posexplode("listings").alias("listing_pos", "code"),
    ).withColumn("listing_pos", F.col("listing_pos").cast("int"))


def split_listing(code: Column) -> tuple[Column, Column]:
    return code_department(code), code_number(code)


# --- directory ------------------------------------------------------------------


def _directory_inner(html: Column) -> Column:
    clean = without_comments_and_scripts(html)
    return F.when(clean.rlike(ATOZ), F.regexp_extract(clean, ATOZ, 1))


def directory_links(pages: DataFrame) -> DataFrame:
    """Department links of the A-to-Z directory: the i-th heading is paired
    with the i-th list; one row per link with its 1-based position."""
    return placed_links(pages).drop("list_pos")


def placed_links(pages: DataFrame) -> DataFrame:
    """``directory_links`` with ``list_pos``, the place of the link's list on the page."""
    inner = _directory_inner(F.col("html"))
    heads = F.transform(
        F.regexp_extract_all(inner, F.lit(r"(?is)<h2\b([^>]*)>"), 1),
        lambda attrs: F.when(
            attrs.rlike(r"""(?i)(?:^|\s)id\s*=\s*["'][^"']*["']"""),
            F.regexp_extract(attrs, r"""(?i)(?:^|\s)id\s*=\s*["']([^"']*)["']""", 1),
        ),
    )
    lists = F.regexp_extract_all(inner, F.lit(r"(?is)<ul\b[^>]*>(.*?)</ul\s*>"), 1)
    n = F.least(F.size(heads), F.size(lists))
    paired = F.arrays_zip(F.slice(heads, 1, n).alias("letter"), F.slice(lists, 1, n).alias("ul"))
    groups = pages.where(F.col("html").isNotNull()).select(
        "page_id", F.posexplode(F.when(inner.isNotNull(), paired)).alias("list_pos", "g")
    )
    hrefs = F.transform(
        F.regexp_extract_all(F.col("g.ul"), F.lit(r"(?is)<a\b([^>]*)>"), 1),
        lambda attrs: F.when(
            attrs.rlike(r"""(?i)(?:^|\s)href\s*=\s*["'][^"']*["']"""),
            F.regexp_extract(attrs, r"""(?i)(?:^|\s)href\s*=\s*["']([^"']*)["']""", 1),
        ),
    )
    return groups.select(
        "page_id",
        "list_pos",
        F.col("g.letter").alias("letter"),
        F.posexplode(hrefs).alias("link_pos", "href"),
    ).select("page_id", "list_pos", "letter", (F.col("link_pos") + 1).cast("int").alias("link_pos"), "href")


def departments(pages: DataFrame) -> DataFrame:
    """Department names from the directory: one row per list item with a
    parenthesised short code; ``pos`` counts all items from 1."""
    inner = _directory_inner(F.col("html"))
    items = F.regexp_extract_all(inner, F.lit(r"(?is)<li\b[^>]*>(.*?)</li\s*>"), 1)
    rows = pages.where(F.col("html").isNotNull()).select(
        "page_id", F.posexplode(F.when(inner.isNotNull(), items)).alias("pos", "li")
    )
    anchor = r"(?is)<a\b[^>]*>(.*?)</a\s*>"
    text = F.lower(text_of(F.when(F.col("li").rlike(anchor), F.regexp_extract("li", anchor, 1))))
    return (
        rows.select("page_id", (F.col("pos") + 1).cast("int").alias("pos"), text.alias("t"))
        .where(F.col("t").rlike(r"\([^)]*\)"))
        .select(
            "page_id",
            "pos",
            strip_ws(F.substring_index("t", "(", 1)).alias("long_s"),
            F.regexp_extract("t", r"\(([^)]*)\)", 1).alias("short"),
        )
    )


# --- jobs over a table folder ------------------------------------------------


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_pages")


def run_course_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Course blocks of every stored page, in page order, with their raw code markup."""
    return extracted_blocks(_pages(spark, folder)).select("page_id", "block_pos", "code_raw")


def run_course_header(spark: SparkSession, folder: str) -> DataFrame:
    """Code and title of every course block, read from its heading."""
    return course_header(_pages(spark, folder))


def run_course_units(spark: SparkSession, folder: str) -> DataFrame:
    """Hours text and integer units of every course block."""
    return course_units(_pages(spark, folder))


def run_term_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every course block runs in fall, spring and summer of the school year."""
    return term_flags(_pages(spark, folder))


def run_course_description(spark: SparkSession, folder: str) -> DataFrame:
    """Description text of every course block, taken after its terms line."""
    return course_description(_pages(spark, folder))


def run_detail_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled detail values of every course block as label-value pairs."""
    return detail_fields(_pages(spark, folder))


def run_prereq_text(spark: SparkSession, folder: str) -> DataFrame:
    """Prerequisite text of every course block, lower-cased."""
    return prereq_text(_pages(spark, folder))


def run_course_level(spark: SparkSession, folder: str) -> DataFrame:
    """Course level of every block, from its subject and level detail."""
    return course_level(_pages(spark, folder))


def run_grading_final(spark: SparkSession, folder: str) -> DataFrame:
    """Grading and final exam values of every course block."""
    return grading_final(_pages(spark, folder))


def run_cross_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every code of every course block: its own code first, then the also-listed codes."""
    return cross_listings(_pages(spark, folder))


def run_directory_links(spark: SparkSession, folder: str) -> DataFrame:
    """Department links of the A-to-Z directory, each with its letter heading."""
    return directory_links(_pages(spark, folder))


def run_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Department long names and short codes read from the directory pages."""
    return departments(_pages(spark, folder))
