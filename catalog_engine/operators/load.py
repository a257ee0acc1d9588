"""Loading extracted rows into the catalog: aliases, departments, new courses,
ids and upserts.

Course acceptance depends on arrival order: a block is new when its own code
is not stored and no earlier *accepted* block lists it, and a skipped block
lists nothing. ``accept_in_order`` decides this exactly with rounds of
relational steps instead of a sequential scan: in each round every undecided
block whose own code is listed by no earlier undecided block is decided (it is
accepted unless an earlier accepted block lists its code), and blocks listed
by an earlier accepted block are rejected. The earliest undecided block is
always decided, so the rounds end; their number is the length of the longest
chain of blocks listing each other, not the number of blocks. Each round is
checkpointed, which keeps the plan small and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_engine.functions.codes import strip_ws
from catalog_engine.session import cut_lineage
from catalog_engine.sources.tables import read_table


# --- departments --------------------------------------------------------------


def department_aliases(categories: DataFrame) -> DataFrame:
    """Every (short, alias) pair, trimmed, plus (short, NULL) for each short
    without an alias. A short may have several aliases."""
    trimmed = categories.select(strip_ws("short").alias("short"), strip_ws("alt").alias("alt"))
    pairs = trimmed.where(F.col("alt").isNotNull()).distinct()
    bare = (
        trimmed.select("short").distinct()
        .join(pairs.select("short"), "short", "left_anti")
        .select("short", F.lit(None).cast("string").alias("alt"))
    )
    return pairs.unionByName(bare)


def append_departments(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """The dimension after appending ``batch``: only shorts not yet present
    are inserted, the first row by ``ord`` winning. Appending the same batch
    again changes nothing."""
    prepared = batch.select(
        "short", F.lower(strip_ws("long_s")).alias("long_s"), "alt", "ord"
    )
    first = (
        prepared.groupBy("short")
        .agg(F.min(F.struct("ord", "long_s", "alt")).alias("r"))
        .select("short", F.col("r.long_s").alias("long_s"), F.col("r.alt").alias("alt"),
                F.col("r.ord").alias("ord"))
    )
    new = first.join(existing.select("short"), "short", "left_anti")
    return existing.select("short", "long_s", "alt", "ord").unionByName(new)


# --- ordered acceptance ---------------------------------------------------------


def accept_in_order(blocks: DataFrame, stored_codes: DataFrame, settled: bool = False) -> DataFrame:
    """Decide which blocks are new courses.

    ``blocks`` needs ``o`` (a struct giving arrival order, unique per block),
    ``own_code`` and ``listings`` (own code first, then also-listed codes).
    ``stored_codes`` has one column ``full_code``. Returns ``blocks`` with a
    boolean ``accepted``. ``settled`` says that reading ``blocks`` again costs little,
    so that they are not stored once more.
    """
    base = blocks if settled else cut_lineage(blocks)
    stored = stored_codes.select(F.col("full_code").alias("own_code")).distinct()
    undecided = cut_lineage(
        base.where(F.col("own_code").isNotNull())
        .join(stored, "own_code", "left_anti")
        .select("o", "own_code", F.array_distinct("listings").alias("codes"))
    )
    schema_o = base.schema["o"].dataType.simpleString()
    spark = blocks.sparkSession
    accepted_codes = spark.createDataFrame([], f"code STRING, o {schema_o}")
    accepted = spark.createDataFrame([], f"o {schema_o}")

    while undecided.count() > 0:
        listed = undecided.select("o", F.explode("codes").alias("code")).where(F.col("code").isNotNull())
        first_listing = listed.groupBy("code").agg(F.min("o").alias("first_o"))
        first_accepted = accepted_codes.groupBy("code").agg(F.min("o").alias("acc_o"))
        judged = cut_lineage(
            undecided.join(first_listing, undecided.own_code == first_listing.code, "left")
            .drop("code")
            .join(first_accepted, undecided.own_code == first_accepted.code, "left")
            .select(
                "o", "own_code", "codes",
                F.coalesce(F.col("acc_o") < F.col("o"), F.lit(False)).alias("blocked"),
                (F.col("first_o") >= F.col("o")).alias("free"),
            )
        )
        newly = judged.where(F.col("free") & ~F.col("blocked"))
        accepted = cut_lineage(accepted.unionByName(newly.select("o")))
        accepted_codes = cut_lineage(
            accepted_codes.unionByName(newly.select(F.explode("codes").alias("code"), "o"))
        )
        undecided = cut_lineage(
            judged.where(~F.col("free") & ~F.col("blocked")).select("o", "own_code", "codes")
        )

    marked = accepted.select("o", F.lit(True).alias("accepted"))
    return base.join(marked, "o", "left").withColumn(
        "accepted", F.coalesce(F.col("accepted"), F.lit(False))
    )


def order_offsets(df: DataFrame, group: str, within: str, sizes: dict[str, Column]) -> DataFrame:
    """Add, for every ``name, size`` of ``sizes``, a column ``name``: the sum
    of ``size`` over all rows ordered before each row, in order of ``group``
    then ``within``.

    No step passes all rows through one task. Rows are summed per group
    (page); the group sums are range-partitioned in group order and
    checkpointed, which fixes each group's partition; the per-partition
    totals (one row per partition, so their number is bounded by the
    partition count) give each partition its starting offset; a running sum
    inside each partition gives each group's start, and a running sum inside
    each group gives each row's.
    """
    names = list(sizes)
    sized = df.select("*", *[c.cast("long").alias(f"_s_{n}") for n, c in sizes.items()])
    per_group = sized.groupBy(group).agg(*[F.sum(f"_s_{n}").alias(f"_g_{n}") for n in names])
    ranged = cut_lineage(
        per_group.repartitionByRange(group).withColumn("_part", F.spark_partition_id())
    )
    part_totals = ranged.groupBy("_part").agg(*[F.sum(f"_g_{n}").alias(f"_p_{n}") for n in names])
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_start = part_totals.select(
        "_part", *[F.coalesce(F.sum(f"_p_{n}").over(earlier_parts), F.lit(0)).alias(f"_ps_{n}") for n in names]
    )
    earlier_groups = Window.partitionBy("_part").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    group_start = ranged.join(F.broadcast(part_start), "_part").select(
        group,
        *[(F.col(f"_ps_{n}") + F.coalesce(F.sum(f"_g_{n}").over(earlier_groups), F.lit(0))).alias(f"_gs_{n}")
          for n in names],
    )
    earlier_rows = Window.partitionBy(group).orderBy(within).rowsBetween(Window.unboundedPreceding, -1)
    return sized.join(group_start, group).select(
        *df.columns,
        *[(F.col(f"_gs_{n}") + F.coalesce(F.sum(f"_s_{n}").over(earlier_rows), F.lit(0))).alias(n)
          for n in names],
    )


def table_max(df: DataFrame, column: str) -> int:
    """Current maximum of a key column (0 for an empty table)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


def assign_ids(
    accepted_blocks: DataFrame, group: str, within: str, max_id: int, max_code_id: int
) -> DataFrame:
    """Number accepted blocks in arrival order above ``max_id`` and their
    listings above ``max_code_id``.

    ``accepted_blocks`` needs the ordering columns ``group`` (page order) and
    ``within`` (position in page) and ``listings``. Adds ``id`` and
    ``first_code_id`` (the own code's ``course_code_id``; the other listings
    follow consecutively).
    """
    counted = order_offsets(
        accepted_blocks, group, within,
        {"_blocks_before": F.lit(1), "_listings_before": F.size("listings")},
    )
    return counted.withColumn("id", F.lit(max_id) + F.col("_blocks_before") + 1).withColumn(
        "first_code_id", F.lit(max_code_id) + F.col("_listings_before") + 1
    ).drop("_blocks_before", "_listings_before")


def listing_rows(numbered: DataFrame) -> DataFrame:
    """One row per listing of numbered blocks: ``course_code_id``, ``id``,
    ``listing_pos`` and ``full_code``."""
    return numbered.select(
        "id", "first_code_id", F.posexplode("listings").alias("listing_pos", "full_code")
    ).select(
        (F.col("first_code_id") + F.col("listing_pos")).alias("course_code_id"),
        "id",
        F.col("listing_pos").cast("int").alias("listing_pos"),
        "full_code",
    )


# --- upsert ---------------------------------------------------------------------

REFRESHED = ["description", "units", "level", "fall", "spring", "summer", "grading", "final"]


def upsert_courses(courses: DataFrame, codes: DataFrame, crawled: DataFrame) -> DataFrame:
    """Merge crawled courses into stored ones on the own code.

    ``crawled`` has ``own_code``, ``order`` (later wins), ``title`` and the
    refreshed fields. Matched stored courses keep id, title and division and
    take the crawled fields ('update'); unmatched stored courses are unchanged
    ('keep'); crawled codes matching no stored own code are new ('insert').
    """
    own = codes.groupBy("id").agg(F.min_by("full_code", "course_code_id").alias("own_code"))
    stored = courses.join(own, "id", "left")
    latest = (
        crawled.where(F.col("own_code").isNotNull())
        .groupBy("own_code")
        .agg(F.max_by(F.struct("title", *REFRESHED), F.col("order")).alias("c"))
        .select("own_code", "c.*")
    )
    renamed = latest.select("own_code", *[F.col(c).alias(f"new_{c}") for c in ["title", *REFRESHED]],
                            F.lit(True).alias("_crawled"))
    merged = stored.withColumn("_stored", F.lit(True)).join(renamed, "own_code", "full_outer")
    matched = F.col("_stored").isNotNull() & F.col("_crawled").isNotNull()
    out = merged.select(
        "own_code",
        "id",
        F.when(F.col("_stored").isNull(), F.col("new_title")).otherwise(F.col("title")).alias("title"),
        *[F.when(F.col("_crawled").isNotNull(), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c)
          for c in REFRESHED],
        F.col("division"),
        F.when(matched, "update").when(F.col("_stored").isNotNull(), "keep").otherwise("insert").alias("action"),
    )
    return out


# --- jobs over a table folder ------------------------------------------------


def run_department_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Every (short code, informal alias) pair of the department dimension."""
    return department_aliases(read_table(spark, folder, "categories"))


def run_append_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Department dimension after appending the stored departments twice: new short codes only,
    first seen wins."""
    categories = read_table(spark, folder, "categories")
    empty = spark.createDataFrame([], "short STRING, long_s STRING, alt STRING, ord INT")
    once = append_departments(empty, categories)
    return append_departments(once, categories)


DEPARTMENT_ALIASES_SQL = """
WITH t AS (SELECT trim(short) AS short, trim(alt) AS alt FROM categories),
p AS (SELECT DISTINCT short, alt FROM t WHERE alt IS NOT NULL)
SELECT short, alt FROM p
UNION ALL
SELECT DISTINCT short, NULL AS alt FROM t WHERE short NOT IN (SELECT short FROM p)
"""

APPEND_DEPARTMENTS_SQL = """
SELECT short, lower(trim(long_s)) AS long_s, alt, ord FROM (
  SELECT *, row_number() OVER (PARTITION BY short ORDER BY ord) AS rn FROM categories)
WHERE rn = 1
"""
