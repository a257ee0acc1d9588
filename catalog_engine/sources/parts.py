"""Tables divided by id, so that a few rows can be deleted without writing the rest again.

A table is a folder with two tables in it. ``rows`` holds the data in folders by part and by change, and ``changes`` has a
row (change, number, part, n_rows) for each part that a change wrote. The current rows of a part are those of the last change that
wrote it. A deletion writes the parts that hold the ids under a name of its own, and its row in ``changes`` comes
last. So readers see all of a change or nothing, a change that broke off leaves no trace, and the files of
other parts are never touched. Replaced files stay until someone no longer needs the older state.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.session import run_dir
from catalog_engine.sources.tables import read_table

PARTS = 64
TABLES = ("courses", "course_codes", "prereqs")


class Deleted(NamedTuple):
    n_deleted: int
    n_rows: int
    n_rewritten: int


def _part(parts: int) -> Column:
    """The part of a row; rows without an id are all in part 0."""
    return F.coalesce(F.pmod(F.xxhash64(F.col("id").cast("bigint")), F.lit(parts)), F.lit(0)).cast("int")


def _write(rows: DataFrame, path: str, number: int, parts: int, written: list[int]) -> None:
    """Write ``rows`` as the current state of the parts ``written``, which may be left without rows."""
    spark, change = rows.sparkSession, f"c{uuid.uuid4().hex}"
    placed = rows.withColumn("part", _part(parts)).withColumn("change", F.lit(change))
    placed.repartition("part").write.mode("append").partitionBy("part", "change").parquet(f"{path}/rows")
    counts = spark.read.parquet(f"{path}/rows").where(F.col("change") == change).groupBy("part").agg(F.count("*").alias("n_rows"))
    names = spark.createDataFrame([(part,) for part in written], "part INT")
    entry = names.join(counts, "part", "left").select(
        F.lit(change).alias("change"), F.lit(number).alias("number"), "part", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.lit(parts).alias("parts"))
    entry.coalesce(1).write.mode("append").parquet(f"{path}/changes")


def create_table(rows: DataFrame, path: str, parts: int = PARTS) -> None:
    """Store ``rows``, which have an ``id``, in ``parts`` parts. All rows of an id are in one part."""
    _write(rows, path, 0, parts, list(range(parts)))


def _state(spark: SparkSession, path: str) -> DataFrame:
    """The last change of each part."""
    changes = spark.read.parquet(f"{path}/changes")
    return changes.groupBy("part").agg(F.max_by(F.struct("change", "number", "n_rows", "parts"), "number").alias("last")).select("part", "last.*")


def _rows(spark: SparkSession, path: str, state: DataFrame) -> DataFrame:
    return spark.read.parquet(f"{path}/rows").join(F.broadcast(state.select("part", "change")), ["part", "change"], "left_semi")


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table."""
    return _rows(spark, path, _state(spark, path)).drop("part", "change")


def delete_ids(spark: SparkSession, path: str, ids: DataFrame) -> Deleted:
    """Delete all rows whose ``id`` is in ``ids`` and say how many rows went and are left, and how many parts were written again.

    Only the parts that can hold the ids are read, and only those that do are written. Deletions of one
    table must not run at the same time."""
    state = _state(spark, path).cache()
    number, parts, total = state.agg(F.max("number"), F.max("parts"), F.sum("n_rows")).first()
    wanted = ids.select("id").dropna().distinct()
    near = [row.part for row in wanted.select(_part(parts).alias("part")).distinct().collect()]  # at most ``parts``
    rows = _rows(spark, path, state.where(F.col("part").isin(near))).where(F.col("part").isin(near))
    hits = {row.part: row.n for row in rows.join(wanted, "id", "left_semi").groupBy("part").agg(F.count("*").alias("n")).collect()}
    if hits:
        kept = rows.where(F.col("part").isin(list(hits))).join(wanted, "id", "left_anti").drop("part", "change")
        _write(kept, path, number + 1, parts, sorted(hits))
    state.unpersist()
    return Deleted(sum(hits.values()), total - sum(hits.values()), len(hits))


def delete_courses(spark: SparkSession, folder: str, ids: DataFrame) -> DataFrame:
    """Delete courses from the three catalog tables that ``create_table`` stored under ``folder``: one row per table
    (table_name, n_deleted, n_rows, n_rewritten)."""
    found = [(name, *delete_ids(spark, f"{folder}/{name}", ids)) for name in TABLES]
    return spark.createDataFrame(found, "table_name STRING, n_deleted BIGINT, n_rows BIGINT, n_rewritten BIGINT")


def run_delete_in_place(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the ten latest courses from a stored copy of the catalog."""
    out = run_dir(spark, "catalog-parts")
    for name in TABLES:
        create_table(read_table(spark, folder, name), f"{out}/{name}")
    latest = read_table(spark, folder, "courses").select("id").distinct().orderBy(F.desc("id")).limit(10)
    return delete_courses(spark, out, latest)
