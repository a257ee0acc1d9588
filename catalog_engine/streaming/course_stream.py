"""Course ingest from catalog pages arriving as a stream.

Each micro-batch extracts the blocks of its pages, rejects invalid blocks,
accepts new courses in order of (fetched_at, page_id, block position)
against everything stored so far (the base catalog plus all published
batches) and numbers them above the current maxima. The batch's courses,
codes, prerequisites, accepted list and rejects are written together into a
staging folder and published with one rename, so a batch is appended to all
tables at once or not at all. The stream checkpoint makes a restart resume
after the last batch; a replayed batch that was already published is
skipped, so nothing is lost or appended twice. A page fetched again later
can only add blocks whose codes are still new.

By default all files that are there make one batch, so the order of files does not
matter. ``files_per_batch`` bounds a batch for sources whose files arrive in time order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.operators import extract, load
from catalog_engine.plans.ingest import code_rows, course_rows, prereq_rows, reject_reason
from catalog_engine.session import cut_lineage, run_dir
from catalog_engine.sources.tables import SCHEMAS, Catalog
from catalog_engine.streaming.common import commit_batch, read_committed, read_files, stream_source_path

ACCEPTED_SCHEMA = "full_code STRING, first_page_id BIGINT"


def appended(spark: SparkSession, out_dir: str) -> Catalog:
    return Catalog(
        read_committed(spark, out_dir, "courses", SCHEMAS["courses"]),
        read_committed(spark, out_dir, "course_codes", SCHEMAS["course_codes"]),
        read_committed(spark, out_dir, "prereqs", SCHEMAS["prereqs"]),
    )


def ingest_batch(spark: SparkSession, pages: DataFrame, base: Catalog, out_dir: str, stage: str) -> None:
    """Accept the new courses of one batch of pages and write them to ``stage``."""
    so_far = appended(spark, out_dir)
    stored = base.course_codes.select("full_code").unionByName(so_far.course_codes.select("full_code"))
    max_id = max(load.table_max(base.courses, "id"), load.table_max(so_far.courses, "id"))
    max_code_id = max(load.table_max(base.course_codes, "course_code_id"),
                      load.table_max(so_far.course_codes, "course_code_id"))

    blocks = cut_lineage(extract.extracted_blocks(pages).drop("details").withColumn("reason", reject_reason()))
    blocks.where(F.col("reason").isNotNull()).select("page_id", "block_pos", "reason").write.parquet(
        os.path.join(stage, "rejects"))
    valid = (
        blocks.where(F.col("reason").isNull())
        .withColumn("o", F.struct("fetched_at", "page_id", "block_pos"))
        .withColumnRenamed("full_code", "own_code")
    )
    decided = load.accept_in_order(valid, stored)
    accepted = (
        decided.where("accepted")
        .withColumnRenamed("own_code", "full_code")
        .withColumn("page", F.struct("fetched_at", "page_id"))
    )
    numbered = load.assign_ids(accepted, "page", "block_pos", max_id, max_code_id)
    course_rows(numbered).write.parquet(os.path.join(stage, "courses"))
    code_rows(numbered).write.parquet(os.path.join(stage, "course_codes"))
    prereq_rows(numbered).write.parquet(os.path.join(stage, "prereqs"))
    numbered.select("full_code", F.col("page_id").alias("first_page_id")).write.parquet(
        os.path.join(stage, "accepted"))


def incremental_course_ingest(
    spark: SparkSession,
    source: str,
    base: Catalog,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the stream over every available page file, then return one row
    per appended course with the page it came from."""

    def process(batch: DataFrame, batch_id: int) -> None:
        commit_batch(spark, out_dir, batch_id, lambda stage: ingest_batch(spark, batch, base, out_dir, stage))

    query = (
        read_files(spark, source, SCHEMAS["catalog_pages"], files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_committed(spark, out_dir, "accepted", ACCEPTED_SCHEMA)


def run_incremental_course_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """New courses appended from catalog pages read as a stream; one row per appended course.
    A second call with the same ``out_dir`` reads on where the first one stopped."""
    out = out_dir or run_dir(spark, "course-stream")
    return incremental_course_ingest(
        spark, stream_source_path(spark, folder, "catalog_pages"), Catalog.read(spark, folder),
        os.path.join(out, "batches"), os.path.join(out, "checkpoint"),
    )
