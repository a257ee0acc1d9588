"""Per-term record counts over transcripts arriving as a stream.

A record is late when it was recorded more than ``late_after_days`` after the earliest record of its
term. That earliest record may arrive last, so no batch decides what is late. Each micro-batch
publishes only its own counts by term and time with one rename, and the late records follow from all
published batches. Files may therefore come in any order. The checkpoint records which batches ran:
a restart resumes after the last one, and a replayed batch that was published is skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.session import run_dir
from catalog_engine.sources.tables import SCHEMAS
from catalog_engine.streaming.common import commit_batch, read_committed, read_files, stream_source_path

COUNTS_SCHEMA = "term STRING, recorded_at TIMESTAMP, n BIGINT"


def count_records(batch: DataFrame) -> DataFrame:
    return batch.groupBy("term", "recorded_at").agg(F.count(F.lit(1)).alias("n"))


def late_counts(counts: DataFrame, late_after_days: int = 180) -> DataFrame:
    """Records and late records per term from the counts of any number of batches."""
    first = counts.groupBy(F.col("term").alias("of_term")).agg(F.min("recorded_at").alias("first"))
    late = F.col("recorded_at") > F.col("first") + F.expr(f"INTERVAL {int(late_after_days)} DAYS")
    return counts.join(first, F.col("term").eqNullSafe(F.col("of_term"))).groupBy("term").agg(
        F.sum("n").alias("n_records"), F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("n_late"))


def late_records_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    late_after_days: int = 180,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the stream over everything available, then return the counts."""

    def process(batch: DataFrame, batch_id: int) -> None:
        commit_batch(spark, out_dir, batch_id,
                     lambda stage: count_records(batch).write.parquet(os.path.join(stage, "counts")))

    query = (
        read_files(spark, source, SCHEMAS["transcripts"], files_per_batch)
        .select("term", "recorded_at")
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return late_counts(read_committed(spark, out_dir, "counts", COUNTS_SCHEMA), late_after_days)


def run_late_records_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-term record and late-record counts maintained over transcripts read as a stream.
    A second call with the same ``out_dir`` reads on where the first one stopped."""
    out = out_dir or run_dir(spark, "late-records")
    return late_records_stream(
        spark, stream_source_path(spark, folder, "transcripts"), os.path.join(out, "state"), os.path.join(out, "checkpoint")
    )


LATE_RECORDS_STREAM_SQL = """
WITH f AS (SELECT term, min(recorded_at) AS first FROM transcripts GROUP BY term)
SELECT t.term, count(*) AS n_records,
       count(*) FILTER (WHERE t.recorded_at > f.first + INTERVAL 180 DAY) AS n_late
FROM transcripts t JOIN f USING (term) GROUP BY t.term
"""
