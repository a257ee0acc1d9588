"""Helpers shared by the streaming jobs: sources and exactly-once batch output."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from catalog_engine.sources import storage
from catalog_engine.sources.tables import table_path


def stream_source_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path the file stream source can watch for table ``name``.

    A table stored as a folder is watched as that folder. A table stored as
    a single file is addressed by a glob matching exactly that file, since
    the file source only watches folders and globs.
    """
    path = table_path(spark, folder, name)
    if storage.is_dir(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_files(spark: SparkSession, source: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """Stream of the Parquet files at ``source``, in one batch unless ``files_per_batch`` bounds it."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def committed(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"batch={batch_id:012d}")


def commit_batch(spark: SparkSession, out_dir: str, batch_id: int, write) -> None:
    """Run ``write(staging_folder)`` and publish the folder as batch
    ``batch_id`` with one rename, so a batch is either fully visible or not
    at all. A batch already published (a replay after a restart) is skipped,
    which makes the sink idempotent."""
    final = committed(out_dir, batch_id)
    if storage.exists(spark, final):
        return
    staging = os.path.join(out_dir, "_staging", f"{batch_id:012d}-{uuid.uuid4().hex[:8]}")
    write(staging)
    storage.publish(spark, staging, final)


def committed_batches(spark: SparkSession, out_dir: str) -> list[str]:
    return storage.glob(spark, os.path.join(out_dir, "batch=*"))


def read_committed(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """Union of ``table`` over all published batches (empty when none)."""
    paths = [
        os.path.join(b, table) for b in committed_batches(spark, out_dir)
        if storage.is_dir(spark, os.path.join(b, table))
    ]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
