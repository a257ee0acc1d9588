"""File operations on the storage the session is configured for.

Paths go through Hadoop's ``FileSystem`` of the session, so the same calls
work on a local disk, HDFS or an object store, whichever the path's scheme
names. Only the small bookkeeping of the batch and streaming jobs (does a
published batch exist, publish a staged folder, list published batches)
uses these; all data is read and written by Spark itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Move the fully written folder ``staged`` to ``final`` with one rename,
    creating the parent of ``final`` when needed. Readers list ``final``
    only, so they see the whole folder or nothing."""
    fs, src = _fs_path(spark, staged)
    dst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staged} as {final}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching ``pattern``, sorted."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(status.getPath().toString()) for status in found)


def empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files without content that match ``pattern``; Spark's own readers pass over these."""
    fs, p = _fs_path(spark, pattern)
    return sorted(str(status.getPath().toString()) for status in fs.globStatus(p) or [] if status.isFile() and not status.getLen())
