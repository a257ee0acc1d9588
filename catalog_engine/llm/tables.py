"""What the jobs of this package share: reading a table, folds of documents, bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from catalog_engine.session import run_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """Fold of a row, 0 to ``folds - 1``, from the CRC-32 of its key as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, the same ones on every run, or all where it has fewer.

    A row is in by the hash of its key, so the sample does not depend on how the
    table is stored. One in 16 samples of this size may exceed ``rows``, by a few percent.
    """
    total = df.select(key).count()
    if total <= rows:
        return df
    share = int(rows / total * 1_000_000_000)
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000_000)) < share)


def with_fields(df: DataFrame, **types: DataType) -> StructType:
    """Schema of ``df`` with further nullable columns, for functions over Arrow batches."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in types.items())])


def stored(df: DataFrame, drop_shuffles: bool = False, codec: str = "snappy") -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, so that no later step runs it again
    and a lost executor costs no more than its own tasks.

    ``drop_shuffles`` frees the executors' disks of the write's shuffle files as soon as it is done.
    ``codec`` compresses the files.
    """
    spark = df.sparkSession
    path = run_dir(spark, "llm")
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, drop_shuffles or before)
    try:
        df.write.parquet(path, compression=codec)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.parquet(path)
