"""Streaming jobs: batch-equivalent results, restart and replay safety."""

import os
import tempfile

from pyspark.sql import functions as F
from catalog_engine.streaming import late_records
from tests.oracle import duck_rows, spark_rows


def split_into_files(df, folder, key, parts, newest_first=False):
    """Write ``df`` as ``parts`` files in ``key`` order, oldest first unless ``newest_first``."""
    ordered = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(key)))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == (parts + 1 - i if newest_first else i)).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
        src = os.path.join(folder, f"part{i:03d}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.rename(os.path.join(src, name), os.path.join(folder, f"file{i:03d}.parquet"))


def test_late_records_over_several_batches_and_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="late-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    transcripts = spark.read.parquet(os.path.join(small_dir, "transcripts.parquet"))
    split_into_files(transcripts, source, "recorded_at", 4, newest_first=True)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    first = late_records.late_records_stream(spark, source + "/*.parquet", out, ck, files_per_batch=2)
    assert spark_rows(first) == duck_rows(small_dir, late_records.LATE_RECORDS_STREAM_SQL, first.columns)
    again = late_records.late_records_stream(spark, source + "/*.parquet", out, ck, files_per_batch=2)
    assert spark_rows(again) == spark_rows(first)
