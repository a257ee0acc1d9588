"""Course numbers and the file bookkeeping of batch and stream jobs."""

import os

from catalog_engine.functions.codes import course_number
from catalog_engine.sources import storage


def test_course_numbers_of_any_length(spark):
    codes = ["c1000000000", "110ac", "99999999999", "tba", "12.5"]
    rows = spark.createDataFrame([(c,) for c in codes], "code2 string").select(course_number("code2").alias("n"))
    assert [r.n for r in rows.collect()] == [1000000000, 110, None, None, None]


def test_publish_exists_and_glob(spark, tmp_path):
    staged = os.path.join(str(tmp_path), "_staging", "b1")
    spark.range(3).write.parquet(staged)
    final = os.path.join(str(tmp_path), "out", "batch=000000000001")
    assert not storage.exists(spark, final)
    storage.publish(spark, staged, final)
    assert storage.exists(spark, final) and storage.is_dir(spark, final)
    assert not storage.exists(spark, staged)
    found = storage.glob(spark, os.path.join(str(tmp_path), "out", "batch=*"))
    assert [f.rsplit("/", 1)[1] for f in found] == ["batch=000000000001"]
    assert spark.read.parquet(found[0]).count() == 3
