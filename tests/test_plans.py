"""Jobs that write tables: idempotence, completeness and round trips."""

import os
import tempfile

from pyspark.sql import functions as F

from catalog_engine.operators import load
from catalog_engine.plans import cleaning
from catalog_engine.sources.tables import Catalog


def test_append_departments_is_idempotent(spark, odd_dir):
    categories = spark.read.parquet(os.path.join(odd_dir, "categories.parquet"))
    empty = spark.createDataFrame([], "short STRING, long_s STRING, alt STRING, ord INT")
    once = load.append_departments(empty, categories)
    twice = load.append_departments(once, categories)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.select("short").distinct().count() == once.count()


def test_cascade_delete_removes_ids_everywhere(spark, odd_dir):
    raw = Catalog.read(spark, odd_dir)
    ids = raw.courses.where(F.col("units") == 0).select("id")
    gone = cleaning.cascade_delete(raw, ids)
    for table in (gone.courses, gone.course_codes, gone.prereqs):
        assert table.join(ids, "id", "left_semi").count() == 0
    again = cleaning.cascade_delete(gone, ids)
    assert again.prereqs.count() == gone.prereqs.count()
