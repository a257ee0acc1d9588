"""Properties that hold whatever the data: no orphans after cleaning, and
results that do not depend on how the input is partitioned."""

import os

import pytest

from catalog_engine.operators import clean, requirements, students
from catalog_engine.sources.tables import Catalog


def test_cleaning_leaves_no_orphan_rows(spark, odd_dir):
    cleaned = clean.clean_catalog(Catalog.read(spark, odd_dir)).catalog
    ids = cleaned.courses.select("id")
    assert cleaned.course_codes.join(ids, "id", "left_anti").count() == 0
    assert cleaned.prereqs.join(ids, "id", "left_anti").count() == 0
    assert cleaned.courses.count() == ids.distinct().count()


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_student_jobs_ignore_partitioning(spark, odd_dir, parts):
    transcripts = spark.read.parquet(os.path.join(odd_dir, "transcripts.parquet"))
    shuffled = transcripts.repartition(parts)
    for job in (students.transcript_dedup, students.completed_courses, students.department_enrollment):
        assert _rows(job(shuffled)) == _rows(job(transcripts)), job.__name__


@pytest.mark.parametrize("parts", [1, 5])
def test_rendering_ignores_partitioning(spark, odd_dir, parts):
    prereqs = spark.read.parquet(os.path.join(odd_dir, "prereqs.parquet"))
    codes = spark.read.parquet(os.path.join(odd_dir, "course_codes.parquet"))
    categories = spark.read.parquet(os.path.join(odd_dir, "categories.parquet"))

    def rendered(p):
        texts = requirements.texts_with_home(p, codes)
        return requirements.render_requirements(texts, requirements.leaves(texts, categories))

    assert _rows(rendered(prereqs.repartition(parts))) == _rows(rendered(prereqs))
