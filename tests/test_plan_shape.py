"""Plans stay in the JVM, read only needed columns and never pair all rows."""

import re

import pytest

from catalog_engine.operators import clean, extract, references, requirements, students


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    clean.run_clean_catalog, extract.run_course_header,
    requirements.run_render_requirements, students.run_completed_courses,
])
def test_no_python_or_cartesian(spark, small_dir, fn):
    text = plan_text(fn(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_leaves_are_sorted_once_for_all_levels(spark, small_dir):
    assert len(re.findall(r"Sort \[id#\d+L? ASC NULLS FIRST, tkey", plan_text(requirements.run_prune_requirements(spark, small_dir)))) == 1


def test_only_ids_of_ranges_are_sent_on(spark, small_dir):
    text = references.run_course_references(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter .* AND Contains\(", text)


def test_records_of_a_student_and_course_are_shuffled_once(spark):
    records = students.transcript_dedup(spark.createDataFrame(
        [(1, "d", "1", "fall 2020", False, "A", None)],
        "student_id BIGINT, dept STRING, code2 STRING, term STRING, in_progress BOOLEAN, grade STRING, recorded_at TIMESTAMP"))
    assert plan_text(records.groupBy("student_id", "dept", "code2").count()).count("Exchange hashpartitioning") == 1


def test_records_are_grouped_without_a_table_of_all_groups(spark, small_dir):
    assert "HashAggregate" not in plan_text(students.run_completed_courses(spark, small_dir))


def test_only_asked_records_are_grouped(spark, small_dir):
    records = students.read_table(spark, small_dir, "transcripts")
    requests, texts, codes, categories, courses = (
        students.read_table(spark, small_dir, name) for name in ("eligibility_requests", "prereqs", "course_codes", "categories", "courses"))
    seen = []
    grouped = students.completed_courses
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(students, "completed_courses", lambda rows: seen.append(rows.count()) or grouped(rows))
        students.evaluate_requests(requests, records, requirements.leaves(students.requested_texts(requests, texts, codes), categories), courses)
    assert seen[0] < records.count() / 2
