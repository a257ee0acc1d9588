"""Catalogs that jobs write, read back: cleaned, merged and with declared types."""

from pyspark.sql import functions as F

from catalog_engine.operators import clean, merge
from catalog_engine.plans.cleaning import catalog_cleaning
from catalog_engine.sources.conform import conform
from catalog_engine.sources.tables import SCHEMAS, Catalog


def catalog(spark, courses, codes, prereqs=()):
    """Rows with defaults for what a test does not look at."""
    full = [(i, f"title {i}", "text", units, "undergraduate", fall, False, None, None, None, division)
            for i, units, fall, division in courses]
    listed = [(k, i, f"{d} {n}", d, n) for k, (i, d, n) in enumerate(codes)]
    return Catalog(spark.createDataFrame(full, SCHEMAS["courses"]), spark.createDataFrame(listed, SCHEMAS["course_codes"]),
                   spark.createDataFrame(list(prereqs), SCHEMAS["prereqs"]))


def test_division_is_judged_as_stored_or_as_assigned(spark, tmp_path):
    raw = catalog(spark, [(1, 4, True, None)], [(1, "math", "500"), (1, "math", "110")])
    assert clean.clean_catalog(raw).catalog.courses.count() == 0
    new, log, summary = catalog_cleaning(spark, raw, str(tmp_path))
    assert [(r.id, r.division, r.n_codes) for r in summary.collect()] == [(1, "upper", 2)]
    assert [r.rule for r in log.collect()] == ["division"]
    assert sorted(p.name for p in tmp_path.iterdir() if not p.name.startswith(".")) == ["cleaned"]


def test_merged_terms_keep_units_terms_and_child_rows(spark):
    raw = catalog(spark, [(1, 3, True, None), (2, 4, False, None), (3, 1, False, None)],
                  [(1, "hist", "7a"), (2, "hist", "7b"), (3, "hist", "9")], [(2, "hist 9", True)])
    new = merge.merged_multi_term_catalog(raw)
    assert sorted((r.id, r.units, r.fall) for r in new.courses.collect()) == [(1, 7, True), (3, 1, False)]
    assert sorted(r.id for r in new.course_codes.collect()) == [1, 1, 3]
    assert [r.id for r in new.prereqs.collect()] == [1]


def test_merged_labs_add_their_units_to_the_base(spark):
    raw = catalog(spark, [(1, 3, True, None), (2, 1, True, None), (3, 2, True, None), (4, 5, True, None)],
                  [(1, "chem", "1a"), (2, "chem", "1al"), (3, "chem", "1al"), (4, "chem", "1a")])
    assert sorted(tuple(r) for r in merge.merge_labs(raw.courses, raw.course_codes).collect()) == [(2, 1, 4), (3, 1, 5)]
    assert sorted((r.id, r.units) for r in merge.merged_labs_catalog(raw).courses.collect()) == [(1, 6), (4, 5)]


def test_labs_and_sequences_merge_into_one_course(spark):
    raw = catalog(spark, [(1, 3, False, None), (2, 4, False, None), (3, 1, True, None), (4, 2, False, None), (5, 6, None, None), (6, 9, True, None)],
                  [(1, "chem", "1b"), (2, "chem", "1a"), (3, "chem", "1al"), (4, "chem", "1all"), (5, "chem", "9"), (99, "chem", "1a")],
                  [(4, "chem 1al", True), (4, "chem 1al", True), (5, None, True)])
    new = merge.merged_catalog(raw)
    assert sorted((r.id, r.units, r.fall, r.n_folded) for r in new.courses.collect()) == [(1, 10, True, 3), (5, 6, False, 0), (6, 9, True, 0)]
    assert sorted(r.id for r in new.course_codes.collect()) == [1, 1, 1, 1, 5, 99]
    assert sorted(r.id for r in new.prereqs.collect()) == [1, 1, 5]


def test_merging_loses_no_units_and_no_rows(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        raw = Catalog.read(spark, folder)
        new = merge.merged_catalog(raw)
        units, folded = new.courses.agg(F.sum("units"), F.sum(F.col("n_folded") + 1)).first()
        assert (units, folded) == tuple(raw.courses.agg(F.sum("units"), F.count("*")).first())
        assert new.courses.select("id").distinct().count() == new.courses.count()
        assert new.course_codes.count() == raw.course_codes.count() and new.prereqs.count() == raw.prereqs.count()


def test_valid_rows_have_declared_types_and_defaults(spark):
    rows = spark.createDataFrame([("1", "math 1", None), ("x", "math 1", "true")], "id string, prereq string, flag string")
    valid, rejects = conform(rows, "prereqs")
    assert valid.dtypes == [("id", "bigint"), ("prereq", "string"), ("flag", "boolean")]
    assert [tuple(r) for r in valid.collect()] == [(1, "math 1", False)]
    assert [r.reason for r in rejects.collect()] == ["null"]
