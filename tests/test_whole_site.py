"""A small made-up university, from its pages to answered requests, with every expected row written out."""

import datetime as dt
import os

import pytest

from catalog_engine import rules
from catalog_engine.operators import extract, requirements, students
from catalog_engine.plans import refresh
from catalog_engine.sources import pages as crawl
from catalog_engine.sources.tables import SCHEMAS

DIRECTORY = """<div id="atozindex"><h2 id="M">M</h2><ul><li><a href="/courses/math/">Mathematics (MATH)</a></li></ul>
<h2 id="P">P</h2><ul><li><a href="/courses/physics/">Physics (PHYSICS)</a></li></ul></div>"""


def block(code, title, hours="4 Units", level="Mathematics/Undergraduate", details="", terms="Fall 2021"):
    level = f"<p><strong>Subject/Course Level:</strong> {level}</p>" if level else ""
    return f"""<div class="courseblock"><h3><span class="code">{code}</span><span class="title">{title}</span><span class="hours">{hours}</span></h3>
<p class="courseblockdesc">Terms offered: {terms}
About {title}.</p><div class="course-section"><p>Rules</p>{details}{level}</div></div>"""


MATH = (
    block("MATH&#160;53", "Several Variables", details="<p><strong>Prerequisites:</strong> Math 1A; or Physics 7A</p><p><strong>Also listed as:</strong> PHYSICS C53</p>")
    + block("MATH 1A", "Calculus", details="<p><strong>Prerequisites:</strong> first</p><p><strong>Grading:</strong> Letter.</p><p><strong>Prerequisites:</strong> second</p>")
    + block("MATH 54", "Unknown Hours", hours="Units vary") + block("MATH54", "No Space") + block("MATH 55", "No Level", level="") + block("", "No Code"))
OLD = block("MATH 999", "Gone")


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """A folder of tables: math 1a is stored already, and so is a course with prerequisites to parse."""
    root, day = rules.ROOT_URL, dt.datetime(2022, 1, 1)
    later = day + dt.timedelta(days=1)
    tables = {
        "catalog_pages": [(1, f"{root}/courses/", day, DIRECTORY), (2, f"{root}/courses/math/?page=1", day, OLD), (3, f"{root}/courses/math/?page=1", later, MATH),
                          (4, f"{root}/courses/art/?page=1", day, OLD), (5, f"{root}/courses/physics/", day, None)],
        "categories": [(0, "mathematics", "math", None), (1, "physics", "physics", None)],
        "courses": [(10, "Calculus", "text", 4, "undergraduate", True, True, False, None, None, None), (20, "Waves", "text", 3, "undergraduate", True, True, False, None, None, None),
                    (30, "Open", "text", 3, "undergraduate", True, True, False, None, None, None)],
        "course_codes": [(100, 10, "math 1a", "math", "1a"), (101, 20, "physics 8", "physics", "8"), (102, 30, "physics 9", "physics", "9")],
        "prereqs": [(20, "math 1a and 7a", True), (20, "math 1a and 7a", True), (30, "consent of instructor", True), (30, "7b", False)],
        "verdicts": [],
        "transcripts": [(1, "MATH ", "1A", "fall 2020", False, "B", day), (1, "physics", "7a", "fall 2021", True, None, day), (2, "math", "1a", "fall 2020", False, "A", day),
                        (2, "physics", "7a", "fall 2020", False, "P", day), (2, "physics", "7b", "fall 2020", False, "F", day), (3, "math", "1a", "fall 2020", False, "F", day)],
        "eligibility_requests": [(1, 1, 20, day), (2, 2, 20, day), (3, 3, 20, day), (4, 2, 30, day), (5, 9, 10, day), (6, 2, 77, day)],
    }
    folder = str(tmp_path_factory.mktemp("site"))
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_pages_that_the_directory_links_to(spark, site):
    root = rules.ROOT_URL
    assert rows_of(crawl.run_department_pages(spark, site)) == [
        ("m", "/courses/math/", 2, f"{root}/courses/math/?page=1"), ("m", "/courses/math/", 3, f"{root}/courses/math/?page=1"), ("p", "/courses/physics/", 5, f"{root}/courses/physics/")]
    assert [(r.url, r.page_id, r.n_fetches) for r in crawl.run_page_scan(spark, site).orderBy("url").collect()] == [
        (f"{root}/courses/", 1, 1), (f"{root}/courses/art/?page=1", 4, 1), (f"{root}/courses/math/?page=1", 3, 2)]


def test_the_last_of_a_repeated_label_counts(spark, site):
    found = extract.run_detail_fields(spark, site).where("page_id = 3 AND block_pos = 2").drop("page_id", "block_pos")
    assert rows_of(found) == [("Grading:", "Letter."), ("Prerequisites:", "second"), ("Subject/Course Level:", "Mathematics/Undergraduate")]


def test_requirements_are_parsed_and_stored(spark, site):
    wanted = "and[math 1a][physics 7a]"
    assert rows_of(requirements.run_requirement_parsing(spark, site)) == [(20, "math 1a and 7a", wanted, 2), (30, "consent of instructor", "None", 0)]
    assert rows_of(requirements.run_store_requirements(spark, site).select("id", "prereq", "flag", "requirement")) == [
        (20, "math 1a and 7a", True, wanted), (20, "math 1a and 7a", True, wanted), (30, "7b", False, "physics 7b"), (30, "consent of instructor", True, "None")]


def test_requests_are_answered_from_transcripts(spark, site):
    assert rows_of(students.run_eligibility(spark, site).select("request_id", "eligible", "n_leaves")) == [
        (1, False, 2), (2, True, 2), (3, False, 2), (4, False, 1), (5, True, 0), (6, None, 0)]
    report = students.run_eligibility_report(spark, site).select("request_id", "full_code", "requirement", "status", "unmet")
    assert rows_of(report) == [
        (1, "physics 8", "and[math 1a][physics 7a]", "not eligible", ["physics 7a"]), (2, "physics 8", "and[math 1a][physics 7a]", "eligible", []),
        (3, "physics 8", "and[math 1a][physics 7a]", "not eligible", ["math 1a", "physics 7a"]), (4, "physics 9", "None ; physics 7b", "not eligible", ["physics 7b"]),
        (5, "math 1a", "None", "no requirement", []), (6, None, "None", "unknown course", [])]


def test_the_whole_batch_writes_every_table(spark, site, tmp_path):
    found = dict(rows_of(refresh.catalog_refresh(spark, site, str(tmp_path))))
    assert found == {"categories": 2, "ingest_rejects": 4, "courses": 4, "course_codes": 5, "prereqs": 4, "change_log": 4, "leaves": 5, "requirements": 4}
    parsed = spark.read.parquet(str(tmp_path / "requirements"))
    assert rows_of(parsed) == [(20, "math 1a and 7a", "and[math 1a][physics 7a]"), (30, "7b", "physics 7b"), (30, "consent of instructor", "None"),
                               (31, "math 1a; or physics 7a", "or[math 1a][physics 7a]")]
