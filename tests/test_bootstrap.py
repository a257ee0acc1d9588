"""A catalog built from the crawl alone."""

import datetime as dt

from catalog_engine.plans.bootstrap import bootstrap, run_catalog_bootstrap
from catalog_engine.rules import ROOT_URL
from catalog_engine.sources.tables import SCHEMAS, Catalog, read_table

DIRECTORY = """<div id="atozindex"><h2 id="Z">Z</h2><ul><li><a href="/courses/zoo/">Zoology (ZOO)</a></li></ul>
<h2 id="A">A</h2><ul><li><a href="/courses/art/">Art (ART)</a></li><li><a href="/courses/law/">Law (LAW)</a></li></ul></div>"""


def block(code, also=None):
    listed = f"<p><strong>Also listed as:</strong> {also}</p>" if also else ""
    return f"""<div class="courseblock"><span class="code">{code}</span><span class="title">Title</span><span class="hours">3 Units</span>
<p class="courseblockdesc"><span>Terms offered: Fall 2021</span><br/>Text.</p>
<div class="course-section"><p><strong>Details</strong></p>
<p><strong>Subject/Course Level:</strong> Any/Undergraduate</p>{listed}</div></div>"""


def empty(spark):
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("categories", "courses", "course_codes", "prereqs")}
    return tables.pop("categories"), Catalog(**tables)


def test_pages_are_read_in_directory_order(spark):
    at = dt.datetime(2022, 1, 1)
    pages = [(1, f"{ROOT_URL}/courses/", at, DIRECTORY),
             (2, f"{ROOT_URL}/courses/art/?page=1", at, block("ART 1", "ZOO 1") + block("ART 2")),
             (3, f"{ROOT_URL}/courses/zoo/?page=1", at, block("ZOO 1", "ART 1")),
             (4, f"{ROOT_URL}/courses/other/", at, block("OTHER 1"))]
    departments, new, _ = bootstrap(spark.createDataFrame(pages, SCHEMAS["catalog_pages"]), *empty(spark))
    assert [(r.ord, r.short) for r in departments.orderBy("ord").collect()] == [(0, "zoo"), (1, "art"), (2, "law")]
    # The zoology page comes first, and its course is also the first one of the art page.
    assert [r.full_code for r in new.course_codes.orderBy("course_code_id").collect()] == ["zoo 1", "art 1", "art 2"]


def test_departments_count_their_courses(spark, small_dir):
    rows = run_catalog_bootstrap(spark, small_dir).collect()
    assert sorted(r.ord for r in rows) == list(range(len(rows)))
    assert sum(r.n_courses for r in rows) > 0 and all(r.n_codes >= r.n_courses for r in rows)
