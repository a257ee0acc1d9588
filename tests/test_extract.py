"""Extraction from catalog markup, checked against a real HTML parser."""

import os

import duckdb
import pytest

from catalog_engine.operators import extract
from tests import dom

NBSP = " "


def expected_blocks(html):
    """(block_pos, full_code, title, hours, level, prereq) read with a DOM."""
    root = dom.parse(html)
    out = []
    for pos, block in enumerate(root.find_all("div", "courseblock"), start=1):
        code = block.find("span", "code")
        title = block.find("span", "title")
        hours = block.find("span", "hours")
        details = {}
        for section in block.find_all("div", "course-section"):
            for p in [e for e in section.elements() if e.tag == "p"][1:]:
                strong = p.find("strong")
                first = next((c for c in p.children if not (isinstance(c, str) and not c.strip())), None)
                if strong is None or first is not strong:
                    continue
                label = strong.text()
                details[label] = p.text().lstrip()[len(label) + 1:].strip()
        level = details.get("Subject/Course Level:")
        out.append((
            pos,
            code.text().replace(NBSP, " ").lower().strip() if code else None,
            title.text().replace(NBSP, " ") if title else None,
            hours.text().replace(NBSP, " ").strip() if hours else None,
            level.rsplit("/", 1)[-1].lower().strip() if level is not None else None,
            details["Prerequisites:"].replace(NBSP, " ").lower().strip() if "Prerequisites:" in details else None,
        ))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_blocks_match_dom_reading(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    path = os.path.join(folder, "catalog_pages.parquet")
    pages = duckdb.sql(f"SELECT page_id, html FROM '{path}' WHERE html IS NOT NULL AND html <> ''").fetchall()
    want = sorted((pid, *row) for pid, html in pages for row in expected_blocks(html))
    df = extract.extracted_blocks(spark.read.parquet(path)).select(
        "page_id", "block_pos", "full_code", "title", "hours", "level", "prereq")
    got = sorted(tuple(r) for r in df.collect())
    assert got == want


# Invented markup for the test: a comment and a script that look like blocks,
# a title class sharing the block class prefix, a one-period status, a bare
# grading label, half units and an empty second description line.
PAGE = """<html><head><script>var s = '<div class="courseblock">x</div>';</script></head><body>
<!-- <div class="courseblock"><span class="code">OLD&#160;1</span></div> -->
<div class="courseblock">
<h3 class="courseblocktitle"><span class="code">EL&#160;ENG&#160;C106A</span>
<span class="title">Signals &amp; Motion</span> <span class="hours">0.5 Units</span></h3>
<div class="coursebody"><p class="courseblockdesc">Terms offered: Spring 2022, Fall 2021

Models of moving systems.</p>
<div class="coursedetails">
<div class="course-section"><p><strong>Rules</strong></p>
<p><strong>Prerequisites:</strong> Math&#160;53 and CS 61A</p></div>
<div class="course-section"><p><strong>Details</strong></p>
<p><strong>Subject/Course Level:</strong> Electrical Engineering/Undergraduate</p>
<p><strong>Grading/Final exam status:</strong> Final exam required. </p>
<p><strong>Also listed as:</strong> COMPSCI&#160;C106A/PHYSICS&#160;C206</p></div>
</div></div></div>
<div class="courseblock extra">
<h3 class="courseblocktitle"><span class="code">MATH 1</span>
<span class="title">Calculus</span> <span class="hours">Units vary</span></h3>
<div class="coursebody"><p class="courseblockdesc">Terms offered: Fall 2021</p>
<div class="coursedetails">
<div class="course-section"><p><strong>Details</strong></p>
<p><strong>Grading:</strong> Letter grade.</p></div>
</div></div></div>
</body></html>"""


def test_crafted_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE)], "page_id BIGINT, url STRING, html STRING")
    rows = {r.block_pos: r for r in extract.extracted_blocks(pages).collect()}
    assert sorted(rows) == [1, 2]
    a, b = rows[1], rows[2]
    assert (a.full_code, a.title, a.units, a.level) == ("el eng c106a", "Signals & Motion", 1, "undergraduate")
    assert (a.fall, a.spring, a.summer, a.description) == (True, True, False, "Models of moving systems.")
    assert (a.grading, a.final) == (None, "final exam required.")
    assert a.prereq == "math 53 and cs 61a"
    assert a.listings == ["el eng c106a", "compsci c106a", "physics c206"]
    assert (b.units, b.level, b.grading, b.final, b.description) == (None, None, "letter grade", None, None)


def test_directory(spark):
    html = """<script>var x = "<div id='atozindex'>";</script>
<div id="atozindex"><h2 class="letternav-head" id="E">E</h2>
<ul><li><a href="/courses/el_eng/">Electrical Engineering (EL ENG)</a></li><li><a href="/x/">No code</a></li></ul>
<h2 id="F">F</h2></div>"""
    pages = spark.createDataFrame([(7, "d", html)], "page_id BIGINT, url STRING, html STRING")
    links = [tuple(r) for r in extract.directory_links(pages).collect()]
    assert links == [(7, "E", 1, "/courses/el_eng/"), (7, "E", 2, "/x/")]
    names = [tuple(r) for r in extract.departments(pages).collect()]
    assert names == [(7, 1, "electrical engineering", "el eng")]


def test_pages_without_markup_give_nothing(spark, small_dir):
    pages = spark.read.parquet(os.path.join(small_dir, "pages.parquet")).select(
        "page_id", "url", "html")
    assert extract.extracted_blocks(pages).count() == 0
    assert extract.directory_links(pages).count() == 0
