"""Urls whose latest fetch lost the course blocks of an earlier fetch."""

import datetime as dt

from catalog_engine.sources import pages
from catalog_engine.sources.tables import SCHEMAS

BLOCK = '<div class="courseblock"><h3>x</h3></div>'


def test_stale_pages_on_built_fetches(spark):
    t = [dt.datetime(2022, 1, d) for d in range(1, 5)]
    rows = [
        (1, "http://x/a/", t[0], BLOCK), (2, "http://x/a/", t[1], None),
        (3, "http://x/b/", t[0], None), (4, "http://x/b/", t[1], BLOCK),
        (5, "http://x/c/", t[0], "<!-- " + BLOCK + " -->"), (6, "http://x/c/", t[1], ""),
        (7, "http://x/d/", t[0], BLOCK),
        (8, "http://x/e/", t[0], BLOCK), (9, "http://x/e/", t[1], BLOCK), (10, "http://x/e/", t[2], "<p>error</p>"),
        (11, "http://x/f/", t[3], BLOCK), (12, "http://x/f/", t[3], "<p>same time, larger id</p>"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["catalog_pages"])
    got = sorted((r.url, r.latest_page_id, r.good_page_id) for r in pages.stale_pages(df).collect())
    assert got == [("http://x/a/", 2, 1), ("http://x/e/", 10, 9), ("http://x/f/", 12, 11)]
