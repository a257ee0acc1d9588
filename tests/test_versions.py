"""Deletion in place and differences between versions, on small tables and the crawls."""

import os

from catalog_engine.operators import extract, versions
from catalog_engine.sources import parts
from catalog_engine.sources.tables import Catalog


def files(folder):
    """Data files with the times they were written at."""
    found = [os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.startswith("part-")]
    return {path: os.path.getmtime(path) for path in found}


def test_deletion_leaves_other_parts_alone(spark, tmp_path):
    rows = [(i % 40, f"row {i}") for i in range(100)] + [(None, "no id")]
    path = str(tmp_path / "table")
    parts.create_table(spark.createDataFrame(rows, "id BIGINT, text STRING"), path, parts=16)
    before = files(f"{path}/rows")
    ids = spark.createDataFrame([(3,), (3,), (7,), (999,), (None,)], "id BIGINT")
    gone = sum(i in (3, 7) for i, _ in rows)
    assert parts.delete_ids(spark, path, ids)[:2] == (gone, len(rows) - gone)
    after = files(f"{path}/rows")
    assert before.items() <= after.items()
    touched = {name.split("part=")[1].split("/")[0] for name in after.keys() - before.keys()}
    assert len(touched) <= 2
    left = sorted((r.id is None, r.id, r.text) for r in parts.read_parts(spark, path).collect())
    assert left == sorted((i is None, i, t) for i, t in rows if i not in (3, 7))
    assert parts.delete_ids(spark, path, ids) == (0, len(rows) - gone, 0)
    assert files(f"{path}/rows") == after


def test_a_part_can_become_empty(spark, tmp_path):
    path = str(tmp_path / "table")
    parts.create_table(spark.createDataFrame([(1, "a"), (2, "b")], "id BIGINT, text STRING"), path, parts=1)
    assert parts.delete_ids(spark, path, spark.createDataFrame([(1,), (2,)], "id BIGINT")) == (2, 0, 1)
    assert parts.read_parts(spark, path).collect() == []


def test_changes_of_every_kind(spark):
    schema = "k STRING, a INT, b STRING"
    old = [("same", 1, None), ("moved", None, "x"), ("gone", 1, "x"), ("two", 1, "x"), ("null", None, None)]
    new = [("same", 1, None), ("moved", 1, None), ("new", 1, "x"), ("two", 2, "X"), ("null", None, "")]
    for buckets in (1, 50):
        found = versions.table_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "k", ["a", "b"], buckets).collect()
        assert {tuple(r) for r in found} == {
            ("moved", "update", "a", None, "1"), ("moved", "update", "b", "x", None), ("gone", "delete", None, None, None), ("new", "insert", None, None, None),
            ("two", "update", "a", "1", "2"), ("two", "update", "b", "x", "X"), ("null", "update", "b", None, "")} and len(found) == 7


def test_crawl_changes_match_plain_bookkeeping(spark, small_dir):
    tables, blocks = [], {}
    for crawl, name in enumerate(("catalog_pages", "recrawl_pages")):
        pages = spark.read.parquet(f"{small_dir}/{name}.parquet")
        tables.append(pages)
        for row in extract.extracted_blocks(pages).collect():
            blocks.setdefault((crawl, row.page_id), []).append(row)

    def catalog(crawls):
        latest, found = {}, {}
        for crawl in crawls:
            for page in tables[crawl].select("url", "fetched_at", "page_id").collect():
                if (crawl, page.page_id) in blocks:
                    latest[page.url] = max(latest.get(page.url, (page.fetched_at, -1, -1)), (page.fetched_at, crawl, page.page_id))
        for url in sorted(latest):
            for row in blocks[latest[url][1:]]:
                if row.full_code:
                    found.setdefault(row.full_code, [None if row[f] is None else str(row[f]) for f in versions.CRAWLED_FIELDS])
        return found

    old, new = catalog([0]), catalog([0, 1])
    want = {(code, "insert" if code in new else "delete", None, None, None) for code in old.keys() ^ new.keys()}
    want |= {(code, "update", field, a, b) for code in old.keys() & new.keys() for field, a, b in zip(versions.CRAWLED_FIELDS, old[code], new[code]) if a != b}
    assert {tuple(r) for r in versions.run_crawl_changes(spark, small_dir).collect()} == want and want


def test_cleaned_catalog_differs_from_itself_in_nothing(spark, small_dir):
    stored = Catalog.read(spark, small_dir)
    assert versions.catalog_changes(stored, stored).collect() == []
    gone = versions.run_catalog_changes(spark, small_dir).where("change = 'delete' AND table_name = 'courses'").count()
    assert gone > 0
