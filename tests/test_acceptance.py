"""Ordered acceptance of crawled courses against a sequential scan."""

import random

from pyspark.sql import functions as F

from catalog_engine.operators import load


def sequential(blocks, stored):
    seen = set(stored)
    accepted = []
    for order, own, listings in sorted(blocks):
        if own is not None and own not in seen:
            accepted.append(order)
            seen.update(listings)
    return set(accepted)


def run(spark, blocks, stored):
    df = spark.createDataFrame(
        [(o, own, listings) for o, own, listings in blocks], "n INT, own_code STRING, listings ARRAY<STRING>"
    ).withColumn("o", F.struct("n"))
    stored_df = spark.createDataFrame([(c,) for c in stored], "full_code STRING")
    return {r.n for r in load.accept_in_order(df, stored_df).where("accepted").collect()}


def blocks_of(spec):
    return [(i, own, [own, *others]) for i, (own, others) in enumerate(spec)]


def test_listed_cases(spark):
    cases = [
        ([("a", ["b"]), ("b", ["a"])], {0}),
        ([("a", ["b"]), ("b", ["c"]), ("c", [])], {0, 2}),
        ([("a", []), ("b", ["a"])], {0, 1}),
        ([("a", []), ("a", [])], {0}),
        ([("a", ["b"]), ("b", ["c"]), ("c", []), ("d", ["c"])], {0, 2, 3}),
    ]
    for spec, want in cases:
        assert run(spark, blocks_of(spec), []) == want, spec


def test_stored_codes_block_only_own_codes(spark):
    blocks = blocks_of([("a", ["s"]), ("s", [])])
    assert run(spark, blocks, ["s"]) == {0}


def test_random_orders_match_sequential_scan(spark):
    rng = random.Random(7)
    codes = [f"c{i}" for i in range(12)]
    for _ in range(6):
        spec = [(rng.choice(codes), rng.sample(codes, rng.randint(0, 3))) for _ in range(25)]
        stored = rng.sample(codes, 2)
        blocks = blocks_of(spec)
        assert run(spark, blocks, stored) == sequential(blocks, stored)


def test_ids_follow_arrival_order(spark):
    rows = [(("p1",), 2, ["x 2"]), (("p1",), 1, ["x 1", "y 1"]), (("p2",), 1, ["z 1"])]
    df = spark.createDataFrame(
        [(p[0], pos, listings) for p, pos, listings in rows], "page STRING, pos INT, listings ARRAY<STRING>"
    )
    numbered = load.assign_ids(df, "page", "pos", 100, 500)
    got = sorted((r.page, r.pos, r.id, r.first_code_id) for r in numbered.collect())
    assert got == [("p1", 1, 101, 501), ("p1", 2, 102, 503), ("p2", 1, 103, 504)]


def test_ids_over_many_partitions_match_sequential_numbering(spark):
    rng = random.Random(11)
    rows = []
    for page in range(400):
        for pos in rng.sample(range(1, 40), rng.randint(0, 6)):
            rows.append((f"page{page:04d}", pos, [f"d {page}-{pos}-{k}" for k in range(rng.randint(1, 3))]))
    df = spark.createDataFrame(rows, "page STRING, pos INT, listings ARRAY<STRING>").repartition(7)
    numbered = load.assign_ids(df, "page", "pos", 1000, 5000)
    got = sorted((r.page, r.pos, r.id, r.first_code_id) for r in numbered.collect())
    want, next_id, next_code = [], 1001, 5001
    for page, pos, listings in sorted(rows):
        want.append((page, pos, next_id, next_code))
        next_id += 1
        next_code += len(listings)
    assert got == want
