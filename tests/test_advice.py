"""The cheapest way to a course and courses to retake, against plain versions on small random curricula."""

import random

from catalog_engine.operators import advice

COMPLETED, TAKING, FAILED = (False, "A"), (True, None), (False, "F")


def made_curriculum(spark, rng, n, m, students):
    """Courses 1 to n, each under the code ``d i``, requirements that mostly point down, and records of some students."""
    units = {i: rng.choice([0, 1, 2, 3, 4, -2]) for i in range(1, n + 1)}
    rows = []
    for _ in range(m):
        low, high = sorted(rng.choices(range(1, n + 3), k=2))  # the last two are not stored
        pair = (low, high) if rng.random() < 0.15 else (high, low)
        rows.append((pair[0], rng.randint(1, 2), pair[1], rng.choice([True, False, None])))
    records = {(s, i): rng.choice([COMPLETED, TAKING, FAILED]) for s in range(students) for i in range(1, n + 2) if rng.random() < 0.3}
    requests = [(k, rng.randrange(students + 1), rng.randint(1, n)) for k in range(3 * students)]
    tables = (
        spark.createDataFrame(requests, "request_id BIGINT, student_id BIGINT, course_id BIGINT"),
        spark.createDataFrame(rows + rows[:3], "id BIGINT, group_no INT, required_id BIGINT, concurrent BOOLEAN"),
        spark.createDataFrame([(s, "D ", str(i), *r) for (s, i), r in records.items()], "student_id BIGINT, dept STRING, code2 STRING, in_progress BOOLEAN, grade STRING"),
        spark.createDataFrame([(i, "d", str(i)) for i in range(1, n + 2)], "id BIGINT, code1 STRING, code2 STRING"),
        spark.createDataFrame(list(units.items()), "id BIGINT, units INT"),
    )
    return units, rows, records, requests, tables


def plain_ways(units, rows, records, requests):
    groups = {}
    for i, group, required, concurrent in rows:
        groups.setdefault(i, {}).setdefault(group, set()).add((required, bool(concurrent)))
    out = set()
    for request, student, course in requests:
        met = lambda r, c: records.get((student, r)) == COMPLETED or c and records.get((student, r)) == TAKING
        cost, before = {}, None
        while cost != before:
            before = cost
            price = lambda r, c: 0 if met(r, c) else before.get(r, float("inf"))
            cost = {i: max(u, 0) + sum(min(price(*o) for o in g) for g in groups.get(i, {}).values()) for i, u in units.items()}
            cost = {i: c for i, c in cost.items() if c < float("inf")}
        for number, group in groups.get(course, {}).items():
            if not any(met(*o) for o in group):
                best = min(((cost[r], r) for r, _ in group if r in cost), default=(None, None))
                out.add((request, number, best[1], best[0]))
    return out


def test_cheapest_way(spark):
    rng = random.Random(11)
    for n, m in [(9, 14), (12, 30)]:
        units, rows, records, requests, tables = made_curriculum(spark, rng, n, m, 6)
        assert {tuple(r) for r in advice.cheapest_way(*tables).collect()} == plain_ways(units, rows, records, requests)
    assert advice.cheapest_way(tables[0].limit(0), *tables[1:]).collect() == []


def test_dear_options_are_not_followed(spark):
    """Course 1 takes course 2 (3 units with what it needs) or 3 (9 units); what 3 needs can't matter, what 2 needs can."""
    needed = spark.createDataFrame([(1, 1, 2, False), (1, 1, 3, False), (2, 1, 4, False), (3, 1, 5, False), (4, 1, 6, False), (5, 1, 6, False)],
                                   "id BIGINT, group_no INT, required_id BIGINT, concurrent BOOLEAN")
    own = spark.createDataFrame([(1, 1), (2, 1), (3, 7), (4, 1), (5, 1), (6, 1)], "id BIGINT, own BIGINT")
    ways = advice.options_with_prices(needed, own)
    assert {(r.id, r.required_id): (r.units, r.most) for r in ways.collect()} == {
        (1, 2): (3, 3), (1, 3): (9, 3), (2, 4): (2, 2), (3, 5): (2, 2), (4, 6): (1, 1), (5, 6): (1, 1)}
    found = advice.courses_that_matter(spark.createDataFrame([(1,)], "root BIGINT"), ways)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1), (1, 2), (1, 4)]


def reached(rows):
    below = {}
    for i, _, required, _ in rows:
        below.setdefault(i, set()).add(required)
    found = {}
    for start in below:
        seen, left = set(), [start]
        while left:
            new = below.get(left.pop(), set()) - seen
            seen |= new
            left += new
        found[start] = seen
    return found


def test_retake_advice_and_pairs(spark):
    _, rows, records, requests, tables = made_curriculum(spark, random.Random(12), 14, 22, 8)
    below = reached(rows)
    want = {(q, i) for q, s, c in requests for i in below.get(c, ()) if records.get((s, i)) == FAILED}
    got = [tuple(r) for r in advice.retake_advice(*tables[:4]).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want

    edges = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1, None)], "src BIGINT, dst BIGINT")
    pairs = [(a, b) for a in range(1, 17) for b in range(1, 17)]
    found = advice.leads_to(edges, spark.createDataFrame(pairs * 2, "src BIGINT, dst BIGINT")).collect()
    assert sorted(tuple(r) for r in found) == sorted((a, b) for a in below for b in below[a])


def test_courses_that_share_a_code(spark):
    """Of the courses under a failed code only those count that the requested one builds on, unless another of their codes was passed."""
    codes = [(i, "d", "1") for i in range(2, 40)] + [(2, "d", "2"), (3, "d", "3"), (39, None, "1")]
    found = advice.retake_advice(
        spark.createDataFrame([(7, 1, 1), (8, 1, 5), (9, 2, 1)], "request_id BIGINT, student_id BIGINT, course_id BIGINT"),
        spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 3), (50, 39)], "id BIGINT, required_id BIGINT"),
        spark.createDataFrame([(1, "d", "1", False, "F"), (1, " D", "2", False, "B"), (2, "d", "3", False, "NP"), (2, None, "1", False, "F")],
                              "student_id BIGINT, dept STRING, code2 STRING, in_progress BOOLEAN, grade STRING"),
        spark.createDataFrame(codes, "id BIGINT, code1 STRING, code2 STRING"))
    assert sorted(tuple(r) for r in found.collect()) == [(7, 3), (7, 4), (9, 3)]
    names = spark.createDataFrame([(i, "x") for i in range(2, 40)], "node BIGINT, name STRING")
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 40)], "src BIGINT, dst BIGINT")
    below = advice.named_below(edges, names, spark.createDataFrame([(1, "x"), (2, "x"), (1, "y")], "src BIGINT, name STRING"))
    assert sorted(tuple(r) for r in below.collect()) == [(1, "x", 2), (2, "x", 2)]
