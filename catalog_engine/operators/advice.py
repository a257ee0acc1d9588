"""Advice for students: the least work to a course, and failed courses to take again first.

Both jobs follow chains of requirements of any length. The cheapest way is found once per course, and again only for students with
records that can change it, since a course that the student has makes everything above it cheaper. Whether one
course builds on one with a given code is answered without a table of all pairs, and without listing all courses that share
the code: each course has a label, a small set of hashed codes that covers its own and all it builds on. A search from a course
for a code then only enters courses whose label covers the code.

All rounds are checkpointed, and their number follows the longest chain.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_engine import rules
from catalog_engine.operators.curriculum import options
from catalog_engine.operators.students import completed_courses, normalized
from catalog_engine.session import cut_lineage
from catalog_engine.sources.tables import read_table

#: Grades of a course that can be taken again.
FAILED = ["F", "NP"]


# --- the cheapest way ------------------------------------------------------------------


#: More than any course can cost.
ENDLESS = 2**63 - 1


def cheapest_options(rows: DataFrame, *key: str) -> DataFrame:
    """The ``best`` (units, required_id) of each requirement group of ``rows`` (key..., group_no, required_id, units); NULL where no
    option has a price."""
    # NULL sorts first, so options without a price are left out of the smallest one.
    price = F.when(F.col("units").isNotNull(), F.struct("units", "required_id"))
    return rows.groupBy(*key, "group_no").agg(F.min(price).alias("best"))


def priced_courses(groups: DataFrame, own: DataFrame, *key: str) -> DataFrame:
    """(key..., units): what each course of ``groups`` (of ``cheapest_options``) costs, its ``own`` (id, own) units included."""
    whole = groups.groupBy(*key).agg(F.try_sum("best.units").alias("below"), F.bool_and(F.col("best").isNotNull()).alias("open"))
    return whole.where("open").join(own, "id").select(*key, F.try_add("own", "below").alias("units")).where("units IS NOT NULL")


def _settled(reprice: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """The prices that ``reprice`` gives from those of the round before, once a round changes none."""
    prices, before = None, None
    while True:
        prices = cut_lineage(reprice(prices))
        # Prices only ever appear or fall, so equal counts and sums mean that none changed.
        state = prices.agg(F.count("*"), F.sum(F.col("units").cast("decimal(38,0)"))).first()
        if state == before:
            return prices
        before = state


def options_with_prices(needed: DataFrame, own: DataFrame) -> DataFrame:
    """``needed`` (id, group_no, required_id, concurrent) with the ``units`` that each required course costs a student without records, the
    smallest of them in the group as ``most``, and the required course's own units as ``first`` if it requires something itself."""
    above = needed.select("id").distinct()
    free = cut_lineage(own.join(above, "id", "left_anti").select("id", F.col("own").alias("units")))
    bound = cut_lineage(own.join(above, "id", "left_semi"))

    def with_units(prices: DataFrame | None) -> DataFrame:
        known = free if prices is None else free.unionByName(prices)
        return needed.join(known.withColumnRenamed("id", "required_id"), "required_id", "left")

    prices = _settled(lambda prices: priced_courses(cheapest_options(with_units(prices).repartition("id"), "id"), bound, "id"))
    most = F.coalesce(F.min("units").over(Window.partitionBy("id", "group_no")), F.lit(ENDLESS))
    return with_units(prices).join(bound.toDF("required_id", "first"), "required_id", "left").withColumn("most", most)


def courses_that_matter(roots: DataFrame, ways: DataFrame) -> DataFrame:
    """(root, id): for each of ``roots`` (root), the courses at and below it whose requirements can decide its cheapest options,
    whatever records a student has. ``ways`` are those of ``options_with_prices``.

    Records only make courses cheaper. So an option is out if its own units and those on the way to it
    are more than the group, or any group above it, costs a student without records."""
    frontier = cut_lineage(roots.select("root", F.col("root").alias("id"), F.lit(ENDLESS).alias("left")))
    steps = cut_lineage(ways.where("first IS NOT NULL").groupBy("id", "required_id", "first").agg(F.max("most").alias("most")))
    seen = frontier
    while not frontier.isEmpty():
        limit = F.least("left", "most")
        below = frontier.join(steps, "id").where(F.col("first") <= limit).groupBy("root", F.col("required_id").alias("id")).agg(
            F.max(F.when(limit == ENDLESS, limit).otherwise(limit - F.col("first"))).alias("left"))
        known = seen.groupBy("root", "id").agg(F.max("left").alias("known"))
        frontier = cut_lineage(below.join(known, ["root", "id"], "left").where("known IS NULL OR left > known").drop("known"))
        seen = seen.unionByName(frontier)
    return seen.select("root", "id").distinct()


def cheapest_way(requests: DataFrame, requirements: DataFrame, transcripts: DataFrame, codes: DataFrame, courses: DataFrame) -> DataFrame:
    """(request_id, group_no, option, units) for every requirement group that a requesting student has not met: the course
    that meets it with the fewest units, all that it needs in turn included, ties by id. Both are NULL where no course can.

    Every course is first priced for a student without records: those without requirements cost their own units, and each
    round prices the courses whose groups have a priced option, until a round changes nothing. A course that needs itself first
    never gets a price. One needed in two places counts twice. These prices hold for every student who has none of
    the courses that matter to the requested one. Only for the others are those courses priced again, with their records."""
    asked = requests.select("request_id", "student_id", F.col("course_id").alias("root"))
    pairs = cut_lineage(asked.select("student_id", "root").distinct())
    own = cut_lineage(courses.groupBy("id").agg(F.min(F.greatest("units", F.lit(0)).cast("bigint")).alias("own")))
    ways = cut_lineage(options_with_prices(cut_lineage(options(requirements)), own))
    roots = pairs.select("root").distinct()
    below = cut_lineage(courses_that_matter(roots, ways).join(ways, "id").select(
        "root", "id", "group_no", "required_id", "concurrent", F.col("units").alias("usual")))

    listed = codes.select(F.col("id").alias("required_id"), F.col("code1").alias("dept"), "code2").distinct()
    records = completed_courses(transcripts.join(pairs.select("student_id").distinct(), "student_id", "left_semi")).where("completed OR in_progress")
    looked_up = below.select("root", "required_id").distinct().join(listed, "required_id")
    held = cut_lineage(pairs.join(looked_up, "root").join(records, ["student_id", "dept", "code2"]).groupBy("student_id", "root", "required_id").agg(
        F.bool_or("completed").alias("completed"), F.bool_or("in_progress").alias("in_progress")))
    helped = held.select("student_id", "root").distinct()
    met = F.coalesce(F.col("completed") | (F.col("concurrent") & F.col("in_progress")), F.lit(False))
    theirs = cut_lineage(helped.join(below, "root").join(held, ["student_id", "root", "required_id"], "left").select(
        "student_id", "root", "id", "group_no", "required_id", "usual", met.alias("met")))

    def with_units(prices: DataFrame | None) -> DataFrame:
        usual = theirs.withColumn("units", F.lit(None).cast("bigint")) if prices is None else theirs.join(
            prices.withColumnRenamed("id", "required_id"), ["student_id", "root", "required_id"], "left")
        return usual.withColumn("units", F.when(F.col("met"), 0).otherwise(F.coalesce("units", "usual")))

    key = ["student_id", "root", "id"]
    prices = _settled(lambda prices: priced_courses(cheapest_options(with_units(prices), *key), own, *key))
    unmet = theirs.where("id = root").groupBy("student_id", "root", "group_no").agg(F.bool_or("met").alias("met")).where("NOT met").drop("met")
    special = cheapest_options(with_units(prices).where("id = root"), "student_id", "root").join(unmet, ["student_id", "root", "group_no"])
    usual = cheapest_options(ways.withColumnRenamed("id", "root").join(roots, "root", "left_semi"), "root")
    best = asked.join(special, ["student_id", "root"]).select("request_id", "group_no", "best").unionByName(
        asked.join(helped, ["student_id", "root"], "left_anti").join(usual, "root").select("request_id", "group_no", "best"))
    return best.select("request_id", "group_no", F.col("best.required_id").alias("option"), F.col("best.units").alias("units"))


# --- what a course builds on --------------------------------------------------------------

#: A label has this many numbers of 64 bits.
LABEL = [f"label_{i}" for i in range(8)]


def _bits(node: Column) -> list[Column]:
    """A node's one bit among the numbers of a label."""
    place = F.pmod(F.xxhash64(node), F.lit(64 * len(LABEL)))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)).cast("int"))
    return [F.when(F.floor(place / 64) == i, bit).otherwise(F.lit(0).cast("bigint")) for i in range(len(LABEL))]


def _covers(node: Column) -> Column:
    """Whether the label columns of a row have the bit of ``node``."""
    return reduce(Column.__or__, (F.coalesce(F.col(name), F.lit(0)).bitwiseAND(bit) != 0 for name, bit in zip(LABEL, _bits(node))))


def reach_labels(edges: DataFrame, names: DataFrame) -> DataFrame:
    """(node, label...) for each node that has one of ``names`` (node, name) or leads to one by ``edges`` (src, dst): the bits of
    all these names."""
    own = [F.bit_or(bit).alias(name) for name, bit in zip(LABEL, _bits(F.col("name")))]
    labels, before = cut_lineage(names.groupBy("node").agg(*own)), None
    while True:
        state = labels.agg(F.sum(reduce(Column.__add__, map(F.bit_count, LABEL)))).first()
        if state == before:
            return labels
        further = edges.join(labels.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), *LABEL)
        labels, before = cut_lineage(labels.unionByName(further).groupBy("node").agg(*(F.bit_or(name).alias(name) for name in LABEL))), state


def named_below(edges: DataFrame, names: DataFrame, wanted: DataFrame) -> DataFrame:
    """(src, name, node): for each of ``wanted`` (src, name), the nodes with that name among ``names`` (node, name) to which one or
    more of ``edges`` (src, dst) lead from ``src``.

    The search enters no node whose label rules the name out."""
    edges = cut_lineage(edges.select("src", "dst").dropna().distinct())
    names = cut_lineage(names.select("node", "name").join(wanted.select("name").distinct(), "name", "left_semi").distinct())
    ways = cut_lineage(edges.select(F.col("src").alias("at"), F.col("dst").alias("next"))
                       .join(reach_labels(edges, names).withColumnRenamed("node", "next"), "next"))
    frontier = cut_lineage(wanted.select("src", "name", F.col("src").alias("at")).distinct())
    seen = frontier.limit(0)
    while not frontier.isEmpty():
        steps = frontier.join(ways, "at").where(_covers(F.col("name"))).select("src", "name", F.col("next").alias("at")).distinct()
        frontier = cut_lineage(steps.join(seen, ["src", "name", "at"], "left_anti"))
        seen = seen.unionByName(frontier)
    return seen.withColumnRenamed("at", "node").join(names, ["node", "name"]).select("src", "name", "node")


def leads_to(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (src, dst) that one or more of ``edges`` (src, dst) connect, each once."""
    own = pairs.select(F.col("dst").alias("node"), F.col("dst").alias("name"))
    return named_below(edges, own, pairs.select("src", F.col("dst").alias("name"))).select("src", F.col("node").alias("dst"))


def retake_advice(requests: DataFrame, requirements: DataFrame, transcripts: DataFrame, codes: DataFrame,
                  failed=FAILED, failing=rules.FAILING_GRADES) -> DataFrame:
    """(request_id, failed_id): the courses that a student failed and has not completed since, and that the requested course
    builds on through its requirements."""
    name = F.struct("dept", "code2").alias("name")
    lost = normalized(transcripts.where((F.col("in_progress") == F.lit(False)) & F.col("grade").isin(failed))).select(
        "student_id", "dept", "code2").dropna().distinct()
    asked = cut_lineage(requests.select("request_id", "student_id", F.col("course_id").alias("src")).join(lost, "student_id")
                        .select("request_id", "student_id", "src", name))
    listed = cut_lineage(codes.select("id", F.col("code1").alias("dept"), "code2").dropna().distinct().join(
        requirements.select(F.col("required_id").alias("id")).distinct(), "id", "left_semi"))
    below = named_below(requirements.select(F.col("id").alias("src"), F.col("required_id").alias("dst")),
                        listed.select(F.col("id").alias("node"), name), asked.select("src", "name"))
    found = cut_lineage(asked.join(below, ["src", "name"]).select("request_id", "student_id", F.col("node").alias("id")).distinct())
    # A course counts as completed under any of its codes.
    records = completed_courses(transcripts.join(found.select("student_id").distinct(), "student_id", "left_semi"), failing).where("completed")
    done = found.select("student_id", "id").distinct().join(listed, "id").join(records, ["student_id", "dept", "code2"], "left_semi")
    return found.join(done.select("student_id", "id"), ["student_id", "id"], "left_anti").select("request_id", F.col("id").alias("failed_id")).distinct()


# --- jobs over a table folder ---------------------------------------------------------


def run_cheapest_way(spark: SparkSession, folder: str) -> DataFrame:
    """For each requirement a student still misses, the course that meets it with the least work."""
    return cheapest_way(*(read_table(spark, folder, name) for name in (
        "eligibility_requests", "requirements", "transcripts", "course_codes", "courses")))


def run_retake_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Failed courses that a requested course builds on."""
    return retake_advice(*(read_table(spark, folder, name) for name in (
        "eligibility_requests", "requirements", "transcripts", "course_codes")))
