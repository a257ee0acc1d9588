"""Courses stored twice: pairs under one code whose descriptions are alike.

All courses of a code are compared where they meet, so that no list of pairs is sent around, only the pairs found. A few bits per
description tell first how many words two of them can share at most, and only what is left is compared word by word.

A code that very many courses hold would have too many pairs. Two sets of words with a similarity of t or more share a word among
the rarest ones of each: of n words, it is enough to look at the n - ceil(t n) + 1 rarest. So courses of such a code
only meet over a rare word that they share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.session import cut_lineage
from catalog_engine.sources.tables import read_table

MIN_SCORE = 0.5
#: Courses of a code that more of them hold only meet over rare words.
MANY = 10_000
#: The bits of a description are this many numbers of 64 bits.
MARKS = [f"marks_{i}" for i in range(4)]


def _places(words: Column) -> Column:
    """The place of the bit of each of ``words``, among the numbers of a description."""
    return F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(64 * len(MARKS))).cast("int"))


def _marks(places: Column) -> list[Column]:
    """The numbers of a description, with the bits at ``places`` set."""
    bit = lambda place: F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64)
    return [F.aggregate(F.filter(places, lambda p: p.between(64 * i, 64 * i + 63)), F.lit(0).cast("bigint"), lambda all_, p: all_.bitwiseOR(bit(p)))
            for i in range(len(MARKS))]


def _sum(columns) -> Column:
    return reduce(Column.__add__, columns)


def duplicate_courses(courses: DataFrame, codes: DataFrame, min_score: float = MIN_SCORE, many: int = MANY) -> DataFrame:
    """(id, other_id, score) for every two stored courses that share a full code and whose descriptions have a similarity of at least
    ``min_score``, which must be above 0: the words that both have, as a share of the words that at least one has.

    Words are separated by spaces, and case does not matter. A course without a description is like no other."""
    if min_score <= 0:
        raise ValueError("min_score must be above 0")
    listed = codes.select("full_code", "id").dropna().distinct().join(courses.select("id"), "id", "left_semi")
    held = listed.groupBy("full_code").agg(F.count("*").alias("n")).where("n > 1")
    listed = cut_lineage(listed.join(held.select("full_code", (F.col("n") > many).alias("common")), "full_code"))

    # Texts are large, so they are sent to their codes once; all that follows starts from there.
    words = F.array_distinct(F.filter(F.split(F.lower("description"), " ", -1), lambda w: w != ""))
    texts = courses.join(listed, "id").select("id", "full_code", "common", words.alias("words"))
    texts = texts.select("*", F.size("words").alias("size"), _places(F.col("words")).alias("places"))
    texts = cut_lineage(texts.select("*", *(m.alias(name) for name, m in zip(MARKS, _marks(F.col("places"))))).drop("places")).where("size > 0")
    over = texts.where("common")
    over = over.join(rarest_words(over.select("id", "words").distinct(), min_score), "id")
    left = texts.where("NOT common").withColumn("word", F.lit("")).unionByName(over).drop("common")

    # Both sides of the join are one shuffle, so neither renames or leaves out a column.
    one, other = (lambda name: F.col(f"one.{name}")), (lambda name: F.col(f"other.{name}"))
    total = one("size") + other("size")
    # Words of one description that have a bit in common count once there, so those are added.
    added = F.least(*(of("size") - _sum(F.bit_count(of(m)) for m in MARKS) for of in (one, other)))
    most = _sum(F.bit_count(one(m).bitwiseAND(other(m))) for m in MARKS) + added
    common = F.size(F.array_intersect(one("words"), other("words")))
    # Comparing words costs the most, so pairs are chosen by the number of common words that reaches the score, not by the score.
    least = F.ceil(total * (min_score / (1 + min_score)) - 1e-6)
    needed = F.when(F.try_divide(least, total - least) >= min_score, least).otherwise(least + 1)
    pairs = left.alias("one").join(left.alias("other"), ["full_code", "word"]).where(one("id") < other("id"))
    return pairs.where(most >= needed).where(common >= needed).select(
        one("id").alias("id"), other("id").alias("other_id"), (common / (total - common)).alias("score")).distinct()


def rarest_words(texts: DataFrame, min_score: float) -> DataFrame:
    """(id, word) for those words of each of ``texts`` of which two that are alike share one."""
    single = texts.select("id", F.explode("words").alias("word"))
    held = single.groupBy("word").agg(F.count("*").alias("n"))
    ranked = single.join(held, "word").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    size = F.size("ranked")
    first = F.slice("ranked", 1, (size - F.ceil(size * F.lit(min_score) - 1e-9) + 1).cast("int"))
    return ranked.select("id", F.explode(first["word"]).alias("word"))


def run_duplicate_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of courses that may be stored twice."""
    return duplicate_courses(read_table(spark, folder, "courses"), read_table(spark, folder, "course_codes"))


DUPLICATE_COURSES_SQL = """
WITH w AS (SELECT id, list_distinct(list_filter(string_split(lower(description), ' '), lambda x: x <> '')) AS ws FROM courses),
p AS (SELECT DISTINCT a.id, b.id AS other_id FROM course_codes a JOIN course_codes b ON a.full_code = b.full_code AND a.id < b.id),
s AS (SELECT p.id, p.other_id, len(list_intersect(a.ws, b.ws)) AS both_have, len(a.ws) + len(b.ws) AS total
      FROM p JOIN w a ON a.id = p.id JOIN w b ON b.id = p.other_id)
SELECT id, other_id, both_have / (total - both_have) AS score FROM s WHERE total > 0 AND both_have / (total - both_have) >= 0.5
"""
