"""Prerequisite texts in which parentheses group courses, so that "(53 and 54) or 55" is an OR whose first part is an AND.

The parser splits a text at fixed levels and has none for parentheses. So each innermost group of two or more courses is taken out
as a text of its own, and a made-up course stands for it in the text around it, round by round until no parentheses are left. All
these texts are parsed together. Their requirements are then put in place of the made-up courses, from the inside out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.operators import requirements as req
from catalog_engine.session import cut_lineage
from catalog_engine.sources.tables import read_table

INNERMOST = r"\(([^()]*)\)"
COURSE = r"(?<![a-z0-9])[a-z]*[0-9]+[a-z]*(?![a-z0-9])"
STAND_IN = "brackets"


def _stand_in(group: Column) -> Column:
    """The made-up course number of a group, the same wherever its text is."""
    return F.concat(F.lit(STAND_IN), F.pmod(F.xxhash64(group), F.lit(10**15)).cast("string"))


def _is_group(text: Column) -> Column:
    return F.regexp_count(text, F.lit(COURSE)) > 1


def take_out_groups(texts: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``texts`` (id, prereq, home) with the ``text`` left outside of all groups, and the groups (id, home, text, name) of each
    round, inner ones first. Other remarks in parentheses stay where they are, without the parentheses."""
    left = cut_lineage(texts.withColumn("text", F.translate(F.lower("prereq"), "\u00a0", " ")))
    rounds: list[DataFrame] = []
    while not left.where(F.col("text").rlike(INNERMOST)).isEmpty():
        inner = F.array_distinct(F.regexp_extract_all("text", F.lit(INNERMOST), 1))
        found = left.select("id", "home", F.explode(inner).alias("text")).where(_is_group(F.col("text"))).distinct()
        rounds.append(cut_lineage(found.withColumn("name", _stand_in(F.col("text")))))
        put = lambda text, group: F.replace(text, F.concat(F.lit("("), group, F.lit(")")), F.concat(F.lit(" "), F.when(_is_group(group), _stand_in(group)).otherwise(group)))
        left = cut_lineage(left.withColumn("text", F.aggregate(inner, F.col("text"), put)))
    return left, rounds


def bracketed_requirements(texts: DataFrame, categories: DataFrame) -> DataFrame:
    """(id, prereq, requirement, n_groups) of each text in ``texts`` (id, prereq, home), rendered as ``render_requirements`` does,
    with the number of groups in parentheses that are in the requirement's text or in other groups of it."""
    left, rounds = take_out_groups(texts)
    parts = [part.select("id", F.col("text").alias("prereq"), "home") for part in (*rounds, left)]
    leaves = cut_lineage(req.leaves(reduce(DataFrame.unionByName, parts).distinct(), categories))

    known = texts.sparkSession.createDataFrame([], "id BIGINT, code2 STRING, inner STRUCT<op: STRING, items: ARRAY<STRING>>, n_inner BIGINT")

    def folded(part: DataFrame) -> DataFrame:
        """(id, tkey, node, n_groups) of the texts in one round, with the groups of earlier rounds in their places."""
        keys = part.select("id", F.xxhash64("text").alias("tkey")).distinct()
        rows = leaves.join(keys, ["id", "tkey"], "left_semi").join(known, ["id", "code2"], "left")
        rows = rows.where(F.col("inner").isNotNull() | ~F.col("code2").startswith(STAND_IN)).withColumn("node", F.coalesce("inner", req.leaf_node()))
        counts = rows.groupBy("id", "tkey").agg(F.coalesce(F.sum(F.col("n_inner") + 1), F.lit(0)).alias("n_groups"))
        return req.fold_requirements(rows).select("id", "tkey", F.struct("op", "items").alias("node")).join(counts, ["id", "tkey"])

    for part in rounds:
        names = part.select("id", F.xxhash64("text").alias("tkey"), F.col("name").alias("code2")).distinct()
        found = folded(part).join(names, ["id", "tkey"])
        known = cut_lineage(known.unionByName(found.select("id", "code2", F.col("node").alias("inner"), F.col("n_groups").alias("n_inner"))))
    whole = left.select("id", "prereq", F.xxhash64("text").alias("tkey")).join(folded(left), ["id", "tkey"], "left")
    return whole.select("id", "prereq", F.coalesce(req.render_node(F.col("node")), F.lit("None")).alias("requirement"), F.coalesce("n_groups", F.lit(0)).alias("n_groups"))


def run_bracketed_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Every prerequisite text as a requirement in which parentheses group."""
    texts = req.texts_with_home(read_table(spark, folder, "prereqs"), read_table(spark, folder, "course_codes"))
    return bracketed_requirements(texts, read_table(spark, folder, "categories"))
