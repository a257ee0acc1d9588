"""Links from prerequisite texts to stored courses, and help with the codes that link to none.

A department is looked up by the longest run of words before a course number that is one of its names, so "earth and
planetary science 50" is course 50 of that department, not of the one called "science". Texts are long next to the courses they
name, so names are looked up without them, by the text's number. Stored ids are gathered once per code,
where the texts that name it are sent too. Only the ids of ranges, which name several codes, are sent on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.functions.codes import join_code, strip_ws
from catalog_engine.operators.requirements import course_tokens, range_members, text_words, texts_with_home
from catalog_engine.session import cut_lineage
from catalog_engine.sources.tables import read_table


def whole_names(categories: DataFrame) -> DataFrame:
    """Every name of a department as text would have it (``name``, words with single spaces), its number of words
    (``n_words``) and the short code of the first department row with that name."""
    names = categories.select("ord", "short", F.explode(F.array("long_s", "short", "alt")).alias("text"))
    words = text_words(F.col("text"))
    named = names.select("ord", "short", F.array_join(words, " ").alias("name"), F.size(words).alias("n_words")).where("n_words > 0")
    return named.groupBy("name", "n_words").agg(F.min_by("short", "ord").alias("short"))


def longest_names(tokens: DataFrame, names: DataFrame) -> DataFrame:
    """``tokens`` (of ``course_tokens``, with the number of their ``text``) with the ``name`` that the longest run of words before
    them makes, and its ``short`` code; both NULL where no run is a name."""
    longest = names.agg(F.coalesce(F.max("n_words"), F.lit(0))).first()[0]
    held = F.least(F.col("at"), F.lit(longest))
    before = F.when(held > 0, F.array_join(F.slice("words", F.col("at") - held + 1, held), " "))
    tokens = cut_lineage(tokens.select("text", "at", "token", before.alias("before")))
    # Few different words stand before tokens, so they are looked up once and without the texts.
    words = F.split("before", " ")
    runs = tokens.select("before").dropna().distinct().withColumn("n_words", F.explode(F.sequence(F.lit(1), F.size(words)))).withColumn(
        "name", F.array_join(F.slice(words, -F.col("n_words"), F.col("n_words")), " "))
    found = F.when(F.col("short").isNotNull(), F.struct("n_words", "name", "short"))
    best = runs.join(names, ["name", "n_words"]).groupBy("before").agg(F.max(found).alias("best"))
    return tokens.join(best, "before", "left").select("text", "at", "token", "best.name", "best.short")


def _plain(text: Column | str) -> Column:
    return F.lower(strip_ws(text))


def course_references(texts: DataFrame, codes: DataFrame, categories: DataFrame) -> DataFrame:
    """Every course token of ``texts`` (of ``texts_with_home``) with the stored courses that it names.

    ``word_pos`` is its place among the text's words from 1, ``name`` the department name before it, ``short`` that
    department or else the home department, and ``ids`` the courses with that department and number, in order. A range such as
    1a-1c names all of its members. Case and surrounding spaces of codes don't matter."""
    texts = cut_lineage(texts.withColumn("text", F.monotonically_increasing_id()))
    named = longest_names(course_tokens(texts), whole_names(categories)).join(texts, "text")
    named = named.withColumn("short", F.coalesce("short", "home")).withColumn("dept", _plain("short"))
    listed = codes.groupBy(_plain("code1").alias("dept"), _plain("code2").alias("token")).agg(F.array_sort(F.collect_set("id")).alias("held"))
    members = range_members(F.col("token"))
    ranges = named.where((F.size(members) > 0) & F.col("token").contains("-")).select("dept", "token").distinct().select(
        "dept", F.col("token").alias("range"), F.explode(members).alias("token"))
    spanned = ranges.join(listed, ["dept", "token"]).groupBy("dept", F.col("range").alias("token")).agg(F.flatten(F.collect_list("held")).alias("spanned"))
    none = F.array().cast("array<bigint>")
    ids = F.when(F.col("spanned").isNull(), F.coalesce("held", none)).otherwise(
        F.array_sort(F.array_union(F.coalesce("held", none), "spanned")))
    return named.join(listed, ["dept", "token"], "left").join(spanned, ["dept", "token"], "left").select(
        "id", "prereq", (F.col("at") + 1).alias("word_pos"), "token", "name", "short", ids.alias("ids"))


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (``code``, ``near``) of codes of ``left`` and ``right`` (each one column ``code``, distinct) of which one becomes the
    other when one character is inserted, deleted or replaced.

    Two such codes are equal once one character, or none, is left out of each. So each code is
    joined by its own few shortened forms, never to all codes."""
    code = F.col("code")
    cut = F.transform(F.sequence(F.lit(1), F.char_length(code)), lambda i: F.concat(code.substr(F.lit(1), i - 1), code.substr(i + 1, F.char_length(code))))
    forms = F.explode(F.array_distinct(F.when(code == "", F.array(code)).otherwise(F.array_append(cut, code)))).alias("form")
    pairs = left.select("code", forms).join(right.select(code.alias("near"), forms), "form")
    return pairs.where(F.levenshtein("code", "near") == 1).select("code", "near").distinct()


def code_suggestions(references: DataFrame, codes: DataFrame) -> DataFrame:
    """(code, n_courses, suggestions) for every code in ``references`` that no course is stored under: how many courses
    name it, and the stored codes that are one typing error away. Ranges are left out."""
    missing = references.where((F.size("ids") == 0) & F.col("short").isNotNull() & ~F.col("token").contains("-"))
    counted = missing.groupBy(join_code(_plain("short"), "token").alias("code")).agg(F.count_distinct("id").alias("n_courses"))
    stored = codes.select(_plain("full_code").alias("code")).distinct()
    near = one_edit_apart(counted.select("code"), stored).groupBy("code").agg(F.array_sort(F.collect_set("near")).alias("suggestions"))
    return counted.join(near, "code", "left").select("code", "n_courses", F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions"))


# --- jobs over a table folder ---------------------------------------------------------


def run_course_references(spark: SparkSession, folder: str) -> DataFrame:
    """Every course named in the prerequisite texts with the stored courses it stands for."""
    codes = read_table(spark, folder, "course_codes")
    return course_references(texts_with_home(read_table(spark, folder, "prereqs"), codes), codes, read_table(spark, folder, "categories"))


def run_code_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored codes that a prerequisite without a stored course may have meant."""
    return code_suggestions(run_course_references(spark, folder), read_table(spark, folder, "course_codes"))
