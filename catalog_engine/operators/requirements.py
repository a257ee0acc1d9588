"""Prerequisite text to AND/OR requirements, as relational stages.

A prerequisite text is split by separators tried in a fixed priority, and a
piece never contains a separator of higher priority than the one that made
it, so every requirement tree fits eight fixed levels:

====== ================================================ ==============
level  split on                                          combines with
====== ================================================ ==============
1      period plus space (sentences)                     AND
2      ``; or`` (whole word)                             OR
3      ``;``                                             AND
4      every comma, when a connective directly follows   that connective
       some comma (a serial list such as ``a, b, or c``)
5      ``and``, ``plus``, ``&``, ``as well as``          AND
6      ``or``, ``and/or``, ``/``                         OR
7      comma plus space                                  AND
8      members of a hyphenated range (``1a-1c``)         AND
====== ================================================ ==============

Each level is one ``posexplode(split(...))`` over the whole table, so a leaf
row carries its position at every level (``p1`` .. ``p8``). A leaf is the one
course mentioned by its fragment, with the department named by the words
before it (resolved against the department table) or the course's home
department. Longer names, such as "earth and planetary science", are made
one word before the first split. Rendering and evaluation are folds from level 8 up to
level 1, each a ``groupBy`` on the leaf path prefix; after one
``repartition`` on the course id the folds add no further shuffle.

Empty branches disappear because they produce no leaf rows; a group with one
child passes the child up unchanged; a child with the same operator as its
parent is spliced into it, so requirements come out in flat AND/OR form.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_engine import rules
from catalog_engine.functions.codes import cut_suffix, join_code, strip_one_prefix, strip_ws
from catalog_engine.session import run_dir
from catalog_engine.sources.tables import read_table

LEVELS = 8
PATH = [f"p{k}" for k in range(1, LEVELS + 1)]
# Operator of each level; level 4 takes the operator of its serial list.
LEVEL_OPS = {1: "and", 2: "or", 3: "and", 4: None, 5: "and", 6: "or", 7: "and", 8: "and"}

TOKEN = r"(?:^|\s|\(|/)([a-z]*[0-9]+[a-z]*)(?:$|\s|\))"
TOKEN_NEXT_WORD = r"(?:^|\s|\(|/)[a-z]*[0-9]+[a-z]*(?:$|\s|\))\s*(\S*)"
WORD_SPLIT = r"[\s/()]"
RANGE_FORM = r"^[a-z]*[0-9]+[a-z]*(?:-[a-z]*[0-9]+[a-z]*)+$"
RANGE_TRIM = r"^[,.;()]+|[,.;()]+$"

#: Department names are split like any text unless their spaces, slashes and commas are replaced by these.
SEPARATORS, KEPT = " /,", "\x1c\x1d\x1e"

_REGEX_SPECIAL = set(".^$*+?()[]{}|\\")


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in text)


def _alternation(words: list[str]) -> str:
    return "(?:" + "|".join(_regex_literal(w) for w in words) + ")"


def _contains_any(c: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | c.contains(w)
    return cond


# --- inputs -----------------------------------------------------------------------


def home_departments(codes: DataFrame) -> DataFrame:
    """``id`` and ``home``: the department of the course's lowest code row."""
    return codes.groupBy("id").agg(F.min_by("code1", "course_code_id").alias("home"))


def texts_with_home(prereqs: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct (id, prereq) texts with their course's home department."""
    texts = prereqs.select("id", "prereq").distinct()
    return texts.join(home_departments(codes), "id", "left")


def pending_prereqs(prereqs: DataFrame, codes: DataFrame) -> DataFrame:
    """Texts still to be reviewed (flag true; NULL counts as reviewed)."""
    flagged = prereqs.where(F.col("flag") == F.lit(True))
    return texts_with_home(flagged, codes)


def department_names(categories: DataFrame) -> DataFrame:
    """Every long name, short code and alias (trimmed, lower-cased) with the
    short code of the first department row carrying it."""
    names = categories.select(
        "ord",
        "short",
        F.explode(
            F.array(
                F.lower(strip_ws("long_s")), F.lower(strip_ws("short")), F.lower(strip_ws("alt"))
            )
        ).alias("name"),
    ).where(F.col("name").isNotNull())
    return names.groupBy("name").agg(F.min_by("short", "ord").alias("short"))


def names_kept_whole(categories: DataFrame) -> list[str]:
    """Names of departments that parsing would cut or only half read: those of three words or more, or with a slash or comma.
    The department table has a row per department, so its names fit into the plan."""
    names = department_names(categories).where(F.col("name").rlike(r"\S\s+\S+\s+\S|[/,]"))
    return [row.name for row in names.select("name").orderBy(F.desc(F.length("name")), "name").collect()]


def keep_names(text: Column, names: list[str]) -> Column:
    """``text`` with each of ``names`` that stands directly before a course number made one word."""
    for name in names:
        whole = name.translate(str.maketrans(SEPARATORS, KEPT))
        text = F.regexp_replace(text, rf"(?<![a-z0-9&]){_regex_literal(name)}(?=\s+[a-z]*[0-9])", whole)
    return text


def resolve_departments(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``dept`` to rows with ``w2`` (two words before a course), ``w1``
    (the word before it) and ``home``: the short code named by ``w2``, else
    by ``w1``, else the home department. ``names`` is the department table of
    ``department_names``."""
    by_two = names.select(F.col("name").alias("w2"), F.col("short").alias("dept2"))
    by_one = names.select(F.col("name").alias("w1"), F.col("short").alias("dept1"))
    return (
        pairs.join(by_two, "w2", "left")
        .join(by_one, "w1", "left")
        .withColumn("named_dept", F.coalesce("dept2", "dept1"))
        .withColumn("dept", F.coalesce("named_dept", "home"))
        .drop("dept2", "dept1")
    )


# --- text stages --------------------------------------------------------------------


def mask_phrases_expr(text: Column, phrases=rules.MASK_PHRASES, marker=rules.MARKER) -> Column:
    """No-break spaces made spaces, then each phrase, in order, replaced at
    every occurrence by the marker."""
    t = F.translate(text, "\u00a0", " ")
    for phrase in phrases:
        t = F.replace(t, F.lit(phrase), F.lit(marker))
    return t


def protect_abbreviations(text: Column, abbreviations=rules.ABBREVIATIONS) -> Column:
    for abbreviation in abbreviations:
        text = F.replace(text, F.lit(abbreviation), F.lit(abbreviation.replace(".", "")))
    return text


def prepared_text(prereq: Column, phrases=rules.MASK_PHRASES, marker=rules.MARKER) -> Column:
    """Text as parsed: lower-cased, masked, abbreviations protected."""
    return protect_abbreviations(mask_phrases_expr(F.lower(prereq), phrases, marker))


def split_sentences_expr(text: Column) -> Column:
    return F.split(text, r"\. ", -1)


def serial_list_op(clause: Column) -> Column:
    """Operator of the first connective (in priority order) that directly
    follows a comma; NULL when there is none."""
    out = None
    for word, op in rules.CONNECTIVES:
        cond = clause.contains("," + word)
        out = F.when(cond, op) if out is None else out.when(cond, op)
    return out


def _connective_split(op: str) -> str:
    return _alternation([w for w, o in rules.CONNECTIVES if o == op])


def clauses(texts: DataFrame, phrases=rules.MASK_PHRASES, marker=rules.MARKER, names: list[str] = []) -> DataFrame:
    """Levels 1 to 3: one row per clause (``p1``, ``p2``, ``p3``, ``clause``). ``names`` are departments to keep whole."""
    t = texts.withColumn("text", keep_names(prepared_text(F.col("prereq"), phrases, marker), names))
    s1 = t.select("*", F.posexplode(split_sentences_expr(F.col("text"))).alias("p1", "sentence"))
    s2 = s1.select("*", F.posexplode(F.split("sentence", r"; or\b", -1)).alias("p2", "part"))
    s3 = s2.select("*", F.posexplode(F.split("part", ";", -1)).alias("p3", "clause"))
    return s3.drop("text", "sentence", "part")


def kept_clauses(texts: DataFrame, noise=rules.NOISE_CLAUSE_WORDS, **kw) -> DataFrame:
    """Clauses that are course requirements: those mentioning a score or
    saying that neither is required are dropped."""
    return clauses(texts, **kw).where(~_contains_any(F.col("clause"), noise))


def serial_pieces(kept: DataFrame) -> DataFrame:
    """Level 4: a serial list is split at every comma, its operator taken
    from the connective that follows a comma."""
    op = serial_list_op(F.col("clause"))
    pieces = F.when(op.isNotNull(), F.split("clause", ",", -1)).otherwise(F.array("clause"))
    return kept.select("*", op.alias("list_op"), F.posexplode(pieces).alias("p4", "piece")).withColumn(
        "piece", strip_ws("piece")
    )


def connective_pieces(serial: DataFrame) -> DataFrame:
    """Levels 5 and 6: AND connectives split first, so OR binds tighter."""
    s5 = serial.select("*", F.posexplode(F.split("piece", _connective_split("and"), -1)).alias("p5", "conj"))
    return s5.select("*", F.posexplode(F.split("conj", _connective_split("or"), -1)).alias("p6", "alt"))


def fragments(texts: DataFrame, marker: str = rules.MARKER, **kw) -> DataFrame:
    """Level 7: comma lists split; the marker removed; spaces, periods,
    commas and semicolons trimmed from every piece."""
    pieces = connective_pieces(serial_pieces(kept_clauses(texts, **kw)))
    s7 = pieces.select("*", F.posexplode(F.split("alt", ", ", -1)).alias("p7", "raw_fragment"))
    cleaned = F.regexp_replace(F.replace(F.col("raw_fragment"), F.lit(marker), F.lit("")), r"^[ .,;]+|[ .,;]+$", "")
    return s7.withColumn("fragment", cleaned).drop("clause", "piece", "conj", "alt", "raw_fragment")


# --- leaves -------------------------------------------------------------------------


def directional_cut(fragment: Column) -> Column:
    """NULL for statements about other courses (``is not prerequisite to``);
    the text before the first ``is a prerequisite to``-style phrase; else the
    fragment unchanged."""
    phrase = _alternation(rules.DIRECTIONS)
    before = strip_ws(F.regexp_extract(fragment, rf"(?s)^(.*?){phrase}", 1))
    return (
        F.when(_contains_any(fragment, rules.NEGATED_DIRECTIONS), F.lit(None))
        .when(fragment.rlike(phrase), before)
        .otherwise(fragment)
    )


def range_members(word: Column) -> Column:
    """Members of a hyphenated range word; an empty array when it does not
    expand. Two parts of equal length differing only in a last letter, in
    order, expand to the stem plus each letter (``1a-1c`` -> 1a, 1b, 1c);
    three or more parts are taken as written."""
    parts = F.split(word, "-", -1)
    lo = F.try_element_at(parts, F.lit(1))
    hi = F.try_element_at(parts, F.lit(2))
    lo_last = F.substring(lo, -1, 1)
    hi_last = F.substring(hi, -1, 1)
    expandable = (
        (F.length(lo) == F.length(hi))
        & (F.substring(lo, 1, F.length(lo) - 1) == F.substring(hi, 1, F.length(hi) - 1))
        & lo_last.rlike("^[a-z]$")
        & hi_last.rlike("^[a-z]$")
        & (lo_last <= hi_last)
    )
    letters = F.transform(F.sequence(F.ascii(lo_last), F.ascii(hi_last)), lambda c: F.chr(c))
    two = F.when(
        expandable,
        F.transform(letters, lambda ch: F.concat(F.substring(lo, 1, F.length(lo) - 1), ch)),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(F.size(parts) == 2, two).otherwise(parts)


def first_range(text: Column) -> tuple[Column, Column, Column]:
    """(index from 1 of the first range-form word, the word trimmed of
    punctuation, the word list) of a fragment split on white space, ``/`` and
    parentheses; index 0 when there is none."""
    words = F.split(text, WORD_SPLIT, -1)
    trimmed = F.transform(words, lambda w: F.regexp_replace(w, RANGE_TRIM, ""))
    idx = F.array_position(F.transform(trimmed, lambda w: w.rlike(RANGE_FORM)), True)
    word = F.when(idx > 0, F.element_at(trimmed, idx.cast("int")))
    return idx.cast("int"), word, words


def leaf_candidates(frags: DataFrame) -> DataFrame:
    """Course leaves of each fragment, before department resolution.

    A fragment with a range word gives its members (other tokens in the
    fragment are displaced); otherwise exactly one course token gives one
    leaf, unless the next word is ``units``. The two words before the range
    or token are kept as ``w2`` and ``w1`` for the department lookup. Each
    fragment is read once: its leaves are built as an array and exploded.
    """
    base = frags.withColumn("leaf_text", directional_cut(F.col("fragment"))).where(
        F.col("leaf_text").isNotNull()
    )
    idx, word, words = first_range(F.col("leaf_text"))
    staged = base.select(
        "*", idx.alias("r_idx"), word.alias("r_word"), words.alias("r_words")
    ).withColumn("r_members", F.when(F.col("r_idx") > 0, range_members(F.col("r_word"))))
    is_range = F.coalesce(F.size("r_members") > 0, F.lit(False))

    t = F.col("leaf_text")
    start = F.regexp_instr(t, F.lit(TOKEN))
    prefix_words = F.split(F.substring(t, 1, start - 1), WORD_SPLIT, -1)
    last = strip_ws(F.element_at(prefix_words, -1))
    single = (F.regexp_count(t, F.lit(TOKEN)) == 1) & ~F.regexp_extract(
        t, TOKEN_NEXT_WORD, 1
    ).startswith("units")
    r_idx = F.col("r_idx")
    members = (
        F.when(is_range, F.col("r_members"))
        .when(single, F.array(F.regexp_extract(t, TOKEN, 1)))
        .otherwise(F.array().cast("array<string>"))
    )
    w1 = F.when(is_range, F.when(r_idx > 1, F.element_at("r_words", r_idx - 1))).otherwise(last)
    w2 = F.when(
        is_range,
        F.when(r_idx > 2, F.concat_ws(" ", F.element_at("r_words", r_idx - 2), F.element_at("r_words", r_idx - 1))),
    ).otherwise(
        F.when(F.size(prefix_words) >= 2, F.concat(strip_ws(F.element_at(prefix_words, -2)), F.lit(" "), last))
    )
    return staged.select(
        *frags.columns,
        F.posexplode(members).alias("p8", "code2"),
        w1.alias("w1"),
        w2.alias("w2"),
        t.contains("concurrent").alias("concurrent"),
        F.when(is_range, F.lit("range")).otherwise(F.lit("mention")).alias("source"),
    ).withColumn("p8", F.col("p8").cast("int"))


def leaves(texts: DataFrame, categories: DataFrame, **kw) -> DataFrame:
    """The leaf table: one row per required course of each text, with its
    path ``p1`` .. ``p8``, ``list_op`` for level 4, ``dept``, ``code2`` and
    ``concurrent``."""
    return department_words(texts, categories, **kw).select(
        "id", "prereq", "tkey", "home", *[F.col(p).cast("int").alias(p) for p in PATH],
        "list_op", "fragment", "dept", "code2", "concurrent", "named_dept", "source",
    )


def leaf_label(dept: Column, code2: Column, concurrent: Column) -> Column:
    return F.concat(dept, F.lit(" "), code2, F.when(concurrent, F.lit(" conc")).otherwise(F.lit("")))


# --- folds --------------------------------------------------------------------------


def _level_op(k: int) -> Column:
    op = LEVEL_OPS[k]
    return F.first("list_op", ignorenulls=True) if op is None else F.lit(op)


def leaf_node() -> Column:
    """A leaf row as a requirement of one course."""
    label = leaf_label(F.col("dept"), F.col("code2"), F.col("concurrent"))
    return F.struct(F.lit("leaf").alias("op"), F.array(label).alias("items"))


def render_node(node: Column) -> Column:
    return F.when(node["op"] == "leaf", F.element_at(node["items"], 1)).otherwise(
        F.concat(
            node["op"],
            F.array_join(F.transform(node["items"], lambda x: F.concat(F.lit("["), x, F.lit("]"))), ""),
        )
    )


def fold_requirements(leaf_rows: DataFrame, key: list[str] = ["id", "tkey"]) -> DataFrame:
    """Flat requirement per text: ``op`` ('leaf', 'and', 'or') and ``items``
    (rendered children), folding from level 8 up to level 1. Rows may bring a
    ``node`` of their own, a requirement that stands in the leaf's place."""
    own = F.col("node") if "node" in leaf_rows.columns else leaf_node()
    nodes = leaf_rows.repartition(*key[:1]).select(*key, *PATH, "list_op", own.alias("node"))
    for k in range(LEVELS, 0, -1):
        prefix = PATH[: k - 1]
        grouped = nodes.groupBy(*key, *prefix).agg(
            F.array_sort(F.collect_list(F.struct(F.col(PATH[k - 1]).alias("pos"), F.col("node").alias("node")))).alias("children"),
            _level_op(k).alias("level_op"),
            *([F.first("list_op", ignorenulls=True).alias("list_op")] if k > 4 else []),
        )
        first = F.element_at("children", 1)["node"]
        spliced = F.flatten(
            F.transform(
                "children",
                lambda c: F.when(c["node"]["op"] == F.col("level_op"), c["node"]["items"]).otherwise(
                    F.array(render_node(c["node"]))
                ),
            )
        )
        node = F.when(F.size("children") == 1, first).otherwise(
            F.struct(F.col("level_op").alias("op"), spliced.alias("items"))
        )
        keep = [*key, *prefix] + (["list_op"] if k > 4 else [])
        nodes = grouped.select(*keep, node.alias("node"))
    return nodes.select(*key, F.col("node.op").alias("op"), F.col("node.items").alias("items"))


def render_requirements(texts: DataFrame, leaf_rows: DataFrame) -> DataFrame:
    """Every text with its rendered requirement; ``None`` when empty."""
    folded = fold_requirements(leaf_rows)
    rendered = folded.select("id", "tkey", render_node(F.struct("op", "items")).alias("requirement"))
    keyed = texts.select("id", "prereq").distinct().withColumn("tkey", F.xxhash64("prereq"))
    return keyed.join(rendered, ["id", "tkey"], "left").select(
        "id", "prereq", F.coalesce("requirement", F.lit("None")).alias("requirement")
    )


def evaluate(leaf_values: DataFrame, key: list[str]) -> DataFrame:
    """Truth of each requirement from leaf truth values (column ``met``):
    AND levels need every child, OR levels any; empty branches have no rows
    and are ignored."""
    nodes = leaf_values.repartition(*key[:1]).select(*key, *PATH, "list_op", F.col("met").alias("v"))
    for k in range(LEVELS, 0, -1):
        prefix = PATH[: k - 1]
        op = LEVEL_OPS[k]
        is_or = (F.first("list_op", ignorenulls=True) == "or") if op is None else F.lit(op == "or")
        extra = [F.first("list_op", ignorenulls=True).alias("list_op")] if k > 4 else []
        nodes = nodes.groupBy(*key, *prefix).agg(
            F.when(is_or, F.bool_or("v")).otherwise(F.bool_and("v")).alias("v"), *extra
        )
    return nodes.select(*key, F.col("v").alias("met"))


def prereq_edges(leaf_rows: DataFrame) -> DataFrame:
    """Every leaf in path order, duplicates included: an edge from the course
    to the required course."""
    order = Window.partitionBy("id", "tkey").orderBy(*PATH)
    return leaf_rows.select(
        "id", "prereq",
        F.row_number().over(order).cast("int").alias("leaf_pos"),
        "dept", "code2", "concurrent",
        join_code(F.col("dept"), F.col("code2")).alias("required_code"),
    )


def carry_department(leaf_rows: DataFrame) -> DataFrame:
    """Leaves where a bare number takes the department last named earlier in
    its clause (``physics 1, 2, and 3`` -> physics 1, physics 2, physics 3)."""
    clause = Window.partitionBy("id", "tkey", "p1", "p2", "p3").orderBy(*PATH[3:]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    carried = F.last("named_dept", ignorenulls=True).over(clause)
    return leaf_rows.select(
        "id", "prereq", *PATH, "code2", "concurrent",
        F.col("dept").alias("own_dept"),
        F.coalesce(carried, F.col("home")).alias("dept"),
        (F.col("named_dept").isNull() & carried.isNotNull()).alias("carried"),
    )


# --- single stages applied to whole texts --------------------------------------------


def mask_phrases(texts: DataFrame, phrases=rules.MASK_PHRASES, marker=rules.MARKER) -> DataFrame:
    return texts.select("id", "prereq").distinct().select(
        "id", "prereq", mask_phrases_expr(F.col("prereq"), phrases, marker).alias("masked")
    )


def split_sentences(texts: DataFrame) -> DataFrame:
    distinct = texts.select("id", "prereq").distinct()
    return distinct.select(
        "id", "prereq",
        F.posexplode(split_sentences_expr(protect_abbreviations(F.col("prereq")))).alias("sent_pos", "sentence"),
    ).withColumn("sent_pos", (F.col("sent_pos") + 1).cast("int"))


def directional_phrases(texts: DataFrame) -> DataFrame:
    return texts.select("id", "prereq").distinct().select(
        "id", "prereq", directional_cut(F.col("prereq")).alias("kept")
    )


def expand_ranges(texts: DataFrame) -> DataFrame:
    """Members of the first one-hyphen range word of each whole text."""
    distinct = texts.select("id", "prereq").distinct()
    words = F.transform(F.split("prereq", r"\s+", -1), lambda w: F.regexp_replace(w, RANGE_TRIM, ""))
    one_hyphen = r"^[a-z]*[0-9]+[a-z]*-[a-z]*[0-9]+[a-z]*$"
    first = F.try_element_at(F.filter(words, lambda w: w.rlike(one_hyphen)), F.lit(1))
    return distinct.select(
        "id", "prereq", F.posexplode(F.when(first.isNotNull(), range_members(first))).alias("member_pos", "member")
    ).withColumn("member_pos", (F.col("member_pos") + 1).cast("int"))


def concurrent_marks(texts: DataFrame) -> DataFrame:
    return texts.select("id", "prereq").distinct().select(
        "id", "prereq",
        F.coalesce(F.lower("prereq").contains("concurrent"), F.lit(False)).alias("concurrent"),
    )


def text_words(text: Column) -> Column:
    """The words of a text in lower case; parentheses end a word, and a slash is one."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), "/", " / "), r"[\s\p{Z}()]+", -1), lambda w: w != "")


def course_tokens(texts: DataFrame) -> DataFrame:
    """Every course token in whole texts (``texts`` of ``texts_with_home``): the text's ``words``, the token's place ``at``
    among them from 0, and the ``token`` itself, beside the columns of ``texts``. Numbers of units are no tokens."""
    placed = texts.select("*", text_words(F.col("prereq")).alias("words")).select("*", F.posexplode("words").alias("at", "word"))
    return placed.withColumn("token", F.regexp_replace("word", "[.,;]+$", "")).where(
        F.col("token").rlike("^[a-z]*[0-9]+[a-z]*(?:-[a-z]*[0-9]+[a-z]*)?$")
        & ~F.coalesce(F.get("words", F.col("at") + 1).startswith("units"), F.lit(False)))


def token_departments(texts: DataFrame, categories: DataFrame) -> DataFrame:
    """The department of every course token in whole texts (``texts`` of ``texts_with_home``).

    One row per token: its place among the text's words from 1 (``word_pos``), the ``token``, the ``two`` words and the
    ``one`` word before it, NULL where there are none, and the ``short`` code they name."""
    before = lambda n: F.get("words", F.col("at") - n)
    pairs = course_tokens(texts).select("id", "prereq", "home", (F.col("at") + 1).alias("word_pos"), "token",
                                        F.when(F.col("at") > 1, F.concat(before(2), F.lit(" "), before(1))).alias("w2"),
                                        F.when(F.col("at") > 0, before(1)).alias("w1"))
    return resolve_departments(pairs, department_names(categories)).select(
        "id", "prereq", "word_pos", "token", F.col("w2").alias("two"), F.col("w1").alias("one"), F.col("dept").alias("short"))


def prune_requirements(leaf_rows: DataFrame) -> DataFrame:
    """Every leaf with its place in the pruned requirement.

    ``path`` has the leaf's position, from 1, in each group around it that has two or more members, outermost first, and
    ``ops`` says whether that group needs all of them (``and``) or one (``or``). Groups with one member and
    branches without a course are gone, so a requirement of one course has empty lists.

    Leaves are sorted once, by their whole path; every level's groups are then in order too."""
    rows = leaf_rows.repartition("id").sortWithinPartitions("id", "tkey", *PATH)
    path, ops = [], []
    for k, level in enumerate(PATH, start=1):
        group = Window.partitionBy("id", "tkey", *PATH[: k - 1])
        several = F.min(level).over(group) < F.max(level).over(group)
        path.append(F.when(several, F.dense_rank().over(group.orderBy(level))))
        ops.append(F.when(several, F.lit(LEVEL_OPS[k]) if LEVEL_OPS[k] else F.col("list_op")))
    return rows.select("id", "prereq", F.array_compact(F.array(*path)).alias("path"), F.array_compact(F.array(*ops)).alias("ops"),
                       "dept", "code2", "concurrent")


# --- jobs over a table folder ------------------------------------------------------


def department_words(texts: DataFrame, categories: DataFrame, **kw) -> DataFrame:
    """Every course leaf with the words before its token (``w2``, ``w1``)
    and the department they resolved to (``named_dept``, NULL when no
    department name matched and the home department was used). A name of
    three words or more counts as the one word before its token."""
    keyed = texts.withColumn("tkey", F.xxhash64("prereq"))
    names, whole = department_names(categories), F.translate("name", SEPARATORS, KEPT)
    names = names.unionByName(names.where(whole != F.col("name")).select(whole.alias("name"), "short"))
    found = resolve_departments(leaf_candidates(fragments(keyed, names=names_kept_whole(categories), **kw)), names)
    return found.withColumns({name: F.translate(name, KEPT, SEPARATORS) for name in ("fragment", "w1", "w2")})


#: Words that join courses and so never name a department.
CONNECTIVES = ["and", "or", "plus", "either", "both", "with"]


def unresolved_department_words(texts: DataFrame, categories: DataFrame) -> DataFrame:
    """Words directly before a course token that match no department name,
    short code or alias, with how often they occur: candidates for new
    aliases, since every such leaf fell back to its home department.

    One row per word: ``word``, ``n_leaves``, ``n_courses`` (distinct
    courses whose text uses it) and ``example`` (the smallest two-word
    phrase it ended). Numbers, punctuation and connectives are not words."""
    word = strip_ws(F.col("w1"))
    unmatched = (
        department_words(texts, categories)
        .where(F.col("named_dept").isNull())
        .select("id", word.alias("word"), "w2")
        .where(F.col("word").rlike("^[a-z][a-z&.'-]*$") & ~F.col("word").isin(CONNECTIVES))
    )
    return unmatched.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_leaves"),
        F.count_distinct("id").alias("n_courses"),
        F.min("w2").alias("example"),
    )


def parse_coverage(texts: DataFrame, leaf_rows: DataFrame) -> DataFrame:
    """Per home department: ``n_texts`` (distinct texts), ``n_parsed``
    (texts whose parse names at least one course) and ``share_parsed``.
    Departments with a low share are where the rules miss most, so their
    texts come first in review. Both counts are sums of per-text flags,
    so a department with most of the texts is aggregated map-side."""
    parsed = leaf_rows.select("id", "prereq").distinct().withColumn("parsed", F.lit(1))
    per_text = texts.select("id", "prereq", "home").distinct().join(parsed, ["id", "prereq"], "left")
    return per_text.groupBy("home").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.coalesce(F.sum("parsed"), F.lit(0)).alias("n_parsed"),
    ).withColumn("share_parsed", F.round(F.col("n_parsed") / F.col("n_texts"), 4))


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return texts_with_home(read_table(spark, folder, "prereqs"), read_table(spark, folder, "course_codes"))


def all_leaves(spark: SparkSession, folder: str) -> DataFrame:
    return leaves(_texts(spark, folder), read_table(spark, folder, "categories"))


def run_pending_prereqs(spark: SparkSession, folder: str) -> DataFrame:
    """Prerequisite texts still to be reviewed, with their course's home department."""
    return pending_prereqs(read_table(spark, folder, "prereqs"), read_table(spark, folder, "course_codes"))


def run_mask_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Prerequisite texts with boilerplate phrases replaced by the marker."""
    return mask_phrases(read_table(spark, folder, "prereqs"))


def run_split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Prerequisite texts split into sentences after abbreviations are protected."""
    return split_sentences(read_table(spark, folder, "prereqs"))


def run_directional_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Prerequisite texts cut to what precedes an 'is a prerequisite to' phrase, or dropped when negated."""
    return directional_phrases(read_table(spark, folder, "prereqs"))


def run_expand_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Members of hyphenated course ranges such as 1a-1c in every prerequisite text."""
    return expand_ranges(read_table(spark, folder, "prereqs"))


def run_concurrent_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each prerequisite text allows a requirement to be taken concurrently."""
    return concurrent_marks(read_table(spark, folder, "prereqs"))


def run_resolve_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Every course token in the prerequisite texts with the department that the words before it name."""
    return token_departments(_texts(spark, folder), read_table(spark, folder, "categories"))


def run_unresolved_department_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words before course tokens that match no department, with counts, for growing the alias table."""
    return unresolved_department_words(_texts(spark, folder), read_table(spark, folder, "categories"))


def run_parse_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of pending prerequisite texts per home department whose parse names a course."""
    texts = pending_prereqs(read_table(spark, folder, "prereqs"), read_table(spark, folder, "course_codes"))
    return parse_coverage(texts, leaves(texts, read_table(spark, folder, "categories")))


def run_split_clauses(spark: SparkSession, folder: str) -> DataFrame:
    """Prerequisite sentences split into alternative and required clauses."""
    return clauses(_texts(spark, folder)).select("id", "prereq", "home", "p1", "p2", "p3", "clause")


def run_drop_noise_clauses(spark: SparkSession, folder: str) -> DataFrame:
    """Prerequisite clauses left after removing score and 'neither is required' clauses."""
    return kept_clauses(_texts(spark, folder)).select("id", "prereq", "p1", "p2", "p3", "clause")


def run_split_serial_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Clauses with comma lists split, each list taking the operator of its closing connective."""
    return serial_pieces(kept_clauses(_texts(spark, folder))).select(
        "id", "prereq", "p1", "p2", "p3", "list_op", "p4", "piece")


def run_split_connectives(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces split on and-like, then or-like connectives."""
    return connective_pieces(serial_pieces(kept_clauses(_texts(spark, folder)))).select(
        "id", "prereq", "p1", "p2", "p3", "p4", "p5", "p6", F.col("alt").alias("piece"))


def run_split_comma_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Fragments after the remaining comma lists are split and trimmed."""
    return fragments(_texts(spark, folder)).select("id", "prereq", *PATH[:7], "fragment")


def run_course_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Course token and the two words before it for every requirement fragment."""
    return department_words(_texts(spark, folder), read_table(spark, folder, "categories")).where(
        F.col("source") == "mention").select("id", "prereq", *PATH, "fragment", "w2", "w1", "code2", "dept")


def run_prune_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Requirement leaves after empty branches are removed and single-child groups collapsed."""
    return prune_requirements(all_leaves(spark, folder))


def run_flatten_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed requirement in flat AND/OR form."""
    texts = _texts(spark, folder)
    folded = fold_requirements(leaves(texts, read_table(spark, folder, "categories")))
    keyed = texts.select("id", "prereq").withColumn("tkey", F.xxhash64("prereq"))
    return keyed.join(folded, ["id", "tkey"], "left").select(
        "id", "prereq", F.coalesce("op", F.lit("none")).alias("op"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def run_render_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Every prerequisite text with its requirement rendered as and[...]/or[...] text."""
    texts = _texts(spark, folder)
    return render_requirements(texts, leaves(texts, read_table(spark, folder, "categories")))


def run_prereq_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every course leaf of every parsed requirement in order, as edges to the required course."""
    return prereq_edges(all_leaves(spark, folder))


def run_carry_department(spark: SparkSession, folder: str) -> DataFrame:
    """Requirement leaves where a bare number takes the department named earlier in its clause."""
    return carry_department(all_leaves(spark, folder))


def run_store_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Every prerequisite row with its rendered requirement beside the text."""
    prereqs = read_table(spark, folder, "prereqs")
    texts = _texts(spark, folder)
    rendered = render_requirements(texts, leaves(texts, read_table(spark, folder, "categories")))
    stored = prereqs.join(rendered, ["id", "prereq"], "left")
    out = run_dir(spark, "store-requirements")
    stored.write.parquet(out)
    return spark.read.parquet(out)


def run_requirement_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the pending texts; write leaves and renderings; return one row
    per text with its requirement and leaf count."""
    texts = pending_prereqs(read_table(spark, folder, "prereqs"), read_table(spark, folder, "course_codes"))
    out = run_dir(spark, "requirement-parsing")
    leaves(texts, read_table(spark, folder, "categories")).write.parquet(os.path.join(out, "leaves"))
    stored = spark.read.parquet(os.path.join(out, "leaves"))
    rendered = render_requirements(texts, stored)
    counts = stored.groupBy("id", "prereq").agg(F.count(F.lit(1)).alias("n_leaves"))
    rendered.join(counts, ["id", "prereq"], "left").select(
        "id", "prereq", "requirement", F.coalesce("n_leaves", F.lit(0)).alias("n_leaves")
    ).write.parquet(os.path.join(out, "requirements"))
    return spark.read.parquet(os.path.join(out, "requirements"))


def run_dangling_prereqs(spark: SparkSession, folder: str) -> DataFrame:
    """Required courses that do not exist in the cleaned catalog, after the
    prefix and suffix rules are applied to the required code."""
    from catalog_engine.operators.clean import clean_catalog
    from catalog_engine.sources.tables import Catalog

    cleaned = clean_catalog(Catalog.read(spark, folder)).catalog.course_codes
    known = cleaned.select("full_code").distinct()
    edges = prereq_edges(all_leaves(spark, folder))
    code2 = cut_suffix(strip_one_prefix(F.col("code2"), rules.STRIP_PREFIXES), rules.STRIP_SUFFIXES)
    normalized = edges.select("id", "prereq", "required_code", join_code(F.col("dept"), code2).alias("full_code"))
    return normalized.join(known, "full_code", "left_anti").select(
        "id", "required_code", F.col("full_code").alias("cleaned_code")).distinct()


PENDING_PREREQS_SQL = """
WITH home AS (SELECT id, arg_min(code1, course_code_id) AS home FROM course_codes GROUP BY id)
SELECT DISTINCT p.id, p.prereq, h.home
FROM prereqs p LEFT JOIN home h USING (id)
WHERE p.flag
"""

CONCURRENT_MARKS_SQL = """
SELECT DISTINCT id, prereq, coalesce(contains(lower(prereq), 'concurrent'), false) AS concurrent
FROM prereqs
"""

SPLIT_SENTENCES_SQL = """
WITH t AS (
  SELECT DISTINCT id, prereq,
    replace(replace(replace(prereq, 'ph.d.', 'phd'), 'ph.d', 'phd'), 'e.g.', 'eg') AS x
  FROM prereqs),
s AS (SELECT id, prereq, string_split(x, '. ') AS parts FROM t)
SELECT id, prereq, (generate_subscripts(parts, 1))::INTEGER AS sent_pos, unnest(parts) AS sentence FROM s
"""

DIRECTIONAL_PHRASES_SQL = """
SELECT DISTINCT id, prereq,
  CASE
    WHEN contains(prereq, 'is not prerequisite to') OR contains(prereq, 'may be taken before') THEN NULL
    WHEN regexp_matches(prereq, 'is a prerequisite to|is prerequisite to|is prerequisite for')
      THEN trim(regexp_extract(prereq, '^(.*?)(is a prerequisite to|is prerequisite to|is prerequisite for)', 1), E' \\t\\n\\r')
    ELSE prereq END AS kept
FROM prereqs
"""


def mask_phrases_sql(phrases=rules.MASK_PHRASES, marker=rules.MARKER) -> str:
    """DuckDB statement of the masking, built from the same phrase list."""
    expr = "replace(prereq, chr(160), ' ')"
    for p in phrases:
        q = p.replace("'", "''")
        expr = f"replace({expr}, '{q}', '{marker}')"
    return f"SELECT DISTINCT id, prereq, {expr} AS masked FROM prereqs"


MASK_PHRASES_SQL = mask_phrases_sql()

RESOLVE_DEPARTMENTS_SQL = r"""
WITH w AS (
  SELECT DISTINCT id, prereq,
         list_filter(regexp_split_to_array(replace(lower(prereq), '/', ' / '), '[\s\pZ()]+'), lambda x: x <> '') AS ws
  FROM prereqs),
k AS (SELECT *, unnest(range(1, len(ws) + 1)) AS pos FROM w),
m AS (
  SELECT id, prereq, pos::INTEGER AS word_pos, regexp_replace(ws[pos], '[.,;]+$', '') AS token,
         CASE WHEN pos > 2 THEN ws[pos - 2] || ' ' || ws[pos - 1] END AS two, CASE WHEN pos > 1 THEN ws[pos - 1] END AS one
  FROM k WHERE NOT coalesce(starts_with(ws[pos + 1], 'units'), false)),
n AS (
  SELECT name, arg_min(short, ord) AS short FROM (
    SELECT ord, short, unnest([lower(trim(long_s)), lower(trim(short)), lower(trim(alt))]) AS name FROM categories)
  GROUP BY name),
h AS (SELECT id, arg_min(code1, course_code_id) AS home FROM course_codes GROUP BY id)
SELECT m.*, coalesce(a.short, b.short, h.home) AS short
FROM m LEFT JOIN n a ON a.name = two LEFT JOIN n b ON b.name = one LEFT JOIN h USING (id)
WHERE regexp_full_match(token, '[a-z]*[0-9]+[a-z]*(-[a-z]*[0-9]+[a-z]*)?')
"""
