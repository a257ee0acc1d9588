"""Secrets in documents, found by regular expressions behind an inverted index of trigrams.

From each rule's pattern follow trigrams that a match must hold. The index lists, for each such
trigram, the documents whose lower-cased text has it. Intersecting those lists gives every document in
which a rule can match, and only there is its expression run. Rules without a certain trigram are run
on every document. All of it is column expressions.

Spans are in code points, end exclusive, and do not overlap within a kind. Null and empty texts have
none. Rows with a null id and repeated rows are scanned like all others.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.tables import read_table
from catalog_engine.llm.trigram_queries import trigram_query


class Rule(NamedTuple):
    """A kind of secret. Matches whose ``group`` has fewer than ``least`` characters are passed over,
    but the search goes on behind them."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


_BREAK = r"(?:\r?\n|(?:\\r)?\\n)"  # also as written in JSON and source code
_BASE64 = "[A-Za-z0-9+/=]"
#: From the first line of a private key to its last, or to the end of its headers and base64 lines where no last line
#: follows. The repeats are possessive, which takes no stack in however long a text.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:(?:{_BREAK}[A-Z][A-Za-z-]*+:[^\r\n\\]*+)++{_BREAK}?)?+"
    rf"(?:(?:\s|\\[rn])*+{_BASE64}{{40,}}+|{_BREAK}[ \t]*+{_BASE64}++(?=[ \t]*+(?:[\r\n\\\"']|$)))*+)"
)
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
)
SPAN = "struct<start:int,rule:int,end:int>"


def post_trigrams(documents: DataFrame, trigrams: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index: one row (trigram, key) for each of ``trigrams`` that a document holds."""
    lowered = documents.select(F.col(key), F.lower(F.col(text)).alias("_lowered"))
    held = F.array(*(F.when(F.contains(F.col("_lowered"), F.lit(t)), F.lit(t)) for t in trigrams))
    return lowered.select(key, F.array_compact(held).alias("held")).select(F.explode("held").alias("trigram"), key)


def find_candidates(index: DataFrame, rules: tuple[Rule, ...], key: str = "doc_id") -> DataFrame:
    """Documents (key, rules) in which some rule with certain trigrams can match, and the numbers of those rules."""
    held = index.groupBy(key).agg(F.collect_set("trigram").alias("held"))

    def possible(query: list[frozenset[str]]) -> Column:
        met = F.lit(False)
        for terms in query:
            met |= F.size(F.array_except(F.array(*map(F.lit, sorted(terms))), "held")) == 0
        return met

    queries = [(i, query) for i, rule in enumerate(rules) if (query := trigram_query(rule.pattern))]
    found = F.array_compact(F.array(*(F.when(possible(query), F.lit(i)) for i, query in queries)))
    return held.select(key, found.alias("rules")).where(F.size("rules") > 0)


def rule_spans(text: Column, number: int, rule: Rule) -> Column:
    """Spans of one rule in a text, from the matches and the stretches between them."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), counted.alias("secret"))
    nothing = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        good = part["match"].isNotNull() & (F.char_length(part["secret"]) >= rule.least)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(parts, start, step, lambda state: state["spans"])).otherwise(nothing)


def scan(documents: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``secrets``: spans of all rules by start, then by the rules' order.
    A column of that name is replaced."""
    kept = documents.drop("secrets")
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries if query for terms in query for t in terms})
    found = F.coalesce(F.col(text), F.lit(""))
    if trigrams:
        index = post_trigrams(kept, trigrams, key, text)
        candidates = find_candidates(index, rules, key).select(F.col(key).alias("_key"), F.col("rules").alias("_rules"))
        # Texts are not sorted: the short lists of candidates are the hashed side.
        joined = kept.join(candidates.hint("shuffle_hash"), F.col(key).eqNullSafe(F.col("_key")), "left")
    else:
        joined = kept.withColumn("_rules", F.array().cast("array<int>"))
    nothing = F.array().cast(f"array<{SPAN}>")
    spans = [
        rule_spans(found, i, rule) if query is None
        else F.when(F.array_contains("_rules", i), rule_spans(found, i, rule)).otherwise(nothing)
        for i, (rule, query) in enumerate(zip(rules, queries))
    ]
    return joined.select(*kept.columns, F.array_sort(F.concat(*spans)).alias("secrets"))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch of secrets replaced by a mark; spans that overlap become one."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = span["start"] >= state["at"]
        return F.struct(F.when(new, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.char_length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)


def listed(secrets: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")


def run_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of the three basic kinds, a digest of those, and all spans."""
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda rule: F.size(F.filter("secrets", lambda s: s["rule"] == rule)).cast("long")
    basic = F.filter("secrets", lambda s: s["rule"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
