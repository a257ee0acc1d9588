"""A Merkle manifest of a dataset: one root digest that vouches for every document, and a proof for each.

A document's leaf is the SHA-256 of its fields. The leaves of a source, in order of doc_id, are hashed together in runs of
three, and so are the results, until one digest is left: the source's subroot. The subroots, in order of source, give the
root in the same way. A document's proof is what its runs held beside it, level by level. Whoever holds the root can
check a received copy by hashing it up along its proof.

Leaves are cut into superblocks of 3**6 neighbours. Each is reduced to one digest, and the far fewer digests are treated in the
same way until every source has one. What a superblock needs from outside are the nodes beside its own way to the root. These
are cogrouped with its leaves, and the same task reduces the leaves again, joins their proofs and hashes the received copies up.
So the largest source is spread over as many groups as any equal number of documents, and no group grows with the data.

Nulls are fields of their own kind. Documents with equal ids are ordered by their leaves, those without an id come first, and
so does the source null. An empty table has an empty manifest.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.llm.tables import stored

RUN, BLOCK_LEVELS = 3, 6
BLOCK = RUN**BLOCK_LEVELS


def leaf_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """A document's leaf. Each field is hashed as its length in bytes, a colon and its value, or as ``-`` where it is null."""
    values = [field.cast("string") for field in (doc_id, source, lang, n_chars, text)]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], total: int) -> list[list[str]]:
    """The digests of a superblock and all levels above them in it, in a sequence of ``total`` digests."""
    levels = [digests]
    while total > 1 and len(levels) <= BLOCK_LEVELS:
        below, total = levels[-1], -(-total // RUN)
        levels.append([_hash("".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
    return levels


def _path(levels: list[list[str]], at: int) -> list[str]:
    """What stands before and after a node in its run, for each level from the node to the top."""
    path = []
    for level in levels[:-1]:
        first = at // RUN * RUN
        path += ["".join(level[first:at]), "".join(level[at + 1 : first + RUN])]
        at //= RUN
    return path


def _fold(digest: str, path: list[str]) -> str:
    for before, after in zip(path[::2], path[1::2]):
        digest = _hash(before + digest + after)
    return digest


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at``, from 0, in the order within their ``seq`` and its length ``total``.

    Rows are dealt out by ranges of the whole order, so a long sequence lies in many of them."""
    ranged = stored(rows.repartitionByRange("seq", *order).withColumn("part", F.spark_partition_id()))
    seq = Window.partitionBy("seq")
    before = F.sum("rows").over(seq.orderBy("part")) - F.col("rows")
    starts = ranged.groupBy("seq", "part").agg(F.count("*").alias("rows")).select(
        "seq", "part", before.alias("start"), F.sum("rows").over(seq).alias("total"))
    within = F.row_number().over(Window.partitionBy("seq", "part").orderBy(*order)) - 1
    return stored(ranged.withColumn("within", within).join(starts, ["seq", "part"])
                  .withColumn("at", F.col("start") + F.col("within")).drop("part", "start", "within"))


def _by_block(nodes: DataFrame):
    return nodes.groupBy("seq", F.expr(f"at DIV {BLOCK}").alias("block"))


def _reduced(nodes: DataFrame) -> DataFrame:
    """One digest (seq, at, total, digest) for each superblock of ``nodes``, as a sequence of its own."""

    def reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = int(rows["total"].iloc[0])
        top = _levels(rows.sort_values("at")["digest"].tolist(), total)[-1][0]
        return pd.DataFrame({"seq": [key[0]], "at": [key[1]], "total": [-(-total // BLOCK)], "digest": [top]})

    return stored(_by_block(nodes.select("seq", "at", "total", "digest")).applyInPandas(reduce, "seq string, at long, total long, digest string"))


def _enclosed(nodes: DataFrame) -> DataFrame:
    """(seq, at, path, top) of each of ``nodes`` (seq, at, total, digest): its way to the one digest left of its sequence."""
    if (nodes.agg(F.max("total")).first()[0] or 1) == 1:
        return nodes.select("seq", "at", F.array().cast("array<string>").alias("path"), F.col("digest").alias("top"))

    def join(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        levels = _levels(rows["digest"].tolist(), int(rows["total"].iloc[0]))
        paths = [_path(levels, i) + list(outer["path"].iloc[0]) for i in range(len(rows))]
        return pd.DataFrame({"seq": rows["seq"], "at": rows["at"], "path": paths, "top": outer["top"].iloc[0]})

    outer = _enclosed(_reduced(nodes)).withColumnRenamed("at", "block")
    return _by_block(nodes).cogroup(outer.groupBy("seq", "block")).applyInPandas(join, "seq string, at long, path array<string>, top string")


def prove(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves`` (doc_id, source, leaf, received), and whether each received leaf agrees with it.

    Returns doc_id, leaf, its source's subroot, the root, the digest proof_sha256 of the proof, folded_root (the root that the
    received leaf leads to) and verified."""
    seq = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = stored(leaves.select("doc_id", seq.alias("seq"), F.col("leaf").alias("digest"), "received"))
    nodes = _numbered(rows, ["doc_id", "digest"])
    inner = stored(_enclosed(_reduced(nodes)))

    subroots = inner.where("at = 0").select(F.lit("").alias("seq"), F.col("seq").alias("source"), F.col("top").alias("digest"))
    subroots = _numbered(subroots, ["source"])
    above = subroots.join(_enclosed(subroots), ["seq", "at"]).select(F.col("source").alias("seq"), F.col("path").alias("above"), F.col("top").alias("root"))
    outer = inner.join(above, "seq").select("seq", F.col("at").alias("block"), F.concat("path", "above").alias("path"), F.col("top").alias("subroot"), "root")

    def finish(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows, (path, subroot, root) = rows.sort_values("at"), outer[["path", "subroot", "root"]].iloc[0]
        levels = _levels(rows["digest"].tolist(), int(rows["total"].iloc[0]))
        paths = [_path(levels, i) + list(path) for i in range(len(rows))]
        folded = [_fold(leaf, way) for leaf, way in zip(rows["received"], paths)]
        return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": subroot, "root": root,
                             "proof_sha256": [_hash("".join(way)) for way in paths], "folded_root": folded, "verified": [x == root for x in folded]})

    kind = leaves.schema["doc_id"].dataType.simpleString()
    return _by_block(nodes).cogroup(outer.groupBy("seq", "block")).applyInPandas(
        finish, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
