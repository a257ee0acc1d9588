"""The dataset manifest against a plain tree, on rows that the tests build."""

from hashlib import sha256

from pyspark.sql import functions as F

from catalog_engine.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    """The top of a list of digests, and for each the runs it passes with its place in them."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for way, i in zip(ways, at):
            way.append((runs[i // 3], i % 3))
        nodes, at = [digest(*run) for run in runs], [i // 3 for i in at]
    return nodes[0], ways


def test_manifest_matches_a_plain_tree(spark):
    # One source of several superblocks, lone documents, nulls in all fields, and a document without a source.
    rows = [(i, "big", "en", i, f"text {i}\nend") for i in range(1500)]
    rows += [(5000, "alone", None, None, None), (5001, "é", "en", 1, "é\n"), (5002, None, "en", 0, ""), (5004, "é", "de", 2, "a b"), (None, "é", "de", 2, "a\n")]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").withColumn("digest", F.lit(1)).repartition(7)
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = merkle.prove(table.select("*", merkle.leaf_digest(*fields, F.col("text")).alias("leaf"), merkle.leaf_digest(*fields, changed).alias("received")))
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows)

    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(*row) for row in by_source[s]]) for s in sources]
    root, above = tree([top for top, _ in trees])
    for source, (top, ways), outer in zip(sources, trees, above):
        for row, way in zip(by_source[source], ways):
            r, siblings = got[row[0]], [x for run, i in way + outer for x in run[:i] + run[i + 1 :]]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf(*row), top, root, digest(*siblings))
            intact = row[0] is None or row[0] % 2 or "\n" not in (row[4] or "")
            node = r.leaf if intact else leaf(*row[:4], row[4].replace("\n", ""))
            for run, i in way + outer:
                node = digest(*run[:i], node, *run[i + 1 :])
            assert (r.folded_root, r.verified) == (node, bool(intact))


def test_one_document_and_none(spark):
    rows = spark.createDataFrame([(1, None, "ab", "ab")], "doc_id int, source string, leaf string, received string")
    one = merkle.prove(rows).first()
    assert (one.subroot, one.root, one.folded_root, one.proof_sha256, one.verified) == ("ab", "ab", "ab", digest(), True)
    assert merkle.prove(rows.where("false")).collect() == []
