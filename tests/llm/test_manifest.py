"""Merkle manifest against a plain recursive tree over small made-up rows."""

from __future__ import annotations

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from debitflow.llm import manifest

SCHEMA = "id long, part string, text string, path string"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def prove(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """Root, and for each node its siblings' digests from the bottom up."""
    below, proofs = [[i] for i in range(len(nodes))], [""] * len(nodes)
    while len(nodes) > 1:
        runs = [list(range(i, min(i + fanout, len(nodes)))) for i in range(0, len(nodes), fanout)]
        for run, own in itertools.product(runs, range(len(nodes))):
            if own in run:
                for leaf in below[own]:
                    proofs[leaf] += "".join(nodes[i] for i in run if i != own)
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [sha(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3, 5, 20])
def test_proofs_match_a_plain_tree(spark, fanout):
    sizes = {None: 1, "": 2, "a": 37, "b": 300, "é": 17, "Z": 16}
    rows = [(i * 3 % 1000, part, f"text é {i}" if i % 5 else None, "x") for part, n in sizes.items() for i in range(n)]
    rows += [(None, "a", "", "x"), (3, "a", "text é 1", "x"), (3, "a", "other", None)]

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))

    expected, roots = [], []
    parts = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    for part in parts:
        own = sorted((r for r in rows if r[1] == part), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        root, proofs = prove([leaf(r) for r in own], fanout)
        roots.append(root)
        expected += [[r, root, p] for r, p in zip(own, proofs, strict=True)]
    root, rest = prove(roots, fanout)
    found = manifest.add_proofs(
        spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", manifest.leaf_digest("id", "text")),
        "part", "id", "leaf", fanout)
    assert found.columns == ["id", "part", "text", "leaf", "subroot", "root", "path"]
    found = found.withColumn("whole", manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).withColumn(
        "forged", manifest.fold(manifest.leaf_digest("id", F.lit("forged")), F.col("path")) == F.col("root")).collect()
    got = sorted((str(r.id), str(r.part), str(r.text), r.subroot, "".join(x.before + x.after for x in r.path))
                 for r in found)
    assert got == sorted((str(r[0]), str(r[1]), str(r[2]), sub, p + rest[parts.index(r[1])]) for r, sub, p in expected)
    assert {(r.root, r.whole, r.forged) for r in found} == {(root, True, False)}


def test_small_tables(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn("leaf", manifest.leaf_digest("id", "text"))
    assert manifest.add_proofs(empty, "part", "id", "leaf").count() == 0
    lone = spark.createDataFrame([(None, None, None, None)], SCHEMA).withColumn("leaf", manifest.leaf_digest("id", "text"))
    row = manifest.add_proofs(lone, "part", "id", "leaf").head()
    assert row.leaf == row.subroot == row.root and row.path == [] and row.root == sha("--")
