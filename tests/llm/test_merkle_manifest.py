"""Merkle proofs against a tree that is built level by level in one place."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from claimsight.llm import merkle_manifest as M


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree, and for each leaf the other digests on its way up."""
    nodes, below, proofs = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for i, members in enumerate(below):
            for leaf in members:
                proofs[leaf] += [n for j, n in enumerate(pairs[i // 2]) if j != i % 2]
        below = [sum(below[i:i + 2], []) for i in range(0, len(below), 2)]
        nodes = [digest(*pair) for pair in pairs]
    return nodes[0], proofs


@pytest.mark.parametrize("height", [1, 2, 12])
def test_proofs_equal_a_plain_tree(spark, height):
    sizes = {None: 1, "b": 2, "a": 13, "é": 8, "": 1}
    rows = [(i, lang, digest(f"{lang}{i}"), i) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, size int").repartition(3)
    found = M.prove(docs, height=height).withColumn("folded", M.fold(F.col("leaf"), F.col("siblings"))).withColumn(
        "wrong", M.fold(F.lit(digest("x")), F.col("siblings"))).collect()
    assert len(found) == len(rows)

    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([digest(f"{lang}{i}") for i in range(sizes[lang])]) for lang in order}
    root, upper = tree([trees[lang][0] for lang in order])
    for r in found:
        subroot, proofs = trees[r.lang]
        assert (r.subroot, r.root, r.size) == (subroot, root, r.doc_id)
        assert [s.digest for s in r.siblings if s.digest] == (
            proofs[r.doc_id] + upper[order.index(r.lang)])
        assert r.folded == root and r.wrong != root


def test_odd_rows(spark, odd_docs, no_docs):
    digested = odd_docs.withColumn("leaf", M.record_digest(F.col("doc_id"), F.col("text")))
    found = M.prove(digested).withColumn("folded", M.fold(F.col("leaf"), F.col("siblings"))).collect()
    assert len(found) == odd_docs.count() and all(r.folded == r.root for r in found)
    assert M.prove(no_docs.withColumn("leaf", F.lit("x"))).count() == 0
    values = spark.sql("select cast(null as string) a, 'é' b, 12 c").select(
        M.record_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert values == digest("-2:é2:12")
