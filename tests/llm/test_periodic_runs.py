"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from claimsight.llm import periodic_runs
from claimsight.llm.suffix_tree import SuffixTree


def every_run(words: list) -> list[tuple[int, int, int]]:
    """All runs, by comparing the words of each distance in turn."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)      # the smallest period comes first
                start = i - q + 1
    runs = [(s, n, q) for (s, n), q in found.items()]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def random_words(seed: int) -> list[int]:
    """Numbers with periodic passages, some of them broken by a single change."""
    rng = random.Random(seed)
    words, size = [], rng.choice([0, 3, 30, 200])
    while len(words) < size:
        unit = [rng.randint(1, rng.choice([1, 2, 3, 50]))
                for _ in range(rng.choice([1, 2, 3, 9, 20, 40]))]
        words += (unit * rng.randint(1, 9))[:rng.randint(1, 9 * len(unit))]
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = 99
    return words


def test_common_prefixes_and_order():
    rng = random.Random(5)
    for _ in range(60):
        words = [rng.randint(1, 3) for _ in range(rng.randint(1, 40))]
        tree, ended = SuffixTree(words), words + [0]
        in_order = sorted(range(len(ended)), key=lambda i: ended[i:])
        assert [int(tree.ranks()[i]) for i in in_order] == list(range(len(ended)))
        a, b = np.triu_indices(len(ended), 1)
        lengths = tree.common_prefix(a, b)
        for i, j, length in zip(a, b, lengths, strict=True):
            assert ended[i:i + length] == ended[j:j + length]
            assert ended[i + length] != ended[j + length]


@pytest.mark.parametrize("seeds", [range(0, 150), range(150, 300)])
def test_runs_equal_a_full_search(seeds):
    texts = [random_words(seed) for seed in seeds]
    assert sum(len(every_run(t)) for t in texts) > 100
    for words in filter(None, texts):
        assert periodic_runs.runs_of(np.array(words)) == every_run(words)
    held = [(i, [b"%d" % w for w in words]) for i, words in enumerate(texts)]
    for i, spans, _ in periodic_runs._search(held):
        assert [tuple(s.values()) for s in spans] == every_run(texts[i])


def test_documents_keep_their_first_period(spark, odd_docs, no_docs):
    # Texts made up for the test.
    docs = spark.createDataFrame([(1, "so " + "a b " * 5 + "end"), (2, "x\t\n" * 6), (3, None),
                                  (4, "a b c a b c"), (5, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.find_runs(docs).withColumn(
        "best", periodic_runs.strongest(periodic_runs.F.col("runs"))).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 10, 2)] and found[1].collapsed == "so a b end"
    assert tuple(found[2].best) == (0, 6, 1) and found[2].collapsed == "x"
    assert found[4].collapsed == "a b c a b c" and found[4].runs == [] and found[4].best is None
    assert found[3].collapsed == found[5].collapsed == ""
    assert periodic_runs.find_runs(odd_docs).count() == odd_docs.count()
    assert periodic_runs.find_runs(no_docs).count() == 0
