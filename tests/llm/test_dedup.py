"""Exact copies, near copies and repeated passages against brute force on small texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsight.llm import exact_dedup, ngram_join, repeats
from claimsight.llm.batches import id_and_text
from claimsight.llm.components import connected_components
from claimsight.llm.scratch import scratch_tables


def table(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def test_copies_ignore_ascii_case_only(spark):
    docs = table(spark, {1: "Abc É", 2: "aBC É", 3: "abc é", 4: None, 5: ""})
    found = {r.doc_id: r for r in exact_dedup.find_copies(docs, keep="largest").collect()}
    assert {i: r.keep_id for i, r in found.items()} == {1: 2, 2: 2, 3: 3, 4: 5, 5: 5}
    assert found[1].text_sha256 == hashlib.sha256("abc É".encode()).hexdigest()
    assert {i for i, r in found.items() if r.kept} == {2, 3, 5}


def test_texts_that_share_a_hash_stay_apart(spark):
    docs = table(spark, {1: "ab", 2: "cd", 3: "ab", 4: "xyz"})
    found = exact_dedup.find_copies(docs, hash_of=lambda t: F.char_length(t)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {
        1: (1, 2), 2: (2, 1), 3: (1, 2), 4: (4, 1)}


def near_texts(seed: int) -> dict[int, str]:
    """Chains of copies with more and more words changed, and texts of few words."""
    rng = random.Random(seed)
    texts, i = {}, 0
    for _ in range(12):
        words = [f"v{rng.randrange(400)}" for _ in range(rng.choice([3, 5, 30, 80, 150]))]
        for _ in range(rng.choice([1, 2, 12])):
            texts[i] = " ".join(words)
            i += 1
            if rng.random() < 0.8:
                words[rng.randrange(len(words))] = f"u{rng.randrange(9999)}"
    return texts


def brute_components(texts, n, percent):
    sets = {}
    for i, text in texts.items():
        w = text.lower().split()
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), g) for i, g in group.items()}


@pytest.mark.parametrize(("seed", "n", "percent"), [(1, 4, 85), (2, 5, 80)])
def test_linked_groups(spark, seed, n, percent):
    texts = near_texts(seed)
    found = ngram_join.link_components(table(spark, texts), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(
        texts, n, percent)


def test_template_pages_below_the_limit_are_hardly_compared(spark):
    rng = random.Random(5)
    template = [f"t{i}" for i in range(2000)]
    pages = {}
    for page in range(60):
        words = list(template)
        for at in rng.sample(range(2000), 29):  # two pages then share some 80% of their shingles
            words[at] = f"own{page}-{at}"
        pages[page] = " ".join(words)
    compared = []
    with scratch_tables(spark) as save:
        def counting(df, name):
            saved = save(df, name)
            compared.extend([saved.count()] if name == "candidates" else [])
            return saved
        found = ngram_join._components(id_and_text(table(spark, pages)), 4, 85, counting).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(pages, 4, 85)
    assert sum(compared) < len(pages)  # of 1,770 pairs


@pytest.mark.parametrize("sizes", [(0, 3), (40, 40), (700, 1100), (5000, 4300)])
def test_sketches_never_overstate_the_difference(sizes):
    rng = np.random.default_rng(7)
    common = rng.integers(0, 1 << 63, min(sizes), dtype=np.uint64)
    for shared in (0, len(common) // 2, len(common)):
        a, b = (np.r_[common[:shared], rng.integers(0, 1 << 63, size - shared, dtype=np.uint64)] for size in sizes)
        least = ngram_join.least_difference(ngram_join.parity_sketch(a), ngram_join.parity_sketch(b))
        assert least <= sum(sizes) - 2 * shared


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    with scratch_tables(spark) as save:
        rows = connected_components(chain.union(
            spark.createDataFrame([(99, 98)], chain.schema)), save).collect()
    assert {r.node: r.component for r in rows} == {**{i: 1 for i in range(1, 61)}, 98: 98, 99: 98}


def brute_repeats(texts, length, keep_first):
    places = defaultdict(list)
    for i in sorted(texts):
        for at in range(len(texts[i]) - length + 1):
            places[texts[i][at:at + length]].append((i, at))
    gone = {i: np.zeros(len(t), bool) for i, t in texts.items()}
    for found in places.values():
        for i, at in found[1:] if keep_first else found if len(found) > 1 else []:
            gone[i][at:at + length] = True
    return {i: bytes(np.frombuffer(t, np.uint8)[~gone[i]]) for i, t in texts.items()}


@pytest.mark.parametrize("keep", ["first", "none"])
@pytest.mark.parametrize("frequent", [repeats.FREQUENT, 1])
def test_repeated_passages(spark, keep, frequent):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [letters(n) for n in (60, 90, 200)]
    texts = {i: "".join(rng.choice(shared) if rng.random() < 0.5 else letters(rng.randrange(80))
                        for _ in range(rng.randrange(6))) for i in range(40)}
    texts |= {40: "x" * 400, 41: "yz" * 40, 42: texts[5], 43: shared[2]}
    found = repeats.find_repeats(table(spark, texts), 64, keep, frequent=frequent).collect()
    raw = {i: t.encode() for i, t in texts.items()}
    left = {r.doc_id: raw[r.doc_id] if r.kept_text is None else bytes(r.kept_text) for r in found}
    assert left == brute_repeats(raw, 64, keep == "first")
    assert all(r.n_removed == r.n_bytes - len(left[r.doc_id]) for r in found)


def test_suffix_ranks_follow_byte_order():
    data = np.frombuffer(b"banana banana bandana", np.uint8)
    ranks = repeats.suffix_ranks(data, 12)
    padded = data.tobytes() + b"\0" * 12
    keys = [padded[i:i + 12] for i in range(len(data))]
    assert [sorted(set(keys)).index(k) for k in keys] == ranks.tolist()
