"""Every operator takes odd rows and empty tables, and returns a row for each input row."""

from __future__ import annotations

import os

import pytest

from claimsight.llm import (exact_dedup, license_scan, ngram_join, packing, piece_encoding,
                            quality_rules, repeats, token_counts)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged(docs):
    labels = docs.selectExpr("doc_id", "cast(1 as int) as quality")
    return quality_rules.judge(docs, labels)


OPERATORS = {
    "lengths": lambda d: token_counts.encoded_lengths(d, tokenizer("byte_bpe_50k.tiktoken")),
    "pieces": lambda d: piece_encoding.encode(d, tokenizer("piece_bpe_32k.model")),
    "links": ngram_join.link_components,
    "quality": judged,
    "licenses": license_scan.scan,
    "copies": exact_dedup.find_copies,
    "repeats": repeats.find_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_row(odd_docs, name):
    found = OPERATORS[name](odd_docs).select("doc_id").collect()
    key = lambda i: (i is None, i or 0)
    assert sorted((r.doc_id for r in found), key=key) == sorted(
        (r.doc_id for r in odd_docs.select("doc_id").collect()), key=key)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(no_docs, name):
    assert OPERATORS[name](no_docs).count() == 0


def test_packing_takes_odd_rows(odd_docs, no_docs):
    path = tokenizer("word_bpe_49k.json")
    pieces = packing.pack(odd_docs, path).collect()
    by_start = [p for p in pieces if p.start == 0]
    assert len(by_start) == odd_docs.count()
    assert {p.doc_tokens for p in by_start if p.doc_id in (3, 4, 7)} == {1}
    assert packing.pack(no_docs, path).count() == 0


def test_stages_keep_the_columns(odd_docs):
    for stage in (exact_dedup.drop_copies, repeats.remove_repeats):
        assert stage(odd_docs).columns == odd_docs.columns
    kept = exact_dedup.drop_copies(odd_docs).collect()
    assert sorted((r.doc_id for r in kept)) == [1, 3, 5, 6, 7, 8]
