"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from claimsight.llm import jobs


def test_packed_sequences_hold_the_tokens_of_every_document(spark, scratch_dir):
    texts = {1: "one short text", 2: "many words " * 3000, 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    pieces = corpus_pipeline.pack_sequences(spark, docs, scratch_dir).collect()
    found = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: p.start):
        found[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert found == {i: [*plain.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}

    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in jobs.packed_sequences(spark, scratch_dir).collect()}
    assert sums == {(p.doc_id, p.start): zlib.crc32(p.ids) for p in pieces}


def test_rows_that_share_an_id_are_dropped_one_by_one(spark, scratch_dir):
    words = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    rows = [(None, words("a")), (None, "too short"), (1, words("b")), (1, "short too"), (1, None),
            (2, words("c")), (3, words("c", 59)), (3, words("d")), (None, words("b", 59))]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    docs.selectExpr("doc_id", "1 as quality").write.parquet(f"{scratch_dir}/labels.parquet")
    good = corpus_pipeline.drop_poor(spark, docs, scratch_dir)
    assert sorted(r.text for r in good.collect()) == sorted(t for _, t in rows if t and len(t) > 20)
    left = corpus_pipeline.drop_near_copies(spark, good, scratch_dir)
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {
        (None, words("a")), (1, words("b")), (2, words("c")), (3, words("d"))}


def test_the_whole_pipeline_with_clashing_columns(spark, scratch_dir):
    """From documents to sequences; the columns are named like internal ones."""
    words = lambda name, n=200: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, words("a")), (2, words("a")), (2, words("a")), (3, words("a", 199)), (4, "too short"),
            (5, words("b")), (6, words("c") + " " + words("b", 100)), (None, words("d"))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    for name in ("text_md5", "_id", "_lang", "_row", "_digest", "number", "digest", "row", "stratum", "count"):
        docs = docs.withColumn(name, F.lit("own"))
    for folder, table in (("some", docs), ("none", docs.limit(0))):
        table.write.parquet(f"{scratch_dir}/{folder}/documents.parquet")
        table.selectExpr("doc_id", "1 as quality").write.parquet(f"{scratch_dir}/{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{scratch_dir}/some").collect()
    assert {p.doc_id for p in packed} == {1, 5, 6, None}
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = {p.doc_id: p.doc_tokens for p in packed}
    assert tokens[1] == len(plain.encode(words("a"), add_special_tokens=False).ids) + 1
    assert tokens[6] < len(plain.encode(words("c") + words("b", 100), add_special_tokens=False).ids)
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, f"{scratch_dir}/some")
        assert kept.columns[:3] == ["doc_id", "text", "lang"] and set(docs.columns) <= set(kept.columns)
        assert kept.select("_row", "number", "text_md5").distinct().collect() == [("own", "own", "own")]
