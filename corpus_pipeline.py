"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages of ``STAGES`` one after the other. Each takes the documents that
the one before it kept, and its result is written to the checkpoint folder, so a failure
repeats one stage at most. All stages but the last return documents with all their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm import exact_dedup, ngram_join, packing, quality_rules, repeats
from claimsight.session import materialize


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; others that share their id stay.

    Null and empty texts are rejected; a null language is judged as a language of its own.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    poor = quality_rules.judge(docs, labels).filter("not kept").select(
        "doc_id", "stratum", "text_md5").distinct()
    # Packed into one column, the documents' own columns can't be taken for those of the judged rows.
    rows = docs.select(F.struct("*").alias("row"), exact_dedup.content_hash(
        F.coalesce("text", F.lit(""))).alias("digest"))
    match = (F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_md5"))
             & F.col("row.lang").eqNullSafe(F.col("stratum")))
    return rows.join(poor, match, "left_anti").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group linked by 80% common five-word shingles.

    Texts without words are linked with nothing, so they stay.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("number"))
    if not docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").isEmpty():
        # Numbers in the order of the ids tell apart the rows that share one.
        rows = materialize(rows.sort(F.asc_nulls_last("row.doc_id"), F.md5("row.text")).withColumn(
            "number", F.monotonically_increasing_id()), "numbered-documents")
    groups = ngram_join.link_components(
        rows.select(F.col("number").alias("doc_id"), "row.text"), n=5, percent=80)
    near = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("number"))
    return rows.join(near, "number", "left_anti").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that stand earlier in the corpus."""
    left = repeats.remove_repeats(docs)
    return left.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens into sequences of 4,096."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` in the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
