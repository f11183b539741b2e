"""The operators of this subpackage applied to a folder of tables.

Each function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet`` and the other tables, reads the whole table and returns the full result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm import (exact_dedup, license_scan, merkle_manifest, ngram_join, packing,
                            periodic_runs, piece_encoding, quality_rules, repeats, token_counts, vector_links,
                            warc)
from claimsight.session import checkpoint_dir


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of encoded document lengths with totals for every context limit."""
    return token_counts.length_table(token_counts.encoded_lengths(
        _documents(spark, root), _tokenizer("byte_bpe_50k.tiktoken")))


def subword_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and the digest of the text decoded from them."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = piece_encoding.encode(_documents(spark, root), model)
    return piece_encoding.decode(encoded, model).select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
        F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens, with a checksum of each
    piece's ids."""
    return packing.pack(_documents(spark, root), _tokenizer("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs learned per language."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return quality_rules.judge(_documents(spark, root), labels).drop(
        "stratum", "text_md5")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan(_documents(spark, root))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives in the checkpoint folder and read back."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_pages(spark.read.parquet(f"{root}/pages.parquet"), path)
    return warc.read_pages(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by at least 85% common four-word shingles."""
    return ngram_join.link_components(_documents(spark, root), n=4, percent=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without any passage of 200 bytes that stands twice."""
    kept = F.coalesce(F.sha2("kept_text", 256), F.col("text_sha256"))
    return repeats.find_repeats(_documents(spark, root), keep="none").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", kept.alias("kept_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts; the row with the largest id stays."""
    return exact_dedup.find_copies(_documents(spark, root), keep="largest")


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Number, strongest case and digest of the periodic runs of each document, and the digest
    of what is left once every run keeps its first period only."""
    found = periodic_runs.find_runs(docs).withColumn("best", periodic_runs.strongest(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length",
        "best.period", F.floor(1000 * F.col("best.length") / F.col("best.period")).alias(
            "exponent_milli"),
        F.sha2(periodic_runs.listing(F.col("runs")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def checked_manifest(rows: DataFrame) -> DataFrame:
    """Merkle proofs of ``rows`` (doc_id, lang, leaf), and whether the digest that was
    ``received`` for each row leads to the same root."""
    proven = merkle_manifest.prove(rows)
    siblings = F.transform("siblings", lambda step: F.coalesce(step["digest"], F.lit("")))
    found = proven.select("doc_id", "leaf", "subroot", "root",
                          F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                          merkle_manifest.fold(F.col("received"), F.col("siblings")).alias(
                              "folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label linked by a cosine of at least 0.98."""
    return vector_links.link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
