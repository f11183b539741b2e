"""Exact deduplication: one row of each group of equal texts stays.

Two texts are equal when they are identical after lower-casing A-Z; other letters count as
they are. Rows are grouped by a 128-bit hash of that text. Only slim rows (id and hashes)
take part in the grouping, and copies merge before the shuffle. The bytes of the texts that
share a hash are then compared, so a hash collision never drops a document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.scratch import Save, scratch_tables
from claimsight.session import materialize


def normalized_text(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def find_copies(docs: DataFrame, keep: str = "smallest", hash_of=content_hash) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id`` (the id that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalized text).

    ``keep`` chooses the "smallest" or the "largest" id of a group. Null and empty texts
    are one group. A null id only stays where its whole group has no id. Rows that repeat
    the id that stays are all marked as kept; :func:`drop_copies` returns one of them.
    Other columns are ignored. An empty table gives an empty result.
    """
    choose = {"smallest": F.min, "largest": F.max}[keep]
    with scratch_tables(docs.sparkSession) as save:
        return materialize(_copies(docs, choose, hash_of, save), "text-copies")


def _copies(docs: DataFrame, choose, hash_of, save: Save) -> DataFrame:
    texts = docs.select("doc_id", normalized_text(F.col("text")).alias("norm"))
    hashed = texts.withColumn("key", hash_of(F.col("norm")))
    slim = save(hashed.select("doc_id", "key", F.sha2("norm", 256).alias("text_sha256")),
                       "text-hashes")
    size, keep_id = F.count(F.lit(1)).alias("group_size"), choose("doc_id").alias("keep_id")
    groups = slim.groupBy("key").agg(size, keep_id)

    repeated = groups.filter("group_size > 1").select("key")
    by_bytes = hashed.join(repeated, "key", "left_semi").groupBy("key", "norm").agg(size, keep_id)
    several = by_bytes.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    collided = save(several.select("key"), "hash-collisions")

    columns = ["doc_id", "keep_id", "group_size",
               F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    if collided.isEmpty():
        return slim.join(groups, "key").select(*columns)
    settled = slim.join(collided, "key", "left_anti").join(groups, "key").select(*columns)
    disputed = (hashed.join(collided, "key", "left_semi")
                .withColumn("text_sha256", F.sha2("norm", 256))
                .join(by_bytes, ["key", "norm"]).select(*columns))
    return settled.unionByName(disputed)


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The input's rows and columns, whatever their names, with one row of each group of equal
    texts. Null texts count as empty; an empty table stays empty."""
    found = find_copies(docs, keep).filter("kept")
    stays = materialize(found.groupBy("doc_id", "text_sha256").agg(
        F.count(F.lit(1)).alias("rows")), "kept-texts")
    id_, digest = F.col("d.doc_id"), F.sha2(normalized_text(F.col("d.text")), 256)

    def rows_of(chosen: DataFrame) -> DataFrame:
        match = id_.eqNullSafe(F.col("s.doc_id")) & (digest == F.col("s.text_sha256"))
        return docs.alias("d").join(chosen.alias("s"), match, "left_semi")

    twins = stays.filter("rows > 1")
    if twins.isEmpty():
        return rows_of(stays)
    digested = rows_of(twins).select(F.struct("*").alias("row"), "doc_id", F.sha2(
        normalized_text(F.col("text")), 256).alias("digest"))
    one_each = digested.dropDuplicates(["doc_id", "digest"]).select("row.*")
    return rows_of(stays.filter("rows = 1")).unionByName(one_each)
