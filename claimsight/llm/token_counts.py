"""Token counts: an exact histogram of encoded document lengths.

Documents are counted by encoded length, and sums over the longer lengths (suffix sums)
turn the histogram into a table that answers, for every context limit, how many documents
reach it, how many tokens survive truncation at it, and every quantile of the lengths.
The table has a row per distinct length, however many documents there are.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.llm.batches import id_and_text, rows, to_batches
from claimsight.session import materialize

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The pattern above runs out of stack on very long white space, which is therefore cut out first.
LONG_SPACE = regex.compile(r"\p{White_Space}{1000,}")
LENGTHS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


@lru_cache(maxsize=2)
def _encoding(ranks_file: bytes, split: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def _n_tokens(text: str, words: tiktoken.Encoding, whole: tiktoken.Encoding) -> int:
    """Tokens of a text. White space before a word is one piece but for its last character, which
    goes with the word; white space at the end is one piece."""
    tokens = start = 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        tokens += len(words.encode_ordinary(text[start:space.start()]))
        tokens += len(whole.encode_ordinary(text[space.start():end]))
        start = end
    return tokens + len(words.encode_ordinary(text[start:]))


def encoded_lengths(docs: DataFrame, ranks_path: str, split: str = SPLIT) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row, encoded as ordinary text.

    ``ranks_path`` is a tiktoken rank file, read where the job is started. ``split`` must treat
    white space as the default does. Null and empty texts have 0 tokens. Other columns are ignored.
    """
    ranks_file = Path(ranks_path).read_bytes()

    def count(batches):
        words, whole = _encoding(ranks_file, split), _encoding(ranks_file, "(?s:.+)")
        yield from to_batches(((doc_id, _n_tokens(text.decode("utf-8", "replace"), words, whole))
                               for doc_id, text in rows(batches)), LENGTHS)
    return id_and_text(docs).mapInArrow(count, "doc_id long, n_tokens long")


def length_table(lengths: DataFrame, block: int = 1024) -> DataFrame:
    """Histogram of ``n_tokens`` with its suffix sums, a row per distinct length:

    ``documents`` and ``tokens`` of exactly this length; ``documents_at_least`` and
    ``tokens_at_least`` of this length or more; ``share_at_most``, the share of documents
    up to this length; ``truncated_tokens``, all tokens left when documents are cut at it.

    Lengths are summed in blocks: each block on its own, and the blocks' totals, one for
    every ``block`` tokens of the longest document, among themselves.
    """
    counts = materialize(lengths.groupBy("n_tokens").agg(
        F.count(F.lit(1)).alias("documents")), "length-histogram")
    histogram = counts.select(
        "n_tokens", "documents", (F.col("n_tokens") * F.col("documents")).alias("tokens"),
        F.floor(F.col("n_tokens") / block).alias("block"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    totals = histogram.groupBy("block").agg(
        F.sum("documents").alias("docs"), F.sum("tokens").alias("toks"))
    blocks = totals.select(
        "block", *(F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_longer")
                   for c in ("docs", "toks")),
        *(F.sum(c).over(everything).alias(f"{c}_all") for c in ("docs", "toks")))
    here = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    suffix = lambda column, before: (F.sum(column).over(here) + F.col(before))
    return histogram.join(blocks, "block").select(
        "n_tokens", "documents", "tokens", "docs_all", "toks_all",
        suffix("documents", "docs_longer").alias("documents_at_least"),
        suffix("tokens", "toks_longer").alias("tokens_at_least")).select(
        "n_tokens", "documents", "tokens", "documents_at_least", "tokens_at_least",
        ((F.col("docs_all") - F.col("documents_at_least") + F.col("documents"))
         / F.col("docs_all")).alias("share_at_most"),
        (F.col("toks_all") - F.col("tokens_at_least")
         + F.col("n_tokens") * F.col("documents_at_least")).alias("truncated_tokens"))


def at_limits(table: DataFrame, limits: list[int]) -> DataFrame:
    """Per context limit: documents longer than it, and all tokens left when cut at it."""
    def longer(limit: int):
        row = F.min_by(F.struct("documents_at_least", "tokens_at_least"),
                       F.when(F.col("n_tokens") > limit, F.col("n_tokens")))
        over = F.coalesce(row.documents_at_least, F.lit(0))
        return F.struct(F.lit(limit).cast("long").alias("limit"), over.alias("documents_cut"),
                        (F.coalesce(F.sum("tokens"), F.lit(0)) + limit * over
                         - F.coalesce(row.tokens_at_least, F.lit(0))).alias("truncated_tokens"))
    return table.agg(F.array(*map(longer, limits)).alias("limits")).select(F.inline("limits"))


def quantiles(table: DataFrame, shares: list[float]) -> DataFrame:
    """Per share: the smallest length that at least this share of documents stays within."""
    found = [F.struct(F.lit(float(q)).alias("share"), F.min(
        F.when(F.col("share_at_most") >= q, F.col("n_tokens"))).alias("n_tokens")) for q in shares]
    return table.agg(F.array(*found).alias("found")).select(F.inline("found"))
