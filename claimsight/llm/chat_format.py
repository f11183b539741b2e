"""Chat formatting: conversations as one training string each, with Spark expressions only.

A block of the template is ``<|im_start|>role\\ntext<|im_end|>\\n``. Adjacent turns of the
same role share a block, their texts parted by ``<|im_sep|>``. Inside roles and texts a
backslash is put between ``<`` and ``|`` (after any backslashes already there), so no text
can hold a control string, and :func:`read_turns` gets the exact turns back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|im_line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has a row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, nulls first; turns with equal numbers by role, then text. Null
    roles and texts count as empty, repeated rows are turns of their own, and a null
    ``conv_id`` is a conversation too. Other columns are ignored.
    ``loss_spans`` lists the start and length, in code points of ``formatted``, of each
    text of ``learn_role``: the characters a model is trained to predict.
    """
    clean = turns.select(
        "conv_id", "turn",
        F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", LINE).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"))
    ordered = clean.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    roles = lambda i: F.get("turns", i).role
    firsts = ordered.withColumn("firsts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (roles(i) != roles(i - 1))))
    blocks = firsts.select("conv_id", F.transform("firsts", lambda first, k: F.struct(
        roles(first).alias("role"),
        F.transform(F.slice("turns", first + 1,
                            F.coalesce(F.get("firsts", k + 1), F.size("turns")) - first),
                    lambda t: t.text).alias("texts"))).alias("blocks"))

    formatted = F.array_join(F.transform("blocks", lambda b: F.concat(
        F.lit(START), b.role, F.lit("\n"), F.array_join(b.texts, SEPARATOR),
        F.lit(END + "\n"))), "")
    # Of each text: the characters of the template before and after it, and its own.
    pieces = F.flatten(F.transform("blocks", lambda b: F.transform(b.texts, lambda t, i: F.struct(
        F.when(i == 0, F.char_length(b.role) + len(START) + 1).otherwise(len(SEPARATOR)).alias("skip"),
        F.char_length(t).cast("bigint").alias("length"),
        F.when(i == F.size(b.texts) - 1, len(END) + 1).otherwise(0).alias("after"),
        (b.role == learn_role).alias("learn")))))
    nothing = F.expr("named_struct('at', 0L, 'spans', "
                     "cast(array() as array<struct<start:bigint,length:bigint>>))")
    spans = F.aggregate(pieces, nothing, lambda done, p: F.struct(
        (done.at + p.skip + p.length + p.after).alias("at"),
        F.when(p.learn, F.concat(done.spans, F.array(F.struct(
            (done.at + p.skip).alias("start"), p.length.alias("length"))))).otherwise(
            done.spans).alias("spans")), lambda done: done.spans)
    return blocks.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    def block_turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.char_length(role) + 2,
                        F.char_length(block) - F.char_length(role) - len(END) - 2)
        return F.transform(F.split(body, r"<\|im_sep\|>", -1), lambda text: F.struct(
            unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"),
            unescape(text).alias("text")))
    blocks = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), block_turns))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped: each learned text once, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")


def digest(conversations: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of what the formatted conversations hold, read back."""
    turns = conversations.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                 loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"))
