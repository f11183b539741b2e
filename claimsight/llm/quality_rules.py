"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

Each rule rejects documents in which some share (symbols, capitals, repeated words, ...) is
above a cutoff. The cutoffs are chosen per stratum from labelled documents. A cutoff is
eligible only if an exact binomial test shows that the share of good documents it rejects
is below the stated risk. The tests run from the most lenient cutoff to the strictest and
stop at the first that fails, at a level divided by the number of strata and rules, so with
the stated confidence all chosen cutoffs keep the promise together. Among the eligible ones
the most useful is taken: the one that catches most poor documents, each good document lost
counting as ``good_worth`` poor ones caught. A rule that no test supports rejects nothing.

The fewer rules share the risk, the fewer labels a test needs. A stratum with too few good
labels for all rules therefore spends the whole risk on the first ones. Their number follows
from the number of good labels alone, not from what the rules would reject, so the promise
holds as before.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.batches import rows, to_batches
from claimsight.llm.scratch import Save, scratch_tables
from claimsight.llm.word_hashes import SPACES, Words, in_parts
from claimsight.session import materialize

COUNTS = ["n_words", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_dup_lines",
          "n_repeat_words"]
MEASURED = pa.schema([("doc_id", pa.int64()), ("stratum", pa.string()), ("text_md5", pa.binary()),
                      *((c, pa.int64()) for c in COUNTS)])
LEVELS = 200  # cutoffs are multiples of 1/200

#: Each rule measures one count as a share of another; documents above the cutoff go. The
#: rules that separate best stand first: they are used where labels don't suffice for all.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
}


def rule_value(rule: str) -> Column:
    """The share that a rule measures; null where there is nothing to measure."""
    part, whole = RULES[rule]
    return F.try_divide(F.col(part), F.col(whole))


_BYTES = np.arange(256)
_KINDS = {
    "word_chars": ~SPACES & ((_BYTES & 0xC0) != 0x80),  # one byte of each character
    "n_symbols": np.isin(_BYTES, list(b"#*$%&|<>")),
    "n_marks": np.isin(_BYTES, [b for b in range(33, 127) if not chr(b).isalnum()]),
    "n_capitals": (_BYTES >= 65) & (_BYTES <= 90),
}


def repeated_words(words: Words, n: int = 8) -> np.ndarray:
    """Marks the words that lie in an ``n``-word window found twice or more in their text."""
    windows, first = words.sequences(n)
    text_of = np.searchsorted(words.bounds, first, side="right").astype(np.uint64)
    windows = windows + text_of * np.uint64(0xD1342543DE82EF95)  # texts don't meet
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    marked = np.zeros(len(words.hashes) + 1, np.int64)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, windows), len(twice) - 1)
        starts = first[twice[place] == windows]
        np.add.at(marked, starts, 1)
        np.add.at(marked, starts + n, -1)
    return np.cumsum(marked)[:-1] > 0


def _measure(part: list[tuple]) -> list[tuple]:
    ids, strata, texts = zip(*part, strict=True)
    words = Words(list(texts), fold_case=False)
    starts = words.text_starts[:-1]
    counts = {"n_words": np.diff(words.bounds)}
    for name, kind in _KINDS.items():
        counts[name] = np.add.reduceat(kind[words.data], starts, dtype=np.int64)
    repeats = np.concatenate([[0], np.cumsum(repeated_words(words))])
    counts["n_repeat_words"] = repeats[words.bounds[1:]] - repeats[words.bounds[:-1]]
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    counts["n_dup_lines"] = np.array([len(x) - len(set(x)) for x in lines])
    digests = [hashlib.md5(text, usedforsecurity=False).digest() for text in texts]
    return list(zip(ids, strata, digests, *(counts[c].tolist() for c in COUNTS), strict=True))


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, ``stratum``, ``text_md5`` and what the rules count in each text; null texts
    are empty."""
    def task(batches):
        yield from to_batches((row for part in in_parts(rows(batches)) for row in _measure(part)),
                              MEASURED)
    texts = docs.select(F.col("doc_id").cast("long"), F.col(stratum).cast("string").alias("stratum"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(task, "doc_id long, stratum string, text_md5 binary, "
                            + ", ".join(f"{c} long" for c in COUNTS))


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Chance of ``k`` successes or fewer in ``n`` trials, summed from the largest term."""
    if k >= n:
        return 1.0
    log_term = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term = 1.0
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if i < n * p and term < total * 1e-17:
            break
    return min(1.0, math.exp(log_term + math.log(total)))


def supported_rules(good: int, risk: float, level: float) -> int:
    """How many rules can share ``risk`` and ``level`` so that ``good`` labels support a
    cutoff of each, at least one that rejects none of them."""
    return next((k for k in range(len(RULES), 0, -1)
                 if binomial_at_most(0, good, risk / k) <= level / k), 0)


def choose_cutoff(good: np.ndarray, poor: np.ndarray, risk: float, level: float,
                  good_worth: float) -> int | None:
    """The best eligible cutoff, as a number of levels; ``good`` and ``poor`` count the
    labelled documents at each level."""
    n, best, chosen = int(good.sum()), 0.0, None
    lost = caught = 0
    for cutoff in range(len(good) - 2, -1, -1):  # rejects what lies above it
        lost, caught = lost + int(good[cutoff + 1]), caught + int(poor[cutoff + 1])
        if binomial_at_most(lost, n, risk) > level:
            break
        if caught - good_worth * lost > best:
            best, chosen = caught - good_worth * lost, cutoff
    return chosen


def learn_cutoffs(measured: DataFrame, labels: DataFrame, save: Save,
                  false_rejection: float = 0.05, confidence: float = 0.95,
                  good_worth: float = 5.0) -> DataFrame:
    """One row per stratum with a cutoff for each rule; null where a rule rejects nothing.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor); null labels are left out,
    and a document with several labels counts as poor if any says so. All rules together
    reject at most the share ``false_rejection`` of a stratum's good documents. Only counts
    per stratum, rule and level are gathered, whatever the number of labels.
    """
    held = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter(
        "quality is not null")
    share = lambda name: F.least(F.ceil(F.coalesce(rule_value(name), F.lit(0.0)) * LEVELS),
                                 F.lit(LEVELS + 1)).cast("int")
    counts = save(
        measured.filter(~base_failed()).join(held, "doc_id").select(
            "stratum", "quality",
            F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), share(r).alias("level"))
                                for r in RULES))).alias("at"))
        .groupBy("stratum", "at.rule", "at.level").agg(
            F.count_if(F.col("quality") > 0).alias("good"),
            F.count_if(F.col("quality") <= 0).alias("poor")), "label-counts")
    strata = max(1, counts.select("stratum").distinct().count())
    level = (1 - confidence) / strata

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        found = {"stratum": group["stratum"].iloc[0], **dict.fromkeys(RULES)}
        labelled = int(group["good"].sum()) // len(RULES)  # each counts once for every rule
        used = supported_rules(labelled, false_rejection, level)
        for rule in list(RULES)[:used]:
            own = group[group["rule"] == rule]
            good, poor = (np.bincount(own["level"], own[c], LEVELS + 2) for c in ("good", "poor"))
            cutoff = choose_cutoff(good, poor, false_rejection / used, level / used, good_worth)
            found[rule] = None if cutoff is None else cutoff / LEVELS
        return pd.DataFrame([found])
    return counts.groupBy("stratum").applyInPandas(
        choose, "stratum string, " + ", ".join(f"{r} double" for r in RULES))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **promise) -> DataFrame:
    """One row per document: ``doc_id``, ``stratum``, ``text_md5``, its counts,
    ``base_failed`` and ``kept``.

    A null stratum is a stratum of its own. Rows that repeat an id are judged one by one,
    each by its own text; the first three columns tell them apart. Without labels only the base rules reject. Other columns of
    either table are ignored. ``promise`` is passed on to :func:`learn_cutoffs`.
    """
    with scratch_tables(docs.sparkSession) as save:
        return materialize(_judged(measure(docs, stratum), labels, save, **promise), "judged")


def _judged(measured: DataFrame, labels: DataFrame, save: Save, **promise) -> DataFrame:
    counted = save(measured, "quality-counts")
    cutoffs = save(learn_cutoffs(counted, labels, save, **promise), "quality-cutoffs")
    passes = F.lit(True)
    for rule in RULES:
        passes &= F.coalesce(rule_value(rule) <= F.col(rule), F.lit(True))
    return (counted.alias("d").join(
        cutoffs.withColumnRenamed("stratum", "_stratum"),
        F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
        .select("doc_id", "stratum", "text_md5", *COUNTS, base_failed().alias("base_failed"),
                (~base_failed() & passes).alias("kept")))
