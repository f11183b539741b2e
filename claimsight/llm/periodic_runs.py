"""Periodic runs: stretches of a text in which the same words come round again and again.

Loops of a failed scraper or generator repeat a phrase dozens of times. A run is a stretch of
consecutive words with smallest period q (words q apart are identical), at least ``MIN_WORDS``
words and ``MIN_TURNS`` periods long, that no neighbouring word extends.

The runs of a stretch come from two suffix trees, of its words and of their reversal. Every run
holds a Lyndon word of its period's length, which is the longest one at its place in the order
of the words or in the opposite order. Each such word is therefore a candidate: common prefixes
and common suffixes with the place one period later say how far it repeats in both directions.

Most text holds no run, so hashes first rule out what can't: in a run, all groups of words
return within one period. Equal groups never have different hashes, so no run is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.batches import id_and_text, rows, to_batches
from claimsight.llm.suffix_tree import SuffixTree

MIN_WORDS = 6
MIN_TURNS = 4
SHORT_PERIODS = 8                       # periods below this are looked for one by one
WORDS_AT_ONCE = 500_000                 # texts are taken together up to this many words
_MIX = np.uint64(0x9E3779B97F4A7C15)

_SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_SPAN)), ("collapsed", pa.binary())])


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of numbers, by start, then period."""
    size = len(words)
    _, symbols = np.unique(words, return_inverse=True)
    symbols = (symbols + 1).tolist()
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = set()
    for descending in (False, True):
        begin, end = _longest_lyndon_words(forward.ranks(descending))
        inside = end < size
        after = end.copy()
        after[inside] += forward.common_prefix(begin[inside], end[inside])
        before = begin - backward.common_prefix(size - begin, size - end)
        period, length = end - begin, after - before
        wanted = (length >= MIN_WORDS) & (length >= MIN_TURNS * period)
        found.update(zip(before[wanted].tolist(), length[wanted].tolist(),
                         period[wanted].tolist(), strict=True))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _longest_lyndon_words(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest Lyndon word at each place: up to the next smaller suffix."""
    ends, larger = [0] * (len(ranks) - 1), []
    for place, rank in enumerate(ranks.tolist()):
        while larger and larger[-1][0] > rank:
            ends[larger.pop()[1]] = place
        larger.append((rank, place))
    return np.arange(len(ends)), np.array(ends, np.int64)


def _stretches(holds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each stretch of at least ``least`` places where ``holds``."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], holds, [False])).view(np.int8)))
    first, last = edges[::2], edges[1::2] - 1
    long = last - first + 1 >= least
    return first[long], last[long]


def suspects(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Separate stretches (start, end) outside of which no run lies.

    ``words`` numbers the words of several texts, ``text`` says which text each belongs to.
    Every run lies wholly in one stretch, together with its neighbouring words.
    """
    size = len(words)
    cover = np.zeros(size + 1, np.int64)

    def add(start: np.ndarray, end: np.ndarray) -> None:
        np.add.at(cover, np.maximum(start, 0), 1)
        np.add.at(cover, np.minimum(end, size), -1)

    for q in range(1, SHORT_PERIODS):
        same = (words[q:] == words[:-q]) & (text[q:] == text[:-q])
        first, last = _stretches(same, max(MIN_WORDS, MIN_TURNS * q) - q)
        add(first - 1, last + q + 2)

    with np.errstate(over="ignore"):
        hashes = (words.astype(np.uint64) * _MIX) ^ (text.astype(np.uint64) << np.uint64(32))
        width, alive = 1, np.arange(size)
        longest = np.bincount(text).max(initial=0) if size else 0
        while MIN_TURNS * width <= longest:
            if width >= SHORT_PERIODS:
                # Periods of width to 2 * width - 1: groups of ``width`` words come back in time.
                order = alive[np.argsort(hashes[alive], kind="stable")]
                same = hashes[order[1:]] == hashes[order[:-1]]
                back, twin = np.zeros(size, bool), np.zeros(size, bool)
                back[order[1:]] = same & (order[1:] - order[:-1] < 2 * width)
                twin[order[1:]] |= same
                twin[order[:-1]] |= same
                first, last = _stretches(back, (MIN_TURNS - 2) * width + 1)
                add(first - 2 * width, last + width + 1)
                alive = alive[twin[alive]]
            alive = alive[alive + 2 * width <= size]
            alive = alive[text[alive + 2 * width - 1] == text[alive]]
            if width >= SHORT_PERIODS:
                alive = alive[twin[alive + width]]
            if not len(alive):
                break
            joined = np.zeros(size, np.uint64)
            mixed = (hashes[alive] ^ (hashes[alive] >> np.uint64(29))) * _MIX
            joined[alive] = (mixed + hashes[alive + width]) * np.uint64(0xBF58476D1CE4E5B9)
            hashes, width = joined, 2 * width

    covered = np.cumsum(cover[:-1]) > 0
    new_text = np.flatnonzero(text[1:] != text[:-1]) + 1
    first, last = _stretches(covered, 1)
    cuts = new_text[covered[new_text] & covered[new_text - 1]]
    starts, ends = np.sort(np.concatenate((first, cuts))), np.sort(np.concatenate((last + 1, cuts)))
    return list(zip(starts.tolist(), ends.tolist(), strict=True))


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run contains after its first period, joined by a space."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def _search(held: list[tuple[int, list[bytes]]]) -> Iterator[tuple]:
    numbers = defaultdict(count(1).__next__)
    sizes = np.array([len(words) for _, words in held])
    each = chain.from_iterable(words for _, words in held)
    all_words = np.fromiter(map(numbers.__getitem__, each), np.int64, sizes.sum())
    starts = np.concatenate(([0], np.cumsum(sizes)))
    text = np.repeat(np.arange(len(held)), sizes)
    runs = defaultdict(list)
    for start, end in suspects(all_words, text):
        which = text[start]
        runs[which] += [(start - int(starts[which]) + at, length, period)
                        for at, length, period in runs_of(all_words[start:end])]
    for i, (doc_id, words) in enumerate(held):
        spans = [{"start": s, "length": n, "period": p} for s, n, p in runs[i]]
        yield doc_id, spans, _collapse(words, runs[i])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[tuple]:
        held, size = [], 0
        for doc_id, text in rows(batches):
            held.append((doc_id, text.split()))
            size += len(held[-1][1])
            if size >= WORDS_AT_ONCE:
                yield from _search(held)
                held, size = [], 0
        if held:
            yield from _search(held)
    yield from to_batches(found(), _FOUND, 512)


def find_runs(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``runs`` (start, length and period in words, by start, then
    period) and ``collapsed``, its words without the repetitions, joined by single spaces.

    Words are separated by ASCII white space and numbered from 0. Null and empty texts have no
    run and collapse to an empty text. Repeated rows and null ids each keep their row; other
    columns are ignored. An empty table gives an empty result. Texts are searched one by one
    where they lie, so nothing is shuffled; memory follows the longest single text.
    """
    found = id_and_text(docs).mapInArrow(
        _find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, "
               "collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def strongest(runs: Column) -> Column:
    """The run with the most turns (length / period); ties go to the smallest start, then
    period. Null where there is no run."""
    ordered = F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("turns"), (-r["start"]).alias("early"),
        (-r["period"]).alias("short"), r.alias("run")))
    return F.array_max(ordered)["run"]


def listing(runs: Column) -> Column:
    """All runs as text: one line ``start,length,period`` each."""
    return F.array_join(F.transform(runs, lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                    r["period"].cast("string")), F.lit("\n"))), "")
