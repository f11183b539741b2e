"""Removal of long passages that repeat within or across documents.

A passage repeats when ``length`` consecutive bytes stand at two places. Suffixes of the
text are sorted, equal beginnings in order of position; a suffix whose first ``length``
bytes equal those of its predecessor then has an earlier match, because the predecessor is
its previous smaller position in suffix order. In other words, its entry in the array of
longest previous factors is at least ``length``. An equal successor is a later match.

No machine holds a suffix array of all text. Every window of ``length`` bytes belongs to
the smallest hash among its 32-byte strings, so equal windows always meet:

* Windows in a row that share this key are one run. Only keys are counted at first, and
  runs whose key occurs once in the corpus are done.
* The bytes of the other runs are shuffled by key and sorted as suffixes in small slabs.
* For keys with very many runs, single windows are grouped by a 128-bit hash instead, which
  Spark spreads over all tasks.

Equal texts take part once, and their copies share the outcome.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.batches import rows, to_batches
from claimsight.llm.scratch import Save, scratch_tables
from claimsight.llm.word_hashes import in_parts, mix, numbers
from claimsight.session import materialize

GRAM = 32
BLOCK = 4 << 20  # longer texts are read in blocks of this many bytes
SLAB = 2 << 20
FREQUENT = 1 << 15  # runs of one key that are still sorted together

RUNS = pa.schema([("text_key", pa.binary()), ("runs", pa.list_(pa.struct([
    ("run_key", pa.int64()), ("start", pa.int64()), ("windows", pa.int64())])))])
PIECES = pa.schema([
    ("text_key", pa.binary()), ("first_id", pa.int64()), ("run_key", pa.int64()),
    ("start", pa.int64()), ("windows", pa.int64()), ("frequent", pa.bool_()), ("bytes", pa.binary())])
SPANS = pa.schema([("text_key", pa.binary()), ("start", pa.int64()), ("end", pa.int64())])
WINDOWS = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("first_id", pa.int64()),
                     ("text_key", pa.binary()), ("start", pa.int64())])
EDITED = pa.schema([("text_key", pa.binary()), ("n_removed", pa.int64()),
                    ("n_spans", pa.int64()), ("kept_text", pa.binary())])


def _loads(data: np.ndarray, kind: str) -> np.ndarray:
    """The 8-byte number that begins at each byte."""
    return np.ndarray(len(data) - 7, kind, np.ascontiguousarray(data), strides=(1,))


def runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Key, first window and number of windows of each run.

    ``data`` holds several texts, which begin at ``starts`` (and end where the next does).
    """
    width = length - GRAM + 1  # strings in a window
    grams = len(data) - GRAM + 1
    if grams < width:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    eight = _loads(data, "<u8")
    factors = numbers(GRAM // 8, seed=4) | np.uint64(1)
    hashes = eight[:grams] * factors[0]
    for i in range(1, GRAM // 8):
        hashes += eight[8 * i:8 * i + grams] * factors[i]
    hashes = mix(hashes)

    # Smallest hash of each window, the leftmost of equals; low bits hold its position.
    place = np.uint64((1 << 24) - 1)
    marked = np.full(-(-grams // width) * width, np.iinfo(np.uint64).max)
    marked[:grams] = (hashes & ~place) | np.arange(grams, dtype=np.uint64)
    blocks = marked.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = grams - width + 1
    chosen = (np.minimum(backward[:windows], forward[width - 1:width - 1 + windows])
              & place).astype(np.int64)

    within = np.ones(windows + length, np.int8)
    for end in starts[1:]:
        within[max(0, end - length + 1):end] = 0
    valid = np.flatnonzero(within[:windows])
    chosen = chosen[valid]
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return (hashes[chosen[first]].view(np.int64), valid[first],
            np.diff(first, append=len(chosen)))


def _text_runs(records, length: int):
    """Runs of each text; long texts are read in overlapping blocks."""
    def blocks():
        for key, text in records:
            for at in range(0, max(1, len(text) - length + 1), BLOCK):
                yield key, at, text[at:at + BLOCK + length - 1]
    for part in in_parts(blocks()):
        starts = np.cumsum([0, *(len(text) for *_, text in part)])
        found = runs(np.frombuffer(b"".join([text for *_, text in part]), np.uint8), starts, length)
        cuts = np.searchsorted(found[1], starts)
        for i, (key, at, _) in enumerate(part):
            own = slice(cuts[i], cuts[i + 1])
            if cuts[i] < cuts[i + 1]:
                yield key, [{"run_key": k, "start": s, "windows": w} for k, s, w in zip(
                    found[0][own].tolist(), (found[1][own] - starts[i] + at).tolist(),
                    found[2][own].tolist(), strict=True)]


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the ``depth`` bytes from each position, in byte order; equal ones tie.

    Ranks of 8 bytes are doubled up to the depth, with an overlap at the last step.
    """
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    ranks = np.unique(_loads(padded, ">u8").astype(np.uint64), return_inverse=True)[1]
    known = 8
    while known < depth:
        step = min(known, depth - known)
        after = np.zeros_like(ranks)
        after[:-step] = ranks[step:]
        ranks = np.unique((ranks.astype(np.uint64) << np.uint64(32)) | after.astype(np.uint64),
                          return_inverse=True)[1]
        known += step
    return ranks


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position."""
    hashes, known = _loads(data, "<u8"), 8
    for factor in numbers(64, seed=7) | np.uint64(1):
        if known == length:
            return hashes
        step = min(known, length - known)
        hashes = hashes[:-step] * factor + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        known += step


def _twice(values: np.ndarray) -> np.ndarray:
    """Marks the values that occur more than once."""
    ordered = np.sort(values)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return np.zeros(len(values), bool)
    return repeated[np.minimum(np.searchsorted(repeated, values), len(repeated) - 1)] == values


def matches(pieces: list[bytes], windows: list[int], length: int) -> tuple[np.ndarray, ...]:
    """For all windows of all pieces in a row: whether one before, and one after, is equal.

    Hashes first narrow the pieces to stretches whose windows may repeat. The suffixes of
    the distinct stretches are then sorted, and each window takes its suffix's rank.
    """
    data = b"".join(pieces)
    counts = np.array(windows)
    firsts = np.cumsum(counts) - counts
    places = np.repeat(np.cumsum([0, *map(len, pieces[:-1])]) - firsts, counts) + np.arange(counts.sum())
    earlier, later = np.zeros(len(places), bool), np.zeros(len(places), bool)
    candidates = np.flatnonzero(_twice(window_hashes(np.frombuffer(data, np.uint8), length)[places]))
    if not len(candidates):
        return earlier, later
    at = places[candidates]
    new = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    sizes = np.diff(new, append=len(at))
    stretches: dict[bytes, int] = {}
    end, begins = 0, []
    for start, size in zip(at[new].tolist(), sizes.tolist(), strict=True):
        stretch = data[start:start + size + length - 1]
        if (known := stretches.get(stretch)) is None:
            known = stretches[stretch] = end
            end += len(stretch)
        begins.append(known)
    suffixes = np.repeat(np.array(begins) - new, sizes) + np.arange(len(at))
    ranks = suffix_ranks(np.frombuffer(b"".join(stretches), np.uint8), length)[suffixes]
    order = np.argsort(ranks, kind="stable")
    same = ranks[order[1:]] == ranks[order[:-1]]
    earlier[candidates[order[1:]]] = same
    later[candidates[order[:-1]]] = same
    return earlier, later


def _slabs(records):
    """Pieces in lists of some ``SLAB`` bytes that don't part a key."""
    held, size = [], 0
    for record in records:
        if size >= SLAB and record[2] != held[-1][2]:
            yield held
            held, size = [], 0
        held.append(record)
        size += len(record[-1])
    if held:
        yield held


def _spans(records, length: int, keep_first: bool):
    for slab in _slabs(records):
        counts = [r[4] for r in slab]
        earlier, later = matches([r[-1] for r in slab], counts, length)
        removed = earlier if keep_first else earlier | later
        owner = np.repeat(np.arange(len(slab)), counts)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        hit = np.flatnonzero(removed)
        new = np.flatnonzero((np.diff(owner[hit], prepend=-1) != 0)
                             | (np.diff(at[hit], prepend=-length) > length))
        last = np.append(new[1:] - 1, len(hit) - 1)[:len(new)]
        for a, b in zip(hit[new], hit[last], strict=True):
            key, start = slab[owner[a]][0], slab[owner[a]][3]
            yield key, start + int(at[a]), start + int(at[b]) + length


def _window_rows(records, length: int):
    """A 128-bit hash of every single window."""
    factors = [numbers(length, seed) | np.uint64(1) for seed in (5, 6)]
    for key, first_id, _, start, windows, _, data in records:
        view = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), length)
        for at in range(0, windows, 4096):
            part = view[at:at + 4096].astype(np.uint64) + np.uint64(1)
            high, low = (mix((mix(part * f)).sum(axis=1)).view(np.int64).tolist() for f in factors)
            for i, (h, w) in enumerate(zip(high, low, strict=True), start + at):
                yield h, w, first_id, key, i


def _repeated_spans(pieces: DataFrame, any_frequent: bool, length: int, keep_first: bool,
                    save: Save) -> DataFrame:
    def sort_suffixes(batches):
        yield from to_batches(_spans(rows(batches), length, keep_first), SPANS)

    def single_windows(batches):
        yield from to_batches(_window_rows(rows(batches), length), WINDOWS)

    sorted_spans = pieces.filter("not frequent").repartition("run_key").sortWithinPartitions(
        "run_key", "first_id", "text_key", "start").mapInArrow(
        sort_suffixes, "text_key binary, start long, end long")
    if not any_frequent:
        return sorted_spans
    windows = save(pieces.filter("frequent").mapInArrow(
        single_windows, "high long, low long, first_id long, text_key binary, start long"), "windows")
    place = F.struct("first_id", "text_key", "start")
    equal = windows.groupBy("high", "low").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("places")).filter("places > 1")
    hit = windows.join(equal, ["high", "low"])
    if keep_first:
        hit = hit.filter(place != F.col("first"))
    return sorted_spans.unionByName(hit.select(
        "text_key", "start", (F.col("start") + length).alias("end")))


def _edited(key: bytes, text: bytes, spans: list[dict], whole_characters: bool) -> tuple:
    kept, at, removed, count = [], 0, 0, 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if not count or span["start"] > at:
            kept.append(text[at:span["start"]])
            count += 1
            at = span["start"]
        removed += max(0, span["end"] - at)
        at = max(at, span["end"])
    left = b"".join([*kept, text[at:]])
    return key, removed, count, left.decode("utf-8", "ignore").encode() if whole_characters else left


def find_repeats(docs: DataFrame, length: int = 200, keep: str = "first",
                 whole_characters: bool = False, frequent: int = FREQUENT) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches), ``text_sha256`` and ``kept_text``, the UTF-8 bytes that stay, which is null
    where the whole text stays.

    With ``keep`` "first", the passage at the smallest id and position stays; with "none",
    all its places go. ``whole_characters`` also drops what is left of characters that the
    edge of a passage cuts. Lengths are judged on the input, and overlapping matches count.
    Null texts are empty. Rows that share id and text share the outcome; null ids come
    first. Other columns are ignored.
    """
    keep_first = {"first": True, "none": False}[keep]
    with scratch_tables(docs.sparkSession) as save:
        return materialize(_repeats(docs, length, keep_first, whole_characters, frequent, save),
                           "repeats")


def _repeats(docs: DataFrame, length: int, keep_first: bool, whole_characters: bool,
             frequent: int, save: Save) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.unhex(F.md5(text)).alias("text_key"))
    slim = save(docs.select("doc_id", "text_key", F.octet_length("text").cast("long").alias(
        "n_bytes"), F.sha2("text", 256).alias("text_sha256")), "texts")

    def all_runs(batches):
        yield from to_batches(_text_runs(rows(batches), length), RUNS, 1024)
    found = save(docs.select("text_key", F.col("text").cast("binary")).mapInArrow(
        all_runs, "text_key binary, runs array<struct<run_key:long, start:long, windows:long>>"), "runs")
    single = found.select("text_key", F.inline("runs"))
    # Copies of a text give equal places, so they don't make a key repeated.
    place = F.xxhash64("text_key", "start")
    repeated = single.groupBy("run_key").agg(
        F.min(place).alias("a"), F.max(place).alias("b"), F.count(F.lit(1)).alias("runs")).filter(
        "a <> b").select("run_key", (F.col("runs") > frequent).alias("frequent"))
    hits = single.join(repeated, "run_key").groupBy("text_key").agg(
        F.collect_set(F.struct("run_key", "start", "windows", "frequent")).alias("hits"))
    texts = docs.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.first("text").alias("text"))
    touched = save(texts.join(hits, "text_key").select(
        "text_key", "first_id", F.col("text").cast("binary"), "hits"), "repeating-texts")

    def cut(batches):
        yield from to_batches((
            (key, first_id, h["run_key"], h["start"], h["windows"], h["frequent"],
             text[h["start"]:h["start"] + h["windows"] + length - 1])
            for key, first_id, text, hits in rows(batches) for h in hits), PIECES)

    def edit(batches):
        yield from to_batches((_edited(*row, whole_characters) for row in rows(batches)), EDITED, 256)
    pieces = touched.mapInArrow(cut, "text_key binary, first_id long, run_key long, start long, "
                                "windows long, frequent boolean, bytes binary")
    any_frequent = not touched.filter(F.exists("hits", lambda h: h.frequent)).isEmpty()
    spans = _repeated_spans(pieces, any_frequent, length, keep_first, save).groupBy("text_key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    edited = touched.select("text_key", "text").join(spans, "text_key").mapInArrow(
        edit, "text_key binary, n_removed long, n_spans long, kept_text binary")

    groups = slim.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    copy = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    if keep_first:
        copy &= ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    gone = lambda whole, part: F.when(copy, whole).otherwise(part)
    return slim.join(groups, "text_key").join(edited, "text_key", "left").select(
        "doc_id", "n_bytes", "text_sha256",
        gone(F.col("n_bytes"), F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        gone(F.lit(1), F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        gone(F.lit("").cast("binary"), F.col("kept_text")).alias("kept_text"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """The input's rows and columns, each text without passages that stand earlier.

    Characters cut by the edge of a passage go too. Rows that share an id and differ in
    text are told apart by their texts.
    """
    edited = find_repeats(docs, length, "first", whole_characters=True).filter("n_removed > 0").groupBy(
        "doc_id", "text_sha256").agg(F.first("kept_text").alias("kept_text"))
    same = F.col("d.doc_id").eqNullSafe(F.col("e.doc_id")) & (
        F.sha2(F.coalesce("d.text", F.lit("")), 256) == F.col("e.text_sha256"))
    text = F.when(F.col("e.text_sha256").isNull(), F.col("d.text")).otherwise(
        F.col("e.kept_text").cast("string")).alias("text")
    return docs.alias("d").join(edited.alias("e"), same, "left").select(
        *(text if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))
