"""N-gram Jaccard join: documents whose sets of word n-grams (shingles) overlap enough.

Two documents link when 100 * intersection >= percent * union. Sets are sorted by one
global order, rarest shingles first, so two similar sets must share shingles near their
front. The search is exact:

* Equal sets are one node. Counts of all shingles, kept in a fixed number of buckets, give
  the order; only its quality depends on the counts, never the result.
* Adaptive prefixes: with one more shingle in its prefix a document may demand one more
  shared shingle. Each document takes the length with the least estimated cost of reading
  candidates and verifying them.
* First every document is compared with one neighbour per shared shingle, the one nearest
  to the front, which joins large groups of near copies without pairing their members.
* Then all candidates from different groups are compared: they share the demanded number
  of prefix shingles, at positions that leave enough room for the overlap, and a 256-bit
  parity sketch doesn't rule them out.
* Long sets that share a template have many such candidates, and 256 bits say little about
  them. So each set also has a sketch that grows with it. Only what passes that one too is
  verified on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.batches import id_and_text, rows, to_batches
from claimsight.llm.components import connected_components
from claimsight.llm.scratch import Save, scratch_tables
from claimsight.llm.word_hashes import Words, in_parts, mix
from claimsight.session import materialize

BUCKETS = 1 << 18  # of the shingle counts, which go to every task: 1 MB
LONGEST_DEMAND = 4
VERIFY_COST = 20.0  # of a candidate, in prefix entries read
CLASS_STEP = 1.08  # sizes are joined in classes this factor apart
PARITY_WORDS = 4

SIGNATURE = pa.schema([
    ("doc_id", pa.int64()), ("size", pa.int64()), ("key_high", pa.int64()), ("key_low", pa.int64()),
    ("demand", pa.int64()), ("parity", pa.list_(pa.int64())), ("prefix", pa.list_(pa.int64())),
    ("sketch", pa.binary())])

LINK = pa.schema([("x", pa.int64()), ("y", pa.int64())])


def shingle_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text, sorted; a shorter text is one n-gram."""
    words = Words(texts, fold_case=True)
    hashes, first = words.sequences(n)
    cuts = np.searchsorted(first, words.bounds)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    lengths = np.diff(words.bounds)
    for length in range(1, n):
        whole = np.flatnonzero(lengths == length)
        if len(whole):
            hashes, first = words.sequences(length)
            for i in whole:
                sets[i] = hashes[np.searchsorted(first, words.bounds[i])][None]
    return sets


def _shingles(docs: DataFrame, n: int, row, schema: str, arrow: pa.Schema) -> DataFrame:
    """``row(doc_id, set)`` for every document."""
    def task(batches):
        def found():
            for part in in_parts(rows(batches)):
                ids, texts = zip(*part, strict=True)
                yield from map(row, ids, shingle_sets(list(texts), n))
        yield from to_batches(found(), arrow, 1024)
    return docs.mapInArrow(task, schema)


def bucket_counts(docs: DataFrame, n: int) -> np.ndarray:
    """How many documents hold the shingles of each hash bucket."""
    def task(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for part in in_parts(rows(batches)):
            for shingles in shingle_sets([text for _, text in part], n):
                np.add.at(counts, (shingles & np.uint64(BUCKETS - 1)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])],
                                         names=["bucket", "documents"])
    summed = docs.mapInArrow(task, "bucket long, documents long").groupBy("bucket").agg(
        F.sum("documents").alias("documents")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[summed["bucket"]] = summed["documents"]
    return counts


def least_overlap(a, b, percent: int):
    """The smallest intersection with which sets of these sizes link."""
    return -(-percent * (a + b) // (100 + percent))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each of 2 to 4 bits per shingle, whether an odd number of shingles falls on it."""
    bits = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    counts = np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """How many shingles at least stand in only one of two sets, by their sketches.

    Each such shingle changes one bit. The longer sketch is folded to the shorter's length.
    """
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int.from_bytes((x ^ y).tobytes()).bit_count()


def signature(doc_id: int | None, shingles: np.ndarray, counts: np.ndarray, usual: float,
              percent: int) -> tuple:
    """The set's size and 128-bit key, its demand, short parity sketch, prefix and full sketch."""
    size = len(shingles)
    if not size:
        return doc_id, 0, 0, 0, 0, [0] * PARITY_WORDS, [], b""
    common = counts[(shingles & np.uint64(BUCKETS - 1)).astype(np.int64)]
    order = np.argsort((np.minimum(common, (1 << 24) - 1).astype(np.uint64) << np.uint64(40))
                       | (shingles >> np.uint64(24)), kind="stable")
    overlap = -(-percent * size // 100)
    demands = np.arange(1, min(LONGEST_DEMAND, overlap) + 1)
    lengths = size - overlap + demands
    read = np.cumsum(np.maximum(common[order[:lengths[-1]]] - usual, 1.0))[lengths - 1]
    best = int(np.argmin(read * (1 + VERIFY_COST / demands)))
    scrambled = mix(shingles)
    bits = np.bincount((scrambled & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64),
                       minlength=64 * PARITY_WORDS) & 1
    parity = np.packbits(bits.astype(np.uint8)).view(np.int64)
    keys = np.array([shingles.sum(), scrambled.sum()], np.uint64).view(np.int64)
    return (doc_id, size, int(keys[0]), int(keys[1]), int(demands[best]), parity,
            shingles[order[:lengths[best]]].view(np.int64), parity_sketch(shingles))


def _overlap(a: str, b: str, percent: int) -> Column:
    return F.expr(f"({percent} * ({a} + {b}) + {99 + percent}) div {100 + percent}")


def _not_ruled_out(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs of ids in ``x`` and ``y`` whose sketches leave room for the overlap they need."""
    of = lambda side: nodes.select(F.col("node").alias(side), *_ordered(["size", "sketch"], side))

    def task(batches):
        yield from to_batches(
            ((x, y) for x, y, size, other, a, b in rows(batches)
             if least_difference(a, b) <= size + other - 2 * least_overlap(size, other, percent)), LINK)
    return pairs.join(of("x"), "x").join(of("y"), "y").select(
        "x", "y", "x_size", "y_size", "x_sketch", "y_sketch").mapInArrow(task, "x long, y long")


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, n: int, percent: int,
              save: Save) -> DataFrame:
    """The pairs of ids in ``x`` and ``y`` whose full sets link.

    Texts travel to their partners, not sets: a set takes several times its text's bytes.
    """
    pairs = save(_not_ruled_out(pairs.select("x", "y").distinct(), nodes, percent), "candidates")
    ids = save(pairs.select(F.explode(F.array("x", "y")).alias("doc_id")).distinct(), "ids")
    texts = save(docs.join(ids, "doc_id", "left_semi"), "candidate-texts")
    of = lambda side: texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text"))

    def task(batches):
        def linked():
            for part in in_parts(rows(batches)):
                xs, ys, x_texts, y_texts = zip(*part, strict=True)
                sets = shingle_sets([*x_texts, *y_texts], n)
                for x, y, a, b in zip(xs, ys, sets, sets[len(xs):], strict=False):
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    if 100 * shared >= percent * (len(a) + len(b) - shared):
                        yield x, y
        yield from to_batches(linked(), LINK)
    return pairs.join(of("x"), "x").join(of("y"), "y").select(
        "x", "y", "x_text", "y_text").mapInArrow(task, "x long, y long")


def _blocks(nodes: DataFrame, percent: int, save: Save) -> tuple[DataFrame, DataFrame]:
    """Prefix entries that two nodes or more share, as each pair's larger and smaller set.

    Both have a row per shingle and class of sizes. The smaller set stands in its own
    class; the larger one looks into the classes of all sizes that it may link with. An
    entry is left out where its position rules out every partner in the class.
    """
    entries = nodes.select("node", F.posexplode("prefix").alias("position", "shingle"))
    shared = entries.groupBy("shingle").count().filter("count > 1")
    held = save(entries.join(shared.select("shingle"), "shingle", "left_semi").join(
        nodes.select("node", "size", "demand"), "node"), "shared-entries")
    class_of = lambda size: F.floor(F.log(size) / F.lit(np.log(CLASS_STEP))).cast("long")
    room = lambda partner: (F.col("size") - _overlap("size", partner, percent)
                            + F.col("demand") - 1)
    smaller = held.withColumn("class", class_of(F.col("size"))).filter(
        F.col("position") <= room("size"))
    least = F.expr(f"({percent} * size + 99) div 100")
    larger = held.withColumn("class", F.explode(F.sequence(class_of(least), class_of(F.col("size")))))
    larger = larger.withColumn("least_partner", F.greatest(
        least, F.floor(F.pow(F.lit(CLASS_STEP), F.col("class"))).cast("long"))).filter(
        F.col("position") <= room("least_partner"))
    return larger.drop("least_partner"), smaller


def _between_groups(x: DataFrame, y: DataFrame, block: list[str]) -> DataFrame:
    """The rows of ``x`` and ``y`` of the same block and of different groups, side by side.

    Members of a block's largest group only meet the others. So a large group of near copies isn't
    paired with itself where a few outsiders share its shingles.
    """
    largest = y.groupBy(*block, "y_group").count().groupBy(*block).agg(
        F.max_by("y_group", "count").alias("largest"))
    x, y = x.join(largest, block), y.join(largest, block)
    inside = lambda group: F.col(group) == F.col("largest")
    meets = F.when(inside("x_group"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    return x.withColumn("inside", F.explode(meets)).drop("largest").join(
        y.withColumn("inside", inside("y_group")).drop("largest"), [*block, "inside"]).filter(
        "x_group <> y_group")


def _may_link(percent: int) -> Column:
    """Whether sizes and parity sketches leave room for the overlap that x and y need.

    Sketches differ in one bit at most for each shingle that only one of the sets holds.
    """
    overlap = _overlap("x_size", "y_size", percent)
    differ = sum((F.bit_count(F.get("x_parity", i).bitwiseXOR(F.get("y_parity", i)))
                  for i in range(PARITY_WORDS)), F.lit(0))
    return ((overlap <= F.least("x_size", "y_size"))
            & (differ <= F.col("x_size") + F.col("y_size") - 2 * overlap))


def _ordered(columns: list[str], side: str) -> list[Column]:
    return [F.col(c).alias(f"{side}_{c}") for c in columns]


def link_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` (its set's size) and
    ``component_id``, the smallest id that links lead to, itself included.

    Words are runs between ASCII white space with A-Z in lower case. A text of fewer than
    ``n`` words is one shingle. A text without words, or null, links with nothing; so does
    a row without an id, whose component is null. Rows that share an id count as one
    document with several texts. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as save:
        return materialize(_components(id_and_text(docs), n, percent, save), "link-components")


def _components(texts: DataFrame, n: int, percent: int, save: Save) -> DataFrame:
    counts = bucket_counts(texts, n)
    usual = float(np.median(counts))
    signatures = save(_shingles(
        texts, n, lambda i, s: signature(i, s, counts, usual, percent),
        "doc_id long, size long, key_high long, key_low long, demand long, "
        "parity array<long>, prefix array<long>, sketch binary", SIGNATURE), "signatures")
    linkable = signatures.filter("size > 0 and doc_id is not null")
    key = ["key_high", "key_low"]
    nodes = save(linkable.groupBy(*key).agg(
        F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in
                                         ("size", "demand", "parity", "prefix", "sketch"))), "sets")

    larger, smaller = _blocks(nodes, percent, save)
    block = ["shingle", "class"]
    front = smaller.groupBy(*block).agg(F.min_by("node", "position").alias("y"))
    near = larger.join(front, block).filter("node <> y").select(F.col("node").alias("x"), "y").distinct()
    sketch = lambda side: nodes.select(F.col("node").alias(side), *_ordered(["size", "parity"], side))
    near = near.join(sketch("x"), "x").join(sketch("y"), "y").filter(_may_link(percent))
    links = _verified(near, nodes, texts, n, percent, save)
    links = save(links, "near-links")
    groups = connected_components(links, save)

    grouped = save(nodes.select("node", "parity").join(groups, "node", "left").select(
        "node", "parity", F.coalesce("component", "node").alias("group")), "grouped")
    larger, smaller = (side.join(grouped, "node") for side in (larger, smaller))
    mixed = larger.select(*block, "group").unionByName(smaller.select(*block, "group")).groupBy(
        *block).agg(F.min("group").alias("a"), F.max("group").alias("b")).filter("a <> b").select(*block)
    fields = ["node", "size", "demand", "position", "parity", "group"]
    x = larger.join(mixed, block, "left_semi").select(*block, *_ordered(fields, "x"))
    y = save(smaller.join(mixed, block, "left_semi").select(*block, *_ordered(fields, "y")), "mixed")
    overlap, demand = _overlap("x_size", "y_size", percent), F.least("x_demand", "y_demand")
    candidates = _between_groups(x, y, block).filter(
        ((F.col("x_size") > F.col("y_size"))
         | ((F.col("x_size") == F.col("y_size")) & (F.col("x_node") > F.col("y_node"))))
        & (F.col("x_position") <= F.col("x_size") - overlap + demand - 1)
        & (F.col("y_position") <= F.col("y_size") - overlap + demand - 1)
        & _may_link(percent))
    enough = candidates.groupBy(F.col("x_node").alias("x"), F.col("y_node").alias("y")).agg(
        F.count(F.lit(1)).alias("shared"), F.max(demand).alias("demand")).filter("shared >= demand")
    further = _verified(enough, nodes, texts, n, percent, save)
    components = connected_components(links.unionByName(further), save)

    found = linkable.select("doc_id", "size", *key).join(nodes.select(*key, "node"), key).join(
        components, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.coalesce("component", "node").alias("component_id"))
    alone = signatures.filter("size = 0 or doc_id is null").select(
        "doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return found.unionByName(alone)
