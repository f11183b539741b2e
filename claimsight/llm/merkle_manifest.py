"""Merkle manifest of a dataset: one digest vouches for every row, and each row has a proof.

The rows of a group (such as a language) are the leaves of one tree, in the order of an id. Two
neighbours at a time become the digest of both, and a last one without a partner the digest of
itself alone, until one digest is left: the group's subroot. The subroots, in the order of their
groups, make up one more tree in the same way, and its top is the root of the dataset.

Nodes are worked off in the order of their labels (level, place), which puts children before
parents. A priority queue ordered by label carries each digest forward to its parent. Sweeping
back from the top, the same links carry to each child what its parent's proof consists of. A
task does this for subtrees of a limited height. Between subtrees, the sorted shuffle and
the saved tables of Spark are the queue, so it may be far larger than memory.
"""

from __future__ import annotations

import hashlib
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.llm.scratch import Save, scratch_tables
from claimsight.session import materialize

HEIGHT = 12                             # a task works on 2 ** 12 nodes and their parents
_STEP = pa.struct([("digest", pa.string()), ("before", pa.bool_())])
_STEPS = "array<struct<digest:string,before:boolean>>"
_NODE = "key string, size long, position long, digest string"


def record_digest(*values: Column) -> Column:
    """SHA-256 (lower-case hex) of a row's values: ``-`` for null, else the number of UTF-8
    bytes, a colon and the value, so no two different rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its proof; equal to the true root for a true leaf."""
    def up(node: Column, step: Column) -> Column:
        left = F.when(step["before"], step["digest"]).otherwise("")
        right = F.when(~step["before"], step["digest"]).otherwise("")
        return F.sha2(F.concat(left, node, right), 256)
    return F.aggregate(siblings, leaf, up)


def prove(leaves: DataFrame, leaf: str = "leaf", group: str = "lang",
          order: str = "doc_id", height: int = HEIGHT) -> DataFrame:
    """The given rows and columns with ``subroot``, ``root`` and ``siblings``.

    ``siblings`` is the proof, from the leaf up: the digest next to the row's own at each level
    and whether it stands ``before`` it; both are null where a node has no partner. Nulls are the
    first group and the first id. Rows that share an id are ordered by their digest. Columns
    named like the three new ones are replaced. An empty table gives an empty result.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "siblings")]
    rows = leaves.select(F.struct(*kept).alias("row"), F.col(leaf).alias("digest"),
                         F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")),
                                    F.lit("")).alias("key"), F.col(order).alias("order"))
    with scratch_tables(leaves.sparkSession) as save:
        trees = _subtrees(_numbered(rows, save), height, save)
        subroots = trees[-1].select(F.lit("").alias("key"), F.col("key").alias("order"), "digest")
        forest = _subtrees(_numbered(subroots, save), height, save)
        top = forest[-1].select("key", "position", F.lit("").alias("subroot"),
                                F.col("digest").alias("root"), F.lit([]).cast(_STEPS).alias("siblings"))
        groups = _proofs(forest, top, height, save).select(
            F.col("order").alias("key"), F.lit(0).cast("long").alias("position"),
            F.col("digest").alias("subroot"), "root", "siblings")
        found = _proofs(trees, groups, height, save)
        return materialize(found.select("row.*", "subroot", "root", "siblings"), "manifest")


def _numbered(rows: DataFrame, save: Save) -> DataFrame:
    """Adds each row's ``position`` within its key, and the key's ``size``.

    Rows are sorted over all partitions; the few counts of each partition then say where a key
    goes on in the next one. No key has to fit into a task.
    """
    columns = ["key", "order", "digest"]
    ordered = save(rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
                   .withColumn("line", F.monotonically_increasing_id()), "sorted-leaves")
    ordered = ordered.withColumn("part", F.shiftright("line", 33))
    parts = ordered.groupBy("key", "part").agg(F.min("line").alias("first"),
                                               F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("key")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = save(parts.select("key", "part", F.sum("rows").over(whole).alias("size"), (
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift")), "parts")
    return ordered.join(parts, ["key", "part"]).withColumn(
        "position", F.col("line") + F.col("shift")).drop("line", "part", "shift")


def _subtrees(leaves: DataFrame, height: int, save: Save) -> list[DataFrame]:
    """The leaves, then the tops of their subtrees, and so on up to one node for each key."""
    def top(nodes: pa.Table) -> pa.Table:
        return _top(height, nodes)

    bands = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while len(bands) == 1 or largest > 1:
        nodes = bands[-1].select("key", "size", "position", "digest")
        tops = nodes.groupBy("key", _subtree(height)).applyInArrow(top, _NODE)
        bands.append(save(tops, "subtrees"))
        largest = -(-largest // 2 ** height)
    return bands


def _subtree(height: int) -> Column:
    return F.shiftright("position", height).alias("subtree")


def _proofs(bands: list[DataFrame], tops: DataFrame, height: int, save: Save) -> DataFrame:
    """Hand the proofs of the top nodes down to the leaves, one band of subtrees at a time."""
    def hand_down(nodes: pa.Table, tops: pa.Table) -> pa.Table:
        return _hand_down(height, nodes, tops)

    for level in range(len(bands) - 2, -1, -1):
        nodes = bands[level]
        known = nodes.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"),
                             F.lit([]).cast(_STEPS).alias("siblings")).schema
        tops = tops.select("key", "position", "subroot", "root", "siblings")
        handed = nodes.groupBy("key", _subtree(height)).cogroup(
            tops.groupBy("key", "position")).applyInArrow(hand_down, known)
        tops = handed if level == 0 else save(handed, "proofs")
    return tops


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climb(digests: list[str], size: int, height: int) -> list[tuple[tuple[int, int], list[str]]]:
    """Every node of a subtree by label, each with the digests that it received."""
    levels = min(height, (size - 1).bit_length())
    queue = [(0, place, place, digest) for place, digest in enumerate(digests)]
    heapify(queue)
    nodes = []
    while queue:
        level, place, _, digest = heappop(queue)
        received = [digest]
        while queue and queue[0][:2] == (level, place):
            received.append(heappop(queue)[3])
        nodes.append(((level, place), received))
        if level < levels:
            value = _digest(*received) if level else digest
            heappush(queue, (level + 1, place // 2, place, value))
    return nodes


def _value(node: tuple[tuple[int, int], list[str]]) -> str:
    (level, _), received = node
    return _digest(*received) if level else received[0]


def _top(height: int, nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("position")
    size, position = nodes["size"][0].as_py(), nodes["position"][0].as_py()
    top = _value(_climb(nodes["digest"].to_pylist(), size, height)[-1])
    return pa.table({"key": nodes["key"][:1], "size": [-(-size // 2 ** height)],
                     "position": [position >> height], "digest": [top]})


def _hand_down(height: int, nodes: pa.Table, tops: pa.Table) -> pa.Table:
    """Sweep back from the top of a subtree: a child's proof is its sibling, then its parent's."""
    nodes = nodes.sort_by("position")
    climbed = _climb(nodes["digest"].to_pylist(), nodes["size"][0].as_py(), height)
    proofs = {climbed[-1][0]: tops["siblings"][0].as_py()}
    for (level, place), received in reversed(climbed):
        if not level:
            break
        above = proofs.pop((level, place))
        for i in range(len(received)):
            other = received[1 - i] if len(received) == 2 else None
            step = {"digest": other, "before": bool(i) if other else None}
            proofs[level - 1, 2 * place + i] = [step, *above]
    siblings = pa.array([proofs[0, i] for i in range(nodes.num_rows)], pa.list_(_STEP))
    same = [pa.array([tops[c][0].as_py()] * nodes.num_rows, pa.string()) for c in ("subroot", "root")]
    return nodes.append_column("subroot", same[0]).append_column("root", same[1]).append_column(
        "siblings", siblings)
