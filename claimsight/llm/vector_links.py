"""Near copies among embeddings: all pairs of one label whose cosine reaches a limit.

Unit vectors with a cosine of at least c lie at a squared distance of at most 2 - 2c. A fixed
random rotation spreads that distance evenly over the dimensions, which are then split into
blocks. At least one block of such a pair has no more than its proportional share of the
distance (pigeonholes), so a range join of each block finds every pair:

* A grid over the first few dimensions of a block puts each vector into its own cell, and also
  into the neighbouring cells that its range reaches. More data makes for more dimensions.
* Within a cell, the distances in the block choose the candidates, whose cosine is then
  verified in double precision from the whole vectors.
* Cells with very many vectors (large groups of near copies) are split into squares of limited
  size, so no task ever holds a whole group, and no pair leaves its task: only sums for each
  vector and the few links that hold its group together do.

A pair is counted in the one block where it is closest for the block's share. Equal vectors are
merged first and count with their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.components import connected_components
from claimsight.llm.scratch import scratch_tables
from claimsight.session import materialize

BLOCK_DIMENSIONS = 16                   # fewer make for more blocks, so more copies of a vector
CELL_ROWS = 32_768                      # vectors on either side of a comparison
_PAIRS_AT_ONCE = 1 << 16
_FOUND = pa.schema([("node", pa.int64()), ("linked", pa.int64()), ("other", pa.int64())])


class Blocks:
    """The rotation of vectors of one length, its blocks and their shares of the distance."""

    def __init__(self, dimensions: int, cosine: float):
        gauss = np.random.default_rng(dimensions).standard_normal((dimensions, dimensions))
        self.rotation = np.linalg.qr(gauss)[0]
        self.starts = np.arange(0, dimensions, BLOCK_DIMENSIONS)
        self.widths = np.diff(np.append(self.starts, dimensions))
        # A little more than exact, so rounding loses no pair.
        self.shares = (2 - 2 * cosine + 1e-9) * self.widths / dimensions

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Unit vectors in the new axes."""
        largest = np.abs(vectors).max(axis=1, keepdims=True)      # no square overflows
        scaled = vectors.astype(np.float64) / largest
        return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)) @ self.rotation

    def nearest(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The block in which each pair is closest for its share."""
        return np.argmin(np.add.reduceat((a - b) ** 2, self.starts, axis=1) / self.shares, axis=1)

    def cells(self, rotated: np.ndarray, block: int, splits: int) -> Iterator[tuple]:
        """(row, cell, whether it is the row's own) for all cells that a row's range reaches."""
        share, first = self.shares[block], self.starts[block]
        side = 4 * math.sqrt(share)
        row = np.arange(len(rotated))
        cell, left, own = np.zeros(len(row), np.int64), np.full(len(row), share), np.ones(len(row), bool)
        for d in range(min(splits, self.widths[block])):
            place = rotated[row, first + d] / side
            home = np.floor(place)
            parts = []
            for step, gap in ((0, 0.0), (-1, place - home), (1, home + 1 - place)):
                rest = left - (gap * side) ** 2
                reached = rest >= 0 if step else np.ones(len(row), bool)
                at = cell * 1_000_003 + home.astype(np.int64) + step
                parts.append((row[reached], at[reached], rest[reached], (own & (step == 0))[reached]))
            row, cell, left, own = (np.concatenate(p) for p in zip(*parts, strict=True))
        return row, cell, own


def _join(a: np.ndarray, b: np.ndarray, block: int, blocks: Blocks, cosine: float) -> Iterator[tuple]:
    """Row numbers (in a, in b) of the pairs that belong to this block, some at a time."""
    part = slice(blocks.starts[block], blocks.starts[block] + blocks.widths[block])
    x, y = np.ascontiguousarray(a[:, part]), np.ascontiguousarray(b[:, part])
    x2, y2 = np.einsum("ij,ij->i", x, x), np.einsum("ij,ij->i", y, y)
    most = blocks.shares[block] + 1e-9
    rows = max(1, (1 << 21) // max(1, len(b)))
    for start in range(0, len(a), rows):
        end = start + rows
        near = x2[start:end, None] + y2 - 2 * (x[start:end] @ y.T) <= most
        i, j = np.nonzero(near)
        for k in range(0, len(i), _PAIRS_AT_ONCE):
            p, q = i[k:k + _PAIRS_AT_ONCE] + start, j[k:k + _PAIRS_AT_ONCE]
            u, v = a[p], b[q]
            true = np.einsum("ij,ij->i", u, v) >= cosine
            true[true] = blocks.nearest(u[true], v[true]) == block
            yield p[true], q[true]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of the pairs (a, b) in ``root``, where each row points to its group."""
    while True:
        x, y = root[a], root[b]
        open_ = x != y
        if not open_.any():
            return
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _spread(batches: Iterator[pa.RecordBatch], cosine: float, splits: int) -> Iterator[pa.RecordBatch]:
    """Each vector once for every cell of every block that its range reaches."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            lengths = np.array([len(v) for v in part["components"]])
            for length in np.unique(lengths):
                chosen = part.filter(pa.array(lengths == length))
                values = chosen["components"].flatten().to_numpy().reshape(-1, length)
                packed, blocks = pa.array([v.tobytes() for v in values], pa.binary()), Blocks(length, cosine)
                rotated = blocks.rotate(values)
                for block in range(len(blocks.starts)):
                    row, cell, own = blocks.cells(rotated, block, splits)
                    same = [pa.array(np.full(len(row), v, np.int32)) for v in (length, block)]
                    yield pa.RecordBatch.from_arrays(
                        [*(chosen[c].take(pa.array(row)) for c in ("node", "copies", "label")),
                         packed.take(pa.array(row)), *same, pa.array(cell), pa.array(own)],
                        ["node", "copies", "label", "vector", "length", "block", "cell", "home"])


def _squares(cells: DataFrame, full: DataFrame, keys: list[str], cell_rows: int) -> DataFrame:
    """Deals each over-full cell out to squares (x, y): part x of those at home there meets part
    y of all vectors in it."""
    parts = F.ceil(F.coalesce("count", F.lit(1)) / cell_rows).cast("int")
    dealt = cells.join(full, keys, "left").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    dealt = dealt.withColumn("t", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    same = F.col("t") == F.col("part")
    roles = F.array(
        F.struct(F.col("part").alias("x"), F.col("t").alias("y"), F.col("home").alias("host"),
                 same.alias("guest")),
        F.struct(F.col("t").alias("x"), F.col("part").alias("y"), F.lit(False).alias("host"),
                 (~same).alias("guest")))
    return dealt.withColumn("role", F.explode(roles)).filter("role.host or role.guest").select(
        *keys, "node", "copies", "vector", "role.*")


def _links(cell: pa.Table, cosine: float, kind: type) -> pa.Table:
    """For each vector at home in the cell: copies linked to it here, and a link to its group."""
    node, copies = cell["node"].to_numpy(), cell["copies"].to_numpy()
    length, block = cell["length"][0].as_py(), cell["block"][0].as_py()
    host, guest = (np.flatnonzero(cell[c].to_numpy()) for c in ("host", "guest"))
    linked, root = np.zeros(len(node), np.int64), np.arange(len(node))
    if len(host) and len(node) > 1:
        values = np.frombuffer(b"".join(cell["vector"].to_pylist()), kind).reshape(-1, length)
        blocks = Blocks(length, cosine)
        rotated = blocks.rotate(values)
        for i, j in _join(rotated[host], rotated[guest], block, blocks, cosine):
            i, j = host[i], guest[j]
            other = node[i] != node[j]
            i, j = i[other], j[other]
            linked += np.bincount(i, copies[j], len(node)).astype(np.int64)
            _merge(root, i, j)
    told = np.flatnonzero((linked > 0) | (root != np.arange(len(node))))
    return pa.table([node[told], linked[told], node[root[told]]], schema=_FOUND)


def link_vectors(vectors: DataFrame, cosine: float = 0.98, id_column: str = "vec_id",
                 vector: str = "embedding", label: str = "label",
                 cell_rows: int = CELL_ROWS) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors of its label with at least this
    cosine), ``component_id`` (smallest id reachable by links) and ``kept`` (that is its own).

    Vectors that are null, zero or hold null or non-finite components, and those without a label
    or an id, link with nothing. Only vectors of the same length are compared. Repeated rows count
    as vectors of their own. Other columns are ignored; an empty table gives an empty result.
    """
    single = vectors.schema[vector].dataType.elementType.typeName() == "float"
    kind, values = (np.float32, F.col(vector)) if single else (
        np.float64, F.col(vector).cast("array<double>"))
    sound = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
                     ) & F.exists(values, lambda x: x != 0)
    usable = F.col(id_column).isNotNull() & F.col(label).isNotNull() & sound
    keys = ["label", "length", "block", "cell"]

    def links(cell: pa.Table) -> pa.Table:
        return _links(cell, cosine, kind)

    with scratch_tables(vectors.sparkSession) as save:
        rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(label).cast("string").alias(
            "label"), F.when(usable, values).alias("components"))
        # 128 bits tell the vectors apart.
        code = F.concat(F.hex(F.xxhash64("components")), F.lit(" "),
                        F.hex(F.xxhash64(F.lit(1), "components")))
        coded = save(rows.withColumn("code", F.when(F.col("components").isNotNull(), code)), "vectors")
        distinct = save(coded.filter("code is not null").groupBy("label", "code").agg(
            F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
            F.first("components").alias("components")), "distinct-vectors")
        most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 1
        splits = max(0, math.ceil(math.log2(most / cell_rows)))

        cells = distinct.select("node", "copies", "label", "components").mapInArrow(
            lambda batches: _spread(batches, cosine, splits), "node long, copies long, label string, "
            "vector binary, length int, block int, cell long, home boolean")
        full = save(cells.groupBy(*keys).count().filter(F.col("count") > cell_rows), "full-cells")
        found = save(_squares(cells, full, keys, cell_rows).groupBy(*keys, "x", "y").applyInArrow(
            links, "node long, linked long, other long"), "links")

        groups = connected_components(found.select("node", "other").filter("node <> other"), save)
        sums = found.groupBy("node").agg(F.sum("linked").alias("linked"))
        nodes = distinct.select("label", "code", "node", "copies").join(sums, "node", "left").join(
            groups, "node", "left").select("label", "code", (
                F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"))
        linked = coded.select("vec_id", "label", "code").join(nodes, ["label", "code"], "left")
        return materialize(linked.select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
            "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))), "vector-links")
