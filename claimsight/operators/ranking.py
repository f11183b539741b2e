"""Distributed ranks, prefix sums, exact quantiles and top-k.

A window ordered over a whole table (or partitioned only by a two-valued label) runs in one
task. The helpers here keep every step parallel:

1. Sort the rows over range partitions, whose number follows the size of the data.
2. Total each partition: at most one row for each partition and group.
3. Prefix-sum these totals (a small window) and broadcast the offsets.
4. Run the running sum inside each partition only, and add the partition's offset.

Exact quantiles use the approximate quantile sketch only to bound a narrow value band that
must contain the wanted rank, then rank the band's distinct values exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.hashing import hash_bucket
from claimsight.session import materialize

SKETCH_ACCURACY = 10000         # rank error of the sketch is at most n / 10,000
_BITS = 12                      # hashes are counted in groups of 4,096


def running_sums(df: DataFrame, order: Sequence[Column], weights: dict[str, Column],
                 groups: Sequence[str] = ()) -> DataFrame:
    """Inclusive running sums of several weights within each group, in one pass: ``weights``
    maps each output column to its weight expression.

    Group columns must be non-null and their groups few. Rows that share a place in the order
    end up in one partition, so count them first where they may be many.
    """
    names = list(weights)
    tmp = {n: f"_w{i}" for i, n in enumerate(names)}
    weighted = df.withColumns({tmp[n]: w for n, w in weights.items()})
    # Written once: another evaluation could draw other borders between the partitions.
    ranged = materialize(weighted.repartitionByRange(*groups, *order).withColumn(
        "_part", F.spark_partition_id()), "ranged")
    totals = ranged.groupBy(*groups, "_part").agg(
        *[F.sum(tmp[n]).alias(f"_t{i}") for i, n in enumerate(names)])
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_part", *[
        F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0)).alias(f"_o{i}")
        for i in range(len(names))])
    # At most one row for each partition and group, so the broadcast is small.
    joined = ranged.join(F.broadcast(offsets), [*groups, "_part"])
    inside = Window.partitionBy(*groups, "_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumns({n: F.col(f"_o{i}") + F.sum(tmp[n]).over(inside)
                              for i, n in enumerate(names)})
    return out.drop("_part", *tmp.values(), *[f"_o{i}" for i in range(len(names))])


def rank_by_hash(df: DataFrame, hash_col: str, tiebreak: Sequence[str],
                 groups: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """1-based position of each row within its group in (hash, tiebreak) order."""
    order = [F.col(hash_col)] + [F.col(c).asc_nulls_last() for c in tiebreak]
    return running_sums(df, order, {out: F.lit(1).cast("long")}, groups)


def around_rank(hashed: DataFrame, hash_col: str, n: int,
                few: int = 10_000) -> tuple[DataFrame | None, int]:
    """The rows whose hashes lie near the n-th smallest, about ``few`` at most, and its place among
    them; no rows if there are fewer than n. Rows are counted by the leading bits of their hashes,
    never sorted or shuffled."""
    left, bits, size = int(n), 0, None
    while bits + _BITS <= 64 and (size is None or size > few):
        bits += _BITS
        counts = sorted(tuple(r) for r in hashed.groupBy(hash_bucket(hash_col, bits)).count().collect())
        for bucket, size in counts:
            if size >= left:
                break
            left -= size
        else:
            return None, left
        hashed = hashed.filter(hash_bucket(hash_col, bits) == bucket)
    return hashed, left


def prefix_by_value(df: DataFrame, value_col: str, weight_cols: Sequence[str],
                    descending: bool = False, groups: Sequence[str] = ()) -> DataFrame:
    """Inclusive running sums of ``weight_cols`` in value order within each group, named
    ``cum_<col>``. The value column must be non-null."""
    v = F.col(value_col)
    return running_sums(df, [v.desc() if descending else v.asc()],
                        {f"cum_{wc}": F.col(wc).cast("long") for wc in weight_cols}, groups)


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     band_rows: int = 1_000_000) -> dict[tuple[str, float], float | None]:
    """Exact quantiles of many columns at once, by linear interpolation as in
    :func:`exact_quantile`; null for a column without values. NaN counts as missing.

    As long as a wanted rank lies among more than ``band_rows`` values, one sketch of all columns
    narrows the range around it to a few thousandths. The values that are left are then counted
    and ranked. Rows are never shuffled by column, and two numbers per quantile reach the driver.
    """
    def value(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.when(~F.isnan(x), x)

    def total(exprs: list[Column]) -> list:
        return list(df.agg(*[e.alias(f"_{i}") for i, e in enumerate(exprs)]).first())

    wanted = [(c, q) for c in cols for q in probs]
    n = dict(zip(cols, total([F.count(value(c)) for c in cols]), strict=True))
    rank = {(c, q): math.floor(q * (n[c] - 1)) for c, q in wanted if n[c]}
    band = {k: (float("-inf"), float("inf")) for k in rank}
    below, inside = {k: 0 for k in rank}, {k: n[k[0]] for k in rank}

    def within(k: tuple[str, float]) -> Column:
        return value(k[0]).between(*[F.lit(x) for x in band[k]])

    wide = [k for k in rank if inside[k] > band_rows]
    while wide:
        sketches = []
        for k in wide:
            share, margin = (rank[k] - below[k]) / inside[k], 0.001 + 4.0 / SKETCH_ACCURACY
            sketches.append(F.percentile_approx(F.when(within(k), value(k[0])), [
                max(share - margin, 0.0), min(share + margin, 1.0)], SKETCH_ACCURACY))
        for k, (low, high) in zip(wide, total(sketches), strict=True):
            band[k] = (low, high)
        counts = total([F.count_if(value(k[0]) < band[k][0]) for k in wide]
                       + [F.count_if(within(k)) for k in wide])
        before = dict(inside)
        below |= zip(wide, counts[:len(wide)], strict=True)
        inside |= zip(wide, counts[len(wide):], strict=True)
        # A range that hardly narrows holds few, frequent values: counting them is cheap.
        wide = [k for k in wide if band_rows < inside[k] < 0.5 * before[k]]

    if not rank:
        return dict.fromkeys(wanted)
    numbered = list(rank)
    values = F.array(*[F.when(within(k), F.struct(F.lit(i).alias("i"), value(k[0]).alias("x")))
                       for i, k in enumerate(numbered)])
    counted = (df.select(F.explode(F.filter(values, lambda v: v.isNotNull())).alias("v"))
               .groupBy("v.i", "v.x").agg(F.count(F.lit(1)).alias("c")))
    upto = F.sum("c").over(Window.partitionBy("i").orderBy("x"))
    first = F.element_at(F.lit([rank[k] - below[k] for k in numbered]), F.col("i") + 1)
    ends = counted.withColumn("upto", upto).filter(
        (F.col("upto") > first) & (F.col("upto") - F.col("c") <= first + 1))
    near = {k: [] for k in numbered}
    for row in ends.orderBy("i", "x").collect():
        k = numbered[row["i"]]
        near[k] += [row["x"]] * min(2, row["upto"] - max(rank[k] - below[k], row["upto"] - row["c"]))

    def at(k: tuple[str, float]) -> float:
        low, high = near[k][0], near[k][:2][-1]
        part = k[1] * (n[k[0]] - 1) - rank[k]
        return low + part * (high - low) if part else low
    return {k: at(k) if k in rank else None for k in wanted}


def exact_quantile(df: DataFrame, value_col: str, q: float, groups: Sequence[str] = (),
                   out: str = "quantile", count_out: str = "n") -> DataFrame:
    """Exact quantile by linear interpolation between neighbouring ranks, per group.

    With n non-null values sorted ascending and h = q (n - 1), the result is
    x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]). Groups with no values are
    absent; without group columns there is always one row, null when there are no values.
    One row per group: group columns, ``count_out`` and ``out``.

    A sketch pass bounds a band [lo, hi] around rank h (its rank error is at most
    n / 10,000; the band adds a margin of 0.14% of n). Values inside the band are counted
    per distinct value, and just that small table is ranked. Of the values on either side
    only their number and the one nearest to the band are kept. If the band ever missed the rank the query fails rather than answer
    wrongly.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must lie in [0, 1]")
    groups = list(groups)
    vals = df.select(*groups, F.col(value_col).cast("double").alias("_x")).filter(
        F.col("_x").isNotNull() & ~F.isnan("_x"))
    margin = 0.001 + 4.0 / SKETCH_ACCURACY
    stats = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_x", max(q - margin, 0.0), SKETCH_ACCURACY).alias("_lo"),
        F.percentile_approx("_x", min(q + margin, 1.0), SKETCH_ACCURACY).alias("_hi"),
    )
    if q - margin <= 0.0:
        stats = stats.withColumn("_lo", F.lit(float("-inf")))
    if q + margin >= 1.0:
        stats = stats.withColumn("_hi", F.lit(float("inf")))
    if groups:
        # Null-safe on the group keys, so a null group gets its quantile like any other.
        st = stats.select(*[F.col(g).alias(f"_g_{g}") for g in groups], "_n", "_lo", "_hi")
        cond = None
        for g in groups:
            c = vals[g].eqNullSafe(st[f"_g_{g}"])
            cond = c if cond is None else cond & c
        joined = vals.join(st, cond).drop(*[f"_g_{g}" for g in groups])
    else:
        # One statistics row: attach it as a scalar subquery, evaluated once.
        one = stats.select(F.struct("_n", "_lo", "_hi").alias("_s")).scalar()
        joined = vals.withColumn("_s", one).select(
            "*", "_s._n", "_s._lo", "_s._hi").drop("_s")
    side = (F.when(F.col("_x") < F.col("_lo"), F.lit(0))
             .when(F.col("_x") > F.col("_hi"), F.lit(2)).otherwise(F.lit(1)))
    banded = (joined.withColumn("_side", side)
                    .withColumn("_bx", F.when(F.col("_side") == 1, F.col("_x")))
                    .groupBy(*groups, "_n", "_side", "_bx")
                    .agg(F.count(F.lit(1)).alias("_c"), F.min("_x").alias("_least"),
                         F.max("_x").alias("_most")))
    w = Window.partitionBy(*groups).orderBy("_side", "_bx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = banded.withColumn("_cum", F.sum("_c").over(w))
    h = F.lit(float(q)) * (F.col("_n") - 1)
    r1 = F.floor(h) + 1                        # 1-based rank of x[floor h]
    r2 = F.least(r1 + 1, F.col("_n"))          # 1-based rank of x[floor h + 1]
    ranked = ranked.withColumn("_before", F.col("_cum") - F.col("_c"))
    hit1 = (F.col("_before") < r1) & (r1 <= F.col("_cum"))
    hit2 = (F.col("_before") < r2) & (r2 <= F.col("_cum"))
    # Beside the band, only the neighbour next to it has a known value.
    def value_at(rank: Column) -> Column:
        return (F.when(F.col("_side") == 1, F.col("_bx"))
                 .when((F.col("_side") == 0) & (rank == F.col("_cum")), F.col("_most"))
                 .when((F.col("_side") == 2) & (rank == F.col("_before") + 1), F.col("_least")))
    # Grouped on the window's own partitioning (the group keys), so no further shuffle.
    picked = ranked.groupBy(*groups).agg(
        F.max("_n").alias("_n"),
        F.max(F.when(hit1, value_at(r1))).alias("_x1"),
        F.max(F.when(hit2, value_at(r2))).alias("_x2"),
    )
    frac = h - F.floor(h)
    value = F.col("_x1") + frac * (F.col("_x2") - F.col("_x1"))
    checked = F.when(F.col("_n").isNull() | value.isNotNull(), value).otherwise(
        F.raise_error(F.lit("exact_quantile: rank fell outside the sketch band")))
    return picked.select(*groups, F.coalesce("_n", F.lit(0)).alias(count_out), checked.alias(out))


def sort_by(df: DataFrame, col: str, descending: bool = True,
            tiebreak: Sequence[str] = ()) -> DataFrame:
    """Sort on one column (nulls last), then the tie-break columns ascending."""
    c = F.col(col)
    key = c.desc_nulls_last() if descending else c.asc_nulls_last()
    return df.orderBy(key, *[F.col(t).asc_nulls_last() for t in tiebreak])


def top_k(df: DataFrame, by: str, k: int, descending: bool = True,
          tiebreak: Sequence[str] = (), rank_col: str | None = "rank") -> DataFrame:
    """The first k rows in (by, tiebreak) order, numbered from 1 in ``rank_col``.

    Planned as a take-ordered projection: each task keeps its own k best rows.
    """
    c = F.col(by)
    key = c.desc_nulls_last() if descending else c.asc_nulls_last()
    order = [key] + [F.col(t).asc_nulls_last() for t in tiebreak]
    best = df.orderBy(*order).limit(int(k))
    if rank_col is None:
        return best
    # At most k rows remain, so this single-partition numbering is bounded.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def arg_max(df: DataFrame, by: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The single leading row."""
    return top_k(df, by, 1, True, tiebreak, rank_col=None)


def every_nth(df: DataFrame, position_col: str, n: int = 10, start: int = 0) -> DataFrame:
    """Rows whose position (counted from ``start``) is a multiple of n."""
    return df.filter(((F.col(position_col) - F.lit(start)) % F.lit(int(n))) == 0)


def rank_rows(df: DataFrame, by: str, k: int, descending: bool = True,
              tiebreak: Sequence[str] = ()) -> DataFrame:
    """The top k rows numbered from 1 in ``rank`` (see :func:`top_k`)."""
    return top_k(df, by, k, descending, tiebreak, rank_col="rank")
