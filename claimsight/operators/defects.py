"""Reproducible defect injection and sampling, to stress a cleaning job at any scale.

Every random choice is a seeded hash of the row key (see
:mod:`claimsight.functions.hashing`), so a rerun, another partitioning or another cluster
picks the same rows and values. "Choose n rows" means: the n rows with the smallest
(hash, key). Counting hashes by their leading bits finds the last of these rows, whatever n is;
whether a row is chosen is then a plain comparison with it, without a join or a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.functions.dates import date_text, shift_days, strict_date
from claimsight.functions.hashing import seeded_hash, seeded_uniform
from claimsight.operators.joins import append_rows
from claimsight.operators.ranking import around_rank, rank_by_hash

_FEW = 10_000                           # so many rows are sorted to find the last one


def chosen(df: DataFrame, key: str, n: int, seed: int, salt: str,
           eligible: Column | None = None) -> Column:
    """Whether a row is one of n eligible rows picked by seeded hash (of all, if they are fewer).

    ``key`` must tell the rows apart. At most 4,096 counts reach the driver at a time.
    """
    wanted = F.lit(True) if eligible is None else F.coalesce(eligible, F.lit(False))
    hashed = df.filter(wanted).select(key, seeded_hash(seed, salt, key).alias("_h"))
    hashed, left = around_rank(hashed, "_h", n, _FEW)
    if hashed is None:
        return wanted
    last = hashed.orderBy("_h", key).limit(left).orderBy(F.desc("_h"), F.desc(key)).first()
    if last is None:
        return F.lit(False)
    h = seeded_hash(seed, salt, key)
    return wanted & ((h < last["_h"]) | ((h == last["_h"]) & (F.col(key) <= F.lit(last[key]))))


def inject_nulls(df: DataFrame, col: str, rate: float, key: str, seed: int = 42,
                 flag: str = "nulled") -> DataFrame:
    """Blank each non-null value independently with probability ``rate``."""
    u = seeded_uniform(seed, f"nulls:{col}", key)
    hit = F.col(col).isNotNull() & (u < F.lit(float(rate)))
    return df.withColumns({col: F.when(~hit, F.col(col)), flag: hit})


def inject_duplicates(df: DataFrame, n: int, key: str, seed: int = 42,
                      flag: str = "is_copy") -> DataFrame:
    """Every row once (flag false) plus an exact copy of n distinct rows (flag true)."""
    copies = df.filter(chosen(df, key, n, seed, "duplicates"))
    return append_rows(df.withColumn(flag, F.lit(False)), copies.withColumn(flag, F.lit(True)))


def inject_outliers(df: DataFrame, col: str, n: int, multiplier: float, key: str,
                    seed: int = 42, flag: str = "outlier") -> DataFrame:
    """Multiply exactly n non-null values (or all, if fewer) by ``multiplier``."""
    hit = chosen(df, key, n, seed, f"outliers:{col}", F.col(col).isNotNull())
    return df.withColumns({
        col: F.when(hit, F.col(col) * F.lit(float(multiplier))).otherwise(F.col(col)),
        flag: hit,
    })


def inject_sentinels(df: DataFrame, col: str, n: int, values: Sequence, key: str,
                     seed: int = 42, flag: str = "sentinel") -> DataFrame:
    """Overwrite n distinct rows' values with a seeded pick from ``values``."""
    hit = chosen(df, key, n, seed, f"sentinels:{col}")
    choices = F.array(*[F.lit(v) for v in values])
    idx = F.pmod(seeded_hash(seed, f"sentinel-value:{col}", key), F.lit(len(values)))
    dtype = dict(df.dtypes)[col]
    return df.withColumns({
        col: F.when(hit, F.element_at(choices, (idx + 1).cast("int")).cast(dtype))
              .otherwise(F.col(col)),
        flag: hit,
    })


def inject_date_inversions(df: DataFrame, start: str, end: str, n: int, key: str,
                           seed: int = 42, max_days: int = 5,
                           flag: str = "inverted") -> DataFrame:
    """On n rows whose ``start`` is valid ``yyyy-MM-dd`` text, set ``end`` to start minus
    1 to ``max_days`` days (as text)."""
    hit = chosen(df, key, n, seed, "inversions", strict_date(start).isNotNull())
    days = (F.pmod(seeded_hash(seed, "inversion-days", key), F.lit(max_days)) + 1).cast("int")
    moved = date_text(shift_days(strict_date(start), -days))
    return df.withColumns({
        end: F.when(hit, moved).otherwise(F.col(end)),
        flag: hit,
    })


def shuffle_rows(df: DataFrame, key: str, seed: int = 42,
                 position: str = "position") -> DataFrame:
    """A seeded permutation: positions 1..n in (hash, key) order, independent of layout."""
    hashed = df.withColumn("_h", seeded_hash(seed, "shuffle", key))
    return rank_by_hash(hashed, "_h", [key], out=position).drop("_h")


def sample_weighted(items: DataFrame, key: str, weight: Column, n_draws: int,
                    seed: int = 42, draw: str = "draw") -> DataFrame:
    """n draws with replacement, each picking an item with probability weight / total.

    Weights must be positive whole numbers. Each item becomes ``weight`` tickets; tickets
    get consecutive numbers 0..W-1 from a distributed rank, and draw d lands on ticket
    floor(u_d * W) with u_d a seeded uniform of d. The draws meet their tickets through an
    equi-join on the ticket number, so neither side is collected anywhere.
    """
    tickets = (items.select(key, weight.cast("int").alias("_w"))
                    .filter(F.col("_w") > 0)
                    .select(key, F.explode(F.sequence(F.lit(1), F.col("_w"))).alias("_t"))
                    .withColumn("_h", seeded_hash(seed, "tickets", key)))
    tickets = rank_by_hash(tickets, "_h", [key, "_t"], out="_ticket").withColumn(
        "_ticket", F.col("_ticket") - 1)
    total = tickets.agg(F.count(F.lit(1)).alias("w")).select("w").scalar()
    spark = items.sparkSession
    draws = (spark.range(1, int(n_draws) + 1).withColumnRenamed("id", draw)
                  .withColumn("_ticket", F.floor(seeded_uniform(seed, "draws", draw) * total)
                              .cast("long")))
    return draws.join(tickets.select("_ticket", key), "_ticket").select(draw, key)
