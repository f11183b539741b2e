"""Key joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task. When a key is hot (in claims, the
placeholder patient for unidentified admissions carries about a tenth of all rows, and any
key may carry far more), that task becomes the whole job. These joins find the hot keys
with a sketch (one scan of the key column, whose result, about ``max_hot`` keys at most, is
read back), join the hot rows against a broadcast of the few matching dimension
rows, and join only the remaining rows through the shuffle. Without hot keys the join is a
plain one.

Without ``split_hot`` the joins are plain equi-joins and rely on adaptive execution, which
splits oversized partitions of the streamed side at run time. The split reads the fact
side twice, so it suits inputs that are already materialized (the cleaning job
checkpoints its stages).

The hot set is provably small: a key is hot only if it holds more than ``1 / max_hot`` of
the rows, so there are at most ``max_hot`` hot keys. The broadcast side is the dimension's
rows for those keys, which is at most ``max_hot`` rows when the dimension is unique per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT = 256
ROWS_PER_SORT = 250_000         # whole claims that a task can sort without spilling


def sort_partitions(df: DataFrame) -> int:
    """Partitions for sorting whole rows in memory. Their number grows with the rows, while shuffle
    settings and adaptive execution go by compressed sizes, several times smaller than sorted rows."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_SORT))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of a key."""
    return df.select(key).distinct()


def hot_keys(df: DataFrame, key: str, max_hot: int = DEFAULT_MAX_HOT) -> DataFrame:
    """Non-null keys holding more than 1/max_hot of the rows (so about max_hot keys at most).

    They come from a sketch of frequent values, which every task fills from its own rows in
    bounded memory; no row is shuffled. It may add a key just below the limit, but misses none.
    """
    top = F.expr(f"approx_top_k(`{key}`, {int(max_hot)}, {16 * int(max_hot)})")
    found = df.agg(F.count(F.lit(1)).alias("_rows"), top.alias("_top")).select("_rows", F.inline("_top"))
    return found.filter(F.col("item").isNotNull() & (F.col("count") * int(max_hot) > F.col("_rows"))
                        ).select(F.col("item").alias(key))


def hot_key_values(df: DataFrame, key: str, max_hot: int = DEFAULT_MAX_HOT) -> list:
    """The hot keys themselves (at most ``max_hot`` values reach the driver)."""
    return [r[0] for r in hot_keys(df, key, max_hot).collect()]


def _split_join(fact: DataFrame, dim: DataFrame, key: str, how: str,
                max_hot: int, split_hot: bool, hot: list | None = None) -> DataFrame:
    """With ``hot`` given (for example keys found hot on a larger table the fact comes
    from), no detection job runs; splitting off a key that is not hot is still exact."""
    if not split_hot:
        return fact.join(dim, key, how)
    if hot is None:
        hot = hot_key_values(fact, key, max_hot)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    fact_hot = fact.filter(is_hot)
    fact_cold = fact.filter(~F.coalesce(is_hot, F.lit(False)))
    # The dimension rows of the hot keys: the filter reaches the scan, and the result is
    # at most max_hot rows when the dimension is unique per key.
    dim_hot = dim.filter(is_hot)
    joined_hot = fact_hot.join(F.broadcast(dim_hot), key, how)
    joined_cold = fact_cold.join(dim, key, how)
    return joined_hot.unionByName(joined_cold)


def keep_referenced(child: DataFrame, parent: DataFrame, key: str,
                    max_hot: int = DEFAULT_MAX_HOT, split_hot: bool = False,
                    hot: list | None = None) -> DataFrame:
    """Child rows whose key exists in the parent (semi join). Null keys never match."""
    parent_keys = distinct_keys(parent, key)
    return _split_join(child, parent_keys, key, "left_semi", max_hot, split_hot, hot)


def find_orphans(child: DataFrame, parent: DataFrame, key: str,
                 max_hot: int = DEFAULT_MAX_HOT, split_hot: bool = False,
                 hot: list | None = None) -> DataFrame:
    """Child rows whose key is missing from the parent (anti join); the complement of
    :func:`keep_referenced`. A null key is always an orphan."""
    parent_keys = distinct_keys(parent, key)
    return _split_join(child, parent_keys, key, "left_anti", max_hot, split_hot, hot)


def enrich(fact: DataFrame, dim: DataFrame, key: str, cols: list[str],
           max_hot: int = DEFAULT_MAX_HOT, split_hot: bool = False,
           hot: list | None = None) -> DataFrame:
    """Left join to dimension attributes. ``dim`` must already be unique per key, so the
    fact row count is unchanged."""
    return _split_join(fact, dim.select(key, *cols), key, "left", max_hot, split_hot, hot)


def keep_enriched(fact: DataFrame, dim: DataFrame, key: str, cols: list[str],
                  hot: list | None = None) -> DataFrame:
    """:func:`keep_referenced` and :func:`enrich` in one join: rows whose key ``dim`` has, with its
    attributes. ``dim`` must be unique per key. Its rows are hashed, so the wider facts need no sort."""
    return _split_join(fact, dim.select(key, *cols).hint("shuffle_hash"), key, "inner", DEFAULT_MAX_HOT,
                       bool(hot), hot)


def collect_details(detail: DataFrame, key: str, out: str, hot: list, parts: int) -> DataFrame:
    """One row per key with an array of its detail rows, without null and hot keys, in ``parts``
    partitions. As other keys have a small share of the rows, so has every array."""
    rows = detail.filter(F.col(key).isNotNull() & ~F.col(key).isin(hot))
    # Dealt out first: arrays built before the shuffle would hold single rows and need a sort.
    return rows.repartition(parts, key).groupBy(key).agg(
        F.collect_list(F.struct(*[c for c in detail.columns if c != key])).alias(out))


def attach_detail(fact: DataFrame, detail: DataFrame, key: str,
                  max_hot: int = DEFAULT_MAX_HOT, split_hot: bool = False,
                  hot: list | None = None) -> DataFrame:
    """Left join to detail rows without deduplication: a fact row with k detail rows gives
    k rows, one with none gives a single row with null detail columns.

    ``fact`` must be unique per key, and is read once unless a detail key is hot. The few facts of
    hot keys are broadcast to their details, so these stay where they are.
    """
    if split_hot and hot is None:
        hot = hot_key_values(detail, key, max_hot)
    ordered = fact.columns + [c for c in detail.columns if c != key]
    if not (split_hot and hot):
        return fact.join(detail, key, "left").select(*ordered)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    cold = fact.filter(~is_hot).join(detail.filter(~is_hot), key, "left")
    few, many = fact.filter(is_hot), detail.filter(is_hot)
    alone = few.join(many.select(key).distinct(), key, "left_anti")
    return cold.select(*ordered).unionByName(many.join(F.broadcast(few), key).select(*ordered)).unionByName(
        alone, allowMissingColumns=True)


def append_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union by column name that keeps duplicates."""
    return a.unionByName(b)


def next_event(rows: DataFrame, at: str, events: DataFrame, event_at: str, key: str, days: int,
               out: str) -> DataFrame:
    """Adds the number of days from ``at`` to the key's first event 1 to ``days`` days later.

    Time is cut into spans of ``days`` days. The events of a span are reduced to their distinct
    dates, which the rows of that span and of the one before see: at most two spans of dates per
    row. So no key's rows meet each other in pairs, and a key with very many rows is spread over
    its spans. Null when there is no such event; null keys and dates have none.
    """
    day, span = F.unix_date(event_at), F.floor(F.unix_date(event_at) / days)
    ahead = (events.filter(F.col(event_at).isNotNull())
             .select(key, day.alias("_day"), F.explode(F.array(span - 1, span)).alias("_span"))
             .groupBy(key, "_span").agg(F.collect_set("_day").alias("_days")))
    seen = rows.withColumn("_span", F.floor(F.unix_date(at) / days)).join(ahead, [key, "_span"], "left")
    first = F.array_min(F.filter("_days", lambda d: d > F.unix_date(at))) - F.unix_date(at)
    return seen.withColumn(out, F.when(first <= days, first)).select(*rows.columns, out)
