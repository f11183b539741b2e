"""Generic cleaning operators: each takes column names and returns a new DataFrame.

Nothing here knows about claims; the cleaning jobs in ``claimsight.plans.cleaning`` compose
these with the claims rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.dates import strict_date
from claimsight.functions.numeric import round_half_even, safe_ratio
from claimsight.functions.text import strip_upper
from claimsight.operators.ranking import exact_quantile


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key in ``order_by`` order; null keys form one group.

    Planned as a window with a group limit of one: every map task keeps only its first row
    per key before the shuffle, so a key that holds a large share of rows costs one row per
    task in the exchange, not all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return (df.withColumn("_keep_rank", F.row_number().over(w))
              .filter(F.col("_keep_rank") == 1).drop("_keep_rank"))


def keep_first_of_many(df: DataFrame, key: str, order_by: str, hot: Sequence, parts: int) -> DataFrame:
    """:func:`keep_first` for large tables whose frequent keys are known (``hot``).

    Rows after the first of a hot or null key are filtered out by one number per key. The others
    go to the shuffle as they are: sorting them beforehand finds few copies, and large files
    make such sorts spill. ``parts`` is the number of partitions that they are sorted in (see
    :func:`claimsight.operators.joins.sort_partitions`).
    """
    k, at = F.col(key), F.col(order_by)
    is_hot = k.isNull() | k.isin(list(hot))
    # At most one row per hot key.
    firsts = df.filter(is_hot).groupBy(key).agg(F.min(order_by).alias("first")).collect()
    for row in firsts:
        df = df.filter(~k.eqNullSafe(F.lit(row[key])) | at.eqNullSafe(F.lit(row["first"])))
    earlier = F.lag(F.lit(True)).over(Window.partitionBy(key).orderBy(at.asc_nulls_last()))
    return df.repartition(parts, key).withColumn("_earlier", earlier).filter(F.col("_earlier").isNull()).drop("_earlier")


def null_outside_range(c, lo, hi) -> Column:
    """The value when it lies in [lo, hi], else null."""
    x = _col(c)
    return F.when(x.between(lo, hi), x)


def outside_range(c, lo, hi) -> Column:
    """True when the value is null or outside [lo, hi]."""
    return ~F.coalesce(_col(c).between(lo, hi), F.lit(False))


def clip(c, lo=None, hi=None) -> Column:
    """Clamp to [lo, hi] keeping nulls (unlike ``greatest``/``least``, which skip nulls)."""
    x = _col(c)
    out = x
    if lo is not None and hi is not None:
        out = F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
    elif lo is not None:
        out = F.when(x < lo, F.lit(lo)).otherwise(x)
    elif hi is not None:
        out = F.when(x > hi, hi if isinstance(hi, Column) else F.lit(hi)).otherwise(x)
    return out


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a constant per column."""
    return df.fillna(dict(values))


def normalize_category(c, mapping: Mapping[str, str], default: str) -> Column:
    """Strip and upper-case, then map; anything unmapped, null included, becomes default."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, strip_upper(c)), F.lit(default))


def parse_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strictly parse ``yyyy-MM-dd`` text columns to dates; invalid text becomes null."""
    return df.withColumns({c: strict_date(c) for c in cols})


def flag_any(predicates: Sequence[Column]) -> Column:
    """1 if any predicate is true, else 0; never null."""
    cond = F.lit(False)
    for p in predicates:
        cond = cond | F.coalesce(p, F.lit(False))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def bin_values(c, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins (edge[i], edge[i+1]] labelled in order; outside or null -> null."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    x = _col(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def swap_inverted(df: DataFrame, start: str, end: str) -> DataFrame:
    """Swap start and end where end < start; a null in either leaves both unchanged."""
    inverted = F.coalesce(F.col(end) < F.col(start), F.lit(False))
    return df.withColumns({
        start: F.when(inverted, F.col(end)).otherwise(F.col(start)),
        end: F.when(inverted, F.col(start)).otherwise(F.col(end)),
    })


def duration_days(start, end, max_days: int | None = None) -> Column:
    """Whole days from start to end, clamped to [0, max_days]; null if either is null."""
    days = F.datediff(_col(end), _col(start))
    return clip(days, 0, max_days) if max_days is not None else days


def zscore_flag(c, mean_col, std_col, threshold: float) -> Column:
    """abs(x - mean) / std > threshold; false when std is 0 or null."""
    z = F.abs(_col(c) - _col(mean_col)) / F.when(_col(std_col) != 0, _col(std_col))
    return F.coalesce(z > F.lit(threshold), F.lit(False))


def cap_to_column(c, bound) -> Column:
    """Row-wise minimum that skips nulls: a null value takes the bound."""
    return F.least(_col(c), _col(bound))


def gap_and_ratio(df: DataFrame, billed: str, paid: str, gap: str = "revenue_gap",
                  rate: str = "collection_rate") -> DataFrame:
    """gap = billed - paid (2 places); rate = paid / billed (4 places), null if billed is 0."""
    return df.withColumns({
        gap: round_half_even(F.col(billed) - F.col(paid), 2),
        rate: round_half_even(safe_ratio(paid, billed), 4),
    })


def calendar_parts(df: DataFrame, date_col: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_year``, ``<prefix>_month`` and ``<prefix>_quarter`` (like 2023Q4)."""
    d = F.col(date_col)
    return df.withColumns({
        f"{prefix}_year": F.year(d),
        f"{prefix}_month": F.month(d),
        f"{prefix}_quarter": F.concat(F.year(d).cast("string"), F.lit("Q"),
                                      F.quarter(d).cast("string")),
    })


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the columns."""
    return df.dropna(subset=list(subset))


def filter_cohort(df: DataFrame, any_of: Sequence[str], value=1) -> DataFrame:
    """Keep rows where any of the flag columns equals the value (null never matches)."""
    cond = F.lit(False)
    for c in any_of:
        cond = cond | F.coalesce(F.col(c) == F.lit(value), F.lit(False))
    return df.filter(cond)


def coerce_numeric(c, default: float = 0.0) -> Column:
    """Cast to double; text that is not a number, NaN and null become the default."""
    x = _col(c).cast("string").try_cast("double")
    return F.coalesce(F.nanvl(x, F.lit(None).cast("double")), F.lit(float(default)))


dedup_keep_first = keep_first


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill each column's nulls with its exact median (linear interpolation between the two
    middle values). Each median is a one-row aggregate attached as a scalar subquery and is
    computed without gathering the column's values in one task."""
    fills = {c: F.coalesce(F.col(c), exact_quantile(df, c, 0.5).select("quantile").scalar())
             for c in cols}
    return df.withColumns(fills)


def cap_at_quantile(df: DataFrame, col: str, q: float = 0.99,
                    places: int | None = 2) -> DataFrame:
    """Cap every value at the column's exact q-quantile, then round half-even to ``places``;
    nulls stay null."""
    bound = exact_quantile(df, col, q).select("quantile").scalar()
    capped = clip(col, hi=bound)
    return df.withColumn(col, round_half_even(capped, places) if places is not None else capped)


def flag_zscore(df: DataFrame, col: str, threshold: float = 4.0,
                name: str | None = None) -> DataFrame:
    """Add a flag: |x - mean| / sample std > threshold (false for nulls or a zero std)."""
    stats = df.agg(F.avg(col).alias("m"), F.stddev_samp(col).alias("s")).select(
        F.struct("m", "s").alias("t")).scalar()
    return df.withColumn(name or f"{col}_outlier",
                         zscore_flag(col, stats["m"], stats["s"], threshold))


def project(df: DataFrame, cols: Sequence[str] | None = None,
            rename: Mapping[str, str] | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    """Select columns (all when None), rename some and drop others."""
    out = df.select(*cols) if cols is not None else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out.drop(*drop) if drop else out
