"""Grouped and whole-table aggregates.

Every aggregate here is a single ``groupBy().agg()`` (or ``agg()``), so Spark plans a partial
aggregate in each map task and ships one row per group and task through the shuffle. Hot
groups therefore never move more than one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.functions.dates import quarter_label
from claimsight.functions.numeric import lift_pct, money_mean, money_sum
from claimsight.operators.ranking import exact_quantile


def metric(kind: str, col: str) -> Column:
    """One named aggregate: sum, money_sum, mean, money_mean, count (non-null), rows,
    min, max, count_distinct."""
    c = F.col(col)
    if kind == "sum":
        return F.sum(c)
    if kind == "money_sum":
        return money_sum(c)
    if kind == "mean":
        return F.avg(c)
    if kind == "money_mean":
        return money_mean(c)
    if kind == "count":
        return F.count(c)
    if kind == "rows":
        return F.count(F.lit(1))
    if kind == "min":
        return F.min(c)
    if kind == "max":
        return F.max(c)
    if kind == "count_distinct":
        return F.count_distinct(c)
    raise ValueError(f"unknown metric {kind!r}")


def group_metrics(df: DataFrame, by: Sequence[str], metrics: Mapping[str, tuple[str, str]],
                  drop_null_keys: bool = True) -> DataFrame:
    """Named metrics per group: ``{"total": ("money_sum", "charge_amount"), ...}``.

    Null group keys are dropped by default, as report groupings ignore them.
    """
    src = df
    if drop_null_keys:
        for k in by:
            src = src.filter(F.col(k).isNotNull())
    return src.groupBy(*by).agg(*[metric(kind, col).alias(name)
                                  for name, (kind, col) in metrics.items()])


def rate_by(df: DataFrame, by: Sequence[str], flag: str) -> DataFrame:
    """Mean, sum and non-null count of a 0/1 flag per non-null group."""
    return group_metrics(df, by, {"rate": ("mean", flag), "n_flagged": ("sum", flag),
                                  "n": ("count", flag)})


def global_stats(df: DataFrame, col: str, q: float = 0.99) -> DataFrame:
    """Whole-table count, sum, mean, min, max, sample standard deviation, exact median and
    exact ``quantile`` at ``q``; all but the count are null when there are no values."""
    c = F.col(col)
    return df.agg(F.count(c).alias("count"), F.sum(c).alias("sum"), F.avg(c).alias("mean"),
                  F.min(c).alias("min"), F.max(c).alias("max"),
                  F.stddev_samp(c).alias("std")).withColumns({
                      "median": exact_quantile(df, col, 0.5).select("quantile").scalar(),
                      "quantile": exact_quantile(df, col, q).select("quantile").scalar()})


def count_distinct(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_distinct(col).alias(f"n_distinct_{col}"))


def count_violations(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Rows matching each named predicate, in one scan: columns named after the checks."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(name)
                    for name, p in checks.items()])


def value_counts(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def flag_lift(df: DataFrame, flags: Sequence[str], outcome: str,
              by: Sequence[str] = ()) -> DataFrame:
    """Outcome percentage without (flag 0) and with (flag 1) each flag, and the lift.

    All flags are measured in one aggregate. Rows with a null flag or outcome are in
    neither group; an empty group counts as 0%. Output columns: ``by``, factor, a, b
    (unrounded percentages) and lift (unrounded).
    """
    aggs = []
    for f in flags:
        for v, tag in ((0, "a"), (1, "b")):
            aggs.append(F.avg(F.when(F.col(f) == v, F.col(outcome))).alias(f"{f}__{tag}"))
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    stack_args = ", ".join(f"'{f}', `{f}__a`, `{f}__b`" for f in flags)
    long = wide.select(*by, F.expr(f"stack({len(flags)}, {stack_args}) as (factor, a, b)"))
    a = F.coalesce(F.col("a"), F.lit(0.0)) * F.lit(100.0)
    b = F.coalesce(F.col("b"), F.lit(0.0)) * F.lit(100.0)
    return long.select(*by, "factor", a.alias("a"), b.alias("b"),
                       lift_pct(a, b).alias("lift"))


def ratio_of_sums(num: str, den: str, scale: float = 100.0) -> Column:
    """scale * sum(num) / sum(den) as one aggregate expression; null when the sum of den is
    0 or null. A ratio of sums, not a mean of ratios."""
    total_den = F.sum(den)
    return F.when(total_den != 0, F.lit(scale) * F.sum(num) / total_den)


def rollup_quarterly(df: DataFrame, date_col: str, metrics: Mapping[str, Column],
                     label: str = "quarter") -> DataFrame:
    """Aggregate per observed calendar quarter (labelled like 2023Q4); quarters without
    rows are not added and null dates are left out."""
    return (df.filter(F.col(date_col).isNotNull())
              .groupBy(quarter_label(date_col).alias(label))
              .agg(*[expr.alias(name) for name, expr in metrics.items()]))
