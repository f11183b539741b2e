"""Numeric expressions: half-even rounding, exact money sums, guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, places: int) -> Column:
    """Scale, round half to even, unscale: the rounding NumPy applies to float columns.

    ``rint(x * 10^p) / 10^p`` matches NumPy bit for bit, where ``bround`` works on the
    shortest decimal text of the double and differs on values such as 2.675.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def money_sum(c) -> Column:
    """Exact sum of an amount held to the cent, as a double; 0 when every value is null.

    Each amount is turned into whole cents before summing, so the total does not depend on
    the order in which partitions are combined.
    """
    cents = F.sum(F.rint(_col(c) * F.lit(100.0)).cast("long"))
    return F.coalesce(cents, F.lit(0)).cast("double") / F.lit(100.0)


def money_mean(c) -> Column:
    """Mean amount computed as the exact cent sum over the non-null count; null if none."""
    cents = F.sum(F.rint(_col(c) * F.lit(100.0)).cast("long"))
    return F.try_divide(cents.cast("double"), F.count(_col(c)).cast("double")) / F.lit(100.0)


def safe_ratio(num, den) -> Column:
    """num / den, null when the denominator is 0 or null (never infinite or NaN)."""
    den_c = _col(den)
    return F.when(den_c != 0, _col(num).cast("double") / den_c.cast("double"))


def percent(num, den) -> Column:
    """100 * num / den, null when den is 0 or null."""
    return safe_ratio(num, den) * F.lit(100.0)


def lift_pct(without_pct, with_pct) -> Column:
    """Relative lift 100 * (with - without) / max(without, 0.001)."""
    w0 = _col(without_pct)
    return F.lit(100.0) * (_col(with_pct) - w0) / F.greatest(w0, F.lit(0.001))


def cast_value(c, dtype: str) -> Column:
    """Cast: a float to an integer truncates toward zero, a boolean becomes 0/1, and any
    value can become text."""
    return _col(c).cast(dtype)
