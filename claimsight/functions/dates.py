"""Strict date parsing and calendar labels.

Raw extracts hold dates as text. A value is a date only when it is exactly ``yyyy-MM-dd``
and names a real calendar day; anything else (``2023-02-30``, ``12/31/2023``, empty text,
padded text) becomes null. ``try_to_date`` alone is lenient about padding and single-digit
fields, so the text shape is checked first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c) -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real day; null otherwise. Works with ANSI on."""
    text = _col(c)
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    shaped = text.rlike(DATE_PATTERN)
    # The formatted round trip rejects day or month overflow that a lenient parser accepts.
    return F.when(shaped & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed)


def is_strict_date(c) -> Column:
    """True when the text is a valid ``yyyy-MM-dd`` date, false otherwise (also for null)."""
    return F.coalesce(strict_date(c).isNotNull(), F.lit(False))


def month_label(c) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def quarter_label(c) -> Column:
    """``yyyyQn`` label of a date, such as 2023Q4."""
    d = _col(c)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def date_text(c) -> Column:
    """Date written back as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def shift_days(c, n) -> Column:
    """Add n days (negative n subtracts)."""
    return F.date_add(_col(c), n if isinstance(n, Column) else F.lit(int(n)))


def period_labels(c) -> dict[str, Column]:
    """The month (yyyy-MM), quarter (yyyyQn) and day (yyyy-MM-dd) labels of a date."""
    return {"month": month_label(c), "quarter": quarter_label(c), "day": date_text(c)}
