"""Column expressions shared by the operators and jobs."""

from claimsight.functions.numeric import (
    cast_value, money_sum, money_mean, round_half_even, safe_ratio, percent, lift_pct)
from claimsight.functions.dates import (
    strict_date, is_strict_date, month_label, quarter_label, date_text, shift_days,
    period_labels)
from claimsight.functions.text import strip_upper, strip_all
from claimsight.functions.hashing import seeded_hash, seeded_uniform, hash_bucket

__all__ = [
    "cast_value", "period_labels", "money_sum", "money_mean", "round_half_even",
    "safe_ratio", "percent", "lift_pct",
    "strict_date", "is_strict_date", "month_label", "quarter_label", "date_text", "shift_days",
    "strip_upper", "strip_all", "seeded_hash", "seeded_uniform", "hash_bucket",
]
