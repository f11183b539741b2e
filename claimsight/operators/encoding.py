"""Categorical encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null values per column in ascending code-point order, from one
    aggregate. Meant for low-cardinality columns: only the levels reach the driver."""
    row = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).first()
    return {c: list(row[c] or []) for c in cols}


def one_hot(levels: Mapping[str, Sequence[str]], drop_first: bool = True
            ) -> list[tuple[str, Column]]:
    """(name, 0/1 column) per level, named ``<column>_<value>``; the first level of each
    column is dropped by default, and a null value sets every indicator of its column to 0."""
    out = []
    for col, values in levels.items():
        for v in (list(values)[1:] if drop_first else list(values)):
            out.append((f"{col}_{v}",
                        F.when(F.col(col) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))))
    return out
