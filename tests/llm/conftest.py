"""Small tables with odd rows that every operator on documents must take."""

from __future__ import annotations

import pytest

SENTENCE = "the quick brown fox jumps over the lazy dog while seven wizards quietly box"


def numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in any column, empty, repeated and very long texts, and clashing extra columns."""
    long_text = numbered_words(0, 30_000)
    rows = [
        (1, long_text, "en", None), (2, long_text.upper(), "en", 1), (3, "", None, 2),
        (4, None, "en", 3), (5, SENTENCE, None, None), (5, SENTENCE, None, None),
        (6, "Ünïcode 中文 ▁ \x00 ́x 🙂", "fr", 5), (None, SENTENCE, "en", 6),
        (7, " \t\n ", "en", 7), (8, "a" * 3000, "en", 8),
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, keep_id long").selectExpr(
        "*", "1 as n_words", "'x' as node", "2L as text_key", "3 as size")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
