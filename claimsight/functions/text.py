"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space: ASCII white space, every Unicode space
# separator (no-break space included), and the file/group/record/unit separators and NEL
# that Python's str.strip also removes.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_EDGES = rf"^{_WS}+|{_WS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all(c) -> Column:
    """Remove leading and trailing white space of every kind, tabs and no-break spaces too.

    ``F.trim`` removes only the space character.
    """
    return F.regexp_replace(_col(c), _EDGES, "")


def strip_upper(c) -> Column:
    """Strip surrounding white space and upper-case."""
    return F.upper(strip_all(c))
