"""License scan: exact license phrases, and short notices with a few characters wrong.

A notice may differ from its standard wording by a few edits. Split into one more part than
the edits allowed, at least one part must stand in the text unchanged. These parts are
searched exactly, and only around the places found does the regex library match the whole
notice with a bounded number of errors, which gives its span and its edits. Names, versions and
clause codes may not differ at all, because another license may be one character away.
"""

from __future__ import annotations

from bisect import bisect, bisect_left
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from claimsight.llm.batches import id_and_text, rows, to_batches

#: Phrases that name a license, word by word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Standard wordings of short notices, in lower case and without punctuation. What tells one
#: license from another stands in braces: there, no character may differ.
NOTICES = {
    "licensed under the {apache} license version {2 0}": "apache-2.0",
    "licensed under the {gnu general} public license version {3}": "gpl-3.0",
    "licensed under the {gnu general} public license version {2}": "gpl-2.0",
    "gnu {lesser} general public license": "lgpl",
    "released under the {mit} license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the {mozilla} public license": "mpl",
    "licensed under {cc by nc 4 0}": "cc-by-nc-4.0",
    "licensed under {cc by sa 4 0}": "cc-by-sa-4.0",
    "licensed under {cc by 4 0}": "cc-by-4.0",
    "{creative commons attribution}": "cc-by",
}

# A-Z become a-z; what is neither a letter, a digit nor beyond ASCII becomes a space.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
               else 32 for b in range(256))

SCANNED = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
    ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
    ("labels", pa.string()), ("score", pa.float64()),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                    ("edits", pa.int64()), ("text", pa.string())])))])
COLUMNS = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
           "base_labels string, labels string, score double, notices array<struct<"
           "label:string, first_word:long, edits:long, text:string>>")


@dataclass(frozen=True)
class Notice:
    """A notice with the exact parts to search for and the pattern that allows edits."""

    label: str
    length: int
    edits: int
    parts: tuple[tuple[int, bytes], ...]  # where each part begins in the notice
    names: tuple[bytes, ...]              # words that must stand unchanged
    pattern: regex.Pattern

    @classmethod
    def of(cls, wording: str, label: str, characters_per_edit: int = 16) -> Notice:
        names = tuple(f" {name} ".encode() for name in regex.findall(r"\{(.*?)\}", wording))
        text = regex.sub("[{}]", "", wording).encode()
        edits = len(text) // characters_per_edit
        cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
        parts = tuple((a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))
        allowed = b"{e<=%d}" % edits
        return cls(label, len(text), edits, parts, names,
                   regex.compile(rb"(?b)(?:" + regex.escape(text, literal_spaces=True) + rb")" + allowed))

    def places(self, text: bytes) -> dict[tuple[int, int], int]:
        """The edits of each match, by its start and end."""
        found: dict[tuple[int, int], int] = {}
        for offset, part in self.parts:
            at = text.find(part)
            while at >= 0:
                first = max(0, at - offset - self.edits)
                around = text[first:at - offset + self.length + self.edits]
                match = self.pattern.search(around)
                if match and self._names_stand(text, first + match.start(), first + match.end()):
                    found[first + match.start(), first + match.end()] = sum(match.fuzzy_counts)
                at = text.find(part, at + 1)
        return found

    def _names_stand(self, text: bytes, start: int, end: int) -> bool:
        """Whether the words of the match, the cut ones made whole, hold the names in order."""
        start, end = text.rfind(b" ", 0, start + 1) + 1, text.find(b" ", max(0, end - 1))
        words, at = b" " + text[start:end if end >= 0 else None] + b" ", 0
        for name in self.names:
            at = words.find(name, at)
            if at < 0:
                return False
            at += len(name) - 1
        return True


def find_notices(text: bytes, notices: list[Notice]) -> list[tuple[int, int, int, Notice]]:
    """Edits, start, end and notice of each match; of overlapping ones the closest stays."""
    matches = sorted(((edits, start, end, notice) for notice in notices
                      for (start, end), edits in notice.places(text).items()),
                     key=lambda m: (m[0], m[1] - m[2], m[1], m[3].label))
    kept: list[tuple[int, int, int, Notice]] = []  # by start; none overlaps another
    for match in matches:
        at = bisect(kept, match[1], key=lambda m: m[1])
        if (not at or kept[at - 1][2] <= match[1]) and (at == len(kept) or match[2] <= kept[at][1]):
            kept.insert(at, match)
    return kept


def scan_text(text: bytes, phrases: dict[str, str], notices: list[Notice]) -> tuple:
    """The fields of :func:`scan` after ``doc_id`` for one text."""
    words = text.translate(FOLDED).split()
    joined = b" ".join(words)
    bounded = b" " + joined + b" "
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    places, labels = [], set()
    for phrase, label in phrases.items():
        wanted = b" " + phrase.encode() + b" "
        at = bounded.find(wanted)
        while at >= 0:
            places.append(bisect_left(starts, at))
            labels.add(label)
            at = bounded.find(wanted, at + 1)
    found = find_notices(joined, notices)
    score = max([1.0 if places else 0.0, *(1 - edits / n.length for edits, _, _, n in found)])
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(labels)), ",".join(sorted(labels | {n.label for *_, n in found})), score,
            [{"label": n.label, "first_word": bisect(starts, start) - 1, "edits": edits,
              "text": joined[start:end].decode("utf-8", "replace")} for edits, start, end, n in found])


def scan(docs: DataFrame, phrases: dict[str, str] | None = None,
         notices: dict[str, str] | None = None) -> DataFrame:
    """One row per input row:

    ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often the
    phrases stand in the text and the first word of the first and last place (null without
    any); ``base_labels`` of the phrases and ``labels`` of phrases and notices, distinct,
    sorted and joined by commas (empty without any); ``score``, 1 for an exact phrase or
    notice, less for notices with edits, 0 without any; ``notices``, each match with its
    label, first word, edits and text.

    Words are runs of letters, digits and characters beyond ASCII, in lower case for A-Z.
    Null and empty texts have none. Other columns are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    wordings = NOTICES if notices is None else notices

    def task(batches):
        known = [Notice.of(*item) for item in wordings.items()]
        yield from to_batches(((doc_id, *scan_text(text, phrases, known))
                               for doc_id, text in rows(batches)), SCANNED)
    return id_and_text(docs).mapInArrow(task, COLUMNS)
