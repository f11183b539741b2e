"""Packing: documents laid into training sequences of a fixed length without padding.

Sum-of-squares online packing. A window is a sequence being filled, and an array counts the
open windows at each fill level. A document goes to the level where placing it makes the
sum of the squared counts smallest, which keeps the levels varied enough for later
documents to complete windows exactly. Documents longer than a window fill windows of
their own first.

When many windows are open, and at the end of a task, the emptiest are cut up to complete
the fullest. What is left then becomes sequences whose lengths are powers of two, so no
sequence needs padding. Each task packs its own partition, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from claimsight.llm.batches import id_and_text, rows, to_batches
from claimsight.llm.word_bpe import WordEncoder

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
ID_BYTES = 4


@dataclass
class Piece:
    """A run of a document's ids, starting ``start`` ids into the document."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:at * ID_BYTES], self.doc_tokens),
                Piece(self.doc_id, self.start + at, self.ids[at * ID_BYTES:], self.doc_tokens))


class SumOfSquaresPacker:
    """Packs pieces into windows of ``size`` ids; holds at most ``max_open`` windows."""

    def __init__(self, size: int, max_open: int = 512):
        self.size, self.max_open = size, max_open
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the windows that it completes."""
        while len(piece) >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        if len(piece):
            level = self._best_level(len(piece))
            window = self._take(level) if level else []
            window.append(piece)
            if level + len(piece) == self.size:
                yield window
            else:
                self._put(level + len(piece), window)
        if self.counts.sum() > self.max_open:
            yield from self._merge_open()

    def _best_level(self, length: int) -> int:
        here = self.counts[:self.size - length + 1]
        growth = 2 * (self.counts[length:] - here + 1)
        growth[-1] = 1 - 2 * here[-1]  # a completed window leaves the counts
        growth[0] = 2 * self.counts[length] + 1  # a new window
        usable = here > 0
        usable[0] = True
        growth = np.where(usable, growth, np.iinfo(np.int64).max)
        return int(len(growth) - 1 - np.argmin(growth[::-1]))  # the fullest of equals

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        return self.windows[level].pop()

    def _put(self, level: int, window: list[Piece]) -> None:
        self.counts[level] += 1
        self.windows.setdefault(level, []).append(window)

    def _merge_open(self) -> Iterator[list[Piece]]:
        """Complete the fullest windows with the contents of the emptiest."""
        levels = np.repeat(np.arange(self.size + 1), self.counts)
        held = [self._take(int(level)) for level in levels]  # emptiest first
        spare: list[Piece] = []
        while held:
            window = held.pop()
            room = self.size - sum(map(len, window))
            while room and (spare or held):
                if not spare:
                    spare = held.pop(0)
                piece = spare.pop()
                if len(piece) > room:
                    piece, rest = piece.cut(room)
                    spare.append(rest)
                window.append(piece)
                room -= len(piece)
            if room:
                self._put(self.size - room, window)
            else:
                yield window
        if spare:
            self._put(sum(map(len, spare)), spare)

    def finish(self) -> Iterator[list[Piece]]:
        """Empty all windows; the last ids go to sequences as long as powers of two."""
        yield from self._merge_open()
        rest = [p for level in np.flatnonzero(self.counts) for p in self._take(int(level))]
        left = sum(map(len, rest))
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                piece = rest.pop(0)
                if len(piece) > room:
                    piece, more = piece.cut(room)
                    rest.insert(0, more)
                window.append(piece)
                room -= len(piece)
            yield window


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: bytes) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def pack(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: ``doc_id``; ``start``, the document's ids before the piece; ``length``;
    ``ids``, its token ids as little-endian unsigned 32-bit integers; ``doc_tokens``, the
    document's ids in all; ``sequence_id``; ``offset`` in the sequence. A sequence is the ids
    of its pieces in the order of their offsets.

    Each document ends with ``end_id``, so null and empty texts are one id long. Rows that
    repeat an id are packed as documents of their own. Other columns are ignored.
    ``tokenizer_path`` is read where the job is started.
    """
    tokenizer_json = Path(tokenizer_path).read_bytes()
    end = end_id.to_bytes(ID_BYTES, "little")

    def task(batches):
        encoder, packer = _encoder(tokenizer_json), SumOfSquaresPacker(size)
        sequence_id = TaskContext.get().partitionId() << 33

        def windows():
            for doc_id, text in rows(batches):
                ids = encoder.encode(text) + end
                yield from packer.add(Piece(doc_id, 0, ids, len(ids) // ID_BYTES))
            yield from packer.finish()

        def records():
            for number, window in enumerate(windows(), sequence_id):
                offset = 0
                for piece in window:
                    yield (piece.doc_id, piece.start, len(piece), piece.ids, piece.doc_tokens,
                           number, offset)
                    offset += len(piece)
        yield from to_batches(records(), PIECES, 512)
    return id_and_text(docs).mapInArrow(
        task, "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long")
