"""Encoding texts into subword pieces by a SentencePiece vocabulary, and decoding them.

An Aho-Corasick automaton holds all pieces. One pass over a text reports, at each position,
every piece that ends there (the automaton follows its output links), and each report
relaxes the best score up to that position: a Viterbi search without a lattice. Characters
without a piece are spelled in bytes. A literal U+2581, which stands for a space inside the
vocabulary, is spelled in bytes too, so decoding returns every text exactly.

Pieces hold spaces at their start only, so a text falls into words that are encoded
independently and remembered by the worker.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from claimsight.llm.batches import WordCache, id_and_text

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
ENCODED = pa.schema([("doc_id", pa.int64()), ("piece_ids", pa.list_(pa.int32()))])


class PieceEncoder:
    """Best-scoring segmentation of texts under the vocabulary in ``model_file``.

    Unigram models store log-probabilities, which are used as they are. Merge-ordered
    models store minus the merge rank; there the score is minus the logarithm of the rank,
    the log-probability that Zipf's law gives it.
    """

    def __init__(self, model_file: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        ids = range(model.get_piece_size())
        self.bytes_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.unknown_id = model.unk_id()
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i)
                                        or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(s == round(s) for s in scores.values()):
            scores = {i: -math.log(2 + min(-s, len(ids))) for i, s in scores.items()}
        self.unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        pieces = {i: model.id_to_piece(i).replace(SPACE, " ") for i in plain}
        for i, piece in pieces.items():
            self.automaton.add_word(piece, (len(piece), scores[i], i))
        self.automaton.make_automaton()
        self.characters = {p for p in pieces.values() if len(p) == 1}
        self.texts = [b""] * len(ids)
        for i, piece in pieces.items():
            self.texts[i] = piece.encode()
        for byte, i in self.bytes_ids.items():
            self.texts[i] = bytes([byte])
        whole = any(" " in p.lstrip(" ") or ("\n" in p and p != "\n") for p in pieces.values())
        self.words = re.compile(rb".+" if whole else rb" *[^ \n]+|\n| +", re.DOTALL)
        self.cache = WordCache(self._word, limit=1_000_000)

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        best = [0.0] + [-math.inf] * len(text)
        last: list[tuple[int, int]] = [(0, 0)] * (len(text) + 1)  # where it starts, its id
        unknown = []
        if not self.characters.issuperset(text):
            unknown = [i for i, c in enumerate(text) if c not in self.characters]
        for end, (length, score, piece) in self._matches(text, unknown):
            start = end + 1 - length
            total = best[start] + score
            if total > best[end + 1]:
                best[end + 1] = total
                last[end + 1] = (start, piece)
        found: list[int] = []
        at = len(text)
        while at:
            start, piece = last[at]
            found += [piece] if piece >= 0 else self._spelled(text[start:at])
            at = start
        return array("i", found[::-1]).tobytes()

    def _matches(self, text: str, unknown: list[int]) -> Iterable[tuple]:
        """The automaton's reports with those characters added that no piece spells."""
        found = self.automaton.iter(text)
        if not unknown:
            return found
        return heapq.merge(((i, (1, self.unknown_score, -1)) for i in unknown), found,
                           key=lambda match: match[0])

    def _spelled(self, character: str) -> list[int]:
        return [self.bytes_ids.get(b, self.unknown_id) for b in reversed(character.encode())]

    def encode(self, text: bytes) -> bytes:
        """Piece ids as 32-bit integers in the machine's (little-endian) order; a space is put before the text."""
        return b"".join([self.cache[w] for w in self.words.findall(b" " + text)]) if text else b""

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.texts[i] for i in ids])[1:]


@lru_cache(maxsize=1)
def _encoder(model_file: bytes) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``piece_ids`` of every row. Null and empty texts have no pieces.

    Other columns are ignored. ``model_path`` is read where the job is started.
    """
    model_file = Path(model_path).read_bytes()

    def task(batches):
        encoder = _encoder(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [encoder.encode(t) for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], schema=ENCODED)
    return id_and_text(docs).mapInArrow(task, "doc_id long, piece_ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``piece_ids`` and the ``text`` that they stand for."""
    model_file = Path(model_path).read_bytes()
    schema = pa.schema([*ENCODED, ("text", pa.string())])

    def task(batches):
        encoder = _encoder(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [encoder.decode(ids or []).decode("utf-8", "replace")
                         for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1).cast(ENCODED.field(1).type),
                     pa.array(texts, pa.string())], schema=schema)
    return encoded.select("doc_id", "piece_ids").mapInArrow(
        task, "doc_id long, piece_ids array<int>, text string")
