"""Hashes of the words and word sequences of many texts at once, on NumPy arrays.

Words are the runs of bytes between ASCII white space. A word's hash sums a random number
per byte value times one per position, which is then mixed. Equal words have equal hashes;
different words share a 64-bit hash about once in 2**64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The finalizer of the SplitMix64 generator."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbers(count: int, seed: int = 0) -> np.ndarray:
    """The first ``count`` numbers of a SplitMix64 generator."""
    return mix((np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) * GOLDEN)


BYTE_VALUES = np.where(SPACES, np.uint64(0), numbers(256, seed=1))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z


def in_parts(records: Iterable[tuple], most: int = 2 << 20) -> Iterator[list[tuple]]:
    """Lists of consecutive records (the last field holds the text) of some ``most`` bytes."""
    held, size = [], 0
    for record in records:
        if held and size + len(record[-1]) > most:
            yield held
            held, size = [], 0
        held.append(record)
        size += len(record[-1])
    if held:
        yield held


class Words:
    """The words of several texts: ``hashes`` in order, and where each text's words begin.

    ``bounds[i]`` to ``bounds[i + 1]`` are the words of text i.
    """

    def __init__(self, texts: list[bytes], fold_case: bool):
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.data = data
        self.text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        in_word = ~SPACES[data]
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = edges[::2]
        self.bounds = np.searchsorted(starts, self.text_starts)
        if not len(starts):
            self.hashes = np.zeros(0, np.uint64)
            return
        lengths = edges[1::2] - starts
        places = numbers(int(lengths.max()) + 1, seed=2)
        offsets = np.zeros(len(data), np.int64)
        offsets[starts] = starts - np.concatenate([[0], starts[:-1]])
        offsets = np.arange(len(data)) - np.cumsum(offsets)
        np.minimum(offsets, len(places) - 1, out=offsets)  # white space counts as nothing
        np.maximum(offsets, 0, out=offsets)
        values = (FOLDED_VALUES if fold_case else BYTE_VALUES)[data]
        self.hashes = mix(np.add.reduceat(values * places[offsets], starts))

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a text, and the index of their first word."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        factors = numbers(n, seed=3) | np.uint64(1)
        total = np.zeros(count, np.uint64)
        for j in range(n):
            total += self.hashes[j:j + count] * factors[j]
        text_of = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        first = np.flatnonzero(text_of[:count] == text_of[n - 1:])
        return mix(total[first]), first
