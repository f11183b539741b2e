"""Suffix tree of a sequence of numbers, with common prefixes of any two suffixes in constant time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of ``symbols`` (numbers of at least 1) plus an end mark, 0.

    A tour of the tree lists the suffixes in lexicographic order, and between any two
    neighbours the depth of the node where their paths part. The least depth between two
    suffixes belongs to their lowest common ancestor: a table of minima over stretches of
    doubling length finds it without a search.
    """

    def __init__(self, symbols: Sequence[int]):
        self.symbols = [*symbols, 0]
        self._build()
        suffixes, parted = self._tour(descending=False)
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self._minima = [np.asarray(parted, np.int32)]
        while 2 ** len(self._minima) <= len(suffixes):
            last, half = self._minima[-1], 2 ** (len(self._minima) - 1)
            self._minima.append(np.minimum(last[:-half], last[half:]))

    def _build(self) -> None:
        text, size = self.symbols, len(self.symbols)
        start, end, link, children = [0], [0], [0], [{}]
        node = edge = along = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    edge = i
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = len(start)
                    start.append(i), end.append(size), link.append(0), children.append(None)
                    parent = node
                else:
                    span = end[child] - start[child]
                    if along >= span:
                        node, edge, along = child, edge + span, along - span
                        continue
                    cut = start[child] + along
                    if text[cut] == symbol:
                        along += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = len(start)
                    children[node][text[edge]] = parent
                    start.append(start[child]), end.append(cut), link.append(0)
                    children.append({text[cut]: child, symbol: parent + 1})
                    start[child] = cut
                    start.append(i), end.append(size), link.append(0), children.append(None)
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = i - waiting + 1
        self._start, self._end, self._children = start, end, children

    def _tour(self, descending: bool) -> tuple[list[int], list[int]]:
        """Suffixes in order, and at which depth each parts from the one before it.

        Descending, greater symbols come first, but the end mark still comes before all.
        """
        start, end, children, size = self._start, self._end, self._children, len(self.symbols)
        suffixes, parted, ahead = [], [], [(0, 0, 0)]
        while ahead:
            node, depth, fork = ahead.pop()
            below = children[node]
            while below is not None:
                # The last child comes last, so it waits longest; the first one is next.
                symbols = sorted(below, reverse=not descending)
                if descending and not symbols[0]:
                    symbols.append(symbols.pop(0))
                node = below[symbols.pop()]
                for symbol in symbols:
                    child = below[symbol]
                    ahead.append((child, depth + end[child] - start[child], depth))
                depth += end[node] - start[node]
                below = children[node]
            suffixes.append(size - depth)
            parted.append(fork)
        return suffixes, parted

    def ranks(self, descending: bool = False) -> np.ndarray:
        """The place of each suffix in lexicographic order, also of the alphabet turned round."""
        if not descending:
            return self.rank
        suffixes, _ = self._tour(descending=True)
        ranks = np.empty(len(suffixes), np.int64)
        ranks[suffixes] = np.arange(len(suffixes))
        return ranks

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the different suffixes at ``a`` and at ``b``."""
        low, high = self.rank[a], self.rank[b]
        low, high = np.minimum(low, high) + 1, np.maximum(low, high) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at, minima = level == k, self._minima[k]
            found[at] = np.minimum(minima[low[at]], minima[high[at] - 2 ** int(k)])
        return found
