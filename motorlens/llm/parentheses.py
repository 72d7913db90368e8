"""A tree as balanced parentheses: every node opens before and closes after all that is below it."""

from __future__ import annotations

import numpy as np

BLOCK = 64
_NEVER = np.iinfo(np.int64).max


class Parentheses:
    """Finds closing parentheses with the least excess of every block, of every two blocks, of every four and so on.

    The excess at a place is how many parentheses are open after it. Nodes are
    numbered in the order in which they open.
    """

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.places = np.flatnonzero(opens)
        least = np.append(self.excess, np.full(-len(opens) % BLOCK, _NEVER)).reshape(-1, BLOCK).min(1, initial=_NEVER)
        self.least = [least]
        while len(self.least[-1]) > 1:
            below = np.append(self.least[-1], np.full(len(self.least[-1]) % 2, _NEVER))
            self.least[-1] = below
            self.least.append(below.reshape(-1, 2).min(1))

    def _in_block(self, start: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The first place from each start on, in the same block, where the excess is that low; -1 without one."""
        found, asked, at = np.full(len(start), -1), np.arange(len(start)), start
        while len(asked):
            hit = self.excess[at] <= below[asked]
            found[asked[hit]] = at[hit]
            on = ~hit & ((at + 1) % BLOCK > 0) & (at + 1 < len(self.excess))
            asked, at = asked[on], at[on] + 1
        return found

    def find_close(self) -> np.ndarray:
        """Where each node closes."""
        below = self.excess[self.places] - 1
        found = self._in_block(self.places + 1, below)
        asked = np.flatnonzero(found < 0)
        block = (self.places[asked] + 1) // BLOCK
        for height, least in enumerate(self.least[:-1]):
            # The next block of this size is looked at from its left neighbour; otherwise the search goes up.
            right = block % 2 == 0
            right[right] = least[block[right] + 1] <= below[asked[right]]
            here, at = asked[right], block[right] + 1
            for lower in reversed(self.least[:height]):
                at = 2 * at + (lower[2 * at] > below[here])
            found[here] = self._in_block(at * BLOCK, below[here])
            asked, block = asked[~right], block[~right] // 2
        return found

    def ends(self) -> np.ndarray:
        """For each node the number of the first node after all that is below it."""
        return np.cumsum(self.opens)[self.find_close()]

    def leaves(self) -> np.ndarray:
        """Whether a node closes right after it opens."""
        return ~self.opens[self.places + 1]

    def parents(self) -> np.ndarray:
        """The number of the node above each one; -1 for the first."""
        n, depth = len(self.places), self.excess[self.places]
        order = np.sort(depth * n + np.arange(n))
        above = np.searchsorted(order, (depth - 1) * n + np.arange(n)) - 1
        return np.where(depth > 1, order[above] % n, -1)


def range_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of the values from each node to its end."""
    sums = np.append(0, np.cumsum(values))
    return sums[ends] - sums[: len(values)]


def range_least(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least value from each node to its end."""
    starts, out, table, step = np.arange(len(values)), values.copy(), values, 1
    while len(table):
        fits = (ends - starts >= step) & (ends - starts < 2 * step)
        out[fits] = np.minimum(table[starts[fits]], table[ends[fits] - step])
        table, step = np.minimum(table[:-step], table[step:]) if len(table) > step else table[:0], 2 * step
    return out
