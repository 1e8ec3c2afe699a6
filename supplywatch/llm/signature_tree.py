"""A join of token sets by signature trees.

Each set has a signature: a bitmap with one bit for each token's hash. A tree node holds
the OR of its members' bitmaps, their range of sizes, and the largest number of tokens
that a member loses to shared bits. Two sets under two nodes can share at most as many
tokens as the nodes share bits, plus those lost ones. Traversing two trees together drops
a pair of nodes as soon as this is less than any pair of their sizes would need.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

LEAF, FANOUT = 64, 8


@dataclass
class Level:
    """Nodes of one level: their bitmaps (64-bit words), smallest size and largest loss."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    lost: np.ndarray

    def merged(self, width: int) -> Level:
        """The level above, each node covering ``width`` consecutive nodes."""
        at = np.arange(0, len(self.least), width)
        return Level(
            np.bitwise_or.reduceat(self.bits, at, axis=0),
            np.minimum.reduceat(self.least, at),
            np.maximum.reduceat(self.most, at),
            np.maximum.reduceat(self.lost, at),
        )

    def possible(self, rows: np.ndarray, columns: np.ndarray, percent: int) -> np.ndarray:
        """For each row and column node, whether some pair below them can reach the similarity."""
        shared = np.bitwise_count(self.bits[rows, None] & self.bits[None, columns]).sum(axis=2, dtype=np.int64)
        shared += np.minimum(self.lost[rows, None], self.lost[None, columns])
        needed = percent * (self.least[rows, None] + self.least[None, columns])
        sizes = (100 * self.most[rows, None] >= percent * self.least[None, columns]) & (
            100 * self.most[None, columns] >= percent * self.least[rows, None]
        )
        return sizes & ((100 + percent) * shared >= needed)


def linked_classes(
    sizes: np.ndarray, bits: np.ndarray, percent: int, verify: Callable[[int, int], bool] | None = None
) -> np.ndarray:
    """Class number of every set, where sets that reach the similarity are in one class.

    With ``verify``, a pair counts only if it confirms it; pairs already in one class are
    not looked at again, so a group of many alike sets costs about one check per set.
    Without it, every pair that the signatures allow counts.
    """
    n = len(sizes)
    order = np.lexsort((bits[:, 0], sizes))
    sizes, bits = sizes[order].astype(np.int64), bits[order]
    sets = Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))
    classes = np.arange(n)

    def link(pairs: np.ndarray) -> None:
        while len(pairs := pairs[classes[pairs[:, 0]] != classes[pairs[:, 1]]]):
            now, pairs = pairs[:64], pairs[64:]
            for i, j in now:
                if classes[i] != classes[j] and (verify is None or verify(order[i], order[j])):
                    classes[classes == classes[j]] = classes[i]

    levels = [sets]
    width = LEAF
    while len(levels[-1].least) > 1:
        levels.append(levels[-1].merged(width))
        width = FANOUT
    pairs = [(0, 0)]
    for depth in range(len(levels) - 1, 0, -1):
        below, width = levels[depth - 1], LEAF if depth == 1 else FANOUT
        next_pairs = []
        for x, y in pairs:
            rows = np.arange(x * width, min((x + 1) * width, len(below.least)))
            columns = rows if x == y else np.arange(y * width, min((y + 1) * width, len(below.least)))
            i, j = np.nonzero(below.possible(rows, columns, percent))
            found = np.column_stack([rows[i], columns[j]])
            # nodes are compared with themselves, sets are not
            found = found[found[:, 0] < found[:, 1]] if depth == 1 else found[found[:, 0] <= found[:, 1]]
            if depth == 1:
                link(found)
            else:
                next_pairs += found.tolist()
        pairs = next_pairs
    out = np.empty(n, dtype=np.int64)
    out[order] = classes
    return out
