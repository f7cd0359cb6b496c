"""Context-tree weighting over bytes: mixes Krichevsky-Trofimov estimates of all context depths.

A byte is eight binary decisions, one in each of the 255 nodes of a binary tree. Each decision has
a context tree of its own over the bytes before. A node at depth d estimates the next bit from its
counts; weighting mixes that with what its children, one byte further back, say. All counts are
those of the training text, so every place with the same context and byte has the same probability.

Contexts and their next byte are packed in one number: the nearest byte first, the next byte last.
"""

from __future__ import annotations

import numpy as np

_TABLE = 1 << 16
_HALVES = np.concatenate([[0.0], np.cumsum(np.log(np.arange(_TABLE) + 0.5))])
_WHOLES = np.concatenate([[0.0], np.cumsum(np.log(np.arange(_TABLE) + 1.0))])


def _rising(n: np.ndarray, table: np.ndarray, first: float) -> np.ndarray:
    """log of ``first * (first + 1) * ...`` with ``n`` factors: from a table, or by Stirling's series for large ``n``."""
    out = table[np.minimum(n, _TABLE).astype(np.int64)]
    large = n > _TABLE
    if large.any():
        series = lambda z: (z - 0.5) * np.log(z) - z + 1 / (12 * z)
        out[large] = table[_TABLE] + series(n[large] + first) - series(_TABLE + first)
    return out


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log of the Krichevsky-Trofimov probability of a bit sequence with these counts."""
    return _rising(zeros, _HALVES, 0.5) + _rising(ones, _HALVES, 0.5) - _rising(zeros + ones, _WHOLES, 1.0)


def shorter(keys: np.ndarray) -> np.ndarray:
    """Drop the farthest context byte of each key."""
    return (keys >> np.uint64(16) << np.uint64(8)) | (keys & np.uint64(255))


def weigh(keys: np.ndarray, counts: np.ndarray, depth: int, stop: int, below: list | None = None, chance: np.ndarray | None = None):
    """Work up the trees from ``depth`` to depth ``stop``.

    ``keys`` are sorted and distinct, ``counts`` their numbers in the training text (0 for keys of other texts).
    ``below`` and ``chance`` carry on from a deeper part of the trees: log probabilities of the children, for each
    decision, and the probability of each key's bits so far.

    Returns the keys at depth ``stop`` with their counts, the children's log probabilities for its parents, and the bits' probabilities.
    """
    own = np.arange(len(keys))  # the place of each original key among those of the current depth
    chance = np.full((8, len(keys)), 0.5) if chance is None else chance
    below = [None] * 8 if below is None else below
    for d in range(depth, stop - 1, -1):
        parents, up = np.unique(shorter(keys), return_inverse=True) if d else (keys, own)
        for b in range(8):
            node = keys >> np.uint64(8 - b)
            first = np.flatnonzero(np.diff(node, prepend=~node[:1]))
            run = np.repeat(np.arange(len(first)), np.diff(first, append=len(keys)))
            bit = (keys >> np.uint64(7 - b) & np.uint64(1)).astype(np.float64)
            total, ones = np.add.reduceat(counts, first), np.add.reduceat(counts * bit, first)
            here = estimate(total - ones, ones)
            right = (ones[run] + 0.5) / (total[run] + 1)
            guess = np.where(bit == 1, right, 1 - right)
            if below[b] is None:
                chance[b], weighted = guess[own], here
            else:
                weighted = np.logaddexp(here, below[b][: len(first)]) - np.log(2)
                share = np.exp(here - np.log(2) - weighted)[run][own]
                chance[b] = share * guess[own] + (1 - share) * chance[b]
            if d:
                above = parents >> np.uint64(8 - b)
                number = np.cumsum(np.diff(above, prepend=above[:1]) != 0)
                below[b] = np.bincount(number[up[first]], weighted, number[-1] + 1)
        if d:
            counts = np.bincount(up, counts, len(parents))
            keys, own = parents, up[own]
    return keys, counts, below, chance, own
