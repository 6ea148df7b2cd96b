"""Run-length grammars of symbol sequences, built by recompression, and how far two places agree.

Two steps alternate until one symbol is left.  Block compression replaces each run of one
symbol by a new symbol.  Pair compression deals the symbols into left and right ones and
replaces each left symbol that a right one follows, with it.  New symbols are named after
what they stand for, so equal stretches get equal names but for a few symbols at their ends.
That lets a comparison of two places climb to long symbols and come down again, in a number
of steps that grows with the logarithm of the sequence's length.
"""

from __future__ import annotations

import numpy as np

from .words import MULTIPLIER, mix


class Grammar:
    """Levels of a sequence.  ``names[h]`` are the symbols of level ``h``, ``first[h]`` where
    each begins on the level below and ``parent[h]`` which symbol of the level above holds it.
    Odd levels hold blocks, even ones pairs."""

    def __init__(self, symbols: np.ndarray):
        self.names, self.first, self.parent = [symbols], [np.zeros(0, np.int32)], []
        while len(self.names[-1]) > 1:
            below, level = self.names[-1], len(self.names)
            begins = np.ones(len(below), dtype=bool)
            if level % 2:
                begins[1:] = below[1:] != below[:-1]
                first = np.flatnonzero(begins)
                length = np.diff(first, append=len(below))
                names = below[first]
                long = length > 1
                names[long] = mix(names[long] * MULTIPLIER + length[long].astype(np.uint64))
            else:
                right = mix(below + np.uint64(level)) & np.uint64(1) == 1
                begins[1:] = right[:-1] | ~right[1:]
                first = np.flatnonzero(begins)
                names = below[first]
                pairs = np.flatnonzero(np.diff(first, append=len(below)) == 2)
                names[pairs] = mix(mix(names[pairs] * MULTIPLIER) + below[first[pairs] + 1])
            self.parent.append((np.cumsum(begins) - 1).astype(np.int32))
            self.first.append(np.append(first, len(below)).astype(np.int32))
            self.names.append(names)

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many symbols from there on are equal.

        The sequence must end in a symbol that occurs nowhere else.
        """
        x, y, query = a.astype(np.int32), b.astype(np.int32), np.arange(len(a))
        stopped = []
        for level in range(len(self.names)):
            if level == len(self.parent) or not len(x):
                stopped.append((x, y, query))
                break
            names, parent, first = self.names[level], self.parent[level], self.first[level + 1]
            up, vp = parent[x], parent[y]
            inside = np.flatnonzero((first[up] != x) | (first[vp] != y))
            differs = np.zeros(len(x), dtype=bool)
            if len(inside):
                # Finish the symbol of the level above that a place stands in the middle of.
                u, v = x[inside], y[inside]
                equal = names[u] == names[v]
                if level % 2 == 0:
                    left_u, left_v = first[up[inside] + 1] - u, first[vp[inside] + 1] - v
                    step = np.where(equal, np.minimum(left_u, left_v), 0)
                    differs[inside] = ~equal | (left_u != left_v)
                else:
                    step = equal.astype(np.int32)
                    differs[inside] = ~equal
                x[inside] += step
                y[inside] += step
            stopped.append((x[differs], y[differs], query[differs]))
            x, y, query = parent[x[~differs]], parent[y[~differs]], query[~differs]
        x, y, query = stopped.pop()
        for level in range(len(stopped), 0, -1):
            # The symbols at x and y differ here, so at most their beginnings agree below.
            names, first = self.names[level - 1], self.first[level]
            u, v = first[x], first[y]
            equal = names[u] == names[v]
            most = np.minimum(first[x + 1] - u, first[y + 1] - v)
            step = np.where(equal, most if level % 2 else 1, 0).astype(np.int32)
            at = stopped[level - 1]
            x, y, query = (np.concatenate(p) for p in zip((u + step, v + step, query), at))
        out = np.zeros(len(a), dtype=np.int64)
        out[query] = x - a[query]
        return out
