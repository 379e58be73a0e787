"""A hierarchical index over 64-bit fingerprints in Gray order, for searches by Hamming distance.

Fingerprints next to each other in Gray order share most of their bits. Sixteen
neighbours form a node that holds the bits they all share, sixteen nodes form
one of the next level, and so on. Bits shared by a whole node are compared once
for all of its fingerprints: the differences found on the way down add up, and
a node is left as soon as their sum exceeds the distance asked for.
"""

from __future__ import annotations

import numpy as np

FANOUT = 16
ALL_BITS = np.uint64(2**64 - 1)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Index over distinct codes; ``codes`` holds them in Gray order."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        pattern, shared = [self.codes], [np.full(len(codes), ALL_BITS)]
        while len(pattern[-1]) > FANOUT:
            starts = np.arange(0, len(pattern[-1]), FANOUT)
            ones = np.bitwise_and.reduceat(pattern[-1] & shared[-1], starts)
            zeros = np.bitwise_and.reduceat(~pattern[-1] & shared[-1], starts)
            pattern.append(ones)
            shared.append(ones | zeros)
        self.pattern = pattern
        # Each level compares only the bits that the level above has not compared yet.
        self.own = [s & ~np.repeat(above, FANOUT)[: len(s)]
                    for s, above in zip(shared, shared[1:])] + [shared[-1]]

    def near(self, queries: np.ndarray, distance: int, labels: np.ndarray | None = None,
             own_label: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query position, code position) at most ``distance`` bits apart.

        With ``labels`` per code and ``own_label`` per query, nodes whose codes
        all carry the query's own label are skipped.
        """
        uniform = self._uniform(labels) if labels is not None else None
        query = np.repeat(np.arange(len(queries)), len(self.pattern[-1]))
        node = np.tile(np.arange(len(self.pattern[-1])), len(queries))
        apart = np.zeros(len(node), np.uint8)
        for level in range(len(self.pattern) - 1, -1, -1):
            apart = apart + np.bitwise_count((queries[query] ^ self.pattern[level][node]) & self.own[level][node])
            keep = apart <= distance
            if uniform is not None:
                keep &= uniform[level][node] != own_label[query]
            query, node, apart = query[keep], node[keep], apart[keep]
            if level:
                width = len(self.pattern[level - 1])
                query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = node < width
                query, node, apart = query[inside], node[inside], apart[inside]
        return query, node

    def _uniform(self, labels: np.ndarray) -> list[np.ndarray]:
        """Per level, the label that all codes of a node carry, or -1."""
        levels = [labels]
        for _ in self.pattern[1:]:
            starts = np.arange(0, len(levels[-1]), FANOUT)
            low, high = np.minimum.reduceat(levels[-1], starts), np.maximum.reduceat(levels[-1], starts)
            levels.append(np.where(low == high, low, -1))
        return levels

    def linked(self, distance: int) -> np.ndarray:
        """For each code, the position of the first code of its group, where links of at most ``distance`` bits join groups."""
        parent = np.arange(len(self.codes))
        start, size = 0, FANOUT
        while start < len(self.codes):
            stop = min(len(self.codes), start + size)
            query, code = self.near(self.codes[start:stop], distance, parent, parent[start:stop])
            pairs = np.unique(np.stack([parent[query + start], parent[code]], axis=1), axis=0)
            for a, b in pairs.tolist():
                while parent[a] != a:
                    a = parent[a]
                while parent[b] != b:
                    b = parent[b]
                parent[max(a, b)] = min(a, b)
            while (parent[parent] != parent).any():
                parent = parent[parent]
            start, size = stop, min(2 * size, 512)
        return parent
