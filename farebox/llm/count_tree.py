"""A small R-tree over group counts that finds similar sets among the members of one bucket.

Elements are hashed into groups; a set is the point of its group counts.
Two sets share at most the sum of the smaller counts, and a set shares at
most that much with any point of a node, taking the node's largest counts.
Only pairs whose bound allows the similarity are intersected.
"""

from __future__ import annotations

import numpy as np

LEAF = 32


class Groups:
    """Sets joined so far (union-find)."""

    def __init__(self, n: int):
        self._above = list(range(n))

    def root(self, i: int) -> int:
        while self._above[i] != i:
            self._above[i] = self._above[self._above[i]]
            i = self._above[i]
        return i

    def join(self, i: int, j: int) -> None:
        self._above[self.root(i)] = self.root(j)

    def roots(self) -> np.ndarray:
        return np.array([self.root(i) for i in range(len(self._above))])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``percent`` / 100."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def spanning_links(sets: list[np.ndarray], percent: int, joined: list | None = None,
                   sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that are connected, without the redundant ones.

    ``joined`` gives a label per set; sets of equal label count as connected.
    With ``sides``, sets of the same side are not compared.
    """
    groups = Groups(len(sets))
    first: dict = {}
    for i, label in enumerate(joined or []):
        groups.join(i, first.setdefault(label, i))
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    sides = None if sides is None else sides[order]
    width = 1 << int(np.clip(np.ceil(np.log2(max(np.median(sizes), 1))), 5, 9))
    points = np.zeros((len(sets), width), np.int32)
    for at, i in enumerate(order):
        points[at] = np.bincount((sets[i] >> np.uint64(40)).astype(np.int64) & (width - 1), minlength=width)
    leaves = range(0, len(sets), LEAF)
    largest = np.array([points[x:x + LEAF].max(axis=0) for x in leaves])
    least = percent / (100 + percent)  # of both sizes, that similar sets share

    links = []
    # From each set to those of its size or larger, up to the largest that can be similar.
    stops = np.searchsorted(sizes * percent, sizes * 100, side="right")
    for at, i in enumerate(order):
        begin, stop = at + 1, int(stops[at])
        if begin >= stop:
            continue
        near = np.arange(begin, stop)
        if len(near) > LEAF:
            nodes = np.arange(begin // LEAF, (stop - 1) // LEAF + 1)
            bound = np.minimum(largest[nodes], points[at]).sum(axis=1)
            nodes = nodes[bound >= least * (sizes[at] + sizes[np.maximum(nodes * LEAF, begin)]) - 1e-6]
            near = (nodes[:, None] * LEAF + np.arange(LEAF)).reshape(-1)
            near = near[(near >= begin) & (near < stop)]
        if sides is not None:
            near = near[sides[near] != sides[at]]
        shared = np.minimum(points[near], points[at]).sum(axis=1)
        for other in near[shared >= least * (sizes[at] + sizes[near]) - 1e-6]:
            j = order[other]
            if groups.root(i) != groups.root(j) and similar(sets[i], sets[j], percent):
                groups.join(i, j)
                links.append((int(i), int(j)))
    return links
