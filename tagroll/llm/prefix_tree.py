"""Similarity join of sets inside one group, over a prefix tree.

Every set is a sequence in one global order, rarest n-gram first. The tree keeps
EDGE n-grams on each edge, so sets that begin alike share nodes, and the overlap
counted on the way down to a node is shared by all sets below it. A subtree is
left as soon as the overlap so far plus the longest rest below it can no longer
reach the required similarity for the smallest set in it.
"""

from __future__ import annotations

import numpy as np

EDGE = 8


class _Level:
    """Nodes of one depth: their n-grams, bounds of the sets below, children and
    the sets that end there."""

    def __init__(self, rows: np.ndarray, parent: np.ndarray, grams: np.ndarray, sizes: np.ndarray, rest: np.ndarray):
        key = np.concatenate([parent[:, None], grams], axis=1)
        order = np.lexsort(key.T[::-1])
        new = np.ones(len(rows), bool)
        new[1:] = (key[order[1:]] != key[order[:-1]]).any(axis=1)
        start = np.flatnonzero(new)
        self.node = np.empty(len(rows), np.int64)
        self.node[order] = np.cumsum(new) - 1
        self.grams = grams[order[start]]
        self.parent = parent[order[start]]
        self.least_size = np.minimum.reduceat(sizes[order], start)
        self.longest_rest = np.maximum.reduceat(rest[order], start)
        self.rows, self.starts = rows[order], start
        ends = order[rest[order] == 0]
        self.end_rows, end_nodes = rows[ends], self.node[ends]
        self.end_first = np.searchsorted(end_nodes, np.arange(len(start) + 1))


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of several ranges, and the range each belongs to."""
    count = last - first
    owner = np.repeat(np.arange(len(first)), count)
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[owner], owner


def linked_groups(grams: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the least index of its component, where two sets link when
    100 * overlap >= percent * union.

    `grams` has each set's n-grams in global order; n-grams that occur in no
    other set may be left out, `sizes` counts them all the same. Pairs already
    in one component are not compared again, so a family of near copies costs
    about as much as its size, not its square.
    """
    count = len(grams)
    label = np.arange(count)
    lengths = np.array([len(g) for g in grams], np.int64)
    sizes = np.asarray(sizes, np.int64)
    if count < 2:
        return label
    if count == 2:
        overlap = len(np.intersect1d(*grams, assume_unique=True))
        return np.array([0, int((100 + percent) * overlap < percent * sizes.sum())])
    names, flat = np.unique(np.concatenate(grams), return_inverse=True)
    first = np.concatenate([[0], np.cumsum(lengths)])
    blank = len(names)
    levels: list[_Level] = []
    rows, parent = np.flatnonzero(lengths > 0), np.zeros((lengths > 0).sum(), np.int64)
    while len(rows):
        depth = len(levels) * EDGE
        at = first[rows][:, None] + depth + np.arange(EDGE)
        inside = depth + np.arange(EDGE) < lengths[rows][:, None]
        block = np.where(inside, flat[np.minimum(at, len(flat) - 1)], blank)
        level = _Level(rows, parent, block, sizes[rows], np.maximum(lengths[rows] - depth - EDGE, 0))
        levels.append(level)
        more = lengths[rows] > depth + EDGE
        rows, parent = rows[more], level.node[more]
    if not levels:
        return label
    child_first = [np.searchsorted(below.parent, np.arange(len(above.grams) + 1))
                   for above, below in zip(levels, levels[1:])]
    top = levels[0]
    member = np.zeros(blank + 1, bool)
    for x in range(count):
        own = flat[first[x]:first[x + 1]]
        if not len(own):
            continue
        below = label[top.rows]
        nodes = np.flatnonzero((np.minimum.reduceat(below, top.starts) != label[x])
                               | (np.maximum.reduceat(below, top.starts) != label[x]))
        if not len(nodes):
            continue
        member[own] = True
        overlap = np.zeros(len(nodes), np.int64)
        found = []
        for depth, level in enumerate(levels):
            overlap = overlap + member[level.grams[nodes]].sum(axis=1)
            most = overlap + np.minimum(level.longest_rest[nodes], len(own) - overlap)
            keep = (100 + percent) * most >= percent * (sizes[x] + level.least_size[nodes])
            nodes, overlap = nodes[keep], overlap[keep]
            if not len(nodes):
                break
            at, owner = _spread(level.end_first[nodes], level.end_first[nodes + 1])
            ended = level.end_rows[at]
            found.append(ended[(100 + percent) * overlap[owner] >= percent * (sizes[x] + sizes[ended])])
            if depth + 1 == len(levels):
                break
            nodes, owner = _spread(child_first[depth][nodes], child_first[depth][nodes + 1])
            overlap = overlap[owner]
            if not len(nodes):
                break
        member[own] = False
        joined = np.unique(label[np.concatenate([*found, [x]])])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    return label
