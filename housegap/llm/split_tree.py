"""A tree that splits vectors among points and remembers how far its branches lie from each point.

Every node holds some split points; a vector belongs to the nearest one. For each
split point and each branch, the node stores the least and greatest distance
between the point and the vectors of the branch. A search that wants vectors within
an annulus around its own can leave out every branch whose distances rule that out.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Split points of a node, and sampled vectors below which a branch is not split again.
BRANCHES = 12
LEAF_SAMPLE = 250
MAX_DEPTH = 10
#: Distances are rounded; a branch is only left out if it misses by more than this share.
_SLACK = 1e-9


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row of ``a`` from every row of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T), 0)


@dataclass
class Node:
    points: np.ndarray
    #: Node number of each branch, or -1 - leaf number.
    children: list[int] = field(default_factory=list)
    #: Least and greatest distance of each split point (row) from each branch (column).
    low: np.ndarray | None = None
    high: np.ndarray | None = None


class SplitTree:
    """A tree learnt from a sample. Distances are added from all vectors by ``set_ranges``."""

    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE, seed: int = 11):
        self.nodes: list[Node] = []
        self.paths: list[list[tuple[int, int]]] = []  # of each leaf: (node, branch) from the root down
        self.norms: np.ndarray | None = None  # of each leaf: least and greatest squared length
        self._rng = np.random.default_rng(seed)
        self._grow(sample, [], branches, leaf_sample)

    def _grow(self, sample: np.ndarray, path: list[tuple[int, int]], branches: int, leaf_sample: int) -> int:
        splits = len(sample) > leaf_sample and len(path) < MAX_DEPTH
        points = self._far_apart(sample, branches) if splits else sample[:1]
        if path and len(points) < 2:
            self.paths.append(path)
            return -len(self.paths)
        number = len(self.nodes)
        self.nodes.append(node := Node(points if len(points) else np.zeros((1, sample.shape[1]))))
        nearest = squared_distances(sample, node.points).argmin(1) if len(sample) else np.zeros(0)
        for branch in range(len(node.points)):
            part = sample[nearest == branch]
            # One lone split point, as for a small sample, has nothing to split.
            below = part if len(node.points) > 1 else part[:0]
            node.children.append(self._grow(below, [*path, (number, branch)], branches, leaf_sample))
        return number

    def _far_apart(self, sample: np.ndarray, branches: int) -> np.ndarray:
        """Greedily chosen points of the sample, each as far as possible from those before it."""
        drawn = sample[self._rng.permutation(len(sample))[:branches * 20]]
        chosen, gap = [0], squared_distances(drawn, drawn[:1])[:, 0]
        while len(chosen) < branches and gap.max() > 0:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, squared_distances(drawn, drawn[chosen[-1:]])[:, 0])
        return drawn[chosen]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the leaf that each vector belongs to."""
        out = np.zeros(len(vectors), dtype=np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            number, rows = waiting.pop()
            node = self.nodes[number]
            nearest = squared_distances(vectors[rows], node.points).argmin(1)
            for branch, child in enumerate(node.children):
                inside = rows[nearest == branch]
                if child < 0:
                    out[inside] = -1 - child
                elif len(inside):
                    waiting.append((child, inside))
        return out

    def spans(self, leaf: int, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest distance of a leaf's vectors from all split points on its path, then squared length."""
        points = np.concatenate([self.nodes[number].points for number, _ in self.paths[leaf]])
        away = np.column_stack([np.sqrt(squared_distances(vectors, points)), (vectors * vectors).sum(1)])
        return away.min(0), away.max(0)

    def set_ranges(self, spans: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        """Take in the spans of each leaf that holds vectors; other leaves are never searched."""
        for node in self.nodes:
            shape = (len(node.points), len(node.children))
            node.low, node.high = np.full(shape, np.inf), np.full(shape, -np.inf)
        self.norms = np.array([[np.inf, -np.inf]] * len(self.paths))
        for leaf, (low, high) in spans.items():
            at = 0
            for number, branch in self.paths[leaf]:
                node, end = self.nodes[number], at + len(self.nodes[number].points)
                node.low[:, branch] = np.minimum(node.low[:, branch], low[at:end])
                node.high[:, branch] = np.maximum(node.high[:, branch], high[at:end])
                at = end
            self.norms[leaf] = low[at], high[at]

    def reached(self, vectors: np.ndarray, least: np.ndarray, most: np.ndarray) -> list[np.ndarray]:
        """For each leaf, the rows of ``vectors`` whose inner product with one of its vectors may lie in a window.

        ``least`` and ``most`` have one row of window ends per vector. With the lengths of
        the vectors known, a window of inner products is an annulus of distances.
        """
        out = [np.zeros(0, dtype=np.int64)] * len(self.paths)
        shortest, longest = self.norms[:, 0].min(), self.norms[:, 1].max()
        if shortest > longest:  # no vectors at all
            return out
        own = (vectors * vectors).sum(1)[:, None]
        inner = np.sqrt(np.maximum(own + shortest - 2 * most, 0)) * (1 - _SLACK) - _SLACK
        with np.errstate(invalid="ignore"):
            furthest = own + longest - 2 * least
        outer = np.where((furthest >= 0) & (least <= most), np.sqrt(np.maximum(furthest, 0)) * (1 + _SLACK) + _SLACK, -1)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            number, rows = waiting.pop()
            node = self.nodes[number]
            away = np.sqrt(squared_distances(vectors[rows], node.points))[:, :, None]
            # By the triangle inequality, a vector of a branch lies at least and at most so far away.
            nearest = np.maximum(np.maximum(away - node.high, node.low - away).max(1), 0)
            furthest = (away + node.high).min(1)
            slack = _SLACK * away.max(1)
            fits = ((nearest - slack)[:, :, None] <= outer[rows][:, None, :]) \
                & ((furthest + slack)[:, :, None] >= inner[rows][:, None, :])
            for branch, child in enumerate(node.children):
                inside = rows[fits[:, branch].any(1)]
                if child < 0:
                    out[-1 - child] = inside
                elif len(inside):
                    waiting.append((child, inside))
        return out
