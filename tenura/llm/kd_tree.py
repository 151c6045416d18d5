"""A balanced, array-backed kd-tree with vectorised traversal."""

from dataclasses import dataclass
from math import ceil, log2
from typing import Self

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """Node ``n`` (1-based) routes points above ``cuts[n]`` on ``axes[n]`` to node ``2n + 1`` and the rest to ``2n``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: float) -> Self:
        """Split each node at the median of its highest-variance axis until there are at least ``min_leaves`` leaves."""
        num_leaves = 1 << ceil(log2(max(min_leaves, 1)))
        axes = np.zeros(num_leaves, np.intp)
        thresholds = np.zeros(num_leaves)
        points_by_node = {1: points}
        for node in range(1, num_leaves):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                thresholds[node] = np.median(node_points[:, axes[node]])
            right_mask = node_points[:, axes[node]] > thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~right_mask],
                node_points[right_mask],
            )
        return cls(axes, thresholds)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the 0-based leaf index of each point."""
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.axes)


def box_distances(
    point: np.ndarray, box_mins: np.ndarray, box_maxs: np.ndarray
) -> np.ndarray:
    """Return the squared distance from ``point`` to each bounding box, a lower bound for any point inside that box."""
    axis_distances = np.maximum(np.maximum(box_mins - point, point - box_maxs), 0)
    return np.einsum("ij,ij->i", axis_distances, axis_distances)
