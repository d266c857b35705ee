"""A k-d tree over count vectors, with construction and search vectorized per level."""

from dataclasses import dataclass

import numpy as np

UNBOUNDED = 1 << 40


@dataclass(frozen=True)
class KdTree:
    """Array-backed k-d tree.

    Node ``i`` routes counts up to ``cuts[i]`` on ``axes[i]`` to child ``lefts[i]``, and larger counts to
    ``lefts[i] + 1``. Its bounding box spans ``lows[i]`` to ``highs[i]`` on that axis. Leaves have 0 in ``lefts``.
    The leaves cover the whole space, so a tree built on a sample also partitions unseen vectors.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    lefts: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: float = 1) -> "KdTree":
        """Build a tree by splitting each node at the mean of the axis that gives the most balanced split.

        A node becomes a leaf when it has at most ``leaf_size`` points or all its points are identical.
        """
        sizes = np.array([len(points)])
        n_nodes = 1
        levels = []
        lows, highs = (np.full((1, points.shape[1]), bound) for bound in (0, UNBOUNDED))
        while len(sizes):
            nodes = np.arange(len(sizes))
            starts = np.cumsum(sizes) - sizes
            node_ids = np.repeat(nodes, sizes)
            means = np.add.reduceat(points, starts, dtype=np.int64) // sizes[:, None]
            n_above = np.add.reduceat(points > means[node_ids], starts, dtype=np.int64)
            balance = np.minimum(n_above, sizes[:, None] - n_above)
            axes = balance.argmax(axis=1)
            cuts = means[nodes, axes]
            is_split = (sizes > leaf_size) & (balance[nodes, axes] > 0)
            lefts = 2 * (np.cumsum(is_split) - 1)
            levels.append(
                (
                    axes,
                    cuts,
                    lows[nodes, axes],
                    highs[nodes, axes],
                    np.where(is_split, n_nodes + lefts, 0),
                )
            )

            is_right = points[np.arange(len(points)), axes[node_ids]] > cuts[node_ids]
            children = (lefts[node_ids] + is_right)[is_split[node_ids]]
            points, sizes = points[is_split[node_ids]][
                np.argsort(children, kind="stable")
            ], np.bincount(children)
            lows = np.repeat(lows[is_split], 2, axis=0)
            highs = np.repeat(highs[is_split], 2, axis=0)
            (
                highs[lefts[is_split], axes[is_split]],
                lows[lefts[is_split] + 1, axes[is_split]],
            ) = (cuts[is_split], cuts[is_split] + 1)
            n_nodes += len(sizes)
        return cls(*map(np.concatenate, zip(*levels, strict=True)))

    def search(
        self, queries: np.ndarray, max_excess: int, max_deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query rows and the leaves whose bounding boxes are within range of them.

        The L1 distance to a box has two parts: the query's excess above its upper bounds and deficit below its
        lower bounds. A subtree is pruned as soon as either part exceeds its limit.
        """
        rows = np.arange(len(queries))
        nodes, excess, deficit = np.zeros((3, len(queries)), np.int64)
        matched_rows = [rows[:0]]
        matched_leaves = [nodes[:0]]
        while len(rows):
            is_leaf = self.lefts[nodes] == 0
            matched_rows.append(rows[is_leaf])
            matched_leaves.append(nodes[is_leaf])
            rows, nodes, excess, deficit = (
                values[~is_leaf] for values in (rows, nodes, excess, deficit)
            )

            counts = queries[rows, self.axes[nodes]]
            cuts = self.cuts[nodes]
            left_excess = excess + np.maximum(
                np.minimum(counts, self.highs[nodes]) - cuts, 0
            )
            right_deficit = deficit + np.maximum(
                cuts + 1 - np.maximum(counts, self.lows[nodes]), 0
            )
            left = left_excess <= max_excess
            right = right_deficit <= max_deficit
            rows = np.append(rows[left], rows[right])
            nodes = np.append(self.lefts[nodes[left]], self.lefts[nodes[right]] + 1)
            excess, deficit = np.append(left_excess[left], excess[right]), np.append(
                deficit[left], right_deficit[right]
            )
        return np.concatenate(matched_rows), np.concatenate(matched_leaves)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        rows, leaves = self.search(points, 0, 0)
        return leaves[np.argsort(rows)]
