"""Plain Python representation of a fitted regression tree.

Traversal starts at node 0 and follows ``left_id`` if the feature value is at or below the threshold,
otherwise ``right_id``, until it reaches a leaf.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from fractions import Fraction
from typing import NamedTuple

ROOT_ID = 0
# Relative tolerance: a centered sum of squares below this fraction of the raw sum of squares is rounding error.
ROUNDING = 1e-14
NODES_TYPE = (
    "array<struct<id: int, feature: string, threshold: double, left_id: int, right_id: int,"
    " prediction: double, gain: double, row_count: bigint>>"
)


class Tally(NamedTuple):
    """Label statistics: count (``rows``), sum (``total``) and sum of squared deviations from the mean (``scatter``)."""

    rows: int = 0
    total: float = 0
    scatter: float = 0

    @classmethod
    def of_sums(
        cls, n_rows: float, total: float, sum_squares: float, offset: float = 0
    ) -> "Tally":
        """Build from the sum and sum of squares of the labels, both computed after subtracting ``offset``."""
        sse = sum_squares - total * (total / n_rows)
        return cls(
            int(n_rows),
            total + offset * n_rows,
            sse if sse > ROUNDING * abs(sum_squares) else 0.0,
        )

    @property
    def mean(self) -> float:
        return self.total / self.rows

    def plus(self, other: "Tally") -> "Tally":
        between_group_ss = (
            (self.mean - other.mean) ** 2 / (1 / self.rows + 1 / other.rows)
            if self.rows and other.rows
            else 0
        )
        return Tally(
            self.rows + other.rows,
            self.total + other.total,
            self.scatter + other.scatter + between_group_ss,
        )

    def squared_error(self, prediction: float) -> float:
        """Return the sum of squared errors for a constant prediction."""
        return (
            self.scatter + self.rows * (self.mean - prediction) ** 2
            if self.rows
            else 0.0
        )


def error_drop(left: Tally, right: Tally) -> Fraction:
    """Return a split's exact reduction in the sum of squared errors, or 0 if either side is empty."""
    if not (left.rows and right.rows):
        return Fraction(0)
    scaled_mean_diff = (
        Fraction(left.total) * right.rows - Fraction(right.total) * left.rows
    )
    return scaled_mean_diff**2 / (left.rows * right.rows * (left.rows + right.rows))


@dataclass(frozen=True)
class Node:
    """A tree node whose ``prediction`` is the mean label of its ``row_count`` rows.

    ``gain`` is the split's reduction in label variance. Split fields are None for leaves. ``variance`` is
    set on newly fitted leaves but is not persisted in the registry.
    """

    id: int
    prediction: float
    row_count: int
    feature: str | None = None
    threshold: float | None = None
    left_id: int | None = None
    right_id: int | None = None
    gain: float | None = None
    variance: float | None = field(default=None, compare=False)

    @property
    def label_variance(self) -> float:
        """The stored variance, falling back to the Bernoulli variance for this mean."""
        return (
            self.prediction * (1 - self.prediction)
            if self.variance is None
            else max(self.variance, 0.0)
        )

    @property
    def is_leaf(self) -> bool:
        return self.feature is None

    def as_leaf(self) -> "Node":
        return Node(self.id, self.prediction, self.row_count, variance=self.variance)


class Tree:
    def __init__(self, nodes: Iterable[Node]):
        self.nodes = {node.id: node for node in nodes}

    @classmethod
    def from_records(cls, records: Iterable[Mapping]) -> "Tree":
        """Deserialize a tree from the elements of a ``NODES_TYPE`` column."""
        return cls(Node(**record) for record in records)

    def records(self) -> list[dict]:
        """Serialize the nodes as the elements of a ``NODES_TYPE`` column."""
        return [
            {k: v for k, v in asdict(node).items() if k != "variance"}
            for _, node in self.numbered()
        ]

    @property
    def root(self) -> Node:
        return self.nodes[ROOT_ID]

    @property
    def depth(self) -> int:
        """The number of splits on the longest path."""
        return max(heap_index for heap_index, _ in self.numbered()).bit_length() - 1

    @property
    def leaves(self) -> list[Node]:
        return [node for node in self.nodes.values() if node.is_leaf]

    def numbered(self) -> Iterator[tuple[int, Node]]:
        """Yield (heap index, node) pairs breadth-first. The root is 1 and the children of i are 2i and 2i + 1."""
        queue = deque([(1, self.root)])
        while queue:
            heap_index, node = queue.popleft()
            yield heap_index, node
            if not node.is_leaf:
                queue.append((2 * heap_index, self.nodes[node.left_id]))
                queue.append((2 * heap_index + 1, self.nodes[node.right_id]))

    def cut_at(self, should_prune: Callable[[int, Node], bool]) -> "Tree":
        """Return a copy in which each node matching ``should_prune(heap_index, node)`` becomes a leaf."""
        retained_nodes = {}
        for heap_index, node in self.numbered():
            parent = retained_nodes.get(heap_index // 2)
            if heap_index == 1 or (parent and not parent.is_leaf):
                retained_nodes[heap_index] = (
                    node.as_leaf() if should_prune(heap_index, node) else node
                )
        return Tree(retained_nodes.values())

    def pruned(self, depth: int) -> "Tree":
        """Return the tree pruned to ``depth``. Splits are greedy, so this equals a fit at that depth."""
        return self.cut_at(lambda heap_index, _: heap_index >= 2**depth)

    def training_rmse(self) -> float:
        """Compute the training RMSE from the leaf variances."""
        squared_errors = (leaf.row_count * leaf.label_variance for leaf in self.leaves)
        return math.sqrt(math.fsum(squared_errors) / self.root.row_count)

    def error_drops(self, features: Sequence[str]) -> dict[str, float]:
        """Return each feature's total reduction in the sum of squared errors, or 0 if it is unused."""
        reductions = dict.fromkeys(features, 0.0)
        for _, node in self.numbered():
            if not node.is_leaf:
                reductions[node.feature] += (node.gain or 0.0) * (node.row_count or 0)
        return reductions

    def thresholds(self, feature: str) -> list[float]:
        """Return the distinct split thresholds for ``feature`` in ascending order."""
        return sorted(
            {node.threshold for node in self.nodes.values() if node.feature == feature}
        )

    def tallies(self, leaf_stats: Mapping[int, Tally]) -> dict[int, Tally]:
        """Roll up per-leaf label statistics to every node."""
        node_stats = {}
        for _, node in reversed(list(self.numbered())):
            if node.is_leaf:
                node_stats[node.id] = leaf_stats.get(node.id, Tally())
            else:
                node_stats[node.id] = node_stats[node.left_id].plus(
                    node_stats[node.right_id]
                )
        return node_stats

    def rmse(self, node_stats: Mapping[int, Tally]) -> float:
        """Compute the RMSE on another dataset from its ``node_stats`` in this tree or a deeper version of it."""
        squared_errors = (
            node_stats[leaf.id].squared_error(leaf.prediction) for leaf in self.leaves
        )
        return math.sqrt(math.fsum(squared_errors) / node_stats[ROOT_ID].rows)

    def reweighted(self, node_stats: Mapping[int, Tally]) -> "Tree":
        """Return a copy with the same splits and predictions, but row counts and gains from ``node_stats``."""

        def compute_gain(node: Node) -> float | None:
            if node.is_leaf:
                return None
            reduction = error_drop(node_stats[node.left_id], node_stats[node.right_id])
            return float(reduction / node_stats[node.id].rows) if reduction else 0.0

        return Tree(
            replace(node, row_count=node_stats[node.id].rows, gain=compute_gain(node))
            for node in self.nodes.values()
        )


def normalize_to_proportions(values: Mapping[str, float]) -> dict[str, float]:
    """Normalize the values to sum to 1, or return all zeros if their sum is 0."""
    total = math.fsum(values.values())
    return {name: value / total if total else 0.0 for name, value in values.items()}
