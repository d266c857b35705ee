"""Level-wise regression tree training from aggregated label statistics.

MLlib fits one tree per call, with thresholds drawn from a sample. This module is for jobs that need to
train many trees in shared passes over the data (folds, seasons, divisions), or one deterministic tree
that evaluates every threshold.

Each pass is one aggregation: route the samples to their current leaves, then compute the row count, label sum and
sum of squares per leaf, feature and value. Exact split finding collects only the best few candidates per leaf.
Binned split finding collects a fixed-size histogram per leaf, and derives the larger sibling's histogram by
subtraction from the parent's. The trees are held in driver memory, which scales to a few thousand trees.

The label may be any finite number. Integer sums are exact, so integer labels give the same trees regardless of
partitioning; with fractional labels, floating-point rounding may break ties between equally good splits.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property
from itertools import batched, chain, pairwise
from statistics import median_low

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hashmark.functions.features import feature_array
from hashmark.models.pipeline import TreeSpec
from hashmark.models.scoring import BROADCAST_LIMIT_NODES, FEATURE_VALUES_COL
from hashmark.models.tree import ROOT_ID, Node, Tally, Tree, error_drop
from hashmark.operators.running import PARTITION_ID_COL, with_running_totals
from hashmark.session import create_local_df, stored

TREE_NO = "tree_no"
LEAF_NO = "_leaf_no"
STAT_COLUMNS = ("n", "labels", "squares")
LABEL_OFFSET = "_label_origin"
OFFSET_SAMPLE_SIZE = 101
# Flat arrays keep the generated code for a deep traversal small enough for the JVM to JIT-compile it early.
ROUTE_COLUMNS = {
    "_feature": "array<int>",
    "_threshold": "array<double>",
    "_left": "array<int>",
    "_wanted": "array<int>",
}
# Gains this close to the best are compared again in exact arithmetic; floating-point error is far smaller.
GAIN_TOLERANCE = 1e-9
# About 50 MB of histograms with seven features and 32 bins.
HISTOGRAMS_PER_PASS = 4096

# (tree number, node ID)
type Leaf = tuple[int, int]


@dataclass(frozen=True)
class Split:
    """A split on the feature at index ``feature``. Rows at or below the threshold go left."""

    feature: int
    threshold: float
    left: Tally
    right: Tally

    @cached_property
    def error_drop(self) -> Fraction:
        return error_drop(self.left, self.right)

    @property
    def gain(self) -> float:
        """The reduction in label variance."""
        return float(self.error_drop / (self.left.rows + self.right.rows))


def build_weighted_samples(
    rows: DataFrame, spec: TreeSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Group valid rows by ``keep`` and the features into weighted samples with summed ``STAT_COLUMNS``.

    The result is materialized, so later passes do not rescan the source table. Without ``keep``, all
    samples belong to tree 0.
    """
    grouped = _with_label_stats(rows, spec).groupBy(
        *(keep or [F.lit(0).alias(TREE_NO)]), *spec.features, LABEL_OFFSET
    )
    return stored(grouped.agg(*(F.sum(stat).alias(stat) for stat in STAT_COLUMNS)))


def grow_trees(samples: DataFrame, spec: TreeSpec) -> dict[int, Tree]:
    """Grow one binned tree per ``TREE_NO`` in the output of ``build_weighted_samples``."""
    return Grower.binned(samples, spec).grow()


def grow_exact_tree(samples: DataFrame, spec: TreeSpec) -> Tree | None:
    """Grow a tree by evaluating every midpoint between adjacent feature values. Return None for empty input."""
    return Grower(samples, spec).grow().get(0)


def find_best_splits(rows: DataFrame, spec: TreeSpec) -> list[Split]:
    """Return the best split for each feature with at least two distinct values among the valid rows."""
    value_stats = _aggregate_feature_values(
        _with_label_stats(rows, spec), spec, [LABEL_OFFSET]
    )
    cumulative_stats = with_running_totals(
        value_stats, ["feature"], "value", STAT_COLUMNS
    )
    splits_by_feature = defaultdict(list)
    for row in _select_candidate_splits(
        cumulative_stats, ["feature", PARTITION_ID_COL]
    ).collect():
        splits_by_feature[row.feature].append(
            _build_split(row, _midpoint(row.previous, row.value))
        )
    return [_best(splits) for splits in splits_by_feature.values()]


class Grower:
    """Trains one tree per ``TREE_NO`` and holds the trees' current state.

    The children of node i are 2i + 1 and 2i + 2, so a node's ID determines its depth. If ``cuts`` is given,
    only those thresholds are evaluated; otherwise all thresholds are.
    """

    def __init__(
        self,
        samples: DataFrame,
        spec: TreeSpec,
        cuts: Mapping[int, list[float]] | None = None,
    ):
        self.samples = samples.withColumn(
            FEATURE_VALUES_COL, feature_array(spec.features)
        )
        self.spec = spec
        self.cuts = cuts
        self.features = list(spec.features)
        self._parents: dict[Leaf, np.ndarray] = {}
        root_stats = samples.groupBy(TREE_NO, LABEL_OFFSET).sum(*STAT_COLUMNS).collect()
        self._origins = {tree_no: offset for tree_no, offset, *_ in root_stats}
        self.trees = {
            tree_no: Tree([_build_leaf_node(ROOT_ID, Tally.of_sums(*sums, offset))])
            for tree_no, offset, *sums in root_stats
        }

    @classmethod
    def binned(cls, samples: DataFrame, spec: TreeSpec) -> "Grower":
        """Create a grower that discretizes each feature into at most ``spec.max_bins`` equal-frequency bins.

        Each tree's bin edges come from its own samples, so no data leaks between trees.
        """
        return cls(samples, spec, _compute_bin_edges(samples, spec))

    def grow(self, leaves: Collection[Leaf] | None = None) -> dict[int, Tree]:
        """Split the given leaves (default: all) level by level, until max depth or no split reduces the error."""
        if leaves is None:
            leaves = [
                (tree_no, leaf.id)
                for tree_no, tree in self.trees.items()
                for leaf in tree.leaves
            ]
        self._parents = {}
        while leaves := {leaf for leaf in leaves if self._can_split(*leaf)}:
            splits = (
                self._exact_splits(leaves)
                if self.cuts is None
                else self._binned_splits(leaves)
            )
            leaves = [
                (tree_no, child_id)
                for (tree_no, node_id), split in splits.items()
                if split.error_drop > 0
                for child_id in self._apply(self.trees[tree_no], node_id, split)
            ]
        return self.trees

    def drop_feature(self, name: str) -> dict[int, Tree]:
        """Exclude a feature and return the trees as if they had been trained without it.

        A split on another feature is still optimal for its node, so only subtrees rooted at a split on
        the dropped feature are regrown.
        """
        self.features = [feature for feature in self.features if feature != name]
        leaves_to_regrow = []
        for tree_no, tree in self.trees.items():
            self.trees[tree_no] = pruned = tree.cut_at(
                lambda _, node: node.feature == name
            )
            leaves_to_regrow += [
                (tree_no, leaf.id)
                for leaf in pruned.leaves
                if not tree.nodes[leaf.id].is_leaf
            ]
        return self.grow(leaves_to_regrow)

    def _can_split(self, number: int, node_id: int) -> bool:
        node = self.trees[number].nodes[node_id]
        return node_id < 2**self.spec.max_depth - 1 and node.variance > 0

    def _exact_splits(self, leaves: Collection[Leaf]) -> dict[Leaf, Split]:
        sorted_leaves = sorted(leaves)
        group_cols = [LEAF_NO, "feature"]
        value_stats = self._of_features(
            _sum_stats_by_value(self._values_in(sorted_leaves), [LEAF_NO, LABEL_OFFSET])
        )
        candidates = defaultdict(list)
        for row in _select_candidate_splits(
            with_running_totals(value_stats, group_cols, "value", STAT_COLUMNS),
            [*group_cols, PARTITION_ID_COL],
        ).collect():
            candidates[sorted_leaves[row[LEAF_NO]]].append(
                _build_split(row, _midpoint(row.previous, row.value))
            )
        return {leaf: _best(splits) for leaf, splits in candidates.items()}

    def _binned_splits(self, leaves: Collection[Leaf]) -> dict[Leaf, Split]:
        source_by_leaf = {leaf: self._cheaper_sibling(*leaf) for leaf in sorted(leaves)}
        histograms = {}
        for batch in batched(sorted(set(source_by_leaf.values())), HISTOGRAMS_PER_PASS):
            histograms |= self._histograms(batch)
        self._parents = {
            leaf: (
                histograms[leaf]
                if leaf == source
                else self._parents[_get_parent_key(*leaf)] - histograms[source]
            )
            for leaf, source in source_by_leaf.items()
        }
        sorted_leaves = list(self._parents)
        candidates = defaultdict(list)
        for leaf_idx, feature_idx, bin_idx, *child_sums in _find_candidate_splits(
            np.array(list(self._parents.values()))
        ):
            tree_no, _ = sorted_leaves[leaf_idx]
            child_stats = (
                Tally.of_sums(*sums, self._origins[tree_no]) for sums in child_sums
            )
            threshold = self.cuts[tree_no][
                feature_idx * _get_padded_bin_count(self.spec) + bin_idx
            ]
            candidates[sorted_leaves[leaf_idx]].append(
                Split(feature_idx, threshold, *child_stats)
            )
        return {leaf: _best(splits) for leaf, splits in candidates.items()}

    def _cheaper_sibling(self, number: int, node_id: int) -> Leaf:
        """Return the node to aggregate: the parent's smaller child if its histogram is cached, else this node."""
        if _get_parent_key(number, node_id) not in self._parents:
            return number, node_id
        nodes = self.trees[number].nodes
        parent = nodes[_get_parent_key(number, node_id)[1]]
        return number, min(
            parent.left_id,
            parent.right_id,
            key=lambda child_id: nodes[child_id].row_count,
        )

    def _histograms(self, leaves: Sequence[Leaf]) -> dict[Leaf, np.ndarray]:
        """Sum each leaf's ``STAT_COLUMNS`` by feature and bin. Bins of dropped features stay zero."""
        n_bins = _get_padded_bin_count(self.spec)
        histograms = np.zeros(
            (len(leaves), len(self.spec.features), n_bins, len(STAT_COLUMNS))
        )
        binned_df = _assign_bins(self._of_features(self._values_in(leaves)), n_bins)
        flat_index = F.expr(f"{LEAF_NO} * {len(self.spec.features) * n_bins}L + value")
        indices, *stats = (
            column.to_numpy()
            for column in binned_df.groupBy(flat_index)
            .sum(*STAT_COLUMNS)
            .toArrow()
            .columns
        )
        histograms.reshape(-1, len(STAT_COLUMNS))[indices] = np.column_stack(stats)
        return dict(zip(leaves, histograms, strict=True))

    def _values_in(self, leaves: Sequence[Leaf]) -> DataFrame:
        """Explode the samples in ``leaves`` into (``feature``, ``value``) rows, with the leaf index in ``LEAF_NO``.

        Only the tree data changes between passes, so Spark reuses the code it compiled for the first pass.
        """
        index_by_leaf = {leaf: index for index, leaf in enumerate(leaves)}
        rows = [
            (
                tree_no,
                *self._routes(tree_no, index_by_leaf),
                self.cuts[tree_no] if self.cuts else [],
            )
            for tree_no in sorted({tree_no for tree_no, _ in leaves})
        ]
        routes_df = create_local_df(
            self.samples.sparkSession,
            rows,
            {TREE_NO: "int", **ROUTE_COLUMNS, "_cuts": "array<double>"},
        )
        n_entries = sum(
            len(features) + len(bin_edges) for _, features, *_, bin_edges in rows
        )
        joined_df = self.samples.join(
            F.broadcast(routes_df) if n_entries <= BROADCAST_LIMIT_NODES else routes_df,
            TREE_NO,
        )
        node_expr, level_exprs = "0", []
        for level in range(self.spec.max_depth - 1):
            goes_right = f"get({FEATURE_VALUES_COL}, get(_feature, {node_expr})) > get(_threshold, {node_expr})"
            level_exprs.append(
                f"get(_left, {node_expr}) + if({goes_right}, 1, 0) AS _node_{level}"
            )
            node_expr = f"_node_{level}"
        routed_df = joined_df.selectExpr(
            "*", *level_exprs, f"get(_wanted, {node_expr}) AS {LEAF_NO}"
        )
        explode_expr = f"posexplode(if({LEAF_NO} IS NULL, NULL, {FEATURE_VALUES_COL})) AS (feature, value)"
        return routed_df.selectExpr(
            LEAF_NO, LABEL_OFFSET, *STAT_COLUMNS, "_cuts", explode_expr
        )

    def _routes(self, number: int, index_by_leaf: Mapping[Leaf, int]) -> Iterator[list]:
        """Flatten a tree into ``ROUTE_COLUMNS`` arrays. A right child follows the left, and a leaf points to itself."""
        nodes = [node for _, node in self.trees[number].numbered()]
        index_by_id = {node.id: index for index, node in enumerate(nodes)}
        routes = (
            (
                (
                    0,
                    math.inf,
                    index_by_id[node.id],
                    index_by_leaf.get((number, node.id)),
                )
                if node.is_leaf
                else (
                    self.spec.features.index(node.feature),
                    node.threshold,
                    index_by_id[node.left_id],
                    None,
                )
            )
            for node in nodes
        )
        return map(list, zip(*routes, strict=True))

    def _of_features(self, counts: DataFrame) -> DataFrame:
        if len(self.features) == len(self.spec.features):
            return counts
        return counts.filter(
            F.col("feature").isin([self.spec.features.index(f) for f in self.features])
        )

    def _apply(self, tree: Tree, node_id: int, split: Split) -> tuple[int, int]:
        left = _build_leaf_node(2 * node_id + 1, split.left)
        right = _build_leaf_node(2 * node_id + 2, split.right)
        parent = replace(
            tree.nodes[node_id],
            feature=self.spec.features[split.feature],
            threshold=split.threshold,
            left_id=left.id,
            right_id=right.id,
            gain=split.gain,
        )
        tree.nodes.update({node.id: node for node in (parent, left, right)})
        return left.id, right.id


def _with_label_stats(rows: DataFrame, spec: TreeSpec) -> DataFrame:
    """Add per-row ``STAT_COLUMNS``, with the label centered on ``LABEL_OFFSET``.

    Any offset gives the same trees, but centering on a typical label avoids precision loss when labels are large.
    """
    is_integer = rows.select(spec.label).dtypes[0][1] in ("tinyint", "smallint", "int")
    label = F.col(spec.label).cast("bigint" if is_integer else "double")
    offset = median_low(
        [value for (value,) in rows.select(label).take(OFFSET_SAMPLE_SIZE)] or [0]
    )
    centered = label - offset
    return rows.withColumns(
        {
            "n": F.lit(1),
            "labels": centered,
            "squares": F.pow(centered, 2),
            LABEL_OFFSET: F.lit(offset),
        }
    )


def _select_candidate_splits(
    cumulative_stats: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Evaluate a split just below each value and keep those within ``GAIN_TOLERANCE`` of their window's best.

    If no split in a window has positive gain, only the one with the lowest value is kept.
    """
    contrast = "double(labels_before) * n_total - double(labels_total) * n_before"
    gain = f"pow({contrast}, 2) / n_before / (n_total - n_before)"
    window = f"OVER (PARTITION BY {', '.join(partition_cols)})"
    return (
        cumulative_stats.filter("previous IS NOT NULL")
        .selectExpr("*", f"{gain} AS _gain")
        .selectExpr(
            "*", f"max(_gain) {window} AS _best", f"min(value) {window} AS _lowest"
        )
        .filter(
            f"if(_best > 0, _gain >= _best * {1 - GAIN_TOLERANCE}D, value = _lowest)"
        )
    )


def _find_candidate_splits(
    histograms: np.ndarray,
) -> Iterator[tuple[int, int, int, list[float], list[float]]]:
    """Evaluate a split just above each non-empty bin and keep those with positive gain near their leaf's best.

    Yields the leaf index, feature index, bin index, and the left and right ``STAT_COLUMNS`` sums.
    """
    cumulative_stats = histograms.cumsum(axis=2)
    leaf_idx, feature_idx, bin_idx = histograms[..., 0].nonzero()
    left = cumulative_stats[leaf_idx, feature_idx, bin_idx]
    right = cumulative_stats[leaf_idx, feature_idx, -1] - left
    (n_left, sum_left, _), (n_right, sum_right, _) = left.T, right.T
    gains = (sum_left * n_right - sum_right * n_left) ** 2 / np.where(
        n_right > 0, n_left * n_right, np.inf
    )
    best_gains = np.zeros(len(histograms))
    np.maximum.at(best_gains, leaf_idx, gains)
    is_candidate = (gains > 0) & (gains >= best_gains[leaf_idx] * (1 - GAIN_TOLERANCE))
    return zip(
        *(
            array[is_candidate].tolist()
            for array in (leaf_idx, feature_idx, bin_idx, left, right)
        ),
        strict=True,
    )


def _get_parent_key(number: int, node_id: int) -> Leaf:
    return number, (node_id - 1) // 2


def _best(splits: Sequence[Split]) -> Split:
    """Return the split with the largest error reduction, breaking ties by lowest feature index, then threshold."""
    return max(
        splits, key=lambda split: (split.error_drop, -split.feature, -split.threshold)
    )


def _build_split(row: Row, threshold: float) -> Split:
    left = [row[f"{stat}_before"] for stat in STAT_COLUMNS]
    right = [row[f"{stat}_total"] - row[f"{stat}_before"] for stat in STAT_COLUMNS]
    return Split(
        row.feature,
        threshold,
        *(Tally.of_sums(*sums, row[LABEL_OFFSET]) for sums in (left, right)),
    )


def _build_leaf_node(node_id: int, stats: Tally) -> Node:
    return Node(node_id, stats.mean, stats.rows, variance=stats.scatter / stats.rows)


def _midpoint(low: float, high: float) -> float:
    """Return the midpoint of ``low`` and ``high``, or ``low`` if no double lies between them."""
    midpoint = low / 2 + high / 2
    return midpoint if low <= midpoint < high else low


def _aggregate_feature_values(
    samples: DataFrame, spec: TreeSpec, by: Sequence[str]
) -> DataFrame:
    exploded_features = F.posexplode(feature_array(spec.features)).alias(
        "feature", "value"
    )
    return _sum_stats_by_value(
        samples.select(*by, *STAT_COLUMNS, exploded_features), by
    )


def _sum_stats_by_value(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return values_df.groupBy(*by, "feature", "value").agg(
        *(F.expr(f"sum({stat}) AS {stat}") for stat in STAT_COLUMNS)
    )


def _get_padded_bin_count(spec: TreeSpec) -> int:
    """Return the number of bins per feature, rounded up to a power of two for binary search."""
    return 1 << (spec.max_bins - 1).bit_length()


def _compute_bin_edges(samples: DataFrame, spec: TreeSpec) -> dict[int, list[float]]:
    """Compute each tree's upper bin edges, padded with infinity per feature and concatenated in feature order.

    A low-cardinality feature gets one bin per distinct value. Otherwise a value is binned by the middle
    rank of its rows, so a very frequent value gets its own bin. The quantiles are exact, so the edges do
    not depend on how the samples are partitioned.
    """
    counts = _aggregate_feature_values(samples, spec, [TREE_NO]).selectExpr(
        TREE_NO, "feature", "value", "n", "1 AS one"
    )
    quantile_bin = f"{spec.max_bins} * (2 * n_before + n) div (2 * n_total)"
    bins_df = (
        with_running_totals(counts, [TREE_NO, "feature"], "value", ["n", "one"])
        .groupBy(
            TREE_NO,
            "feature",
            F.expr(f"if(one_total <= {spec.max_bins}, one_before, {quantile_bin})"),
        )
        .agg(F.min("value"), F.max("value"))
    )
    ranges_by_tree = defaultdict(lambda: [[] for _ in spec.features])
    for tree_no, feature_idx, _, min_value, max_value in bins_df.collect():
        ranges_by_tree[tree_no][feature_idx].append((min_value, max_value))

    def build_padded_edges(bin_ranges: list[tuple[float, float]]) -> list[float]:
        edges = [
            _midpoint(lower[1], upper[0])
            for lower, upper in pairwise(sorted(bin_ranges))
        ]
        return edges + [math.inf] * (_get_padded_bin_count(spec) - len(edges))

    return {
        tree_no: list(chain(*map(build_padded_edges, ranges)))
        for tree_no, ranges in ranges_by_tree.items()
    }


def _assign_bins(values_df: DataFrame, n_bins: int) -> DataFrame:
    """Replace each ``value`` with the index of the first edge in ``_cuts`` at or above it, using binary search."""
    index_expr = f"feature * {n_bins}"
    search_exprs = []
    while n_bins > 1:
        n_bins //= 2
        search_exprs.append(
            f"if(get(_cuts, {index_expr} + {n_bins - 1}) < value, {index_expr} + {n_bins}, {index_expr}) AS _at_{n_bins}"
        )
        index_expr = f"_at_{n_bins}"
    return values_df.selectExpr("*", *search_exprs).withColumn(
        "value", F.expr(index_expr)
    )
