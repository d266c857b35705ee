"""Cross-validation, backtesting and recursive feature elimination for regression trees."""

import operator
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.models.growing import (
    STAT_COLUMNS,
    LABEL_OFFSET,
    TREE_NO,
    Grower,
    grow_trees,
    build_weighted_samples,
)
from hashmark.models.pipeline import TreeSpec
from hashmark.models.scoring import LEAF_ID_COL, Forest
from hashmark.models.tree import ROOT_ID, Tally, Tree
from hashmark.session import stored

HOLDOUT_KEY_COL = "_part"


@dataclass(frozen=True)
class HoldoutResult:
    """A fitted tree and the per-node label statistics of its holdout set."""

    tree: Tree
    tallies: dict[int, Tally]

    @property
    def n_train(self) -> int:
        return self.tree.root.row_count

    @property
    def n_test(self) -> int:
        return self.tallies[ROOT_ID].rows

    def test_rmse(self, depth: int) -> float:
        """Return the holdout RMSE of the tree pruned to ``depth``. Depth 0 always predicts the training mean."""
        return self.tree.pruned(depth).rmse(self.tallies)


@dataclass(frozen=True)
class DepthSearchResult:
    """Cross-validation results: the mean and population standard deviation of the fold RMSEs per depth.

    All fields are empty when there are fewer than two folds.
    """

    folds: dict[int, HoldoutResult]
    mean_rmse: dict[int, float]
    std_rmse: dict[int, float]

    @property
    def best_depth(self) -> int | None:
        """The depth with the lowest mean RMSE, preferring the smaller depth on ties."""
        return min(sorted(self.mean_rmse), key=self.mean_rmse.get, default=None)


def cross_validate(
    df: DataFrame, spec: TreeSpec, fold: Column, depths: Sequence[int]
) -> DepthSearchResult:
    """Cross-validate all ``depths`` on the same folds. Supports any numeric label.

    Pruning a greedy tree equals fitting a shallower one, so one tree per fold covers every depth.
    The trees for all folds are trained in shared passes.
    """
    folds = _evaluate_holdouts(
        df, replace(spec, max_depth=max(depths)), fold, operator.ne
    )
    rmses_by_depth = {
        depth: [holdout.test_rmse(depth) for holdout in folds.values()]
        for depth in depths
        if folds
    }
    mean_rmse, std_rmse = (
        {depth: agg_fn(rmses) for depth, rmses in rmses_by_depth.items()}
        for agg_fn in (fmean, pstdev)
    )
    return DepthSearchResult(folds, mean_rmse, std_rmse)


def backtest(
    df: DataFrame, spec: TreeSpec, period_col: str
) -> dict[int, HoldoutResult]:
    """Run an expanding-window backtest: test on each period after the first, training on all earlier periods."""
    return _evaluate_holdouts(
        df.filter(F.col(period_col).isNotNull()), spec, F.col(period_col), operator.lt
    )


def assign_folds_by_key(key: str, n_folds: int) -> Column:
    """Assign folds by an integer key so related rows share a fold. Null keys go to fold 0."""
    return F.coalesce(F.pmod(F.col(key), F.lit(n_folds)), F.lit(0))


def assign_balanced_folds(n_folds: int) -> Column:
    """Assign rows round-robin to folds of near-equal size, regardless of key distribution.

    Each round starts at a hashed offset, so periodic patterns in the row order do not concentrate in one fold.
    Row order must be deterministic, as it is for file scans, for retried tasks to assign the same folds.
    """
    row_id = F.monotonically_increasing_id()
    offset = F.pmod(
        F.xxhash64(F.call_function("div", row_id, F.lit(n_folds))), F.lit(n_folds)
    )
    return F.pmod(row_id + offset, F.lit(n_folds))


def eliminate_features(
    df: DataFrame, spec: TreeSpec
) -> Iterator[tuple[int, str, Tree]]:
    """Repeatedly drop the feature with the smallest error reduction and refit. Ties drop the later feature.

    Yields the feature count, the next feature to drop, and the current tree.
    """
    grower = Grower.binned(build_weighted_samples(df, spec), spec)
    tree = grower.grow().get(0)
    while tree is not None:
        importances = tree.error_drops(grower.features)
        least_important = min(reversed(grower.features), key=importances.get)
        yield len(grower.features), least_important, tree
        tree = (
            grower.drop_feature(least_important)[0]
            if len(grower.features) > 1
            else None
        )


def _evaluate_holdouts(
    df: DataFrame,
    spec: TreeSpec,
    holdout_key: Column,
    train_predicate: Callable[[Column, Column], Column],
) -> dict[int, HoldoutResult]:
    """Evaluate one tree per holdout key, trained on the rows matching ``train_predicate(row_key, holdout_key)``."""
    samples_df = build_weighted_samples(
        df.withColumn(HOLDOUT_KEY_COL, holdout_key.cast("int")), spec, [HOLDOUT_KEY_COL]
    )
    cardinality_exprs = (
        F.approx_count_distinct(name, rsd=0.2) for name in spec.features
    )
    holdout_keys, *cardinalities = samples_df.agg(
        F.sort_array(F.collect_set(HOLDOUT_KEY_COL)), *cardinality_exprs
    ).first()
    if len(holdout_keys) < 2:
        return {}
    samples_df = _cluster_samples(
        samples_df, dict(zip(spec.features, cardinalities, strict=True))
    )
    replicated_df = samples_df.withColumn(TREE_NO, F.explode(F.lit(holdout_keys)))
    trees = grow_trees(
        replicated_df.filter(train_predicate(F.col(HOLDOUT_KEY_COL), F.col(TREE_NO))),
        spec,
    )

    forest = Forest.of(df.sparkSession, trees, HOLDOUT_KEY_COL, spec.features)
    scored_df = forest.find_leaves(
        forest.prepare(samples_df.filter(F.col(HOLDOUT_KEY_COL).isin(*trees)))
    )
    leaf_stats = defaultdict(dict)
    for tree_no, leaf_id, offset, *sums in (
        scored_df.groupBy(HOLDOUT_KEY_COL, LEAF_ID_COL, LABEL_OFFSET)
        .sum(*STAT_COLUMNS)
        .collect()
    ):
        leaf_stats[tree_no][leaf_id] = Tally.of_sums(*sums, offset)
    return {
        tree_no: HoldoutResult(tree, tree.tallies(leaf_stats[tree_no]))
        for tree_no, tree in sorted(trees.items())
    }


def _cluster_samples(
    samples_df: DataFrame, cardinalities: Mapping[str, int]
) -> DataFrame:
    """Range-partition the samples across all cores and sort them by feature, for reuse by multiple trees.

    Each task then aggregates only a subset of the leaves. Sorting by the lowest-cardinality features
    first gives the longest runs of samples with the same decision path.
    """
    sort_cols = sorted(cardinalities, key=cardinalities.get)
    n_partitions = max(
        samples_df.sparkSession.sparkContext.defaultParallelism,
        len(samples_df.inputFiles()),
    )
    return stored(
        samples_df.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
    )
