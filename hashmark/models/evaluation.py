"""Evaluate saved trees against a binary (0/1) label.

A tree has few distinct predictions, so one pass aggregates any number of rows into outcome counts: the row
count ``n`` and the positive count ``wins`` per ``prediction``. The metrics here are computed from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.columns import sum_where
from hashmark.models.registry import VERSION_KEY, Registry
from hashmark.models.scoring import (
    LEAF_ID_COL,
    LEAF_PREDICTION_COL,
    Forest,
    OneTree,
    Scorer,
)
from hashmark.models.tree import Tally
from hashmark.operators.joins import union_all
from hashmark.operators.running import with_windowed_totals

RUN_NO = "_run_no"
# At most about 4 MB of run numbers, if every tree is a single leaf.
NODES_PER_SCAN = 500_000


def outcome_counts(
    scorer: Scorer, rows: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Score valid rows and count them per group and leaf: ``leaf_id``, ``prediction``, ``n``, ``wins``."""
    leaf_cols = F.col(LEAF_ID_COL).alias("leaf_id"), F.col(LEAF_PREDICTION_COL).alias(
        "prediction"
    )
    return (
        scorer.find_leaves(scorer.prepare(rows))
        .groupBy(*by, *leaf_cols)
        .agg(F.count("*").alias("n"), F.sum(label).alias("wins"))
    )


def node_statistics(scorer: OneTree, rows: DataFrame, label: str) -> dict[int, Tally]:
    """Compute label statistics for the rows that reach each node of a single tree."""
    leaves = outcome_counts(scorer, rows, label).collect()
    return scorer.tree.tallies(
        {leaf.leaf_id: Tally.of_sums(leaf.n, leaf.wins, leaf.wins) for leaf in leaves}
    )


def run_outcomes(
    runs: DataFrame, rows: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute ``outcome_counts`` per ``run_id``, using each run's tree.

    Each scan of the rows scores one batch of runs, whose run numbers are sent to every task as an array. The total
    node count determines the number of batches, so the array stays small however large the run log grows.
    """
    numbered_runs = runs.select(
        "run_id", "max_depth", "nodes", F.monotonically_increasing_id().alias(RUN_NO)
    )
    forest = Forest.stored(numbered_runs, [RUN_NO], features)
    n_batches = forest.n_nodes // NODES_PER_SCAN + 1

    def cross_join_runs(batch_id: int) -> DataFrame:
        batch_trees = forest.trees.filter(
            F.pmod(F.xxhash64(RUN_NO), F.lit(n_batches)) == batch_id
        )
        return rows.withColumn(
            RUN_NO, F.explode(batch_trees.agg(F.collect_list(RUN_NO)).scalar())
        )

    counts = outcome_counts(
        forest, union_all(map(cross_join_runs, range(n_batches))), label, [RUN_NO]
    )
    return counts.join(forest.trees.select(RUN_NO, "run_id"), RUN_NO).drop(RUN_NO)


def version_outcomes(
    registry: Registry, rows: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute ``outcome_counts`` per model version. A run shared by several versions is scored once."""
    counts = run_outcomes(registry.registered_runs(), rows, features, label)
    return counts.join(registry.versions.select(*VERSION_KEY, "run_id"), "run_id").drop(
        "run_id"
    )


def error_metrics(counts: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Aggregate outcome counts per group into row count, actual and expected wins, their means, RMSE and MAE."""
    p = F.col("prediction")
    n = F.col("n")
    wins = F.col("wins")

    def mean(total: Column) -> Column:
        return F.try_divide(F.sum(total), F.sum(n))

    return counts.groupBy(*by).agg(
        F.sum(n).alias("n_rows"),
        F.sum(wins).alias("wins"),
        F.sum(p * n).alias("expected_wins"),
        mean(wins).alias("win_rate"),
        mean(p * n).alias("mean_prediction"),
        F.sqrt(mean(wins * (1 - p) * (1 - p) + (n - wins) * p * p)).alias("rmse"),
        mean(wins * F.abs(1 - p) + (n - wins) * F.abs(p)).alias("mae"),
    )


def rmse(label: str, prediction: str = "prediction") -> Column:
    """Return an aggregate expression for the root mean squared error of any scored DataFrame."""
    return F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))


def calibration(counts: DataFrame, by: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Compute the mean prediction and the observed win rate in equal-width prediction bins."""
    bin_index = F.least(F.floor(n_bins * F.col("prediction")), F.lit(n_bins - 1)).cast(
        "int"
    )
    metrics = error_metrics(counts, [*by, bin_index.alias("bin")])
    return metrics.select(*by, "bin", "n_rows", "mean_prediction", "win_rate")


def area_under_roc(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC per group: the probability that a positive scores above a negative, with ties counting half.

    The AUC is null for a group with no positives or no negatives.
    """
    class_counts = counts.groupBy(*by, "prediction").agg(
        F.sum("wins").alias("wins"), F.sum(F.col("n") - F.col("wins")).alias("others")
    )
    # Window partitions stay small: a group has at most one distinct prediction per leaf.
    cumulative_counts = with_windowed_totals(class_counts, by, "prediction", ["others"])
    negative_fraction_below = F.try_divide(
        F.col("others_before") + F.col("others") / 2, F.col("others_total")
    )
    return cumulative_counts.groupBy(*by).agg(
        F.sum("wins").alias("n_wins"),
        F.sum("others").alias("n_others"),
        F.try_divide(
            F.sum(F.col("wins") * negative_fraction_below), F.sum("wins")
        ).alias("auc"),
    )


def confusion_by_cutoff(counts: DataFrame, cutoff_pcts: Sequence[int]) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall for each cutoff.

    Predictions at or above the cutoff are classified as positive.
    """
    positives = F.col("wins")
    negatives = F.col("n") - F.col("wins")

    def build_confusion_matrix(cutoff_pct: int) -> Column:
        predicted_positive = F.col("prediction") >= cutoff_pct / 100
        return F.struct(
            F.lit(cutoff_pct).alias("cutoff_pct"),
            sum_where(predicted_positive, positives).alias("true_pos"),
            sum_where(predicted_positive, negatives).alias("false_pos"),
            sum_where(~predicted_positive, positives).alias("false_neg"),
            sum_where(~predicted_positive, negatives).alias("true_neg"),
        )

    tp, fp, fn, tn = map(F.col, ("true_pos", "false_pos", "false_neg", "true_neg"))
    matrices = counts.agg(
        F.array(*map(build_confusion_matrix, cutoff_pcts)).alias("matrices")
    )
    return matrices.select(F.inline("matrices")).withColumns(
        {
            "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
            "win_precision": F.try_divide(tp, tp + fp),
            "win_recall": F.try_divide(tp, tp + fn),
        }
    )
