"""Explain trees as DataFrames of splits, feature importances, node coverage and decision paths."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.models.evaluation import run_outcomes
from hashmark.models.scoring import FEATURE_VALUES_COL, Scorer, traverse_tree
from hashmark.models.tree import ROOT_ID, Tree, normalize_to_proportions
from hashmark.session import create_local_df

NODE_TABLE_COLUMNS = {
    "node_id": "int",
    "feature": "string",
    "threshold": "double",
    "gain": "double",
    "n_rows": "bigint",
    "prediction": "double",
}
IMPORTANCE_COLUMNS = {
    "feature": "string",
    "error_drop": "double",
    "importance": "double",
    "importance_rank": "int",
}


def node_table(spark: SparkSession, tree: Tree | None) -> DataFrame:
    """Return one row per node. The root has ID 1, and node i has children 2i and 2i + 1."""
    rows = [
        (
            node_id,
            node.feature,
            node.threshold,
            node.gain,
            node.row_count,
            node.prediction,
        )
        for node_id, node in (tree.numbered() if tree else ())
    ]
    return create_local_df(spark, rows, NODE_TABLE_COLUMNS)


def importance_table(
    spark: SparkSession, error_reductions: Mapping[str, float]
) -> DataFrame:
    """Rank features by their fraction of the total squared error reduction, descending, breaking ties by name."""
    ranked = sorted(
        normalize_to_proportions(error_reductions).items(),
        key=lambda item: (-item[1], item[0]),
    )
    rows = [
        (name, error_reductions[name], importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_local_df(spark, rows, IMPORTANCE_COLUMNS)


def node_coverage(
    runs: DataFrame, rows: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return every node of every run, with the count and mean label of the valid rows that reach it.

    Rows are counted only at the leaves, and each leaf's counts are then rolled up to its ancestors.
    """
    nodes = _nodes_with_paths(runs)
    leaf_counts = run_outcomes(runs, rows, features, label).withColumnRenamed(
        "leaf_id", "node_id"
    )
    nodes_with_counts = nodes.join(
        leaf_counts.drop("prediction"), ["run_id", "node_id"], "left"
    )
    node_struct = F.struct(
        (F.array_size("path") - 1).alias("node_depth"),
        "feature",
        "threshold",
        "prediction",
    )
    return (
        nodes_with_counts.withColumn("passed", F.explode("path"))
        .groupBy("run_id", "passed")
        .agg(
            F.any_value(
                F.when(F.col("passed") == F.col("node_id"), node_struct), True
            ).alias("node"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            F.try_divide(F.sum("wins"), F.sum("n")).alias("win_rate"),
        )
        .select(
            "run_id", F.col("passed").alias("node_id"), "node.*", "n_rows", "win_rate"
        )
    )


def _nodes_with_paths(runs: DataFrame) -> DataFrame:
    """Return one row per stored node, with ``path`` listing the IDs from the root to that node."""

    def prepend_parent(path: Column, _: Column) -> Column:
        head_id = F.get(path, 0)
        parent_position = F.greatest(
            F.array_position("lefts", head_id), F.array_position("rights", head_id)
        )
        return F.when(head_id == ROOT_ID, path).otherwise(
            F.array_prepend(path, F.get("ids", (parent_position - 1).cast("int")))
        )

    adjacency_df = runs.select(
        "run_id",
        F.least("max_depth", F.array_size("nodes")).alias("levels"),
        F.col("nodes.id").alias("ids"),
        F.col("nodes.left_id").alias("lefts"),
        F.col("nodes.right_id").alias("rights"),
        "nodes",
    )
    path = F.aggregate(F.sequence(F.lit(0), "levels"), F.array("id"), prepend_parent)
    return adjacency_df.select(
        "run_id", "levels", "ids", "lefts", "rights", F.inline("nodes")
    ).select(
        "run_id",
        F.col("id").alias("node_id"),
        "feature",
        "threshold",
        "prediction",
        path.alias("path"),
    )


def decision_paths(
    scorer: Scorer, rows: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per split on each valid row's decision path, with the resulting change in prediction."""
    traversed_df, level_cols = traverse_tree(scorer.prepare(rows), max(scorer.depth, 1))
    path = [F.col(name) for name in level_cols]
    feature_names = F.lit(list(scorer.features))

    def build_split_struct(step_no: int, node: Column, child: Column) -> Column:
        value = F.get(FEATURE_VALUES_COL, node.feature)
        return F.struct(
            F.lit(step_no).alias("step_no"),
            node.id.alias("node_id"),
            F.get(feature_names, node.feature).alias("feature"),
            node.threshold.alias("threshold"),
            value.alias("feature_value"),
            (value <= node.threshold).alias("went_left"),
            (child.prediction - node.prediction).alias("prediction_change"),
            path[-1].prediction.alias("prediction"),
            (child.id != node.id).alias("_moved"),
        )

    splits = [
        build_split_struct(step_no, *pair)
        for step_no, pair in enumerate(pairwise(path), start=1)
    ]
    # Use inline_outer: with inline, the optimizer would infer a filter and push it down through every tree level.
    exploded_df = traversed_df.select(
        *keep_cols, F.array(*splits).alias("_splits")
    ).select(*keep_cols, F.inline_outer("_splits"))
    return exploded_df.filter("_moved").drop("_moved")
