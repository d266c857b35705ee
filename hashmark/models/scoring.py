"""Score rows with saved trees entirely inside the JVM.

A tree is encoded as an array of nodes that reference their children by index, so each level is one array
lookup. The generated code therefore grows with the depth, not with the number of nodes or trees, and
each row can be scored by a different tree.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.functions.columns import string_array_sql
from hashmark.functions.features import all_finite, feature_array
from hashmark.models.tree import ROOT_ID, Tree
from hashmark.operators.projection import evaluate_once
from hashmark.session import checkpoint_df, create_local_df

TREE_COL = "_tree"
FEATURE_VALUES_COL = "_values"
LEAF_ID_COL = "_leaf_id"
LEAF_PREDICTION_COL = "_leaf_prediction"
# The root is at index 0. A leaf's child indices are MISSING_INDEX.
PACKED_TREE_TYPE = (
    "array<struct<id: int, feature: int, threshold: double, left: int, right: int,"
    " prediction: double>>"
)
# About 30 MB of packed trees.
BROADCAST_LIMIT_NODES = 500_000
MISSING_INDEX = -1


def pack_tree(tree: Tree, features: Sequence[str]) -> list[dict]:
    """Encode a tree as a ``PACKED_TREE_TYPE`` value, replacing feature names with their indices in ``features``."""
    nodes = [node for _, node in tree.numbered()]
    index_by_id = {node.id: index for index, node in enumerate(nodes)}
    return [
        {
            "id": node.id,
            "feature": MISSING_INDEX if node.is_leaf else features.index(node.feature),
            "threshold": 0.0 if node.is_leaf else node.threshold,
            "left": index_by_id.get(node.left_id, MISSING_INDEX),
            "right": index_by_id.get(node.right_id, MISSING_INDEX),
            "prediction": node.prediction,
        }
        for node in nodes
    ]


def pack_stored_trees(runs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the stored ``nodes`` column with a packed ``TREE_COL``; the DataFrame equivalent of ``pack_tree``."""
    feature_expr = f"""coalesce(
        nullif(array_position({string_array_sql(features)}, n.feature), 0),
        if(n.feature IS NULL, 0, raise_error('A tree splits on unknown feature ' || n.feature))) - 1"""
    left_expr, right_expr = (
        f"coalesce(array_position(_ids, n.{side}_id), 0) - 1"
        for side in ("left", "right")
    )
    node_expr = f"struct(n.id, {feature_expr}, coalesce(n.threshold, 0), {left_expr}, {right_expr}, n.prediction)"
    root_first_expr = (
        f"filter(nodes, n -> n.id = {ROOT_ID}) || filter(nodes, n -> n.id <> {ROOT_ID})"
    )
    return (
        runs.withColumn("nodes", F.expr(root_first_expr))
        .withColumn("_ids", F.expr("transform(nodes, n -> n.id)"))
        .withColumn(
            TREE_COL,
            F.expr(f"transform(nodes, n -> {node_expr})").cast(PACKED_TREE_TYPE),
        )
        .drop("nodes", "_ids")
    )


def traverse_tree(rows: DataFrame, depth: int) -> tuple[DataFrame, list[str]]:
    """Traverse each row's ``TREE_COL`` using ``FEATURE_VALUES_COL``; return the result and its node column names.

    A row that reaches a leaf early stays there, so the last column holds every row's leaf.

    Each level references the previous one several times, so predicate pushdown would expand a filter
    exponentially. Callers must pass the node columns through a generator expression before filtering on them.
    """
    level_cols = [f"_level_{level}" for level in range(depth + 1)]
    rows = rows.selectExpr("*", f"get({TREE_COL}, 0) AS {level_cols[0]}")
    for parent, child in pairwise(level_cols):
        child_idx = f"if(get({FEATURE_VALUES_COL}, {parent}.feature) <= {parent}.threshold, {parent}.left, {parent}.right)"
        rows = rows.selectExpr(
            "*",
            f"if({parent}.left = {MISSING_INDEX}, {parent}, get({TREE_COL}, {child_idx})) AS {child}",
        )
    return rows, level_cols


@dataclass(frozen=True)
class Scorer(ABC):
    """Base class for scoring with trees over ``features`` that are at most ``depth`` splits deep."""

    features: Sequence[str]
    depth: int

    @abstractmethod
    def attach(self, rows: DataFrame) -> DataFrame:
        """Add ``TREE_COL``, which is null for rows with no matching tree."""

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Assemble the feature columns into ``FEATURE_VALUES_COL`` and add ``TREE_COL``."""
        return self.attach(
            rows.withColumn(FEATURE_VALUES_COL, feature_array(self.features))
        )

    def find_leaves(self, prepared_df: DataFrame) -> DataFrame:
        """Add ``LEAF_ID_COL`` and ``LEAF_PREDICTION_COL``. Requires ``TREE_COL`` and ``FEATURE_VALUES_COL``."""
        traversed_df, level_cols = traverse_tree(prepared_df, self.depth)
        leaf = F.col(level_cols[-1])
        return evaluate_once(
            traversed_df,
            prepared_df.columns,
            **{LEAF_ID_COL: leaf.id, LEAF_PREDICTION_COL: leaf.prediction},
        )

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the prediction column, which is null where any feature is null, NaN or infinite."""
        prediction = F.when(all_finite(self.features), F.col(LEAF_PREDICTION_COL))
        return self.find_leaves(self.prepare(rows)).select(
            *rows.columns, prediction.alias(name)
        )


@dataclass(frozen=True)
class OneTree(Scorer):
    """Scores every row with the same tree, embedded in the query plan as a literal."""

    tree: Tree

    @classmethod
    def of(cls, tree: Tree, features: Sequence[str]) -> "OneTree":
        return cls(features, tree.depth, tree)

    def attach(self, rows: DataFrame) -> DataFrame:
        tree_literal = F.from_json(
            F.lit(json.dumps(pack_tree(self.tree, self.features))), PACKED_TREE_TYPE
        )
        return rows.withColumn(TREE_COL, tree_literal)


@dataclass(frozen=True)
class Forest(Scorer):
    """Scores rows by joining them to a table with one ``TREE_COL`` value per join key.

    The table is broadcast if it has at most ``BROADCAST_LIMIT_NODES`` nodes. A larger forest uses a
    shuffle join, where adaptive query execution handles skewed keys.
    """

    keys: Sequence[str]
    trees: DataFrame
    n_nodes: int

    @classmethod
    def stored(
        cls, runs: DataFrame, keys: Sequence[str], features: Sequence[str]
    ) -> "Forest":
        """Build a forest from a table with unique ``keys``, ``max_depth`` and ``nodes``, without collecting trees."""
        packed_df = checkpoint_df(pack_stored_trees(runs, features))
        tree_size = F.array_size(TREE_COL)
        depth, n_nodes = packed_df.agg(
            F.max(F.least("max_depth", F.floor(tree_size / 2))), F.sum(tree_size)
        ).first()
        return cls(
            features, depth or 0, keys, packed_df.drop("max_depth"), n_nodes or 0
        )

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        trees: Mapping[int, Tree],
        key: str,
        features: Sequence[str],
    ) -> "Forest":
        """Build a forest from in-memory trees, using their numbers as the join column ``key``."""
        rows = [(tree_no, pack_tree(tree, features)) for tree_no, tree in trees.items()]
        depth = max((tree.depth for tree in trees.values()), default=0)
        n_nodes = sum(len(nodes) for _, nodes in rows)
        return cls(
            features,
            depth,
            [key],
            create_local_df(spark, rows, {key: "int", TREE_COL: PACKED_TREE_TYPE}),
            n_nodes,
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        can_broadcast = self.n_nodes <= BROADCAST_LIMIT_NODES
        return rows.join(
            F.broadcast(self.trees) if can_broadcast else self.trees,
            list(self.keys),
            "left",
        )
