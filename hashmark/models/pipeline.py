"""The MLlib model: a vector assembler and a regression tree, fitted and saved as one pipeline."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession

from hashmark.models.tree import ROOT_ID, Node, Tree
from hashmark.sources.filesystem import list_names, escape_glob

FEATURES_COL = "features"
# The subset of MLlib's saved node schema that is read here. A leaf's child IDs are -1.
SAVED_NODE_SCHEMA = (
    "id int, prediction double, impurityStats array<double>, rawCount bigint, gain double,"
    " leftChild int, rightChild int, split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>"
)


@dataclass(frozen=True)
class TreeSpec:
    """Features, label and hyperparameters of a tree. ``max_bins`` limits the candidate thresholds per feature."""

    features: Sequence[str]
    label: str
    max_depth: int = 4
    max_bins: int = 32
    seed: int = 42

    @property
    def columns(self) -> list[str]:
        """The columns required for training."""
        return [*self.features, self.label]


def fit_pipeline(train_df: DataFrame, spec: TreeSpec) -> PipelineModel:
    """Fit a pipeline on the raw feature columns. The input must be non-empty and contain only valid rows."""
    assembler = VectorAssembler(inputCols=list(spec.features), outputCol=FEATURES_COL)
    regressor = DecisionTreeRegressor(
        featuresCol=FEATURES_COL,
        labelCol=spec.label,
        maxDepth=spec.max_depth,
        maxBins=spec.max_bins,
        seed=spec.seed,
    )
    return Pipeline(stages=[assembler, regressor]).fit(train_df.select(*spec.columns))


def build_pipeline_from_tree(
    spark: SparkSession, tree: Tree, features: Sequence[str]
) -> PipelineModel:
    """Convert any tree to a pipeline like that of ``fit_pipeline``, which plain MLlib can save, load and apply.

    PySpark can only build a tree model by fitting, so the nodes are created through MLlib's JVM classes.
    """
    jvm = spark._jvm.org.apache.spark
    gateway = spark.sparkContext._gateway
    leaf_cls = jvm.ml.tree.LeafNode
    internal_cls = jvm.ml.tree.InternalNode
    split_cls = jvm.ml.tree.ContinuousSplit
    calculator_cls = jvm.mllib.tree.impurity.VarianceCalculator

    def build_java_node(node: Node):
        n_rows = node.row_count or 0
        mean = node.prediction
        variance = node.label_variance
        stats = gateway.new_array(gateway.jvm.double, 3)
        stats[:] = [float(n_rows), n_rows * mean, n_rows * (variance + mean**2)]
        if node.is_leaf:
            return leaf_cls(mean, variance, calculator_cls(stats, n_rows))
        children = build_java_node(tree.nodes[node.left_id]), build_java_node(
            tree.nodes[node.right_id]
        )
        split = split_cls(features.index(node.feature), node.threshold)
        return internal_cls(
            mean,
            variance,
            node.gain or 0.0,
            *children,
            split,
            calculator_cls(stats, n_rows),
        )

    java_model = jvm.ml.regression.DecisionTreeRegressionModel(
        build_java_node(tree.root), len(features)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL)
    return PipelineModel(
        [assembler, DecisionTreeRegressionModel._from_java(java_model)]
    )


def extract_tree(model: PipelineModel) -> Tree:
    """Extract the tree from an in-memory pipeline, so that it can score alongside other trees in one scan."""
    assembler, regressor = model.stages

    def iter_nodes(java_node, node_id: int) -> Iterator[Node]:
        node = Node(
            node_id, java_node.prediction(), java_node.impurityStats().rawCount()
        )
        if java_node.numDescendants():
            split = java_node.split()
            left_id = 2 * node_id + 1
            right_id = 2 * node_id + 2
            feature = assembler.getInputCols()[split.featureIndex()]
            node = Node(
                node_id,
                node.prediction,
                node.row_count,
                feature,
                split.threshold(),
                left_id,
                right_id,
                java_node.gain(),
            )
            yield from (
                *iter_nodes(java_node.leftChild(), left_id),
                *iter_nodes(java_node.rightChild(), right_id),
            )
        yield node

    return Tree(iter_nodes(regressor._java_obj.rootNode(), ROOT_ID))


def score_table(
    model: PipelineModel, df: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Add the model's prediction column. All rows must have valid features."""
    regressor = model.stages[-1]
    return model.transform(df, {regressor.predictionCol: prediction_col}).drop(
        FEATURES_COL
    )


def save_pipeline(model: PipelineModel, root: str) -> str:
    """Save the model, with its feature names and order, to a unique path under ``root`` and return that path."""
    path = f"{root}/{uuid.uuid4().hex}"
    model.save(path)
    return path


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def load_tree(spark: SparkSession, path: str, features: Sequence[str]) -> Tree:
    """Read a saved pipeline's tree from its Parquet files, since PySpark has no API for listing the nodes."""

    def parse_node(row) -> Node:
        if row.leftChild < 0:
            # The saved impurity is -1 for a leaf with no valid split, so compute the variance from impurityStats.
            weight, label_sum, sum_squares = row.impurityStats
            variance = (sum_squares - label_sum * label_sum / weight) / weight
            return Node(row.id, row.prediction, row.rawCount, variance=variance)
        return Node(
            row.id,
            row.prediction,
            row.rawCount,
            features[row.split.featureIndex],
            row.split.leftCategoriesOrThreshold[0],
            row.leftChild,
            row.rightChild,
            row.gain,
        )

    last_stage = max(list_names(spark, f"{path}/stages"))
    nodes_df = spark.read.schema(SAVED_NODE_SCHEMA).parquet(
        escape_glob(f"{path}/stages/{last_stage}/data")
    )
    return Tree(map(parse_node, nodes_df.collect()))
