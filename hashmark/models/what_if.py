"""Partial dependence and permutation feature importance for a regression tree.

A tree's prediction is constant between consecutive split thresholds of a feature. Scoring one value per
interval therefore covers all values and gives exact results where other models need sampling.
"""

import math
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.columns import sum_where
from hashmark.functions.features import feature_array
from hashmark.models.scoring import LEAF_PREDICTION_COL, FEATURE_VALUES_COL, OneTree
from hashmark.session import create_local_df

INTERVAL_COLUMNS = {
    "feature": "string",
    "interval_no": "int",
    "above": "double",
    "up_to": "double",
}


class Interval(NamedTuple):
    """The range (``above``, ``up_to``] between consecutive thresholds of a feature. None means unbounded."""

    feature: str
    number: int
    above: float | None
    up_to: float | None


def compute_interval_effects(
    scorer: OneTree, df: DataFrame, label_col: str
) -> DataFrame:
    """Score all valid rows once per feature and interval, with the feature set to a value in that interval.

    ``n_rows`` counts the rows whose actual value is in the interval, and ``own_error`` sums their squared errors.
    ``mean_prediction`` and ``mean_error`` are averages over all perturbed rows.
    """
    intervals = [
        Interval(feature, interval_no, *bounds)
        for feature in scorer.features
        for interval_no, bounds in enumerate(
            pairwise([None, *scorer.tree.thresholds(feature), None])
        )
    ]
    weight = F.col("_n")
    squared_error = F.pow(F.col(LEAF_PREDICTION_COL) - F.col(label_col), 2)
    perturbed_df = _build_perturbed_rows(
        _aggregate_equivalent_rows(df, scorer, label_col), scorer, label_col, intervals
    )
    effects_df = (
        scorer.find_leaves(scorer.attach(perturbed_df))
        .groupBy("_index")
        .agg(
            sum_where(F.col("_unmoved"), weight).alias("n_rows"),
            F.sum(
                F.when(F.col("_unmoved"), weight * squared_error).otherwise(0.0)
            ).alias("own_error"),
            (F.sum(weight * F.col(LEAF_PREDICTION_COL)) / F.sum(weight)).alias(
                "mean_prediction"
            ),
            (F.sum(weight * squared_error) / F.sum(weight)).alias("mean_error"),
        )
    )
    interval_records = [(index, *interval) for index, interval in enumerate(intervals)]
    intervals_df = create_local_df(
        df.sparkSession, interval_records, {"_index": "int", **INTERVAL_COLUMNS}
    )
    return intervals_df.join(effects_df, "_index").drop("_index")


def _aggregate_equivalent_rows(
    df: DataFrame, scorer: OneTree, label_col: str
) -> DataFrame:
    """Group by the label and each feature's interval upper bound, with the row count in ``_n``."""

    def round_to_upper_bound(feature: str) -> Column:
        bounds = (
            F.when(F.col(feature) <= threshold, threshold)
            for threshold in scorer.tree.thresholds(feature)
        )
        return F.coalesce(*bounds, F.lit(math.inf)).alias(feature)

    return df.groupBy(*map(round_to_upper_bound, scorer.features), label_col).agg(
        F.count("*").alias("_n")
    )


def _build_perturbed_rows(
    df: DataFrame, scorer: OneTree, label_col: str, intervals: list[Interval]
) -> DataFrame:
    """Replicate each row once per interval, setting that interval's feature to its upper bound."""
    interval_index = F.col("_index")
    feature_index = F.col("_position")
    feature_indices = F.lit(
        [scorer.features.index(interval.feature) for interval in intervals]
    )
    upper_bound = F.lit([math.inf if i.up_to is None else i.up_to for i in intervals])[
        interval_index
    ]
    actual = feature_array(scorer.features)[feature_index]
    perturbed = (
        F.when(feature_index == i, upper_bound).otherwise(F.col(name))
        for i, name in enumerate(scorer.features)
    )
    return df.select(
        "*", F.posexplode(feature_indices).alias("_index", "_position")
    ).select(
        interval_index,
        label_col,
        "_n",
        (actual == upper_bound).alias("_unmoved"),
        F.array(*perturbed).alias(FEATURE_VALUES_COL),
    )


def compute_permutation_errors(effects_df: DataFrame) -> DataFrame:
    """Compute the baseline ``rmse`` and each feature's permuted RMSE from ``compute_interval_effects`` output.

    A permuted value falls in each interval in proportion to its observed row count. ``shuffled_rmse`` is
    the square root of the mean squared error over all possible permutations.
    """
    n_rows = F.sum("n_rows")
    errors_df = effects_df.groupBy("feature").agg(
        F.sqrt(F.sum("own_error") / n_rows).alias("rmse"),
        F.sqrt(F.sum(F.col("n_rows") * F.col("mean_error")) / n_rows).alias(
            "shuffled_rmse"
        ),
    )
    return errors_df.withColumn("rmse_increase", F.col("shuffled_rmse") - F.col("rmse"))
