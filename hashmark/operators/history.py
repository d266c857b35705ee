"""Point-in-time and opponent features. Window functions run only on pre-aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.features import all_finite
from hashmark.operators.running import with_windowed_totals


def compute_prior_means(
    df: DataFrame,
    group_cols: Sequence[str],
    day_col: str,
    measures: Sequence[str],
    decimals: int,
) -> DataFrame:
    """Per group and day, compute the count (``n_prior``) and means of earlier days' rows with finite ``measures``.

    Each mean is named after its measure and is null if there are no such rows. Rounding to ``decimals`` masks
    floating-point differences from summation order. Rows are pre-aggregated, so each window has one row per day.
    """
    is_valid = all_finite(measures)
    sums = (F.sum(F.when(is_valid, F.col(name))).alias(name) for name in measures)
    daily_df = df.groupBy(*group_cols, day_col).agg(
        F.count_if(is_valid).alias("n"), *sums
    )
    means = (
        F.round(F.try_divide(f"{name}_before", "n_before"), decimals).alias(name)
        for name in measures
    )
    running_totals_df = with_windowed_totals(
        daily_df, group_cols, day_col, ["n", *measures]
    )
    return running_totals_df.select(
        *group_cols, day_col, F.col("n_before").alias("n_prior"), *means
    )


def with_opponents(
    df: DataFrame, match_col: str, side_col: str, value_col: str
) -> DataFrame:
    """Add ``opponent_id`` and ``opponent_<value_col>`` from the opposing row, for matches with exactly two rows.

    ``side_col`` must be unique within a match. ``df`` is read twice, so persist it if it is expensive to compute.
    """
    matches_df = df.groupBy(match_col).agg(
        F.count("*").alias("_n"),
        F.min(side_col).alias("_low"),
        F.max(side_col).alias("_high"),
        F.min_by(value_col, side_col).alias("_low_value"),
        F.max_by(value_col, side_col).alias("_high_value"),
    )
    is_min_side = F.col(side_col) == F.col("_low")
    return df.join(matches_df.filter("_n = 2"), match_col, "left").select(
        *df.columns,
        F.when(is_min_side, F.col("_high"))
        .otherwise(F.col("_low"))
        .alias("opponent_id"),
        F.when(is_min_side, F.col("_high_value"))
        .otherwise(F.col("_low_value"))
        .alias(f"opponent_{value_col}"),
    )
