"""Sorting, top-k and ranking operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.operators.joins import broadcast_if_small, join_groups
from hashmark.operators.running import with_row_number, with_running_totals

POSITION_COL = "list_pos"


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, breaking ties by input partition ID to spread tied rows across tasks."""
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.orderBy(*order_by, "_origin").drop("_origin")


def get_top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task keeps only its local top ``k``."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias(POSITION_COL), "*")


def get_top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark applies the limit within every input partition before the shuffle, so a skewed group shuffles only
    ``k`` rows per task. This applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(POSITION_COL, position).filter(F.col(POSITION_COL) <= k)


def filter_top_k_candidates(
    df: DataFrame, by: Sequence[str], metric_col: str, k: int
) -> DataFrame:
    """Filter out rows that cannot be in their group's top ``k`` by ``metric_col``.

    The threshold is the group's ``k``-th highest distinct value, which at least ``k`` rows meet. Computing it
    takes a hash aggregation of two narrow columns, which is far cheaper than sorting the rows it eliminates.
    """
    distinct_values = (
        df.select(*by, F.col(metric_col).alias("_bar")).dropna(subset="_bar").distinct()
    )
    thresholds = get_top_k_per_group(distinct_values, by, [F.desc("_bar")], k).filter(
        F.col(POSITION_COL) == k
    )
    joined_df = join_groups(
        df, broadcast_if_small(thresholds.drop(POSITION_COL)), by, "left"
    )
    return joined_df.filter(
        F.col("_bar").isNull() | (F.col(metric_col) >= F.col("_bar"))
    ).drop("_bar")


def with_rank(df: DataFrame, metric_col: str, rank_col: str) -> DataFrame:
    """Add a rank by ``metric_col`` (descending, nulls last), using value counts to avoid sorting the rows."""
    totals = with_running_totals(
        df.groupBy(metric_col).agg(F.count("*").alias("n")), [], metric_col, ["n"]
    )
    ranks = totals.select(
        metric_col,
        (F.col("n_total") - F.col("n_before") - F.col("n") + 1).alias(rank_col),
    )
    return join_groups(df, broadcast_if_small(ranks), [metric_col])


def rank_rows(
    df: DataFrame,
    metric_col: str,
    rank_col: str,
    by: Sequence[str] = (),
    tiebreak: Sequence[Column | str] = (),
) -> DataFrame:
    """Rank the rows of each group by ``metric_col`` (descending, nulls last).

    Tied rows share a rank in ``rank_col``; ``list_pos`` orders them by ``tiebreak``.
    """
    numbered_df = with_row_number(
        df, [F.desc_nulls_last(metric_col), *tiebreak], by, POSITION_COL
    )
    ranks = numbered_df.groupBy(*by, metric_col).agg(
        F.min(POSITION_COL).alias(rank_col)
    )
    return join_groups(numbered_df, broadcast_if_small(ranks), [*by, metric_col])
