"""Row numbers and running totals that scale to groups of any size.

A window partitioned by a group key sorts the whole group in one task. These operators instead split the rows into
range partitions of similar size and derive each partition's offset from a small summary of the preceding ones.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hashmark.functions.columns import quoted
from hashmark.operators.joins import broadcast_if_small, join_groups
from hashmark.session import checkpoint_df, create_local_df, stored

PARTITION_ID_COL = "_slice"
SEQUENCE_COL = "_sequence"


def sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, adding a partition ID and a consecutive sequence within each partition.

    Range boundaries are sampled, so the result is materialized: every consumer, and every retry
    after executor loss, sees the same partitions. Equal rows from different input partitions may
    land in different output partitions, which prevents skew from heavily duplicated keys.
    """
    return stored(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                PARTITION_ID_COL: F.spark_partition_id(),
                SEQUENCE_COL: F.monotonically_increasing_id(),
            }
        )
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "list_pos",
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order_by``, like ``row_number`` but as a bigint."""
    sorted_df = sort_into_partitions(df, [*by, *order_by])
    stats = sorted_df.groupBy(*by, PARTITION_ID_COL).agg(
        F.count("*").alias("_rows"), F.min(SEQUENCE_COL).alias("_first")
    )
    if by:
        offset = (
            _sum_or_zero("_rows", _preceding_rows_window(by, PARTITION_ID_COL))
            - F.col("_first")
            + 1
        )
        offsets = broadcast_if_small(
            stats.select(*by, PARTITION_ID_COL, offset.alias("_shift"))
        )
    else:
        # Safe to collect: without group keys there is only one stats row per partition.
        sorted_stats = sorted(stats.collect())
        starts = accumulate((n_rows for _, n_rows, _ in sorted_stats), initial=1)
        offset_rows = [
            (pid, start - first_seq)
            for (pid, _, first_seq), start in zip(sorted_stats, starts, strict=False)
        ]
        offsets = F.broadcast(
            create_local_df(
                df.sparkSession,
                offset_rows,
                {PARTITION_ID_COL: "int", "_shift": "bigint"},
            )
        )
    return (
        join_groups(sorted_df, offsets, [*by, PARTITION_ID_COL])
        .withColumn(name, F.col(SEQUENCE_COL) + F.col("_shift"))
        .drop(PARTITION_ID_COL, SEQUENCE_COL, "_shift")
    )


def with_running_totals(
    counts: DataFrame, by: Sequence[str], value_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add running totals to a DataFrame with one row per group and distinct value of ``value_col``.

    For each column in ``sum_cols``, ``<col>_before`` is its sum over the group's smaller values and
    ``<col>_total`` is its sum over the whole group. ``previous`` is the next smaller value, or null.
    The result retains ``PARTITION_ID_COL`` for use in downstream window functions.
    """
    counts = checkpoint_df(counts)
    if counts.rdd.getNumPartitions() <= 1:
        # Spark already fit the data into a single partition, so skip range partitioning.
        return with_windowed_totals(
            counts.coalesce(1), by, value_col, sum_cols
        ).withColumn(PARTITION_ID_COL, F.lit(0))

    sorted_df = sort_into_partitions(counts, [*by, value_col]).drop(SEQUENCE_COL)
    stats = sorted_df.groupBy(*by, PARTITION_ID_COL).agg(
        F.max(value_col).alias(value_col), *(F.sum(c).alias(c) for c in sum_cols)
    )
    offsets = stats.select(
        *by,
        PARTITION_ID_COL,
        F.lag(value_col)
        .over(Window.partitionBy(*by).orderBy(PARTITION_ID_COL))
        .alias("_previous"),
        *(
            _sum_or_zero(c, _preceding_rows_window(by, PARTITION_ID_COL)).alias(
                f"_{c}_carried"
            )
            for c in sum_cols
        ),
        *(
            F.sum(c).over(Window.partitionBy(*by)).alias(f"_{c}_total")
            for c in sum_cols
        ),
    )
    local_totals = with_windowed_totals(
        sorted_df, [*by, PARTITION_ID_COL], value_col, sum_cols
    )
    return (
        join_groups(local_totals, offsets, [*by, PARTITION_ID_COL])
        .withColumn("previous", F.coalesce("previous", "_previous"))
        .withColumns(
            {
                f"{c}_before": F.col(f"{c}_before") + F.col(f"_{c}_carried")
                for c in sum_cols
            }
        )
        .withColumns({f"{c}_total": F.col(f"_{c}_total") for c in sum_cols})
        .select(*local_totals.columns)
    )


def with_windowed_totals(
    counts: DataFrame, by: Sequence[str], value_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the same totals as ``with_running_totals`` using a plain window, for groups known to be small."""
    window_spec = f"PARTITION BY {', '.join(map(quoted, by)) or 'true'} ORDER BY {quoted(value_col)}"
    preceding_window = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    full_window = (
        f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return counts.selectExpr(
        "*",
        f"lag({quoted(value_col)}) OVER ({window_spec}) AS previous",
        *(
            f"coalesce(sum({quoted(c)}) OVER ({preceding_window}), 0) AS {c}_before"
            for c in sum_cols
        ),
        *(f"sum({quoted(c)}) OVER ({full_window}) AS {c}_total" for c in sum_cols),
    )


def _preceding_rows_window(by: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_or_zero(column: str, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0))
