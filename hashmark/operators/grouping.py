"""Grouped aggregations. Each operator pre-aggregates hot keys before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.columns import sum_where
from hashmark.operators.joins import join_dimension, union_all

# Ranges are uneven and a task may sort its range twice. The combined size should not exceed one input partition.
RANGES_PER_PARTITION = 3
# Hot key detection uses a fixed number of hash buckets, regardless of table size.
KEY_HASH_BUCKETS = 1_024


def get_latest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_col``. Nulls sort first.

    Ties keep the greater row, comparing the remaining columns from left to right, so the result
    is independent of input order and duplicate rows.
    """
    other_cols = [name for name in df.columns if name not in (*keys, order_col)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(order_col, *other_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def repartition_by_key_range(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Range-partition by ``keys``, replacing the shuffle that ``get_latest_rows`` would need on those keys.

    This co-locates rows with the same leading keys for aggregation or writing, while large groups still span
    multiple tasks. A single key cannot be split, so hot keys are first deduplicated to their latest row.

    Hot key detection and range boundary sampling each take a pass, so ``df`` should be read directly from files.
    """
    n_ranges = RANGES_PER_PARTITION * max(df.rdd.getNumPartitions(), 1)
    is_hot = _build_hot_key_predicate(df, keys, share=0.5 / n_ranges)
    reduced_df = df.filter(~is_hot).unionByName(
        get_latest_rows(df.filter(is_hot), keys, order_col)
    )
    return reduced_df.repartitionByRange(n_ranges, *keys)


def aggregate_measure(
    fact_df: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Aggregate ``measure`` by key into a row count (``n_rows``), non-null count (``n_values``) and sum (``total``)."""
    return fact_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count(measure).alias("n_values"),
        F.sum(measure).alias("total"),
    )


def average_by_dimension(
    totals_df: DataFrame,
    dimension_df: DataFrame,
    join_key: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute the ``mean`` per combination of fact and dimension columns from ``aggregate_measure`` output.

    Equivalent to joining every fact row and then averaging, even with duplicate dimension rows,
    but the join processes only one pre-aggregated row per key.
    """
    return (
        join_dimension(totals_df, dimension_df, join_key)
        .groupBy(*group_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_values").alias("n_values"),
            F.try_divide(F.sum("total"), F.sum("n_values")).alias("mean"),
        )
    )


def count_rows_per_key(tables: dict[str, DataFrame], key: str) -> DataFrame:
    """Count each table's rows for every ``key`` value found in any table, including null."""
    count_dfs = [
        df.groupBy(key).count().withColumn("_table", F.lit(name))
        for name, df in tables.items()
    ]
    return (
        union_all(count_dfs)
        .groupBy(key)
        .agg(
            *(
                sum_where(F.col("_table") == name, F.col("count")).alias(name)
                for name in tables
            )
        )
    )


def _build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], share: float
) -> Column:
    """Build a predicate for keys whose hash bucket exceeds the average size by more than ``share`` of all rows.

    Usually no bucket does. The predicate is then constant, and Spark prunes the unused branch from the plan.
    """
    hash_bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_HASH_BUCKETS))
    counts = dict(df.groupBy(hash_bucket).count().collect())
    threshold = sum(counts.values()) * (1 / KEY_HASH_BUCKETS + share)
    return hash_bucket.isin(
        [bucket_id for bucket_id, n_rows in counts.items() if n_rows > threshold]
    )
