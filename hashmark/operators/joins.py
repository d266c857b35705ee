"""Helpers for joining facts to dimensions and rows to group-level aggregates."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from hashmark.functions.columns import column
from hashmark.session import checkpoint_df

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 16


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    join_key: str,
    dimension_filter: Column | None = None,
) -> DataFrame:
    """Inner join facts to a dimension, optionally restricted by ``dimension_filter``.

    Null and unmatched keys are dropped, and duplicate dimension keys fan out the matching facts.
    No join hint is set: Spark broadcasts the dimension when its files are small enough.
    """
    return fact_df.join(
        (
            dimension_df
            if dimension_filter is None
            else dimension_df.filter(dimension_filter)
        ),
        join_key,
    )


def prune_partitions(
    tables: Sequence[DataFrame], dimension_df: DataFrame, partition_col: str
) -> list[DataFrame]:
    """Filter tables partitioned by ``partition_col`` to the values present in ``dimension_df``.

    The values are inlined as literals, so the catalog prunes partitions before listing files, regardless of later
    joins. Only one value is collected per selected partition, and Spark holds those on the driver anyway.
    """
    partition_values = [
        value
        for (value,) in dimension_df.select(partition_col).dropna().distinct().collect()
    ]
    return [df.filter(F.col(partition_col).isin(partition_values)) for df in tables]


def bucket_join(
    left_df: DataFrame,
    right_df: DataFrame,
    bucket_col: str,
    partition_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join two tables on their shared bucket and partition columns without a shuffle.

    Spark ignores bucketing unless it covers every equi-join key, and a partition column cannot be a bucket column.
    Partitions are therefore matched with a range predicate, evaluated after the equi-join on the bucket column.
    """
    aliases = {name: f"_other_{name}" for name in (bucket_col, partition_col)}
    right_bucket, right_partition = map(F.col, aliases.values())
    join_condition = (F.col(bucket_col) == right_bucket) & F.col(partition_col).between(
        right_partition, right_partition
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def join_groups(
    df: DataFrame, groups_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join group-level aggregates to ``df`` with null-safe equality, matching ``groupBy`` semantics."""
    aliases = {key: f"_group_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(groups_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Checkpoint a DataFrame of scalar or array columns and add a broadcast hint if its estimated size is small.

    Spark cannot estimate an aggregate's size in advance, so it would shuffle the large side of the join first.
    Above ``limit_bytes`` the join does shuffle, and adaptive query execution handles skewed keys.
    """
    df = checkpoint_df(df)
    row_bytes = F.lit(BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.coalesce(F.octet_length(column(field.name)), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            values = column(field.name)
            array_bytes = BYTES_PER_FIELD * F.array_size(values) + F.octet_length(
                values.cast("string")
            )
            row_bytes += F.coalesce(array_bytes, F.lit(0))
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if estimated_bytes <= limit_bytes else df
