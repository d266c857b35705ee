"""DataFrame helpers shared by the corpus operators. All of them run in the JVM.

The operators add columns to DataFrames with arbitrary schemas. Output columns overwrite input columns
of the same name, and temporary columns get unique names to avoid collisions.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.session import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Outputs = Callable[[Column], Mapping[str, Column]]


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def has_word(text: Column) -> Column:
    return F.coalesce(F.regexp_instr(text, F.lit(WORD_PATTERN)) > 0, F.lit(False))


def text_key(text: Column) -> Column:
    """Return a 128-bit digest of the text, for use as a join key independent of document ids."""
    return F.left(F.sha2(text, 256), F.lit(32))


def deterministic_uniform(seed: int, *key_columns: Column) -> Column:
    """Hash the arguments to a uniform value strictly between 0 and 1 that is stable across retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 12) + 0.5
    ) / 2.0**52


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` reads it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def derive_columns(df: DataFrame, value: Column, build_outputs: Outputs) -> DataFrame:
    """Evaluate ``value`` once per row and add the columns that ``build_outputs`` derives from it."""
    value_col = temp_column_name()
    return (
        df.withColumn(value_col, value)
        .withColumns(dict(build_outputs(F.col(value_col))))
        .drop(value_col)
    )


def join_lookup(
    df: DataFrame, join_key: Column, lookup: DataFrame, build_outputs: Outputs
) -> DataFrame:
    """Left join ``lookup`` and add the columns that ``build_outputs`` derives from each row's match.

    ``lookup`` must be unique on its ``key`` column, and the join is null-safe. The match is a struct of the
    lookup row, or null if there is none. ``df`` stays on the left side so that Spark can split a skewed key.
    """
    left_key = temp_column_name()
    right_key = temp_column_name()
    match_col = temp_column_name()
    lookup_structs = lookup.select(
        F.col("key").alias(right_key), F.struct("*").alias(match_col)
    )
    joined = df.withColumn(left_key, join_key).join(
        lookup_structs, F.col(left_key).eqNullSafe(F.col(right_key)), "left"
    )
    return joined.withColumns(dict(build_outputs(F.col(match_col)))).drop(
        left_key, right_key, match_col
    )


def derive_columns_by_shard(
    docs: DataFrame,
    shards: Sequence,
    compute_value: Callable[..., Column],
    combine: Callable[[Column, Column], Column],
    build_outputs: Outputs,
) -> DataFrame:
    """Like ``derive_columns``, but apply a model to ``text`` one shard at a time so that it can be any size.

    Each shard takes one pass over the texts, and ``combine`` merges its value with the accumulated result. Only
    these values are materialized between passes. The last pass produces the output, so a single shard needs no join.
    """
    key, value_col, accumulated = text_key(F.col("text")), temp_column_name(), None

    def merge_accumulated(df: DataFrame, join_key: Column) -> DataFrame:
        if accumulated is None:
            return df
        return join_lookup(
            df,
            join_key,
            accumulated,
            lambda match: {value_col: combine(match[value_col], F.col(value_col))},
        )

    for shard in shards[:-1]:
        values = docs.select(
            key.alias("key"), compute_value(shard).alias(value_col)
        ).dropDuplicates(["key"])
        accumulated = stored(merge_accumulated(values, F.col("key")))
    df = merge_accumulated(docs.withColumn(value_col, compute_value(shards[-1])), key)
    return df.withColumns(dict(build_outputs(F.col(value_col)))).drop(value_col)


def filter_by_flag(
    df: DataFrame, add_flag: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Keep the rows for which ``add_flag(df, name)`` sets column ``name`` to true, then drop that column."""
    flag_col = temp_column_name()
    return add_flag(df, flag_col).filter(F.col(flag_col)).drop(flag_col)
