"""Expressions for building and validating model features and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.functions.columns import quoted


def binary_label(outcome: Column, positive_class: str) -> Column:
    """Return 1 where ``outcome`` equals ``positive_class``, otherwise 0. Never null."""
    return F.when(outcome == positive_class, 1).otherwise(0)


def is_finite(name: str) -> Column:
    """Return whether the column is not null, NaN or infinite."""
    return F.expr(_is_finite_sql(name))


def all_finite(features: Sequence[str]) -> Column:
    """Return whether every feature is finite."""
    return F.expr(" AND ".join(map(_is_finite_sql, features)))


def first_non_finite_feature(features: Sequence[str]) -> Column:
    """Return the name of the first non-finite feature, or null if all are finite."""
    return F.coalesce(*(F.when(~is_finite(name), name) for name in features))


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles, in the given order."""
    return F.expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in features) + ")"
    )


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so plain comparisons suffice and can be pushed down to a Parquet scan.
    col = quoted(name)
    return f"({col} IS NOT NULL AND {col} > double('-inf') AND {col} < double('inf'))"
