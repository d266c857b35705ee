"""Projections that avoid re-evaluating expensive expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(rows: DataFrame, keep: Sequence[str], **exprs: Column) -> DataFrame:
    """Select the ``keep`` columns and the named expressions, evaluating each once per row.

    The optimizer inlines an expression into every downstream filter that references it, which multiplies
    parsing cost. Passing the results through a generator blocks this predicate pushdown.
    """
    projected_df = rows.select(
        *keep, *(expr.alias(name) for name, expr in exprs.items())
    )
    return projected_df.select(*keep, F.inline(F.array(F.struct(*exprs))))
