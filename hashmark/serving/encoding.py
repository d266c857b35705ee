"""Serialize DataFrame rows into JSON payloads for scoring requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.features import feature_array
from hashmark.operators.running import with_row_number
from hashmark.serving.layouts import (
    LAYOUTS,
    NAMED,
    PLAIN,
    SPLIT,
    get_payload_feature_names,
)

BATCH_SIZE = 100


def assign_batches(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Split each group into batches ordered by ``order_cols``, adding zero-based ``batch_no`` and ``row_pos``."""
    return (
        with_row_number(df, order_cols, group_cols, "_number")
        .withColumn("batch_no", F.expr(f"int((_number - 1) div {size})"))
        .withColumn("row_pos", F.expr(f"int((_number - 1) % {size})"))
        .drop("_number")
    )


def encode_batches(
    batched_df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    layouts: Sequence[str] = LAYOUTS,
) -> DataFrame:
    """Serialize each batch from ``assign_batches`` into one ``payload`` per ``layout``, without precision loss."""
    indexed_row = F.struct("row_pos", feature_array(features).alias("values"))
    grouped_df = batched_df.groupBy(*group_cols, "batch_no").agg(
        F.sort_array(F.collect_list(indexed_row)).getField("values").alias("_rows")
    )
    rows = F.col("_rows")
    feature_names = get_payload_feature_names(features)
    bodies_by_layout = {
        SPLIT: F.struct(F.lit(feature_names).alias("columns"), rows.alias("data")),
        NAMED: F.struct(
            F.struct(
                *(
                    _extract_elements_at(rows, i).alias(name)
                    for i, name in enumerate(feature_names)
                )
            ).alias("inputs")
        ),
        PLAIN: F.struct(rows.alias("inputs")),
    }
    payload_structs = (
        F.struct(
            F.lit(layout).alias("layout"),
            F.array_size(rows).alias("n_rows"),
            F.to_json(bodies_by_layout[layout]).alias("payload"),
        )
        for layout in layouts
    )
    return grouped_df.select(
        *group_cols, "batch_no", F.inline(F.array(*payload_structs))
    )


def _extract_elements_at(rows: Column, index: int) -> Column:
    return F.transform(rows, lambda row: row[index])
