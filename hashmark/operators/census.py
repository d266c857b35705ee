"""Column profiling: completeness and cardinality, including nested columns."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from hashmark.functions.columns import sum_where, quoted
from hashmark.session import create_local_df

COLUMN_PROFILE_COLUMNS = {
    "column_path": "string",
    "data_type": "string",
    **dict.fromkeys(("n_values", "n_distinct", "n_rows"), "bigint"),
}
NESTED_TYPES = (ArrayType, StructType)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the data type and exact non-null and distinct counts for each column and struct field.

    ``n_distinct`` is null for arrays and structs. All columns are profiled in one scan, with partial
    aggregation before the shuffle. Empty input produces an empty result.
    """
    fields = list(_walk_schema(df.schema))
    if not fields:
        return create_local_df(df.sparkSession, [], COLUMN_PROFILE_COLUMNS)
    unpivoted_df = df.select(
        F.posexplode(F.array(*(_cast_to_string(*field) for field in fields))).alias(
            "position", "value"
        )
    )
    stats_df = (
        unpivoted_df.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            sum_where(F.col("value").isNotNull(), F.col("count")).alias("n_values"),
            F.count("value").alias("n_distinct"),
            F.sum("count").alias("n_rows"),
        )
    )
    paths = F.lit([".".join(path) for path, _ in fields])
    types = F.lit(
        [
            t.typeName() if isinstance(t, NESTED_TYPES) else t.simpleString()
            for _, t in fields
        ]
    )
    profile_df = stats_df.withColumns(
        {"column_path": F.get(paths, "position"), "data_type": F.get(types, "position")}
    )
    is_flat = ~F.col("data_type").isin(
        [nested_type.typeName() for nested_type in NESTED_TYPES]
    )
    return profile_df.withColumn(
        "n_distinct", F.when(is_flat, F.col("n_distinct"))
    ).select(*COLUMN_PROFILE_COLUMNS)


def _walk_schema(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        path = (*parent_path, field.name)
        yield path, field.dataType
        if isinstance(field.dataType, StructType):
            yield from _walk_schema(field.dataType, path)


def _cast_to_string(path: tuple[str, ...], data_type: DataType) -> Column:
    value = F.col(".".join(map(quoted, path)))
    if isinstance(data_type, NESTED_TYPES):
        return F.when(value.isNotNull(), "")
    # Adding zero normalizes -0.0 to 0.0, matching numeric equality.
    return (value + 0.0 if isinstance(data_type, DoubleType) else value).cast("string")
