"""Delete rows from a partitioned table, rewriting only the affected partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from hashmark.functions.columns import column
from hashmark.operators.joins import broadcast_if_small
from hashmark.sources.catalog import Warehouse
from hashmark.sources.layout import partition_filter, parse_partition_value


def delete_matching(
    warehouse: Warehouse, table: str, keys_df: DataFrame
) -> dict[str, int]:
    """Delete rows that match ``keys_df`` on all of its columns and return the deleted row count per partition.

    Matching is null-safe, and duplicate or unmatched keys are ignored. One scan of the key columns finds the affected
    partitions, and one job rewrites them; a partition that loses all its rows is kept empty. After an interruption
    each partition is entirely old or entirely new, and a rerun completes the delete. Superseded files remain until
    the table is cleaned up.
    """
    if not (warehouse.restore(table) and (layout := warehouse.layout(table))):
        raise ValueError(f"{warehouse.full_name(table)} is not a partitioned table")
    target_df = warehouse.read(table)
    if not keys_df.columns or _get_normalized_schema(keys_df) - _get_normalized_schema(
        target_df
    ):
        raise ValueError(
            f"The keys {keys_df.dtypes} must be columns of {warehouse.full_name(table)}, of like types"
        )

    aliases = {
        name: f"_deleted_{position}" for position, name in enumerate(keys_df.columns)
    }
    delete_keys_df = broadcast_if_small(keys_df.toDF(*aliases.values()).distinct())
    join_conditions = [
        column(name).eqNullSafe(column(alias)) for name, alias in aliases.items()
    ]
    partition_col = column(layout.partition_by)
    affected_partitions = (
        target_df.join(delete_keys_df, join_conditions, "left_semi")
        .groupBy(partition_col, partition_col.cast("string"))
        .count()
        .collect()
    )
    if not affected_partitions:
        return {}

    partition_names = {
        parse_partition_value(name): name for name in warehouse.partitions(table)
    }
    deleted_counts = {
        partition_names[value_str]: n_rows
        for _, value_str, n_rows in affected_partitions
    }
    affected_df = target_df.filter(
        partition_filter(
            layout.partition_by, [value for value, *_ in affected_partitions]
        )
    )
    remaining_df = affected_df.join(delete_keys_df, join_conditions, "left_anti")
    warehouse.replace_partitions(
        table, remaining_df, layout.partition_by, even_if_empty=deleted_counts
    )
    return deleted_counts


def _get_normalized_schema(df: DataFrame) -> set[tuple[str, str]]:
    """Return (lowercase name, type) pairs, treating all numeric types as equivalent.

    Other types stay distinct because Spark's implicit casts would match the number 7 with the string "007".
    """
    return {
        (
            field.name.lower(),
            (
                "number"
                if isinstance(field.dataType, NumericType)
                else field.dataType.simpleString()
            ),
        )
        for field in df.schema
    }
