"""Schema evolution for partitioned tables: load batches with schema drift without rewriting existing data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hashmark.functions.columns import column
from hashmark.sources.catalog import Warehouse

# Lossless widening conversions, keyed by source type.
TYPE_WIDENINGS = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


def overwrite_partitions_with_schema_merge(
    warehouse: Warehouse, table: str, source_df: DataFrame, partition_by: str
) -> DataFrame:
    """Overwrite or add the partitions in ``source_df``, merging schemas, and return the updated table.

    Columns are matched by name, case-insensitively. New columns are added to the table and are null in other
    partitions, missing columns are filled with nulls, and narrower numeric types are widened to the table's type.
    Any other type change, or a missing partition column, is rejected before the table is modified. An interrupted
    load may leave the new columns without their data; a rerun completes the load.
    """
    if not warehouse.restore(table):
        return warehouse.replace_partitions(table, source_df, partition_by)
    full_name = warehouse.full_name(table)
    layout = warehouse.layout(table)
    target_fields = _fields_by_name(warehouse.read(table))
    source_fields = _fields_by_name(source_df)
    if layout is None or layout.partition_by.lower() != partition_by.lower():
        raise ValueError(f"{full_name} is not partitioned by {partition_by}")
    if partition_by.lower() not in source_fields:
        raise ValueError(f"The delivery lacks the partition column {partition_by}")
    if incompatible_cols := [
        target_fields[key].name
        for key in target_fields
        if key in source_fields
        and not _can_safely_cast(source_fields[key], target_fields[key])
    ]:
        raise ValueError(
            f"The delivery's types do not fit those of {full_name} in the columns {incompatible_cols}"
        )

    def align_column(field: StructField) -> Column:
        source_field = source_fields.get(field.name.lower())
        return (
            (column(source_field.name) if source_field else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
        )

    if new_fields := [
        field for key, field in source_fields.items() if key not in target_fields
    ]:
        warehouse.add_columns(table, StructType(new_fields))
    return warehouse.replace_partitions(
        table,
        source_df.select(*map(align_column, [*target_fields.values(), *new_fields])),
        partition_by,
    )


def _fields_by_name(df: DataFrame) -> dict[str, StructField]:
    fields = {field.name.lower(): field for field in df.schema}
    if len(fields) < len(df.columns):
        raise ValueError(f"Some of the columns {df.columns} have the same name")
    return fields


def _can_safely_cast(source: StructField, target: StructField) -> bool:
    source_type = source.dataType.simpleString()
    target_type = target.dataType.simpleString()
    return source_type in ("void", target_type) or target_type in TYPE_WIDENINGS.get(
        source_type, ()
    )
