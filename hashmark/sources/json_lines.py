"""Schema inference and parsing for JSON Lines files with no declared schema.

Spark's built-in inference picks up keys from malformed lines, reads an array of objects as multiple
rows, and ignores empty strings, which it then fails to load. This module infers from valid objects only,
so every value is compatible with the type inferred for its key.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from hashmark.functions.columns import deduplicate_names, quoted
from hashmark.functions.json_values import SENTINEL_KEY, parse_object
from hashmark.sources.lines import FILE_NO, LandingFile, read_lines

# Variant schema tokens and their storage types. Mixed-type values are stored verbatim as strings.
SCHEMA_TOKEN_PATTERN = re.compile(
    r"`(?:[^`]|``)*`|(?P<key>\w+)(?=:)|OBJECT<>|(?P<type>[A-Z]+)(?:\(\d+,\d+\))?"
)
STORAGE_TYPES = {
    "OBJECT": "STRUCT",
    "OBJECT<>": "STRING",
    "DECIMAL": "DOUBLE",
    "VOID": "STRING",
    "VARIANT": "STRING",
}


def broken_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not exactly one JSON object or that contain a duplicate key."""
    return lines.filter(~_is_object()).select("file_name", "line_text")


def infer_json_schemas(
    spark: SparkSession, files: Sequence[LandingFile]
) -> list[StructType]:
    """Infer each file's schema from the union of its objects' keys, merging on the executors in a single job.

    Each key gets the first of bigint, double, boolean, array, struct and string that fits all its values.
    """

    def to_ddl_token(token: re.Match) -> str:
        return (
            quoted(token["key"])
            if token["key"]
            else STORAGE_TYPES.get(token["type"] or token[0], token[0])
        )

    objects = read_lines(spark, dict(enumerate(files))).filter(_is_object())
    merged = objects.groupBy(FILE_NO).agg(
        F.schema_of_variant_agg(F.try_parse_json("line_text"))
    )
    schemas = {
        i: DataType.fromDDL(SCHEMA_TOKEN_PATTERN.sub(to_ddl_token, text))
        for i, text in merged.collect()
    }
    return [
        schema if isinstance(schema := schemas.get(i), StructType) else StructType()
        for i in range(len(files))
    ]


def parse_objects(
    lines: DataFrame, schema: StructType, corrupt_record_col: str | None = None
) -> DataFrame:
    """Parse each valid JSON object into a row.

    Malformed lines are dropped unless ``corrupt_record_col`` names a leading column to hold their raw text.
    Keys that differ only in case are suffixed with their position, since stored column names are case-insensitive.
    """
    is_object = _is_object()
    text = (
        F.when(is_object, F.col("line_text"))
        if corrupt_record_col
        else F.col("line_text")
    )
    record = F.from_json(
        text, schema, {"columnNameOfCorruptRecord": SENTINEL_KEY}
    ).cast(_to_storage_type(schema))
    fields = [F.inline(F.array(record))] if schema.fields else []
    if not corrupt_record_col:
        return lines.filter(is_object).select(*fields)
    names = deduplicate_names([corrupt_record_col, *_to_storage_type(schema).names])
    return lines.select(F.when(~is_object, F.col("line_text")), *fields).toDF(*names)


def _is_object() -> Column:
    return (
        F.expr(parse_object("line_text", {})).isNotNull()
        & F.try_parse_json("line_text").isNotNull()
    )


def _to_storage_type(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storage_type(data_type.elementType))
    if isinstance(data_type, StructType):
        named_fields = zip(
            deduplicate_names(data_type.names), data_type.fields, strict=True
        )
        return StructType(
            [
                StructField(name, _to_storage_type(field.dataType))
                for name, field in named_fields
            ]
        )
    return data_type
