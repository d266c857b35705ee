"""Readers for landing files: delimited text, JSON lines and Spark's self-describing formats."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.functions.columns import column, to_ddl, quoted
from hashmark.functions.json_values import json_value, parse_object
from hashmark.functions.text_types import convert, parse_text
from hashmark.operators.projection import evaluate_once
from hashmark.sources.delimited import (
    ColumnProfile,
    normalize_column_names,
    read_header_fields,
    profile_files,
    split_fields,
)
from hashmark.sources.json_lines import broken_lines, infer_json_schemas, parse_objects
from hashmark.sources.lines import LandingFile, read_text_recursive

BAD_LINE_COL = "bad_line"
CORRUPT_RECORD_COL = "_corrupt_record"
JSONL_FORMAT = "jsonl"


@dataclass(frozen=True)
class FileFormat:
    """A file format and its read options. ``header``, ``infer_types`` and ``separator`` apply only to ``csv``.

    ``columns`` declares an explicit schema, which skips the inference pass. Delimited fields are matched to
    it by position and JSON fields by exact key; values that do not fit their type become null.

    Without ``columns``, the JSON schema is inferred from well-formed objects; see ``json_lines``. In that case
    ``json`` keeps all other lines in ``_corrupt_record``, while ``jsonl``, which always infers its schema, drops them.

    Schemas in a directory of Parquet or ORC files are merged by column name. Files with conflicting types
    are rejected unless ``columns`` declares a type that Spark can widen them to.

    ``text`` returns every line, including blank ones, as ``value``. For a directory, it recursively reads the
    non-hidden files with a suffix in ``endings`` and adds their relative path as ``file_name``.
    """

    name: str = "csv"
    header: bool = True
    infer_types: bool = True
    separator: str = ","
    columns: Mapping[str, str] | None = None
    endings: Sequence[str] = ("",)


@dataclass(frozen=True)
class FileScan:
    """A file prepared for reading, with its ``inferred`` schema if the format requires one."""

    file: LandingFile
    file_format: FileFormat
    inferred: StructType | None = None

    def rows(self) -> DataFrame:
        """Read the file into a DataFrame. Empty delimited files and JSON objects without keys produce no columns."""
        file = self.file
        format_name = self.file_format.name
        columns = self.file_format.columns
        if format_name == "csv":
            return _read_delimited(file, self.file_format, self.inferred)
        if self.inferred is not None:
            keep_corrupt_records = (
                format_name == "json" and not broken_lines(file.lines()).isEmpty()
            )
            return parse_objects(
                file.lines(),
                self.inferred,
                CORRUPT_RECORD_COL if keep_corrupt_records else None,
            )
        if format_name == "json":
            return _read_json_lines(file, columns)
        if format_name == "text":
            return (
                read_text_recursive(file.spark, file.path, self.file_format.endings)
                if file.is_collection
                else file.text()
            )
        reader, visible_paths = file.open()
        reader = (
            reader.schema(to_ddl(columns))
            if columns
            else reader.option("mergeSchema", True)
        )
        return reader.format(format_name).load(visible_paths)


def prepare_scans(
    spark: SparkSession, paths: Sequence[str], file_format: FileFormat = FileFormat()
) -> list[FileScan]:
    """Create a scan for each path, running any required schema inference in a single pass over all files."""
    files = [LandingFile(spark, path) for path in paths]
    format_name = file_format.name
    if format_name == "csv" and file_format.infer_types and not file_format.columns:
        schemas = map(
            _schema_from_profiles,
            profile_files(spark, files, file_format.header, file_format.separator),
        )
    elif files and (
        format_name == JSONL_FORMAT
        or (format_name == "json" and not file_format.columns)
    ):
        schemas = infer_json_schemas(spark, files)
    else:
        schemas = [None] * len(files)
    return [
        FileScan(file, file_format, schema)
        for file, schema in zip(files, schemas, strict=True)
    ]


def read_file(
    spark: SparkSession, path: str, file_format: FileFormat = FileFormat()
) -> DataFrame:
    """Read a single file, a file split into ordered parts, or a directory of files in the same format."""
    return prepare_scans(spark, [path], file_format)[0].rows()


def select_and_cast(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select ``columns`` case-insensitively and cast each to its declared type.

    Values that cannot be converted become null, and missing columns are filled with nulls.
    """
    source_cols = {
        name.lower(): (column(name), sql_type) for name, sql_type in df.dtypes
    }
    null_fallback = (F.lit(None), "void")
    return df.select(
        *(
            convert(*source_cols.get(name.lower(), null_fallback), sql_type).alias(name)
            for name, sql_type in columns.items()
        )
    )


def _schema_from_profiles(profiles: Sequence[ColumnProfile]) -> StructType:
    column_names = normalize_column_names([profile.heading for profile in profiles])
    columns = {
        name: profile.stored_type
        for name, profile in zip(column_names, profiles, strict=True)
    }
    return StructType.fromDDL(to_ddl(columns)) if columns else StructType()


def _read_delimited(
    file: LandingFile, file_format: FileFormat, inferred_schema: StructType | None
) -> DataFrame:
    header = file_format.header
    separator = file_format.separator
    declared_schema = file_format.columns
    if not (
        column_names := list(
            declared_schema
            or normalize_column_names(read_header_fields(file, header, separator))
        )
    ):
        return file.spark.range(0).select()
    fields_df = (file.data_lines() if header else file.lines()).select(
        split_fields(column_names, separator)
    )
    if declared_schema:
        return fields_df.select(
            *(
                parse_text(column(name), dtype).alias(name)
                for name, dtype in declared_schema.items()
            )
        )
    if inferred_schema is None:
        return fields_df
    column_types = {
        quoted(field.name): field.dataType.simpleString() for field in inferred_schema
    }
    return fields_df.selectExpr(
        *(
            f"cast({name} AS {sql_type}) AS {name}"
            for name, sql_type in column_types.items()
        )
    )


def _read_json_lines(file: LandingFile, columns: Mapping[str, str]) -> DataFrame:
    """Parse one row per line. Lines that are not JSON objects keep their raw text in ``BAD_LINE_COL``."""
    record = F.expr(parse_object("line_text", dict.fromkeys(columns, "variant")))
    field_exprs = (
        f"{json_value(f'record.{quoted(key)}', dtype)} AS {quoted(key)}"
        for key, dtype in columns.items()
    )
    # A variant cannot hold an object with duplicate keys, so reparse the few lines whose record is null.
    row = F.when(
        F.col("record").isNotNull(), F.expr(f"struct({', '.join(field_exprs)})")
    ).when(
        F.expr(parse_object("line_text", {})).isNotNull(),
        F.from_json("line_text", to_ddl(columns)),
    )
    parsed_df = evaluate_once(
        evaluate_once(file.lines(), ["line_text"], record=record),
        ["line_text"],
        row=row,
    )
    return parsed_df.select(
        "row.*", F.when(F.col("row").isNull(), F.col("line_text")).alias(BAD_LINE_COL)
    )
