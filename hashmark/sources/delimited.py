"""Parse delimited text and infer column types for any number of files in a single pass."""

import csv
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.functions.columns import to_ddl, deduplicate_names
from hashmark.functions.text_types import common_type, lossless_type, narrowest_type_bit
from hashmark.operators.joins import union_all
from hashmark.session import create_local_df, run_concurrently
from hashmark.sources.lines import FILE_NO, LandingFile, read_lines

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}


@dataclass(frozen=True)
class ColumnProfile:
    """A column's header, inferred type and null count.

    ``stored_type`` equals ``sql_type``, or falls back to string if that type would round a large integer.
    """

    heading: str
    sql_type: str
    stored_type: str
    null_count: int


def read_header_fields(
    file: LandingFile, header: bool = True, separator: str = ","
) -> list[str]:
    """Return the raw fields of the first non-blank line, or an empty string per field if ``header`` is false."""
    fields = (
        next(csv.reader([file.first_line.text], delimiter=separator))
        if file.first_line
        else []
    )
    return fields if header else [""] * len(fields)


def normalize_column_names(header_fields: Sequence[str]) -> list[str]:
    """Convert header fields to unique column names, adding a positional suffix to empty or duplicate ones."""
    return deduplicate_names(
        field or f"_c{position}" for position, field in enumerate(header_fields)
    )


def split_fields(column_names: Sequence[str], separator: str = ",") -> Column:
    """Split ``line_text`` into string columns. Empty and missing fields are null; extra fields are dropped."""
    fields = F.from_csv(
        "line_text",
        to_ddl(dict.fromkeys(column_names, "string")),
        {"sep": separator, **CSV_QUOTE_OPTIONS},
    )
    return F.inline(F.array(fields))


def profile_files(
    spark: SparkSession,
    files: Sequence[LandingFile],
    header: bool = True,
    separator: str = ",",
) -> list[list[ColumnProfile]]:
    """Profile each file's columns in one full pass over all files, inferring the narrowest type that fits every value.

    Files with the same column count share a scan. Headers are counted like data lines and then subtracted, so tasks
    do not need to know whether a line is the first in its file.
    """
    header_fields = run_concurrently(
        spark, lambda file: read_header_fields(file, header, separator), files
    )
    files_by_column_count = defaultdict(dict)
    for file_no, file in enumerate(files):
        files_by_column_count[len(header_fields[file_no])][file_no] = file

    type_masks = defaultdict(int)
    null_counts = defaultdict(int)
    if cell_dfs := [
        _read_cells(spark, file_group, n_columns, header, separator)
        for n_columns, file_group in files_by_column_count.items()
        if n_columns
    ]:
        grouped_by_type = union_all(cell_dfs).groupBy(
            FILE_NO, "position", narrowest_type_bit(F.col("text")).alias("bit")
        )
        # Only a few rows per column remain, so combine them on the driver to avoid a second shuffle.
        for file_no, position, type_bit, n_cells in (
            grouped_by_type.agg(F.sum("weight").alias("n")).filter("n > 0").collect()
        ):
            type_masks[file_no, position] |= type_bit
            null_counts[file_no, position] += 0 if type_bit else n_cells

    def build_profile(file_no: int, position: int) -> ColumnProfile:
        type_mask = type_masks[file_no, position]
        return ColumnProfile(
            header_fields[file_no][position],
            common_type(type_mask),
            lossless_type(type_mask),
            null_counts[file_no, position],
        )

    return [
        [build_profile(file_no, position) for position in range(len(fields))]
        for file_no, fields in enumerate(header_fields)
    ]


def _read_cells(
    spark: SparkSession,
    files: dict[int, LandingFile],
    n_columns: int,
    header: bool,
    separator: str,
) -> DataFrame:
    """Explode lines into one row per cell, with its ``position``, ``text`` and a ``weight`` that cancels out headers."""
    # A multi-file dataset has a header in each file, so read it separately with data_lines(), which drops them.
    separate_scan_files = {
        file_no: file
        for file_no, file in files.items()
        if header and file.is_collection
    }
    shared_scan_files = {
        file_no: file
        for file_no, file in files.items()
        if file_no not in separate_scan_files
    }
    line_dfs = [
        file.data_lines().select(F.lit(file_no).alias(FILE_NO), "line_text")
        for file_no, file in separate_scan_files.items()
    ]
    line_dfs += [read_lines(spark, shared_scan_files)] if shared_scan_files else []
    header_rows = [
        (file_no, file.first_line.text, -1)
        for file_no, file in shared_scan_files.items()
        if header
    ]
    weighted_df = union_all(line_dfs).withColumn("weight", F.lit(1))
    weighted_df = weighted_df.union(
        create_local_df(spark, header_rows, dict(weighted_df.dtypes)).coalesce(1)
    )

    column_names = normalize_column_names([""] * n_columns)
    fields_df = weighted_df.select(
        FILE_NO, "weight", split_fields(column_names, separator)
    )
    return fields_df.select(
        FILE_NO,
        "weight",
        F.posexplode(F.array(*column_names)).alias("position", "text"),
    )
