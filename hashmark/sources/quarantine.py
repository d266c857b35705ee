"""Load CSV files against a declared schema and quarantine lines that fail validation."""

import operator
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.columns import column, to_ddl
from hashmark.functions.text_types import parse_text
from hashmark.operators.projection import evaluate_once
from hashmark.session import cached
from hashmark.sources.catalog import Warehouse
from hashmark.sources.delimited import CSV_QUOTE_OPTIONS
from hashmark.sources.lines import Inbox, numbered, drop_headers

QUARANTINE_COLUMNS = {"file_name": "string", "line_text": "string", "reason": "string"}
RAGGED = "ragged"
MISTYPED = "mistyped"


def validate_lines(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse fields by position into the typed ``columns`` and add a failure ``reason`` for invalid lines.

    A line is ``ragged`` if it has the wrong number of fields, and ``mistyped`` if a non-empty field
    cannot be parsed as its column's type. Only invalid lines retain their raw text.
    """
    raw_schema = to_ddl(dict.fromkeys([*columns, "_ragged"], "string"))
    options = {**CSV_QUOTE_OPTIONS, "columnNameOfCorruptRecord": "_ragged"}
    parsed_df = evaluate_once(
        lines, lines.columns, _fields=F.from_csv("line_text", raw_schema, options)
    )
    get_field = F.col("_fields").getField
    typed_df = parsed_df.withColumns(
        {name: parse_text(get_field(name), t) for name, t in columns.items()}
    )
    has_type_mismatch = reduce(
        operator.or_, (get_field(n).isNotNull() & column(n).isNull() for n in columns)
    )
    reason = F.when(get_field("_ragged").isNotNull(), RAGGED).when(
        has_type_mismatch, MISTYPED
    )
    return (
        typed_df.withColumn("reason", reason)
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
        .drop("_fields")
    )


@contextmanager
def good_and_bad(
    lines: DataFrame, columns: Mapping[str, str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield valid rows and quarantined lines, excluding headers. Parsed lines are cached within the context."""
    with cached(validate_lines(numbered(lines), columns)) as validated_df:
        data = drop_headers(validated_df)
        valid_df = data.filter(F.col("reason").isNull()).select(
            "file_name", *map(column, columns)
        )
        yield valid_df, data.filter(F.col("reason").isNotNull()).select(
            *QUARANTINE_COLUMNS
        )


def load_with_quarantine(
    warehouse: Warehouse, inbox: Inbox, columns: Mapping[str, str], table: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``table`` with the inbox's valid rows and ``<table>_quarantine`` with its invalid lines."""
    with good_and_bad(inbox.lines(warehouse.spark), columns) as (valid_df, invalid_df):
        return warehouse.replace(table, valid_df), warehouse.replace(
            f"{table}_quarantine", invalid_df
        )
