"""Helpers for running reference SQL against the test tables and comparing results."""

import math
import uuid
from collections import namedtuple
from pathlib import Path

import duckdb
import pyarrow as pa

from hashmark.session import create_local_df
from hashmark.sources.catalog import Warehouse

SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def make_df(spark, rows, **columns):
    """Create a DataFrame from tuples, with the schema given as ``name="type"`` arguments."""
    return create_local_df(spark, rows, columns)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def reopen_warehouse(warehouse):
    """Reopen the warehouse files with an empty catalog to simulate a new run."""
    return Warehouse(warehouse.spark, f"later_{uuid.uuid4().hex}", warehouse.root)


def connect(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def run_sql(data_dir, sql):
    return connect(data_dir).sql(sql).fetchall()


def records(data_dir, table_name):
    """Return a table's rows as named tuples."""
    relation = connect(data_dir).table(table_name)
    return list(
        map(namedtuple(table_name, relation.columns)._make, relation.fetchall())
    )


def assert_matches_sql(df, data_dir, sql):
    expected = connect(data_dir).sql(sql)
    expected_types = [
        SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(collect_rows(df), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def physical_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def write_files(output_dir, contents_by_path):
    for relative_path, text in contents_by_path.items():
        path = Path(output_dir, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(output_dir)


def arrow_schema(columns):
    """Convert a flat mapping of column names and SQL types to an Arrow schema."""
    arrow_types = {
        "int": pa.int32(),
        "bigint": pa.int64(),
        "double": pa.float64(),
        "string": pa.string(),
        "date": pa.date32(),
        "timestamp_ntz": pa.timestamp("us"),
    }
    return pa.schema(
        [(name, arrow_types[sql_type]) for name, sql_type in columns.items()]
    )


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted):
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
