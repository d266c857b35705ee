"""Column naming and SQL quoting helpers. Throughout the library, a schema maps column names to SQL types."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name. Use this for names read from a file."""
    return F.col(quoted(name))


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names unique, ignoring case, by appending each duplicate's position."""
    unique_names, seen = [], set()
    for position, name in enumerate(names):
        while name.lower() in seen:
            name = f"{name}_{position}"
        unique_names.append(name)
        seen.add(name.lower())
    return unique_names


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())


def sql_text(value: str | None) -> str:
    """Format a string or None as a SQL literal, escaping ``$`` so Spark does not substitute ``${name}``."""
    if value is None:
        return "NULL"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array_sql(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"array({', '.join(map(sql_text, values))})"


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))
