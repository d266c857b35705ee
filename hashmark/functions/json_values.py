"""Strict JSON parsing, built as SQL fragments that callers can nest inside lambdas."""

import uuid
from collections.abc import Mapping

from hashmark.functions.columns import to_ddl

JSON_PARSE_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'failed')"""
# Randomly generated per process, so input text cannot spoof it.
SENTINEL_KEY = f"k{uuid.uuid4().hex[:16]}"


def bind_variable(name: str, value: str, expression: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``expression``."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def parse_object(text: str, fields: Mapping[str, str]) -> str:
    """Return SQL that parses ``fields`` of a JSON object into a struct, or null for other input or a type mismatch.

    Spark ignores trailing content after a complete value and returns partial results for malformed input.
    To reject both, the text is parsed as the first of two array elements, with a corrupt-record column. The
    array's key and second element use a random sentinel, so the input cannot close the array or inject another.
    """
    schema = f"{SENTINEL_KEY} array<struct<{to_ddl({**fields, SENTINEL_KEY: 'boolean'})}>>, failed string"
    wrapped = f"""'{{"{SENTINEL_KEY}":[' || {text} || ',{{"{SENTINEL_KEY}":true}}]}}'"""
    record = f"from_json({wrapped}, '{schema}', {JSON_PARSE_OPTIONS})"
    pair = f"r.{SENTINEL_KEY}"
    is_valid = (
        f"r.failed IS NULL AND array_size({pair}) = 2 AND get({pair}, 1).{SENTINEL_KEY}"
    )
    return bind_variable("r", record, f"if({is_valid}, {pair}[0], NULL)")


def json_value(variant: str, sql_type: str) -> str:
    """Return SQL that converts a variant to ``sql_type``. Unlike a cast, it rejects ``"3"`` and ``true`` as numbers."""
    value = f"try_cast({variant} AS {sql_type})"
    variant_type = f"schema_of_variant({variant})"
    if sql_type in ("int", "bigint"):
        return f"if({variant_type} = 'BIGINT', {value}, NULL)"
    if sql_type == "double":
        return f"if({variant_type} LIKE ANY ('BIGINT', 'DOUBLE', 'DECIMAL%'), {value}, NULL)"
    return value
