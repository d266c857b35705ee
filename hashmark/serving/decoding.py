"""Parse and validate the JSON payloads of scoring requests in three steps.

First, normalize every layout into a common ``_body`` struct of names and numeric arrays. Then validate the
shape of those arrays. Finally, convert them into rows with the features in the order the model expects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.columns import string_array_sql
from hashmark.functions.json_values import json_value, bind_variable, parse_object
from hashmark.operators.projection import evaluate_once
from hashmark.serving.layouts import NAMED, PLAIN, SPLIT, get_payload_feature_names

NUMERIC_ARRAYS_TYPE = "array<array<double>>"
# The named layout has one array per feature; the other layouts have one array per row.
IS_NAMED_LAYOUT = f"_body.layout = '{NAMED}'"


def parse_payloads(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse each ``payload``, adding its ``layout`` and either ``feature_rows`` or a ``problem`` code.

    ``problem`` is the first matching validation error: ``unreadable`` (not a JSON object in a known layout),
    ``bad_columns`` (a missing or duplicate feature), ``ragged`` (mismatched array lengths),
    ``no_rows``, ``bad_value`` (a feature value is not a finite number). Any error rejects the entire request.
    """
    expected_names_sql = string_array_sql(get_payload_feature_names(features))
    bodies_df = requests_df.selectExpr(
        "*",
        f"coalesce({_parse_numeric_body(expected_names_sql)}, {_parse_mixed_type_body(expected_names_sql)}) AS _body",
    )
    return evaluate_once(
        _extract_feature_rows(_validate_shape(bodies_df, expected_names_sql)),
        requests_df.columns,
        layout=F.col("_body.layout"),
        problem=F.col("_problem"),
        feature_rows=F.expr("if(_problem IS NULL, _rows, NULL)"),
    )


def decode_rows(
    parsed_df: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode valid payloads into feature rows, each with a zero-based ``row_pos``."""
    return parsed_df.select(
        *keep, F.posexplode("feature_rows").alias("row_pos", "_row")
    ).select(
        *keep,
        "row_pos",
        *(F.col("_row")[i].alias(name) for i, name in enumerate(features)),
    )


def _parse_numeric_body(expected_names_sql: str) -> str:
    """Return SQL that parses an all-numeric payload into ``_body`` and yields null for any other payload.

    This fast path covers nearly all payloads. Parsing directly to doubles is several times faster than
    ``_parse_mixed_type_body``.
    """
    by_feature_sql = parse_object("payload", {"inputs": "map<string, array<double>>"})
    by_row_sql = parse_object(
        "payload",
        {
            "columns": "array<string>",
            "data": NUMERIC_ARRAYS_TYPE,
            "inputs": NUMERIC_ARRAYS_TYPE,
        },
    )
    named_sql = _build_body_expr(NAMED, "map_keys(o.inputs)", "map_values(o.inputs)")
    plain_or_split_sql = f"""coalesce(
        {_build_body_expr(PLAIN, expected_names_sql, "o.inputs")}, {_build_body_expr(SPLIT, "o.columns", "o.data")})"""
    # Skip payloads containing a JSON null (e.g. "inputs": null), which these schemas would mask.
    return f"""CASE
        WHEN contains(payload, 'null') THEN NULL
        WHEN payload RLIKE r'"inputs"\\s*:\\s*[{{]' THEN {bind_variable("o", by_feature_sql, named_sql)}
        ELSE {bind_variable("o", by_row_sql, plain_or_split_sql)}
        END"""


def _parse_mixed_type_body(expected_names_sql: str) -> str:
    """Return SQL that parses any payload in a known layout into ``_body``.

    Values that are not the expected number or array become null.
    """

    def cast_to_numeric_arrays(arrays_sql: str) -> str:
        variants_sql = f"try_cast({arrays_sql} AS array<array<variant>>)"
        return f"transform({variants_sql}, list -> transform(list, x -> {json_value('x', 'double')}))"

    # Parse inputs as a map first, because a variant cannot hold an object with duplicate keys.
    by_feature_sql = parse_object("payload", {"inputs": "map<string, variant>"})
    by_row_sql = parse_object(
        "payload", dict.fromkeys(("columns", "data", "inputs"), "variant")
    )
    named_sql = _build_body_expr(
        NAMED, "map_keys(o.inputs)", cast_to_numeric_arrays("map_values(o.inputs)")
    )
    plain_sql = _build_body_expr(
        PLAIN, expected_names_sql, cast_to_numeric_arrays("o.inputs")
    )
    split_sql = _build_body_expr(
        SPLIT, "try_cast(o.columns AS array<string>)", cast_to_numeric_arrays("o.data")
    )
    plain_or_split_sql = f"if(o.inputs IS NULL, {split_sql}, {plain_sql})"
    return f"coalesce({bind_variable('o', by_feature_sql, named_sql)}, {bind_variable('o', by_row_sql, plain_or_split_sql)})"


def _build_body_expr(layout: str, names_sql: str, arrays_sql: str) -> str:
    """Build SQL for a ``(layout, names, lists)`` struct that is null if ``names`` or ``lists`` is null."""
    body_sql = f"named_struct('layout', '{layout}', 'names', {names_sql}, 'lists', {arrays_sql})"
    return bind_variable(
        "b", body_sql, "if(b.names IS NULL OR b.lists IS NULL, NULL, b)"
    )


def _validate_shape(bodies_df: DataFrame, expected_names_sql: str) -> DataFrame:
    """Add the feature indices (``_at``), the relevant value arrays (``_lists``) and any ``_shape_problem``.

    Most requests list exactly the expected features in order (``_in_order``) and skip lookup and reordering.
    """
    indexed_df = bodies_df.selectExpr(
        "*",
        f"_body.names = {expected_names_sql} AS _in_order",
        f"""if(_in_order, sequence(0, array_size({expected_names_sql}) - 1),
               transform({expected_names_sql}, name -> int(array_position(_body.names, name)) - 1)) AS _at""",
        f"""if({IS_NAMED_LAYOUT} AND NOT _in_order,
               transform(_at, p -> get(_body.lists, p)), _body.lists) AS _lists""",
    )
    match_count_sql = f"array_size(filter(_body.names, name -> array_contains({expected_names_sql}, name)))"
    expected_length_sql = (
        f"if({IS_NAMED_LAYOUT}, array_size(_lists[0]), array_size(_body.names))"
    )
    error_sql = f"""CASE
        WHEN _body IS NULL THEN 'unreadable'
        WHEN NOT _in_order AND (array_contains(_at, -1) OR {match_count_sql} > array_size(_at)) THEN 'bad_columns'
        WHEN exists(_lists, list -> (array_size(list) = {expected_length_sql}) IS NOT TRUE) THEN 'ragged'
        END"""
    return indexed_df.selectExpr("*", f"{error_sql} AS _shape_problem")


def _extract_feature_rows(validated_df: DataFrame) -> DataFrame:
    """Add feature ``_rows`` for payloads with a valid shape, and any validation error as ``_problem``."""
    rows_sql = f"""CASE
        WHEN _shape_problem IS NOT NULL THEN NULL
        WHEN {IS_NAMED_LAYOUT} THEN transform(_lists[0], (x, i) -> transform(_lists, list -> list[i]))
        WHEN _in_order THEN _lists
        ELSE transform(_lists, row -> transform(_at, p -> row[p]))
        END"""
    # arrays_overlap returns null instead of false if a value is null, so IS NOT FALSE also catches nulls.
    has_infinity_sql = (
        "arrays_overlap(flatten(_rows), array(double('inf'), double('-inf')))"
    )
    error_sql = f"""CASE
        WHEN _shape_problem IS NOT NULL THEN _shape_problem
        WHEN array_size(_rows) = 0 THEN 'no_rows'
        WHEN {has_infinity_sql} IS NOT FALSE THEN 'bad_value'
        END"""
    return validated_df.selectExpr("*", f"{rows_sql} AS _rows").selectExpr(
        "*", f"{error_sql} AS _problem"
    )
