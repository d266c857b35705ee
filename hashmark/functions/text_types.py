"""Type inference and parsing for text fields.

The accepted formats are stricter than Spark's casts, which parse ``12:30`` as a time on the load date
and ``1d`` as a number. These rules make loading a file independent of the current date and time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_RANGE = (-(2**31), 2**31 - 1)
NUMERIC_TYPES = ("int", "bigint", "double")

# Regex for each type's values, in the order that inference tries the types.
TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}
TYPE_BITS = {
    name: 1 << position for position, name in enumerate([*TYPE_PATTERNS, "string"])
}
# Set in addition to the type bit for integers that may lose precision as doubles.
LONG_INTEGER_BIT = 1 << len(TYPE_BITS)
MAX_EXACT_DOUBLE_INT = 2**53
NON_FINITE = ("NaN", "Infinity", "-Infinity")


def parse_text(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``, returning null where it is not valid for that type."""
    if sql_type not in TYPE_PATTERNS:
        return text.try_cast(sql_type)
    return F.when(_matches_type_pattern(text, sql_type), text.try_cast(sql_type))


def narrowest_type_bit(text: Column) -> Column:
    """Return the bit of the narrowest type that fits ``text``, or 0 for null. Aggregate with ``bit_or``.

    Regex matching dominates the cost, so words are detected by their first character and integers are matched once.
    """
    is_word = (text < "-") | (text >= ":")
    is_boolean = F.octet_length(text).between(4, 5) & _matches_type_pattern(
        text, "boolean"
    )
    number = text.try_cast("bigint")
    integer_bit = (
        F.when(
            (F.octet_length(text) < 10) | number.between(*INT_RANGE), TYPE_BITS["int"]
        )
        .when(
            number.between(-MAX_EXACT_DOUBLE_INT, MAX_EXACT_DOUBLE_INT),
            TYPE_BITS["bigint"],
        )
        .when(number.isNotNull(), TYPE_BITS["bigint"] | LONG_INTEGER_BIT)
        .otherwise(TYPE_BITS["double"] | LONG_INTEGER_BIT)
    )
    type_bit = (
        F.when(text.isNull(), 0)
        .when(
            is_word,
            F.when(is_boolean, TYPE_BITS["boolean"]).otherwise(TYPE_BITS["string"]),
        )
        .when(_matches_type_pattern(text, "bigint"), integer_bit)
    )
    for sql_type in ("double", "date", "timestamp_ntz"):
        type_bit = type_bit.when(
            parse_text(text, sql_type).isNotNull(), TYPE_BITS[sql_type]
        )
    return type_bit.otherwise(TYPE_BITS["string"])


def _matches_type_pattern(text: Column, sql_type: str) -> Column:
    return text.rlike(rf"\A{TYPE_PATTERNS[sql_type]}\z")


def common_type(type_mask: int) -> str:
    """Return the common type of a column's values, given the bitwise OR of their type bits."""
    seen_types = [name for name, bit in TYPE_BITS.items() if bit & type_mask]
    if len(seen_types) == 1 or (seen_types and set(seen_types) <= set(NUMERIC_TYPES)):
        return seen_types[-1]
    return "string"


def lossless_type(type_mask: int) -> str:
    """Like ``common_type``, but fall back to string if integers could lose precision as doubles."""
    sql_type = common_type(type_mask)
    return (
        "string" if sql_type == "double" and type_mask & LONG_INTEGER_BIT else sql_type
    )


def convert(value: Column, source_type: str, target_type: str) -> Column:
    """Convert a stored value to ``target_type``, returning null where it is not valid for that type.

    A single malformed value widens the inferred type of an entire column; this recovers the valid values.
    """
    if source_type == target_type:
        return value
    if source_type in NUMERIC_TYPES and target_type in NUMERIC_TYPES:
        number = value.try_cast(target_type)
        return number if target_type == "double" else F.when(number == value, number)
    text = value.cast("string")
    parsed = parse_text(text, target_type)
    if target_type == "double":
        return F.when(text.isin(*NON_FINITE), text.cast("double")).otherwise(parsed)
    return parsed
