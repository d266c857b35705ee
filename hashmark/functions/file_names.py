"""Rules for deriving table names from landing file names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Table and database names that are valid in every catalog.
IDENTIFIER = "[A-Za-z0-9_]+"
# Regex and glob for one part of a file delivered as a folder of ordered parts.
PART_NAME = "part-([0-9]+)-of-([0-9]+)"
PART_GLOB = "part-[0-9]*-of-*[0-9]"


def is_loadable_file(name: Column, size: Column) -> Column:
    """Return whether an entry is eligible for ingestion: non-empty, with exactly one dot in its name."""
    return (size > 0) & name.rlike(r"\A[^.]*\.[^.]*\z")


def table_name(file_name: Column) -> Column:
    """Return the lowercased text before the first dot, or null if it is not a valid identifier."""
    stem = F.substring_index(file_name, ".", 1)
    # Use translate(): identifiers are ASCII, and the first call to lower() takes several seconds per JVM.
    return F.when(
        stem.rlike(rf"\A{IDENTIFIER}\z"),
        F.translate(stem, ascii_uppercase, ascii_lowercase),
    )


def nested_table_name(path: Column) -> Column:
    """Like ``table_name``, but for a relative path up to its last dot, with slashes replaced by underscores."""
    return F.when(
        path.rlike(r"\A[^.]*\.[^./]*\z"), table_name(F.translate(path, "/", "_"))
    )


def source_file_name() -> Column:
    """Return the name of the file a row was read from."""
    return url_decode_path(F.col("_metadata.file_name"))


def url_decode_path(path: Column) -> Column:
    """Decode the URL escapes that Spark adds to a path."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
