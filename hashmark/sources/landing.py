"""What lies in a landing folder, and which table each file would become."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.functions.file_names import (
    PART_NAME,
    is_loadable_file,
    nested_table_name,
    table_name,
)
from hashmark.operators.joins import broadcast_if_small
from hashmark.session import create_local_df
from hashmark.sources.delimited import profile_files
from hashmark.sources.lines import LandingFile
from hashmark.sources.listing import list_entries

SCHEMA_REPORT_COLUMNS = {
    "file_name": "string",
    "column_pos": "int",
    "column_name": "string",
    "data_type": "string",
    "null_count": "bigint",
}


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the top-level entries of ``folder`` with their ``entry_name``, ``size_bytes`` and load eligibility.

    Subfolders have a trailing slash and size 0, unless they are multipart files. No files are opened.
    """
    is_part = ~F.col("is_folder") & F.col("path").rlike(rf"/{PART_NAME}\z")
    entries = list_entries(spark, folder, depth=2).filter(
        is_part | ~F.col("path").contains("/")
    )
    merged = entries.groupBy(F.substring_index("path", "/", 1).alias("name")).agg(
        F.sum("size_bytes").alias("size_bytes"), F.every("is_folder").alias("is_folder")
    )
    listing = merged.selectExpr(
        "name || if(is_folder, '/', '') AS entry_name", "size_bytes"
    )
    return listing.withColumn(
        "eligible", is_loadable_file(F.col("entry_name"), F.col("size_bytes"))
    )


def plan_loads(listing: DataFrame, table_root: str) -> DataFrame:
    """Assign a table name and location to each eligible entry in a multi-folder listing.

    ``status`` is ``bad_name`` if the name is not a valid catalog identifier, ``collision`` for all files
    in a folder that map to the same table, and ``ok`` otherwise.
    """
    targets = listing.filter(
        is_loadable_file(F.col("entry_name"), F.col("size_bytes"))
    ).select(
        "folder",
        "entry_name",
        "size_bytes",
        table_name(F.col("entry_name")).alias("table_name"),
    )
    status = (
        F.when(F.col("table_name").isNull(), "bad_name")
        .when(F.col("count").isNotNull(), "collision")
        .otherwise("ok")
    )
    location = F.concat(F.lit(f"{table_root}/"), "folder", F.lit("/"), "table_name")
    return _with_collision_count(targets, ["folder", "table_name"]).select(
        *targets.columns, location.alias("table_location"), status.alias("status")
    )


def plan_tree_loads(files: DataFrame) -> DataFrame:
    """Add a ``status`` to each file from ``list_files``, plus a path-derived ``table_name`` if it is ``ok``.

    Ineligible files are ``skipped``. A file is ``rejected`` if its name starts with a dot, or if its table
    name is invalid or collides with another file's.
    """
    base_name = F.substring_index("file_name", "/", -1)
    is_eligible = is_loadable_file(base_name, F.col("size_bytes"))
    targets = files.withColumn(
        "table_name", F.when(is_eligible, nested_table_name(F.col("file_name")))
    )
    is_invalid = (
        base_name.startswith(".")
        | F.col("table_name").isNull()
        | F.col("count").isNotNull()
    )
    status = (
        F.when(~is_eligible, "skipped").when(is_invalid, "rejected").otherwise("ok")
    )
    valid_name = F.when(status == "ok", F.col("table_name")).alias("table_name")
    return _with_collision_count(targets, ["table_name"]).select(
        *files.columns, valid_name, status.alias("status")
    )


def infer_csv_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Report the columns a load would infer for each CSV file in ``folder``, with their null counts."""
    csv_files = file_manifest(spark, folder).filter(
        "endswith(entry_name, '.csv') AND size_bytes > 0"
    )
    names = [entry.entry_name for entry in csv_files.collect()]
    profiles = profile_files(
        spark, [LandingFile(spark, f"{folder}/{name}") for name in names]
    )
    rows = [
        (
            name,
            position,
            profile.heading,
            profile.sql_type.removesuffix("_ntz"),
            profile.null_count,
        )
        for name, columns in zip(names, profiles, strict=True)
        for position, profile in enumerate(columns)
    ]
    return create_local_df(spark, rows, SCHEMA_REPORT_COLUMNS)


def _with_collision_count(targets: DataFrame, keys: list[str]) -> DataFrame:
    """Add the ``count`` of files that share the same ``keys``, or null if there is no collision."""
    # Aggregate to avoid skew: a window would send all files with the same table name to one task.
    counts = targets.dropna(subset="table_name").groupBy(*keys).count()
    return targets.join(
        broadcast_if_small(counts.filter(F.col("count") > 1)), keys, "left"
    )
