"""Ingest a landing file, directory or directory tree into catalog tables, as full or partition overwrites."""

from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.columns import quoted
from hashmark.session import checkpoint_df, create_local_df, run_concurrently
from hashmark.sources.catalog import Warehouse
from hashmark.sources.evolution import overwrite_partitions_with_schema_merge
from hashmark.sources.files import JSONL_FORMAT, FileFormat, FileScan, prepare_scans
from hashmark.sources.filesystem import is_within
from hashmark.sources.json_lines import broken_lines
from hashmark.sources.landing import file_manifest, plan_loads, plan_tree_loads
from hashmark.sources.listing import list_files

LOAD_REPORT_COLUMNS = {
    "file_name": "string",
    "table_name": "string",
    "status": "string",
    "row_count": "bigint",
    "column_count": "int",
}
TABLE_STATS_COLUMNS = {
    "file_format": "string",
    "row_count": "bigint",
    "column_count": "int",
    "null_count": "bigint",
}
FORMATS_BY_EXTENSION = {"json": FileFormat(JSONL_FORMAT), "txt": FileFormat("text")}
# A file of blank lines produces an empty schema, which Parquet cannot store.
PLACEHOLDER_COLUMN = "_no_columns"


def ingest_file(
    warehouse: Warehouse,
    path: str,
    file_format: FileFormat = FileFormat(),
    table: str | None = None,
    partition_by: str | None = None,
    merge_columns: bool = False,
) -> DataFrame:
    """Overwrite a table with the contents of one file and return the updated catalog table.

    ``table`` defaults to the file name up to the first dot. With ``partition_by``, only the partitions present in
    the file are overwritten or added, and ``merge_columns`` allows the file's schema to differ from the table's.
    If the load fails, an existing table keeps its data. Lines that the ``jsonl`` format cannot parse are
    quarantined in the warehouse's ``broken_lines``.
    """
    if merge_columns and not partition_by:
        raise ValueError("Columns are merged only in a load of some partitions")
    table = table or path.rstrip("/").rpartition("/")[2].partition(".")[0].lower()
    (scan,) = prepare_scans(warehouse.spark, [path], file_format)
    return _load(warehouse, table, scan, partition_by, merge_columns)


def ingest_directory(
    warehouse: Warehouse,
    landing: str,
    file_format: FileFormat = FileFormat(),
    by_extension: Mapping[str, FileFormat] | None = None,
) -> DataFrame:
    """Load each eligible file directly in ``landing`` into its own table and return a per-file load report.

    Files are read as ``file_format`` unless ``by_extension`` overrides it for their lowercase extension. All names are
    validated before the first write; files with invalid or conflicting names are ``rejected`` and the rest are
    ``loaded``. Each table is fully overwritten, so an interrupted job is safe to rerun.
    """

    def compute_stats(df: DataFrame, _: FileFormat) -> tuple:
        return df.count(), len(df.columns)

    _require_root_outside_landing(warehouse, landing)
    manifest_df = file_manifest(warehouse.spark, landing).withColumn(
        "folder", F.lit(landing)
    )
    load_plan = (
        plan_loads(manifest_df, warehouse.root)
        .withColumnRenamed("entry_name", "file_name")
        .collect()
    )
    valid_files = [file for file in load_plan if file.status == "ok"]
    stats_by_table = _load_all(
        warehouse, landing, valid_files, file_format, by_extension or {}, compute_stats
    )
    report_rows = [
        (file.file_name, file.table_name, "loaded", *stats_by_table[file.table_name])
        for file in valid_files
    ]
    report_rows += [
        (file.file_name, None, "rejected", None, None)
        for file in load_plan
        if file.status != "ok"
    ]
    return create_local_df(warehouse.spark, report_rows, LOAD_REPORT_COLUMNS)


def ingest_tree(
    warehouse: Warehouse,
    landing: str,
    file_format: FileFormat = FileFormat(),
    by_extension: Mapping[str, FileFormat] = FORMATS_BY_EXTENSION,
) -> DataFrame:
    """Like ``ingest_directory``, but load files recursively and choose the reader by extension by default.

    ``feeds/player.json`` becomes the table ``feeds_player``. The report lists every file, including ineligible ones
    marked ``skipped``, along with the row, column and null counts of each registered table.
    """

    def compute_stats(df: DataFrame, source_format: FileFormat) -> tuple:
        n_rows, *non_null_counts = df.selectExpr(
            "count(*)", *(f"count({quoted(name)})" for name in df.columns)
        ).first()
        format_name = (
            "json" if source_format.name == JSONL_FORMAT else source_format.name
        )
        return (
            format_name,
            n_rows,
            len(non_null_counts),
            n_rows * len(non_null_counts) - sum(non_null_counts),
        )

    _require_root_outside_landing(warehouse, landing)
    plan_df = plan_tree_loads(checkpoint_df(list_files(warehouse.spark, landing)))
    stats_by_table = _load_all(
        warehouse,
        landing,
        plan_df.filter("status = 'ok'").collect(),
        file_format,
        by_extension,
        compute_stats,
    )
    stats_rows = [(table, *stats) for table, stats in stats_by_table.items()]
    stats_df = create_local_df(
        warehouse.spark, stats_rows, {"table_name": "string", **TABLE_STATS_COLUMNS}
    )
    report_df = plan_df.join(stats_df, "table_name", "left").replace(
        "ok", "loaded", "status"
    )
    return report_df.select("file_name", "status", "table_name", *TABLE_STATS_COLUMNS)


def _require_root_outside_landing(warehouse: Warehouse, landing: str) -> None:
    if is_within(warehouse.spark, warehouse.root, landing):
        raise ValueError(
            f"The table root {warehouse.root} lies in the landing folder {landing}"
        )


def _load_all(
    warehouse: Warehouse,
    landing: str,
    files: list,
    file_format: FileFormat,
    by_extension: Mapping[str, FileFormat],
    compute_stats: Callable[[DataFrame, FileFormat], tuple],
) -> dict[str, tuple]:
    """Load planned files with one schema inference pass per format and one write per table. Return stats per table."""
    paths_by_extension = defaultdict(dict)
    # Schedule the largest files first so the longest load does not start last.
    for file in sorted(files, key=lambda file: -file.size_bytes):
        extension = file.file_name.rpartition(".")[2].lower()
        paths_by_extension[extension if extension in by_extension else None][
            file.table_name
        ] = f"{landing}/{file.file_name}"
    scans = {}
    for extension, paths in paths_by_extension.items():
        prepared_scans = prepare_scans(
            warehouse.spark,
            list(paths.values()),
            by_extension.get(extension, file_format),
        )
        scans.update(zip(paths, prepared_scans, strict=True))

    def load_table(table: str) -> tuple:
        return compute_stats(
            _load(warehouse, table, scans[table]).drop(PLACEHOLDER_COLUMN),
            scans[table].file_format,
        )

    warehouse.create_database()
    return dict(
        zip(scans, run_concurrently(warehouse.spark, load_table, scans), strict=True)
    )


def _load(
    warehouse: Warehouse,
    table: str,
    scan: FileScan,
    partition_by: str | None = None,
    merge_columns: bool = False,
) -> DataFrame:
    source_df = scan.rows()
    if not source_df.columns:
        source_df = source_df.withColumn(PLACEHOLDER_COLUMN, F.lit(None).cast("string"))
    if merge_columns:
        loaded_df = overwrite_partitions_with_schema_merge(
            warehouse, table, source_df, partition_by
        )
    elif partition_by:
        loaded_df = warehouse.replace_partitions(table, source_df, partition_by)
    else:
        loaded_df = warehouse.replace(table, source_df)
    if scan.file_format.name == JSONL_FORMAT:
        warehouse.broken_lines(table).replace(broken_lines(scan.file.lines()))
    return loaded_df
