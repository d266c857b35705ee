"""Folder listings as DataFrames, including the empty and hidden entries that Spark's readers skip.

Trees are listed breadth-first. As in Spark's own file index, levels with few folders are listed on the driver,
with one call per folder regardless of its size, while levels with many folders are distributed across executors.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.functions.file_names import PART_NAME
from hashmark.operators.joins import union_all
from hashmark.session import run_concurrently, stored
from hashmark.sources.filesystem import as_uri, list_folder

ENTRY_COLUMNS = "path string, size_bytes bigint, is_folder boolean"
FEW_FOLDERS = 32
# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def list_entries(spark: SparkSession, root: str, depth: int | None = None) -> DataFrame:
    """List entries up to ``depth`` levels below ``root`` as relative ``path``, ``size_bytes`` and ``is_folder``.

    Folders have size 0. No files are opened.
    """
    levels = [_list_on_driver(spark, root, [""])]
    while len(levels) != depth:
        folders = (
            levels[-1]
            .filter("is_folder")
            .select(F.concat("path", F.lit("/")).alias("prefix"))
        )
        if not (sample := folders.take(FEW_FOLDERS + 1)):
            break
        if len(sample) > FEW_FOLDERS and (
            fs_and_path := _get_arrow_filesystem(spark, root)
        ):
            levels.append(stored(_list_in_tasks(folders, *fs_and_path)))
        else:
            levels.append(
                _list_on_driver(
                    spark, root, [prefix for (prefix,) in folders.collect()]
                )
            )
    return union_all(levels)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files as ``file_name`` and ``size_bytes``. Multipart files appear once, with total size."""
    files = list_entries(spark, root).filter("NOT is_folder")
    name = F.regexp_replace("path", rf"/{PART_NAME}\z", "").alias("file_name")
    return files.groupBy(name).agg(F.sum("size_bytes").alias("size_bytes"))


def _list_on_driver(
    spark: SparkSession, root: str, prefixes: Sequence[str]
) -> DataFrame:
    def list_prefix(prefix: str) -> pa.Table:
        entries = list_folder(spark, f"{root}/{prefix}")
        return entries.set_column(
            0, "path", pc.binary_join_element_wise(prefix, entries["name"], "")
        )

    entries = pa.concat_tables(run_concurrently(spark, list_prefix, prefixes))
    return spark.createDataFrame(entries.combine_chunks(), ENTRY_COLUMNS)


def _list_in_tasks(folders: DataFrame, store: FileSystem, root: str) -> DataFrame:
    def list_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prefix in (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        ):
            if entries := store.get_file_info(FileSelector(f"{root}/{prefix}")):
                yield pa.record_batch(
                    {
                        "path": [prefix + entry.base_name for entry in entries],
                        "size_bytes": [entry.size or 0 for entry in entries],
                        "is_folder": [
                            entry.type == FileType.Directory for entry in entries
                        ],
                    }
                )

    n_tasks = folders.sparkSession.sparkContext.defaultParallelism
    return folders.repartition(n_tasks, "prefix").mapInArrow(
        list_prefixes, ENTRY_COLUMNS
    )


def _get_arrow_filesystem(
    spark: SparkSession, root: str
) -> tuple[FileSystem, str] | None:
    """Return the Arrow filesystem and path for ``root``, or None if only Hadoop has the client or credentials."""
    scheme, _, rest = quote(as_uri(spark, root), safe="%/:@").partition(":")
    try:
        store, path = FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}:{rest}")
        return (
            (store, path)
            if store.get_file_info(path).type == FileType.Directory
            else None
        )
    except (KeyError, OSError, pa.ArrowException):
        return None
