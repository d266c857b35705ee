"""Maintenance jobs for catalog tables fed by many small loads: appends, storage metrics, compaction and cleanup."""

import logging
import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.columns import column
from hashmark.operators.joins import join_groups
from hashmark.session import create_local_df
from hashmark.sources.catalog import Warehouse
from hashmark.sources.layout import TableLayout, partition_filter, parse_partition_value
from hashmark.sources.listing import list_entries

LOAD_NO = "load_no"
# Target file size for compaction. Partitions whose files average less than a quarter of this are rewritten.
TARGET_FILE_BYTES = 128 << 20
# Tiny files are mostly overhead, so the compacted files may still be small and need another pass.
COMPACTION_PASSES = 3

log = logging.getLogger(__name__)


class Storage(NamedTuple):
    """Data file count and total size in bytes."""

    n_files: int = 0
    n_bytes: int = 0

    @classmethod
    def total(cls, stats: Iterable["Storage"]) -> "Storage":
        return cls(*map(sum, zip(*stats, strict=True)))


def append_deliveries(
    warehouse: Warehouse,
    table: str,
    deliveries: Mapping[int, DataFrame],
    layout: TableLayout | None = None,
) -> None:
    """Append each batch in a separate write, tagged with its ``load_no``.

    For previously loaded batches, only missing rows are appended, so reruns are idempotent.
    """
    loaded_counts = {}
    if warehouse.restore(table):
        loaded_df = warehouse.read(table).filter(
            partition_filter(LOAD_NO, list(deliveries))
        )
        loaded_counts = dict(loaded_df.groupBy(LOAD_NO).count().collect())
    for load_no, batch in deliveries.items():
        df = batch.withColumn(LOAD_NO, F.lit(load_no))
        if load_no not in loaded_counts:
            warehouse.append(table, df, layout)
        elif loaded_counts[load_no] < df.count():
            existing_df = warehouse.read(table).filter(F.col(LOAD_NO) == load_no)
            warehouse.append(
                table, df.exceptAll(existing_df.select(*map(column, df.columns)))
            )


def measure_storage(
    warehouse: Warehouse, table: str
) -> tuple[dict[str, Storage], Storage]:
    """Return live data file stats per partition, and totals for the whole table location. No files are opened."""
    root = warehouse.files(table).root
    live = warehouse.live_folders(table)
    if not warehouse.files(table).written_folders():
        return {}, Storage()
    is_data = ~F.col("is_folder") & F.col("path").rlike(r"\A[^_].*/part-[^/]*\z")
    files = list_entries(warehouse.spark, root).filter(is_data)
    folders = files.groupBy(F.regexp_replace("path", r"/[^/]*\z", "")).agg(
        F.count("*"), F.sum("size_bytes")
    )
    on_disk = {
        f"{root}/{folder}": Storage(*stats) for folder, *stats in folders.collect()
    }
    return {
        name: on_disk.get(folder, Storage()) for name, folder in live.items()
    }, Storage.total(on_disk.values())


def compact(
    warehouse: Warehouse, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact partitions with small files, in one job, into files of about ``target_bytes`` or one per bucket.

    Other partitions are untouched, so an already compacted table costs only a file listing. If the job is
    interrupted, readers still see the old files, which are retained until the table is cleaned.
    """
    warehouse.restore(table)
    layout = warehouse.layout(table)
    min_files = layout.n_buckets if layout else 1
    for _ in range(COMPACTION_PASSES):
        stats, _ = measure_storage(warehouse, table)
        to_compact = {
            name: s
            for name, s in stats.items()
            if s.n_files > min_files + 4 * s.n_bytes // target_bytes
        }
        if not (
            n_files := {
                name: math.ceil(s.n_bytes / target_bytes)
                for name, s in to_compact.items()
            }
        ):
            return
        if layout:
            df = _repartition_for_write(warehouse.read(table), layout, n_files)
            warehouse.replace_partitions(table, df, layout.partition_by, arrange=False)
        else:
            warehouse.replace(table, warehouse.read(table).coalesce(n_files[""]))


def clean(warehouse: Warehouse, table: str) -> None:
    """Delete superseded files written through ``warehouse`` in this run, and log those left by earlier runs."""
    warehouse.remove_superseded(table)
    if unused := warehouse.unused_folders(table):
        log.warning(
            "%s no longer reads these folders of earlier runs, which stay: %s",
            table,
            ", ".join(unused),
        )


def _repartition_for_write(
    df: DataFrame, layout: TableLayout, n_files: Mapping[str, int]
) -> DataFrame:
    """Filter to the partitions in ``n_files`` and repartition each by its target file count, or by bucket."""
    key = layout.partition_by
    target_rows = [(parse_partition_value(name), n) for name, n in n_files.items()]
    targets = create_local_df(
        df.sparkSession, target_rows, {key: "string", "_n_files": "bigint"}
    )
    targets = targets.withColumn(
        key, column(key).cast(df.select(column(key)).schema[0].dataType)
    )
    filtered_df = df.filter(
        partition_filter(key, [value for value, _ in targets.collect()])
    )
    # Distribute by source file split so that duplicate rows do not skew one task.
    split_hash = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    shuffle_key = (
        layout.bucket() if layout.bucket_by else F.pmod("_source", F.col("_n_files"))
    )
    joined_df = join_groups(
        filtered_df.withColumn("_source", split_hash), F.broadcast(targets), [key]
    )
    n_tasks = sum(max(n, layout.n_buckets) for n in n_files.values())
    return joined_df.repartition(n_tasks, column(key), shuffle_key).drop(
        "_source", "_n_files"
    )
