"""Tests for catalog table appends, small-file compaction and cleanup of superseded files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hashmark.plans.ingest import load_and_maintain_players
from hashmark.sources import tables
from hashmark.sources.layout import TableLayout
from hashmark.sources.maintenance import (
    LOAD_NO,
    append_deliveries,
    clean,
    compact,
    measure_storage,
)
from hashmark.workspace import read_table
from tests.support import assert_same_rows, reopen_warehouse, collect_rows


def load(warehouse, n_loads=3, layout=None):
    batch_df = warehouse.spark.range(8, numPartitions=2).withColumn(
        "k", F.nullif(F.col("id") % 2, F.lit(0))
    )
    append_deliveries(warehouse, "t", dict.fromkeys(range(n_loads), batch_df), layout)
    return collect_rows(warehouse.read("t"))


def data_files(warehouse):
    return sorted(Path(warehouse.root.removeprefix("file:")).rglob("part-*"))


@pytest.mark.parametrize(
    "layout, n_files",
    [(None, 1), (TableLayout("k"), 2), (TableLayout("k", LOAD_NO, 1), 2)],
)
def test_compaction_preserves_rows_and_load_numbers(warehouse, layout, n_files):
    rows = load(warehouse, layout=layout)
    snapshot_df = warehouse.spark.read.parquet(*warehouse.read("t").inputFiles())
    compact(warehouse, "t")
    compacted_files = data_files(warehouse)
    compact(warehouse, "t")
    assert (
        data_files(warehouse) == compacted_files
        and len(warehouse.read("t").inputFiles()) == n_files
    )
    assert snapshot_df.count() == 24
    assert_same_rows(collect_rows(warehouse.read("t")), rows)

    rows = load(warehouse, n_loads=4)
    compact(warehouse, "t")
    clean(warehouse, "t")
    assert (len(rows), len(data_files(warehouse)), warehouse.unused_folders("t")) == (
        32,
        n_files,
        [],
    )
    assert_same_rows(collect_rows(reopen_warehouse(warehouse).read_stored("t")), rows)


def test_append_completes_partially_loaded_batch(spark, warehouse):
    batch_df = spark.range(6).select((F.col("id") % 2).alias("id"))
    for df in (batch_df.limit(3), batch_df, batch_df):
        append_deliveries(warehouse, "t", {7: df})
    assert sorted(collect_rows(warehouse.read("t"))) == [(0, 7)] * 3 + [(1, 7)] * 3


def test_compaction_skips_partitions_with_large_files(spark, warehouse):
    load(warehouse, layout=TableLayout("k"))
    large_df = spark.range(25_000, numPartitions=1).select(
        F.xxhash64("id").alias("id"), F.expr("5L AS k")
    )
    append_deliveries(warehouse, "t", {8: large_df, 9: large_df})
    folders_before = warehouse.live_folders("t")
    compact(warehouse, "t", target_bytes=100_000)
    assert [
        name
        for name, folder in warehouse.live_folders("t").items()
        if folder == folders_before[name]
    ] == ["k=5"]
    assert sorted(
        stats.n_files for stats in measure_storage(warehouse, "t")[0].values()
    ) == [1, 1, 2]
    assert warehouse.read("t").count() == 50_024


def test_failed_compaction_leaves_table_unchanged_and_can_be_retried(
    warehouse, monkeypatch
):
    load(warehouse)
    files_before = warehouse.read("t").inputFiles()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tables, "create_marker", lambda *_: 1 / 0)
        compact(warehouse, "t")
    assert warehouse.read("t").inputFiles() == files_before
    compact(warehouse, "t")
    clean(warehouse, "t")
    assert warehouse.read("t").count() == 24 and len(data_files(warehouse)) == 1


def test_cleanup_preserves_and_logs_folders_from_other_runs(warehouse, caplog):
    load(warehouse)
    (old_folder,) = warehouse.live_folders("t").values()
    notes_path = Path(warehouse.files("t").root.removeprefix("file:"), "notes.txt")
    notes_path.write_text("keep")
    reopened = reopen_warehouse(warehouse)
    load(reopened, n_loads=4)
    compact(reopened, "t")
    clean(reopened, "t")
    assert (
        reopened.unused_folders("t") == [old_folder]
        and old_folder in caplog.text
        and notes_path.exists()
    )
    assert reopened.read("t").count() == 32


def test_append_rejects_unknown_column(spark, warehouse):
    warehouse.append("t", spark.range(1))
    with pytest.raises(ValueError, match="note"):
        warehouse.append("t", spark.range(1, 2).withColumn("note", F.lit("late")))


def test_maintenance_report_matches_files_on_disk(spark, odd_dir, warehouse):
    players_df = read_table(spark, odd_dir, "player")
    report_df = load_and_maintain_players(
        warehouse, {0: players_df, 1: players_df.limit(0), 2: players_df}
    )
    loaded, compacted, cleaned = steps = report_df.orderBy("step_no").collect()
    total_rushing = sum(row.rushing_yards or 0 for row in players_df.collect())
    assert {(row.n_rows, row.total_rushing) for row in steps} == {
        (2 * players_df.count(), 2 * total_rushing)
    }
    assert loaded.live_files >= 3 and loaded.stored_bytes == loaded.live_bytes
    assert compacted.stored_bytes == loaded.live_bytes + compacted.live_bytes
    (data_file,) = data_files(warehouse)
    assert cleaned[-3:] == (1, compacted.live_bytes, data_file.stat().st_size)


def test_maintenance_report_is_all_zeros_without_batches(warehouse):
    assert {
        row[2:] for row in collect_rows(load_and_maintain_players(warehouse, {}))
    } == {(0,) * 5}
