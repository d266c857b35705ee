"""Tests for deleting rows from partitioned tables."""

import pytest
from pyspark.sql import functions as F

from hashmark.cli import build_parser
from hashmark.sources import catalog
from hashmark.sources.deletion import delete_matching
from hashmark.sources.layout import NULL_PARTITION, TableLayout
from hashmark.sources.maintenance import Storage, clean, measure_storage
from tests.support import (
    assert_same_rows,
    make_df,
    reopen_warehouse,
    collect_rows,
    write_files,
)

ROWS = [(1, "a"), (1, "a"), (2, "a"), (1, "b/c=%"), (None, None), (3, None), (4, "d")]


def store(warehouse, layout=TableLayout("k")):
    return warehouse.replace(
        "t", make_df(warehouse.spark, ROWS, n="bigint", k="string"), layout
    )


@pytest.mark.parametrize("layout", [TableLayout("k"), TableLayout("k", "n", 2)])
def test_delete_rewrites_only_matching_partitions_and_emptied_partitions_stay_empty(
    spark, warehouse, layout
):
    store(warehouse, layout)
    unaffected_folder = warehouse.live_folders("t")["k=d"]
    keys_df = make_df(spark, [(1,), (1,), (None,), (99,)], N="int")
    assert delete_matching(warehouse, "t", keys_df) == {
        "k=a": 2,
        "k=b%2Fc%3D%25": 1,
        f"k={NULL_PARTITION}": 1,
    }
    assert warehouse.live_folders("t")["k=d"] == unaffected_folder
    assert delete_matching(warehouse, "t", keys_df) == {}

    clean(warehouse, "t")
    live_stats, disk_stats = measure_storage(warehouse, "t")
    assert Storage.total(live_stats.values()) == disk_stats
    reopened = reopen_warehouse(warehouse)
    reopened.append("t", make_df(spark, [(5, "b/c=%")], n="bigint", k="string"))
    assert_same_rows(
        collect_rows(reopened.read("t")), [(2, "a"), (3, None), (4, "d"), (5, "b/c=%")]
    )


def test_delete_matches_composite_keys_from_file(workspace, warehouse, tmp_path):
    store(warehouse)
    keys_dir = write_files(tmp_path, {"keys.csv": "k,n\na,1\nd,2\n"})
    args = build_parser().parse_args(
        ["--workspace", "unused", "delete", "t", f"{keys_dir}/keys.csv"]
    )
    assert collect_rows(args.action(workspace, args)) == [("k=a", 2)]
    assert_same_rows(collect_rows(warehouse.read("t")), ROWS[2:])


def test_delete_can_be_retried_after_failed_catalog_update(
    spark, warehouse, monkeypatch
):
    def fail_catalog_update(*_):
        raise OSError("stopped for the test")

    all_keys_df = make_df(spark, collect_rows(store(warehouse)), n="bigint", k="string")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(warehouse, "_point", fail_catalog_update)
        delete_matching(warehouse, "t", all_keys_df)
    assert_same_rows(collect_rows(warehouse.read("t")), ROWS)
    delete_matching(warehouse, "t", all_keys_df)
    assert collect_rows(warehouse.read("t")) == []


def test_delete_rejects_missing_or_incompatible_key_columns(spark, warehouse):
    store(warehouse)
    for keys_df in (spark.range(1), spark.range(1).select(), spark.range(1).toDF("k")):
        with pytest.raises(ValueError, match="must be columns"):
            delete_matching(warehouse, "t", keys_df)


def test_listing_calls_stay_constant_with_cleanup_after_each_reload(
    spark, warehouse, monkeypatch
):
    partition_folders = catalog.partition_folders
    calls = []
    calls_per_reload = []
    monkeypatch.setattr(
        catalog,
        "partition_folders",
        lambda *args: calls.append(args) or partition_folders(*args),
    )
    for load_no in range(6):
        calls.clear()
        warehouse.replace_partitions(
            "t", spark.range(1).withColumn("n", F.lit(load_no)), "id"
        )
        warehouse.remove_superseded("t")
        calls_per_reload.append(len(calls))
    assert calls_per_reload[5] == calls_per_reload[2]
    assert collect_rows(reopen_warehouse(warehouse).read_stored("t")) == [(5, 0)]
