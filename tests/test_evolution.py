"""Tests for schema evolution in partitioned tables."""

import pytest
from pyspark.sql import functions as F

from hashmark.sources.evolution import overwrite_partitions_with_schema_merge
from hashmark.sources.ingest import ingest_file
from hashmark.sources.layout import TableLayout
from tests.support import (
    assert_same_rows,
    make_df,
    reopen_warehouse,
    collect_rows,
    write_files,
)


def load(warehouse, rows, **columns):
    return collect_rows(
        overwrite_partitions_with_schema_merge(
            warehouse, "t", make_df(warehouse.spark, rows, **columns), "k"
        )
    )


@pytest.mark.parametrize("layout", [TableLayout("k"), TableLayout("k", "n", 2)])
def test_merges_new_and_missing_columns_without_rewriting_other_partitions(
    spark, warehouse, layout
):
    warehouse.replace(
        "t",
        make_df(spark, [(2**40, "a", 1), (2, "b", 2)], n="bigint", x="string", k="int"),
        layout,
    )
    unaffected_files = warehouse.read("t").filter("k = 1").inputFiles()
    expected = [(2**40, "a", None, 1), (3, None, 0.5, 2), (4, None, None, None)]
    for _ in range(2):
        assert_same_rows(
            load(
                warehouse, [(2, 0.5, 3), (None, None, 4)], K="int", y="double", N="int"
            ),
            expected,
        )
    assert warehouse.read("t").filter("k = 1").inputFiles() == unaffected_files

    warehouse.remove_superseded("t")
    restored_df = reopen_warehouse(warehouse).read_stored("t")
    assert restored_df.dtypes == [
        ("n", "bigint"),
        ("x", "string"),
        ("y", "double"),
        ("k", "int"),
    ]
    assert_same_rows(collect_rows(restored_df), expected)


def test_rejected_batch_leaves_schema_unchanged(warehouse):
    load(warehouse, [(1, 1)], n="int", k="int")
    with pytest.raises(ValueError, match="do not fit"):
        load(warehouse, [(2**40, 1, 1)], n="bigint", k="int", y="int")
    with pytest.raises(ValueError, match="lacks the partition column"):
        load(warehouse, [(1, 1)], n="int", y="int")
    with pytest.raises(ValueError, match="same name"):
        load(warehouse, [(1, 1, 1)], k="int", y="int", Y="int")
    assert collect_rows(reopen_warehouse(warehouse).read_stored("t")) == [(1, 1)]


def test_failed_load_after_schema_change_preserves_rows_and_can_be_retried(
    spark, warehouse
):
    load(warehouse, [(1, 1)], n="int", k="bigint")
    failing_df = spark.range(1, 2).select(
        F.raise_error("lost").cast("string").alias("y"), F.col("id").alias("k")
    )
    with pytest.raises(Exception, match="lost"):
        overwrite_partitions_with_schema_merge(warehouse, "t", failing_df, "k")
    warehouse.remove_superseded("t")
    reopened = reopen_warehouse(warehouse)
    assert collect_rows(reopened.read_stored("t")) == [(1, None, 1)]
    assert load(reopened, [("new", 1)], y="string", k="bigint") == [(None, "new", 1)]


def test_ingest_merges_files_with_different_headers_and_inferred_types(
    warehouse, tmp_path
):
    landing_dir = write_files(
        tmp_path / "landing",
        {"a.csv": "n,k\n1.5,1\n", "b.csv": "k,the.note,n\n2,x,3\n"},
    )
    for name in ("a.csv", "b.csv"):
        loaded_df = ingest_file(
            warehouse,
            f"{landing_dir}/{name}",
            table="t",
            partition_by="k",
            merge_columns=True,
        )
    assert loaded_df.columns == ["n", "the.note", "k"]
    assert_same_rows(collect_rows(loaded_df), [(1.5, None, 1), (3.0, "x", 2)])
