"""Tests that retrying a partially completed task does not drop, duplicate or renumber rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from hashmark.models.training import quarantine_invalid_rows
from hashmark.operators.ranking import rank_rows
from hashmark.sources.merge import LatestRecordsTable
from hashmark.sources.tables import AppendTable, SnapshotTable
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_large_table")


@pytest.fixture
def flaky_ids(spark):
    """Return a DataFrame of IDs 0 to 399 whose tasks each fail on the first attempt after emitting some rows."""

    def fail_once(batches):
        for batch in batches:
            yield batch.slice(0, 50)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost for the test")
            yield batch.slice(50)

    return spark.range(400, numPartitions=4).mapInArrow(fail_once, "id bigint")


def test_ranks_are_correct_after_task_retry(flaky_ids):
    ranked_df = rank_rows(
        flaky_ids.withColumn("tens", F.expr("id div 10")),
        "tens",
        "rank",
        tiebreak=["id"],
    )
    expected = [
        (i, 391 - i // 10 * 10, 391 - i // 10 * 10 + i % 10) for i in range(400)
    ]
    assert_same_rows(collect_rows(ranked_df.select("id", "rank", "list_pos")), expected)


def test_append_writes_each_row_once_after_task_retry(spark, flaky_ids, tmp_path):
    table = AppendTable(spark, str(tmp_path), {"id": "bigint"})
    table.append(flaky_ids)
    assert sorted(collect_rows(table.read())) == [(i,) for i in range(400)]


def test_merge_keeps_latest_record_per_key_after_task_retry(warehouse, flaky_ids):
    table = LatestRecordsTable(
        warehouse, "t", {"key": "bigint", "id": "bigint"}, ["key"], "id", stripe=7
    )
    table.merge(flaky_ids.withColumn("key", F.col("id") % 100), 0)
    assert sorted(collect_rows(table.read())) == [
        (key, 300 + key) for key in range(100)
    ]


@pytest.mark.parametrize("n_unusable", [0, 130, 400])
def test_quarantined_rows_are_counted_once_after_task_retry(
    spark, flaky_ids, tmp_path, n_unusable
):
    df = flaky_ids.withColumn("yards", F.when(F.col("id") >= n_unusable, 1.0))
    quarantine_table = SnapshotTable(spark, str(tmp_path))
    valid_df, n_skipped = quarantine_invalid_rows(df, ["yards"], quarantine_table)
    assert (n_skipped, quarantine_table.read().count(), valid_df.count()) == (
        n_unusable,
        n_unusable,
        400 - n_unusable,
    )


@pytest.mark.parametrize("n_rows", [0, 5])
def test_quarantine_count_is_zero_when_query_is_optimized_away(spark, tmp_path, n_rows):
    df = spark.range(n_rows).withColumn("yards", F.lit(1.0))
    assert (
        quarantine_invalid_rows(df, ["yards"], SnapshotTable(spark, str(tmp_path)))[1]
        == 0
    )
