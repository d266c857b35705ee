"""Tests for partition overwrites and partition pruning on tables with catalog-managed partitions."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hashmark.football import GAME_COLUMNS, get_latest_game_reports
from hashmark.plans import by_team
from hashmark.plans.by_team_sql import STORED_TEAM_LEADERBOARD, TEAM_GAME_LOG
from hashmark.session import overridden
from hashmark.sources.ingest import ingest_file
from hashmark.sources.layout import NULL_PARTITION, TableLayout
from hashmark.workspace import read_table
from tests.sample_tables import edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    physical_plan,
    reopen_warehouse,
    collect_rows,
    write_files,
)


def load(warehouse, *rows):
    return collect_rows(
        warehouse.replace_partitions(
            "t", make_df(warehouse.spark, rows, x="string", k="bigint"), "k"
        )
    )


def test_load_overwrites_or_adds_only_partitions_in_batch(warehouse):
    load(warehouse, ("a", 1), ("a", 1), ("b", 2), ("", None))
    original_files = warehouse.read("t").filter("k = 1").inputFiles()
    expected = [("a", 1), ("a", 1), ("c", 2), ("d", 2**40), (None, None)]
    for _ in range(2):
        assert_same_rows(load(warehouse, *expected[2:]), expected)
    assert warehouse.partitions("t") == [
        "k=1",
        f"k={2**40}",
        "k=2",
        f"k={NULL_PARTITION}",
    ]
    assert (
        len(original_files) == 1
        and warehouse.read("t").filter("k = 1").inputFiles() == original_files
    )
    assert_same_rows(load(warehouse), expected)

    warehouse.remove_superseded("t")
    assert len(list(Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"))) == 4
    reopened = reopen_warehouse(warehouse)
    reopened.register_missing()
    assert (reopened.partitions("t"), reopened.read("t").dtypes) == (
        warehouse.partitions("t"),
        warehouse.read("t").dtypes,
    )
    assert_same_rows(collect_rows(reopened.read("t")), expected)


def test_interrupted_load_is_atomic_per_partition_and_retryable(
    spark, warehouse, monkeypatch
):
    old_rows = [("old", 1), ("old", 2)]
    new_rows = [("new", 1), ("new", 2)]
    load(warehouse, *old_rows)
    failing_df = spark.range(1, 3).select(
        F.raise_error("lost").cast("string").alias("x"), F.col("id").alias("k")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace_partitions("t", failing_df, "k")
    assert_same_rows(load(warehouse), old_rows)

    def fail_after_first_partition(table, layout, locations, original=warehouse._point):
        original(table, layout, {"k=1": locations["k=1"]})
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(warehouse, "_point", fail_after_first_partition)
        load(warehouse, *new_rows)
    assert_same_rows(collect_rows(warehouse.read("t")), [new_rows[0], old_rows[1]])
    warehouse.remove_superseded("t")
    assert_same_rows(collect_rows(warehouse.read("t")), new_rows)
    assert_same_rows(load(warehouse, *new_rows), new_rows)


@pytest.mark.parametrize(
    "sql_type, values",
    [
        ("string", ["a/b=c", "100%25 'x' \\", "${spark.master}", "null", None]),
        ("date", [date(2024, 2, 29), None]),
    ],
)
def test_edge_case_partition_values_round_trip(spark, warehouse, sql_type, values):
    for load_no in (1, 2):
        rows = [(load_no, value) for value in values]
        loaded_df = warehouse.replace_partitions(
            "t", make_df(spark, rows, n="int", k=sql_type), "k"
        )
        assert_same_rows(collect_rows(loaded_df), rows)


def test_rejects_wrong_partition_column_schema_mismatch_and_empty_partition_value(
    spark, warehouse
):
    assert load(warehouse) == []
    with pytest.raises(ValueError, match="not partitioned by x"):
        warehouse.replace_partitions("t", warehouse.read("t"), "x")
    with pytest.raises(ValueError, match="differ in the columns"):
        warehouse.replace_partitions(
            "t", make_df(spark, [(1, 1)], x="int", k="bigint"), "k"
        )
    with pytest.raises(Exception, match="Empty text"):
        warehouse.replace(
            "t", make_df(spark, [("", 1)], x="string", k="bigint"), TableLayout("x")
        )


def test_full_overwrite_drops_previously_reloaded_partitions(spark, warehouse):
    load(warehouse, ("a", 1))
    load(warehouse, ("b", 2))
    assert collect_rows(
        warehouse.replace(
            "t", make_df(spark, [("c", 3)], x="string", k="bigint"), TableLayout("k")
        )
    ) == [("c", 3)]
    assert collect_rows(warehouse.replace("t", spark.range(1))) == [(0,)]


def test_register_discovers_externally_written_partitions(spark, warehouse, tmp_path):
    make_df(spark, [("a", 1), ("b", 2)], x="string", k="int").write.partitionBy(
        "k"
    ).parquet(f"{tmp_path}/t")
    warehouse.register("t", f"{tmp_path}/t")
    assert (warehouse.partitions("t"), warehouse.read("t").count()) == (
        ["k=1", "k=2"],
        2,
    )


def test_read_table_reflects_reingested_season_partition(spark, workspace, tmp_path):
    for csv_text in ("game_id,season\n1,2023\n2,2024\n", "SEASON,game_id\n2024,3\n"):
        landing_dir = write_files(tmp_path, {"game_stats.csv": csv_text})
        ingest_file(
            workspace.warehouse, f"{landing_dir}/game_stats.csv", partition_by="season"
        )
    games_df = read_table(spark, workspace, "game_stats").select("game_id", "season")
    assert sorted(collect_rows(games_df)) == [(1, 2023), (3, 2024)]


def test_team_reports_prune_partitions_and_join_without_shuffle(
    spark, odd_dir, warehouse
):
    by_team.store_by_team(warehouse, odd_dir, rows_per_bucket=60)
    assert warehouse.layout(by_team.PLAYERS).n_buckets > 1
    assert f"team_id={NULL_PARTITION}" in warehouse.partitions(by_team.PLAYERS)
    for file in Path(warehouse.root.removeprefix("file:")).glob(
        "*/*/team_id=*/*.parquet"
    ):
        if file.parent.name not in ("team_id=1", "team_id=2"):
            # Corrupt the other teams' files so the report fails unless their partitions are pruned.
            file.write_bytes(b"no parquet")

    reopened = reopen_warehouse(warehouse)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        game_log_df = by_team.get_game_log(reopened)
        plan_tree = physical_plan(game_log_df).partition("\n\n")[0]
        assert (
            "Exchange"
            not in plan_tree[
                plan_tree.index("SortMergeJoin LeftOuter") : plan_tree.index(
                    by_team.GAMES
                )
            ]
        )
        assert set(re.findall(r"team_id=\w+", str(game_log_df.inputFiles()))) == {
            "team_id=1",
            "team_id=2",
        }
        assert_matches_sql(game_log_df, odd_dir, TEAM_GAME_LOG)
    assert by_team.get_game_log(reopened, "no such code").collect() == []

    leaderboard_df = by_team.get_leaderboard(reopened)
    assert "dynamicpruningexpression(team_id" in physical_plan(leaderboard_df)
    assert_matches_sql(leaderboard_df, odd_dir, STORED_TEAM_LEADERBOARD)


def test_games_are_deduplicated_and_written_with_one_shuffle_and_few_files(
    spark, medium_dir, warehouse, monkeypatch
):
    saved_dfs = {}

    def spy_save(table, layout, df, path, original=warehouse._save):
        saved_dfs[table] = df
        original(table, layout, df, path)

    monkeypatch.setattr(warehouse, "_save", spy_save)
    by_team.store_by_team(warehouse, medium_dir, rows_per_bucket=2_000)
    assert (
        len(re.findall(r"\(\d+\) Exchange", physical_plan(saved_dfs[by_team.GAMES])))
        == 1
    )

    games_df = warehouse.read(by_team.GAMES)
    layout = warehouse.layout(by_team.GAMES)
    n_nonempty_buckets = games_df.select("team_id", layout.bucket()).distinct().count()
    assert layout.n_buckets > 1
    assert (
        len(games_df.inputFiles())
        < n_nonempty_buckets + saved_dfs[by_team.GAMES].rdd.getNumPartitions()
    )


@pytest.mark.parametrize("n_copies", [0, 2_000])
def test_stored_games_match_latest_reports_with_null_keys_and_duplicates(
    spark, warehouse, tmp_path, n_copies
):
    tables = edge_case_tables()
    report = next(row for row in tables["game_stats"] if None not in row[:2])
    tables["game_stats"] += n_copies * [report, (None, *report[1:])]
    source_dir = write_tables(tmp_path, tables)
    by_team.store_by_team(warehouse, source_dir, rows_per_bucket=60)
    games_df = warehouse.read(by_team.GAMES)
    assert dict(games_df.dtypes) == GAME_COLUMNS
    expected_df = get_latest_game_reports(read_table(spark, source_dir, "game_stats"))
    assert_same_rows(
        collect_rows(games_df.select(*GAME_COLUMNS)), collect_rows(expected_df)
    )
