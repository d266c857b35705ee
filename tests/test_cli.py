import uuid

import pyarrow.parquet as pq
import pytest

from hashmark.cli import LANDING_JOBS, TABLE_JOBS, main
from hashmark.football import GAME_FILE_COLUMNS, PLAYER_FILE_COLUMNS, TEAM_COLUMNS
from hashmark.plans.by_team_sql import TEAM_GAME_LOG
from hashmark.plans.leaderboards_sql import TEAM_RUSHING_LEADERBOARD
from hashmark.workspace import read_table
from tests.sample_tables import FEATURE_ROW, START_TIME, arrow_table, split_body
from tests.support import assert_same_rows, connect, run_sql, write_files


@pytest.fixture
def hashmark(spark, tmp_path):
    def run_cli(*args):
        # Use a separate database per command to simulate a new session with an empty catalog.
        database = f"run_{uuid.uuid4().hex}"
        main(
            [
                f"--workspace={tmp_path}/home",
                f"--database={database}",
                f"--output={tmp_path}/{database}",
                *args,
            ]
        )
        return [
            tuple(row.values())
            for row in pq.read_table(tmp_path / database).to_pylist()
        ]

    return run_cli


def test_jobs_are_registered_and_have_docstrings():
    assert {"team_rushing_leaderboard", "tune_and_refit", "score_requests"} <= set(
        TABLE_JOBS
    )
    assert {"load_games", "load_incoming_games"} <= set(LANDING_JOBS)
    assert all(job.__doc__ for job in {**TABLE_JOBS, **LANDING_JOBS}.values())


def test_end_to_end_from_ingestion_to_serving(spark, hashmark, small_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    inbox_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    inbox_dir.mkdir()
    columns_by_table = {
        "game_stats": GAME_FILE_COLUMNS,
        "player": PLAYER_FILE_COLUMNS,
        "team_lookup": TEAM_COLUMNS,
    }
    for table, columns in columns_by_table.items():
        # Skip names containing newlines, which single-line CSV records cannot represent.
        export_sql = f"SELECT {', '.join(columns).upper()} FROM {table} t WHERE NOT contains(t::TEXT, chr(10))"
        connect(small_dir).sql(
            f"COPY ({export_sql}) TO '{landing_dir}/{table}.csv' (HEADER)"
        )
    request = (1, START_TIME, "decisiontree", 99, split_body([FEATURE_ROW]))
    pq.write_table(
        arrow_table("scoring_requests", [request]), inbox_dir / "first.parquet"
    )

    try:
        assert [row[2] for row in hashmark("ingest", str(landing_dir))] == [
            "loaded"
        ] * 3
        count_sql = (
            "SELECT count(*) AS n FROM game_stats JOIN team_lookup USING (team_id)"
        )
        assert hashmark("sql", count_sql) == run_sql(small_dir, count_sql)
    finally:
        spark.catalog.setCurrentDatabase("default")
    expected = run_sql(small_dir, TEAM_RUSHING_LEADERBOARD)
    assert_same_rows(
        hashmark("run", "team_rushing_leaderboard", f"--source={small_dir}"), expected
    )
    assert len(hashmark("run", "team_rushing_leaderboard")) == 20
    assert hashmark("receive", "load_and_rank_rushers", str(landing_dir))[0][0] == 1
    assert len(hashmark("run", "train_and_log_run")) == 1
    assert [row[1] for row in hashmark("run", "publish_versions")] == [1]
    assert [row[3] for row in hashmark("stage", "1", "Production")] == ["Production"]
    with pytest.raises(SystemExit, match="has no version 7"):
        hashmark("stage", "7", "Production")
    (response,) = hashmark("stream", "serve_production", str(inbox_dir), "--once")
    _, _, served_version, _, prediction, error = response
    assert (served_version, error) == (1, None) and prediction > 0.5


def test_recursive_ingest_partitioning_and_compaction(hashmark, odd_dir, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {"a/b.txt": "x\n", "c.csv": "n,k\n1,1\n2,2\n", "d": "n,k\n3,2\n"},
    )
    report = hashmark("ingest", landing_dir, "--recursive", "--by-extension")
    assert [row[3] for row in sorted(report)] == ["text", "csv", None]
    hashmark("load", f"{landing_dir}/c.csv", "--table=t", "--partition-by=k")
    assert sorted(
        hashmark("load", f"{landing_dir}/d", "--table=t", "--partition-by=k")
    ) == [(1, 1), (3, 2)]
    assert [row[:2] for row in hashmark("compact", "t")] == [("k=1", 1), ("k=2", 1)]
    hashmark("run", "team_game_log", f"--source={odd_dir}")
    assert_same_rows(hashmark("games", "SF"), run_sql(odd_dir, TEAM_GAME_LOG))
