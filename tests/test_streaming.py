"""Each stream is interrupted mid-batch and restarted; its final output must match the batch result."""

import os
import shutil
import time
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hashmark.football import FEATURES, GAME_FILE_COLUMNS, MODEL_NAME, TABLES
from hashmark.models.registry import PRODUCTION
from hashmark.operators.grouping import get_latest_rows
from hashmark.plans.ingest import player_reports
from hashmark.plans.serving_sql import SCORE_REQUESTS
from hashmark.sources import tables
from hashmark.sources.lines import Inbox
from hashmark.streaming.ingest import FileIngest, Upsert
from hashmark.streaming.job import parquet_stream
from hashmark.streaming.reports import TeamAverages, TeamLeaderboards, WeeklyModelError
from hashmark.streaming.requests import (
    ProductionScoring,
    RequestScoring,
    RequestTraffic,
    VersionScoring,
)
from hashmark.workspace import Workspace, read_registry, read_table
from tests import brute_force
from tests.sample_tables import (
    GAME_LINE,
    GAME_HEADER,
    GAME_ROW,
    FEATURE_ROW,
    START_TIME,
    arrow_table,
    plain_body,
)
from tests.support import (
    assert_same_rows,
    records,
    reopen_warehouse,
    collect_rows,
    run_sql,
    write_files,
)


@pytest.fixture(params=["before its last commit", "after its last commit"])
def run_with_a_stop(request, monkeypatch):
    """Inject a failure into a job's second micro-batch, then finish the stream with a new job instance."""

    def run(job_factory, stream, commits_per_batch=1):
        create_marker = tables.create_marker
        marker_paths = []

        def failing_create_marker(spark, path):
            marker_paths.append(path)
            should_fail = len(marker_paths) == 2 * commits_per_batch
            if not should_fail or request.param.startswith("after"):
                create_marker(spark, path)
            if should_fail:
                raise OSError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(tables, "create_marker", failing_create_marker)
            job_factory().run(stream)
        return collect_rows(job_factory().run(stream))

    return run


def stream_one_file_per_batch(spark, data_dir, table):
    return parquet_stream(
        spark, f"{data_dir}/{table}.parquet", TABLES[table], files_per_batch=1
    )


@pytest.mark.parametrize(
    "lost", [["progress/commits"], ["progress/commits", "responses/_spark_metadata"]]
)
def test_file_sink_is_exactly_once_after_restart_and_drops_late_duplicates(
    spark, odd_dir, tmp_path, lost
):
    inbox = shutil.copytree(
        f"{odd_dir}/scoring_requests.parquet", tmp_path / "scoring_requests.parquet"
    )
    registry = read_registry(spark, odd_dir)
    root = tmp_path / "job"
    stream = stream_one_file_per_batch(spark, tmp_path, "scoring_requests")
    RequestScoring(spark, str(root), registry, FEATURES).run(stream)
    # Delete the last batch's log entries to simulate a crash after it wrote its data files.
    last_batch = max(path.name for path in root.glob("progress/commits/[0-9]*"))
    for entry in (path for log in lost for path in root.glob(f"{log}/*{last_batch}*")):
        entry.unlink()

    future_request = (-77, START_TIME + timedelta(days=3650), MODEL_NAME, 1, None)
    for name, row in {
        "newer": future_request,
        "repeat": records(odd_dir, "scoring_requests")[0],
    }.items():
        pq.write_table(arrow_table("scoring_requests", [row]), inbox / name)
        responses = RequestScoring(spark, str(root), registry, FEATURES).run(stream)
    assert_same_rows(
        collect_rows(responses),
        [*run_sql(odd_dir, SCORE_REQUESTS), (-77, None, None, "bad_payload")],
    )
    assert list(root.glob("progress/state/**/*.changelog"))


def test_requests_are_scored_exactly_once(
    spark, odd_dir, workspace, tmp_path, run_with_a_stop
):
    registry = read_registry(spark, odd_dir)
    store = workspace.models.start_from(registry.versions, registry.runs)
    stream = stream_one_file_per_batch(spark, odd_dir, "scoring_requests")
    responses = run_with_a_stop(
        lambda: VersionScoring(spark, str(tmp_path), store, FEATURES), stream
    )
    assert_same_rows(
        [(row[0], *row[3:]) for row in responses], run_sql(odd_dir, SCORE_REQUESTS)
    )


def test_traffic_counts_deliveries_and_distinct_requests(
    spark, odd_dir, warehouse, tmp_path, run_with_a_stop
):
    stream = stream_one_file_per_batch(spark, odd_dir, "scoring_requests")
    traffic = run_with_a_stop(
        lambda: RequestTraffic(str(tmp_path), reopen_warehouse(warehouse)), stream
    )
    expected = defaultdict(lambda: [0, 0, 0])
    for request, deliveries in Counter(records(odd_dir, "scoring_requests")).items():
        counts = expected[
            request.received_at.replace(minute=0),
            request.model_name,
            request.version_no,
        ]
        for i, amount in enumerate(
            (deliveries, 1, len((request.payload or "").encode()))
        ):
            counts[i] += amount
    assert_same_rows(traffic, [(*key, *counts) for key, counts in expected.items()])


def test_upsert_keeps_latest_player_report(
    spark, odd_dir, warehouse, tmp_path, run_with_a_stop
):
    root = str(tmp_path)
    keys = ["game_id", "player_id"]
    stream = stream_one_file_per_batch(spark, odd_dir, "player")
    upserted_rows = run_with_a_stop(
        lambda: Upsert(spark, root, player_reports(warehouse)), stream, 2
    )
    players_df = read_table(spark, odd_dir, "player")
    valid_df = players_df.dropna(subset=keys)
    assert_same_rows(
        upserted_rows, collect_rows(get_latest_rows(valid_df, keys, "reported_at"))
    )
    assert (
        player_reports(warehouse).rejects.read().count()
        == players_df.count() - valid_df.count()
    )


def test_team_averages(spark, odd_dir, tmp_path, run_with_a_stop):
    teams = read_table(spark, odd_dir, "team_lookup")
    stream = stream_one_file_per_batch(spark, odd_dir, "game_stats")
    averages = run_with_a_stop(
        lambda: TeamAverages(spark, str(tmp_path), teams), stream
    )
    points = defaultdict(list)
    for game, team in product(
        records(odd_dir, "game_stats"), records(odd_dir, "team_lookup")
    ):
        if game.team_id is not None and game.team_id == team.team_id:
            points[game.season, team.team_id, team.team_long, team.division].append(
                game.points_scored
            )
    non_null_points = {
        key: [p for p in values if p is not None] for key, values in points.items()
    }
    expected = [
        (*key, len(points[key]), len(pts), fmean(pts) if pts else None)
        for key, pts in non_null_points.items()
    ]
    assert_same_rows(averages, expected)


def test_leaderboards(spark, odd_dir, tmp_path, run_with_a_stop):
    stream = stream_one_file_per_batch(spark, odd_dir, "player")
    leaderboards = run_with_a_stop(
        lambda: TeamLeaderboards(spark, str(tmp_path)), stream
    )
    entries_by_team = defaultdict(list)
    for p in records(odd_dir, "player"):
        if p.team_id is not None and p.rushing_yards is not None:
            entries_by_team[p.team_id].append(
                (p.game_id, p.player_id, p.player_name, p.rushing_yards)
            )

    def ranking_key(entry):
        return -entry[3], [(value is None, value) for value in entry[:3]]

    expected = [
        (team_id, rank, *entry)
        for team_id, rows in entries_by_team.items()
        for rank, entry in enumerate(sorted(rows, key=ranking_key)[:20], start=1)
    ]
    assert_same_rows(leaderboards, expected)


def test_weekly_model_error(spark, odd_dir, tmp_path, run_with_a_stop):
    tree = read_registry(spark, odd_dir).load(MODEL_NAME, 2).tree
    stream = stream_one_file_per_batch(spark, odd_dir, "game_stats")
    metrics = run_with_a_stop(
        lambda: WeeklyModelError(spark, str(tmp_path), tree), stream
    )
    weeks = defaultdict(lambda: ([], []))
    for x, y, game_date in zip(
        *brute_force.load_usable_games(odd_dir, "game_date"), strict=True
    ):
        if game_date is not None:
            labels, predictions = weeks[game_date - timedelta(days=game_date.weekday())]
            labels.append(y)
            predictions.append(brute_force.find_leaf(tree, FEATURES, x).prediction)
    expected = [
        (week, len(y), fmean(y), fmean(p), brute_force.rmse(p, y))
        for week, (y, p) in weeks.items()
    ]
    assert_same_rows(metrics, expected)


def test_files_are_ingested_exactly_once_including_late_arrivals(
    spark, tmp_path, run_with_a_stop
):
    text = f"{GAME_HEADER}\n{GAME_LINE}\n{GAME_LINE}\nmade-up bad line\n"
    landing = write_files(
        tmp_path / "landing", {f"in/{name}.csv": text for name in "abc"}
    )
    write_files(landing, {"in/deeper/x.csv": text, "in/x.txt": text, "in/_e.csv": text})

    def make_job():
        return FileIngest(
            spark, f"{tmp_path}/job", GAME_FILE_COLUMNS, Inbox(landing, "in")
        )

    stream = make_job().lines(files_per_batch=1)
    assert len(run_with_a_stop(make_job, stream, 2)) == 8
    write_files(landing, {"in/d.csv": text, "in/.f.csv": f"{text}\t\n"})
    one_year_ago = time.time() - 365 * 86_400
    os.utime(f"{landing}/in/d.csv", (one_year_ago, one_year_ago))
    expected = [(f"in/{name}.csv", *GAME_ROW) for name in [*"abcd", "_e", ".f"] * 2]
    assert_same_rows(collect_rows(make_job().run(stream)), expected)
    assert make_job().quarantined().count() == 7


@pytest.mark.parametrize("commits_before_the_stop", [0, 1, 2])
def test_hidden_files_are_ingested_exactly_once_after_failure(
    spark, tmp_path, monkeypatch, commits_before_the_stop
):
    text = f"{GAME_HEADER}\n{GAME_LINE}\nmade-up bad line\n"
    inbox = Inbox(write_files(tmp_path / "landing", {"in/_a.csv": text}), "in")
    marker_writers = iter([tables.create_marker] * commits_before_the_stop)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            tables, "create_marker", lambda *args: next(marker_writers)(*args)
        )
        FileIngest(
            spark, f"{tmp_path}/job", GAME_FILE_COLUMNS, inbox
        ).take_hidden_files()
    write_files(inbox.landing, {"in/_b.csv": text})
    job = FileIngest(spark, f"{tmp_path}/job", GAME_FILE_COLUMNS, inbox)
    for df in (job.run(job.lines()), job.quarantined()):
        assert sorted(row.file_name for row in df.collect()) == [
            "in/_a.csv",
            "in/_b.csv",
        ]


def test_serves_version_registered_mid_stream_and_drops_late_duplicates(
    spark, odd_dir, tmp_path
):
    registry = read_registry(spark, odd_dir)
    store = Workspace.scratch(spark).models.start_from(registry.versions, registry.runs)
    job = VersionScoring(spark, f"{tmp_path}/job", store, FEATURES)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = job.start(
        parquet_stream(spark, str(inbox), TABLES["scoring_requests"]), clean_up=True
    )
    try:
        for batch in range(7):
            if batch == 1:
                store.register(
                    {"fresh": registry.versions.filter("version_no = 2").first().run_id}
                )
            rows = [
                (req_id, START_TIME, "fresh", 1, plain_body([FEATURE_ROW]))
                for req_id in {0, batch // 2, batch}
            ]
            pq.write_table(arrow_table("scoring_requests", rows), tmp_path / str(batch))
            (tmp_path / str(batch)).rename(inbox / str(batch))
            query.processAllAvailable()
    finally:
        query.stop()
    expected = [(0, "unknown_model"), *((req_id, None) for req_id in range(1, 7))]
    assert_same_rows(
        collect_rows(job.result().select("request_id", "error_code")), expected
    )


def test_model_promotion_takes_effect_mid_stream(spark, odd_dir, tmp_path):
    registry = read_registry(spark, odd_dir)
    store = Workspace.scratch(spark).models.start_from(registry.versions, registry.runs)
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def send_requests(file_name, *requests):
        rows = [
            (req_id, START_TIME, model, 1, plain_body([FEATURE_ROW]))
            for req_id, model in requests
        ]
        pq.write_table(arrow_table("scoring_requests", rows), tmp_path / file_name)
        (tmp_path / file_name).rename(inbox / file_name)
        query.processAllAvailable()

    job = ProductionScoring(spark, f"{tmp_path}/job", store, FEATURES)
    query = job.start(parquet_stream(spark, str(inbox), TABLES["scoring_requests"]))
    try:
        send_requests("early", (1, MODEL_NAME), (2, "DecisionTree"))
        store.set_stage(MODEL_NAME, 10, PRODUCTION)
        send_requests("late", (1, MODEL_NAME), (3, MODEL_NAME))
    finally:
        query.stop()
    responses = job.result().select(
        "request_id", "served_version", "error_code", F.isnull("prediction")
    )
    expected = [
        (1, 9, None, False),
        (2, None, "unknown_model", True),
        (3, 10, None, False),
    ]
    assert_same_rows(collect_rows(responses), expected)
