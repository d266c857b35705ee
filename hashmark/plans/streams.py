"""Football streaming jobs, each with its own directory in a workspace.

Each job processes the available data and returns its output table; the next call resumes where it stopped.
With ``follow``, it runs continuously instead. ``source`` supplies the static inputs: teams, games and models.
"""

from pyspark.sql import DataFrame

from hashmark.football import FEATURES, GAME_FILE_COLUMNS, MODEL_NAME
from hashmark.models.registry import PRODUCTION
from hashmark.plans.ingest import player_reports
from hashmark.plans.profiles import HISTOGRAM_BINS
from hashmark.session import create_local_df
from hashmark.sources.lines import Inbox
from hashmark.streaming.drift import DailyDrift
from hashmark.streaming.ingest import FileIngest, Upsert
from hashmark.streaming.job import FILES_PER_BATCH
from hashmark.streaming.reports import (
    WEEKLY_ERROR_COLUMNS,
    TeamAverages,
    TeamLeaderboards,
    WeeklyModelError,
)
from hashmark.streaming.requests import (
    ProductionScoring,
    RequestScoring,
    RequestTraffic,
    VersionScoring,
)
from hashmark.workspace import Source, Workspace, read_registry, read_table


def ingest_files(
    inbox: Inbox,
    into: Workspace,
    follow: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append incoming game files to a table, quarantining invalid lines."""
    job = FileIngest(
        into.spark, into.folder("incoming_games"), GAME_FILE_COLUMNS, inbox
    )
    return job.run(job.lines(files_per_batch), follow, into.clean_up)


def upsert_players(
    players: DataFrame, into: Workspace, follow: bool = False
) -> DataFrame:
    """Upsert player reports, keeping the latest for each player and game."""
    job = Upsert(into.spark, into.folder("players"), player_reports(into.warehouse))
    return job.run(players, follow, into.clean_up)


def team_leaderboards(
    players: DataFrame, into: Workspace, follow: bool = False
) -> DataFrame:
    """Maintain each team's leaderboard of top rushing games."""
    return TeamLeaderboards(into.spark, into.folder("team_leaderboards")).run(
        players, follow, into.clean_up
    )


def team_average_points(
    games: DataFrame,
    into: Workspace,
    follow: bool = False,
    source: Source | None = None,
) -> DataFrame:
    """Maintain each team's average points per season."""
    teams = read_table(into.spark, source or into, "team_lookup")
    return TeamAverages(into.spark, into.folder("team_averages"), teams).run(
        games, follow, into.clean_up
    )


def model_error(
    games: DataFrame,
    into: Workspace,
    follow: bool = False,
    source: Source | None = None,
) -> DataFrame:
    """Track the weekly error of the version in production at startup; return no rows if there is none.

    Each version has its own directory, so a promotion never mixes metrics from two versions.
    """
    version = read_registry(into.spark, source or into).load(
        MODEL_NAME, stage=PRODUCTION
    )
    if version is None:
        return create_local_df(into.spark, [], WEEKLY_ERROR_COLUMNS)
    root = into.folder(f"model_error_{version.number}")
    return WeeklyModelError(into.spark, root, version.tree).run(
        games, follow, into.clean_up
    )


def request_traffic(
    requests: DataFrame, into: Workspace, follow: bool = False
) -> DataFrame:
    """Count requests per hour and model version."""
    return RequestTraffic(into.folder("request_traffic"), into.warehouse).run(
        requests, follow, into.clean_up
    )


def request_drift(
    requests: DataFrame,
    into: Workspace,
    follow: bool = False,
    source: Source | None = None,
) -> DataFrame:
    """Measure daily drift of each request feature against a baseline of the games stored at first startup.

    Until baseline games are available, requests remain unprocessed and the result is empty.
    """
    job = DailyDrift(into.spark, into.folder("request_drift"), FEATURES)
    if not job.fix_baseline(
        read_table(into.spark, source or into, "game_stats"), HISTOGRAM_BINS
    ):
        return job.result()
    return job.run(requests, follow, into.clean_up)


def score_requests(
    requests: DataFrame,
    into: Workspace,
    follow: bool = False,
    source: Source | None = None,
) -> DataFrame:
    """Score each request once with its requested version, using a registry snapshot taken when this run starts."""
    registry = read_registry(into.spark, source or into)
    job = RequestScoring(into.spark, into.folder("named_responses"), registry, FEATURES)
    return job.run(requests, follow, into.clean_up)


def serve_versions(
    requests: DataFrame, into: Workspace, follow: bool = False
) -> DataFrame:
    """Score each request once using the registry at processing time, and record the requested version.

    New versions can be requested by number without a restart. Earlier ``unknown_model`` errors are not retried.
    """
    return build_version_scoring_job(into).run(requests, follow, into.clean_up)


def build_version_scoring_job(workspace: Workspace) -> VersionScoring:
    """Build the ``serve_versions`` job, for callers that manage its lifecycle."""
    return VersionScoring(
        workspace.spark,
        workspace.folder("version_responses"),
        workspace.models,
        FEATURES,
    )


def serve_production(
    requests: DataFrame, into: Workspace, follow: bool = False
) -> DataFrame:
    """Score each request once with its model's production version at processing time."""
    return build_production_scoring_job(into).run(requests, follow, into.clean_up)


def build_production_scoring_job(workspace: Workspace) -> ProductionScoring:
    """Build the ``serve_production`` job, for callers that manage its lifecycle."""
    root = workspace.folder("production_responses")
    return ProductionScoring(workspace.spark, root, workspace.models, FEATURES)
