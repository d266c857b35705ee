"""Player and game tables partitioned by team, so that a single-team query reads only that team's files."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football import (
    FEATURED_TEAM,
    PLAYER_COLUMNS,
    PLAYER_FILE_COLUMNS,
    get_latest_game_reports,
)
from hashmark.operators.grouping import repartition_by_key_range
from hashmark.operators.joins import bucket_join, join_dimension, prune_partitions
from hashmark.operators.ranking import get_top_k
from hashmark.plans.leaderboards import (
    LEADERBOARD_SIZE,
    leaderboard_sort_order,
    get_team_games,
)
from hashmark.session import run_concurrently
from hashmark.sources.catalog import Warehouse
from hashmark.sources.deletion import delete_matching
from hashmark.sources.layout import TableLayout
from hashmark.workspace import Source, Workspace, resolve_destination, read_table

TEAMS = "team_lookup"
PLAYERS = "player_by_team"
GAMES = "game_by_team"
GAME_RESULT_COLUMNS = ("game_date", "points_scored", "win_loss", "total_yards")
ROWS_PER_BUCKET = 8_000_000


def store_by_team(
    warehouse: Warehouse, source: Source, rows_per_bucket: int = ROWS_PER_BUCKET
) -> None:
    """Write and register the teams, all player rows and the deduplicated games, partitioning the last two by team.

    Both fact tables are bucketed identically by game, with the bucket count sized for the largest team, so queries
    join them in parallel and without a shuffle.
    """
    teams, players, games = (
        read_table(warehouse.spark, source, name)
        for name in (TEAMS, "player", "game_stats")
    )
    max_team_rows = (
        players.groupBy("team_id").count().agg(F.max("count")).first()[0] or 1
    )
    layout = TableLayout(
        "team_id", "game_id", math.ceil(max_team_rows / rows_per_bucket)
    )
    writes = [
        partial(warehouse.replace, TEAMS, teams),
        partial(warehouse.replace, PLAYERS, players, layout),
        partial(_store_games, warehouse, games, layout),
    ]
    warehouse.create_database()
    run_concurrently(warehouse.spark, lambda write: write(), writes)


def get_game_log(warehouse: Warehouse, team: str = FEATURED_TEAM) -> DataFrame:
    """Return one team's player-game rows with each game's score and outcome, or nulls if the game has no report.

    Reads the tables written by ``store_by_team``. Only the team's partitions are requested from the catalog, so
    other teams' partitions are never listed.
    """
    teams, players, games = _read_stored_tables(warehouse)
    team_ids = teams.filter(F.col("team_short") == team).select("team_id")
    players, games = prune_partitions([players, games], team_ids, "team_id")
    game_log = bucket_join(
        players,
        games.select("game_id", "team_id", *GAME_RESULT_COLUMNS),
        "game_id",
        "team_id",
        "left",
    )
    return join_dimension(game_log, team_ids, "team_id").select(
        *PLAYER_FILE_COLUMNS, *GAME_RESULT_COLUMNS
    )


def get_leaderboard(
    warehouse: Warehouse, team: str = FEATURED_TEAM, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return one team's top rushing games from the tables written by ``store_by_team``.

    Uses a regular join. Spark applies dynamic partition pruning to the player table using the broadcast team IDs.
    """
    teams, players, _ = _read_stored_tables(warehouse)
    return get_top_k(
        get_team_games(players, teams, team), leaderboard_sort_order(), size
    )


def delete_unknown_teams(warehouse: Warehouse) -> None:
    """Delete rows whose team ID is null or not in the team lookup from the tables written by ``store_by_team``.

    Joins with the team lookup drop these orphan rows, so deleting them makes totals agree with and without the join.
    Partitions of known teams are not rewritten.
    """
    teams, *fact_dfs = _read_stored_tables(warehouse)
    for table, df in zip((PLAYERS, GAMES), fact_dfs, strict=True):
        delete_matching(
            warehouse,
            table,
            df.select("team_id").distinct().join(teams, "team_id", "left_anti"),
        )


def team_game_log(
    spark: SparkSession,
    source: Source,
    into: Workspace | None = None,
    team: str = FEATURED_TEAM,
) -> DataFrame:
    """Write the team-partitioned tables, then return one team's player-game rows with scores and outcomes."""
    warehouse = resolve_destination(spark, source, into).warehouse
    store_by_team(warehouse, source)
    return get_game_log(warehouse, team)


def stored_team_leaderboard(
    spark: SparkSession,
    source: Source,
    into: Workspace | None = None,
    team: str = FEATURED_TEAM,
) -> DataFrame:
    """Write the team-partitioned tables, then rank one team's rushing games, reading only its partitions."""
    warehouse = resolve_destination(spark, source, into).warehouse
    store_by_team(warehouse, source)
    return get_leaderboard(warehouse, team)


def purge_unknown_teams(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Write the team-partitioned tables, delete rows with unknown teams, and return the remaining player rows."""
    warehouse = resolve_destination(spark, source, into).warehouse
    store_by_team(warehouse, source)
    delete_unknown_teams(warehouse)
    return warehouse.read(PLAYERS).select(*PLAYER_COLUMNS)


def _store_games(warehouse: Warehouse, reports: DataFrame, layout: TableLayout) -> None:
    """Write the latest reports, partitioned to match the file layout so one task deduplicates and writes each game."""
    key_cols = ["team_id", "_bucket", "game_id"]
    partitioned_df = repartition_by_key_range(
        reports.withColumn("_bucket", layout.bucket()), key_cols, "reported_at"
    )
    warehouse.replace(
        GAMES,
        get_latest_game_reports(partitioned_df, key_cols).drop("_bucket"),
        layout,
        arrange=False,
    )


def _read_stored_tables(warehouse: Warehouse) -> list[DataFrame]:
    if not all(map(warehouse.restore, (TEAMS, PLAYERS, GAMES))):
        raise FileNotFoundError(
            f"The tables by team have not been stored in {warehouse.root}"
        )
    return [warehouse.read(table) for table in (TEAMS, PLAYERS, GAMES)]
