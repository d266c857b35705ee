"""Rushing leaderboards for single games and full seasons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football import FEATURED_TEAM
from hashmark.operators.grouping import repartition_by_key_range, get_latest_rows
from hashmark.operators.joins import join_dimension
from hashmark.operators.ranking import (
    POSITION_COL,
    filter_top_k_candidates,
    rank_rows,
    with_rank,
    sort_rows,
    get_top_k,
    get_top_k_per_group,
)
from hashmark.workspace import Source, read_table

LEADERBOARD_SIZE = 20
PLAYER_GAME_COLUMNS = (
    "player_name",
    "field_position",
    "rushing_yards",
    "passing_yards",
)


def leaderboard_sort_order() -> list[Column]:
    """Return the leaderboard sort order. It covers every displayed column, so ties give deterministic output."""
    return [
        F.desc_nulls_last("rushing_yards"),
        F.asc_nulls_last("player_name"),
        F.asc_nulls_last("field_position"),
        F.desc_nulls_last("passing_yards"),
    ]


def get_team_games(players: DataFrame, teams: DataFrame, team: str) -> DataFrame:
    """Return the unaggregated player-game rows for teams whose code exactly matches ``team``."""
    return join_dimension(
        players, teams, "team_id", F.col("team_short") == team
    ).select(
        "player_name", "field_position", "team_short", "rushing_yards", "passing_yards"
    )


def rank_team_games(players: DataFrame, teams: DataFrame, team: str) -> DataFrame:
    """Return all of a team's player-game rows sorted by rushing yards; ties share a ``yards_rank``."""
    games = get_team_games(players, teams, team)
    ranked_df = with_rank(games, "rushing_yards", "yards_rank")
    return sort_rows(ranked_df, ["yards_rank"]).select("yards_rank", *games.columns)


def team_rushing_leaderboard(
    spark: SparkSession,
    source: Source,
    team: str = FEATURED_TEAM,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return one team's top single-game rushing performances."""
    players, teams = (
        read_table(spark, source, name) for name in ("player", "team_lookup")
    )
    return get_top_k(
        get_team_games(players, teams, team), leaderboard_sort_order(), size
    )


def team_rushing_games(
    spark: SparkSession, source: Source, team: str = FEATURED_TEAM
) -> DataFrame:
    """Return all of a team's player-game rows in ``team_rushing_leaderboard`` order, without row numbers."""
    players, teams = (
        read_table(spark, source, name) for name in ("player", "team_lookup")
    )
    return sort_rows(get_team_games(players, teams, team), leaderboard_sort_order())


def all_team_leaderboards(
    spark: SparkSession, source: Source, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the leaderboard for each team code. Teams with the same code share a leaderboard."""
    players = read_table(spark, source, "player").select(
        "team_id", *PLAYER_GAME_COLUMNS
    )
    teams = read_table(spark, source, "team_lookup")
    # Filter before the join: a row in a team code's top k must also be in the top k for its team ID.
    candidates = filter_top_k_candidates(players, ["team_id"], "rushing_yards", size)
    joined_df = join_dimension(
        candidates, teams, "team_id", F.col("team_short").isNotNull()
    )
    leaderboards = get_top_k_per_group(
        joined_df, ["team_short"], leaderboard_sort_order(), size
    )
    return leaderboards.select("team_short", POSITION_COL, *PLAYER_GAME_COLUMNS)


def rank_all_rushing_games(spark: SparkSession, source: Source) -> DataFrame:
    """Assign every player-game row a league-wide rank and row number by rushing yards."""
    games = read_table(spark, source, "player").select(
        "game_id", "player_id", "rushing_yards"
    )
    ranked_df = rank_rows(
        games, "rushing_yards", "yards_rank", tiebreak=["game_id", "player_id"]
    )
    return ranked_df.select(POSITION_COL, "yards_rank", *games.columns)


def player_season_leaders(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each player's season totals from the latest report per game, and rank them within the team."""
    player_season_key = ["season", "team_id", "player_id"]
    # Put the highest-cardinality column first so that it resolves most comparisons in the aggregate's sort.
    dedup_key = ["game_id", *player_season_key]
    reports = read_table(spark, source, "player").dropna(subset=dedup_key)
    reports = reports.select(
        *dedup_key, "rushing_yards", "passing_yards", "reported_at"
    )
    # Deduplication and partial aggregation run in the same task, so only totals are shuffled again.
    partitioned_df = repartition_by_key_range(
        reports, [*player_season_key, "game_id"], "reported_at"
    )
    totals = (
        get_latest_rows(partitioned_df, dedup_key, "reported_at")
        .groupBy(*player_season_key)
        .agg(
            F.count("*").alias("n_games"),
            F.coalesce(F.sum("rushing_yards"), F.lit(0)).alias("total_rushing"),
            F.coalesce(F.sum("passing_yards"), F.lit(0)).alias("total_passing"),
            F.max("rushing_yards").alias("best_rushing"),
        )
    )
    return rank_rows(
        totals, "total_rushing", "team_rank", by=["season", "team_id"]
    ).drop(POSITION_COL)
