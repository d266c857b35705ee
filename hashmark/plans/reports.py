"""Team and game reports, and post-load data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football import LABEL, add_win_label, win_label
from hashmark.operators.grouping import (
    average_by_dimension,
    get_latest_rows,
    aggregate_measure,
    count_rows_per_key,
)
from hashmark.operators.joins import join_dimension
from hashmark.operators.ranking import POSITION_COL, get_top_k
from hashmark.workspace import Source, read_table

DIVISION_VIEW = "games_with_divisions"
DIVISION_POINTS_QUERY = f"""
    SELECT division, season,
           count(*) AS n_rows,
           count(DISTINCT team_id) AS n_teams,
           sum(points_scored) AS total_points,
           avg(points_scored) AS avg_points,
           max(points_scored) AS max_points
    FROM {DIVISION_VIEW}
    GROUP BY division, season
"""
YARDS_BIN_WIDTH = 100


def _read_games_with_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Join each game row to its team's code, name and division, dropping rows with no matching team."""
    games, teams = (
        read_table(spark, source, name) for name in ("game_stats", "team_lookup")
    )
    return join_dimension(games, teams, "team_id")


def game_points_with_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Return the points scored in each game with the team's name and division, for charting."""
    return _read_games_with_teams(spark, source).select(
        "points_scored", "team_id", "division", "team_long"
    )


def team_average_points(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's average points per game."""
    totals = aggregate_measure(
        read_table(spark, source, "game_stats"), ["team_id"], "points_scored"
    )
    teams = read_table(spark, source, "team_lookup")
    averages = average_by_dimension(
        totals, teams, "team_id", ["team_id", "team_long", "division"]
    )
    return averages.withColumnsRenamed({"n_values": "n_scores", "mean": "avg_points"})


def division_points_view(spark: SparkSession, source: Source) -> DataFrame:
    """Register the games as a temp view for SQL users, and query it for points by division and season."""
    _read_games_with_teams(spark, source).createOrReplaceTempView(DIVISION_VIEW)
    return spark.sql(DIVISION_POINTS_QUERY)


def team_season_records(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate wins, losses, ties and points by team and season, using each game's latest report."""
    key_cols = ["game_id", "team_id", "season"]
    reports = read_table(spark, source, "game_stats").dropna(subset=key_cols)
    reports = reports.select(*key_cols, "points_scored", "win_loss", "reported_at")
    games = get_latest_rows(reports, key_cols, "reported_at")
    n_games = F.count("*")
    wins, losses, ties = (F.count_if(F.col("win_loss") == code) for code in "WLT")
    return games.groupBy("season", "team_id").agg(
        n_games.alias("n_games"),
        wins.alias("wins"),
        losses.alias("losses"),
        ties.alias("ties"),
        (n_games - wins - losses - ties).alias("n_other"),
        F.coalesce(F.sum("points_scored"), F.lit(0)).alias("total_points"),
        (wins / n_games).alias("win_share"),
    )


def win_rate_by_turnovers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the observed win rate by interceptions, fumbles and total yards bin."""
    games = read_table(spark, source, "game_stats")
    yards = F.col("total_yards").cast("bigint")
    return (
        games.dropna(subset=["interceptions", "fumbles", "total_yards"])
        .groupBy(
            "interceptions",
            "fumbles",
            (yards - F.pmod(yards, YARDS_BIN_WIDTH)).alias("yards_from"),
        )
        .agg(F.count("*").alias("n_games"), F.sum(win_label()).alias("n_wins"))
        .withColumn("win_rate", F.col("n_wins") / F.col("n_games"))
    )


def preview_games(spark: SparkSession, source: Source, size: int = 20) -> DataFrame:
    """Return the first ``size`` labelled games in a deterministic order, independent of storage layout."""
    preview_cols = ["game_id", "team_id", "win_loss", "points_scored", "total_yards"]
    preview = get_top_k(
        read_table(spark, source, "game_stats").select(*preview_cols),
        preview_cols,
        size,
    )
    return add_win_label(preview).select(POSITION_COL, *preview_cols, LABEL)


def team_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the team ids that would drop or duplicate rows in a join with the team lookup table."""
    tables = {
        "lookup_rows": "team_lookup",
        "game_rows": "game_stats",
        "player_rows": "player",
    }
    counts = count_rows_per_key(
        {c: read_table(spark, source, t) for c, t in tables.items()}, "team_id"
    )
    status = (
        F.when(F.col("team_id").isNull(), "null_id")
        .when(F.col("lookup_rows") == 0, "unknown")
        .when(F.col("lookup_rows") > 1, "multiplied")
        .when(F.col("game_rows") + F.col("player_rows") == 0, "unused")
        .otherwise("ok")
    )
    return counts.withColumn("status", status)


def reconcile_player_yards(spark: SparkSession, source: Source) -> DataFrame:
    """Return the games where summed player yards do not match the team total, using the latest reports."""
    join_keys = ["game_id", "team_id"]

    def read_latest_yards(table: str, keys: list[str], *yard_cols: str) -> DataFrame:
        yards = sum(
            F.coalesce(F.col(name).cast("bigint"), F.lit(0)) for name in yard_cols
        )
        reports = read_table(spark, source, table).dropna(subset=keys)
        return get_latest_rows(
            reports.select(*keys, yards.alias("yards"), "reported_at"),
            keys,
            "reported_at",
        )

    teams = read_latest_yards("game_stats", join_keys, "total_yards").select(
        *join_keys, F.col("yards").alias("team_yards")
    )
    players = (
        read_latest_yards(
            "player", [*join_keys, "player_id"], "rushing_yards", "passing_yards"
        )
        .groupBy(*join_keys)
        .agg(F.sum("yards").alias("player_yards"), F.count("*").alias("n_players"))
    )
    status = (
        F.when(F.col("player_yards").isNull(), "no_players")
        .when(F.col("team_yards").isNull(), "no_game")
        .otherwise("differs")
    )
    return (
        teams.join(players, join_keys, "full")
        .filter(~F.col("team_yards").eqNullSafe(F.col("player_yards")))
        .fillna(0, ["n_players"])
        .withColumn("status", status)
    )
