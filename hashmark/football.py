"""Football table schemas, and the features and label of the win model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.features import all_finite, binary_label
from hashmark.operators.grouping import get_latest_rows

# Win model features, in the order used by models and positional requests.
FEATURE_TYPES = {
    "total_first_downs": "int",
    "passing_first_downs": "int",
    "yards_per_play": "double",
    "fumbles": "int",
    "total_yards": "int",
    "interceptions": "int",
    "punts": "int",
}
FEATURES = tuple(FEATURE_TYPES)
LABEL = "win_loss_binary"
MODEL_NAME = "decisiontree"
FEATURED_TEAM = "SF"
# Business key of a report in ``game_stats``.
GAME_KEY = ("game_id", "team_id")

TEAM_COLUMNS = {
    "team_id": "bigint",
    "team_short": "string",
    "team_long": "string",
    "division": "string",
}
GAME_FILE_COLUMNS = {
    "game_id": "bigint",
    "team_id": "bigint",
    "season": "int",
    "game_date": "date",
    "points_scored": "int",
    "win_loss": "string",
    **FEATURE_TYPES,
}
GAME_COLUMNS = {**GAME_FILE_COLUMNS, "reported_at": "timestamp_ntz"}
PLAYER_FILE_COLUMNS = {
    "game_id": "bigint",
    "team_id": "bigint",
    "player_id": "bigint",
    "player_name": "string",
    "field_position": "string",
    "rushing_yards": "int",
    "passing_yards": "int",
}
PLAYER_COLUMNS = {
    "game_id": "bigint",
    "team_id": "bigint",
    "player_id": "bigint",
    "player_name": "string",
    "field_position": "string",
    "season": "int",
    "rushing_yards": "int",
    "passing_yards": "int",
    "receiving_yards": "int",
    "reported_at": "timestamp_ntz",
}
LISTING_COLUMNS = {
    "folder": "string",
    "entry_name": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp_ntz",
}
REQUEST_COLUMNS = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "model_name": "string",
    "version_no": "bigint",
    "payload": "string",
}

TABLES = {
    "team_lookup": TEAM_COLUMNS,
    "game_stats": GAME_COLUMNS,
    "player": PLAYER_COLUMNS,
    "store_listing": LISTING_COLUMNS,
    "scoring_requests": REQUEST_COLUMNS,
}


def win_label() -> Column:
    """Return 1 for a win, and 0 for a loss, a tie, an unknown code or null."""
    return binary_label(F.col("win_loss"), "W")


def add_win_label(games: DataFrame) -> DataFrame:
    """Add the win label to every game."""
    return games.withColumn(LABEL, win_label())


def get_valid_games(games: DataFrame) -> DataFrame:
    """Filter to games whose features are all finite, and add the win label."""
    return add_win_label(games.filter(all_finite(FEATURES)))


def has_game_key() -> Column:
    return F.col("game_id").isNotNull() & F.col("team_id").isNotNull()


def get_latest_game_reports(
    reports: DataFrame, key_cols: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Return the latest report per game and team, equivalent to upserting all reports.

    ``key_cols`` may add columns determined by the game and team, to avoid reshuffling reports partitioned by them.
    """
    return get_latest_rows(reports.filter(has_game_key()), key_cols, "reported_at")
