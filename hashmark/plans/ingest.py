"""Jobs that ingest football files and maintain the resulting tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football import (
    FEATURED_TEAM,
    GAME_COLUMNS,
    GAME_FILE_COLUMNS,
    GAME_KEY,
    PLAYER_COLUMNS,
    PLAYER_FILE_COLUMNS,
    TEAM_COLUMNS,
)
from hashmark.functions.columns import sum_where
from hashmark.operators.census import profile_columns
from hashmark.operators.joins import union_all
from hashmark.plans.leaderboards import rank_team_games
from hashmark.session import create_local_df, run_concurrently
from hashmark.sources.catalog import Warehouse
from hashmark.sources.evolution import overwrite_partitions_with_schema_merge
from hashmark.sources.files import JSONL_FORMAT, FileFormat, select_and_cast
from hashmark.sources.ingest import PLACEHOLDER_COLUMN, ingest_file
from hashmark.sources.landing import plan_loads
from hashmark.sources.lines import Inbox
from hashmark.sources.maintenance import (
    LOAD_NO,
    Storage,
    append_deliveries,
    clean,
    compact,
    measure_storage,
)
from hashmark.sources.merge import LatestRecordsTable, read_or_empty
from hashmark.sources.quarantine import MISTYPED, RAGGED, load_with_quarantine
from hashmark.workspace import Source, Workspace, resolve_destination, read_table

GAMES_FILE = "game_stats.csv"
PLAYERS_FILE = "player.csv"
TEAMS_FILE = "team_lookup.csv"
LEGACY_PLAYERS_FILE = "legacy/player.txt"
PLAYER_FEED_FILE = "feeds/player.json"
INCOMING_FOLDER = "incoming"
TEXT_EXTENSIONS = (".txt", ".csv", ".json")

# Player feed schema, with field names cased as they appear in the source.
PLAYER_FEED_KEYS = {
    "game_id": "bigint",
    "team_id": "bigint",
    "player_id": "bigint",
    "PLAYER_NAME": "string",
    "FIELD_POSITION": "string",
    "RUSHING_YARDS": "bigint",
    "PASSING_YARDS": "bigint",
}
# Stable columns appear in every player batch; optional columns appear only in some seasons.
STABLE_COLUMNS = (
    "game_id",
    "team_id",
    "player_id",
    "player_name",
    "season",
    "rushing_yards",
)
OPTIONAL_COLUMNS = ("field_position", "passing_yards", "receiving_yards")
CATALOG_STEP_COLUMNS = {
    "step_no": "int",
    "action": "string",
    "in_catalog": "boolean",
    "stored_rows": "bigint",
    "table_rows": "bigint",
    "table_columns": "int",
}
MAINTENANCE_STEP_COLUMNS = {
    "step_no": "int",
    "action": "string",
    **dict.fromkeys(
        ("n_rows", "total_rushing", "live_files", "live_bytes", "stored_bytes"),
        "bigint",
    ),
}


def load_games(warehouse: Warehouse, landing: str) -> DataFrame:
    """Refresh the game table from its CSV file, and return it with the standard column names and types."""
    return select_and_cast(
        ingest_file(warehouse, f"{landing}/{GAMES_FILE}"), GAME_FILE_COLUMNS
    )


def load_and_rank_rushers(
    warehouse: Warehouse, landing: str, team: str = FEATURED_TEAM
) -> DataFrame:
    """Refresh the player and team tables, then rank one team's player-game rows by rushing yards."""
    warehouse.create_database()
    players, teams = run_concurrently(
        warehouse.spark,
        lambda file_name: ingest_file(warehouse, f"{landing}/{file_name}"),
        [PLAYERS_FILE, TEAMS_FILE],
    )
    return rank_team_games(
        select_and_cast(players, PLAYER_FILE_COLUMNS),
        select_and_cast(teams, TEAM_COLUMNS),
        team,
    )


def load_legacy_players(warehouse: Warehouse, landing: str) -> DataFrame:
    """Load the headerless, space-delimited player file into string columns ``_c0`` to ``_c6``."""
    # Use an explicit schema so that a short or long first line cannot determine the column count.
    schema = {f"_c{i}": "string" for i in range(len(PLAYER_FILE_COLUMNS))}
    file_format = FileFormat(
        header=False, infer_types=False, separator=" ", columns=schema
    )
    return ingest_file(
        warehouse, f"{landing}/{LEGACY_PLAYERS_FILE}", file_format, "legacy_player"
    )


def load_player_feed(warehouse: Warehouse, landing: str) -> DataFrame:
    """Load the JSON Lines player feed. A malformed line becomes a row with its raw text in ``bad_line``."""
    file_format = FileFormat("json", columns=PLAYER_FEED_KEYS)
    feed = ingest_file(
        warehouse, f"{landing}/{PLAYER_FEED_FILE}", file_format, "player_feed"
    )
    return feed.toDF(*(name.lower() for name in feed.columns))


def infer_player_feed(warehouse: Warehouse, landing: str) -> DataFrame:
    """Load the JSON Lines player feed, inferring the schema from the keys and values of all records.

    Useful for inspecting a feed before declaring its schema. A line that is not exactly one JSON object
    becomes a row with its raw text in ``_corrupt_record``.
    """
    return ingest_file(
        warehouse,
        f"{landing}/{PLAYER_FEED_FILE}",
        FileFormat("json"),
        "player_feed_inferred",
    )


def describe_player_feed(warehouse: Warehouse, landing: str) -> DataFrame:
    """Load the player feed's valid JSON objects with an inferred schema, and profile the resulting columns.

    Nested fields are listed by path. ``n_broken`` counts the malformed lines excluded from the table.
    """
    table = "player_feed_objects"
    feed = ingest_file(
        warehouse, f"{landing}/{PLAYER_FEED_FILE}", FileFormat(JSONL_FORMAT), table
    )
    n_malformed = warehouse.broken_lines(table).read().count()
    return profile_columns(feed.drop(PLACEHOLDER_COLUMN)).withColumn(
        "n_broken", F.lit(n_malformed).cast("bigint")
    )


def load_player_deliveries(
    warehouse: Warehouse, paths_by_format: Mapping[str, str]
) -> DataFrame:
    """Load each columnar player batch into its own table, and return their union tagged with the file format."""
    return union_all(_load_tables_by_format(warehouse, paths_by_format, "player")).drop(
        "receiving_yards", "reported_at"
    )


def load_evolving_deliveries(
    warehouse: Warehouse, paths_by_format: Mapping[str, str]
) -> DataFrame:
    """Load each folder of player files into its own table, merging schemas that evolved across seasons.

    Columns missing from a file are null in that file's rows.
    """
    schema = {"file_format": "string"} | {
        name: PLAYER_COLUMNS[name] for name in STABLE_COLUMNS + OPTIONAL_COLUMNS
    }
    return union_all(
        select_and_cast(df, schema)
        for df in _load_tables_by_format(warehouse, paths_by_format, "player_merged")
    )


def _load_tables_by_format(
    warehouse: Warehouse, paths_by_format: Mapping[str, str], prefix: str
) -> list[DataFrame]:
    def load_table(file_format: str) -> DataFrame:
        df = ingest_file(
            warehouse,
            paths_by_format[file_format],
            FileFormat(file_format),
            f"{prefix}_{file_format}",
        )
        return df.select(F.lit(file_format).alias("file_format"), "*")

    warehouse.create_database()
    return run_concurrently(warehouse.spark, load_table, paths_by_format)


def load_raw_lines(warehouse: Warehouse, landing: str) -> DataFrame:
    """Recursively load non-hidden text, CSV and JSON files into one table of raw lines, to search before parsing."""
    return ingest_file(
        warehouse, landing, FileFormat("text", endings=TEXT_EXTENSIONS), "raw_lines"
    )


def reload_player_seasons(
    warehouse: Warehouse, deliveries: Mapping[int, DataFrame]
) -> DataFrame:
    """Load numbered player batches in order. Each overwrites or adds only the season partitions it contains."""
    for batch_id, batch_df in deliveries.items():
        warehouse.replace_partitions(
            "player_by_season", batch_df.withColumn(LOAD_NO, F.lit(batch_id)), "season"
        )
    return read_or_empty(
        warehouse, "player_by_season", {**PLAYER_COLUMNS, LOAD_NO: "int"}
    )


def reload_drifting_players(
    warehouse: Warehouse, deliveries: Mapping[int, DataFrame]
) -> DataFrame:
    """Overwrite season partitions from a player feed with schema drift, merging schemas to keep every column."""
    for batch_id, batch_df in deliveries.items():
        overwrite_partitions_with_schema_merge(
            warehouse,
            "player_by_season",
            batch_df.withColumn(LOAD_NO, F.lit(batch_id)),
            "season",
        )
    return warehouse.read_stored("player_by_season")


def load_incoming_games(warehouse: Warehouse, landing: str) -> DataFrame:
    """Load incoming game files against the declared schema, and report loaded and quarantined counts per file."""
    inbox = Inbox(landing, INCOMING_FOLDER)
    valid_df, quarantined_df = load_with_quarantine(
        warehouse, inbox, GAME_FILE_COLUMNS, "incoming_games"
    )
    lines = valid_df.select("file_name", "total_yards").unionByName(
        quarantined_df.select("file_name", "reason"), allowMissingColumns=True
    )
    reason = F.col("reason")
    return lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(reason.isNull()).alias("n_loaded"),
        F.count_if(reason == RAGGED).alias("n_ragged"),
        F.count_if(reason == MISTYPED).alias("n_mistyped"),
        sum_where(reason.isNull(), F.col("total_yards")).alias("loaded_yards"),
    )


def game_reports(warehouse: Warehouse) -> LatestRecordsTable:
    """Return the table that holds the latest report per game and team."""
    return LatestRecordsTable(
        warehouse, "current_games", GAME_COLUMNS, GAME_KEY, "reported_at"
    )


def player_reports(warehouse: Warehouse) -> LatestRecordsTable:
    """Return the table that holds the latest report per game and player."""
    return LatestRecordsTable(
        warehouse,
        "current_players",
        PLAYER_COLUMNS,
        ["game_id", "player_id"],
        "reported_at",
    )


def merge_game_deliveries(
    warehouse: Warehouse, deliveries: Mapping[int, DataFrame]
) -> DataFrame:
    """Upsert batches of game reports one at a time, and return the resulting table.

    A batch ID permanently identifies its batch, so replaying an already merged ID is a no-op.
    """
    target_table = game_reports(warehouse)
    for batch_id, batch_df in deliveries.items():
        target_table.merge(batch_df, batch_id)
    return target_table.read()


def load_and_maintain_players(
    warehouse: Warehouse, deliveries: Mapping[int, DataFrame], table: str = "player_log"
) -> DataFrame:
    """Append numbered player batches to a table, compact it, and delete the superseded files.

    Returns row and on-disk file metrics after each of the three steps. Only files written by
    this run are deleted; files from earlier runs are listed in a warning.
    """
    actions = {
        "load": partial(append_deliveries, deliveries=deliveries),
        "compact": compact,
        "clean": clean,
    }
    report = []
    for step_no, (name, action) in enumerate(actions.items(), start=1):
        action(warehouse, table)
        df = read_or_empty(warehouse, table, PLAYER_COLUMNS)
        n_rows, total_rushing = df.agg(F.count("*"), F.sum("rushing_yards")).first()
        live, on_disk = measure_storage(warehouse, table)
        report.append(
            (
                step_no,
                name,
                n_rows,
                total_rushing or 0,
                *Storage.total(live.values()),
                on_disk.n_bytes,
            )
        )
    return create_local_df(warehouse.spark, report, MAINTENANCE_STEP_COLUMNS)


def plan_table_loads(spark: SparkSession, source: Source) -> DataFrame:
    """From a listing of many landing folders, the table that each loadable file would become."""
    return plan_loads(read_table(spark, source, "store_listing"), "tables")


def overwrite_with_new_schema(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Write the players to a table, then overwrite its data and schema with the game results."""
    warehouse = resolve_destination(spark, source, into).warehouse
    warehouse.replace("statistics", read_table(spark, source, "player"))
    games = read_table(spark, source, "game_stats")
    results = games.select("game_id", "team_id", "season", "points_scored", "win_loss")
    return warehouse.replace("statistics", results)


def drop_and_register_table(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Test recovery by dropping the game table from the catalog and re-registering it from its files alone.

    Returns the state of the catalog and the data files after each step.
    """
    warehouse = resolve_destination(spark, source, into).warehouse
    table = "game_stats"
    files = warehouse.files(table)
    files.replace(read_table(spark, source, table))
    actions = {
        "register": warehouse.register,
        "drop": warehouse.drop,
        "drop_again": warehouse.drop,
        "register_again": warehouse.register,
    }
    report = []
    for step_no, (name, action) in enumerate(actions.items(), start=1):
        action(table)
        df = warehouse.read(table) if warehouse.exists(table) else None
        table_shape = (None, None) if df is None else (df.count(), len(df.columns))
        report.append(
            (step_no, name, df is not None, files.read().count(), *table_shape)
        )
    return create_local_df(spark, report, CATALOG_STEP_COLUMNS)
