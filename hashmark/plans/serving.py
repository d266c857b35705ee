"""Batch jobs that encode, validate, score and monitor scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football import FEATURES, MODEL_NAME, add_win_label, get_valid_games
from hashmark.models.scoring import OneTree
from hashmark.models.training import quarantine_invalid_rows, train_version
from hashmark.operators.histograms import compare_with_baseline
from hashmark.plans.ingest import load_games
from hashmark.plans.profiles import HISTOGRAM_BINS
from hashmark.plans.training import WIN_TREE_SPEC
from hashmark.serving.decoding import decode_rows, parse_payloads
from hashmark.serving.encoding import assign_batches, encode_batches
from hashmark.serving.responses import (
    OK,
    RESPONSES_TABLE,
    build_responses,
    deduplicate_requests,
    replay_request_log,
    score_request_log,
    score_through_requests,
    quarantine_invalid_requests,
    validate_request_log,
)
from hashmark.session import create_local_df
from hashmark.workspace import (
    Source,
    Workspace,
    resolve_destination,
    read_registry,
    read_table,
    read_versions,
)

CLIENT_COLUMNS = {
    "team_id": "bigint",
    "batch_no": "int",
    "row_pos": "int",
    "game_id": "bigint",
    "prediction": "double",
}
WORKFLOW_COLUMNS = {
    "request_id": "bigint",
    "row_pos": "int",
    "prediction": "double",
    "n_train": "bigint",
    "train_rmse": "double",
}


def _read_requests(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "scoring_requests")


def _batch_games_by_team(games: DataFrame) -> DataFrame:
    """Split each team's games into request batches, ordered by game id."""
    return assign_batches(
        games.select("team_id", "game_id", *FEATURES),
        ["team_id"],
        ["game_id", *FEATURES],
    )


def encode_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each team's valid games as requests, once per payload layout."""
    games = get_valid_games(read_table(spark, source, "game_stats"))
    return encode_batches(_batch_games_by_team(games), ["team_id"], FEATURES)


def decode_requests(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Decode valid logged requests into feature rows, and write invalid requests to a quarantine table."""
    parsed = parse_payloads(
        deduplicate_requests(_read_requests(spark, source), keep=()), FEATURES
    )
    quarantine = resolve_destination(spark, source, into).warehouse.files(
        "undecodable_requests"
    )
    validated = quarantine_invalid_requests(
        parsed, F.coalesce("problem", F.lit(OK)), ["layout", "feature_rows"], quarantine
    )
    decoded = decode_rows(validated, FEATURES, ["request_id", "layout"])
    return decoded.select("request_id", "row_pos", "layout", *FEATURES)


def validate_requests(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Return each logged request's validation status, and quarantine invalid requests with the reason."""
    quarantine = resolve_destination(spark, source, into).warehouse.files(
        "refused_requests"
    )
    return validate_request_log(
        _read_requests(spark, source),
        read_versions(spark, source),
        FEATURES,
        quarantine,
    )


def score_requests(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Score each logged request with its requested model version, and write the ``responses`` table."""
    warehouse = resolve_destination(spark, source, into).warehouse
    return score_request_log(
        _read_requests(spark, source), read_registry(spark, source), FEATURES, warehouse
    )


def score_table_by_requests(
    spark: SparkSession,
    source: Source,
    into: Workspace | None = None,
    version_no: int = 1,
) -> DataFrame:
    """Simulate a client by scoring the valid games as JSON requests to one model version."""
    version = read_registry(spark, source).load(MODEL_NAME, version_no)
    if version is None:
        return create_local_df(spark, [], CLIENT_COLUMNS)
    quarantine = resolve_destination(spark, source, into).warehouse.files(
        "unusable_games"
    )
    games, _ = quarantine_invalid_rows(
        read_table(spark, source, "game_stats"), FEATURES, quarantine
    )
    scorer = OneTree.of(version.tree, FEATURES)
    return score_through_requests(
        _batch_games_by_team(games), ["team_id"], scorer
    ).select(*CLIENT_COLUMNS)


def request_feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare request feature distributions with the stored games, which provide the baseline bins."""
    parsed = parse_payloads(
        deduplicate_requests(_read_requests(spark, source), keep=()), FEATURES
    )
    sources = {
        "n_games": read_table(spark, source, "game_stats"),
        "n_requested": decode_rows(parsed, FEATURES, keep=()),
    }
    return compare_with_baseline(sources, "n_games", FEATURES, HISTOGRAM_BINS)


def replay_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Replay logged requests against each model's latest version, and report how predictions change."""
    return replay_request_log(
        _read_requests(spark, source), read_registry(spark, source), FEATURES
    )


def answer_from_files(
    workspace: Workspace, landing: str, requests: DataFrame
) -> DataFrame:
    """Run the end-to-end workflow: load the game file, train and register a tree, and score all requests.

    The new version is used regardless of the model requested. Predictions and errors overwrite the
    ``responses`` table; the predictions are returned with the training row count and RMSE.
    """
    warehouse = workspace.warehouse
    store = workspace.models
    trained = train_version(
        store, MODEL_NAME, add_win_label(load_games(warehouse, landing)), WIN_TREE_SPEC
    )
    if trained is None:
        return create_local_df(warehouse.spark, [], WORKFLOW_COLUMNS)
    run, version_no = trained
    scorer = OneTree.of(store.registry().load(MODEL_NAME, version_no).tree, FEATURES)
    responses = warehouse.replace(
        RESPONSES_TABLE,
        build_responses(deduplicate_requests(requests, keep=()), scorer),
    )
    return responses.filter(F.col("error_code").isNull()).select(
        "request_id",
        "row_pos",
        "prediction",
        F.lit(run.n_rows).cast("bigint").alias("n_train"),
        F.lit(run.tree.training_rmse()).alias("train_rmse"),
    )
