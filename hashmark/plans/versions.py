"""Jobs for saved model versions: batch scoring, evaluation on the current games, and promotion.

A job returns an empty DataFrame if a version it requires is missing from the registry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football import (
    FEATURES,
    GAME_KEY,
    LABEL,
    MODEL_NAME,
    get_latest_game_reports,
    get_valid_games,
    win_label,
)
from hashmark.models.evaluation import (
    area_under_roc,
    calibration,
    confusion_by_cutoff,
    error_metrics,
    node_statistics,
    outcome_counts,
    rmse,
    version_outcomes,
)
from hashmark.models.explain import decision_paths, node_coverage
from hashmark.models.registry import PRODUCTION, VERSION_KEY, Registry
from hashmark.models.scoring import OneTree
from hashmark.models.store import ModelStore
from hashmark.models.tree import normalize_to_proportions
from hashmark.models.what_if import (
    INTERVAL_COLUMNS,
    compute_interval_effects,
    compute_permutation_errors,
)
from hashmark.operators.history import compute_prior_means, with_opponents
from hashmark.session import checkpoint_df, create_local_df, stored
from hashmark.workspace import (
    Source,
    Workspace,
    resolve_destination,
    read_registry,
    read_runs,
    read_table,
)

CUTOFF_PERCENTAGES = range(10, 100, 10)
# Predictions at or above this threshold are classified as wins.
WIN_CUTOFF = 0.5
PRIOR_MEAN_DECIMALS = 6

SCORED_COLUMNS = {
    "game_id": "bigint",
    "team_id": "bigint",
    "version_no": "bigint",
    "prediction": "double",
}
FORECAST_COLUMNS = {
    "game_id": "bigint",
    "team_id": "bigint",
    "n_prior": "bigint",
    "prediction": "double",
    "opponent_id": "bigint",
    "opponent_prediction": "double",
    "favoured": "boolean",
    "won": "boolean",
}
COMPARISON_COLUMNS = {
    "season": "int",
    "n_rows": "bigint",
    "current_rmse": "double",
    "candidate_rmse": "double",
    "mean_abs_change": "double",
    "n_flips": "bigint",
}
EXPECTED_WINS_COLUMNS = {
    "team_id": "bigint",
    "season": "int",
    "team_long": "string",
    "n_games": "bigint",
    "wins": "bigint",
    "expected_wins": "double",
    "rmse": "double",
}
CUTOFF_COLUMNS = {
    "cutoff_pct": "int",
    **dict.fromkeys(("true_pos", "false_pos", "false_neg", "true_neg"), "bigint"),
    **dict.fromkeys(("accuracy", "win_precision", "win_recall"), "double"),
}
IMPORTANCE_COLUMNS = {
    "feature": "string",
    "stored_importance": "double",
    "current_importance": "double",
}
PARTIAL_DEPENDENCE_COLUMNS = {
    **INTERVAL_COLUMNS,
    "n_rows": "bigint",
    "mean_prediction": "double",
}
PERMUTATION_IMPORTANCE_COLUMNS = {
    "feature": "string",
    **dict.fromkeys(("rmse", "shuffled_rmse", "rmse_increase"), "double"),
}
DECISION_PATH_COLUMNS = {
    "game_id": "bigint",
    "team_id": "bigint",
    "step_no": "int",
    "node_id": "int",
    "feature": "string",
    "threshold": "double",
    "feature_value": "double",
    "went_left": "boolean",
    "prediction_change": "double",
    "prediction": "double",
}


def _read_valid_games(spark: SparkSession, source: Source) -> DataFrame:
    return get_valid_games(read_table(spark, source, "game_stats"))


def _load_win_scorer(
    spark: SparkSession, source: Source, stage: str | None = None
) -> OneTree | None:
    """Load a scorer for the latest version of the win model, optionally filtered by ``stage``."""
    version = read_registry(spark, source).load(MODEL_NAME, stage=stage)
    return version and OneTree.of(version.tree, FEATURES)


def _open_model_store(
    spark: SparkSession, source: Source, into: Workspace | None
) -> ModelStore:
    """Open the job's writable model store, initializing it from the source registry if it is new."""
    registry = read_registry(spark, source)
    return resolve_destination(spark, source, into).models.start_from(
        registry.versions, registry.runs
    )


def score_with_version(
    spark: SparkSession,
    source: Source,
    into: Workspace | None = None,
    version_no: int | None = None,
) -> DataFrame:
    """Score all games with a model version (the latest by default) and overwrite ``game_predictions``.

    Games with an invalid feature value are retained with a null prediction.
    """
    version = read_registry(spark, source).load(MODEL_NAME, version_no)
    if version is None:
        scored_df = create_local_df(spark, [], SCORED_COLUMNS)
    else:
        games_df = read_table(spark, source, "game_stats")
        scored_df = OneTree.of(version.tree, FEATURES).predict(games_df)
        scored_df = scored_df.withColumn(
            "version_no", F.lit(version.number).cast("bigint")
        )
    warehouse = resolve_destination(spark, source, into).warehouse
    return warehouse.replace("game_predictions", scored_df.select(*SCORED_COLUMNS))


def forecast_games(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each game's favourite from both teams' pre-game, season-to-date averages.

    The production version scores each team's feature averages over valid games on earlier dates, using the
    latest report of each game. The prediction is null for a team with no such games. The opponent and
    favourite are null unless the game has exactly two teams.
    """
    scorer = _load_win_scorer(spark, source, PRODUCTION)
    if scorer is None:
        return create_local_df(spark, [], FORECAST_COLUMNS)
    dated_games_df = get_latest_game_reports(
        read_table(spark, source, "game_stats")
    ).dropna(subset=["season", "game_date"])
    games_df = stored(
        dated_games_df.select(
            *GAME_KEY, "season", "game_date", *FEATURES, (win_label() == 1).alias("won")
        )
    )
    predictions_df = scorer.predict(
        compute_prior_means(
            games_df, ["team_id", "season"], "game_date", FEATURES, PRIOR_MEAN_DECIMALS
        )
    )
    team_games_df = games_df.join(
        predictions_df, ["team_id", "season", "game_date"]
    ).select(*GAME_KEY, "n_prior", "prediction", "won")
    matchups_df = with_opponents(
        stored(team_games_df), "game_id", "team_id", "prediction"
    )
    return matchups_df.withColumn(
        "favoured", F.col("prediction") > F.col("opponent_prediction")
    ).select(*FORECAST_COLUMNS)


def compute_version_errors(registry: Registry, games_df: DataFrame) -> DataFrame:
    """Compute error metrics on the valid games for every version of every model."""
    metrics_df = error_metrics(
        version_outcomes(registry, get_valid_games(games_df), FEATURES, LABEL),
        VERSION_KEY,
    )
    return metrics_df.select(*VERSION_KEY, "n_rows", "rmse", "mae", "mean_prediction")


def version_rmse(spark: SparkSession, source: Source) -> DataFrame:
    """Return error metrics for every registered version on the current games."""
    return compute_version_errors(
        read_registry(spark, source), read_table(spark, source, "game_stats")
    )


def prediction_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each version's mean prediction with the observed win rate in ten equal-width bins."""
    counts_df = version_outcomes(
        read_registry(spark, source), _read_valid_games(spark, source), FEATURES, LABEL
    )
    return calibration(counts_df, VERSION_KEY)


def version_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the area under the ROC curve (AUC) for every version."""
    counts_df = version_outcomes(
        read_registry(spark, source), _read_valid_games(spark, source), FEATURES, LABEL
    )
    return area_under_roc(counts_df, VERSION_KEY)


def publish_versions(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Register a version for each unregistered run and return all versions."""
    store = _open_model_store(spark, source, into)
    existing_df = store.versions.read().select(
        *VERSION_KEY, F.lit(False).alias("is_new")
    )
    store.publish_runs(MODEL_NAME)
    versions_df = store.versions.read().join(existing_df, list(VERSION_KEY), "left")
    return versions_df.select(*VERSION_KEY, "run_id", "stage", "is_new").fillna(
        True, ["is_new"]
    )


def promote_best(store: ModelStore, games_df: DataFrame) -> DataFrame:
    """Promote each model's best version on ``games_df`` to production and return all old and new stages."""
    previous_registry = store.registry()
    errors_df = checkpoint_df(
        compute_version_errors(previous_registry, games_df).select(*VERSION_KEY, "rmse")
    )
    store.promote_best(errors_df)
    new_stages_df = store.versions.read().select(
        *VERSION_KEY, F.col("stage").alias("new_stage")
    )
    return (
        previous_registry.versions.join(errors_df, list(VERSION_KEY), "left")
        .join(new_stages_df, list(VERSION_KEY))
        .select(*VERSION_KEY, "rmse", F.col("stage").alias("old_stage"), "new_stage")
    )


def promote_best_version(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Evaluate all versions on the current games and promote each model's best version to production."""
    return promote_best(
        _open_model_store(spark, source, into), read_table(spark, source, "game_stats")
    )


def compare_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the RMSE and predictions of the latest and production versions by season."""
    current_scorer = _load_win_scorer(spark, source, PRODUCTION)
    candidate_scorer = _load_win_scorer(spark, source)
    if current_scorer is None or candidate_scorer is None:
        return create_local_df(spark, [], COMPARISON_COLUMNS)
    scored_df = candidate_scorer.predict(
        current_scorer.predict(_read_valid_games(spark, source), "current"), "candidate"
    )
    current_pred = F.col("current")
    candidate_pred = F.col("candidate")
    return scored_df.groupBy("season").agg(
        F.count("*").alias("n_rows"),
        rmse(LABEL, "current").alias("current_rmse"),
        rmse(LABEL, "candidate").alias("candidate_rmse"),
        F.avg(F.abs(candidate_pred - current_pred)).alias("mean_abs_change"),
        F.count_if(
            (current_pred >= WIN_CUTOFF) != (candidate_pred >= WIN_CUTOFF)
        ).alias("n_flips"),
    )


def team_expected_wins(spark: SparkSession, source: Source) -> DataFrame:
    """Return actual and expected wins per team and season, scored with the latest version."""
    scorer = _load_win_scorer(spark, source)
    if scorer is None:
        return create_local_df(spark, [], EXPECTED_WINS_COLUMNS)
    group_cols = ["team_id", "season"]
    metrics_df = error_metrics(
        outcome_counts(scorer, _read_valid_games(spark, source), LABEL, group_cols),
        group_cols,
    )
    teams_df = read_table(spark, source, "team_lookup")
    team_names_df = teams_df.groupBy("team_id").agg(
        F.min("team_long").alias("team_long")
    )
    enriched_df = metrics_df.join(team_names_df, "team_id", "left").withColumnRenamed(
        "n_rows", "n_games"
    )
    return enriched_df.select(*EXPECTED_WINS_COLUMNS)


def threshold_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the latest version's confusion matrix and classification metrics at each threshold."""
    scorer = _load_win_scorer(spark, source)
    if scorer is None:
        return create_local_df(spark, [], CUTOFF_COLUMNS)
    return confusion_by_cutoff(
        outcome_counts(scorer, _read_valid_games(spark, source), LABEL),
        CUTOFF_PERCENTAGES,
    )


def saved_model_importances(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version's feature importances, both as trained and recomputed on the current games."""
    scorer = _load_win_scorer(spark, source)
    if scorer is None:
        return create_local_df(spark, [], IMPORTANCE_COLUMNS)
    reweighted_tree = scorer.tree.reweighted(
        node_statistics(scorer, _read_valid_games(spark, source), LABEL)
    )
    stored_importances, current_importances = (
        normalize_to_proportions(tree.error_drops(FEATURES))
        for tree in (scorer.tree, reweighted_tree)
    )
    return create_local_df(
        spark,
        [(f, stored_importances[f], current_importances[f]) for f in FEATURES],
        IMPORTANCE_COLUMNS,
    )


def partial_dependence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the latest version's mean prediction as each feature varies with the others held fixed."""
    scorer = _load_win_scorer(spark, source)
    if scorer is None:
        return create_local_df(spark, [], PARTIAL_DEPENDENCE_COLUMNS)
    return compute_interval_effects(
        scorer, _read_valid_games(spark, source), LABEL
    ).select(*PARTIAL_DEPENDENCE_COLUMNS)


def permutation_importances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the latest version's RMSE increase when each feature is permuted across the current games."""
    scorer = _load_win_scorer(spark, source)
    if scorer is None:
        return create_local_df(spark, [], PERMUTATION_IMPORTANCE_COLUMNS)
    return compute_permutation_errors(
        compute_interval_effects(scorer, _read_valid_games(spark, source), LABEL)
    )


def node_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Return each node of every saved tree with the count and win rate of the current games that reach it."""
    return node_coverage(
        read_runs(spark, source), _read_valid_games(spark, source), FEATURES, LABEL
    )


def explain_predictions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each game's decision path in the latest version, with the prediction change at each split."""
    scorer = _load_win_scorer(spark, source)
    if scorer is None:
        return create_local_df(spark, [], DECISION_PATH_COLUMNS)
    return decision_paths(
        scorer, _read_valid_games(spark, source), ["game_id", "team_id"]
    )
