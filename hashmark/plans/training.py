"""Jobs that train decision trees to predict wins and other labels."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football import (
    FEATURES,
    GAME_KEY,
    LABEL,
    MODEL_NAME,
    get_latest_game_reports,
    has_game_key,
    add_win_label,
    get_valid_games,
)
from hashmark.functions.features import all_finite
from hashmark.models.explain import importance_table, node_table
from hashmark.models.growing import (
    find_best_splits,
    grow_exact_tree,
    build_weighted_samples,
)
from hashmark.models.pipeline import (
    TreeSpec,
    fit_pipeline,
    load_pipeline,
    save_pipeline,
    score_table,
)
from hashmark.models.retraining import retrain
from hashmark.models.training import (
    score_per_group,
    train_per_group,
    train_run,
    train_version,
    tune_depth,
    tune_run,
)
from hashmark.models.validation import (
    DepthSearchResult,
    backtest,
    cross_validate,
    eliminate_features,
    assign_folds_by_key,
)
from hashmark.session import create_local_df, stored
from hashmark.workspace import (
    Source,
    Workspace,
    resolve_destination,
    read_runs,
    read_table,
    read_versions,
)

WIN_TREE_SPEC = TreeSpec(FEATURES, LABEL, max_depth=4, max_bins=32)
# Grid of max_depth values for hyperparameter tuning.
DEPTHS = (3, 5, 7, 10)
NUM_FOLDS = 10
DIVISION_PREFIX = "division_"

FOLD_COLUMNS = {
    "max_depth": "int",
    "fold": "int",
    "n_train": "bigint",
    "n_test": "bigint",
    **dict.fromkeys(("rmse", "mean_rmse", "std_rmse"), "double"),
    "chosen": "boolean",
}
RETRAIN_RESULT_COLUMNS = {
    "game_id": "bigint",
    "team_id": "bigint",
    LABEL: "int",
    "version_no": "bigint",
    "n_train": "bigint",
    **dict.fromkeys(
        ("old_prediction", "new_prediction", "old_rmse", "new_rmse"), "double"
    ),
    "promoted": "boolean",
}


def _read_labelled_games(spark: SparkSession, source: Source) -> DataFrame:
    return add_win_label(read_table(spark, source, "game_stats"))


def _read_valid_games(spark: SparkSession, source: Source) -> DataFrame:
    return get_valid_games(read_table(spark, source, "game_stats"))


def _read_division_games(spark: SparkSession, source: Source) -> DataFrame:
    """Return each labelled game once per division of its team, or once with a null division if unmatched."""
    divisions = (
        read_table(spark, source, "team_lookup")
        .select("team_id", "division")
        .dropna()
        .distinct()
    )
    return _read_labelled_games(spark, source).join(divisions, "team_id", "left")


def _build_fold_errors_df(spark: SparkSession, search: DepthSearchResult) -> DataFrame:
    rows = [
        (
            depth,
            fold,
            holdout.n_train,
            holdout.n_test,
            holdout.test_rmse(depth),
            mean,
            std,
            depth == search.best_depth,
        )
        for (depth, mean), std in zip(
            search.mean_rmse.items(), search.std_rmse.values(), strict=True
        )
        for fold, holdout in search.folds.items()
    ]
    return create_local_df(spark, rows, FOLD_COLUMNS)


def _build_empty_result(rows: DataFrame, **columns: str) -> DataFrame:
    """Return an empty DataFrame with the result schema, for when there is no training data."""
    return rows.limit(0).withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in columns.items()}
    )


def train_and_log_run(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Train the win model as a tracked run, and return its run log entry."""
    store = resolve_destination(spark, source, into).models
    run = train_run(store, _read_labelled_games(spark, source), WIN_TREE_SPEC)
    logged_run = store.runs.read().filter(
        F.col("run_id") == (run.run_id if run else None)
    )
    n_wins = F.round("label_total").cast("bigint").alias("n_wins")
    return logged_run.select(
        "max_depth", "n_rows", "n_skipped", n_wins, "n_leaves", "rmse"
    )


def train_points_model(
    spark: SparkSession,
    source: Source,
    into: Workspace | None = None,
    label: str = "points_scored",
) -> DataFrame:
    """Train a tree on a numeric label as a tracked run, and score the training data.

    Predictions come from the saved model, and ``logged_rmse`` from the run log entry.
    """
    store = resolve_destination(spark, source, into).models
    spec = replace(WIN_TREE_SPEC, label=label)
    games = read_table(spark, source, "game_stats")
    valid_games = games.filter(all_finite(spec.columns)).select(
        *GAME_KEY, *spec.columns
    )
    run = train_run(store, games, spec)
    if run is None:
        return _build_empty_result(
            valid_games, prediction="double", logged_rmse="double"
        )
    logged_run = (
        store.runs.read()
        .filter(F.col("run_id") == run.run_id)
        .select("model_path", "rmse")
        .first()
    )
    return score_table(load_pipeline(logged_run.model_path), valid_games).withColumn(
        "logged_rmse", F.lit(logged_run.rmse)
    )


def retrain_and_promote(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Retrain on the latest game reports, and promote the new version if it outperforms production.

    The last season is held out for evaluation. Each holdout game is returned with both predictions and the
    promotion decision. The version is registered either way, but only once for the same games.
    """
    store = resolve_destination(spark, source, into).models.start_from(
        read_versions(spark, source), read_runs(spark, source)
    )
    reports = read_table(spark, source, "game_stats")
    # Reports with null keys are included only so that they are quarantined and counted.
    games = stored(
        add_win_label(
            get_latest_game_reports(reports).unionByName(
                reports.filter(~has_game_key())
            )
        )
    )
    result = retrain(store, MODEL_NAME, games, WIN_TREE_SPEC, "season", GAME_KEY)
    if result is None:
        return create_local_df(spark, [], RETRAIN_RESULT_COLUMNS)
    promotion_cols = {
        name: F.lit(getattr(result, name)).cast(RETRAIN_RESULT_COLUMNS[name])
        for name in ("version_no", "n_train", "old_rmse", "new_rmse", "promoted")
    }
    return result.scored.withColumns(promotion_cols).select(*RETRAIN_RESULT_COLUMNS)


def train_register_score(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Train and register a model version, reload it by name and number, and score the valid games.

    A copy of the model is also saved under ``exports`` for use outside the model store.
    """
    store = resolve_destination(spark, source, into).models.start_from(
        read_versions(spark, source)
    )
    games = _read_valid_games(spark, source).select(
        "game_id", "team_id", *FEATURES, LABEL
    )
    trained = train_version(
        store, MODEL_NAME, _read_labelled_games(spark, source), WIN_TREE_SPEC
    )
    if trained is None:
        return _build_empty_result(games, version_no="bigint", prediction="double")
    _, version_no = trained
    model = store.load_pipeline(MODEL_NAME, version_no)
    save_pipeline(model, f"{store.root}/exports")
    return score_table(
        model, games.withColumn("version_no", F.lit(version_no).cast("bigint"))
    )


def model_roundtrip(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Score every valid game with a fitted model, before and after a save/load round trip."""
    games = _read_valid_games(spark, source)
    if games.isEmpty():
        scored = _build_empty_result(
            games, prediction_before="double", prediction_after="double"
        )
    else:
        fitted = fit_pipeline(games, WIN_TREE_SPEC)
        loaded = load_pipeline(
            save_pipeline(
                fitted, resolve_destination(spark, source, into).models.pipelines_root
            )
        )
        scored = score_table(
            loaded, score_table(fitted, games, "prediction_before"), "prediction_after"
        )
    return scored.select(
        "game_id", "team_id", LABEL, "prediction_before", "prediction_after"
    )


def feature_importances(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Train the win model, and write its feature importances to a catalog table."""
    workspace = resolve_destination(spark, source, into)
    run = train_run(
        workspace.models, _read_labelled_games(spark, source), WIN_TREE_SPEC
    )
    gains = run.tree.error_drops(FEATURES) if run else dict.fromkeys(FEATURES, 0.0)
    return workspace.warehouse.replace(
        "feature_importances", importance_table(spark, gains).coalesce(1)
    )


def fitted_tree_nodes(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Train the win model, and return the nodes of the saved tree."""
    run = train_run(
        resolve_destination(spark, source, into).models,
        _read_labelled_games(spark, source),
        WIN_TREE_SPEC,
    )
    return node_table(spark, run and run.tree)


def exact_greedy_tree(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the win model deterministically by evaluating every split threshold, and return its nodes."""
    samples = build_weighted_samples(_read_valid_games(spark, source), WIN_TREE_SPEC)
    return node_table(spark, grow_exact_tree(samples, WIN_TREE_SPEC)).drop("gain")


def best_split_per_feature(spark: SparkSession, source: Source) -> DataFrame:
    """Find each feature's best split threshold for separating wins from other games."""
    splits = find_best_splits(_read_valid_games(spark, source), WIN_TREE_SPEC)
    rows = [
        (
            FEATURES[s.feature],
            s.threshold,
            s.gain,
            s.left.rows,
            s.right.rows,
            s.left.mean,
            s.right.mean,
        )
        for s in splits
    ]
    schema = {
        "feature": "string",
        "threshold": "double",
        "gain": "double",
        "n_left": "bigint",
        "n_right": "bigint",
        "win_rate_left": "double",
        "win_rate_right": "double",
    }
    return create_local_df(spark, rows, schema)


def cross_validate_depths(
    spark: SparkSession,
    source: Source,
    depths: Sequence[int] = DEPTHS,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return the holdout RMSE for each depth and fold. Both teams' rows for a game share a fold."""
    games = _read_valid_games(spark, source)
    search = cross_validate(
        games, WIN_TREE_SPEC, assign_folds_by_key("game_id", folds), depths
    )
    return (
        _build_fold_errors_df(spark, search)
        .drop("std_rmse")
        .withColumnRenamed("chosen", "is_best")
    )


def tune_points_model(
    spark: SparkSession,
    source: Source,
    into: Workspace | None = None,
    label: str = "points_scored",
    depths: Sequence[int] = DEPTHS,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Cross-validate tree depths for a numeric label, then refit with the best depth as a tracked run.

    Returns one row per depth and fold, with the mean and standard deviation of that depth's RMSE.
    ``refit_rmse`` is the run's training RMSE.
    """
    store = resolve_destination(spark, source, into).models
    spec = replace(WIN_TREE_SPEC, label=label)
    search, run = tune_run(
        store,
        read_table(spark, source, "game_stats"),
        spec,
        depths,
        assign_folds_by_key("game_id", folds),
    )
    refit_rmse = F.lit(run and run.tree.training_rmse()).cast("double")
    return _build_fold_errors_df(spark, search).withColumn(
        "refit_rmse", F.when(F.col("chosen"), refit_rmse)
    )


def tune_and_refit(
    spark: SparkSession,
    source: Source,
    into: Workspace | None = None,
    depths: Sequence[int] = DEPTHS,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Choose the depth by cross-validation, refit on all games, and register that model."""
    store = resolve_destination(spark, source, into).models
    search, run = tune_depth(
        store,
        MODEL_NAME,
        _read_labelled_games(spark, source),
        WIN_TREE_SPEC,
        depths,
        folds,
    )
    n_rows = run.n_rows if run else _read_valid_games(spark, source).count()
    refit_rmse = {search.best_depth: run.tree.training_rmse()} if run else {}
    rows = [
        (
            depth,
            n_rows,
            search.mean_rmse.get(depth),
            depth in refit_rmse,
            refit_rmse.get(depth),
        )
        for depth in depths
    ]
    schema = {
        "max_depth": "int",
        "n_rows": "bigint",
        "cv_rmse": "double",
        "chosen": "boolean",
        "refit_rmse": "double",
    }
    return create_local_df(spark, rows, schema)


def season_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the win model on each season after training it on the earlier seasons.

    ``baseline_rmse`` is the RMSE of always predicting the training set's win rate.
    """
    depth = WIN_TREE_SPEC.max_depth
    rows = [
        (
            season,
            fold.n_train,
            fold.n_test,
            fold.test_rmse(0),
            fold.tree.training_rmse(),
            fold.test_rmse(depth),
        )
        for season, fold in backtest(
            _read_valid_games(spark, source), WIN_TREE_SPEC, "season"
        ).items()
    ]
    schema = {
        "season": "int",
        "n_train": "bigint",
        "n_test": "bigint",
        "baseline_rmse": "double",
        "train_rmse": "double",
        "test_rmse": "double",
    }
    return create_local_df(spark, rows, schema)


def division_models(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Train and register a win model per division, to compare the most important feature across divisions."""
    store = resolve_destination(spark, source, into).models
    models = train_per_group(
        store,
        DIVISION_PREFIX,
        _read_division_games(spark, source),
        WIN_TREE_SPEC,
        "division",
    )
    rows = []
    for division, (_, _, run) in models.items():
        gains = run.tree.error_drops(FEATURES)
        top_feature = None if run.tree.root.is_leaf else max(gains, key=gains.get)
        rmse_values = run.tree.pruned(0).training_rmse(), run.tree.training_rmse()
        rows.append(
            (division, run.n_rows, round(run.label_total), *rmse_values, top_feature)
        )
    schema = {
        "division": "string",
        "n_rows": "bigint",
        "n_wins": "bigint",
        "baseline_rmse": "double",
        "rmse": "double",
        "top_feature": "string",
    }
    return create_local_df(spark, rows, schema)


def score_with_division_models(
    spark: SparkSession, source: Source, into: Workspace | None = None
) -> DataFrame:
    """Train, register and reload a win model per division, and score each valid game with its division's model."""
    store = resolve_destination(spark, source, into).models.start_from(
        read_versions(spark, source)
    )
    games = _read_division_games(spark, source)
    models = train_per_group(store, DIVISION_PREFIX, games, WIN_TREE_SPEC, "division")
    versions = {
        division: (model.name, model.version_no) for division, model in models.items()
    }
    scored = score_per_group(
        store, versions, games.filter(all_finite(FEATURES)), FEATURES, "division"
    )
    return scored.select(
        "division",
        "model_name",
        "version_no",
        *GAME_KEY,
        *FEATURES,
        LABEL,
        "prediction",
    )


def feature_elimination(spark: SparkSession, source: Source) -> DataFrame:
    """Run recursive feature elimination, reporting the training RMSE and least important feature at each step."""
    rows = [
        (n_features, dropped_feature, tree.training_rmse())
        for n_features, dropped_feature, tree in eliminate_features(
            _read_valid_games(spark, source), WIN_TREE_SPEC
        )
    ]
    return create_local_df(
        spark,
        rows,
        {"n_features": "int", "dropped_feature": "string", "rmse": "double"},
    )
