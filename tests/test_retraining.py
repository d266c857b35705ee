"""Tests for the recurring job that trains a challenger and promotes it only if it outperforms the champion."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hashmark.football import FEATURES, MODEL_NAME
from hashmark.models.pipeline import TreeSpec
from hashmark.models.retraining import retrain
from hashmark.models.store import ModelStore
from hashmark.plans.profiles_sql import HAS_VALID_FEATURES
from hashmark.plans.training import retrain_and_promote
from hashmark.plans.versions_sql import CORRECTED_GAMES_CTE
from hashmark.workspace import read_registry
from tests import brute_force
from tests.support import make_df, collect_rows, run_sql

SPEC = TreeSpec(["x"], "y")


def make_seasons_df(spark, *label_fns):
    """Build a DataFrame with ten rows per season, labelled by that season's label function."""
    rows = [
        (season, float(x), label_fn(x))
        for season, label_fn in enumerate(label_fns)
        for x in range(10)
    ]
    return make_df(spark, rows, season="int", x="double", y="int")


def high(x):
    return int(x > 4)


def low(x):
    return int(x <= 4)


def stages(store):
    return collect_rows(
        store.versions.read().orderBy("version_no").select("version_no", "stage")
    )


def test_challenger_is_evaluated_on_corrected_games_from_latest_season(
    spark, medium_dir, workspace
):
    valid_games_sql = f"""WITH {CORRECTED_GAMES_CTE}
        SELECT game_id, team_id, season, coalesce(win_loss = 'W', false)::INT, [{", ".join(FEATURES)}]
        FROM corrected WHERE season IS NOT NULL AND {HAS_VALID_FEATURES} ORDER BY game_id, team_id"""
    game_ids, team_ids, seasons, y, x = map(
        np.array, zip(*run_sql(medium_dir, valid_games_sql), strict=True)
    )
    test_mask = seasons == seasons.max()
    registry_before = read_registry(spark, medium_dir)
    champion = registry_before.load(MODEL_NAME, stage="Production")

    result = (
        retrain_and_promote(spark, medium_dir, workspace)
        .orderBy("game_id", "team_id")
        .toPandas()
    )
    assert (list(result.game_id), list(result.team_id)) == (
        list(game_ids[test_mask]),
        list(team_ids[test_mask]),
    )
    assert list(result.old_prediction) == [
        brute_force.find_leaf(champion.tree, FEATURES, v).prediction
        for v in x[test_mask]
    ]
    decision = result.iloc[0]
    assert (decision.n_train, decision.version_no) == (
        (~test_mask).sum(),
        registry_before.load(MODEL_NAME).number + 1,
    )
    assert decision.old_rmse == pytest.approx(
        brute_force.rmse(result.old_prediction, y[test_mask])
    )
    assert decision.new_rmse == pytest.approx(
        brute_force.rmse(result.new_prediction, y[test_mask])
    )
    assert decision.new_rmse <= 1.05 * brute_force.greedy_rmse(x, y, 4, test_mask)

    registry_after = workspace.models.registry()
    expected_version = (
        decision.version_no
        if decision.old_rmse > decision.new_rmse
        else champion.number
    )
    assert (
        registry_after.load(MODEL_NAME, stage="Production").number == expected_version
    )
    run = registry_after.runs.where(
        F.col("run_id") == registry_after.load(MODEL_NAME).run_id
    ).first()
    assert (
        run.metrics["held_out_rmse"] == pytest.approx(decision.new_rmse)
        and run.n_skipped > 0
    )


def test_challenger_replaces_champion_only_if_rmse_improves(spark, workspace):
    store = workspace.models
    first_result = retrain(
        store, "m", make_seasons_df(spark, high, low), SPEC, "season"
    )
    # The holdout season has inverted labels, so an RMSE of 1.0 shows it did not leak into training.
    assert (
        first_result.n_train,
        first_result.old_rmse,
        first_result.new_rmse,
        first_result.promoted,
    ) == (10, None, 1.0, True)
    tied_result = retrain(
        store, "m", make_seasons_df(spark, high, high), SPEC, "season"
    )
    assert (tied_result.old_rmse, tied_result.new_rmse, tied_result.promoted) == (
        0.0,
        0.0,
        False,
    )
    assert stages(store) == [(1, "Production"), (2, "None")]
    assert retrain(
        store, "m", make_seasons_df(spark, low, low), SPEC, "season"
    ).promoted
    assert stages(store) == [(1, "Archived"), (2, "None"), (3, "Production")]


def test_retries_after_failures_register_only_one_version(
    spark, workspace, monkeypatch
):
    store = workspace.models
    df = make_seasons_df(spark, low, low)
    retrain(store, "m", make_seasons_df(spark, high, high), SPEC, "season")

    def inject_failure(*_):
        raise OSError("stopped for the test")

    for method_name in ("register", "set_stage"):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(ModelStore, method_name, inject_failure)
            retrain(store, "m", df, SPEC, "season")
    for retry_df in (df, df.orderBy(F.desc("x"))):
        result = retrain(ModelStore(spark, store.root), "m", retry_df, SPEC, "season")
        assert (
            result.version_no,
            result.old_rmse,
            result.new_rmse,
            result.promoted,
        ) == (2, 1.0, 0.0, True)
    assert (
        stages(store) == [(1, "Archived"), (2, "Production")]
        and store.runs.read().count() == 2
    )

    store.set_stage("m", 1, "Production")
    retrain(store, "m", df, SPEC, "season")
    assert stages(store) == [(1, "Production"), (2, "Archived")]


def test_retraining_is_skipped_without_an_earlier_season(spark, workspace, empty_dir):
    assert (
        retrain(workspace.models, "m", make_seasons_df(spark, high), SPEC, "season")
        is None
    )
    assert stages(workspace.models) == []
    assert retrain_and_promote(spark, empty_dir).collect() == []
