"""Tests for training on non-binary numeric labels."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from hashmark.football import FEATURES
from hashmark.functions.features import all_finite
from hashmark.models.growing import grow_exact_tree, grow_trees, build_weighted_samples
from hashmark.models.pipeline import TreeSpec, load_pipeline, score_table
from hashmark.models.training import train_run
from hashmark.models.validation import cross_validate
from hashmark.plans.training import DEPTHS, train_points_model, tune_points_model
from hashmark.workspace import read_table
from tests import brute_force
from tests.support import make_df

TOY_SPEC = TreeSpec(["a", "b"], "y", max_depth=3)


@pytest.mark.parametrize("label", ["points_scored", "0.5D"])
def test_logged_rmse_matches_regression_evaluator(spark, small_dir, workspace, label):
    games_df = (
        read_table(spark, small_dir, "game_stats")
        .withColumn("label", F.expr(label))
        .dropna(subset="label")
    )
    run = train_run(workspace.models, games_df, TreeSpec(FEATURES, "label"))
    scored_df = score_table(
        load_pipeline(run.model_path), games_df.where(all_finite(FEATURES))
    )
    assert workspace.models.runs.read().first().rmse == pytest.approx(
        RegressionEvaluator().evaluate(scored_df)
    )


def make_toy_df(spark, offset):
    """Build three folds with continuous labels, each a full feature grid so that every node sees every value."""
    rng = np.random.default_rng(1)
    grid = np.array(
        [(a, b, fold) for a in range(6) for b in range(5) for fold in range(3)] * 2,
        float,
    )
    y = np.sin(grid[:, 0]) * grid[:, 1] - 0.3 + rng.standard_normal(len(grid))
    df = make_df(
        spark,
        np.column_stack([grid, y + offset]).tolist(),
        a="double",
        b="double",
        f="double",
        y="double",
    )
    return df, grid[:, :2], y, grid[:, 2]


@pytest.mark.parametrize("offset", [0, 1e9])
def test_trees_on_continuous_labels_match_greedy_tree_regardless_of_offset(
    spark, offset
):
    df, x, y, _ = make_toy_df(spark, offset)
    samples = build_weighted_samples(df, TOY_SPEC)
    expected = brute_force.predict(brute_force.fit_greedy_tree(x, y, 3), x)
    for tree in (grow_exact_tree(samples, TOY_SPEC), grow_trees(samples, TOY_SPEC)[0]):
        actual = [
            brute_force.find_leaf(tree, TOY_SPEC.features, values).prediction - offset
            for values in x
        ]
        assert actual == pytest.approx(expected, abs=1e-6)
        assert tree.training_rmse() == pytest.approx(brute_force.rmse(expected, y))
        assert tree.pruned(0).training_rmse() == pytest.approx(y.std())


def test_cross_validation_on_continuous_labels_matches_brute_force(spark):
    df, x, y, folds = make_toy_df(spark, 0)
    cv_result = cross_validate(df, TOY_SPEC, F.col("f"), [1, 3])
    for depth in (1, 3):
        errors = [
            brute_force.greedy_rmse(x, y, depth, folds == fold) for fold in range(3)
        ]
        assert [
            fold_result.test_rmse(depth) for fold_result in cv_result.folds.values()
        ] == pytest.approx(errors)
        assert (cv_result.mean_rmse[depth], cv_result.std_rmse[depth]) == pytest.approx(
            (np.mean(errors), np.std(errors))
        )


def test_points_model_tuning_matches_greedy_trees_and_logs_refit(
    spark, medium_dir, workspace
):
    x, _, points, game_ids = brute_force.load_usable_games(
        medium_dir, "points_scored", "game_id"
    )
    has_label = np.array([value is not None for value in points])
    x, y, folds = (
        x[has_label],
        points[has_label].astype(float),
        np.array([(game_id or 0) % 10 for game_id in game_ids[has_label]]),
    )
    result_pdf = tune_points_model(spark, medium_dir, workspace).toPandas()
    (run,) = workspace.models.runs.read().collect()
    assert sorted(result_pdf.max_depth) == sorted(DEPTHS * 10)
    assert (
        list(result_pdf.n_test)
        == [(folds == fold).sum() for fold in result_pdf.fold]
        == list(len(y) - result_pdf.n_train)
    )
    for depth, depth_pdf in result_pdf.groupby("max_depth"):
        logged_metrics = (
            run.metrics[f"cv_rmse_depth_{depth}"],
            run.metrics[f"cv_std_depth_{depth}"],
        )
        assert set(zip(depth_pdf.mean_rmse, depth_pdf.std_rmse, strict=True)) == {
            logged_metrics
        }
        assert logged_metrics == pytest.approx(
            (depth_pdf.rmse.mean(), depth_pdf.rmse.std(ddof=0))
        )

    best_pdf = result_pdf[result_pdf.chosen]
    assert set(best_pdf.max_depth) == {run.max_depth} and set(best_pdf.mean_rmse) == {
        result_pdf.mean_rmse.min()
    }
    assert (
        set(best_pdf.refit_rmse) == {run.rmse}
        and result_pdf[~result_pdf.chosen].refit_rmse.isna().all()
    )
    expected_cv_rmse = np.mean(
        [
            brute_force.greedy_rmse(x, y, run.max_depth, folds == fold)
            for fold in range(10)
        ]
    )
    assert best_pdf.mean_rmse.min() == pytest.approx(expected_cv_rmse, rel=0.05)
    assert run.rmse == pytest.approx(
        brute_force.greedy_rmse(x, y, run.max_depth), rel=0.05
    )
    assert (run.label, run.n_rows) == ("points_scored", len(y)) and run.n_skipped > 0
    assert load_pipeline(run.model_path).stages[0].getInputCols() == list(FEATURES)


def test_points_model_predicts_leaf_means_and_logs_correct_rmse(
    spark, medium_dir, workspace
):
    games_pdf = read_table(spark, medium_dir, "game_stats").toPandas()
    valid_pdf = games_pdf[
        np.isfinite(games_pdf[[*FEATURES, "points_scored"]].astype(float)).all(axis=1)
    ]
    scored_pdf = train_points_model(spark, medium_dir, workspace).toPandas()
    assert sorted(scored_pdf.points_scored) == sorted(valid_pdf.points_scored)
    leaf_means = scored_pdf.groupby("prediction").points_scored.mean()
    assert len(leaf_means) <= 16 and leaf_means.to_numpy() == pytest.approx(
        leaf_means.index.to_numpy()
    )

    x = scored_pdf[list(FEATURES)].to_numpy(float)
    y = scored_pdf.points_scored.to_numpy()
    (logged_rmse,) = scored_pdf.logged_rmse.unique()
    assert logged_rmse == pytest.approx(brute_force.rmse(scored_pdf.prediction, y))
    assert logged_rmse <= 1.05 * brute_force.greedy_rmse(x, y, 4)
    (run,) = workspace.models.runs.read().collect()
    assert (run.label, run.n_rows, run.n_skipped) == (
        "points_scored",
        len(valid_pdf),
        len(games_pdf) - len(valid_pdf),
    )


def test_rows_with_invalid_labels_are_quarantined(spark, workspace):
    labels = [1.5, 2.5, None, float("nan"), float("inf")]
    df = spark.createDataFrame([(1.0, label) for label in labels], "x double, y double")
    run = train_run(workspace.models, df, TreeSpec(["x"], "y"))
    assert (run.n_rows, run.n_skipped, run.tree.training_rmse()) == (2, 3, 0.5)
    assert [
        row.bad_column
        for row in workspace.models.set_aside(run.run_id).read().collect()
    ] == ["y"] * 3


def test_unsplittable_leaf_contributes_to_training_rmse(spark, workspace):
    df = spark.createDataFrame(
        [(0.0, 0), (0.0, 1), (1.0, 1), (1.0, 1)], "x double, y int"
    )
    run = train_run(workspace.models, df, TreeSpec(["x"], "y"))
    assert run.tree.training_rmse() == pytest.approx(
        brute_force.rmse([0.5, 0.5, 1, 1], [0, 1, 1, 1])
    )


def test_train_points_model_returns_no_rows_for_empty_input(spark, empty_dir):
    assert train_points_model(spark, empty_dir).collect() == []
