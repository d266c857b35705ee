import math
import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from hashmark.football import (
    FEATURES,
    LABEL,
    MODEL_NAME,
    add_win_label,
    get_valid_games,
)
from hashmark.models import training as tracked
from hashmark.models.growing import (
    LABEL_OFFSET,
    TREE_NO,
    Grower,
    find_best_splits,
    grow_exact_tree,
    grow_trees,
    build_weighted_samples,
)
from hashmark.models.pipeline import TreeSpec, load_pipeline, score_table
from hashmark.models.validation import (
    backtest,
    assign_balanced_folds,
    cross_validate,
    assign_folds_by_key,
)
from hashmark.plans import training
from hashmark.workspace import read_table
from tests import brute_force
from tests.sample_tables import edge_case_tables, write_tables
from tests.support import assert_same_rows, make_df, collect_rows, run_sql

TOY_SPEC = TreeSpec(("a", "b"), "y", max_depth=3)


def make_toy_df(spark, rows):
    return make_df(spark, rows, a="double", b="double", y="int", part="int")


def make_toy_rows(seed, n_rows, cardinality):
    rng = random.Random(seed)
    points = [
        (float(rng.randrange(cardinality)), float(rng.randrange(cardinality)))
        for _ in range(n_rows)
    ]
    return [
        (a, b, int(a + rng.gauss(0, cardinality / 3) > b), rng.randrange(3))
        for a, b in points
    ]


def to_features_and_labels(rows):
    return np.array([row[:2] for row in rows]), np.array([row[2] for row in rows])


def listed(tree):
    return [
        (i, n.feature, n.threshold, n.row_count, n.prediction)
        for i, n in tree.numbered()
    ]


def assert_leaves_predict_their_means(labels_and_predictions):
    labels_by_prediction = defaultdict(list)
    for label, prediction in labels_and_predictions:
        labels_by_prediction[prediction].append(label)
    assert len(labels_by_prediction) <= 16
    for prediction, labels in labels_by_prediction.items():
        assert prediction == pytest.approx(np.mean(labels))


@pytest.fixture(scope="module")
def games(medium_dir):
    return brute_force.load_usable_games(medium_dir, "game_id", "season", "team_id")


@pytest.fixture(scope="module")
def best_rmse(games):
    return brute_force.greedy_rmse(*games[:2], 4)


@pytest.fixture
def store(workspace):
    return workspace.models


@pytest.mark.usefixtures("like_a_large_table")
@pytest.mark.parametrize(("seed", "size", "values"), [(1, 24, 3), (2, 400, 1000)])
def test_exact_tree_matches_brute_force(spark, seed, size, values):
    rows = make_toy_rows(seed, size, values)
    tree = grow_exact_tree(
        build_weighted_samples(make_toy_df(spark, rows), TOY_SPEC), TOY_SPEC
    )
    expected = brute_force.fit_greedy_tree(
        *to_features_and_labels(rows), TOY_SPEC.max_depth
    )
    assert_same_rows(
        listed(tree), brute_force.flatten_tree(expected, TOY_SPEC.features)
    )


def test_split_ties_prefer_earlier_feature_and_lower_threshold(spark):
    rows = [(v, v, y, 0) for v, y in [(1.0, 1), (2.0, 0), (3.0, 0), (4.0, 1)]]
    stump_spec = replace(TOY_SPEC, max_depth=1)
    root = grow_exact_tree(
        build_weighted_samples(make_toy_df(spark, rows), stump_spec), stump_spec
    ).root
    assert (root.feature, root.threshold) == ("a", 1.5)


def test_does_not_split_when_gain_is_zero(spark):
    df = make_toy_df(
        spark, [(a, b, int(a != b), 0) for a in (0.0, 1.0) for b in (0.0, 1.0)]
    )
    assert listed(grow_exact_tree(build_weighted_samples(df, TOY_SPEC), TOY_SPEC)) == [
        (1, None, None, 4, 0.5)
    ]
    assert sorted(
        (s.feature, s.threshold, s.gain) for s in find_best_splits(df, TOY_SPEC)
    ) == [
        (0, 0.5, 0.0),
        (1, 0.5, 0.0),
    ]


def test_threshold_separates_adjacent_doubles(spark):
    low = math.nextafter(1.0, 2.0)
    rows = [(low, 0.0, 0, 0), (math.nextafter(low, 2.0), 0.0, 1, 0)]
    assert (
        grow_exact_tree(
            build_weighted_samples(make_toy_df(spark, rows), TOY_SPEC), TOY_SPEC
        ).root.threshold
        == low
    )


def test_gain_comparison_is_exact_for_counts_beyond_double_precision(spark):
    count = 10**17
    rows = [
        (0, 1.0, 0.0, count, count),
        (0, 2.0, 0.0, count, 0),
        (0, 3.0, 0.0, count + 1, count + 1),
    ]
    samples = make_df(
        spark, rows, tree_no="int", a="double", b="double", n="bigint", labels="bigint"
    )
    samples = samples.withColumns(
        {"squares": F.col("labels").cast("double"), LABEL_OFFSET: F.lit(0)}
    )
    assert (
        grow_exact_tree(samples, replace(TOY_SPEC, max_depth=1)).root.threshold == 2.5
    )


@pytest.mark.usefixtures("like_a_large_table")
def test_binned_trees_have_correct_leaf_stats_and_respect_max_bins(spark):
    spec = replace(TOY_SPEC, max_depth=4, max_bins=5)
    rows = make_toy_rows(3, 900, 200)
    samples = build_weighted_samples(make_toy_df(spark, rows), spec, ["part"])
    trees = grow_trees(samples.withColumnRenamed("part", TREE_NO), spec)
    assert sorted(trees) == [0, 1, 2]
    for tree_no, tree in trees.items():
        labels_by_leaf = defaultdict(list)
        for row in (row for row in rows if row[3] == tree_no):
            labels_by_leaf[brute_force.find_leaf(tree, spec.features, row)].append(
                row[2]
            )
        assert set(labels_by_leaf) == set(tree.leaves)
        for leaf, labels in labels_by_leaf.items():
            assert (leaf.row_count, leaf.prediction) == (
                len(labels),
                sum(labels) / len(labels),
            )
        for feature in spec.features:
            assert (
                len({n.threshold for n in tree.nodes.values() if n.feature == feature})
                <= 4
            )


def test_high_frequency_value_gets_its_own_bin(spark):
    rows = [(float(a), 0.0, 0, 0) for a in range(300) if a != 140] + [
        (140.0, 0.0, 1, 0)
    ] * 150
    tree = grow_trees(
        build_weighted_samples(make_toy_df(spark, rows), TOY_SPEC), TOY_SPEC
    )[0]
    assert (tree.thresholds("a"), tree.training_rmse()) == ([139.5, 140.5], 0)


def test_drop_feature_matches_retraining_without_the_feature(spark):
    samples = build_weighted_samples(
        make_toy_df(spark, make_toy_rows(6, 500, 40)), TOY_SPEC
    )
    grower = Grower.binned(samples, TOY_SPEC)
    weaker_feature = {"a": "b", "b": "a"}[grower.grow()[0].root.feature]
    reduced_spec = replace(
        TOY_SPEC,
        features=[name for name in TOY_SPEC.features if name != weaker_feature],
    )
    assert grower.trees[0].error_drops(TOY_SPEC.features)[weaker_feature] > 0
    assert listed(grower.drop_feature(weaker_feature)[0]) == listed(
        grow_trees(samples, reduced_spec)[0]
    )


def test_cross_validation_matches_brute_force_when_every_value_has_a_bin(spark):
    rows = make_toy_rows(4, 600, 6)
    cv_result = cross_validate(
        make_toy_df(spark, rows), TOY_SPEC, F.col("part"), [1, 3]
    )
    x, y = to_features_and_labels(rows)
    for fold, holdout in cv_result.folds.items():
        test_mask = np.array([row[3] == fold for row in rows])
        assert (holdout.n_train, holdout.n_test) == (
            (~test_mask).sum(),
            test_mask.sum(),
        )
        for depth in (1, 3):
            assert holdout.test_rmse(depth) == pytest.approx(
                brute_force.greedy_rmse(x, y, depth, test_mask)
            )
    assert cv_result.best_depth == min(cv_result.mean_rmse, key=cv_result.mean_rmse.get)


def test_backtest_does_not_leak_test_data_into_training(spark):
    rows = make_toy_rows(5, 600, 500)
    perturbed_rows = [
        (a * 7, -b, 1 - y, part) if part == 2 else (a, b, y, part)
        for a, b, y, part in rows
    ]
    before, after = (
        backtest(make_toy_df(spark, data), TOY_SPEC, "part")
        for data in (rows, perturbed_rows)
    )
    assert sorted(before) == [1, 2]
    assert before[1].tallies == after[1].tallies
    assert listed(before[2].tree) == listed(after[2].tree)


def test_fold_assignment(spark):
    keys_df = make_df(spark, [(-7,), (None,), (23,)], id="bigint")
    assert collect_rows(keys_df.select(assign_folds_by_key("id", 10))) == [
        (3,),
        (0,),
        (3,),
    ]
    folds_df = spark.range(1005, numPartitions=3).select(
        assign_balanced_folds(10).alias("fold")
    )
    fold_sizes = [size for _, size in folds_df.groupBy("fold").count().collect()]
    assert len(fold_sizes) == 10 and max(fold_sizes) - min(fold_sizes) <= 3


def test_logged_rmse_matches_saved_model(
    spark, medium_dir, workspace, store, games, best_rmse
):
    _, y, *_ = games
    (logged,) = training.train_and_log_run(spark, medium_dir, workspace).collect()
    ((total,),) = run_sql(medium_dir, "SELECT count(*) FROM game_stats")
    assert logged[:4] == (4, len(y), total - len(y), y.sum())
    assert logged.rmse <= 1.05 * best_rmse

    (run,) = store.runs.read().collect()
    reordered_df = get_valid_games(read_table(spark, medium_dir, "game_stats")).select(
        LABEL, *FEATURES[::-1]
    )
    scored = collect_rows(
        score_table(load_pipeline(run.model_path), reordered_df).select(
            LABEL, "prediction"
        )
    )
    assert logged.rmse == pytest.approx(brute_force.rmse(*zip(*scored, strict=True)))
    assert_leaves_predict_their_means(scored)


def test_failed_run_is_not_logged_and_earlier_runs_are_preserved(
    spark, odd_dir, store, monkeypatch
):
    labeled_df = add_win_label(read_table(spark, odd_dir, "game_stats"))
    first_run = tracked.train_run(store, labeled_df, training.WIN_TREE_SPEC)

    def raise_disk_full(*_):
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tracked, "save_pipeline", raise_disk_full)
        tracked.train_run(store, labeled_df, training.WIN_TREE_SPEC)
    second_run = tracked.train_run(store, labeled_df, training.WIN_TREE_SPEC)
    assert {run.run_id for run in store.runs.read().collect()} == {
        first_run.run_id,
        second_run.run_id,
    }
    assert (
        first_run.run_id != second_run.run_id
        and first_run.model_path != second_run.model_path
    )


def test_registered_version_scores_every_valid_game(spark, odd_dir, workspace, store):
    x, y = brute_force.load_usable_games(odd_dir)
    scored = training.train_register_score(spark, odd_dir, workspace).collect()
    assert len(scored) == len(y) and {row.version_no for row in scored} == {11}
    assert_leaves_predict_their_means((row[LABEL], row.prediction) for row in scored)
    rmse = brute_force.rmse(
        [row.prediction for row in scored], [row[LABEL] for row in scored]
    )
    assert rmse <= 1.05 * brute_force.greedy_rmse(x, y, 4)
    tree = store.registry().load(MODEL_NAME).tree
    for row in scored:
        assert (
            brute_force.find_leaf(tree, FEATURES, row[2:9]).prediction == row.prediction
        )


def test_model_roundtrip_preserves_predictions(spark, small_dir):
    scored = training.model_roundtrip(spark, small_dir).collect()
    assert len(scored) == len(brute_force.load_usable_games(small_dir)[1])
    assert all(row.prediction_before == row.prediction_after for row in scored)
    assert_leaves_predict_their_means(
        (row[LABEL], row.prediction_after) for row in scored
    )


def test_feature_importances_approximate_greedy_tree_and_are_published(
    spark, medium_dir, workspace, games
):
    importances = training.feature_importances(spark, medium_dir, workspace).collect()
    expected = brute_force.error_drops(
        brute_force.fit_greedy_tree(*games[:2], 4), len(FEATURES)
    )
    assert sum(row.error_drop for row in importances) == pytest.approx(
        expected.sum(), rel=0.1
    )
    assert sum(row.importance for row in importances) == pytest.approx(1)
    for row in importances:
        assert (
            abs(row.importance - expected[FEATURES.index(row.feature)] / expected.sum())
            < 0.25
        )
    sorted_importances = sorted(
        importances, key=lambda row: (-row.importance, row.feature)
    )
    assert [row.importance_rank for row in sorted_importances] == list(range(1, 8))
    assert workspace.warehouse.read("feature_importances").count() == 7


def test_node_stats_match_rows_routed_through_the_tree(spark, odd_dir):
    x, y = brute_force.load_usable_games(odd_dir)
    nodes = {
        row.node_id: row for row in training.fitted_tree_nodes(spark, odd_dir).collect()
    }
    node_masks = {1: np.ones(len(y), dtype=bool)}
    for node_id, node in sorted(nodes.items()):
        mask = node_masks[node_id]
        assert (node.n_rows, node.prediction) == (
            mask.sum(),
            pytest.approx(y[mask].mean()),
        )
        if node.feature is not None:
            left_mask = mask & (x[:, FEATURES.index(node.feature)] <= node.threshold)
            child_masks = node_masks[2 * node_id], node_masks[2 * node_id + 1] = (
                left_mask,
                mask & ~left_mask,
            )
            weighted_child_variance = sum(
                y[child].var() * child.sum() / mask.sum() for child in child_masks
            )
            assert node.gain == pytest.approx(
                y[mask].var() - weighted_child_variance, abs=1e-12
            )
    assert set(node_masks) == set(nodes)


def test_depth_cross_validation_approximates_greedy_trees(spark, medium_dir, games):
    x, y, game_ids, *_ = games
    folds = np.array([(game_id or 0) % 10 for game_id in game_ids])
    result = training.cross_validate_depths(spark, medium_dir).collect()
    assert len(result) == 40
    for depth in training.DEPTHS:
        rows = [row for row in result if row.max_depth == depth]
        assert {(r.fold, r.n_test, r.n_train) for r in rows} == {
            (fold, (folds == fold).sum(), (folds != fold).sum()) for fold in range(10)
        }
        assert rows[0].mean_rmse == pytest.approx(np.mean([row.rmse for row in rows]))
        expected = np.mean(
            [brute_force.greedy_rmse(x, y, depth, folds == f) for f in range(10)]
        )
        assert rows[0].mean_rmse == pytest.approx(expected, rel=0.05)
        assert rows[0].is_best == (
            rows[0].mean_rmse == min(row.mean_rmse for row in result)
        )


def test_tuning_registers_best_depth_and_logs_all_cv_metrics(
    spark, medium_dir, workspace, store, games
):
    result = training.tune_and_refit(spark, medium_dir, workspace).collect()
    (best,) = [row for row in result if row.chosen]
    assert best.cv_rmse == min(row.cv_rmse for row in result)
    assert [row.refit_rmse is not None for row in result] == [
        row.chosen for row in result
    ]
    assert best.refit_rmse == pytest.approx(
        brute_force.greedy_rmse(*games[:2], best.max_depth), rel=0.05
    )
    (run,) = store.runs.read().collect()
    assert (run.max_depth, run.n_rows) == (best.max_depth, len(games[1]))
    std_metrics = {
        f"cv_std_depth_{depth}": pytest.approx(0.025, abs=0.024)
        for depth in training.DEPTHS
    }
    assert (
        run.metrics
        == {f"cv_rmse_depth_{row.max_depth}": row.cv_rmse for row in result}
        | std_metrics
    )
    assert store.registry().load(MODEL_NAME, 1).run_id == run.run_id


def test_season_backtest_trains_on_earlier_seasons(spark, medium_dir, games):
    x, y, _, seasons, _ = games
    has_season = np.array([season is not None for season in seasons])
    x, y, seasons = x[has_season], y[has_season], seasons[has_season].astype(int)
    result = training.season_backtest(spark, medium_dir).collect()
    assert sorted(row.season for row in result) == sorted(set(seasons))[1:]
    for row in result:
        train_mask = seasons < row.season
        test_mask = seasons == row.season
        tree = brute_force.fit_greedy_tree(x[train_mask], y[train_mask], 4)
        assert (row.n_train, row.n_test) == (train_mask.sum(), test_mask.sum())
        assert row.baseline_rmse == pytest.approx(
            brute_force.rmse(y[train_mask].mean(), y[test_mask])
        )
        for rmse, mask in ((row.train_rmse, train_mask), (row.test_rmse, test_mask)):
            expected = brute_force.rmse(brute_force.predict(tree, x[mask]), y[mask])
            assert rmse == pytest.approx(expected, rel=0.05)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_registers_one_tree_per_division(spark, workspace, store, request, tables):
    data_dir = request.getfixturevalue(tables)
    x, y, team_ids = brute_force.load_usable_games(data_dir, "team_id")
    teams_by_division = defaultdict(set)
    for team_id, division in run_sql(
        data_dir, "SELECT team_id, division FROM team_lookup"
    ):
        if division is not None and team_id is not None and team_id in team_ids:
            teams_by_division[division].add(team_id)
    result = training.division_models(spark, data_dir, workspace).collect()
    assert {row.division for row in result} == set(teams_by_division)
    for row in result:
        division_mask = np.array(
            [team_id in teams_by_division[row.division] for team_id in team_ids]
        )
        assert (row.n_rows, row.n_wins) == (division_mask.sum(), y[division_mask].sum())
        assert row.baseline_rmse == pytest.approx(y[division_mask].std())
        assert row.rmse <= row.baseline_rmse
        if row.n_rows >= 200:
            assert row.rmse <= 1.1 * brute_force.greedy_rmse(
                x[division_mask], y[division_mask], 4
            )
    last_row = result[-1]
    registered_model = store.registry().load(f"division_{last_row.division}")
    assert registered_model.tree.training_rmse() == pytest.approx(
        last_row.rmse, rel=1e-14
    )


def test_feature_elimination_drops_one_feature_per_step(spark, medium_dir, games):
    x, y, *_ = games
    result = sorted(
        training.feature_elimination(spark, medium_dir).collect(), reverse=True
    )
    assert [row.n_features for row in result] == [7, 6, 5, 4, 3, 2, 1]
    remaining_features = list(FEATURES)
    for row in result:
        feature_indices = [FEATURES.index(name) for name in remaining_features]
        assert row.rmse == pytest.approx(
            brute_force.greedy_rmse(x[:, feature_indices], y, 4), rel=0.02
        )
        remaining_features.remove(row.dropped_feature)


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (training.train_and_log_run, 0),
        (training.train_register_score, 0),
        (training.model_roundtrip, 0),
        (training.fitted_tree_nodes, 0),
        (training.cross_validate_depths, 0),
        (training.season_backtest, 0),
        (training.division_models, 0),
        (training.score_with_division_models, 0),
        (training.tune_points_model, 0),
        (training.feature_elimination, 0),
        (training.feature_importances, 7),
        (training.tune_and_refit, 4),
    ],
)
def test_training_without_valid_games(spark, empty_dir, job, n_rows):
    assert job(spark, empty_dir).count() == n_rows


def test_training_on_a_single_game(spark, tmp_path):
    tables = edge_case_tables()
    data_dir = write_tables(
        tmp_path, {**tables, "game_stats": tables["game_stats"][-1:]}
    )
    assert collect_rows(training.train_and_log_run(spark, data_dir)) == [
        (4, 1, 0, 1, 1, 0.0)
    ]
    assert collect_rows(training.division_models(spark, data_dir)) == [
        ("Coast", 1, 1, 0.0, 0.0, None)
    ]
    dropped_features = [
        row.dropped_feature
        for row in training.feature_elimination(spark, data_dir).collect()
    ]
    assert dropped_features == list(reversed(FEATURES))
