import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from hashmark.football import FEATURES, LABEL, MODEL_NAME, get_valid_games
from hashmark.models import scoring
from hashmark.models.explain import decision_paths, node_coverage
from hashmark.models.registry import ARCHIVED, PRODUCTION
from hashmark.models.scoring import OneTree
from hashmark.models.store import ModelStore
from hashmark.models.tree import Tree
from hashmark.models.what_if import compute_interval_effects, compute_permutation_errors
from hashmark.plans import versions
from hashmark.sources.tables import ConcurrentWriteError
from hashmark.workspace import read_registry, read_table
from tests import brute_force
from tests.sample_tables import random_feature_row, random_tree
from tests.support import assert_same_rows, make_df, physical_plan, collect_rows


@pytest.fixture
def store(spark, odd_dir, workspace):
    source = read_registry(spark, odd_dir)
    return workspace.models.start_from(source.versions, source.runs)


def stages(store, model_name=MODEL_NAME):
    versions_df = store.versions.read().filter(F.col("model_name") == model_name)
    return dict(collect_rows(versions_df.select("version_no", "stage")))


def make_feature_df(spark, rows):
    return make_df(
        spark,
        [tuple(map(float, row)) for row in rows],
        **dict.fromkeys(FEATURES, "double")
    )


def test_loads_version_by_number_stage_or_latest(store):
    registry = store.registry()
    assert registry.load(MODEL_NAME).number == 10
    assert registry.load(MODEL_NAME, 2).run_id == "deep"
    assert registry.load(MODEL_NAME, stage=PRODUCTION).number == 9
    assert registry.load(MODEL_NAME, 3) is None
    assert (
        registry.load("lost") is None
    ), "the highest version has no run, and no other stands in"


def test_register_increments_highest_version_number(store):
    assert store.register({MODEL_NAME: "old", "fresh": "abe"}) == {
        MODEL_NAME: 11,
        "fresh": 1,
    }
    assert store.register({"fresh": "Zed"}) == {"fresh": 2}
    assert store.registry().load("fresh", 1).run_id == "abe"


def test_publish_is_idempotent_and_versions_are_loadable(
    spark, odd_dir, workspace, store
):
    first_result = versions.publish_versions(spark, odd_dir, workspace).collect()
    new_versions = sorted(
        (row.version_no, row.run_id) for row in first_result if row.is_new
    )
    assert new_versions == [(11, "old"), (12, "Zed"), (13, "abe")]
    second_result = versions.publish_versions(spark, odd_dir, workspace).collect()
    assert_same_rows(
        [row[:4] for row in second_result], [row[:4] for row in first_result]
    )
    assert not any(row.is_new for row in second_result)
    assert store.registry().load(MODEL_NAME, 11).tree.depth == 3


def test_promote_best_is_idempotent(spark, odd_dir, store):
    games_df = read_table(spark, odd_dir, "game_stats")
    versions.promote_best(store, games_df)
    assert list(stages(store).values()).count(PRODUCTION) == 1
    assert stages(store, "DecisionTree") == {
        1: "Staging",
        3: PRODUCTION,
    }, "ties go to the newer"
    assert all(
        row.old_stage == row.new_stage
        for row in versions.promote_best(store, games_df).collect()
    )


def test_promoting_to_production_archives_other_versions(store):
    store.set_stage(MODEL_NAME, 10, PRODUCTION)
    assert stages(store) == {1: ARCHIVED, 2: ARCHIVED, 9: ARCHIVED, 10: PRODUCTION}
    assert stages(store, "lost")[1] == PRODUCTION
    with pytest.raises(LookupError):
        store.set_stage(MODEL_NAME, 3, PRODUCTION)
    with pytest.raises(ValueError):
        store.set_stage(MODEL_NAME, 1, "Live")


def test_stale_registry_update_raises_concurrent_write_error(spark, store):
    def update_with_concurrent_write(current_df):
        ModelStore(spark, store.root).register({"rival": "old"})
        return current_df.limit(0)

    with pytest.raises(ConcurrentWriteError):
        store.versions.update(update_with_concurrent_write)
    assert stages(store, "rival") == {1: "None"} and len(stages(store)) == 4


def test_deep_tree_predictions_match_reference_traversal_and_support_filtering(spark):
    rng = random.Random(1)
    tree = Tree.from_records(random_tree(rng, 11))
    rows = [random_feature_row(rng) for _ in range(500)]
    scored_df = OneTree.of(tree, FEATURES).predict(make_feature_df(spark, rows))
    expected = [
        (*map(float, row), brute_force.find_leaf(tree, FEATURES, row).prediction)
        for row in rows
    ]
    assert_same_rows(
        collect_rows(scored_df.filter("prediction > 0.4")),
        [r for r in expected if r[-1] > 0.4],
    )
    steps_df = decision_paths(
        OneTree.of(tree, FEATURES), make_feature_df(spark, rows), []
    )
    assert steps_df.filter("step_no = 1").count() == len(rows)


@pytest.mark.usefixtures("like_a_large_table")
def test_forest_above_broadcast_limit_uses_shuffle_join(spark, store, monkeypatch):
    rng = random.Random(2)
    features_df = make_feature_df(
        spark, [random_feature_row(rng) for _ in range(50)]
    ).withColumns(
        {"model_name": F.lit(MODEL_NAME), "version_no": F.explode(F.lit([1, 2, 3]))}
    )
    forest = store.registry().forest_by_version(FEATURES)
    broadcast_join_df = forest.predict(features_df)
    monkeypatch.setattr(scoring, "BROADCAST_LIMIT_NODES", 10)
    shuffle_join_df = forest.predict(features_df)
    assert "BroadcastHashJoin" in physical_plan(broadcast_join_df)
    assert "Broadcast" not in physical_plan(shuffle_join_df)
    assert_same_rows(collect_rows(shuffle_join_df), collect_rows(broadcast_join_df))
    assert shuffle_join_df.filter("prediction IS NULL").count() == 50


def test_single_leaf_tree_covers_all_rows_and_has_no_decision_paths(
    spark, odd_dir, store
):
    leaf_runs_df = store.runs.read().filter("run_id = 'leaf'")
    games_df = get_valid_games(read_table(spark, odd_dir, "game_stats"))
    ((_, node_id, depth, *_, n_rows, _),) = node_coverage(
        leaf_runs_df, games_df, FEATURES, LABEL
    ).collect()
    assert (node_id, depth, n_rows) == (0, 0, games_df.count())
    leaf_model = OneTree.of(store.registry().load(MODEL_NAME, 9).tree, FEATURES)
    assert decision_paths(leaf_model, games_df, ["game_id"]).isEmpty()


def test_rejects_tree_with_unknown_features(store):
    with pytest.raises(Exception, match="unknown feature"):
        store.registry().forest_by_version(FEATURES[:1])


def test_permutation_error_matches_rmse_over_all_permutations(spark):
    rng = random.Random(3)
    tree = Tree.from_records(random_tree(rng, 4))
    games = [
        ([float(x) for x in random_feature_row(rng)], rng.randrange(2))
        for _ in range(5)
    ]
    df = make_df(
        spark, [(*x, y) for x, y in games], **dict.fromkeys(FEATURES, "double"), y="int"
    )
    result_df = compute_permutation_errors(
        compute_interval_effects(OneTree.of(tree, FEATURES), df, "y")
    )
    for feature, shuffled_rmse in collect_rows(
        result_df.select("feature", "shuffled_rmse")
    ):
        i = FEATURES.index(feature)
        errors = [
            brute_force.find_leaf(
                tree, FEATURES, [*x[:i], permuted_x[i], *x[i + 1 :]]
            ).prediction
            - y
            for permuted_games in permutations(games)
            for (x, y), (permuted_x, _) in zip(games, permuted_games, strict=True)
        ]
        assert shuffled_rmse == pytest.approx(brute_force.rmse(errors, 0))
