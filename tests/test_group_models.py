"""Tests for loading trees trained outside MLlib as pipelines: per-division models and imported versions."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from hashmark.football import FEATURES, LABEL, MODEL_NAME, get_valid_games
from hashmark.models.pipeline import score_table, extract_tree
from hashmark.models.store import ModelStore
from hashmark.models.tree import Tree, normalize_to_proportions
from hashmark.plans.profiles_sql import VALID_GAMES_CTE
from hashmark.plans.training import score_with_division_models
from hashmark.workspace import read_registry, read_table
from tests import brute_force
from tests.support import run_sql

DIVISION_JOIN_SQL = "(SELECT DISTINCT team_id, division FROM team_lookup WHERE division IS NOT NULL) USING (team_id)"


def test_games_are_scored_with_saved_model_for_each_division(spark, odd_dir, workspace):
    registry = read_registry(spark, odd_dir)
    workspace.models.start_from(registry.versions).register(
        {"division_Coast": "an earlier run"}
    )
    scored_df = score_with_division_models(spark, odd_dir, workspace)
    rows = scored_df.collect()
    expected = run_sql(
        odd_dir,
        f"WITH {VALID_GAMES_CTE} SELECT division, game_id, y FROM usable JOIN {DIVISION_JOIN_SQL}",
    )
    assert Counter((row.division, row.game_id, row[LABEL]) for row in rows) == Counter(
        expected
    )
    versions = {row.model_name: row.version_no for row in rows}
    assert versions == {"division_Coast": 2, "division_coast": 1, "division_Hills": 1}
    for division, prediction in {(row.division, row.prediction) for row in rows}:
        labels = [
            row[LABEL]
            for row in rows
            if (row.division, row.prediction) == (division, prediction)
        ]
        assert prediction == pytest.approx(np.mean(labels))

    store = ModelStore(spark, workspace.models.root)
    ((n_total,),) = run_sql(
        odd_dir, f"SELECT count(*) FROM game_stats LEFT JOIN {DIVISION_JOIN_SQL}"
    )
    for run in store.runs.read().collect():
        model_name, tree = f"division_{run.tags['division']}", Tree.from_records(
            node.asDict() for node in run.nodes
        )
        model = store.load_pipeline(model_name, versions[model_name])
        rescored = score_table(
            model, scored_df.filter(scored_df.model_name == model_name), "again"
        ).collect()
        expected_preds = [
            brute_force.find_leaf(tree, FEATURES, [row[f] for f in FEATURES]).prediction
            for row in rescored
        ]
        assert (
            [row.prediction for row in rescored]
            == [row.again for row in rescored]
            == expected_preds
        )
        assert run.rmse == pytest.approx(
            brute_force.rmse(expected_preds, [row[LABEL] for row in rescored])
        )
        assert run.n_skipped == n_total - len(rows)

    mllib_tree = PipelineModel.load(run.model_path).stages[-1]
    assert mllib_tree.featureImportances.toArray() == pytest.approx(
        list(normalize_to_proportions(tree.error_drops(FEATURES)).values())
    )
    invalid_columns = [
        row.bad_column
        for row in store.set_aside(run.tags["set_aside"]).read().collect()
    ]
    assert len(invalid_columns) == run.n_skipped and {
        "division",
        "yards_per_play",
    } <= set(invalid_columns)


@pytest.mark.parametrize("version_no", [2, 9])
def test_imported_version_loads_as_pipeline_from_logged_nodes(
    spark, odd_dir, workspace, version_no
):
    registry = read_registry(spark, odd_dir)
    store = workspace.models.start_from(registry.versions, registry.runs)
    model = store.load_pipeline(MODEL_NAME, version_no, FEATURES)
    tree = registry.load(MODEL_NAME, version_no).tree
    for row in score_table(
        model, get_valid_games(read_table(spark, odd_dir, "game_stats"))
    ).collect():
        assert (
            row.prediction
            == brute_force.find_leaf(
                tree, FEATURES, [row[name] for name in FEATURES]
            ).prediction
        )
    summarize_nodes = lambda t: [
        (i, n.feature, n.threshold, n.prediction, n.row_count) for i, n in t.numbered()
    ]
    assert summarize_nodes(extract_tree(model)) == summarize_nodes(tree)
