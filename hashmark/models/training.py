"""Model training with run tracking: each model is saved, evaluated and logged to a model store."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hashmark.functions.features import all_finite, first_non_finite_feature
from hashmark.models.growing import TREE_NO, grow_trees, build_weighted_samples
from hashmark.models.pipeline import (
    TreeSpec,
    build_pipeline_from_tree,
    fit_pipeline,
    save_pipeline,
    load_tree,
    extract_tree,
)
from hashmark.models.scoring import Forest
from hashmark.models.store import ModelStore, Run, utc_now
from hashmark.models.validation import (
    DepthSearchResult,
    assign_balanced_folds,
    cross_validate,
)
from hashmark.operators.joins import join_groups
from hashmark.session import create_local_df, run_concurrently
from hashmark.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


class GroupModel(NamedTuple):
    """The registered model version and training run for one group."""

    name: str
    version_no: int
    run: Run


def quarantine_invalid_rows(
    rows: DataFrame,
    required_cols: Sequence[str],
    quarantine_table: SnapshotTable,
    group: str | None = None,
) -> tuple[DataFrame, int]:
    """Quarantine rows with a non-finite value in ``required_cols`` or a null ``group``.

    Returns the valid rows and the number of quarantined rows.
    """
    is_valid = all_finite(required_cols)
    observation = Observation()
    if group:
        is_valid &= F.col(group).isNotNull()
    # Observe after the filter so predicate pushdown can skip row groups with no invalid rows.
    invalid_df = rows.filter(~is_valid).observe(
        observation, F.count("*").alias("n_rows")
    )
    quarantine_table.replace(
        invalid_df.withColumn(
            "bad_column",
            F.coalesce(first_non_finite_feature(required_cols), F.lit(group)),
        )
    )
    n_skipped = observation.get["n_rows"]
    log.info("Set aside %d unusable rows in %s", n_skipped, quarantine_table.root)
    return rows.filter(is_valid), n_skipped


def fit_run(store: ModelStore, run_id: str, valid_df: DataFrame, spec: TreeSpec) -> Run:
    """Fit and save a model without logging the run.

    The tree and its training error are read back from the saved files, so they describe the model that
    consumers will load.
    """
    started_at = utc_now()
    path = save_pipeline(fit_pipeline(valid_df, spec), store.pipelines_root)
    return Run(
        spec,
        load_tree(store.spark, path, spec.features),
        started_at,
        run_id,
        model_path=path,
    )


def train_run(
    store: ModelStore,
    rows: DataFrame,
    spec: TreeSpec,
    metrics: Mapping[str, float] | None = None,
) -> Run | None:
    """Fit, save and log one model under a new run ID. Return None if there are no valid rows.

    Supports any numeric label. Rows with a non-finite label or feature are quarantined. The run is logged
    last, so an interrupted run leaves no log entry.
    """
    run_id = uuid.uuid4().hex
    valid_df, n_skipped = quarantine_invalid_rows(
        rows, spec.columns, store.set_aside(run_id)
    )
    if valid_df.isEmpty():
        return None
    run = replace(
        fit_run(store, run_id, valid_df, spec),
        n_skipped=n_skipped,
        metrics=metrics or {},
    )
    store.log([run])
    log.info("Run %s has a training RMSE of %.4f", run_id, run.tree.training_rmse())
    return run


def train_version(
    store: ModelStore, name: str, rows: DataFrame, spec: TreeSpec
) -> tuple[Run, int] | None:
    """Call ``train_run`` and register the next version of ``name``. Return the run and version number."""
    run = train_run(store, rows, spec)
    return run and (run, store.register({name: run.run_id})[name])


def tune_run(
    store: ModelStore,
    rows: DataFrame,
    spec: TreeSpec,
    depths: Sequence[int],
    fold: Column,
) -> tuple[DepthSearchResult, Run | None]:
    """Select the best depth by cross-validation, then call ``train_run`` on all rows. Supports any numeric label.

    The run's metrics include the RMSE mean and standard deviation per depth. With fewer than two folds,
    no model is fitted.
    """
    search = cross_validate(rows.filter(all_finite(spec.columns)), spec, fold, depths)
    if search.best_depth is None:
        return search, None
    metrics = {
        f"cv_rmse_depth_{depth}": rmse for depth, rmse in search.mean_rmse.items()
    }
    metrics |= {f"cv_std_depth_{depth}": std for depth, std in search.std_rmse.items()}
    return search, train_run(
        store, rows, replace(spec, max_depth=search.best_depth), metrics
    )


def tune_depth(
    store: ModelStore,
    name: str,
    rows: DataFrame,
    spec: TreeSpec,
    depths: Sequence[int],
    n_folds: int,
) -> tuple[DepthSearchResult, Run | None]:
    """Call ``tune_run`` with balanced folds and register the result as the next version of ``name``."""
    search, run = tune_run(store, rows, spec, depths, assign_balanced_folds(n_folds))
    if run:
        store.register({name: run.run_id})
    return search, run


def train_per_group(
    store: ModelStore, prefix: str, rows: DataFrame, spec: TreeSpec, group: str
) -> dict[str, GroupModel]:
    """Fit, save and log a pipeline for each value of a string column, and register it as ``<prefix><value>``.

    All trees are trained in shared passes, and no group has to fit in a single task. Invalid rows and rows with a
    null group are quarantined once for all runs, under the ID in each run's ``set_aside`` tag.
    """
    started_at = utc_now()
    quarantine_id = uuid.uuid4().hex
    valid_df, n_skipped = quarantine_invalid_rows(
        rows, spec.columns, store.set_aside(quarantine_id), group
    )
    samples_df = build_weighted_samples(valid_df, spec, [group])
    groups = [value for (value,) in samples_df.select(group).distinct().collect()]
    if not groups:
        return {}
    tree_lookup_df = create_local_df(
        store.spark, enumerate(groups), {TREE_NO: "int", group: "string"}
    )
    trees = grow_trees(join_groups(samples_df, tree_lookup_df, [group]), spec)

    def save_group_model(tree_no: int) -> Run:
        path = save_pipeline(
            build_pipeline_from_tree(store.spark, trees[tree_no], spec.features),
            store.pipelines_root,
        )
        tags = {group: groups[tree_no], "set_aside": quarantine_id}
        return Run(
            spec,
            trees[tree_no],
            started_at,
            n_skipped=n_skipped,
            model_path=path,
            tags=tags,
        )

    runs = dict(
        zip(
            groups,
            run_concurrently(store.spark, save_group_model, range(len(groups))),
            strict=True,
        )
    )
    store.log(list(runs.values()))
    versions = store.register(
        {prefix + value: run.run_id for value, run in runs.items()}
    )
    return {
        value: GroupModel(prefix + value, versions[prefix + value], run)
        for value, run in runs.items()
    }


def score_per_group(
    store: ModelStore,
    versions: Mapping[str, tuple[str, int]],
    rows: DataFrame,
    features: Sequence[str],
    group: str,
) -> DataFrame:
    """Score the rows whose group has a model, adding ``model_name``, ``version_no`` and ``prediction``.

    Each pipeline is loaded by model name and version. The extracted trees score all groups in one scan, instead
    of one transform and scan per model. Rows with non-finite features get a null prediction.
    """
    trees = run_concurrently(
        store.spark,
        lambda version: extract_tree(store.load_pipeline(*version, features)),
        versions.values(),
    )
    model_records = [
        (value, *version, tree_no)
        for tree_no, (value, version) in enumerate(versions.items())
    ]
    schema = {
        group: "string",
        "model_name": "string",
        "version_no": "bigint",
        TREE_NO: "int",
    }
    joined_df = rows.join(create_local_df(store.spark, model_records, schema), group)
    return (
        Forest.of(store.spark, dict(enumerate(trees)), TREE_NO, features)
        .predict(joined_df)
        .drop(TREE_NO)
    )
