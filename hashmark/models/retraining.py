"""Recurring retraining job: fit a challenger and promote it only if it outperforms the production champion."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hashmark.functions.features import all_finite
from hashmark.models.evaluation import rmse
from hashmark.models.pipeline import TreeSpec
from hashmark.models.registry import PRODUCTION, UNSTAGED, ModelVersion
from hashmark.models.scoring import OneTree
from hashmark.models.store import ModelStore
from hashmark.models.training import fit_run, quarantine_invalid_rows

log = logging.getLogger(__name__)

CHAMPION_VERSION_TAG = "rival_version"


@dataclass(frozen=True)
class RetrainResult:
    """A retraining outcome. ``scored`` contains the holdout rows with ``old_prediction`` and ``new_prediction``.

    ``old_prediction`` and ``old_rmse`` are null if there was no production model.
    """

    version_no: int
    n_train: int
    old_rmse: float | None
    new_rmse: float
    scored: DataFrame

    @property
    def promoted(self) -> bool:
        return self.old_rmse is None or self.old_rmse > self.new_rmse


def retrain(
    store: ModelStore,
    model_name: str,
    df: DataFrame,
    spec: TreeSpec,
    period_col: str,
    id_cols: Sequence[str] = (),
) -> RetrainResult | None:
    """Train with the latest period held out, register the model, and promote it if it improves the holdout RMSE.

    Rows with a missing or non-finite numeric ID, period, label or feature are quarantined. Returns None if no
    earlier period remains. ``df`` is read several times, so materialize it if it is expensive to compute.

    The run ID is a hash of the settings and the valid rows, so reruns are idempotent: they resume where the
    last attempt stopped, add no duplicate run or version, and preserve any stage set in the meantime.
    """
    required_cols = [*id_cols, period_col, *spec.columns]
    valid_df = df.filter(all_finite(required_cols))
    # Summing the hashes makes the checksum independent of row order.
    checksum_expr = F.sum(F.xxhash64(*required_cols).cast("decimal(19)"))
    first_period, latest_period, checksum = valid_df.agg(
        F.min(period_col), F.max(period_col), checksum_expr
    ).first()
    if first_period == latest_period:
        return None
    run_id = hashlib.sha256(
        repr((model_name, spec, period_col, checksum)).encode()
    ).hexdigest()[:32]
    holdout_df = valid_df.filter(F.col(period_col) == latest_period)

    champion = store.registry().load(model_name, stage=PRODUCTION)
    existing_run = (
        store.runs.read().filter(F.col("run_id") == run_id).select("tags").first()
    )
    if existing_run is None:
        _, n_skipped = quarantine_invalid_rows(
            df, required_cols, store.set_aside(run_id)
        )
        run = fit_run(
            store, run_id, valid_df.filter(F.col(period_col) < latest_period), spec
        )
        holdout_rmse = (
            OneTree.of(run.tree, spec.features)
            .predict(holdout_df)
            .agg(rmse(spec.label))
            .first()[0]
        )
        tags = {
            f"held_out_{period_col}": str(latest_period),
            **({CHAMPION_VERSION_TAG: str(champion.number)} if champion else {}),
        }
        store.log(
            [
                replace(
                    run,
                    n_skipped=n_skipped,
                    tags=tags,
                    metrics={"held_out_rmse": holdout_rmse},
                )
            ]
        )
    elif champion and champion.run_id == run_id:
        # This run is already in production, so compare it with the version it replaced.
        previous_version_no = existing_run.tags.get(CHAMPION_VERSION_TAG)
        champion = previous_version_no and store.registry().load(
            model_name, int(previous_version_no)
        )

    version = _get_or_register_version(store, model_name, run_id)
    result = _compare(
        champion,
        store.registry().load(model_name, version.version_no),
        holdout_df,
        spec,
    )
    if result.promoted and version.stage == UNSTAGED:
        store.set_stage(model_name, version.version_no, PRODUCTION)
    log.info(
        "Version %d errs by %s, its rival by %s",
        version.version_no,
        result.new_rmse,
        result.old_rmse,
    )
    return result


def _get_or_register_version(store: ModelStore, model_name: str, run_id: str) -> Row:
    """Return the model's earliest version for the run, registering one if none exists."""
    matches_run = (F.col("model_name") == model_name) & (F.col("run_id") == run_id)
    version = store.versions.read().filter(matches_run).orderBy("version_no").first()
    return version or Row(
        version_no=store.register({model_name: run_id})[model_name], stage=UNSTAGED
    )


def _compare(
    champion: ModelVersion | None,
    challenger: ModelVersion,
    holdout_df: DataFrame,
    spec: TreeSpec,
) -> RetrainResult:
    if champion is None:
        scored_df = holdout_df.withColumn("old_prediction", F.lit(None).cast("double"))
    else:
        scored_df = OneTree.of(champion.tree, spec.features).predict(
            holdout_df, "old_prediction"
        )
    scored_df = OneTree.of(challenger.tree, spec.features).predict(
        scored_df, "new_prediction"
    )
    metrics = scored_df.agg(
        rmse(spec.label, "old_prediction"), rmse(spec.label, "new_prediction")
    ).first()
    return RetrainResult(
        challenger.number, challenger.tree.root.row_count, *metrics, scored_df
    )
