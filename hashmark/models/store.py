"""The model store: a directory containing the run log, saved models and the version registry."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.models.pipeline import TreeSpec, build_pipeline_from_tree, load_pipeline
from hashmark.models.registry import (
    ARCHIVED,
    PRODUCTION,
    RUN_COLUMNS,
    STAGES,
    UNSTAGED,
    VERSION_COLUMNS,
    VERSION_KEY,
    Registry,
)
from hashmark.models.tree import Tree
from hashmark.operators.running import with_row_number
from hashmark.session import create_local_df
from hashmark.sources.filesystem import qualify_path
from hashmark.sources.tables import AppendTable, SnapshotTable

LOGGED_RUN_COLUMNS = {
    **RUN_COLUMNS,
    "features": "array<string>",
    "label": "string",
    "max_bins": "int",
    "n_rows": "bigint",
    "n_skipped": "bigint",
    "label_total": "double",
    "n_leaves": "int",
    "rmse": "double",
    "model_path": "string",
    "tags": "map<string, string>",
    "metrics": "map<string, double>",
}
# Versions whose RMSE matches to this many decimal places are treated as tied.
RMSE_DECIMALS = 6


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the store's timestamp columns."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A completed training run. Its tree is logged, so it can be served with or without a ``model_path``."""

    spec: TreeSpec
    tree: Tree
    started_at: datetime
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    n_skipped: int | None = None
    model_path: str | None = None
    tags: Mapping[str, str] = field(default_factory=dict)
    metrics: Mapping[str, float] = field(default_factory=dict)

    @property
    def n_rows(self) -> int:
        return self.tree.root.row_count

    @property
    def label_total(self) -> float:
        """The sum of the training labels, which is the number of wins for 0/1 labels."""
        return self.tree.root.prediction * self.n_rows

    def record(self) -> tuple:
        """Return the run as a row matching ``LOGGED_RUN_COLUMNS``, where ``rmse`` is the training RMSE."""
        return (
            self.run_id,
            self.started_at,
            self.spec.max_depth,
            self.tree.records(),
            list(self.spec.features),
            self.spec.label,
            self.spec.max_bins,
            self.n_rows,
            self.n_skipped,
            self.label_total,
            len(self.tree.leaves),
            self.tree.training_rmse(),
            self.model_path,
            list(self.tags.items()),
            list(self.metrics.items()),
        )


class ModelStore:
    """Stores runs and versions. Runs are append-only; each version update is one atomic write by a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        # Runs record their pipeline path, which must resolve from any working directory.
        self.root = qualify_path(spark, root)
        self.pipelines_root = f"{self.root}/pipelines"
        self.runs = AppendTable(spark, f"{self.root}/runs", LOGGED_RUN_COLUMNS)
        self.versions = SnapshotTable(spark, f"{self.root}/versions", VERSION_COLUMNS)

    def registry(self) -> Registry:
        """Return a snapshot of the current versions and runs."""
        return Registry(self.versions.read(), self.runs.read())

    def set_aside(self, run_id: str) -> SnapshotTable:
        """Return the quarantine table for a run's invalid rows."""
        return SnapshotTable(self.spark, f"{self.root}/set_aside/{run_id}")

    def start_from(
        self, versions: DataFrame, runs: DataFrame | None = None
    ) -> "ModelStore":
        """Seed the store from another registry. Tables that are already populated are left unchanged."""
        if runs is not None:
            empty_df = create_local_df(self.spark, [], LOGGED_RUN_COLUMNS)
            self.runs.append(
                empty_df.unionByName(runs, allowMissingColumns=True), number=0
            )
        self.versions.replace(versions.select(*VERSION_COLUMNS), number=0)
        return self

    def log(self, runs: Sequence[Run]) -> None:
        """Atomically append completed runs to the log."""
        runs_df = create_local_df(
            self.spark, [run.record() for run in runs], LOGGED_RUN_COLUMNS
        )
        self.runs.append(runs_df.coalesce(1))

    def register(self, runs_by_model: Mapping[str, str]) -> dict[str, int]:
        """Register each run as a new version of its model, and return the version numbers by model name."""
        version_numbers = {}

        def with_new_versions(versions: DataFrame) -> DataFrame:
            model_versions = versions.filter(F.col("model_name").isin(*runs_by_model))
            max_versions = dict(
                model_versions.groupBy("model_name").max("version_no").collect()
            )
            version_numbers.update(
                {name: max_versions.get(name, 0) + 1 for name in runs_by_model}
            )
            new_rows = [
                (name, version_numbers[name], run_id, UNSTAGED, utc_now())
                for name, run_id in runs_by_model.items()
            ]
            return versions.unionByName(
                create_local_df(self.spark, new_rows, VERSION_COLUMNS)
            )

        self.versions.update(with_new_versions)
        return version_numbers

    def adopt_versions(self, source_df: DataFrame) -> None:
        """Import versions from another registry, preserving their numbers. Existing versions are not overwritten."""
        self.versions.update(
            lambda target_df: target_df.unionByName(
                source_df.join(target_df, list(VERSION_KEY), "anti").select(
                    *VERSION_COLUMNS
                )
            )
        )

    def publish_runs(self, model_name: str) -> None:
        """Register every unregistered run as a new version of ``model_name``, oldest first."""

        def with_new_versions(versions: DataFrame) -> DataFrame:
            max_version = (
                versions.filter(F.col("model_name") == model_name)
                .agg(F.max("version_no"))
                .first()[0]
            )
            unregistered_runs = (
                self.runs.read()
                .select("run_id", "started_at")
                .join(versions, "run_id", "anti")
            )
            new_versions = with_row_number(
                unregistered_runs, ["started_at", "run_id"], name="position"
            ).select(
                F.lit(model_name).alias("model_name"),
                (F.col("position") + (max_version or 0)).alias("version_no"),
                "run_id",
                F.lit(UNSTAGED).alias("stage"),
                F.lit(utc_now().isoformat())
                .cast("timestamp_ntz")
                .alias("registered_at"),
            )
            return versions.unionByName(new_versions)

        self.versions.update(with_new_versions)

    def set_stage(self, model_name: str, version_no: int, stage: str) -> None:
        """Transition a version to a stage. Promoting it to production archives the previous production version."""
        if stage not in STAGES:
            raise ValueError(f"{stage!r} is not one of {STAGES}")
        matches_model = F.col("model_name") == model_name
        is_target = matches_model & (F.col("version_no") == version_no)
        should_archive = (
            matches_model & (F.col("stage") == PRODUCTION) & F.lit(stage == PRODUCTION)
        )

        def apply_transition(versions: DataFrame) -> DataFrame:
            if versions.filter(is_target).isEmpty():
                raise LookupError(f"Model {model_name!r} has no version {version_no}")
            new_stage = (
                F.when(is_target, stage)
                .when(should_archive, ARCHIVED)
                .otherwise(F.col("stage"))
            )
            return versions.withColumn("stage", new_stage)

        self.versions.update(apply_transition)

    def promote_best(self, metrics_df: DataFrame) -> None:
        """Promote each model's version with the lowest ``rmse`` to production, breaking ties by newest version.

        The model's other production versions are archived. Models with no RMSE values are left unchanged.
        """
        rank_key = F.struct(
            (-F.round("rmse", RMSE_DECIMALS)).alias("fit"), "version_no"
        )
        best_versions = (
            metrics_df.filter(F.col("rmse").isNotNull())
            .groupBy("model_name")
            .agg(F.max(rank_key).version_no.alias("_best"))
        )
        new_stage = (
            F.when(F.col("version_no") == F.col("_best"), PRODUCTION)
            .when(F.col("_best").isNotNull() & (F.col("stage") == PRODUCTION), ARCHIVED)
            .otherwise(F.col("stage"))
        )
        self.versions.update(
            lambda versions: versions.join(best_versions, "model_name", "left")
            .withColumn("stage", new_stage)
            .select(*VERSION_COLUMNS)
        )

    def load_pipeline(
        self, model_name: str, version_no: int, features: Sequence[str] = ()
    ) -> PipelineModel:
        """Load a version's saved MLlib pipeline, which takes the raw feature columns.

        A run imported from another registry has only its logged nodes, so rebuilding it requires ordered ``features``.
        """
        version = self.registry().load(model_name, version_no)
        if version is None or not (version.model_path or features):
            raise LookupError(
                f"Version {version_no} of {model_name!r} has no saved pipeline"
            )
        if version.model_path is None:
            return build_pipeline_from_tree(self.spark, version.tree, features)
        return load_pipeline(version.model_path)
