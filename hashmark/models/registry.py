"""Model registry lookups over a table of model versions that references a table of runs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.models.scoring import Forest
from hashmark.models.tree import NODES_TYPE, Tree

VERSION_COLUMNS = {
    "model_name": "string",
    "version_no": "bigint",
    "run_id": "string",
    "stage": "string",
    "registered_at": "timestamp_ntz",
}
RUN_COLUMNS = {
    "run_id": "string",
    "started_at": "timestamp_ntz",
    "max_depth": "int",
    "nodes": NODES_TYPE,
}
VERSION_KEY = ("model_name", "version_no")

# Lifecycle stages of a model version.
UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGES = (UNSTAGED, STAGING, PRODUCTION, ARCHIVED)


@dataclass(frozen=True)
class ModelVersion:
    """A registered model version. ``model_path`` locates the MLlib pipeline, if the run saved one."""

    name: str
    number: int
    run_id: str
    tree: Tree
    model_path: str | None


@dataclass(frozen=True)
class Registry:
    """A read-only view of versions and runs."""

    versions: DataFrame
    runs: DataFrame

    def load(
        self, model_name: str, version_no: int | None = None, stage: str | None = None
    ) -> ModelVersion | None:
        """Load the model's latest version, optionally filtered by version number and stage.

        Returns None if no version matches or its run is missing.
        """
        matches = self.versions.filter(F.col("model_name") == model_name)
        if version_no is not None:
            matches = matches.filter(F.col("version_no") == version_no)
        if stage is not None:
            matches = matches.filter(F.col("stage") == stage)
        version = matches.orderBy(F.desc("version_no")).first()
        run = version and self.runs.filter(F.col("run_id") == version.run_id).first()
        if run is None:
            return None
        record = run.asDict(recursive=True)
        tree = Tree.from_records(record["nodes"])
        return ModelVersion(
            model_name, version.version_no, run.run_id, tree, record.get("model_path")
        )

    def registered_runs(self) -> DataFrame:
        """Return the runs referenced by at least one version."""
        return self.runs.join(self.versions, "run_id", "left_semi")

    def highest_versions(self, stage: str | None = None) -> DataFrame:
        """Return each model's highest ``version_no`` and its ``run_id``, optionally within one stage."""
        versions = (
            self.versions
            if stage is None
            else self.versions.filter(F.col("stage") == stage)
        )
        return versions.groupBy("model_name").agg(
            F.max("version_no").alias("version_no"),
            F.max_by("run_id", "version_no").alias("run_id"),
        )

    def forest(
        self, versions: DataFrame, join_keys: Sequence[str], features: Sequence[str]
    ) -> Forest:
        """Build a forest from ``versions``, keyed by ``join_keys``. Versions without a run are excluded."""
        trees_df = versions.join(
            self.runs.select("run_id", "max_depth", "nodes"), "run_id"
        )
        return Forest.stored(trees_df.drop("run_id"), join_keys, features)

    def forest_by_version(self, features: Sequence[str]) -> Forest:
        """Build a forest of all versions, keyed by ``model_name`` and ``version_no``."""
        return self.forest(
            self.versions.select(*VERSION_KEY, "run_id"), VERSION_KEY, features
        )
