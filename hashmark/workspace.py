"""Input and output locations for the football jobs."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hashmark.football import TABLES
from hashmark.functions.columns import to_ddl
from hashmark.models.registry import RUN_COLUMNS, VERSION_COLUMNS, Registry
from hashmark.models.store import ModelStore
from hashmark.session import new_scratch_path
from hashmark.sources.catalog import Warehouse
from hashmark.sources.files import select_and_cast
from hashmark.sources.filesystem import escape_glob

DATABASE = "football"


class Workspace:
    """A root directory for all persisted job data: catalog tables, models and streaming state.

    With ``clean_up``, a streaming job deletes data that it wrote earlier in the same run and has since replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = DATABASE,
        clean_up: bool = False,
    ):
        self.spark = spark
        self.clean_up = clean_up
        self.root = root.rstrip("/")
        self.warehouse = Warehouse(spark, database, f"{self.root}/tables")
        self.models = ModelStore(spark, f"{self.root}/models")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace for temporary results in the shared scratch directory."""
        return cls(
            spark,
            new_scratch_path(spark, "workspace"),
            f"{DATABASE}_{uuid.uuid4().hex}",
        )

    def folder(self, job_name: str) -> str:
        """Return the directory for a job that manages its own tables and checkpoints, such as a streaming job."""
        return f"{self.root}/jobs/{job_name}"


# Job input: either a workspace or a directory that stores each table as ``<name>.parquet``.
type Source = Workspace | str


def read_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read one of the football ``TABLES`` with its canonical schema, regardless of how it was loaded."""
    if isinstance(source, Workspace):
        return select_and_cast(
            source.warehouse.read_stored(table_name), TABLES[table_name]
        )
    return _read_parquet(spark, source, table_name, TABLES[table_name])


def read_versions(spark: SparkSession, source: Source) -> DataFrame:
    if isinstance(source, Workspace):
        return source.models.versions.read()
    return _read_parquet(spark, source, "model_versions", VERSION_COLUMNS)


def read_runs(spark: SparkSession, source: Source) -> DataFrame:
    if isinstance(source, Workspace):
        return source.models.runs.read()
    return _read_parquet(spark, source, "model_runs", RUN_COLUMNS)


def read_registry(spark: SparkSession, source: Source) -> Registry:
    return Registry(read_versions(spark, source), read_runs(spark, source))


def resolve_destination(
    spark: SparkSession, source: Source, destination: Workspace | None
) -> Workspace:
    """Return the output workspace: ``destination`` if given, else the source workspace, else a scratch workspace.

    A directory of source tables is never written to.
    """
    return destination or (
        source if isinstance(source, Workspace) else Workspace.scratch(spark)
    )


def _read_parquet(
    spark: SparkSession, data_dir: str, table_name: str, columns: Mapping[str, str]
) -> DataFrame:
    return spark.read.schema(to_ddl(columns)).parquet(
        escape_glob(f"{data_dir}/{table_name}.parquet")
    )
