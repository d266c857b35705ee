"""Utilities for Spark sessions and for materializing intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hashmark.functions.columns import to_ddl
from hashmark.sources.filesystem import delete_owned_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up unreferenced checkpoints; streaming creates new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site for every column makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_paths_to_clean_up: ContextVar[list[str] | None] = ContextVar(
    "copies_to_release", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("hashmark")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="hashmark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a scratch directory and read it back.

    This has more startup overhead than ``checkpoint_df``, but large results are much faster to read.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    if (scratch_paths := _paths_to_clean_up.get()) is not None:
        scratch_paths.append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created with ``stored`` inside the block.

    Write any results before exiting: a DataFrame used after the block may still depend on the deleted files.
    """
    scratch_paths = []
    token = _paths_to_clean_up.set(scratch_paths)
    try:
        yield
    finally:
        _paths_to_clean_up.reset(token)
        for path in scratch_paths:
            delete_owned_folder(spark, path)


def materialize_with_cleanup(
    spark: SparkSession, step: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``step``, materialize its result with ``stored``, and delete its intermediate scratch directories."""
    outer_paths = _paths_to_clean_up.get()
    with releasing_scratch(spark):
        result_df = stored(step())
        result_path = _paths_to_clean_up.get().pop()
    if outer_paths is not None:
        outer_paths.append(result_path)
    return result_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a small collection of tuples.

    The rows are converted through Arrow, so Spark has size statistics and needs no Python worker to read them.
    """
    schema = StructType.fromDDL(to_ddl(column_types))
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool so the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
