"""Streaming jobs for scoring requests, which may be redelivered any number of times and arbitrarily late.

A watermark would evict request IDs, so all of them stay in state. State is stored in RocksDB on executor disks, at a
few dozen bytes per request. Its partition count is the session's shuffle partition count when a job first starts.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hashmark.functions.columns import to_ddl
from hashmark.models.registry import PRODUCTION, VERSION_KEY, Registry
from hashmark.models.scoring import Scorer
from hashmark.models.store import ModelStore
from hashmark.serving.responses import RESPONSE_COLUMNS, build_responses
from hashmark.session import cached
from hashmark.sources.catalog import Warehouse
from hashmark.sources.merge import merge_latest, read_or_empty
from hashmark.sources.tables import AppendTable
from hashmark.streaming.job import ROCKSDB_STATE_CONF, StreamJob, TableJob

TRAFFIC_KEY = {
    "hour_start": "timestamp_ntz",
    "model_name": "string",
    "version_no": "bigint",
}
TRAFFIC_COUNTS = {
    "n_deliveries": "bigint",
    "n_requests": "bigint",
    "payload_bytes": "bigint",
}


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    return requests_df.dropDuplicates(["request_id"])


class RequestScoring(StreamJob):
    """Scores each request once with the requested model version, using the registry as of job startup.

    Runs as a single streaming query into Spark's file sink, whose metadata log ensures that readers of the
    ``responses`` directory only see committed batches. No Python code runs per batch.
    """

    settings = ROCKSDB_STATE_CONF

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry: Registry,
        features: Sequence[str],
    ):
        super().__init__(spark, root)
        self.scorer = registry.forest_by_version(features)
        self.responses = f"{self.root}/responses"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return build_responses(deduplicate_requests(stream_df), self.scorer)

    def with_sink(self, writer: DataStreamWriter, clean_up: bool) -> DataStreamWriter:
        return writer.format("parquet").option("path", self.responses)

    def result(self) -> DataFrame:
        return self.spark.read.schema(
            to_ddl({"request_id": "bigint", **RESPONSE_COLUMNS})
        ).parquet(self.responses)


class LiveScoring(TableJob):
    """Scores each request once, checking the model store for changes before every batch.

    New versions and promotions take effect without a restart. The first response to a request is final.
    """

    settings = ROCKSDB_STATE_CONF
    # Request and model columns that are passed through to each response.
    context: Mapping[str, str]

    def __init__(
        self, spark: SparkSession, root: str, store: ModelStore, features: Sequence[str]
    ):
        super().__init__(spark, root)
        self.store = store
        self.features = features
        self.responses = AppendTable(
            spark, f"{self.root}/responses", {**self.context, **RESPONSE_COLUMNS}
        )
        self._scorer = None
        self._loaded_from = None

    @abstractmethod
    def scorer_of(self, registry: Registry) -> Scorer:
        """Build a scorer from the trees in ``registry`` that should serve requests."""

    def current_scorer(self) -> Scorer:
        if (version_dirs := self.store.versions.folders()) != self._loaded_from:
            self._scorer, self._loaded_from = (
                self.scorer_of(self.store.registry()),
                version_dirs,
            )
        return self._scorer

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_requests(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.responses.commits():
            # The responses are already committed, but Spark only saves deduplication state when the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.responses.append(
                build_responses(batch_df, self.current_scorer(), list(self.context)),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.responses.read()


class VersionScoring(LiveScoring):
    """Scores with the requested model version and includes the model name and version in the response."""

    context = {"request_id": "bigint", "model_name": "string", "version_no": "bigint"}

    def scorer_of(self, registry: Registry) -> Scorer:
        return registry.forest_by_version(self.features)


class ProductionScoring(LiveScoring):
    """Scores each request with the production version of the requested model.

    A request is never split across versions, and every response records the version that served it.
    """

    context = {
        "request_id": "bigint",
        "model_name": "string",
        "served_version": "bigint",
    }

    def scorer_of(self, registry: Registry) -> Scorer:
        production_df = registry.highest_versions(PRODUCTION).withColumnRenamed(
            "version_no", "served_version"
        )
        return registry.forest(production_df, ["model_name"], self.features)


class RequestTraffic(TableJob):
    """Counts deliveries, distinct requests and payload bytes per clock hour and model version, partitioned by day.

    Spark keeps the running counts in state, and each batch upserts those that changed. Counts only increase,
    so the highest count identifies the latest record.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_CONF

    def __init__(self, root: str, warehouse: Warehouse, table: str = "request_traffic"):
        super().__init__(warehouse.spark, root)
        self.warehouse = warehouse
        self.table = table

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Avoid date_trunc: it converts through the session time zone, which skips an hour when DST starts.
        midnight = F.col("received_at").cast("date").cast("timestamp_ntz")
        hour_start = midnight + F.make_dt_interval(hours=F.hour("received_at"))
        n_bytes = F.coalesce(F.octet_length("payload"), F.lit(0))
        deliveries_df = stream_df.select(
            "request_id",
            hour_start.alias("hour_start"),
            *VERSION_KEY,
            n_bytes.alias("size"),
        )
        increments_df = deliveries_df.selectExpr(*TRAFFIC_KEY, "1", "0", "0").union(
            deduplicate_requests(deliveries_df).selectExpr(
                *TRAFFIC_KEY, "0", "1", "size"
            )
        )
        grouped = increments_df.toDF(*TRAFFIC_KEY, *TRAFFIC_COUNTS).groupBy(
            *TRAFFIC_KEY
        )
        return grouped.agg(*(F.sum(name).alias(name) for name in TRAFFIC_COUNTS))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn("day", F.col("hour_start").cast("date"))
        ) as updates_df:
            merge_latest(
                self.warehouse,
                self.table,
                updates_df,
                list(TRAFFIC_KEY),
                "n_deliveries",
                "day",
            )

    def remove_superseded(self) -> None:
        self.warehouse.remove_superseded(self.table)

    def result(self) -> DataFrame:
        return read_or_empty(self.warehouse, self.table, TRAFFIC_KEY | TRAFFIC_COUNTS)
