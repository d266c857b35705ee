"""Monitor feature drift between incoming requests and the models' training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.operators.histograms import (
    BASELINE_COLUMNS,
    compute_baseline_bins,
    count_in_bins,
    compute_psi,
)
from hashmark.serving.decoding import decode_rows, parse_payloads
from hashmark.session import cached
from hashmark.sources.tables import SnapshotTable
from hashmark.streaming.job import ROCKSDB_STATE_CONF, SummaryJob
from hashmark.streaming.requests import deduplicate_requests

DRIFT_COLUMNS = {
    "day": "date",
    "feature": "string",
    "n_values": "bigint",
    "n_outside": "bigint",
    "psi": "double",
}


class DailyDrift(SummaryJob):
    """Compute the daily population stability index (PSI) of each request feature against a baseline.

    Each request is counted once, on the day it was received, even if delivered late or repeatedly. Invalid payloads
    are skipped. The state store holds the request IDs plus one count per day, feature and bin.
    """

    settings = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, root: str, features: Sequence[str]):
        super().__init__(spark, root)
        self.features = features
        self.baseline = SnapshotTable(spark, f"{self.root}/baseline", BASELINE_COLUMNS)
        self.drift = SnapshotTable(spark, f"{self.root}/drift", DRIFT_COLUMNS)

    def fix_baseline(self, df: DataFrame, n_bins: int) -> bool:
        """Initialize the baseline from ``df`` if there is none, and return whether one now exists.

        The baseline is immutable once set, because the accumulated counts depend on its bins. If no feature
        in ``df`` varies, no baseline is created and the job must wait for more data.
        """
        if (
            not self.baseline.commits()
            and not (bins := compute_baseline_bins(df, self.features, n_bins)).isEmpty()
        ):
            self.baseline.replace(bins)
        return bool(self.baseline.commits())

    def transform(self, stream: DataFrame) -> DataFrame:
        if not self.baseline.commits():
            raise ValueError(f"The job in {self.root} has no baseline yet")
        requests = stream.select(
            "request_id", F.col("received_at").cast("date").alias("day"), "payload"
        )
        rows = decode_rows(
            parse_payloads(deduplicate_requests(requests), self.features),
            self.features,
            keep=["day"],
        )
        return count_in_bins(rows, self.baseline.read(), self.features, ["day"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as counts:
            self.drift.replace(compute_psi(counts, self.baseline.read(), ["day"]))

    def result(self) -> DataFrame:
        return self.drift.read()
