"""Streaming ingestion jobs that load incoming files and upsert corrected reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hashmark.session import create_local_df
from hashmark.sources.lines import Inbox
from hashmark.sources.merge import LatestRecordsTable
from hashmark.sources.quarantine import QUARANTINE_COLUMNS, good_and_bad
from hashmark.sources.tables import AppendTable
from hashmark.streaming.job import FILES_PER_BATCH, TableJob, rate_limited_reader

HIDDEN_FILE_POLL_SECONDS = 60
CLAIM_COLUMNS = {"number": "bigint", "name": "string"}


class ValidatingSink:
    """Writes CSV lines that match the ``columns`` schema to ``rows`` and the rest to ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str, columns: Mapping[str, str]):
        self.columns = columns
        self.rows = AppendTable(
            spark, f"{root}/rows", {"file_name": "string", **columns}
        )
        self.quarantine = AppendTable(spark, f"{root}/quarantine", QUARANTINE_COLUMNS)

    def append(self, lines_df: DataFrame, number: int) -> None:
        with good_and_bad(lines_df, self.columns) as (valid_df, invalid_df):
            self.rows.append(valid_df, number)
            self.quarantine.append(invalid_df, number)


class FileIngest(TableJob):
    """Ingests inbox files, appending lines that match the ``columns`` schema and quarantining the rest.

    Spark's file source ignores file names that start with a dot or an underscore, so the job polls for
    those every minute and at the end of a run. It records a claim on hidden files before loading them,
    so each is ingested exactly once even if the job is interrupted.
    """

    def __init__(
        self, spark: SparkSession, root: str, columns: Mapping[str, str], inbox: Inbox
    ):
        super().__init__(spark, root)
        self.inbox = inbox
        self._visible = ValidatingSink(spark, self.root, columns)
        self._hidden = ValidatingSink(spark, f"{self.root}/hidden", columns)
        self._claims = AppendTable(spark, f"{self.root}/hidden/claims", CLAIM_COLUMNS)

    def lines(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Return the input stream for this job."""
        return self.inbox.visible_lines(
            rate_limited_reader(self.spark, files_per_batch)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._visible.append(batch_df, batch_id)

    def take_hidden_files(self) -> None:
        """Finish loading any interrupted claim, then claim and load new hidden files."""
        claim_commits = self._claims.commits()
        for claim_id in claim_commits.keys() - self._hidden.quarantine.commits().keys():
            file_names = [
                claim.name
                for claim in self._claims.read()
                .filter(f"number = {claim_id}")
                .collect()
            ]
            self._hidden.append(
                self.inbox.hidden_lines(self.spark, file_names), claim_id
            )
        if not (hidden_files := self.inbox.hidden_names(self.spark)):
            return
        candidates_df = create_local_df(
            self.spark,
            [(len(claim_commits), name) for name in hidden_files],
            CLAIM_COLUMNS,
        )
        if (
            new_claims := candidates_df.join(self._claims.read(), "name", "left_anti")
            .select(*CLAIM_COLUMNS)
            .collect()
        ):
            self._claims.append(
                create_local_df(self.spark, new_claims, CLAIM_COLUMNS).coalesce(1),
                len(claim_commits),
            )
            self._hidden.append(
                self.inbox.hidden_lines(
                    self.spark, [claim.name for claim in new_claims]
                ),
                len(claim_commits),
            )

    def result(self) -> DataFrame:
        return self._visible.rows.read().union(self._hidden.rows.read())

    def quarantined(self) -> DataFrame:
        return self._visible.quarantine.read().union(self._hidden.quarantine.read())

    def _wait_for(self, query: StreamingQuery) -> None:
        try:
            while not query.awaitTermination(HIDDEN_FILE_POLL_SECONDS):
                self.take_hidden_files()
        finally:
            query.stop()
        self.take_hidden_files()


class Upsert(TableJob):
    """Upserts each micro-batch into ``reports``. All state lives in the table, not on the executors."""

    def __init__(self, spark: SparkSession, root: str, reports: LatestRecordsTable):
        super().__init__(spark, root)
        self.reports = reports

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.reports.merge(batch_df, batch_id)

    def remove_superseded(self) -> None:
        self.reports.warehouse.remove_superseded(self.reports.table)

    def result(self) -> DataFrame:
        return self.reports.read()
