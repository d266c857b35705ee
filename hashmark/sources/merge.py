"""Upserts for batches that contain late-arriving, duplicate and corrected records."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.grouping import get_latest_rows
from hashmark.session import create_local_df
from hashmark.sources.catalog import Warehouse
from hashmark.sources.layout import partition_filter
from hashmark.sources.tables import AppendTable


def merge_latest(
    warehouse: Warehouse,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: str,
    partition_by: str,
) -> None:
    """Upsert ``batch`` into ``table`` by rewriting the affected partitions.

    A row's partition must be determined by its keys. The latest row per key is kept, so the merge is idempotent.
    """
    if warehouse.restore(table):
        existing_df = warehouse.read(table)
        if partition_by not in existing_df.columns:
            raise ValueError(
                f"{warehouse.full_name(table)} is not partitioned by {partition_by}"
            )
        if not (
            affected_partitions := [
                value for (value,) in batch.select(partition_by).distinct().collect()
            ]
        ):
            return
        batch = existing_df.filter(
            partition_filter(partition_by, affected_partitions)
        ).unionByName(batch)
    warehouse.replace_partitions(
        table, get_latest_rows(batch, keys, order_by), partition_by
    )


def read_or_empty(
    warehouse: Warehouse, table: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read ``columns`` from ``table``, or return an empty DataFrame if the table does not exist yet."""
    if not warehouse.restore(table):
        return create_local_df(warehouse.spark, [], columns)
    return warehouse.read(table).select(*columns)


class LatestRecordsTable:
    """A catalog table holding the latest record per key. Records with a null key are routed to ``rejects``.

    Each range of ``stripe`` consecutive values of the first key, an integer, maps to one partition. IDs increase
    over time, so a batch of recent records affects few partitions regardless of table size.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        order_by: str,
        stripe: int = 65_536,
        n_partitions: int = 1_024,
    ):
        self.warehouse = warehouse
        self.table = table
        self.columns = columns
        self.keys = keys
        self.newest_by = order_by
        self.rejects = AppendTable(
            warehouse.spark, f"{warehouse.files(table).root}/_rejects", columns
        )
        # The column name encodes the partitioning scheme, so merging with a different scheme fails.
        self._partition_by = f"stripes_of_{stripe}_in_{n_partitions}"
        self._partition = F.expr(f"pmod({keys[0]} div {stripe}, {n_partitions})").alias(
            self._partition_by
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one batch. Replaying it with the same ``batch_id``, e.g. after a restart, is idempotent."""
        has_key = reduce(operator.and_, (F.col(key).isNotNull() for key in self.keys))
        self.rejects.append(batch.filter(~has_key), batch_id)
        valid_df = batch.filter(has_key).select(*self.columns, self._partition)
        merge_latest(
            self.warehouse,
            self.table,
            valid_df,
            self.keys,
            self.newest_by,
            self._partition_by,
        )

    def read(self) -> DataFrame:
        return read_or_empty(self.warehouse, self.table, self.columns)
