"""Table partitioning and bucketing."""

import json
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hashmark.functions.columns import column, quoted
from hashmark.sources.filesystem import create_file, list_names, read_small_file

# Spark's placeholder for null in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DEFINITION_FILE = "_table.json"


@dataclass(frozen=True)
class TableLayout:
    """A layout with one partition per ``partition_by`` value, including null, and optional hash bucketing.

    Two tables with the same number of buckets join on their ``bucket_by`` columns without a shuffle.
    """

    partition_by: str
    bucket_by: str | None = None
    n_buckets: int = 1

    def bucket(self) -> Column:
        """Return the bucket ID that Spark assigns to each row."""
        return (
            F.pmod(F.hash(column(self.bucket_by)), F.lit(self.n_buckets))
            if self.bucket_by
            else F.lit(0)
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition and bucket. AQE splits large partitions across multiple tasks."""
        bucketed = df.withColumn("_bucket", self.bucket())
        return bucketed.hint("rebalance", column(self.partition_by), "_bucket").drop(
            "_bucket"
        )

    def checked(self, df: DataFrame) -> DataFrame:
        """Add a check that fails on empty-string partition values, which would be read back as null."""
        value = column(self.partition_by)
        if not isinstance(df.select(value).schema[0].dataType, StringType):
            return df
        error = F.raise_error(
            F.lit(f"Empty text cannot name a partition of {self.partition_by}")
        )
        return df.withColumn(
            self.partition_by, F.when(value == "", error).otherwise(value)
        )

    def clauses(self) -> str:
        """Return the partitioning and bucketing clauses for a CREATE TABLE statement."""
        partition_clause = f"PARTITIONED BY ({quoted(self.partition_by)})"
        if not self.bucket_by:
            return partition_clause
        key = quoted(self.bucket_by)
        return f"{partition_clause} CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.n_buckets} BUCKETS"


def save_definition(
    spark: SparkSession, folder: str, schema: StructType, layout: TableLayout
) -> None:
    """Keep beside the files what they cannot tell a new catalog: the partition column's type, and the buckets."""
    definition = {"schema": schema.jsonValue(), "layout": asdict(layout)}
    create_file(spark, f"{folder}/{DEFINITION_FILE}", json.dumps(definition))


def load_definition(
    spark: SparkSession, folder: str
) -> tuple[StructType, TableLayout] | None:
    """Return the schema and layout written by ``save_definition``, or None for an unpartitioned folder."""
    if (text := read_small_file(spark, f"{folder}/{DEFINITION_FILE}")) is None:
        return None
    definition = json.loads(text)
    return StructType.fromJson(definition["schema"]), TableLayout(
        **definition["layout"]
    )


def partition_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the partition paths of a single write, keyed by ``<column>=<value>``."""
    return {
        name: f"{folder}/{name}" for name in list_names(spark, folder) if "=" in name
    }


def parse_partition_value(name: str) -> str | None:
    value = name.partition("=")[2]
    return None if value == NULL_PARTITION else unquote(value)


def partition_filter(name: str, values: list) -> Column:
    """Build a null-safe IN predicate that Spark can use for partition pruning in the catalog."""
    in_values = column(name).isin([value for value in values if value is not None])
    return in_values | column(name).isNull() if None in values else in_values
