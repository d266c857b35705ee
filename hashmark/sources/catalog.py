"""Manage external tables and their partitions in the session catalog.

Overwriting a table or some of its partitions writes to a new directory and then updates the catalog location.
A failed write therefore changes nothing, other partitions are unaffected, and the input may read from the target table.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.functions.columns import column, quoted, sql_text
from hashmark.functions.file_names import IDENTIFIER
from hashmark.sources.filesystem import (
    create_marker,
    list_names,
    qualify_path,
    delete_owned_folder,
)
from hashmark.sources.layout import (
    TableLayout,
    partition_folders,
    parse_partition_value,
    save_definition,
    load_definition,
)
from hashmark.sources.tables import AppendTable, SnapshotTable

PARTITIONS_PER_STATEMENT = 100


class Warehouse:
    """A catalog database and the root directory for its tables' data files.

    All tables are external, so dropping or overwriting one never deletes files.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        root: str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.database = _validate_identifier(database)
        self.root = qualify_path(spark, root)
        self.file_format = file_format
        self._own_writes: dict[str, set[str]] = defaultdict(set)
        # Tables whose catalog entry may be stale because an update was interrupted.
        self._changing: set[str] = set()
        # Listing cache: table location -> (number of reloads listed, latest directory per reloaded partition).
        self._listed: dict[str, tuple[int, dict[str, str]]] = {}

    def create_database(self) -> None:
        """Create the database if it does not exist."""
        # Dropping a database deletes its location, so keep that separate from the table data.
        statement = (
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION :home"
        )
        self.spark.sql(statement, {"home": f"{self.root}/managed.db"})

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{quoted(self.database)}.{quoted(_validate_identifier(table))}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def read(self, table: str) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.full_name(table))

    def read_stored(self, table: str) -> DataFrame:
        """Read the table, even if it is not yet registered in the catalog."""
        return (
            self.read(table)
            if self.layout(table) and self.restore(table)
            else self.files(table).read()
        )

    def files(self, table: str) -> SnapshotTable:
        """Return the snapshots written by full overwrites of the table."""
        folder = f"{self.root}/{_validate_identifier(table).lower()}"
        return SnapshotTable(self.spark, folder, file_format=self.file_format)

    def broken_lines(self, table: str) -> SnapshotTable:
        """Return the malformed lines quarantined by the table's latest JSON Lines load."""
        columns = {"file_name": "string", "line_text": "string"}
        return SnapshotTable(
            self.spark, f"{self.files(table).root}/_broken_lines", columns
        )

    def layout(self, table: str) -> TableLayout | None:
        """Return the stored table's partition layout, or None if it is unpartitioned or has no files."""
        definition = (location := self._location(table)) and load_definition(
            self.spark, location
        )
        return definition[1] if definition else None

    def partitions(self, table: str) -> list[str]:
        """List the partitions registered in the catalog, as ``<column>=<value>``."""
        return [
            name
            for (name,) in self.spark.sql(
                f"SHOW PARTITIONS {self.full_name(table)}"
            ).collect()
        ]

    def live_folders(self, table: str) -> dict[str, str]:
        """Map each partition to its current directory. An unpartitioned table has one entry, keyed by an empty string."""
        if (location := self._location(table)) is None:
            return {}
        return (
            self._partition_folders(location)
            if load_definition(self.spark, location)
            else {"": location}
        )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        layout: TableLayout | None = None,
        arrange: bool = True,
    ) -> DataFrame:
        """Overwrite the table's data and schema with ``rows`` and return the updated table.

        If ``arrange`` is false, the rows are written without repartitioning.
        """
        self._changing.add(table)
        output_df = layout.arranged(rows) if layout and arrange else rows
        location = self.files(table).replace(
            output_df, save=partial(self._save, table, layout)
        )
        self.register(table, location, rows.schema)
        return self.read(table)

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str,
        arrange: bool = True,
        even_if_empty: Iterable[str] = (),
    ) -> DataFrame:
        """Overwrite or add each partition present in ``rows`` and return the updated table.

        The first load creates the table; later loads must match its schema. Catalog updates are atomic per
        partition: after an interruption each is entirely old or entirely new, and a rerun completes the load.
        If ``arrange`` is false, the rows are written without repartitioning. Partitions in ``even_if_empty``,
        named as in ``partitions``, are overwritten even if the input has no rows for them.
        """
        if not self.restore(table):
            return self.replace(table, rows, TableLayout(partition_by))
        layout = self.layout(table)
        if layout is None or layout.partition_by.lower() != partition_by.lower():
            raise ValueError(
                f"{self.full_name(table)} is not partitioned by {partition_by}"
            )

        def write_partitions(output_df: DataFrame, target_dir: str) -> None:
            self._save(table, layout, output_df, target_dir)
            for name in even_if_empty:
                # Write a marker because object stores have no empty directories.
                create_marker(self.spark, f"{target_dir}/{name}/_replaced")

        rows = self._in_columns_of(table, rows)
        self._changing.add(table)
        folder = self._reloads(self._location(table)).append(
            layout.arranged(rows) if arrange else rows, save=write_partitions
        )
        self._point(table, layout, partition_folders(self.spark, folder))
        self._changing.discard(table)
        return self.read(table)

    def append(
        self, table: str, rows: DataFrame, layout: TableLayout | None = None
    ) -> None:
        """Append rows as new files alongside the existing ones. The first load creates the table with ``layout``."""
        if not self.restore(table):
            self.replace(table, rows, layout)
            return
        rows = self._in_columns_of(table, rows)
        layout = self.layout(table)
        (layout.arranged(layout.checked(rows)) if layout else rows).write.insertInto(
            self.full_name(table)
        )

    def add_columns(self, table: str, columns: StructType) -> None:
        """Add columns to a partitioned table without rewriting files. The new columns are null in existing rows."""
        if not (self.restore(table) and (layout := self.layout(table))):
            raise ValueError(f"{self.full_name(table)} is not a partitioned table")
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in columns
        )
        # An empty write persists the new definition alongside the data, so a fresh catalog can recover it.
        empty_df = self.read(table).limit(0).select("*", *null_cols)
        self._changing.add(table)
        self._reloads(self._location(table)).append(
            empty_df, save=partial(self._save, table, layout)
        )
        self.spark.sql(
            f"ALTER TABLE {self.full_name(table)} ADD COLUMNS ({columns.toNullable().toDDL()})"
        )
        self._changing.discard(table)

    def register(
        self, table: str, location: str | None = None, schema: StructType | None = None
    ) -> None:
        """Register existing files as a table without rewriting them, replacing any previous catalog entry.

        By default, use the table's latest stored files and derive the schema and partitions from them.
        """
        self.create_database()
        if not (location := location or self._location(table)):
            raise FileNotFoundError(f"{self.full_name(table)} has no stored files")
        # The catalog would resolve a relative location against the database directory.
        location = qualify_path(self.spark, location)
        if self.exists(table) or load_definition(self.spark, location):
            self._succeed(table, location, schema)
        else:
            self._create(table, location, schema)
        self._changing.discard(table)

    def restore(self, table: str) -> bool:
        """Register the stored files if the catalog entry is missing or may be stale. Return whether the table exists."""
        if table not in self._changing and self.exists(table):
            return True
        if self._location(table):
            self.register(table)
        return self.exists(table)

    def register_missing(self) -> None:
        """Register stored tables that are missing from the catalog, e.g. in a fresh in-memory catalog."""
        self.create_database()
        for table in list_names(self.spark, self.root):
            if re.fullmatch(IDENTIFIER, table):
                self.restore(table)

    def drop(self, table: str) -> None:
        """Drop the catalog entry if it exists, keeping the data files."""
        if self.exists(table):
            self._require_external(table)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")

    def unused_folders(self, table: str) -> list[str]:
        """List directories left by superseded or incomplete writes, for a retention job. Do not call during a write."""
        snapshot_dirs = self.files(table).written_folders()
        return self._unused(
            table,
            [
                *snapshot_dirs,
                *(
                    reload_dir
                    for snapshot_dir in snapshot_dirs
                    for reload_dir in self._reloads(snapshot_dir).written_folders()
                ),
            ],
        )

    def remove_superseded(self, table: str) -> None:
        """Delete the ``unused_folders`` written by this instance. DataFrames read earlier may fail afterwards."""
        self.restore(table)
        for folder in self._unused(table, self._own_writes[table]):
            delete_owned_folder(self.spark, folder)
            self._own_writes[table].discard(folder)

    def _location(self, table: str) -> str | None:
        return next(iter(self.files(table).folders()), None)

    def _reloads(self, location: str) -> AppendTable:
        """Return the partition overwrites (reloads) of the table at ``location``."""
        return AppendTable(self.spark, f"{location}.reloads")

    def _writes(self, location: str | None) -> list[str]:
        """List the table's committed write directories, oldest first. The last one defines the schema."""
        return [location, *self._reloads(location).folders()] if location else []

    def _partition_folders(self, location: str) -> dict[str, str]:
        """Map each partition to its latest directory.

        A committed reload never gains partitions, so each is listed only once, even in a long-running streaming merge.
        """
        reload_dirs = self._reloads(location).folders()
        n_listed, reloaded_partitions = self._listed.get(location, (0, {}))
        for reload_dir in reload_dirs[n_listed:]:
            reloaded_partitions = reloaded_partitions | partition_folders(
                self.spark, reload_dir
            )
        self._listed[location] = len(reload_dirs), reloaded_partitions
        return partition_folders(self.spark, location) | reloaded_partitions

    def _unused(self, table: str, write_dirs: Iterable[str]) -> list[str]:
        active_dirs = set(self.live_folders(table).values())
        unused_dirs = []
        location = self._location(table)
        referenced_dirs = {
            location,
            *self._writes(location)[-1:],
            *(folder.rpartition("/")[0] for folder in active_dirs),
        }
        for write_dir in write_dirs:
            unused_dirs += (
                set(partition_folders(self.spark, write_dir).values()) - active_dirs
                if write_dir in referenced_dirs
                else [write_dir]
            )
        return sorted(unused_dirs)

    def _in_columns_of(self, table: str, rows: DataFrame) -> DataFrame:
        target_df = self.read(table)
        get_column_types = lambda df: {
            (name.lower(), sql_type) for name, sql_type in df.dtypes
        }
        if mismatched_cols := get_column_types(rows) ^ get_column_types(target_df):
            raise ValueError(
                f"The rows and {self.full_name(table)} differ in the columns {sorted(mismatched_cols)}"
            )
        return rows.select(*(column(name).alias(name) for name in target_df.columns))

    def _save(
        self, table: str, layout: TableLayout | None, rows: DataFrame, folder: str
    ) -> None:
        self._own_writes[table].add(folder)
        if layout is None:
            rows.write.format(self.file_format).save(folder)
            return
        writer = (
            layout.checked(rows)
            .write.format(self.file_format)
            .partitionBy(layout.partition_by)
        )
        if layout.bucket_by:
            # Spark only supports bucketed writes to tables, so create a temporary catalog entry.
            self.create_database()
            temp_table = f"interim_{uuid.uuid4().hex}"
            bucketed_writer = writer.bucketBy(
                layout.n_buckets, layout.bucket_by
            ).sortBy(layout.bucket_by)
            bucketed_writer.saveAsTable(self.full_name(temp_table), path=folder)
            self.drop(temp_table)
        else:
            writer.save(folder)
        save_definition(self.spark, folder, rows.schema, layout)

    def _create(self, table: str, location: str, schema: StructType | None) -> None:
        name = self.full_name(table)
        definitions = (
            load_definition(self.spark, write_dir)
            for write_dir in reversed(self._writes(location))
        )
        if definition := next(filter(None, definitions), None):
            schema, layout = definition
            columns_ddl = schema.toNullable().toDDL()
            provider = self.file_format
            self.spark.sql(
                f"CREATE TABLE {name} ({columns_ddl}) USING {provider} {layout.clauses()} LOCATION :at",
                {"at": location},
            )
            self._point(table, layout, self._partition_folders(location))
            return
        self.spark.catalog.createTable(name, location, self.file_format, schema)
        if schema is None and self._shape(table)["partition_columns"]:
            # Discover partitions created by an external writer.
            self.spark.catalog.recoverPartitions(name)

    def _succeed(self, table: str, location: str, schema: StructType | None) -> None:
        """Replace the catalog entry via a staging table, so a failed build cannot leave it partial or missing."""
        if table_existed := self.exists(table):
            self._require_external(table)
        staging_table = f"successor_{uuid.uuid4().hex}"
        self._create(staging_table, location, schema)
        if (
            table_existed
            and (metadata := self._shape(staging_table)) == self._shape(table)
            and not metadata["partition_columns"]
        ):
            # Only the location changes, which is atomic: readers never find the table missing.
            self.drop(staging_table)
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} SET LOCATION :to",
                {"to": location},
            )
        else:
            self.drop(table)
            self.spark.sql(
                f"ALTER TABLE {self.full_name(staging_table)} RENAME TO {self.full_name(table)}"
            )

    def _point(
        self, table: str, layout: TableLayout, locations: Mapping[str, str]
    ) -> None:
        """Set the given partitions' locations, adding any partitions missing from the catalog."""
        alter_sql = f"ALTER TABLE {self.full_name(table)}"
        existing_partitions = set(self.partitions(table))
        partition_spec = (
            lambda name: f"PARTITION ({quoted(layout.partition_by)} = {sql_text(parse_partition_value(name))})"
        )
        for batch in batched(
            sorted(locations.keys() - existing_partitions), PARTITIONS_PER_STATEMENT
        ):
            self.spark.sql(
                f"{alter_sql} ADD "
                + " ".join(
                    f"{partition_spec(n)} LOCATION {sql_text(locations[n])}"
                    for n in batch
                )
            )
        for name in sorted(locations.keys() & existing_partitions):
            self.spark.sql(
                f"{alter_sql} {partition_spec(name)} SET LOCATION {sql_text(locations[name])}"
            )

    def _shape(self, table: str) -> dict:
        description = json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.full_name(table)} AS JSON"
            ).first()[0]
        )
        return {
            key: description.get(key)
            for key in ("columns", "provider", "partition_columns")
        }

    def _require_external(self, table: str) -> None:
        if self.spark.catalog.getTable(self.full_name(table)).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.full_name(table)} is not external; dropping it could lose data"
            )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(IDENTIFIER, name):
        raise ValueError(
            f"{name!r} may hold only ASCII letters, digits and underscores"
        )
    return name
