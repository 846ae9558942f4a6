"""Warehouse tables as Parquet tables in the Spark catalog.

Parquet does not support in-place updates, so each table is a view over a backing table. An
overwrite writes to a new directory and then updates the catalog: readers see the old rows until the
write completes, and a failed write changes nothing. Each table supports one writer at a time.

A table with one row per key can also have a changes table, stored in numbered batches, which its
view merges with the backing table on read. A load therefore only writes the rows that changed.

Superseded files are retained for active readers; :meth:`Warehouse.unused_files` lists them.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from tideline.functions.columns import column, columns
from tideline.operators.normalize import align_to_target
from tideline.operators.schema import new_fields
from tideline.session import get_shared_dir, unique_suffix
from tideline.sinks.layout import PartitionLayout, partition_by_value

log = logging.getLogger(__name__)

LOAD_ID = "LOAD_ID"
LOAD_LAYOUT = partition_by_value(LOAD_ID, "LOAD")
BATCH = "_BATCH"
BATCH_LAYOUT = partition_by_value(BATCH, "CHANGE_BATCH")
PENDING_BACKFILL_PROPERTY = "tideline.unfilled"
RESERVED_PROPERTY = "tideline.reserved"


class Warehouse:
    """Manage the tables of the catalog database ``database``, stored under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = _validate_name(database)
        self.location = location.rstrip("/")
        self._fully_registered: set[str] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_string_literal(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory."""
        database = f"tideline_{unique_suffix()}"
        log.info("storing tables in the database %s", database)
        return cls(spark, database, f"{get_shared_dir(spark)}/{database}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def layout(self, name: str) -> PartitionLayout | None:
        return PartitionLayout.of(self.spark.table(self._qualified(name)).schema)

    def backing_table(self, name: str) -> str:
        """Return the name of the backing table, which changes with every :meth:`replace`."""
        view_text = self._describe(name).get("view_text")
        return re.search(r"`\.`(\w+)`", view_text)[1] if view_text else name

    def changes_table(self, name: str) -> str:
        """Return the name of the changes table, which exists only after :meth:`overlay`."""
        return f"{self.backing_table(name)}_CHANGES"

    def folders(self, name: str) -> list[str]:
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {self._qualified(self.backing_table(name))}"
        )
        return [row[0].partition("=")[2] for row in partitions_df.collect()]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions, without the partition column."""
        df = self.spark.table(self._qualified(name))
        layout = PartitionLayout.of(df.schema)
        if partitions is not None:
            df = df.filter(column(layout.name).isin(list(partitions)))
        return df.drop(layout.name) if layout else df

    def read_versions(
        self, name: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include superseded rows, which avoids a join."""
        backing = self.backing_table(name)
        df = self.read(backing, partitions)
        if self.exists(changes := f"{backing}_CHANGES"):
            return df.unionByName(
                self.read(changes).drop(BATCH), allowMissingColumns=True
            )
        return df

    def read_with_files(self, name: str) -> DataFrame:
        """Read the backing table with its partition column, ``file_path`` and ``file_size``."""
        backing_df = self.spark.table(self._qualified(self.backing_table(name)))
        return backing_df.select("*", "_metadata.file_path", "_metadata.file_size")

    def unused_files(self, name: str) -> DataFrame:
        """List the files in a table's directory that contain none of its rows, for a retention job.

        Do not delete recent files: an active writer or reader may still be using them.
        """
        all_files = self.spark.read.load(
            self._home(name), "binaryFile", recursiveFileLookup=True
        ).select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        used_files = self.read_with_files(name).select("file_path")
        if self.exists(changes := self.changes_table(name)):
            used_files = used_files.union(
                self.read_with_files(changes).select("file_path")
            )
        return all_files.join(used_files.distinct(), "file_path", "left_anti")

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: PartitionLayout | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Atomically overwrite the table with ``rows``, which may derive from the table itself."""
        self._publish(
            name, layout.cluster(rows) if layout else rows, layout, rows_per_file
        )

    def append(
        self, name: str, rows: DataFrame, rebalance: bool = True, rows_per_file: int = 0
    ) -> None:
        """Append rows by column name without rewriting files, creating the table if needed.

        If ``rebalance`` is set, the rows are shuffled first to produce evenly sized files.
        """
        if not self.exists(name):
            self.replace(name, rows, rows_per_file=rows_per_file)
            return
        backing = self._qualified(self.backing_table(name))
        rows, layout = self._aligned(rows, backing)
        if rebalance:
            rows = layout.cluster(rows) if layout else rows.hint("rebalance")
        self.recover(name)
        self._fully_registered.discard(name)
        # Streaming micro-batches run in a separate session with its own table cache.
        rows.sparkSession.catalog.refreshTable(backing)
        _build_writer(rows, layout, rows_per_file).mode("append").saveAsTable(backing)
        self.spark.catalog.refreshTable(backing)
        self._fully_registered.add(name)

    def recover(self, name: str) -> None:
        """Register any partitions that an interrupted append wrote but did not add to the catalog.

        Partition directories are listed only on first use and after a failed append.
        """
        if name not in self._fully_registered and self.layout(name):
            backing = self._qualified(self.backing_table(name))
            self.spark.sql(f"ALTER TABLE {backing} RECOVER PARTITIONS")
        self._fully_registered.add(name)

    def overlay(self, name: str, rows: DataFrame, keys: Sequence[str]) -> int:
        """Atomically upsert ``rows`` (one per key) as a change batch and return the batch ID."""
        changes = self.changes_table(name)
        batch_id = (
            max(
                map(int, self.folders(changes) if self.exists(changes) else []),
                default=0,
            )
            + 1
        )
        batch_col = lit(batch_id).alias(BATCH, metadata={"keys": list(keys)})
        batch_df = rows.hint("rebalance").select("*", batch_col)
        self.replace_folders(changes, batch_df, BATCH_LAYOUT, [str(batch_id)])
        self.show_changes(name)
        return batch_id

    def show_changes(self, name: str) -> None:
        """Ensure the view includes the changes table, which an interrupted run may have omitted."""
        changes = self.changes_table(name)
        if self.exists(changes) and changes not in self._describe(name)["view_text"]:
            self._point_view(name, self.backing_table(name))

    def replace_folders(
        self,
        name: str,
        rows: DataFrame,
        layout: PartitionLayout,
        partitions: Collection[str],
        rows_per_file: int = 0,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, which the caller must already have clustered.

        Nothing changes until all rows are written. Each partition is then swapped atomically, or
        dropped from the catalog if it is empty. No other partition is listed. ``layout`` is used
        only when creating the table.
        """
        if not self.exists(name):
            self._publish(name, rows, layout, rows_per_file)
            return
        backing = self._qualified(self.backing_table(name))
        rows, layout = self._aligned(rows, backing)
        path = self._fresh_folder(name)
        _build_writer(rows, layout, rows_per_file).save(path)

        written_dirs = {file.split("/")[-2] for file in self._files_in(path)}
        for partition in partitions:
            partition_spec = (
                f"PARTITION (`{layout.name}` = {_sql_string_literal(partition)})"
            )
            location = (
                f"LOCATION {_sql_string_literal(f'{path}/{layout.name}={partition}')}"
            )
            if f"{layout.name}={partition}" not in written_dirs:
                self.spark.sql(f"ALTER TABLE {backing} DROP IF EXISTS {partition_spec}")
            elif self.spark.sql(
                f"SHOW PARTITIONS {backing} {partition_spec}"
            ).collect():
                self.spark.sql(f"ALTER TABLE {backing} {partition_spec} SET {location}")
            else:
                self.spark.sql(f"ALTER TABLE {backing} ADD {partition_spec} {location}")

    def forget_folders(self, name: str, partitions: Collection[str]) -> None:
        """Drop partitions from the catalog without deleting their files."""
        backing = self._qualified(self.backing_table(name))
        layout = self.layout(name)
        for partition in partitions:
            partition_spec = (
                f"PARTITION (`{layout.name}` = {_sql_string_literal(partition)})"
            )
            self.spark.sql(f"ALTER TABLE {backing} DROP IF EXISTS {partition_spec}")

    def record(self, name: str, rows: DataFrame, load_id: str) -> None:
        """Write a load's rows to a side table, overwriting any earlier attempt of that load."""
        rows = rows.withColumn(LOAD_ID, lit(_validate_name(load_id)))
        if self.exists(name):
            self.widen(name, rows.schema)
        self.replace_folders(name, rows.hint("rebalance"), LOAD_LAYOUT, [load_id])

    def widen(self, name: str, schema: StructType) -> list[StructField]:
        """Add and return missing columns. Existing rows read them as null and are not rewritten."""
        added_fields = new_fields(self.read(name).schema, schema)
        if added_fields:
            table = self.backing_table(name)
            backing = self._qualified(table)
            self._set_property(table, PENDING_BACKFILL_PROPERTY, "true")
            if missing := new_fields(self.spark.table(backing).schema, schema):
                self.spark.sql(
                    f"ALTER TABLE {backing} ADD COLUMNS ({StructType(missing).toDDL()})"
                )
            self._point_view(name, table)
        return added_fields

    def has_unfilled_columns(self, name: str) -> bool:
        """Return whether a load has added columns that are still pending backfill."""
        return PENDING_BACKFILL_PROPERTY in self._properties(self.backing_table(name))

    def mark_filled(self, name: str) -> None:
        backing = self._qualified(self.backing_table(name))
        self.spark.sql(
            f"ALTER TABLE {backing} UNSET TBLPROPERTIES IF EXISTS ('{PENDING_BACKFILL_PROPERTY}')"
        )

    def reserve_ids(self, name: str, id_column: str, count: int) -> int:
        """Reserve ``count`` consecutive IDs above all previous ones and return the first.

        The high-water mark is stored in the catalog, so only the first reservation scans the table.
        """
        backing = self.backing_table(name)
        last_id = self._properties(backing).get(RESERVED_PROPERTY)
        if last_id is None:
            last_id = self.read(name).agg(F.max(column(id_column))).first()[0] or 0
        self._set_property(backing, RESERVED_PROPERTY, str(int(last_id) + count))
        return int(last_id) + 1

    def clear_staging(self, name: str) -> None:
        """Drop a staging table if it exists, such as one left by an interrupted run."""
        if not self.exists(name):
            return
        if self._describe(name)["type"] != "EXTERNAL":
            raise ValueError(f"{name} exists and is not a staging table")
        self.spark.sql(f"DROP TABLE {self._qualified(name)}")

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a staging table with ``rows`` and read them back."""
        self.clear_staging(name)
        self._create(self._qualified(name), self._fresh_folder(name), rows)
        return self.read(name)

    @contextmanager
    def staged(self, name: str, rows: DataFrame) -> Iterator[DataFrame]:
        """Stage and yield ``rows``. Truncate on success; keep them for debugging on failure."""
        staged_df = self.stage(name, rows)
        yield staged_df
        # This overwrites only the directory that stage() just created.
        empty_df = align_to_target(self.spark.range(0).select(), staged_df.schema)
        empty_df.write.insertInto(self._qualified(name), overwrite=True)

    def _publish(
        self,
        name: str,
        rows: DataFrame,
        layout: PartitionLayout | None,
        rows_per_file: int = 0,
    ) -> None:
        if self.exists(name):
            self._unregister_old_backing_tables(name)
        backing = f"{name}__{unique_suffix()}"
        path = self._fresh_folder(name)
        self._create(self._qualified(backing), path, rows, layout, rows_per_file)
        self._point_view(name, backing)

    def _create(
        self,
        table: str,
        path: str,
        rows: DataFrame,
        layout: PartitionLayout | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Write an external table, so that dropping it never deletes a file."""
        _build_writer(rows, layout, rows_per_file).saveAsTable(table, path=path)

    def _point_view(self, name: str, backing: str) -> None:
        query = f"SELECT * FROM {self._qualified(backing)}"
        if self.exists(changes := f"{backing}_CHANGES"):
            self.widen(changes, self.read(backing).schema)
            query = self._overlaid(self._qualified(backing), self._qualified(changes))
        command = "ALTER" if self.exists(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self._qualified(name)} AS {query}")

    def _overlaid(self, backing: str, changes: str) -> str:
        """Build the merge-on-read query: unchanged rows plus the latest row per changed key."""
        schema = self.spark.table(backing).schema
        layout = PartitionLayout.of(schema)
        keys = columns(self.spark.table(changes).schema[BATCH].metadata["keys"])
        select_list = ", ".join(
            columns(name for name in schema.names if name != layout.name)
        )
        return f"""
            SELECT {select_list}, `{layout.name}` FROM {backing} held ANTI JOIN {changes} changed
                ON {" AND ".join(f"held.{key} = changed.{key}" for key in keys)}
            UNION ALL
            SELECT {select_list}, {layout.expression} FROM (
                SELECT *, rank() OVER (PARTITION BY {", ".join(keys)} ORDER BY {BATCH} DESC) AS _AGE
                FROM {changes}
            ) WHERE _AGE = 1
        """

    def _unregister_old_backing_tables(self, name: str) -> None:
        current = self.backing_table(name).lower()
        suffix = "__[0-9a-f]{12}"
        for row in self.spark.sql(
            f"SHOW TABLES IN `{self.database}` LIKE '{name}__*'"
        ).collect():
            table = row.tableName.lower()
            name_match = re.fullmatch(
                f"{name.lower()}{suffix}(_changes({suffix})?)?", table
            )
            if name_match and not table.startswith(current):
                object_type = "VIEW" if table.endswith("_changes") else "TABLE"
                self.spark.sql(f"DROP {object_type} {self._qualified(table)}")

    def _aligned(
        self, rows: DataFrame, backing: str
    ) -> tuple[DataFrame, PartitionLayout | None]:
        backing_df = self.spark.table(backing)
        layout = PartitionLayout.of(backing_df.schema)
        schema = backing_df.drop(layout.name).schema if layout else backing_df.schema
        return align_to_target(rows, schema), layout

    def _describe(self, name: str) -> dict:
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self._qualified(name)} AS JSON"
        )
        return json.loads(metadata_df.collect()[0][0])

    def _properties(self, table: str) -> dict[str, str]:
        return self._describe(table).get("table_properties", {})

    def _set_property(self, table: str, key: str, value: str) -> None:
        assignment = f"{_sql_string_literal(key)} = {_sql_string_literal(value)}"
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} SET TBLPROPERTIES ({assignment})"
        )

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_validate_name(name)}`"

    def _fresh_folder(self, name: str) -> str:
        return f"{self._home(name)}/{unique_suffix()}"

    def _home(self, name: str) -> str:
        """Return the root directory shared by a table and its changes table."""
        return f"{self.location}/{re.sub('__[0-9A-F]{12}_CHANGES$', '', _validate_name(name).upper())}"

    def _files_in(self, path: str) -> list[str]:
        return self.spark.read.load(
            path, "binaryFile", recursiveFileLookup=True
        ).inputFiles()


def _build_writer(
    rows: DataFrame, layout: PartitionLayout | None, rows_per_file: int
) -> DataFrameWriter:
    writer = rows.write
    if layout:
        # Sorted files let readers skip row groups using min/max statistics.
        sorted_df = layout.label(rows).sortWithinPartitions(
            layout.name, *columns(layout.sources)
        )
        writer = sorted_df.write.partitionBy(layout.name)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    return writer.format("parquet")


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} may hold only letters, digits and underscores")
    return name


def _sql_string_literal(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
