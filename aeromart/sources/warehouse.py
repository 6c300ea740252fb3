"""A Spark catalog database whose tables are plain Parquet directories, ``<location>/<table>/[<partition>/]``.

Reading through the catalog or directly from the files returns the same rows. Jobs that write different
tables can run concurrently; each table supports one writer at a time.

Dropping or overwriting deletes the files that this application wrote. Pre-existing files are archived to
``_superseded`` first, for the owner's retention policy to expire; see :meth:`Folder.discard`.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.errors import WarehouseError
from aeromart.functions.text import sql_literal
from aeromart.operators.parallel import run_in_parallel
from aeromart.schema import Table
from aeromart.sources.files import Folder
from aeromart.sources.scratch import scratch_path

_STAGING_DIR = "_staging"
_READY_MARKER = "_ready.json"


class Warehouse:
    """The tables under one location. A partition is named like ``year=2015/month=3``, or ``""`` if there are none."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.location
        self.database = (
            f"aeromart_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        self._columns: dict[str, dict[str, str]] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space that is deleted on application exit."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def name_of(self, table: Table) -> str:
        """Return the table's qualified name in Spark SQL."""
        return f"{self.database}.{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""
        return self.folder.exists(table.name) or self._is_being_rewritten(table)

    def create(self, *tables: Table) -> None:
        """Prepare the tables for writing: create any that are missing and complete any interrupted rewrite."""
        for table in tables:
            if not self.folder.exists(table.name):
                self._forget(table)
                self.folder.claim(table.name)
                self._declare(table, table.columns)
            if self._is_being_rewritten(table):
                self._install_staged(table)

    def drop(self, *tables: Table) -> None:
        """Drop the tables if they exist."""
        for table in tables:
            self.folder.discard(f"{_STAGING_DIR}/{table.name}")
            self.folder.discard(table.name)
            self._forget(table)

    def add_columns(self, table: Table, columns: Mapping[str, str]) -> None:
        """Add any missing columns to the table's schema. They are null in rows written without them."""
        stored_cols = self._stored_columns(table)
        if new_cols := {
            name: dtype for name, dtype in columns.items() if name not in stored_cols
        }:
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table)} ADD COLUMNS ({Table(table.name, new_cols).ddl})"
            )
            self._columns[table.name] = dict(
                self.spark.table(self.name_of(table)).dtypes
            )

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table or the given partitions, with the declared columns first and any added columns last."""
        if self._is_being_rewritten(table):
            raise WarehouseError(
                f"{table.name} is being rewritten; if that job has stopped, run it again"
            )
        added_cols = [
            name for name in self._stored_columns(table) if name not in table.columns
        ]
        self.spark.catalog.refreshTable(self.name_of(table))
        df = self.spark.table(self.name_of(table)).selectExpr(
            *table.columns, *added_cols
        )
        return (
            df
            if partitions is None
            else df.filter(partition_name(table).isin(*partitions))
        )

    def partitions(self, table: Table) -> list[str]:
        """List the partitions that exist in storage."""
        pattern = "/".join([table.name, *(f"{name}=*" for name in table.partition_by)])
        return [
            partition_dir.partition("/")[2]
            for partition_dir in self.folder.find(pattern)
        ]

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows, matching columns by name and creating the table if it is missing."""
        self.create(table)
        self._in_stored_shape(table, rows).write.insertInto(self.name_of(table))

    def append_each(self, table: Table, batches: Iterable[DataFrame]) -> None:
        """Append the batches in parallel, using one write per batch.

        Concurrent Spark writes cannot share an output directory, so each gets its own under ``_staging``.
        The files are moved into the table once all writes have succeeded.
        """

        def write_batch(batch_index: int, rows: DataFrame) -> None:
            writer = self._in_stored_shape(table, rows).write.partitionBy(
                *table.partition_by
            )
            writer.parquet(self.folder.path(f"{staging_dir}/{batch_index}"))

        self.create(table)
        self._stored_columns(table)
        staging_dir = self._fresh_staging(table)
        run_in_parallel(
            self.spark, (partial(write_batch, *batch) for batch in enumerate(batches))
        )
        # Invalidate the schema cache so that the next access discovers new partitions if the moves are interrupted.
        del self._columns[table.name]
        for file_path in self.folder.find(
            f"{staging_dir}/*/{'*/' * len(table.partition_by)}part-*"
        ):
            self.folder.move(file_path, f"{table.name}/{file_path.split('/', 3)[3]}")
        self.folder.discard(staging_dir)
        self._adopt(table)
        self.spark.catalog.refreshTable(self.name_of(table))

    def overwrite(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the table or the given partitions with rows from another source. ``partitions`` must cover all rows."""
        self.create(table)
        self._overwrite(
            table, rows, self.partitions(table) if partitions is None else partitions
        )

    def rewrite(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        validate: Callable[[DataFrame], None] | None = None,
        repartition: Callable[[DataFrame], DataFrame] | None = None,
        keep_files: bool = False,
    ) -> None:
        """Like :meth:`overwrite`, for rows derived from the data they replace.

        An interrupted overwrite would lose the source data, so the new rows are first written to ``_staging``,
        from which :meth:`create` can recover. ``validate`` may reject the staged data by raising, and
        ``repartition`` determines the final file layout. With ``keep_files``, the rows of a partitioned
        table already have their final layout, so the staged directories are moved into place instead.
        """
        self.create(table)
        conformed_df = self._in_stored_shape(table, rows)
        staging_dir = self._fresh_staging(table)
        conformed_df.write.partitionBy(*table.partition_by).parquet(
            self.folder.path(staging_dir)
        )
        if validate:
            validate(
                self.spark.read.schema(conformed_df.schema).parquet(
                    self.folder.path(staging_dir)
                )
            )
        target_partitions = (
            self.partitions(table) if partitions is None else sorted(partitions)
        )
        moves = [
            name
            for name in target_partitions
            if keep_files and name and self.folder.exists(f"{staging_dir}/{name}")
        ]
        manifest = {
            "partitions": sorted(set(target_partitions) - set(moves)),
            "moves": moves,
            "columns": dict(conformed_df.dtypes),
        }
        self.folder.create_text(f"{staging_dir}/{_READY_MARKER}", json.dumps(manifest))
        self._install_staged(table, repartition)

    def delete(self, table: Table, condition: Column) -> None:
        """Delete the rows that match a condition, rewriting only the affected partitions."""
        if self.exists(table):
            self.create(table)
            if partitions := collect_partition_names(
                table, self.read(table).filter(condition)
            ):
                self.rewrite(
                    table,
                    self.read(table, partitions).filter(~condition.eqNullSafe(True)),
                    partitions,
                )

    def _fresh_staging(self, table: Table) -> str:
        staging_dir = f"{_STAGING_DIR}/{table.name}"
        self.folder.discard(staging_dir)
        self.folder.claim(staging_dir)
        return staging_dir

    def _is_being_rewritten(self, table: Table) -> bool:
        return self.folder.exists(f"{_STAGING_DIR}/{table.name}/{_READY_MARKER}")

    def _install_staged(
        self, table: Table, repartition: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        staging_dir = f"{_STAGING_DIR}/{table.name}"
        manifest = json.loads(self.folder.read_text(f"{staging_dir}/{_READY_MARKER}"))
        self.add_columns(table, manifest["columns"])
        if moves := manifest.get("moves"):
            self._move_staged(table, moves, emptied=manifest["partitions"])
        else:
            df = self.spark.read.schema(
                Table(table.name, manifest["columns"]).ddl
            ).parquet(self.folder.path(staging_dir))
            incoming_partitions = [
                name
                for name in manifest["partitions"]
                if self.folder.exists(f"{staging_dir}/{name}")
            ]
            self._overwrite(
                table,
                repartition(df) if repartition else df,
                manifest["partitions"],
                incoming_partitions,
            )
        self.folder.discard(f"{staging_dir}/{_READY_MARKER}")
        self.folder.discard(staging_dir)

    def _move_staged(
        self, table: Table, partitions: Collection[str], emptied: Collection[str]
    ) -> None:
        """Drop the ``emptied`` partitions and move staged ones into place, skipping any that an interrupted run moved."""
        for partition in emptied:
            self.folder.discard(f"{table.name}/{partition}")
        for partition_dir in (f"{table.name}/{partition}" for partition in partitions):
            if self.folder.exists(staging_dir := f"{_STAGING_DIR}/{partition_dir}"):
                self.folder.discard(partition_dir)
                if self.folder.is_own(staging_dir):
                    self.folder.claim(partition_dir)
                self.folder.move(staging_dir, partition_dir)
        self._adopt(table)
        self.spark.catalog.refreshTable(self.name_of(table))

    def _overwrite(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[str],
        incoming_partitions: Collection[str] = ("",),
    ) -> None:
        """Let Spark overwrite the partitions this application owns that receive new rows; discard the others first."""
        conformed_df = self._in_stored_shape(table, rows)
        for partition in partitions:
            partition_dir = f"{table.name}/{partition}".rstrip("/")
            if partition not in incoming_partitions or not self.folder.is_own(
                partition_dir
            ):
                self.folder.discard(partition_dir)
                self.folder.claim(partition_dir)
                if partition:
                    partition_spec = ", ".join(
                        part.replace("=", " = '") + "'" for part in partition.split("/")
                    )
                    self.spark.sql(
                        f"ALTER TABLE {self.name_of(table)} DROP IF EXISTS PARTITION ({partition_spec})"
                    )
        conformed_df.write.insertInto(self.name_of(table), overwrite=True)

    def _in_stored_shape(self, table: Table, rows: DataFrame) -> DataFrame:
        stored_cols = self._stored_columns(table)
        missing_cols = stored_cols.keys() - table.columns.keys() - set(rows.columns)
        exprs = {
            name: "NULL" if name in missing_cols else f"`{name}`"
            for name in stored_cols
        }
        return rows.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in stored_cols.items()
            )
        )

    def _stored_columns(self, table: Table) -> dict[str, str]:
        if table.name not in self._columns:
            self._adopt(table)
        stored_cols = self._columns[table.name]
        if not table.columns.items() <= stored_cols.items():
            raise WarehouseError(
                f"{table.name} is stored with other columns: {stored_cols}"
            )
        return stored_cols

    def _adopt(self, table: Table) -> None:
        """Register a table written by an earlier application in the catalog, and sync its partitions."""
        if not self.folder.exists(table.name):
            raise WarehouseError(f"{self.location} has no table {table.name}")
        name = self.name_of(table)
        path = self.folder.path(table.name)
        if not self.spark.catalog.tableExists(name):
            files = self.spark.read.schema(table.ddl).parquet(path).inputFiles()
            columns = (
                dict(self.spark.read.parquet(path).dtypes) if files else table.columns
            )
            self._declare(table, columns, f"LOCATION {sql_literal(path)}")
        if table.partition_by:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        self._columns[table.name] = dict(self.spark.table(name).dtypes)

    def _declare(
        self, table: Table, columns: Mapping[str, str], location_clause: str = ""
    ) -> None:
        columns = {
            name: dtype
            for name, dtype in columns.items()
            if name not in table.partition_by
        }
        columns |= {name: table.columns[name] for name in table.partition_by}
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_literal(self.location)}"
        )
        self.spark.sql(
            f"CREATE TABLE {self.name_of(table)} ({Table(table.name, columns).ddl}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} {location_clause}"
        )
        self._columns[table.name] = columns

    def _forget(self, table: Table) -> None:
        self._columns.pop(table.name, None)
        if self.spark.catalog.tableExists(self.name_of(table)):
            self.spark.sql(f"DROP TABLE {self.name_of(table)}")


def partition_name(table: Table) -> Column:
    """Return a column expression for each row's partition name."""
    parts = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        for name in table.partition_by
    ]
    return F.concat_ws("/", *parts).alias("partition")


def collect_partition_names(table: Table, rows: DataFrame) -> set[str]:
    """Collect the rows' partition names. Partitions are days, months or a fixed number of buckets, so the set is small."""
    partitions_df = (
        rows.select(*table.partition_by).distinct().select(partition_name(table))
    )
    return {row.partition for row in partitions_df.collect()}
