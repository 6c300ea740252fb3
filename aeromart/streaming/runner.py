"""Read an input directory as a stream and apply each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeromart.schema import Table
from aeromart.sources.scratch import scratch_scope
from aeromart.sources.warehouse import Warehouse, collect_partition_names

CHECKPOINTS_DIR = "_checkpoints"

# Running totals are keyed by airline or day and partially aggregated before the shuffle, so few partitions
# hold much data. Each partition also writes one state file per batch.
STATE_PARTITIONS = 2

_SETTINGS_LOCK = Lock()


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories using the table's schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


@dataclass(frozen=True)
class Batch:
    """Idempotent micro-batch writer for tables that record each row's batch id in a ``batch`` column.

    After a restart, Spark can replay the last batch with the same id, so each run's first batch has ``may_repeat`` set.
    """

    warehouse: Warehouse
    number: int
    may_repeat: bool

    def start_on(self, *tables: Table) -> None:
        """Prepare tables for :meth:`append`, deleting any rows written by a previous attempt at this batch."""
        if self.may_repeat:
            for table in tables:
                self.warehouse.delete(table, F.col("batch") == self.number)
        self.warehouse.create(*tables)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, tagged with this batch's id."""
        self.warehouse.append(table, df.withColumn("batch", F.lit(self.number)))

    def merge(
        self,
        table: Table,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the affected partitions, applying ``merge_fn`` to the union of their rows and the updates."""
        self.warehouse.create(table)
        updates_df = table.conform(updates_df.withColumn("batch", F.lit(self.number)))
        partitions = collect_partition_names(table, updates_df)
        existing_df = self.warehouse.read(table, partitions)
        if partitions and (
            not self.may_repeat
            or existing_df.filter(F.col("batch") == self.number).isEmpty()
        ):
            merged_df = merge_fn(existing_df.unionByName(updates_df)).withColumn(
                "batch", F.lit(self.number)
            )
            self.warehouse.rewrite(
                table, merged_df.hint("rebalance", *table.partition_by), partitions
            )


def start_job(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Batch, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the job ``name``, triggering every ``interval`` or, if unset, stopping once caught up."""
    batch_counter = count()

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(
                Batch(warehouse, batch_id, may_repeat=not next(batch_counter)), batch_df
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{warehouse.location}/{CHECKPOINTS_DIR}/{name}"
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return writer.foreachBatch(run_batch).start()


def start_totals_job(
    warehouse: Warehouse,
    table: Table,
    totals_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite ``table`` each batch with a transformed streaming aggregate, whose number of groups must be bounded."""

    def write_totals(batch: Batch, batch_df: DataFrame) -> None:
        warehouse.overwrite(table, transform(batch_df))

    # A streaming query copies the session config when it starts.
    with _shuffle_partitions(totals_df.sparkSession, STATE_PARTITIONS):
        return start_job(
            warehouse, table.name, totals_df, write_totals, interval, "complete"
        )


@contextmanager
def _shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    config_key = "spark.sql.shuffle.partitions"
    with _SETTINGS_LOCK:
        original_value = spark.conf.get(config_key)
        spark.conf.set(config_key, count)
        try:
            yield
        finally:
            spark.conf.set(config_key, original_value)
