"""Compact the small files that streaming and incremental loads leave in a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.errors import WarehouseError
from aeromart.operators.frames import content_checksum
from aeromart.plans.facts import DELAYS
from aeromart.schema import STORED_FLIGHTS, Table
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse, partition_name

TARGET_BYTES = 128 << 20


def get_partition_file_stats(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the number of non-empty ``files`` and their total ``bytes`` per partition. Reads only file footers."""
    files = (
        warehouse.read(table)
        .select(*table.partition_by, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy(*table.partition_by).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_BYTES
) -> set[str]:
    """Compact partitions with more than ``1 + 2 * bytes / target_bytes`` files, and return their names.

    A checksum verifies that the rows are unchanged before any file is replaced. An interrupted run loses no
    data and is safe to retry. Merging files reduces their total size, so a partition may need two passes.
    """
    warehouse.create(table)
    compacted = set()
    while True:
        fragmented = get_partition_file_stats(warehouse, table).filter(
            F.col("files") > 1 + 2 * F.col("bytes") / target_bytes
        )
        partition_sizes = dict(
            fragmented.select(partition_name(table), "bytes").collect()
        )
        if not partition_sizes:
            return compacted
        _merge_files(
            warehouse,
            table,
            set(partition_sizes),
            -(-sum(partition_sizes.values()) // target_bytes),
        )
        compacted.update(partition_sizes)


def compact_fact(warehouse: Warehouse, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact the fact table, and return each month's control totals and file counts before and after."""
    warehouse.create(STORED_FLIGHTS)
    before = materialize(
        get_partition_file_stats(warehouse, STORED_FLIGHTS).selectExpr(
            "year", "month", "files AS files_before"
        )
    )
    compact(warehouse, STORED_FLIGHTS, target_bytes)
    after = get_partition_file_stats(warehouse, STORED_FLIGHTS).withColumnsRenamed(
        {"files": "files_after", "bytes": "bytes_after"}
    )
    totals = (
        warehouse.read(STORED_FLIGHTS)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("flights"),
            F.min("flight_id").alias("first_flight_id"),
            F.max("flight_id").alias("last_flight_id"),
            *(F.try_sum(name).alias(f"{name}_sum") for name in ("flight_id", *DELAYS)),
        )
    )
    return totals.join(before, ["year", "month"]).join(after, ["year", "month"])


def _merge_files(
    warehouse: Warehouse, table: Table, partitions: set[str], n_files: int
) -> None:
    """Rewrite the given partitions, range-partitioned by the partition columns and the table's first column, its id.

    Including the id spreads a large partition across tasks and keeps file-level data skipping effective.
    """
    source_df = warehouse.read(table, partitions)
    sort_columns = [*table.partition_by, next(iter(table.columns))]

    def verify_checksum(staged_df: DataFrame) -> None:
        if (
            staged_df.agg(content_checksum(source_df.columns)).first()
            != source_df.agg(content_checksum(source_df.columns)).first()
        ):
            raise WarehouseError(
                f"the merged rows of {table.name} differ from the stored ones"
            )

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(n_files, *sort_columns).sortWithinPartitions(
            *sort_columns
        )

    warehouse.rewrite(
        table, source_df, partitions, verify_checksum, repartition_and_sort
    )
