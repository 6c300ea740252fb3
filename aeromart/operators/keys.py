"""Gap-free surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.sources.scratch import materialize

DEFAULT_BLOCK_BITS = 16
MAX_BLOCK_BITS = 22
BLOCKS_PER_CORE = 32

# Column metadata key under which a reader stores its row count, if it has computed one.
ROW_COUNT = "row_count"


def add_dimension_key(
    rows: DataFrame, order_by: Sequence[str], name: str, after: Column | int = 0
) -> DataFrame:
    """Add a sequential key starting at ``after + 1`` in the given order, using a single partition.

    Use only for tables of bounded size, such as a list of short codes or a calendar. For tables that
    grow with the data, use :func:`add_row_number_by_position`.
    """
    return rows.coalesce(1).withColumn(
        name, F.row_number().over(Window.orderBy(*order_by)) + after
    )


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number in the given order to a DataFrame of any size.

    The sort range-partitions the rows. Each partition is numbered locally, then offset by the row count
    of the preceding partitions. Only one summary row per partition is collected and broadcast.
    """
    id_cols = {
        "_task": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(rows.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted_df.groupBy("_task").agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy("_task")) - F.col("last")
    joined_df = sorted_df.join(
        F.broadcast(partition_stats.select("_task", offset.alias("_shift"))), "_task"
    )
    return joined_df.withColumn(name, F.col("_serial") + F.col("_shift")).drop(
        *id_cols, "_shift"
    )


def add_row_number_by_position(
    rows: DataFrame,
    position: str,
    name: str,
    after: int = 0,
    within: Sequence[str] = (),
    block_bits: int = DEFAULT_BLOCK_BITS,
    block_sizes: DataFrame | None = None,
    filled_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Number the rows of each ``within`` group from ``after + 1``, ordered by a unique integer ``position``.

    Positions are bucketed into blocks of ``2 ** block_bits`` values. Each block is numbered independently
    and offset by the row count of earlier blocks, which takes one shuffle and no global sort. Blocks
    depend only on the position values, so there are no hot keys and the numbering is deterministic
    regardless of input partitioning or task retries.

    Pass ``block_sizes`` (the ``rows`` count per group and :func:`block_index`), if known, to save a scan.
    Pass a ``filled_range`` over which positions are roughly uniform to assign adjacent blocks to the
    same partition, so that each task writes to few directories.
    """
    block_keys = [*within, "block"]
    bucketed_df = rows.select("*", block_index(position, block_bits))
    if block_sizes is None:
        block_sizes = bucketed_df.groupBy(*block_keys).agg(F.count("*").alias("rows"))
    window_keys = block_keys
    if filled_range:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        first_block, last_block = (bound >> block_bits for bound in filled_range)
        partition_id = F.expr(
            f"CAST((block - {first_block}) * {num_partitions} DIV {last_block - first_block + 1} AS INT)"
        )
        bucketed_df = bucketed_df.withColumn("_task", partition_id).repartitionById(
            num_partitions, "_task"
        )
        window_keys = ["_task", *block_keys]
    ranked_df = bucketed_df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*window_keys).orderBy(position))
    )
    joined_df = ranked_df.drop("_task").join(
        _block_offsets(block_sizes, within, block_bits), block_keys, "left"
    )
    return joined_df.withColumn(name, F.col("_offset") + F.col("_rank") + after).drop(
        "block", "_offset", "_rank"
    )


def block_index(position: str, block_bits: int) -> Column:
    """Return a position's ``block`` index, where each block spans ``2 ** block_bits`` consecutive values."""
    return F.shiftright(F.col(position).cast("bigint"), block_bits).alias("block")


def choose_block_bits(rows: DataFrame, num_slices: int = 1) -> int:
    """Choose a block size that gives each core many blocks per slice, capped at about one well-sized file per block."""
    target_blocks = (
        BLOCKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism * num_slices
    )
    known_count = next(
        (
            field.metadata[ROW_COUNT]
            for field in rows.schema
            if ROW_COUNT in field.metadata
        ),
        None,
    )
    return min(
        ((known_count or rows.count()) // target_blocks).bit_length(), MAX_BLOCK_BITS
    )


def _block_offsets(
    block_sizes: DataFrame, within: Sequence[str], block_bits: int
) -> DataFrame:
    """Compute the number of rows preceding each block.

    The prefix sum has two levels, each covering half of the block index's bits, so no window partition
    holds more than 2 ** 24 counts at the default block size, however sparse the positions are.
    """

    def count_preceding_rows(partition_by: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("rows").over(window) - F.col("rows")

    section_keys = [*within, "_section"]
    block_sizes = block_sizes.withColumn(
        "_section", F.shiftright("block", (64 - block_bits) // 2)
    )
    section_sizes = block_sizes.groupBy(*section_keys).agg(F.sum("rows").alias("rows"))
    section_offsets = section_sizes.select(
        *section_keys, count_preceding_rows(within, "_section").alias("_start")
    )
    local_offsets = block_sizes.withColumn(
        "_inside", count_preceding_rows(section_keys, "block")
    )
    offset = F.col("_start") + F.col("_inside")
    return local_offsets.join(section_offsets, section_keys, "left").select(
        *within, "block", offset.alias("_offset")
    )
