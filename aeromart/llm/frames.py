"""DataFrame utilities that avoid shuffling long texts and spread skewed keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.operators import joins
from aeromart.operators.joins import BITMAP_ROWS, broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_ROWS = 200_000


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def row_join_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text``, which works even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def binary_search(values: str, target: Column) -> Column:
    """Return the zero-based index of ``target`` in the ascending array column ``values``, or null if absent.

    Avoids the linear scan performed by Spark's built-in array and map lookups.
    """

    def advance_lower_bound(low: Column, bit: Column) -> Column:
        middle = low + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(values, middle) <= target, middle).otherwise(low)

    bits = F.sequence(F.log2(F.array_size(values) + 1).cast("int"), F.lit(0))
    return F.aggregate(
        bits,
        F.lit(0),
        advance_lower_bound,
        lambda low: F.when(F.get(values, low) == target, low),
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate before joining it back to its source rows.

    The result is counted and broadcast if small. Otherwise both sides are reshuffled, which is the only
    join plan in which adaptive query execution splits a skewed key.
    """
    return broadcast_if_small(rows, MAX_BROADCAST_ROWS)


def flag_possible_matches(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Add a ``possible`` flag that is true for every row whose ``key`` is in ``lookup``.

    Uses a bitmap sized by ``BITMAP_ROWS``, so false positives can occur.
    """
    return joins.flag_possible_matches(rows, lookup, key, BITMAP_ROWS)


def left_join_sparse(rows: DataFrame, notes: DataFrame, key: str) -> DataFrame:
    """Left-join ``notes`` when few rows have a match. Rows that cannot match bypass the shuffle."""
    flagged = flag_possible_matches(rows, notes, key)
    joined = flagged.filter("possible").join(notes, key, "left")
    return joined.unionByName(
        flagged.filter("NOT possible"), allowMissingColumns=True
    ).drop("possible")


def row_order() -> Column:
    """Build a sort key for documents in a ``row`` struct: by id, nulls first, with ties broken by content hash."""
    return F.struct("row.doc_id", F.xxhash64(F.col("row").cast("string")))


def with_rank(
    rows: DataFrame, group: Column, block: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based ``rank`` per group, ordered by ``block`` then ``order_by``, and the group size ``group_rows``.

    Each block is ranked independently and offset by the row count of the preceding blocks, so a group of
    any size is spread across as many tasks as it has blocks. Null keys form a regular group.
    """
    keyed = rows.withColumn(
        "_cell", F.struct(group.alias("group"), block.alias("block"))
    )
    group_window = Window.partitionBy("_cell.group")
    cumulative_window = group_window.orderBy("_cell.block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets = (
        keyed.groupBy("_cell")
        .count()
        .select(
            "_cell",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_before"),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    rank_in_block = (
        F.row_number().over(Window.partitionBy("_cell").orderBy(*order_by)) - 1
    )
    ranked = keyed.withColumn("rank", rank_in_block).join(offsets, "_cell")
    return ranked.withColumn("rank", F.col("_before") + F.col("rank")).drop(
        "_cell", "_before"
    )


def sample_documents(
    docs: DataFrame, limit: int, id_source: DataFrame | None = None
) -> DataFrame:
    """Deterministically sample at most ``limit`` rows with distinct, non-null ids for model fitting.

    Ids are sampled from ``id_source`` if given, otherwise from ``docs``.
    """
    ids = (id_source or docs).select("doc_id").dropna()
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Take the ids with the lowest hashes. Filter out those well above the cutoff before the shuffle.
    fraction = (2 * limit + 100) / max(
        ids.agg(F.approx_count_distinct("doc_id")).first()[0], 1
    )
    ids = (
        ids.filter(sample_key < fraction)
        .distinct()
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )
    sampled = docs.join(F.broadcast(ids), "doc_id", "left_semi").select(
        F.struct("*").alias("row")
    )
    return sampled.groupBy("row.doc_id").agg(F.min("row").alias("row")).select("row.*")
