"""Lookup and temporal joins.

Joins to stored tables use no hints: Spark broadcasts a side whose file size is below
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, splitting skewed partitions.
"""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.numbers import floor_to_multiple
from aeromart.operators.parallel import choose_task_count
from aeromart.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_SALT = 256
BITMAP_ROWS = 1 << 20
SAMPLES_PER_RANGE = 200


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark cannot tell that an aggregate of a large table is small until it has shuffled both sides
    of the join. Above ``max_rows`` the join falls back to a shuffle.
    """
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def join_lookup(
    df: DataFrame,
    column: str,
    dim_df: DataFrame,
    key: str,
    column_map: Mapping[str, str],
) -> DataFrame:
    """Left-join dimension columns where ``column`` exactly matches ``key``; unmatched rows get nulls.

    ``column_map`` maps each new column to its name in the dimension, which supports role-playing
    dimensions. The key must be unique in the dimension.
    """
    lookup_df = dim_df.selectExpr(
        *(f"`{old}` AS `{new}`" for new, old in {column: key, **column_map}.items())
    )
    return df.join(lookup_df, column, "left")


def semi_join_lookup(
    df: DataFrame, column: str, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose ``column`` exactly matches a ``key`` in ``lookup_df``."""
    return df.join(lookup_df.select(F.col(key).alias(column)), column, "left_semi")


def flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, key: str, bitmap_rows: int = BITMAP_ROWS
) -> DataFrame:
    """Add a ``possible`` flag marking rows whose ``key`` may be in ``keys_df``, without shuffling ``df``.

    The keys are hashed into a bitmap of at most ``bitmap_rows`` 64-bit rows, which bounds the broadcast size.
    As with a Bloom filter, false positives increase as the bitmap fills, but there are no false negatives.
    """
    key_hash = F.xxhash64(key)
    slot = F.pmod(F.shiftright(key_hash, 6), F.lit(bitmap_rows))
    bit = key_hash.bitwiseAND(63).cast("int")
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    bitmap_df = keys_df.groupBy(slot.alias("_slot")).agg(bitmask.alias("_bits"))
    joined_df = df.withColumn("_slot", slot).join(
        F.broadcast(bitmap_df), "_slot", "left"
    )
    return joined_df.withColumn("possible", F.getbit("_bits", bit).eqNullSafe(1)).drop(
        "_slot", "_bits"
    )


def left_join_in_ranges(
    left: DataFrame, right: DataFrame, position_col: str, *keys: str
) -> DataFrame:
    """Left-join on the integer ``position_col`` and ``keys``, range-partitioning both sides by position.

    A plain join scatters adjacent rows across partitions, and regrouping them would take another shuffle.
    As in a sort, the range boundaries are estimated; they affect only partitioning, not the result.
    """
    positions_df = left.select(position_col).union(right.select(position_col))
    row_count = max(positions_df.count(), 1)
    num_tasks = choose_task_count(left.sparkSession, row_count // 2)
    sample_df = positions_df.sample(
        min(SAMPLES_PER_RANGE * num_tasks / row_count, 1.0), seed=0
    )
    boundaries = sample_df.approxQuantile(
        position_col, [i / num_tasks for i in range(1, num_tasks)], 0.05 / num_tasks
    )
    splits = [-inf, *sorted(set(boundaries) or [0.0]), inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=position_col, outputCol="_range", handleInvalid="keep"
    )

    def partition_by_range(df: DataFrame) -> DataFrame:
        bucketed_df = bucketizer.transform(df).withColumn(
            "_range", F.col("_range").cast("int")
        )
        return bucketed_df.repartitionById(len(splits) - 1, "_range")

    return (
        partition_by_range(left)
        .join(partition_by_range(right), [position_col, *keys, "_range"], "left")
        .drop("_range")
    )


def join_as_of(
    df: DataFrame, versions_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Give each row the other columns of the latest version of its key at or before its time.

    A version without a time holds from the beginning. Both sides are sorted together and the version
    is carried forward, so rows are never paired with every version. A key's rows meet in one task:
    aggregate both sides to one row per key and day, or a similarly coarse time, first.
    """
    value_cols = [name for name in versions_df.columns if name not in (*keys, time_col)]
    packed_df = versions_df.select(
        *keys, time_col, F.struct(*value_cols).alias("_version")
    )
    combined_df = df.unionByName(packed_df, allowMissingColumns=True)
    is_left_row = F.col("_version").isNull()
    window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = combined_df.withColumn(
        "_current", F.last("_version", ignorenulls=True).over(window)
    )
    return filled_df.filter(is_left_row).select(*df.columns, "_current.*")


def join_forward_range(
    earlier_df: DataFrame,
    later_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    reach: int,
) -> DataFrame:
    """Inner-join on ``keys`` where ``0 < end_col - start_col <= reach``.

    Times are integers, bucketed into bins of width ``reach``. Each row is compared only with rows in
    its own bin and the next, rather than with its key's entire history.
    """
    bin_start = floor_to_multiple(F.col(start_col), reach)
    probe_df = earlier_df.withColumn(
        "_slot", F.explode(F.array(bin_start, bin_start + reach))
    )
    target_df = later_df.withColumn("_slot", floor_to_multiple(F.col(end_col), reach))
    candidates_df = join_salted(probe_df, target_df, [*keys, "_slot"])
    return candidates_df.filter(
        (F.col(end_col) - F.col(start_col)).between(1, reach)
    ).drop("_slot")


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner-join on ``keys``, salting each hot key to spread it across tasks in proportion to its size.

    Adaptive query execution splits partitions with large inputs, but not small ones that fan out in a
    many-to-many join. Here the larger side of a hot key is hashed into salt buckets of about
    ``rows_per_salt`` rows, and only that key's rows on the other side are replicated to each bucket.
    """

    def add_salt(df: DataFrame, is_larger_side: Column) -> DataFrame:
        num_salts = F.coalesce("_salts", F.lit(1))
        row_salt = F.array(F.pmod(F.xxhash64(*df.columns), num_salts))
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        salts = F.when(is_larger_side, row_salt).otherwise(all_salts)
        return (
            df.join(hot_keys_df, keys, "left")
            .withColumn("_salt", F.explode(salts))
            .drop("_salts", "_left")
        )

    tagged_keys_df = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    counts = F.count_if("_left"), F.count_if(~F.col("_left"))
    salt_aggs = F.ceil(F.greatest(*counts) / rows_per_salt).alias("_salts"), (
        counts[0] >= counts[1]
    ).alias("_left")
    hot_keys_df = (
        tagged_keys_df.groupBy(*keys).agg(*salt_aggs).filter(F.col("_salts") > 1)
    )
    if hot_keys_df.isEmpty():
        return left.join(right, keys)
    salted_keys = [*keys, "_salt"]
    # An explicit partition count prevents AQE from coalescing the salted partitions based on input size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left = add_salt(left, F.col("_left")).repartition(
        num_partitions, *salted_keys
    )
    return salted_left.join(
        add_salt(right, ~F.col("_left")).hint("merge"), salted_keys
    ).drop("_salt")
