"""Prefilter a wide table to candidate duplicates without shuffling full rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.joins import flag_possible_matches
from aeromart.operators.parallel import ROWS_PER_TASK, choose_task_count
from aeromart.sources.scratch import materialize


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return all rows with duplicate keys, possibly with a few false positives.

    Only key hashes are shuffled, about ``rows_per_task`` per partition. If a hot key would skew a
    partition, all of that partition's rows are returned as candidates without being counted.
    """
    num_partitions = choose_task_count(df.sparkSession, df.count(), rows_per_task)
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    partition_id = F.pmod(F.hash("_hash"), F.lit(num_partitions))
    skewed_partitions = (
        hashed_df.groupBy(partition_id)
        .count()
        .filter(F.col("count") > 4 * rows_per_task)
    )
    is_skewed = partition_id.isin(
        [skewed_id for skewed_id, _ in skewed_partitions.collect()]
    )
    counts = (
        hashed_df.filter(~is_skewed)
        .select("_hash")
        .repartition(num_partitions, "_hash")
        .groupBy("_hash")
        .count()
    )
    flagged_df = flag_possible_matches(
        hashed_df, materialize(counts.filter("count > 1").select("_hash")), "_hash"
    )
    return flagged_df.filter(F.col("possible") | is_skewed).drop("_hash", "possible")
