"""Skew-tolerant operators on time-ordered rows.

Times are integers. Rows are windowed by time bucket (slot); only the first and last row of each
bucket then go through a window over the whole key.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.numbers import floor_to_multiple

Combiners = Mapping[str, Callable[[str], Column]]


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str], slot: int
) -> DataFrame:
    """Add lagged ``previous_<name>`` values for ``time_col`` and ``columns``, dropping each key's first row.

    Times must be unique within a key, so that a bucket holds at most ``slot`` rows.
    """

    def build_lag_columns(window) -> dict[str, Column]:
        return {
            f"previous_{name}": F.lag(name).over(window)
            for name in (time_col, *columns)
        }

    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(time_col)
    bucketed_df = df.withColumn("_slot", floor_to_multiple(F.col(time_col), slot))
    lagged_df = bucketed_df.withColumns(
        {
            **build_lag_columns(bucket_window),
            "_last": F.lead(time_col).over(bucket_window).isNull(),
        }
    )
    has_previous = F.col(f"previous_{time_col}").isNotNull()
    boundary_df = lagged_df.withColumn("_first", ~has_previous).filter(
        F.col("_first") | F.col("_last")
    )
    cross_bucket_df = (
        boundary_df.withColumns(
            build_lag_columns(Window.partitionBy(*keys).orderBy(time_col))
        )
        .filter("_first")
        .drop("_first")
    )
    return (
        lagged_df.unionByName(cross_bucket_df)
        .filter(has_previous)
        .drop("_slot", "_last")
    )


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int | timedelta,
    combine: Combiners,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart (gaps and islands).

    ``combine`` maps each additional column to its aggregate function. All intervals of a key are processed
    in one task, so pre-aggregate them to days or similar, or use :func:`merge_intervals_bucketed`.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = df.withColumn("_opens", F.col(start_col) > previous_max_end + max_gap)
    numbered_df = flagged_df.withColumn("_run", F.count_if("_opens").over(window))
    aggregates = {start_col: F.min, end_col: F.max, **combine}
    merged_df = numbered_df.groupBy(*keys, "_run").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    return merged_df.drop("_run")


def merge_intervals_bucketed(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    combine: Combiners,
    slot: int,
) -> DataFrame:
    """Skew-tolerant :func:`merge_intervals`. Intervals may touch but not overlap; aggregates must be associative."""
    bucketed_df = df.withColumn("_slot", floor_to_multiple(F.col(start_col), slot))
    partial_df = merge_intervals(
        bucketed_df, [*keys, "_slot"], start_col, end_col, max_gap, combine
    )
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(start_col)
    is_boundary = (
        F.lag(start_col).over(bucket_window).isNull()
        | F.lead(start_col).over(bucket_window).isNull()
    )
    partial_df = partial_df.withColumn("_at_edge", is_boundary).drop("_slot")
    cross_bucket_df = merge_intervals(
        partial_df.filter("_at_edge"), keys, start_col, end_col, max_gap, combine
    )
    return (
        partial_df.filter(~F.col("_at_edge"))
        .drop("_at_edge")
        .unionByName(cross_bucket_df)
    )
