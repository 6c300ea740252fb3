"""Grouped aggregations. All use partial aggregation before the shuffle, so hot keys do not cause skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.numbers import rounded_mean
from aeromart.functions.text import collate_case_accent_insensitive


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; tied rows must be exact duplicates."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def totals_by(df: DataFrame, keys: Sequence[str | Column], measure: str) -> DataFrame:
    """Compute the non-null ``count`` and ``total`` of an integer measure per group; both roll up exactly."""
    return df.groupBy(*keys).agg(
        F.count(measure).alias("count"), F.sum(measure).alias("total")
    )


def means_by(
    totals: DataFrame, attribute: str, merge_spellings: bool = False
) -> DataFrame:
    """Roll the result of :func:`totals_by` up to ``count`` and a four-decimal ``mean`` per attribute value.

    With ``merge_spellings``, grouping is case- and accent-insensitive, and each group is labelled with
    its lexicographically smallest value.
    """
    measures = [
        F.sum("count").alias("count"),
        rounded_mean(F.sum("total"), F.sum("count")).alias("mean"),
    ]
    if not merge_spellings:
        return totals.groupBy(attribute).agg(*measures)
    groups = totals.groupBy(collate_case_accent_insensitive(attribute).alias("_group"))
    return groups.agg(F.min(attribute).alias(attribute), *measures).drop("_group")


def top_k(df: DataFrame, by: str, tie_breaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows, ordered by ``by`` descending and then ``tie_breaker`` ascending."""
    return df.orderBy(F.desc(by), tie_breaker).limit(k)


def row_number_by(by: str, tie_breaker: str, within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number of an aggregated row within its group, ordered by ``by`` descending."""
    return F.row_number().over(
        Window.partitionBy(*within).orderBy(F.desc(by), tie_breaker)
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to their mode, breaking ties by the smallest value."""
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))


def has_multiple_values(column: Column | str) -> Column:
    """Check whether a group has multiple distinct values, avoiding the rounding errors of a variance test."""
    return F.min(column) < F.max(column)


def with_percentiles(
    counts: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Add each group's exact percentiles to a table of values and their ``count``.

    Uses the nearest-rank method: the smallest value whose cumulative share reaches the percentage.
    Using counts bounds each window partition by its number of distinct values rather than input rows.
    """
    running = Window.partitionBy(*keys).orderBy(value_col)
    group = running.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = counts.withColumns(
        {"_reached": F.sum("count").over(running), "_size": F.sum("count").over(group)}
    )
    percentiles = {
        name: F.min(
            F.when(
                F.col("_reached") * 100 >= F.col("_size") * percent, F.col(value_col)
            )
        ).over(group)
        for name, percent in percents.items()
    }
    return ranked.withColumns(percentiles).drop("_reached", "_size")


def percentiles_by(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute the row ``count`` and exact percentiles of a low-cardinality column per group."""
    counts = with_percentiles(
        df.groupBy(*keys, value_col).count(), keys, value_col, percents
    )
    return counts.groupBy(*keys).agg(
        F.sum("count").alias("count"), *(F.min(name).alias(name) for name in percents)
    )
