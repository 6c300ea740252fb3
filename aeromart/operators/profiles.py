"""Data profiling for raw columns. Each profile scans its input once and shuffles only counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.numbers import coalesce_zero
from aeromart.operators.frames import explode_variants


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``count`` of each non-null value in a column."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).count()


def bin_index(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the zero-based :func:`histogram` bin of a value, or null if it is out of range."""
    width = (high - low) / num_bins
    # Floating-point division can put a value near an edge in the wrong bin, so check against the bin edges.
    estimate = F.floor((value - low) / width)
    index = (
        estimate
        - (value < low + estimate * width).cast("int")
        + (value >= low + (estimate + 1) * width).cast("int")
    )
    return F.when(value.between(low, high), F.least(index, F.lit(num_bins - 1)))


def histogram(
    df: DataFrame, column: str, low: float, high: float, num_bins: int
) -> DataFrame:
    """Count values in equal-width bins, returning ``bin, bin_start, bin_end, count`` for every bin, even if empty.

    Bins are half-open, except the last, which also includes its upper edge. Out-of-range values are ignored.
    """
    if num_bins < 1 or not low < high:
        raise ValueError("a histogram needs at least one bin, and low below high")
    width = (high - low) / num_bins
    in_range_df = df.filter(F.col(column).between(low, high))
    counts = in_range_df.groupBy(
        bin_index(F.col(column), low, high, num_bins).alias("id")
    ).count()
    all_bins = df.sparkSession.range(0, num_bins, 1, 1).join(counts, "id", "left")
    return all_bins.select(
        F.col("id").cast("int").alias("bin"),
        (low + F.col("id") * width).alias("bin_start"),
        (low + (F.col("id") + 1) * width).alias("bin_end"),
        coalesce_zero("count").alias("count"),
    ).orderBy("bin")


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count, exact distinct count, most frequent value's count and numeric min/max."""
    dtypes = dict(df.dtypes)
    string_cols = [name for name in columns if dtypes[name] == "string"]
    numeric_cols = [
        F.col(name).cast("double").alias(name)
        for name in columns
        if name not in string_cols
    ]
    # Seed each column with a zero count so that it appears in the result even if the input is empty.
    seed_row = {
        "text": F.lit(None).cast("string"),
        "number": F.lit(None).cast("double"),
        "count": F.lit(0),
    }
    counts = df.sparkSession.range(0, 1, 1, 1).select(
        explode_variants("column_name", dict.fromkeys(columns, seed_row))
    )
    for value_col, selected_cols in {
        "text": string_cols,
        "number": numeric_cols,
    }.items():
        if selected_cols:
            unpivoted_df = df.select(*selected_cols).unpivot(
                [], None, "column_name", value_col
            )
            counts = counts.unionByName(
                unpivoted_df.groupBy("column_name", value_col).count(),
                allowMissingColumns=True,
            )
    is_not_null = F.col("text").isNotNull() | F.col("number").isNotNull()
    return counts.groupBy("column_name").agg(
        F.sum(F.when(~is_not_null, F.col("count"))).alias("null_count"),
        F.count_if(is_not_null).alias("distinct_count"),
        coalesce_zero(F.max(F.when(is_not_null, F.col("count")))).alias("top_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
