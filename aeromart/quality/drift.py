"""Measure each incoming file's distribution drift against the baseline raw flight profiles, before loading it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions.numbers import coalesce_zero
from aeromart.operators.frames import union_labelled
from aeromart.operators.profiles import bin_index
from aeromart.quality.profiles import (
    AIRLINE_PROFILE,
    DELAY_PROFILE,
    HISTOGRAM_BINS,
    HISTOGRAM_RANGE,
    store_profiles,
)
from aeromart.sources.csv import file_layouts, parse_lines
from aeromart.sources.inputs import FLIGHT_LINES, FLIGHTS, read_input
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse

PROFILED_COLUMNS = {"airline": "string", "arrival_delay": "double"}


def profile_drift(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return file and baseline value counts and ``drift`` (null if either count is 0) per file and ``profile``.

    Drift is the maximum absolute difference in an airline code's relative frequency, or in the binned CDF
    of arrival delays. The lines are parsed once and aggregated to counts before any shuffle.
    """
    layouts = file_layouts(lines, PROFILED_COLUMNS)
    delay_bin = bin_index(
        F.col("arrival_delay"), *HISTOGRAM_RANGE, HISTOGRAM_BINS
    ).alias("bin")
    parsed = parse_lines(lines, PROFILED_COLUMNS, layouts)
    counts = materialize(parsed.groupBy("file_name", "airline", delay_bin).count())
    comparisons = {
        "airline": (
            "airline",
            warehouse.read(AIRLINE_PROFILE).withColumnRenamed("flights", "count"),
            _compute_category_share_diffs,
        ),
        "arrival_delay": ("bin", warehouse.read(DELAY_PROFILE), _compute_cdf_diffs),
    }
    results = {}
    for profile, (key, baseline, compute_diffs) in comparisons.items():
        baseline_total = baseline.agg(coalesce_zero(F.sum("count"))).first()[0]
        baseline_shares = baseline.withColumn(
            "usual", F.try_divide("count", F.lit(baseline_total))
        ).drop("count")
        file_drift = (
            compute_diffs(_with_shares(counts, key), baseline_shares)
            .groupBy("file_name", "file_values")
            .agg(F.max("gap").alias("drift"))
        )
        results[profile] = layouts.join(file_drift, "file_name", "left").select(
            "file_name",
            coalesce_zero("file_values").alias("file_values"),
            F.lit(baseline_total).cast("bigint").alias("baseline_values"),
            F.when(F.lit(baseline_total > 0), F.col("drift")).alias("drift"),
        )
    return union_labelled("profile", results).select(
        "file_name", "profile", "file_values", "baseline_values", "drift"
    )


def delivery_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both baseline profiles of the raw flights, and measure each incoming file's drift against them."""
    warehouse = Warehouse.temporary(spark)
    store_profiles(warehouse, read_input(spark, data_dir, FLIGHTS))
    return profile_drift(warehouse, read_input(spark, data_dir, FLIGHT_LINES))


def _with_shares(counts: DataFrame, key: str) -> DataFrame:
    key_counts = (
        counts.dropna(subset=key)
        .groupBy("file_name", key)
        .agg(F.sum("count").alias("count"))
    )
    with_file_totals = key_counts.withColumn(
        "file_values", F.sum("count").over(Window.partitionBy("file_name"))
    )
    return with_file_totals.withColumn("share", F.col("count") / F.col("file_values"))


def _compute_category_share_diffs(shares: DataFrame, usual: DataFrame) -> DataFrame:
    """Return each file's maximum difference in airline share from the baseline.

    Of the codes missing from a file, only the most frequent in the baseline can give the maximum.
    That code has the first baseline rank the file skips.
    """
    diffs = shares.join(usual, "airline", "left").withColumn(
        "gap", F.abs(F.col("share") - coalesce_zero("usual"))
    )
    is_contiguous = F.col("place") == F.row_number().over(
        Window.partitionBy("file_name").orderBy(F.asc_nulls_last("place"))
    )
    first_missing_ranks = (
        diffs.withColumn("unbroken", is_contiguous)
        .groupBy("file_name", "file_values")
        .agg(F.max("gap").alias("gap"), (F.count_if("unbroken") + 1).alias("place"))
    )
    return first_missing_ranks.join(usual, "place", "left").withColumn(
        "gap", F.greatest("gap", "usual")
    )


def _compute_cdf_diffs(shares: DataFrame, usual: DataFrame) -> DataFrame:
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(HISTOGRAM_BINS - 1)))
    file_bins = (
        shares.select("file_name", "file_values")
        .distinct()
        .withColumn("bin", all_bins)
        .join(usual, "bin")
    )
    joined = file_bins.join(
        shares.select("file_name", "bin", "share"), ["file_name", "bin"], "left"
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("bin")
    return joined.withColumn(
        "gap",
        F.abs(F.sum(coalesce_zero("share") - F.col("usual")).over(cumulative_window)),
    )
