"""Detect gaps in the fact table's date coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.operators.sequences import merge_intervals
from aeromart.plans.facts import is_loadable, build_keyed_flights
from aeromart.sources.inputs import FlightInputs


def find_calendar_gaps(inputs: FlightInputs) -> DataFrame:
    """Return the maximal date ranges with no loaded flights, between the first and last date in the raw data.

    ``raw_rows`` counts the rejected rows in each gap, and is 0 if the source had no rows for those dates.
    """
    aggregations = F.count("*").alias("rows"), F.max(is_loadable()).alias("loaded")
    daily_stats = build_keyed_flights(inputs).groupBy("flight_date").agg(*aggregations)
    # Each source date's interval also covers the missing dates before the next source date.
    interval_end = F.coalesce(
        F.lead("flight_date").over(Window.orderBy("flight_date")) - 1, "flight_date"
    )
    intervals = daily_stats.select(
        F.date_add("flight_date", F.col("loaded").cast("int")).alias("gap_start"),
        interval_end.alias("gap_end"),
        F.when(F.col("loaded"), 0).otherwise(F.col("rows")).alias("raw_rows"),
    )
    gap_intervals = intervals.filter(F.col("gap_start") <= F.col("gap_end"))
    gaps = merge_intervals(
        gap_intervals,
        [],
        "gap_start",
        "gap_end",
        max_gap=1,
        combine={"raw_rows": F.sum},
    )
    return gaps.select(
        "gap_start",
        "gap_end",
        (F.datediff("gap_end", "gap_start") + 1).alias("days"),
        "raw_rows",
    )


def calendar_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from the fact table, and whether their source rows were absent or rejected."""
    return find_calendar_gaps(FlightInputs.from_folder(spark, data_dir))
