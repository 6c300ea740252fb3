"""Intermediate steps in building the profiles from the raw flights and the three reports from the fact table."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.functions.dates import is_weekend
from aeromart.functions.predicates import all_not_null
from aeromart.inspection.dimension_steps import build_all_dimensions
from aeromart.operators.aggregates import means_by, top_k, totals_by
from aeromart.operators.joins import join_lookup
from aeromart.operators.profiles import value_counts
from aeromart.plans.facts import (
    filter_loadable,
    build_keyed_flights,
    read_loaded_flights,
    with_time_key,
)
from aeromart.quality.profiles import airline_frequencies
from aeromart.reports.standard import (
    MAJOR_AIRPORT_FLIGHTS,
    MAJOR_AIRPORT_PERCENT,
    TOP_N,
    filter_major_airports,
)
from aeromart.schema import D_AIRLINES, D_AIRPORTS, D_TIME
from aeromart.sources.inputs import FLIGHTS, FlightInputs, read_input


def non_null_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null raw arrival delays used for the histogram, before its range filter."""
    return (
        read_input(spark, data_dir, FLIGHTS)
        .filter(all_not_null("arrival_delay"))
        .select("line_no", "arrival_delay")
    )


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airline codes by frequency, as in the airline profile."""
    return airline_frequencies(read_input(spark, data_dir, FLIGHTS)).select(
        "place", "airline"
    )


def join_fact_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline report input: the airline name and arrival delay of each fact row."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    facts = filter_loadable(build_keyed_flights(inputs))
    airlines = build_all_dimensions(inputs)[D_AIRLINES]
    joined_df = join_lookup(
        facts, "airline_id", airlines, "airline_id", {"airline_name": "airline"}
    )
    return joined_df.select("line_no", "airline_name", "arrival_delay")


def join_fact_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport report input: the origin airport name and departure delay of each fact row."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    facts = filter_loadable(build_keyed_flights(inputs))
    airports = build_all_dimensions(inputs)[D_AIRPORTS]
    joined_df = join_lookup(
        facts, "origin_airport_id", airports, "airport_id", {"airport_name": "airport"}
    )
    return joined_df.select("line_no", "airport_name", "departure_delay")


def join_fact_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day type report input: the date key, weekend flag and arrival delay of each fact row."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    joined_df = with_time_key(
        filter_loadable(build_keyed_flights(inputs)),
        build_all_dimensions(inputs)[D_TIME],
        "is_weekend",
    )
    return joined_df.select("line_no", "time_id", "is_weekend", "arrival_delay")


def grouped_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count and mean arrival delay per airline name, before the report's top-ten limit."""
    return means_by(
        totals_by(
            join_fact_airlines(spark, data_dir), ["airline_name"], "arrival_delay"
        ),
        "airline_name",
    )


def grouped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded flights per origin airport name."""
    return value_counts(join_fact_origin(spark, data_dir), "airport_name")


def having_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin airport names with enough flights to qualify for the airport report."""
    return filter_major_airports(
        grouped_count(spark, data_dir), MAJOR_AIRPORT_FLIGHTS, MAJOR_AIRPORT_PERCENT
    )


def top_k_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten origin airport names by mean departure delay, without the major airport filter."""
    totals = totals_by(
        join_fact_origin(spark, data_dir), ["airport_name"], "departure_delay"
    )
    return top_k(means_by(totals, "airport_name"), "mean", "airport_name", TOP_N)


def sort_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count and total arrival delay for the day type report, weekdays first."""
    weekend_flag = is_weekend("flight_date").alias("is_weekend")
    return totals_by(
        read_loaded_flights(spark, data_dir), [weekend_flag], "arrival_delay"
    ).orderBy("is_weekend")
