"""Aircraft rotations: turnaround times and delay propagation between consecutive legs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions.dates import MINUTES_PER_DAY
from aeromart.functions.delays import is_late
from aeromart.functions.predicates import all_not_null
from aeromart.movements.timeline import with_departure_times, with_trip_times
from aeromart.operators.sequences import merge_intervals_bucketed, with_previous
from aeromart.plans.facts import ROUTE, read_loaded_flights

# Limits skew: a bucket fits in one task even for a placeholder tail number with a leg every minute.
BUCKET_MINUTES = 16 * MINUTES_PER_DAY


def turnarounds(loaded: DataFrame) -> DataFrame:
    """Return the planned and actual ground minutes before each leg, excluding each aircraft's first.

    Ground times may be negative or span days; ``same_airport`` is false if an intermediate leg is missing.
    """
    lag_columns = ["line_no", "arrival_delay", "planned_arrival", "destination_airport"]
    legs = _with_previous_leg(with_trip_times(loaded), lag_columns)
    ground_time = F.col("planned_departure") - F.col("previous_planned_arrival")
    return legs.select(
        "line_no",
        "tail_number",
        "previous_line_no",
        F.col("previous_arrival_delay").alias("inbound_delay"),
        ground_time.alias("planned_ground_minutes"),
        (
            ground_time + F.col("departure_delay") - F.col("previous_arrival_delay")
        ).alias("actual_ground_minutes"),
        (F.col("previous_destination_airport") == F.col("origin_airport")).alias(
            "same_airport"
        ),
    )


def find_propagation_chains(
    loaded: DataFrame, max_gap_minutes: int = 12 * 60
) -> DataFrame:
    """Find maximal chains in which each leg departs late from the airport where the previous leg arrived late.

    ``knock_on_minutes`` sums the departure delay of all legs but the first.
    """
    legs = _with_previous_leg(
        with_departure_times(loaded),
        ["line_no", "arrival_delay", "destination_airport"],
    )
    has_propagated_delay = (
        (F.col("previous_destination_airport") == F.col("origin_airport"))
        & is_late("previous_arrival_delay")
        & is_late("departure_delay")
        & (
            F.col("planned_departure") - F.col("previous_planned_departure")
            <= max_gap_minutes
        )
    )
    # Each link is the interval between two departures, so consecutive links in a chain share an endpoint.
    links = legs.filter(has_propagated_delay).select(
        "tail_number",
        F.col("previous_planned_departure").alias("start"),
        F.col("planned_departure").alias("end"),
        F.col("previous_line_no").alias("first_line_no"),
        F.col("line_no").alias("last_line_no"),
        F.lit(1).alias("links"),
        F.col("departure_delay").alias("knock_on_minutes"),
    )
    aggregations = {
        "first_line_no": lambda name: F.min_by(name, "start"),
        "last_line_no": lambda name: F.max_by(name, "end"),
        "links": F.sum,
        "knock_on_minutes": F.sum,
    }
    chains = merge_intervals_bucketed(
        links, ["tail_number"], "start", "end", 0, aggregations, BUCKET_MINUTES
    )
    legs_in_chain = (F.col("links") + 1).alias("legs")
    return chains.select(
        "first_line_no",
        "last_line_no",
        "tail_number",
        legs_in_chain,
        "knock_on_minutes",
    )


def _with_previous_leg(flights: DataFrame, lag_columns: Sequence[str]) -> DataFrame:
    """Deduplicate by aircraft and planned departure, keeping the first line, and add the previous leg's columns."""
    dedup_keys = ["tail_number", "planned_departure"]
    columns = dict.fromkeys([*dedup_keys, *lag_columns, *ROUTE, "departure_delay"])
    # Spark applies the window group limit in each task, so duplicates are pruned before the shuffle.
    row_num = F.row_number().over(Window.partitionBy(*dedup_keys).orderBy("line_no"))
    legs = (
        flights.filter(all_not_null("tail_number"))
        .select(*columns, row_num.alias("copy"))
        .filter(F.col("copy") == 1)
    )
    return with_previous(
        legs.drop("copy"),
        ["tail_number"],
        "planned_departure",
        lag_columns,
        BUCKET_MINUTES,
    )


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each flight with the same aircraft's previous one, to compare planned and actual ground time."""
    return turnarounds(read_loaded_flights(spark, data_dir))


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how an arrival delay propagates through an aircraft's subsequent flights."""
    return find_propagation_chains(read_loaded_flights(spark, data_dir))
