"""Count scheduled flight connections and those missed due to delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.movements.timeline import with_trip_times
from aeromart.operators.frames import explode_variants
from aeromart.operators.ranges import count_pairs
from aeromart.plans.facts import ROUTE, read_loaded_flights
from aeromart.sources.scratch import materialize

MIN_CONNECTION_MINUTES = 30
MAX_CONNECTION_MINUTES = 120


def count_connections(
    flights: DataFrame,
    min_minutes: int = MIN_CONNECTION_MINUTES,
    max_minutes: int = MAX_CONNECTION_MINUTES,
) -> DataFrame:
    """Count scheduled and missed connections per airport and airline.

    A connection pairs an arrival with a departure scheduled ``min_minutes`` to ``max_minutes`` later. It
    is missed if the actual layover is shorter than ``min_minutes``. The number of pairs at a hub grows
    quadratically, so they are counted without being materialized.
    """
    keys = ["airport", "airline"]
    ready_times = {
        "x": F.col("planned_arrival") + min_minutes,
        "y": F.col("actual_arrival") + min_minutes,
    }
    departure_times = {"x": F.col("planned_departure"), "y": F.col("actual_departure")}
    # A flight that returns to its origin with a negative scheduled duration would count as connecting to itself.
    is_self_match = F.col("origin_airport") == F.col("destination_airport")
    is_self_match &= F.col("scheduled_time").between(-max_minutes, -min_minutes)
    roles = {
        "arrival": {
            "airport": F.col("destination_airport"),
            **ready_times,
            "probes": F.lit(1),
            "points": F.lit(0),
        },
        "departure": {
            "airport": F.col("origin_airport"),
            **departure_times,
            "probes": F.lit(0),
            "points": F.lit(1),
        },
    }
    is_missed_self_match = F.when(
        is_self_match, departure_times["y"] < ready_times["y"]
    ).alias("loop_is_missed")
    time_columns = (
        "planned_departure",
        "actual_departure",
        "planned_arrival",
        "actual_arrival",
    )
    trips = materialize(
        with_trip_times(flights).select(
            "airline", *ROUTE, *time_columns, is_missed_self_match
        )
    )
    pair_counts = count_pairs(
        trips.select("airline", explode_variants("role", roles)),
        keys,
        max_minutes - min_minutes + 1,
    )
    self_match_adjustments = trips.filter(F.isnotnull("loop_is_missed")).selectExpr(
        "airline",
        "destination_airport AS airport",
        "-1 AS in_range",
        "-int(loop_is_missed) AS below",
    )
    return (
        pair_counts.unionByName(self_match_adjustments)
        .groupBy(*keys)
        .agg(F.sum("in_range").alias("connections"), F.sum("below").alias("missed"))
        .filter(F.col("connections") > 0)
        .withColumn("missed_share", F.col("missed") / F.col("connections"))
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled connections and those missed due to delays, per airport and airline."""
    return count_connections(read_loaded_flights(spark, data_dir))
