"""Daily airport reachability and earliest arrivals, based on actual flight times."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions.dates import date_to_epoch_minutes
from aeromart.movements.connections import MIN_CONNECTION_MINUTES
from aeromart.movements.timeline import with_trip_times
from aeromart.operators.aggregates import most_frequent
from aeromart.plans.facts import ROUTE, read_loaded_flights
from aeromart.sources.scratch import materialize


def find_busiest_origin(flights: DataFrame) -> str | None:
    """Return the origin with the most flights, breaking ties by the smallest airport code."""
    return (
        flights.groupBy("origin_airport")
        .count()
        .agg(most_frequent("origin_airport", "count"))
        .first()[0]
    )


def find_earliest_arrivals(
    flights: DataFrame,
    origin: str | None,
    connection_minutes: int = MIN_CONNECTION_MINUTES,
) -> DataFrame:
    """Find the earliest arrival from ``origin`` per flight date and airport, and the fewest ``legs`` achieving it.

    ``arrival_minute`` is measured from midnight on the flight date. Each iteration adds one leg to the
    journeys improved by the previous iteration, for all dates at once, until no arrival improves.
    """
    pruned_flights = materialize(
        _prune_dominated_flights(flights.filter(F.col("destination_airport") != origin))
    )

    def select_arrivals(df: DataFrame, legs: int) -> DataFrame:
        airport = F.col("destination_airport").alias("airport")
        return df.select(
            "flight_date",
            airport,
            F.col("arrives").alias("arrival_minute"),
            F.lit(legs).alias("legs"),
        )

    candidates = select_arrivals(
        pruned_flights.filter(F.col("origin_airport") == origin), 1
    )
    for legs in count(1):
        earliest_arrivals = materialize(_keep_earliest(candidates, legs))
        frontier = earliest_arrivals.filter(F.col("legs") == legs).withColumnRenamed(
            "airport", "origin_airport"
        )
        if frontier.isEmpty():
            return earliest_arrivals
        onward_flights = pruned_flights.join(
            frontier, ["flight_date", "origin_airport"]
        )
        valid_connections = onward_flights.filter(
            F.col("leaves") >= F.col("arrival_minute") + connection_minutes
        )
        candidates = earliest_arrivals.unionByName(
            select_arrivals(valid_connections, legs + 1)
        )


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, find how early every airport could be reached from the busiest one."""
    flights = read_loaded_flights(spark, data_dir)
    return find_earliest_arrivals(flights, find_busiest_origin(flights))


def _keep_earliest(candidates: DataFrame, legs: int) -> DataFrame:
    """Keep the earliest arrival per date and airport, preferring the existing journey with fewer legs on a tie."""
    earliest = F.min("arrival_minute")
    previous_earliest = F.min(F.when(F.col("legs") < legs, F.col("arrival_minute")))
    fewest_legs = F.when(earliest == previous_earliest, F.min("legs")).otherwise(legs)
    return candidates.groupBy("flight_date", "airport").agg(
        earliest.alias("arrival_minute"), fewest_legs.alias("legs")
    )


def _prune_dominated_flights(flights: DataFrame) -> DataFrame:
    """Drop a flight if another on the same date and route departs later and arrives no later.

    At most one flight remains per route, date and minute, which bounds iteration cost regardless of flight volume.
    """

    def minutes_since_midnight(time_col: str) -> Column:
        return (F.col(time_col) - date_to_epoch_minutes("flight_date")).cast("int")

    valid_df = with_trip_times(flights).filter(
        F.col("actual_arrival") > F.col("actual_departure")
    )
    departures = valid_df.groupBy(
        "flight_date",
        *ROUTE,
        minutes_since_midnight("actual_departure").alias("leaves")
    )
    fastest = departures.agg(
        F.min(minutes_since_midnight("actual_arrival")).alias("arrives")
    )
    route_window = Window.partitionBy("flight_date", *ROUTE).orderBy(F.desc("leaves"))
    later = route_window.rowsBetween(Window.unboundedPreceding, -1)
    flagged = fastest.withColumn(
        "beaten",
        F.coalesce(F.min("arrives").over(later) <= F.col("arrives"), F.lit(False)),
    )
    return flagged.filter(~F.col("beaten")).drop("beaten")
