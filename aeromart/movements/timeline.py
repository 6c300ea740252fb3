"""Planned and actual departure and arrival times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.dates import hhmm_to_minutes, date_to_epoch_minutes
from aeromart.functions.predicates import all_not_null


def with_departure_times(flights: DataFrame) -> DataFrame:
    """Add ``planned_departure`` and ``actual_departure``, dropping flights with no scheduled departure.

    Times are minutes since the Unix epoch, so ranges that cross midnight need no special handling.
    """
    planned_departure = date_to_epoch_minutes("flight_date") + hhmm_to_minutes(
        F.col("scheduled_departure")
    )
    df = flights.filter(all_not_null("scheduled_departure")).withColumn(
        "planned_departure", planned_departure
    )
    return df.withColumn(
        "actual_departure", F.col("planned_departure") + F.col("departure_delay")
    )


def with_trip_times(flights: DataFrame) -> DataFrame:
    """Add planned and actual departure and arrival times, dropping flights with no scheduled departure or duration."""
    df = with_departure_times(flights.filter(all_not_null("scheduled_time")))
    df = df.withColumn(
        "planned_arrival", F.col("planned_departure") + F.col("scheduled_time")
    )
    return df.withColumn(
        "actual_arrival", F.col("planned_arrival") + F.col("arrival_delay")
    )
