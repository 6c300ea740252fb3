"""The three standard post-load reports: most delayed airlines, most delayed major airports, weekday vs. weekend.

Facts are pre-aggregated by surrogate key before the dimension join. Results are grouped by name, so codes
that share a name are combined. Means are rounded to four decimals, and ties are broken by name, ascending.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions.dates import day_type, is_weekend
from aeromart.operators.aggregates import means_by, top_k, totals_by
from aeromart.plans.dimensions import build_code_dimension
from aeromart.plans.facts import (
    filter_loadable,
    build_keyed_flights,
    read_loaded_flights,
)
from aeromart.schema import D_AIRLINES, D_AIRPORTS
from aeromart.sources.inputs import FlightInputs

TOP_N = 10
MAJOR_AIRPORT_FLIGHTS = 50_000
MAJOR_AIRPORT_PERCENT = 1


def top_airlines(
    facts: DataFrame,
    d_airlines: DataFrame,
    k: int = TOP_N,
    merge_spellings: bool = False,
) -> DataFrame:
    """Return the top ``k`` airline names by mean arrival delay, in descending order.

    ``merge_spellings`` makes grouping case- and accent-insensitive, like the default collation of many databases.
    """
    totals = totals_by(facts, ["airline_id"], "arrival_delay").join(
        d_airlines, "airline_id"
    )
    most_delayed = top_k(
        means_by(totals, "airline", merge_spellings), "mean", "airline", k
    )
    return most_delayed.select(
        F.col("airline").alias("airline_name"), F.col("mean").alias("average_delay")
    )


def top_airports(
    facts: DataFrame,
    d_airports: DataFrame,
    k: int = TOP_N,
    major_flights: int = MAJOR_AIRPORT_FLIGHTS,
    major_percent: float | None = None,
    merge_spellings: bool = False,
) -> DataFrame:
    """Return the top ``k`` major origin airport names by mean departure delay, with their flight counts.

    An airport is major if it has more than ``major_flights`` departures or, when set, more than
    ``major_percent`` percent of all departures. The relative threshold lets airports qualify in small datasets.
    """
    totals = totals_by(
        facts, [F.col("origin_airport_id").alias("airport_id")], "departure_delay"
    )
    means = means_by(totals.join(d_airports, "airport_id"), "airport", merge_spellings)
    return top_k(
        filter_major_airports(means, major_flights, major_percent), "mean", "airport", k
    ).select(
        F.col("airport").alias("airport_name"),
        F.col("count").alias("total_flights"),
        F.col("mean").alias("average_departure_delay"),
    )


def filter_major_airports(
    airport_stats: DataFrame, major_flights: int, major_percent: float | None = None
) -> DataFrame:
    """Keep airports whose ``count`` exceeds ``major_flights`` or ``major_percent`` percent of the total.

    Expects one row per airport name.
    """
    is_major = F.col("count") > major_flights
    if major_percent is not None:
        is_major |= (
            F.col("count") * 100
            > F.sum("count").over(Window.partitionBy()) * major_percent
        )
    return airport_stats.withColumn("major", is_major).filter("major").drop("major")


def delay_by_day_type(facts: DataFrame, d_time: DataFrame) -> DataFrame:
    """Return the mean arrival delay for weekdays and weekends, in that order."""
    return _mean_delay_by_day_type(
        totals_by(facts, ["time_id"], "arrival_delay").join(d_time, "time_id")
    )


def _mean_delay_by_day_type(totals: DataFrame) -> DataFrame:
    label = day_type(F.col("is_weekend")).alias("day_type")
    means = means_by(totals, "is_weekend").orderBy("is_weekend")
    return means.select(
        "is_weekend", F.col("mean").alias("average_arrival_delay"), label
    )


def top_airlines_by_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airlines with the highest mean arrival delay, in one scan of the raw flights."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    return top_airlines(
        filter_loadable(build_keyed_flights(inputs)),
        build_code_dimension(inputs.airlines, D_AIRLINES),
    )


def top_airports_by_departure_delay(
    spark: SparkSession, data_dir: str, merge_spellings: bool = False
) -> DataFrame:
    """Return the ten most delayed origins among those with over 50,000 departures or over 1% of all departures."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    facts = filter_loadable(build_keyed_flights(inputs))
    d_airports = build_code_dimension(inputs.airports, D_AIRPORTS)
    return top_airports(
        facts,
        d_airports,
        major_percent=MAJOR_AIRPORT_PERCENT,
        merge_spellings=merge_spellings,
    )


def top_airports_with_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport ranking with case- and accent-insensitive grouping of names."""
    return top_airports_by_departure_delay(spark, data_dir, merge_spellings=True)


def weekday_weekend_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean arrival delay on weekdays and weekends, in one scan of the raw flights."""
    flights = read_loaded_flights(spark, data_dir)
    return _mean_delay_by_day_type(
        totals_by(
            flights, [is_weekend("flight_date").alias("is_weekend")], "arrival_delay"
        )
    )
