"""Reports on airports and their routes. ``loaded`` is the result of ``get_loaded_flights`` or ``Star.flights``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions.dates import ceil_to_utc_date
from aeromart.functions.delays import LATE_MINUTES
from aeromart.functions.numbers import coalesce_zero, rounded_mean
from aeromart.maintenance.airports import PRECEDENCE_COLUMNS, filter_valid_changes
from aeromart.operators.aggregates import (
    latest_per_key,
    most_frequent,
    row_number_by,
    totals_by,
)
from aeromart.operators.joins import join_as_of, join_lookup
from aeromart.operators.sequences import merge_intervals
from aeromart.plans.facts import ROUTE, get_loaded_flights, read_loaded_flights
from aeromart.sources.inputs import AIRPORT_CHANGES, FlightInputs, read_input
from aeromart.sources.scratch import materialize


def aggregate_traffic_by_role(loaded: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate traffic and delay per known airport as origin and destination, including airports with no flights."""
    route_airline_totals = materialize(
        loaded.groupBy(*ROUTE, "airline").agg(
            F.count("*").alias("flights"),
            F.sum("departure_delay").alias("departure_minutes"),
            F.sum("arrival_delay").alias("arrival_minutes"),
        )
    )
    origin, destination = (
        F.col(airport_col).alias("iata_code") for airport_col in ROUTE
    )
    departures = route_airline_totals.groupBy(origin).agg(
        F.sum("flights").alias("departures"),
        F.count_distinct("destination_airport").alias("destinations"),
        (F.sum("departure_minutes") / F.sum("flights")).alias(
            "average_departure_delay"
        ),
    )
    arrivals = route_airline_totals.groupBy(destination).agg(
        F.sum("flights").alias("arrivals"),
        (F.sum("arrival_minutes") / F.sum("flights")).alias("average_arrival_delay"),
    )
    airline_counts = route_airline_totals.groupBy(origin, "airline").agg(
        F.sum("flights").alias("flights")
    )
    top_airlines = airline_counts.groupBy("iata_code").agg(
        most_frequent("airline", "flights").alias("top_airline")
    )
    summary = airports.select("iata_code")
    for metrics in (departures, arrivals, top_airlines):
        summary = summary.join(metrics, "iata_code", "left")
    count_cols = [
        coalesce_zero(name).alias(name)
        for name in ("departures", "arrivals", "destinations")
    ]
    return summary.select(
        "iata_code",
        *count_cols,
        "average_departure_delay",
        "average_arrival_delay",
        "top_airline",
    )


def find_most_delayed_routes(
    loaded: DataFrame, airports: DataFrame, k: int = 3, min_flights: int = 20
) -> DataFrame:
    """Return each origin's top ``k`` routes by mean arrival delay, among those with ``min_flights`` or more flights."""
    routes = (
        totals_by(loaded, ROUTE, "arrival_delay")
        .filter(F.col("count") >= min_flights)
        .withColumn(
            "average_arrival_delay", rounded_mean(F.col("total"), F.col("count"))
        )
        .withColumn(
            "place",
            row_number_by(
                "average_arrival_delay",
                "destination_airport",
                within=["origin_airport"],
            ),
        )
        .filter(F.col("place") <= k)
    )
    name_cols = ("origin_name", "destination_name")
    for airport_col, name_col in zip(ROUTE, name_cols):
        routes = join_lookup(
            routes, airport_col, airports, "iata_code", {name_col: "airport"}
        )
    return routes.select(
        *ROUTE,
        *name_cols,
        "place",
        F.col("count").alias("flights"),
        "average_arrival_delay",
    )


def rolling_delay(loaded: DataFrame, days: int = 7) -> DataFrame:
    """Compute each origin's daily mean departure delay and its rolling mean over ``days`` calendar days.

    The window ends on, and includes, the row's date.
    """
    window = (
        Window.partitionBy("origin_airport")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_count = F.sum("count").over(window)
    rolling_total = F.sum("total").over(window)
    return _aggregate_daily_departures(loaded).select(
        "origin_airport",
        "flight_date",
        F.col("count").alias("flights"),
        (F.col("total") / F.col("count")).alias("average_delay"),
        rolling_count.alias(f"flights_{days}d"),
        (rolling_total / rolling_count).alias(f"average_delay_{days}d"),
    )


def find_disruption_streaks(loaded: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive dates on which an origin's mean departure delay was at least ``LATE_MINUTES``."""
    delayed_days = _aggregate_daily_departures(loaded).filter(
        F.col("total") >= F.col("count") * LATE_MINUTES
    )
    intervals = delayed_days.withColumns(
        {"first_date": F.col("flight_date"), "last_date": F.col("flight_date")}
    )
    aggs = {"count": F.sum, "total": F.sum}
    streaks = merge_intervals(
        intervals,
        ["origin_airport"],
        "first_date",
        "last_date",
        max_gap=1,
        combine=aggs,
    ).select(
        "origin_airport",
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).alias("days"),
        F.col("count").alias("flights"),
        (F.col("total") / F.col("count")).alias("average_departure_delay"),
    )
    return streaks.filter(F.col("days") >= min_days)


def aggregate_delay_by_name_as_of(
    loaded: DataFrame, airports: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate departure delay by origin and the airport name in effect at the start of the flight date."""
    name_changes = filter_valid_changes(changes).withColumn(
        "flight_date", ceil_to_utc_date("changed_at")
    )
    name_history = airports.unionByName(
        latest_per_key(name_changes, ["iata_code", "flight_date"], PRECEDENCE_COLUMNS),
        allowMissingColumns=True,
    ).select(
        F.col("iata_code").alias("origin_airport"),
        "flight_date",
        F.col("airport").alias("airport_name"),
    )
    daily_totals = join_as_of(
        _aggregate_daily_departures(loaded),
        name_history,
        ["origin_airport"],
        "flight_date",
    )
    return daily_totals.groupBy("origin_airport", "airport_name").agg(
        F.sum("count").alias("flights"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
        (F.sum("total") / F.sum("count")).alias("average_departure_delay"),
    )


def _aggregate_daily_departures(loaded: DataFrame) -> DataFrame:
    return totals_by(loaded, ["origin_airport", "flight_date"], "departure_delay")


def airport_traffic_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each airport's traffic and delay as an origin and as a destination."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    return aggregate_traffic_by_role(get_loaded_flights(inputs), inputs.airports)


def worst_routes_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each airport's three routes with the highest mean arrival delay."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    return find_most_delayed_routes(get_loaded_flights(inputs), inputs.airports)


def airport_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's daily departure delay and its trailing seven-day mean."""
    return rolling_delay(read_loaded_flights(spark, data_dir))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more days on which an airport's departures were late on average."""
    return find_disruption_streaks(read_loaded_flights(spark, data_dir))


def delay_by_airport_name_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departure delay by airport name as of the flight date."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    return aggregate_delay_by_name_as_of(
        get_loaded_flights(inputs),
        inputs.airports,
        read_input(spark, data_dir, AIRPORT_CHANGES),
    )
