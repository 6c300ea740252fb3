"""Network-wide delay reports: by distance, by hour and weekday, and as a three-dimensional cube."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.dates import WEEKDAY_NAMES, hhmm_to_hour, is_weekend
from aeromart.functions.delays import is_late
from aeromart.functions.numbers import floor_to_multiple
from aeromart.functions.predicates import all_not_null
from aeromart.operators.aggregates import totals_by, has_multiple_values
from aeromart.operators.joins import join_lookup
from aeromart.plans.facts import DELAYS, get_loaded_flights, read_loaded_flights
from aeromart.sources.inputs import FlightInputs


def recovery_by_distance(loaded: DataFrame, band_miles: int = 250) -> DataFrame:
    """Compute the minutes recovered en route and the on-time arrival share of late departures, per distance band."""
    recovered_minutes = F.col("departure_delay") - F.col("arrival_delay")
    both_delays_vary = has_multiple_values("departure_delay") & has_multiple_values(
        "arrival_delay"
    )
    stddev_product = F.stddev_pop("departure_delay") * F.stddev_pop("arrival_delay")
    return (
        loaded.filter(is_late("departure_delay"))
        .groupBy(floor_to_multiple(F.col("distance"), band_miles).alias("band_start"))
        .agg(
            F.count("*").alias("flights"),
            F.avg(recovered_minutes).alias("average_gain"),
            F.stddev_samp(recovered_minutes).alias("gain_stddev"),
            (F.count_if(~is_late("arrival_delay")) / F.count("*")).alias(
                "recovered_share"
            ),
            # corr() would raise a division-by-zero error when either delay is constant.
            F.when(both_delays_vary, F.covar_pop(*DELAYS) / stddev_product).alias(
                "delay_correlation"
            ),
        )
    )


def build_delay_cube(
    loaded: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Build a cube of delay measures over airline name, origin state and day type.

    ``total_level`` is the grouping ID, with bits 4, 2 and 1 set when the respective dimension is rolled
    up. It distinguishes a subtotal from an airport with a null state. Flights are pre-aggregated to the
    finest grain so that the cube does not expand every flight into eight rows.
    """
    flights = loaded.select(
        "airline",
        "origin_airport",
        is_weekend("flight_date").alias("is_weekend"),
        *DELAYS,
    )
    flights = join_lookup(
        flights, "airline", airlines, "iata_code", {"airline_name": "airline"}
    )
    flights = join_lookup(
        flights, "origin_airport", airports, "iata_code", {"origin_state": "state"}
    )
    dimensions = ["airline_name", "origin_state", "is_weekend"]
    totals = flights.groupBy(*dimensions).agg(
        F.count("*").alias("count"),
        F.count_if(is_late("arrival_delay")).alias("late"),
        *(F.sum(delay).alias(delay) for delay in DELAYS),
    )
    measures = {
        "flights": F.sum("count"),
        "late_flights": F.sum("late"),
        **{f"average_{delay}": F.sum(delay) / F.sum("count") for delay in DELAYS},
    }
    grouping_id = F.grouping_id().cast("int").alias("total_level")
    cube = totals.cube(*dimensions).agg(
        grouping_id, *(expr.alias(name) for name, expr in measures.items())
    )
    return cube.select("total_level", *dimensions, *measures)


def pivot_delay_by_hour_and_weekday(loaded: DataFrame) -> DataFrame:
    """Pivot mean departure delay to one row per scheduled hour and one column per day of the week."""
    hour = hhmm_to_hour(F.col("scheduled_departure")).alias("departure_hour")
    scheduled_flights = loaded.filter(all_not_null("scheduled_departure"))
    totals = totals_by(
        scheduled_flights,
        [hour, F.weekday("flight_date").alias("weekday")],
        "departure_delay",
    )
    mean = F.col("total") / F.col("count")
    weekday_cols = [
        F.max(F.when(F.col("weekday") == i, mean)).alias(name)
        for i, name in enumerate(WEEKDAY_NAMES)
    ]
    return totals.groupBy("departure_hour").agg(
        F.sum("count").alias("flights"), *weekday_cols
    )


def delay_recovery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much delay late departures recover en route, by flight distance."""
    return recovery_by_distance(read_loaded_flights(spark, data_dir))


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delays in a cube over airline, origin state and day type."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    return build_delay_cube(
        get_loaded_flights(inputs), inputs.airlines, inputs.airports
    )


def delay_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate mean departure delay by scheduled hour and day of the week."""
    return pivot_delay_by_hour_and_weekday(read_loaded_flights(spark, data_dir))
