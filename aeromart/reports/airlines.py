"""Reports that compare airlines. ``loaded`` is the result of ``get_loaded_flights`` or ``Star.flights``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions.delays import PERCENTILES, is_late
from aeromart.functions.predicates import all_not_null
from aeromart.operators.aggregates import percentiles_by, totals_by
from aeromart.operators.frames import explode_variants
from aeromart.operators.joins import semi_join_lookup, join_lookup
from aeromart.plans.facts import ROUTE, get_loaded_flights, read_loaded_flights
from aeromart.maintenance.legacy import with_legacy_natural_keys
from aeromart.schema import D_AIRLINES, D_TIME, F_FLIGHTS, Table
from aeromart.sources.inputs import (
    AIRLINES,
    DELAY_CAUSES,
    FLIGHTS,
    FlightInputs,
    read_input,
    read_legacy_star,
)


def build_monthly_scorecard(loaded: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute each airline's monthly on-time share, rank and change in share from the previous calendar month."""
    monthly_stats = loaded.groupBy("year", "month", "airline").agg(
        F.count("*").alias("flights"),
        (F.count_if(~is_late("arrival_delay")) / F.count("*")).alias("on_time_share"),
        F.avg("arrival_delay").alias("average_arrival_delay"),
    )
    rank_window = Window.partitionBy("year", "month").orderBy(F.desc("on_time_share"))
    prev_month_window = (
        Window.partitionBy("airline")
        .orderBy(F.col("year") * 12 + F.col("month"))
        .rangeBetween(-1, -1)
    )
    return join_lookup(
        monthly_stats, "airline", airlines, "iata_code", {"airline_name": "airline"}
    ).select(
        "year",
        "month",
        "airline",
        "airline_name",
        "flights",
        "on_time_share",
        "average_arrival_delay",
        F.rank().over(rank_window).alias("month_rank"),
        (F.col("on_time_share") - F.max("on_time_share").over(prev_month_window)).alias(
            "share_change"
        ),
    )


def compute_disruption_rates(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute cancellation and diversion rates per known airline and month.

    Requires raw flights, because the fact table excludes cancelled and diverted flights.
    """
    is_cancelled = F.col("cancelled") == 1
    monthly_counts = flights.groupBy("year", "month", "airline").agg(
        F.count("*").alias("flights"),
        F.count_if(is_cancelled).alias("cancellations"),
        F.count_if(is_cancelled & (F.col("cancellation_reason") == "B")).alias(
            "weather_cancellations"
        ),
        F.count_if(F.col("diverted") == 1).alias("diversions"),
    )
    return semi_join_lookup(monthly_counts, "airline", airlines, "iata_code").select(
        *monthly_counts.columns,
        (F.col("cancellations") / F.col("flights")).alias("cancellation_rate"),
        (F.col("diversions") / F.col("flights")).alias("diversion_rate"),
    )


def delay_percentiles(
    loaded: DataFrame, percents: Mapping[str, int] = PERCENTILES
) -> DataFrame:
    """Compute each airline's exact arrival delay percentiles (without interpolation) and maximum delay."""
    percentiles = percentiles_by(
        loaded, ["airline"], "arrival_delay", {**percents, "max_delay": 100}
    )
    return percentiles.withColumnRenamed("count", "flights")


def route_adjusted_delay(loaded: DataFrame) -> DataFrame:
    """Compare each airline's mean arrival delay with that of its competitors on the same routes.

    A flight's benchmark is the mean delay of all other airlines' flights on its route. Routes served
    by only one airline are excluded.
    """
    route_window = Window.partitionBy(*ROUTE)
    count = F.col("count")
    competitor_cols = {
        f"rival_{name}": F.sum(name).over(route_window) - F.col(name)
        for name in ("count", "total")
    }
    shared_routes = (
        totals_by(loaded, [*ROUTE, "airline"], "arrival_delay")
        .withColumns(competitor_cols)
        .filter(F.col("rival_count") > 0)
    )
    return (
        shared_routes.groupBy("airline")
        .agg(
            F.sum(count).alias("compared_flights"),
            F.count("*").alias("shared_routes"),
            (F.sum("total") / F.sum(count)).alias("average_delay"),
            (
                F.sum(F.col("rival_total") / F.col("rival_count") * count)
                / F.sum(count)
            ).alias("benchmark_delay"),
        )
        .withColumn("excess_delay", F.col("average_delay") - F.col("benchmark_delay"))
    )


def compare_year_over_year(
    loaded: DataFrame, legacy_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Compare mean arrival delay in the legacy star schema and current flights, by airline code and month number."""
    resolved = with_legacy_natural_keys(legacy_tables, ["airline_id", "time_id"])
    prior = resolved.filter(all_not_null("airline", "flight_date", "arrival_delay"))
    prior = prior.select(
        "airline",
        F.month("flight_date").alias("month"),
        F.col("arrival_delay").alias("prior"),
    )
    combined = prior.unionByName(
        loaded.select("airline", "month", F.col("arrival_delay").alias("current")),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy("airline", "month")
        .agg(
            F.count("prior").alias("prior_flights"),
            F.count("current").alias("current_flights"),
            F.avg("prior").alias("prior_delay"),
            F.avg("current").alias("current_delay"),
        )
        .withColumn("delay_change", F.col("current_delay") - F.col("prior_delay"))
    )


def compute_delay_cause_shares(loaded: DataFrame) -> DataFrame:
    """Compute each airline's late-arrival minutes and share by reported cause. Null and negative minutes count as 0."""
    aggs_by_cause = {}
    for cause in DELAY_CAUSES:
        minutes = F.greatest(F.col(f"{cause}_delay"), F.lit(0))
        aggs_by_cause[cause] = {
            "flights": F.count_if(minutes > 0),
            "minutes": F.sum(minutes),
        }
    totals = (
        loaded.filter(is_late("arrival_delay"))
        .groupBy("airline")
        .agg(explode_variants("cause", aggs_by_cause))
    )
    return totals.withColumn(
        "share",
        F.try_divide("minutes", F.sum("minutes").over(Window.partitionBy("airline"))),
    )


def airline_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by monthly on-time performance, with the month-over-month change."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    return build_monthly_scorecard(get_loaded_flights(inputs), inputs.airlines)


def cancellation_diversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellation and diversion rates per airline and month."""
    return compute_disruption_rates(
        read_input(spark, data_dir, FLIGHTS), read_input(spark, data_dir, AIRLINES)
    )


def airline_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airline's exact median and tail arrival delays, which the mean does not capture."""
    return delay_percentiles(read_loaded_flights(spark, data_dir))


def airline_route_adjusted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's arrival delay with that of its competitors on the same routes."""
    return route_adjusted_delay(read_loaded_flights(spark, data_dir))


def year_over_year_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's monthly arrival delay between the legacy star schema and the current load."""
    legacy_tables = read_legacy_star(spark, data_dir, F_FLIGHTS, D_AIRLINES, D_TIME)
    return compare_year_over_year(read_loaded_flights(spark, data_dir), legacy_tables)


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's late-arrival minutes by reported cause."""
    return compute_delay_cause_shares(read_loaded_flights(spark, data_dir))
