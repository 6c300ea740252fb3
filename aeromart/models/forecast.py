"""Forecast each airport's daily late departures from its mean level and weekly seasonality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions.dates import WEEKDAY_NAMES
from aeromart.functions.delays import is_late
from aeromart.functions.numbers import coalesce_zero
from aeromart.plans.facts import read_loaded_flights
from aeromart.sources.scratch import materialize

HORIZON_DAYS = 14

# Shrinkage priors. A weekday effect gets half weight at PRIOR_DEPARTURES expected late departures.
# An airport's deviation from the network factor is shrunk further, by half at PRIOR_WEEKS weeks of history.
PRIOR_DEPARTURES = 200
PRIOR_WEEKS = 50


def count_daily_late_departures(flights: DataFrame) -> DataFrame:
    """Count ``late_departures`` for each origin airport and date that has flights."""
    late_count = F.count_if(is_late("departure_delay")).alias("late_departures")
    return flights.groupBy("origin_airport", "flight_date").agg(late_count)


def fit_weekly_seasonality(daily_counts: DataFrame) -> DataFrame:
    """Return a ``forecast`` per origin and ``weekday``: the airport's daily mean times a seasonal factor.

    A date with flights at any airport counts for all airports. Each airport's factor is shrunk toward
    the network-wide one according to sample size, so an outlier such as a storm is not mistaken for seasonality.
    """
    history = daily_counts.withColumn("weekday", F.weekday("flight_date"))
    week_counts = (
        history.select("weekday", "flight_date")
        .distinct()
        .groupBy("weekday")
        .agg(F.count("*").alias("weeks"))
    )
    observed = history.groupBy("origin_airport", "weekday").agg(
        F.sum("late_departures").alias("late")
    )
    weekdays = F.explode(F.sequence(F.lit(0), F.lit(len(WEEKDAY_NAMES) - 1)))
    grid = history.select("origin_airport").distinct().withColumn("weekday", weekdays)
    stats = (
        grid.join(week_counts, "weekday", "left")
        .join(observed, ["origin_airport", "weekday"], "left")
        .fillna(0)
    )

    by_airport = Window.partitionBy("origin_airport")
    by_weekday = Window.partitionBy("weekday")
    stats = stats.withColumn(
        "level", F.sum("late").over(by_airport) / F.sum("weeks").over(by_airport)
    )
    expected = F.col("level") * F.col("weeks")
    network_factor = (F.sum("late").over(by_weekday) + PRIOR_DEPARTURES) / (
        F.sum(expected).over(by_weekday) + PRIOR_DEPARTURES
    )
    deviation = (F.col("late") - expected * F.col("shared")) / (
        expected + PRIOR_DEPARTURES
    )
    seasonal_factor = F.col("shared") + deviation * F.col("weeks") / (
        F.col("weeks") + PRIOR_WEEKS
    )
    forecast = (F.col("level") * seasonal_factor).alias("forecast")
    return stats.withColumn("shared", network_factor).select(
        "origin_airport", "weekday", forecast
    )


def backtest_forecast(
    flights: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the last ``horizon_days`` calendar days from earlier data, and return forecasts with actuals."""
    daily_counts = materialize(count_daily_late_departures(flights))
    last_date = F.lit(daily_counts.agg(F.max("flight_date")).first()[0]).cast("date")
    first_date = F.date_sub(last_date, horizon_days - 1)
    weekday_forecasts = fit_weekly_seasonality(
        daily_counts.filter(F.col("flight_date") < first_date)
    )
    dates = F.filter(
        F.sequence(first_date, last_date),
        lambda date: F.weekday(date) == F.col("weekday"),
    )
    join_keys = ["origin_airport", "flight_date"]
    joined = weekday_forecasts.withColumn("flight_date", F.explode(dates)).join(
        daily_counts, join_keys, "left"
    )
    return joined.select(
        *join_keys,
        coalesce_zero("late_departures").alias("late_departures"),
        "forecast"
    )


def airport_late_departure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each airport's late departure forecast against the last two weeks of actuals."""
    return backtest_forecast(read_loaded_flights(spark, data_dir))
