"""Bootstrap confidence for the airline ranking. Whole days are resampled because same-day delays are correlated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.operators.aggregates import totals_by
from aeromart.operators.joins import join_lookup
from aeromart.operators.keys import add_dimension_key
from aeromart.plans.facts import get_loaded_flights
from aeromart.sources.inputs import FlightInputs
from aeromart.sources.scratch import materialize

RESAMPLES = 2500
CONFIDENCE_QUANTILES = (0.025, 0.975)
TOP_RANKS = 10


def bootstrap_ranking_confidence(
    flights: DataFrame, n_resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Compute mean arrival delay per ``airline_name`` with a 95% bootstrap confidence interval.

    Also reports the share of resamples in which the airline ranks first, or in the top ten, by delay.
    Each resample draws n dates with replacement from the n distinct dates. Flights are scanned once and
    pre-aggregated by date and airline name, so the resampling cost is independent of the flight count.
    """
    totals = materialize(
        totals_by(flights, ["flight_date", "airline_name"], "arrival_delay")
    )
    dates = add_dimension_key(
        totals.select("flight_date").distinct(), ["flight_date"], "date_no", after=-1
    )
    n_dates = dates.count()
    draw_ids = flights.sparkSession.range(n_resamples * n_dates)
    draws = draw_ids.selectExpr(
        f"id DIV {n_dates} AS resample",
        f"pmod(xxhash64({seed}, id), {n_dates}) AS date_no",
    )
    mean = F.sum("total") / F.sum("count")
    resampled = draws.join(materialize(totals.join(dates, "flight_date")), "date_no")
    means = resampled.groupBy("resample", "airline_name").agg(mean.alias("mean"))
    ranked = means.withColumn(
        "place", F.rank().over(Window.partitionBy("resample").orderBy(F.desc("mean")))
    )
    bootstrap_stats = ranked.groupBy("airline_name").agg(
        F.percentile("mean", CONFIDENCE_QUANTILES[0]).alias("low_delay"),
        F.percentile("mean", CONFIDENCE_QUANTILES[1]).alias("high_delay"),
        (F.count_if(F.col("place") == 1) / n_resamples).alias("worst_share"),
        (F.count_if(F.col("place") <= TOP_RANKS) / n_resamples).alias("top_ten_share"),
    )
    observed = totals.groupBy("airline_name").agg(
        F.sum("count").alias("flights"), mean.alias("average_delay")
    )
    return observed.join(bootstrap_stats, "airline_name", "left")


def airline_ranking_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airline's mean arrival delay with its confidence interval and rank probabilities."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    flights = join_lookup(
        get_loaded_flights(inputs),
        "airline",
        inputs.airlines,
        "iata_code",
        {"airline_name": "airline"},
    )
    return bootstrap_ranking_confidence(flights)
