"""Traffic and delay at the origin airport just before each flight's scheduled departure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.dates import MINUTES_PER_DAY
from aeromart.movements.timeline import with_departure_times
from aeromart.operators.joins import broadcast_if_small
from aeromart.operators.ranges import with_trailing_sums
from aeromart.plans.facts import read_loaded_flights
from aeromart.sources.scratch import materialize

FLIGHTS_PER_SALT = 1_000_000


def recent_traffic(
    loaded: DataFrame, minutes: int = 60, flights_per_salt: int = FLIGHTS_PER_SALT
) -> DataFrame:
    """Per flight, the other flights that actually left its origin in the ``minutes`` before its planned time.

    Departures are totalled per airport and minute, and the trailing sums are taken over those
    totals. A flight then needs a single lookup, however busy its airport is. Where very many are due
    in one minute, they look it up in groups of about ``flights_per_salt``.
    """
    flights = with_departure_times(loaded)
    delay = F.col("departure_delay")
    is_actual = F.col("event") == "actual_departure"
    # Scheduled departures add nothing to the sums; they ensure that every flight has a row to join to.
    events = flights.unpivot(
        ["origin_airport", delay],
        ["actual_departure", "planned_departure"],
        "event",
        "minute",
    )
    minute_totals = materialize(
        events.groupBy("origin_airport", "minute").agg(
            F.count_if(is_actual).alias("departures"),
            F.sum(F.when(is_actual, delay)).alias("delay"),
            F.ceil(F.count_if(~is_actual) / flights_per_salt).alias("salts"),
        )
    )
    sums = {"recent": "departures", "recent_delay": "delay"}
    trailing = with_trailing_sums(
        minute_totals,
        ["origin_airport"],
        "minute",
        sums,
        minutes,
        max(minutes, MINUTES_PER_DAY),
    )
    join_keys = ["origin_airport", "minute"]
    salted_lookup = trailing.filter("salts > 0").selectExpr(
        *join_keys, *sums, "explode(sequence(0, salts - 1)) AS salt"
    )
    skewed_keys = broadcast_if_small(
        minute_totals.filter("salts > 1").select(*join_keys, "salts")
    )
    scheduled = flights.withColumn("minute", F.col("planned_departure")).join(
        skewed_keys, join_keys, "left"
    )
    salted_flights = scheduled.withColumn(
        "salt", F.pmod(F.xxhash64("line_no"), F.coalesce("salts", F.lit(1)))
    )
    # A flight that departed early can fall in its own lookback window and must be excluded.
    self_count = delay.between(-minutes, -1).cast("int")
    other_count = F.col("recent") - self_count
    return salted_flights.join(salted_lookup, [*join_keys, "salt"]).select(
        "line_no",
        "origin_airport",
        other_count.alias("recent_departures"),
        F.try_divide(F.col("recent_delay") - self_count * delay, other_count).alias(
            "recent_average_delay"
        ),
    )


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traffic and average delay at each flight's origin in the hour before its scheduled departure."""
    return recent_traffic(read_loaded_flights(spark, data_dir))
