"""Estimate the rebooking delay for passengers of cancelled flights, which the fact table does not capture."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from aeromart.functions.numbers import floor_to_multiple
from aeromart.functions.predicates import all_not_null
from aeromart.movements.timeline import with_trip_times
from aeromart.plans.facts import (
    DELAYS,
    ROUTE,
    get_flights_with_known_codes,
    with_flight_date,
    truncate_delays,
)
from aeromart.sources.inputs import FlightInputs
from aeromart.sources.scratch import materialize

BUCKET_MINUTES = 1 << 16


def rebook_cancellations(inputs: FlightInputs) -> DataFrame:
    """Match each cancellation to the earliest-arriving direct flight departing at or after its scheduled time.

    Any airline qualifies, and ties are broken by the lowest ``line_no``. ``delay_minutes`` is the substitute's
    actual arrival minus the original scheduled arrival; it and ``substitute_line_no`` are null if there is no match.
    A running minimum in reverse time order avoids joining each flight to all of its candidates.
    """
    flights = with_trip_times(
        truncate_delays(with_flight_date(get_flights_with_known_codes(inputs)))
    )
    is_cancelled = F.col("cancelled") == 1
    is_completed = (
        (F.col("cancelled") == 0) & (F.col("diverted") == 0) & all_not_null(*DELAYS)
    )
    minute = F.when(is_cancelled, F.col("planned_departure")).otherwise(
        F.col("actual_departure")
    )
    events = flights.filter(is_cancelled | is_completed).withColumn("minute", minute)
    earliest_arrival = F.min(
        F.when(is_completed, F.struct("actual_arrival", "line_no"))
    ).alias("offer")
    substitutes = _find_best_onward_offers(
        events.groupBy(*ROUTE, "minute").agg(
            earliest_arrival, F.bool_or(is_cancelled).alias("needed")
        )
    )
    return (
        events.filter(is_cancelled)
        .join(materialize(substitutes), [*ROUTE, "minute"])
        .select(
            "line_no",
            "flight_date",
            "airline",
            *ROUTE,
            F.col("best.line_no").alias("substitute_line_no"),
            (F.col("best.actual_arrival") - F.col("planned_arrival"))
            .cast("bigint")
            .alias("delay_minutes"),
        )
    )


def cancelled_flight_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest-arriving direct alternative for each cancelled flight."""
    return rebook_cancellations(FlightInputs.from_folder(spark, data_dir))


def _find_best_onward_offers(minute_offers: DataFrame) -> DataFrame:
    """Find the ``best`` offer at or after each needed minute, within time buckets to bound window size, then across them."""

    def build_reverse_window(
        keys: list[str], time_column: str, frame_end: int
    ) -> WindowSpec:
        return (
            Window.partitionBy(*keys)
            .orderBy(F.desc(time_column))
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )

    bucket_keys = [*ROUTE, "slot"]
    bucket_start = floor_to_multiple(F.col("minute"), BUCKET_MINUTES)
    prev_minute = F.lead("minute").over(
        Window.partitionBy(*bucket_keys).orderBy(F.desc("minute"))
    )
    window_exprs = {
        "offer": F.min("offer").over(build_reverse_window(bucket_keys, "minute", 0)),
        "opens_slot": prev_minute.isNull(),
    }
    bucket_offers = materialize(
        minute_offers.withColumn("slot", bucket_start)
        .withColumns(window_exprs)
        .filter("needed OR opens_slot")
    )
    later_buckets_min = F.min("offer").over(build_reverse_window([*ROUTE], "slot", -1))
    later_offers = bucket_offers.filter("opens_slot").select(
        *bucket_keys, later_buckets_min.alias("later")
    )
    return (
        bucket_offers.filter("needed")
        .join(later_offers, bucket_keys)
        .select(*ROUTE, "minute", F.least("offer", "later").alias("best"))
    )
