"""Per-airport views of the message feed: sliding-window delay metrics and episodes (sessions) of late departures.

Both are partitioned by event date, so a late-arriving message rewrites only the day that it
belongs to. Only messages whose origin is in the warehouse's airport dimension are included.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.dates import utc_date
from aeromart.functions.delays import is_late
from aeromart.functions.predicates import all_not_null
from aeromart.operators.joins import semi_join_lookup
from aeromart.operators.sequences import merge_intervals
from aeromart.schema import D_AIRPORTS, Table
from aeromart.sources.warehouse import Warehouse
from aeromart.streaming.runner import Batch

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"
EPISODE_GAP_MINUTES = 30

_WINDOW_TOTALS = ("departures", "late_departures", "total_delay_minutes")
_EPISODE_TOTALS = ("departures", "total_delay_minutes")

DELAY_WINDOWS = Table(
    "airport_delay_windows",
    {
        "origin_airport": "string",
        "window_start": "timestamp",
        **dict.fromkeys(_WINDOW_TOTALS, "bigint"),
        "batch": "bigint",
        "day": "date",
    },
    partition_by=("day",),
)

# Stored episodes are split at midnight, so even an unbounded episode never makes a batch rewrite other days.
PARTIAL_EPISODES = Table(
    "delay_episode_pieces",
    {
        "origin_airport": "string",
        "first_at": "timestamp",
        "last_at": "timestamp",
        **dict.fromkeys(_EPISODE_TOTALS, "bigint"),
        "batch": "bigint",
        "day": "date",
    },
    partition_by=("day",),
)


def update_delay_windows(batch: Batch, messages: DataFrame) -> None:
    """Add each new departure to the totals of the four one-hour sliding windows that contain it."""
    window = F.window("event_at", WINDOW_LENGTH, WINDOW_SLIDE)
    grouped = _filter_departures(batch.warehouse, messages).groupBy(
        "origin_airport", window
    )
    batch_totals_df = grouped.agg(
        F.count("*").alias("departures"),
        F.count_if(is_late("delay_minutes")).alias("late_departures"),
        F.sum("delay_minutes").alias("total_delay_minutes"),
    ).withColumns(
        {"window_start": F.col("window.start"), "day": utc_date("window.start")}
    )

    def sum_window_totals(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in _WINDOW_TOTALS)
        return df.groupBy("day", "origin_airport", "window_start").agg(*sums)

    batch.merge(DELAY_WINDOWS, batch_totals_df, sum_window_totals)


def delay_windows(warehouse: Warehouse) -> DataFrame:
    """Return departure counts and average delay per airport and window, including the latest windows."""
    average_delay = (F.col("total_delay_minutes") / F.col("departures")).alias(
        "average_delay"
    )
    return warehouse.read(DELAY_WINDOWS).select(
        "origin_airport", "window_start", "departures", "late_departures", average_delay
    )


def update_delay_episodes(batch: Batch, messages: DataFrame) -> None:
    """Add new late departures to their airport's episodes; a departure between two episodes can merge them."""
    late_departures_df = _filter_departures(batch.warehouse, messages).filter(
        is_late("delay_minutes")
    )
    # Departures in one gap-sized window always share an episode, so pre-aggregate to a few rows per airport and day.
    buckets_df = late_departures_df.groupBy(
        "origin_airport", F.window("event_at", f"{EPISODE_GAP_MINUTES} minutes")
    ).agg(
        F.min("event_at").alias("first_at"),
        F.max("event_at").alias("last_at"),
        F.count("*").alias("departures"),
        F.sum("delay_minutes").alias("total_delay_minutes"),
    )
    batch.merge(
        PARTIAL_EPISODES,
        buckets_df.withColumn("day", utc_date("first_at")),
        lambda df: _merge_episodes(df, "day"),
    )


def delay_episodes(warehouse: Warehouse) -> DataFrame:
    """Return each airport's late departures sessionized with a 30-minute gap, including open episodes."""
    return _merge_episodes(warehouse.read(PARTIAL_EPISODES))


def _filter_departures(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    departures_df = messages.filter(
        (F.col("kind") == "departed") & all_not_null("event_at", "delay_minutes")
    )
    return semi_join_lookup(
        departures_df, "origin_airport", warehouse.read(D_AIRPORTS), "iata_code"
    )


def _merge_episodes(partial_episodes_df: DataFrame, *group_cols: str) -> DataFrame:
    gap = timedelta(minutes=EPISODE_GAP_MINUTES)
    aggregations = dict.fromkeys(_EPISODE_TOTALS, F.sum)
    return merge_intervals(
        partial_episodes_df,
        ["origin_airport", *group_cols],
        "first_at",
        "last_at",
        gap,
        aggregations,
    )
