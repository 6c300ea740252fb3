"""Per-flight materialized views of the message feed: current status, and departures matched to arrivals.

Messages with a null ``flight_ref`` or ``event_at`` are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.dates import MICROS_PER_MINUTE, utc_date, whole_seconds_between
from aeromart.functions.predicates import all_not_null
from aeromart.operators.joins import join_forward_range
from aeromart.schema import Table
from aeromart.sources.warehouse import Warehouse, collect_partition_names
from aeromart.streaming.runner import Batch

MAX_TRIP_MICROS = 12 * 60 * MICROS_PER_MINUTE

# Blocks of 2 ** 12 consecutive flight_ref values are assigned to partitions round-robin. A batch of recent flights
# therefore rewrites a small part of the table, and the partition count never exceeds STATUS_BUCKETS.
STATUS_BLOCK_BITS = 12
STATUS_BUCKETS = 4096

FLIGHT_STATUS = Table(
    "flight_status",
    {
        "flight_ref": "bigint",
        "status": "string",
        "status_at": "timestamp",
        "message_id": "bigint",
        "delay_minutes": "int",
        "messages": "bigint",
        "batch": "bigint",
        "bucket": "int",
    },
    partition_by=("bucket",),
)
MOVEMENTS = Table(
    "movements",
    {
        "message_id": "bigint",
        "flight_ref": "bigint",
        "kind": "string",
        "event_at": "timestamp",
        "delay_minutes": "int",
        "batch": "bigint",
        "day": "date",
    },
    partition_by=("day",),
)
COMPLETED_TRIPS = Table(
    "completed_trips",
    {
        "departure_id": "bigint",
        "arrival_id": "bigint",
        "flight_ref": "bigint",
        "departure_delay": "int",
        "arrival_delay": "int",
        "trip_seconds": "bigint",
        "batch": "bigint",
    },
)

_KINDS = {"departure": "departed", "arrival": "arrived"}


def update_flight_status(batch: Batch, messages: DataFrame) -> None:
    """Upsert each flight's latest event, breaking ties by highest message id. Older events only increase the count."""
    events = _filter_valid_messages(messages).withColumnsRenamed(
        {"kind": "status", "event_at": "status_at"}
    )
    bucket = F.pmod(
        F.shiftright("flight_ref", STATUS_BLOCK_BITS), F.lit(STATUS_BUCKETS)
    )

    def get_latest_status(df: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("status_at", "message_id", "status", "delay_minutes")
        ).alias("latest")
        flights = df.groupBy("bucket", "flight_ref").agg(
            latest, F.sum("messages").alias("messages")
        )
        return flights.select("*", "latest.*")

    batch.merge(
        FLIGHT_STATUS,
        events.withColumns({"messages": F.lit(1), "bucket": bucket}),
        get_latest_status,
    )


def flight_status(warehouse: Warehouse) -> DataFrame:
    """Return the current status and message count for each flight."""
    return warehouse.read(FLIGHT_STATUS).drop("batch", "bucket")


def update_trips(batch: Batch, messages: DataFrame) -> None:
    """Append trips completed by new messages, pairing each departure with arrivals in the next twelve hours.

    Later messages can add pairs but never invalidate one, so the tables are append-only. Only date
    partitions within twelve hours of the new events are read.
    """
    batch.start_on(MOVEMENTS, COMPLETED_TRIPS)
    events = (
        _filter_valid_messages(messages)
        .filter(F.col("kind").isin(*_KINDS.values()))
        .withColumn("day", utc_date("event_at"))
    )
    time_bounds = [
        F.timestamp_micros(F.unix_micros("event_at") + sign * MAX_TRIP_MICROS)
        for sign in (-1, 1)
    ]
    partitions = collect_partition_names(
        MOVEMENTS,
        events.select(F.explode(F.array(*map(utc_date, time_bounds))).alias("day")),
    )
    batch.append(MOVEMENTS, events)
    candidates = batch.warehouse.read(MOVEMENTS, partitions).join(
        events.select("flight_ref").distinct(), "flight_ref"
    )
    flagged_df = candidates.withColumn("new", F.col("batch") == batch.number)
    departures, arrivals = (
        _select_movement_side(flagged_df, side, "new") for side in _KINDS
    )
    pairs = join_forward_range(
        departures,
        arrivals,
        ["flight_ref"],
        "departure_time",
        "arrival_time",
        MAX_TRIP_MICROS,
    )
    trip_seconds = whole_seconds_between(
        F.timestamp_micros("departure_time"), F.timestamp_micros("arrival_time")
    )
    new_trips = pairs.filter(F.col("departure_new") | F.col("arrival_new"))
    batch.append(COMPLETED_TRIPS, new_trips.withColumn("trip_seconds", trip_seconds))


def trips(warehouse: Warehouse) -> DataFrame:
    """Return completed trips, plus unmatched departures with null arrival columns."""
    completed_trips = warehouse.read(COMPLETED_TRIPS).drop("batch")
    departures = _select_movement_side(warehouse.read(MOVEMENTS), "departure").drop(
        "departure_time"
    )
    open_trips = departures.join(
        completed_trips.select("departure_id").distinct(), "departure_id", "left_anti"
    )
    return completed_trips.unionByName(open_trips, allowMissingColumns=True)


def _filter_valid_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(all_not_null("flight_ref", "event_at"))


def _select_movement_side(
    movements: DataFrame, side: str, *extra_columns: str
) -> DataFrame:
    columns = {
        "id": F.col("message_id"),
        "delay": F.col("delay_minutes"),
        "time": F.unix_micros("event_at"),
    }
    columns |= {name: F.col(name) for name in extra_columns}
    side_df = movements.filter(F.col("kind") == _KINDS[side])
    return side_df.select(
        "flight_ref",
        *(column.alias(f"{side}_{name}") for name, column in columns.items()),
    )
