"""Landing the live feed of movement messages.

Messages are redelivered and arrive days late, with no known limit, so no watermark could drop state
without changing results. The landed table serves as the state instead: it lies in daily folders,
and a batch reads only the days that it touches. Spark's state store holds nothing.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeromart.errors import WarehouseError
from aeromart.functions.dates import utc_date, whole_seconds_between
from aeromart.schema import Table
from aeromart.sources.inputs import FLIGHT_MESSAGES
from aeromart.sources.warehouse import Warehouse
from aeromart.streaming.runner import CHECKPOINTS_DIR, Batch, start_job

# Brings a stored table up to date, given the messages that have not been seen before.
View = Callable[[Batch, DataFrame], None]

LATE_SECONDS = 3600
FEED_VIEWS_FILE = f"{CHECKPOINTS_DIR}/message_views.txt"

LANDED_MESSAGES = Table(
    "landed_messages",
    {
        **FLIGHT_MESSAGES.columns,
        "lag_seconds": "bigint",
        "is_late": "boolean",
        "batch": "bigint",
        "received_date": "date",
    },
    partition_by=("received_date",),
)


def start_message_feed(
    warehouse: Warehouse,
    messages: DataFrame,
    views: Sequence[View] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Land each message once, and update the given views from the new ones in the same step.

    A view sees only new messages, so a feed must be resumed with the views that it was started with.
    """
    _check_views_unchanged(
        warehouse, ", ".join(sorted(view.__name__ for view in views))
    )

    def apply_batch(batch: Batch, rows: DataFrame) -> None:
        try:
            fresh = land_messages(batch, rows.persist())
        finally:
            rows.unpersist()
        for update in views:
            update(batch, fresh)

    return start_job(warehouse, "messages", messages, apply_batch, interval)


def land_messages(batch: Batch, messages: DataFrame) -> DataFrame:
    """Append the messages that are not stored yet, with how late each came in; returns just those.

    Copies of a message are identical, down to when it was first received, so an earlier copy can
    only lie in that day's folder, and there in a file whose ids overlap those of the batch.
    """
    batch.start_on(LANDED_MESSAGES)
    dated = messages.withColumn("received_date", utc_date("received_at"))
    extent = F.collect_set("received_date"), F.min("message_id"), F.max("message_id")
    dates, first_id, last_id = dated.agg(*extent).first()
    days = [f"received_date={date}" for date in dates]
    in_range = F.col("message_id").between(first_id, last_id)
    stored = batch.warehouse.read(LANDED_MESSAGES, days).filter(in_range)
    # Spark broadcasts a small batch into this join, so the stored ids are scanned but not shuffled.
    seen = stored.join(
        messages.select("message_id").distinct(), "message_id", "left_semi"
    )
    # Spark would move an anti-join before the distinct, and shuffle all copies of a message to one task.
    marked = dated.distinct().join(
        seen.select("message_id", F.lit(True).alias("seen")), "message_id", "left"
    )
    lag = whole_seconds_between("event_at", "received_at")
    lateness = {
        "lag_seconds": lag,
        "is_late": F.coalesce(lag > LATE_SECONDS, F.lit(False)),
    }
    batch.append(LANDED_MESSAGES, marked.filter(F.isnull("seen")).withColumns(lateness))
    return batch.warehouse.read(LANDED_MESSAGES, days).filter(
        F.col("batch") == batch.number
    )


def _check_views_unchanged(warehouse: Warehouse, names: str) -> None:
    if not warehouse.folder.exists(FEED_VIEWS_FILE):
        warehouse.folder.create_text(FEED_VIEWS_FILE, names)
    elif (fed := warehouse.folder.read_text(FEED_VIEWS_FILE)) != names:
        raise WarehouseError(
            f"the feed of {warehouse.location} was started with the views [{fed}]"
        )
