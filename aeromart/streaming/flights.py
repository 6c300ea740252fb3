"""Streaming jobs over raw flight files. No job uses a watermark, so late-arriving rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeromart.functions.numbers import rounded_mean
from aeromart.operators.aggregates import row_number_by, totals_by
from aeromart.operators.joins import join_lookup
from aeromart.operators.keys import DEFAULT_BLOCK_BITS
from aeromart.plans.census import collect_input_stats
from aeromart.plans.dimensions import extend_time_dimension
from aeromart.plans.facts import filter_loadable, get_loaded_flights, with_flight_date
from aeromart.plans.star import StarTransaction, with_lineage, with_stored_keys
from aeromart.quality.integrity import with_unknown_flags
from aeromart.schema import Table
from aeromart.sources.inputs import FlightInputs
from aeromart.sources.warehouse import Warehouse
from aeromart.streaming.runner import Batch, start_job, start_totals_job

STREAM_SOURCE = "stream"
ALERT_PERCENT = 5

AIRLINE_LEADERBOARD = Table(
    "airline_leaderboard",
    {
        "airline_name": "string",
        "flights": "bigint",
        "average_delay": "double",
        "place": "int",
    },
)
DAILY_ORPHANS = Table(
    "daily_orphans",
    {
        "flight_date": "date",
        "total_rows": "bigint",
        "orphan_rows": "bigint",
        "alert": "boolean",
    },
)


def start_fact_load(
    warehouse: Warehouse,
    flights: DataFrame,
    source: str = STREAM_SOURCE,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch to the star schema, assigning the next surrogate keys to new dates and facts.

    The airline and airport dimensions must already be loaded, and dimensions are re-read for every batch.
    An invalid date or an out-of-range value fails the job before that batch writes anything.
    """
    job_name = f"stream '{source}'"

    def load_batch(batch: Batch, batch_df: DataFrame) -> None:
        transaction = StarTransaction(warehouse, job_name)
        if transaction.progress.notes.get(job_name) == batch.number:
            return
        keyed_df = with_stored_keys(warehouse, batch_df)
        stats = collect_input_stats(keyed_df, DEFAULT_BLOCK_BITS)
        transaction.begin()
        extend_time_dimension(warehouse, stats.cells)
        block_sizes = stats.block_sizes(stats.first_line, stats.last_line)
        facts_df = transaction.with_new_flight_ids(
            filter_loadable(keyed_df), block_sizes=block_sizes
        )
        transaction.append_facts(with_lineage(facts_df, source), stats.loadable)
        transaction.progress.notes[job_name] = batch.number
        transaction.finish()

    return start_job(warehouse, f"facts_{source}", flights, load_batch, interval)


def start_leaderboard(
    warehouse: Warehouse, inputs: FlightInputs, interval: str | None = None
) -> StreamingQuery:
    """Maintain a ranking of all airline names by mean arrival delay. ``inputs.flights`` is the streaming input."""
    enriched_df = join_lookup(
        get_loaded_flights(inputs),
        "airline",
        inputs.airlines,
        "iata_code",
        {"airline_name": "airline"},
    )

    def rank_airlines(totals_df: DataFrame) -> DataFrame:
        metrics = {
            "flights": F.col("count"),
            "average_delay": rounded_mean(F.col("total"), F.col("count")),
        }
        return totals_df.withColumns(metrics).withColumn(
            "place", row_number_by("average_delay", "airline_name")
        )

    totals_df = totals_by(enriched_df, ["airline_name"], "arrival_delay")
    return start_totals_job(
        warehouse, AIRLINE_LEADERBOARD, totals_df, rank_airlines, interval
    )


def start_orphan_monitor(
    warehouse: Warehouse,
    flights: DataFrame,
    airports: DataFrame,
    alert_percent: float = ALERT_PERCENT,
    interval: str | None = None,
) -> StreamingQuery:
    """Count rows with an unknown airport per date, and flag dates where their share exceeds ``alert_percent``."""
    flagged_df = with_unknown_flags(with_flight_date(flights), airports)
    daily_counts = flagged_df.groupBy("flight_date").agg(
        F.count("*").alias("total_rows"), F.count_if("is_orphan").alias("orphan_rows")
    )
    alert = F.col("orphan_rows") * 100 > F.col("total_rows") * alert_percent
    return start_totals_job(
        warehouse,
        DAILY_ORPHANS,
        daily_counts,
        lambda df: df.withColumn("alert", alert),
        interval,
    )
