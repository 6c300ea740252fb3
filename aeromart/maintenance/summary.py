"""A summary table of arrival delay per airline and month, refreshed incrementally from corrections.

A maximum cannot be updated by subtraction, so the summary is derived from a histogram of flight counts
per whole minute of delay. A correction decrements its line's old bucket and increments the new one.
Each refresh writes its deltas to a separate partition before recording its corrections, so an
interrupted refresh is overwritten by the next one.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.numbers import coalesce_zero
from aeromart.maintenance.corrections import (
    PRECEDENCE_COLUMNS,
    get_correction_upserts,
    get_latest_unapplied_corrections,
)
from aeromart.operators.aggregates import latest_per_key
from aeromart.operators.frames import union_all
from aeromart.plans.dimensions import flight_date_or_null
from aeromart.plans.facts import get_loaded_flights
from aeromart.schema import Table
from aeromart.sources.inputs import (
    FLIGHT_CORRECTIONS,
    REQUIRED_COLUMNS,
    FlightInputs,
    read_input,
)
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse

GROUP_COLUMNS = {"year": "int", "month": "int", "airline": "string"}

MONTHLY_SUMMARY = Table(
    "monthly_summary",
    {
        **GROUP_COLUMNS,
        "flights": "bigint",
        "average_arrival_delay": "double",
        "max_arrival_delay": "int",
    },
)
DELAY_COUNTS = Table(
    "monthly_delay_counts",
    {**GROUP_COLUMNS, "arrival_delay": "int", "flights": "bigint", "refresh": "int"},
    partition_by=("refresh",),
)
SUMMARIZED_CORRECTIONS = Table(
    "summarized_corrections",
    {**FLIGHT_CORRECTIONS.columns, "refresh": "int"},
    partition_by=("refresh",),
)


def build_summary(warehouse: Warehouse, inputs: FlightInputs) -> None:
    """Write the initial summary of the loadable flights, with no corrections applied."""
    warehouse.drop(SUMMARIZED_CORRECTIONS, DELAY_COUNTS)
    _store_counts(
        warehouse, get_loaded_flights(inputs).withColumn("flights", F.lit(1)), refresh=0
    )
    warehouse.create(SUMMARIZED_CORRECTIONS)
    _store_summary(warehouse)


def refresh_summary(
    warehouse: Warehouse, inputs: FlightInputs, corrections: DataFrame
) -> None:
    """Incrementally apply corrections to the summary of ``inputs``, skipping those already applied."""
    applied = warehouse.read(SUMMARIZED_CORRECTIONS)
    refresh = applied.agg(coalesce_zero(F.max("refresh"))).first()[0] + 1
    pending = materialize(
        get_latest_unapplied_corrections(corrections, applied).withColumn(
            "refresh", F.lit(refresh)
        )
    )
    superseded = latest_per_key(
        applied.join(pending, "line_no", "left_semi"), ["line_no"], PRECEDENCE_COLUMNS
    )
    originals = inputs.flights.join(
        pending.join(applied, "line_no", "left_anti"), "line_no", "left_semi"
    )
    signed_dfs = [
        (originals, -1),
        (get_correction_upserts(superseded), -1),
        (get_correction_upserts(pending), 1),
    ]
    raw_deltas = union_all(
        df.select(*REQUIRED_COLUMNS, F.lit(sign).alias("flights"))
        for df, sign in signed_dfs
    )
    deltas = get_loaded_flights(
        replace(inputs, flights=raw_deltas.filter(flight_date_or_null().isNotNull()))
    )
    _store_counts(warehouse, deltas, refresh)
    warehouse.overwrite(SUMMARIZED_CORRECTIONS, pending, {f"refresh={refresh}"})
    _store_summary(warehouse)


def monthly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary, apply the corrections, and report each group's change in flight count."""
    warehouse = Warehouse.temporary(spark)
    inputs = FlightInputs.from_folder(spark, data_dir)
    build_summary(warehouse, inputs)
    before = materialize(
        warehouse.read(MONTHLY_SUMMARY).select(
            *GROUP_COLUMNS, F.col("flights").alias("flights_before")
        )
    )
    refresh_summary(warehouse, inputs, read_input(spark, data_dir, FLIGHT_CORRECTIONS))
    joined = warehouse.read(MONTHLY_SUMMARY).join(before, list(GROUP_COLUMNS), "left")
    return joined.withColumn(
        "flights_change", F.col("flights") - coalesce_zero("flights_before")
    ).drop("flights_before")


def _store_counts(warehouse: Warehouse, deltas: DataFrame, refresh: int) -> None:
    warehouse.overwrite(
        DELAY_COUNTS,
        _aggregate_delay_counts(deltas).withColumn("refresh", F.lit(refresh)),
        {f"refresh={refresh}"},
    )


def _aggregate_delay_counts(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy(*GROUP_COLUMNS, "arrival_delay")
        .agg(F.sum("flights").alias("flights"))
        .filter("flights != 0")
    )


def _store_summary(warehouse: Warehouse) -> None:
    counts = _aggregate_delay_counts(warehouse.read(DELAY_COUNTS))
    summary = counts.groupBy(*GROUP_COLUMNS).agg(
        F.sum("flights").alias("flights"),
        (F.sum(F.col("arrival_delay") * F.col("flights")) / F.sum("flights")).alias(
            "average_arrival_delay"
        ),
        F.max("arrival_delay").alias("max_arrival_delay"),
    )
    warehouse.overwrite(MONTHLY_SUMMARY, summary)
