"""Jobs that exercise the reset, recovery and backfill procedures on real inputs in a temporary warehouse.

Each returns control totals, read from the stored tables, that show whether the procedure worked.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.errors import ConstraintError
from aeromart.functions.numbers import coalesce_zero
from aeromart.maintenance.reset import reset_star
from aeromart.operators.frames import union_labelled
from aeromart.plans.load import LoadOptions, append_flights, load_star
from aeromart.plans.star import Star, is_unfinished, read_star
from aeromart.schema import D_TIME, Table
from aeromart.sources.inputs import FlightInputs
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse


def count_table_rows(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    counts = {
        table.name: df.agg(F.count("*").alias("row_count"))
        for table, df in tables.items()
    }
    return union_labelled("table_name", counts)


def compute_daily_control_totals(star: Star) -> DataFrame:
    """Return the flight count, flight ID range and total arrival delay for each date in the time dimension."""
    totals = star.facts.groupBy("time_id").agg(
        F.count("*").alias("flights"),
        F.min("flight_id").alias("first_flight_id"),
        F.max("flight_id").alias("last_flight_id"),
        F.sum("arrival_delay").alias("arrival_delay_sum"),
    )
    dates = star.time.select("time_id", F.col("date").alias("flight_date"))
    daily_totals = dates.join(totals, "time_id", "left").withColumn(
        "flights", coalesce_zero("flights")
    )
    return daily_totals.select("flight_date", *totals.columns)


def star_reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a warehouse through its lifecycle and return the table row counts after each phase.

    The phases are an initial load, a duplicate load (which must be rejected), a reset and a reload.
    """
    warehouse = Warehouse.temporary(spark)
    inputs = FlightInputs.from_folder(spark, data_dir)
    counts_by_phase = {}

    def record_counts(phase: str, rejected: bool = False) -> None:
        counts_by_phase[phase] = materialize(
            count_table_rows(read_star(warehouse).tables())
        ).withColumn("refused", F.lit(rejected))

    reset_star(warehouse)
    load_star(warehouse, inputs)
    record_counts("load")
    try:
        load_star(warehouse, inputs)
    except ConstraintError:
        record_counts("repeat", rejected=True)
    else:
        record_counts("repeat")
    reset_star(warehouse)
    record_counts("reset")
    load_star(warehouse, inputs)
    record_counts("reload")
    return union_labelled("phase", counts_by_phase)


def star_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load halfway through the fact table, resume it, and return daily control totals."""
    warehouse = Warehouse.temporary(spark)
    inputs = FlightInputs.from_folder(spark, data_dir)
    load_star(warehouse, inputs, LoadOptions(slices=2, max_slices=1))
    reopened_warehouse = Warehouse(spark, warehouse.location)
    if is_unfinished(reopened_warehouse):
        load_star(reopened_warehouse, inputs)
    return compute_daily_control_totals(read_star(reopened_warehouse))


def star_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the second half of the year, backfill the first, and return the keys assigned to each date."""
    warehouse = Warehouse.temporary(spark)
    inputs = FlightInputs.from_folder(spark, data_dir)
    is_second_half = F.col("month") > 6
    load_star(warehouse, replace(inputs, flights=inputs.flights.filter(is_second_half)))
    first_batch = materialize(
        warehouse.read(D_TIME).select("time_id", F.lit(1).alias("batch"))
    )
    append_flights(warehouse, inputs.flights.filter(~is_second_half))
    daily_totals = (
        compute_daily_control_totals(read_star(warehouse))
        .join(first_batch, "time_id", "left")
        .fillna({"batch": 2})
    )
    return daily_totals.select(
        "flight_date",
        "time_id",
        "batch",
        "flights",
        "first_flight_id",
        "last_flight_id",
    )
