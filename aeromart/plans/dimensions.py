"""Dimension tables: airlines and airports keyed in file order, and dates keyed in date order."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.dates import calendar_attributes, try_make_date
from aeromart.functions.numbers import coalesce_zero
from aeromart.functions.predicates import all_not_null
from aeromart.operators.constraints import enforce
from aeromart.operators.keys import add_dimension_key
from aeromart.operators.parallel import run_in_parallel
from aeromart.schema import D_AIRLINES, D_AIRPORTS, D_TIME, Table
from aeromart.sources.inputs import AIRLINES, AIRPORTS, FLIGHTS, read_input
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse


def flight_date() -> Column:
    """Build the date from a raw row's year, month and day; an invalid date fails the query."""
    return F.make_date("year", "month", "day").alias("flight_date")


def flight_date_or_null() -> Column:
    """:func:`flight_date` for jobs that count or set aside impossible dates: these give null."""
    return try_make_date("year", "month", "day").alias("flight_date")


def build_code_dimension(code_list: DataFrame, table: Table) -> DataFrame:
    """Assign surrogate keys 1..N in file order to all codes, used or not. Values are not yet cast or validated."""
    return add_dimension_key(code_list, ["line_no"], table.primary_key).select(
        *table.columns
    )


def build_code_dimensions(
    airlines: DataFrame, airports: DataFrame
) -> dict[Table, DataFrame]:
    """Apply :func:`build_code_dimension` to the airline and airport lists and return the results by table."""
    return {
        D_AIRLINES: build_code_dimension(airlines, D_AIRLINES),
        D_AIRPORTS: build_code_dimension(airports, D_AIRPORTS),
    }


def observed_dates(flights: DataFrame) -> DataFrame:
    """Return the distinct ``flight_date`` values of raw flights, including one null if any row has no valid date."""
    return flights.select(flight_date_or_null()).distinct()


def max_key_subquery(dimension: DataFrame, table: Table) -> Column:
    """Return a scalar subquery for a dimension's maximum key, which is 0 if the dimension is empty."""
    return dimension.agg(coalesce_zero(F.max(table.primary_key))).scalar()


def build_time_dimension(
    dates: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Build time dimension rows from distinct ``flight_date`` values, assigning keys in date order.

    If ``existing_df`` is given, return only the dates missing from it, with keys continuing from its maximum.
    """
    dates = dates.select(F.col("flight_date").alias("date"))
    max_key = 0
    if existing_df is not None:
        dates = dates.join(existing_df, "date", "left_anti")
        max_key = max_key_subquery(existing_df, D_TIME)
    keyed_dates = add_dimension_key(dates, ["date"], "time_id", max_key)
    return keyed_dates.withColumns(calendar_attributes("date")).select(*D_TIME.columns)


def check_dimensions(warehouse: Warehouse, new_rows: Mapping[Table, DataFrame]) -> None:
    """Raise ``ConstraintError`` if appending the rows would violate a constraint, e.g. duplicate an existing key."""
    combined_tables = {
        table: (
            df.unionByName(warehouse.read(table)).coalesce(1)
            if warehouse.exists(table)
            else df
        )
        for table, df in new_rows.items()
    }
    enforce(combined_tables)


def store_code_dimensions(
    warehouse: Warehouse, airlines: DataFrame, airports: DataFrame
) -> None:
    """Validate and write only the two code dimensions, for a star schema whose flights are loaded incrementally."""
    dimensions = build_code_dimensions(airlines, airports)
    check_dimensions(warehouse, dimensions)
    warehouse.create(*dimensions)
    run_in_parallel(
        warehouse.spark,
        [partial(warehouse.append, *dimension) for dimension in dimensions.items()],
    )


def extend_time_dimension(warehouse: Warehouse, df: DataFrame) -> None:
    """Append any new non-null ``flight_date`` values to the time dimension; existing keys never change."""
    dates = df.select("flight_date").filter(all_not_null("flight_date")).distinct()
    # Safe to collect: there is at most one row per date. Most micro-batches add none, so avoid writing empty files.
    if new_rows := build_time_dimension(dates, warehouse.read(D_TIME)).toArrow():
        warehouse.append(D_TIME, warehouse.spark.createDataFrame(new_rows).coalesce(1))


def dim_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the airline dimension, then read it back."""
    return _store_and_read(
        D_AIRLINES,
        build_code_dimension(read_input(spark, data_dir, AIRLINES), D_AIRLINES),
    )


def dim_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the airport dimension, with coordinates to eight decimals, then read it back."""
    return _store_and_read(
        D_AIRPORTS,
        build_code_dimension(read_input(spark, data_dir, AIRPORTS), D_AIRPORTS),
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a time dimension row for each date in the raw flights, even if all its flights are rejected later."""
    return _store_and_read(
        D_TIME,
        build_time_dimension(
            materialize(observed_dates(read_input(spark, data_dir, FLIGHTS)))
        ),
    )


def _store_and_read(table: Table, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(df.sparkSession)
    check_dimensions(warehouse, {table: df})
    warehouse.append(table, df)
    return warehouse.read(table)
