"""Intermediate steps in building the three dimension tables from the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.dates import day_type
from aeromart.functions.numbers import coalesce_zero
from aeromart.operators.frames import union_labelled
from aeromart.operators.joins import join_lookup
from aeromart.operators.profiles import value_counts
from aeromart.plans.dimensions import (
    build_code_dimensions,
    flight_date,
    observed_dates,
    build_time_dimension,
)
from aeromart.schema import D_AIRLINES, D_AIRPORTS, D_TIME, Table
from aeromart.sources.inputs import FLIGHTS, FlightInputs, read_input


def build_all_dimensions(inputs: FlightInputs) -> dict[Table, DataFrame]:
    """Build the three dimensions as an initial load would write them."""
    return {
        **build_code_dimensions(inputs.airlines, inputs.airports),
        D_TIME: build_time_dimension(observed_dates(inputs.flights)),
    }


def count_code_usage(inputs: FlightInputs) -> DataFrame:
    """Return each airline and airport with its surrogate key and raw flight count (departures for airports)."""
    columns_by_table = {
        D_AIRLINES: ("airline", "airline"),
        D_AIRPORTS: ("airport", "origin_airport"),
    }
    usage_by_table = {}
    for table, dim_df in build_code_dimensions(
        inputs.airlines, inputs.airports
    ).items():
        name_col, code_col = columns_by_table[table]
        counts_df = join_lookup(
            dim_df,
            "iata_code",
            value_counts(inputs.flights, code_col),
            code_col,
            {"flights": "count"},
        )
        usage_by_table[table.name] = counts_df.select(
            F.col(table.primary_key).alias("key"),
            "iata_code",
            F.col(name_col).alias("name"),
            coalesce_zero("flights").alias("flights"),
        )
    return union_labelled("table_name", usage_by_table)


def key_by_source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline and airport surrogate keys, assigned in source order, with raw flight counts."""
    return count_code_usage(FlightInputs.from_folder(spark, data_dir))


def date_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the flight date of each raw row."""
    return read_input(spark, data_dir, FLIGHTS).select("line_no", flight_date())


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates in the raw flights."""
    return observed_dates(read_input(spark, data_dir, FLIGHTS))


def sort_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct flight dates in ascending order, as used for key assignment."""
    return distinct_dates(spark, data_dir).orderBy("flight_date")


def key_by_sort_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key of each date."""
    return _select_date_attributes(spark, data_dir, "time_id")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and day of each date."""
    return _select_date_attributes(spark, data_dir, "year", "month", "day")


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the week for each date (Monday = 0)."""
    return _select_date_attributes(spark, data_dir, "day_of_week")


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each date falls on a weekend."""
    return _select_date_attributes(spark, data_dir, "is_weekend")


def day_type_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each date as Weekday or Weekend, as in the day type report."""
    return weekend_flag(spark, data_dir).select(
        "date", day_type(F.col("is_weekend")).alias("day_type")
    )


def project_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mappings from natural key (as a string) to surrogate key used in dimension lookups."""
    key_maps = {
        table.name: dim_df.select(
            F.col(table.natural_key).cast("string").alias("natural_key"),
            F.col(table.primary_key).alias("key"),
        )
        for table, dim_df in build_all_dimensions(
            FlightInputs.from_folder(spark, data_dir)
        ).items()
    }
    return union_labelled("table_name", key_maps)


def _select_date_attributes(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    return build_time_dimension(distinct_dates(spark, data_dir)).select(
        "date", *attributes
    )
