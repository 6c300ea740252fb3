"""Intermediate steps in building the fact table. Rows keep their ``line_no`` so they can be traced across steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.predicates import all_not_null
from aeromart.operators.keys import add_row_number_by_position
from aeromart.plans.dimensions import observed_dates, build_time_dimension
from aeromart.plans.facts import (
    DELAYS,
    MEASURES,
    OTHER_VALUES,
    ROUTE,
    is_loadable,
    build_keyed_flights,
    read_loaded_flights,
    with_flight_date,
    with_time_key,
    truncate_delays,
)
from aeromart.schema import F_FLIGHTS
from aeromart.sources.inputs import FLIGHTS, FlightInputs, read_input


def project_fact_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten input columns used to build the fact table."""
    flights = with_flight_date(read_input(spark, data_dir, FLIGHTS))
    return flights.select(
        "line_no", "flight_date", "airline", *ROUTE, *MEASURES, *OTHER_VALUES
    )


def drop_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null departure delay, arrival delay or air time."""
    return project_fact_inputs(spark, data_dir).filter(all_not_null(*MEASURES))


def lookup_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the date key for each row with non-null measures."""
    return _select_lookup_columns(spark, data_dir, "flight_date", "time_id")


def lookup_airline_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the airline key for each row with non-null measures; unknown codes yield null."""
    return _select_lookup_columns(spark, data_dir, "airline", "airline_id")


def lookup_origin_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the origin airport key for each row with non-null measures; unknown codes yield null."""
    return _select_lookup_columns(
        spark, data_dir, "origin_airport", "origin_airport_id"
    )


def lookup_destination_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the destination airport key for each row with non-null measures; unknown codes yield null."""
    return _select_lookup_columns(
        spark, data_dir, "destination_airport", "destination_airport_id"
    )


def rename_role_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin and destination keys from the role-playing airport dimension."""
    return _select_lookup_columns(
        spark, data_dir, "origin_airport_id", "destination_airport_id"
    )


def project_fact_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four foreign keys and six value columns checked by the post-lookup filter."""
    return _select_lookup_columns(
        spark, data_dir, *F_FLIGHTS.foreign_keys, *MEASURES, *OTHER_VALUES
    )


def drop_unresolved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the post-lookup filter, dropping rows with a null foreign key or value."""
    return project_fact_outputs(spark, data_dir).filter(is_loadable())


def rejected_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, accepted and rejected rows of the post-lookup filter."""
    return project_fact_outputs(spark, data_dir).agg(
        F.count("*").alias("rows_before"),
        F.count_if(is_loadable()).alias("rows_after"),
        F.count_if(~is_loadable()).alias("rows_removed"),
    )


def cast_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the delays of each valid row to whole minutes."""
    return truncate_delays(drop_unresolved_rows(spark, data_dir)).select(
        "line_no", *DELAYS
    )


def fact_identity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``flight_id`` assigned to each valid row."""
    return add_row_number_by_position(
        read_loaded_flights(spark, data_dir).select("line_no"), "line_no", "flight_id"
    )


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the valid rows to the fact table schema, before ``flight_id`` is assigned."""
    cast_cols = [
        F.col(name).cast(dtype)
        for name, dtype in F_FLIGHTS.columns.items()
        if name != F_FLIGHTS.primary_key
    ]
    return drop_unresolved_rows(spark, data_dir).select("line_no", *cast_cols)


def _select_lookup_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    inputs = FlightInputs.from_folder(spark, data_dir)
    keyed_df = build_keyed_flights(inputs).filter(all_not_null(*MEASURES))
    if "time_id" in columns:
        keyed_df = with_time_key(
            keyed_df, build_time_dimension(observed_dates(inputs.flights))
        )
    return keyed_df.select("line_no", *columns)
