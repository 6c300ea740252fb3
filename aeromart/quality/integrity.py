"""Referential integrity checks on the raw flights, and the impact of dropping rows with unknown codes.

A code is unknown if it is null or has no exact match in its lookup table. No check requires a loaded star schema.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.predicates import all_not_null
from aeromart.operators.frames import explode_variants, union_labelled
from aeromart.operators.joins import semi_join_lookup, join_lookup
from aeromart.plans.dimensions import flight_date
from aeromart.plans.facts import (
    MEASURE_FILTER,
    LOADED,
    MEASURES,
    OTHER_VALUES,
    ROLES,
    ROUTE,
    CODE_KEY_FILTER,
    build_keyed_flights,
    outcome,
    with_flight_date,
    truncate_delays,
)
from aeromart.sources.inputs import AIRPORTS, FLIGHTS, FlightInputs, read_input
from aeromart.sources.scratch import materialize

log = logging.getLogger(__name__)


def with_unknown_flags(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``origin_unknown``, ``destination_unknown`` and ``is_orphan`` (either is unknown). Supports streaming."""
    for role in ROLES:
        flag_col = f"{role}_unknown"
        flights = join_lookup(
            flights, f"{role}_airport", airports, "iata_code", {flag_col: "iata_code"}
        )
        flights = flights.withColumn(flag_col, F.isnull(flag_col))
    return flights.withColumn(
        "is_orphan", F.col("origin_unknown") | F.col("destination_unknown")
    )


def audit_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row with the total record count and the counts with an unknown origin, destination or either."""
    return with_unknown_flags(flights, airports).agg(
        F.count("*").alias("total_rows"),
        F.count_if("origin_unknown").alias("unknown_origin"),
        F.count_if("destination_unknown").alias("unknown_destination"),
        F.count_if("is_orphan").alias("unknown_either"),
    )


def find_orphans(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per orphan record counted by :func:`audit_airports`, flagging which airports are unknown."""
    orphans = with_unknown_flags(flights, airports).filter("is_orphan")
    return orphans.select(
        "line_no",
        flight_date(),
        "airline",
        *ROUTE,
        "origin_unknown",
        "destination_unknown",
    )


def count_rows_by_outcome(inputs: FlightInputs) -> DataFrame:
    """Count raw rows per load outcome, labelled by filter stage. Outcomes with no rows have a count of 0."""
    stages = dict.fromkeys(MEASURE_FILTER, "first_filter") | dict.fromkeys(
        CODE_KEY_FILTER, "second_filter"
    )
    aggs_by_outcome = {
        name: {"stage": F.lit(stage), "row_count": F.count_if(F.col("fate") == name)}
        for name, stage in (stages | {LOADED: "kept"}).items()
    }
    return (
        build_keyed_flights(inputs)
        .select(outcome().alias("fate"))
        .select(explode_variants("outcome", aggs_by_outcome))
    )


def summarize_unknown_codes(inputs: FlightInputs) -> DataFrame:
    """Return the row count and date range of each unknown non-null code, per column.

    ``kind`` is ``spelling`` if the trimmed, upper-cased code matches a known code, which is returned as
    ``suggested_code``. Otherwise it is ``numeric`` for all-digit codes and ``unlisted`` for the rest.
    """
    lookups = {"airline": inputs.airlines, **dict.fromkeys(ROUTE, inputs.airports)}
    known_codes = union_labelled(
        "column_name", {name: df.select("iata_code") for name, df in lookups.items()}
    )
    codes = with_flight_date(inputs.flights).unpivot(
        "flight_date", list(lookups), "column_name", "code"
    )
    unmatched = codes.join(
        known_codes.withColumnRenamed("iata_code", "code"),
        ["column_name", "code"],
        "left_anti",
    )
    totals = (
        unmatched.filter(all_not_null("code"))
        .groupBy("column_name", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
    )
    suggestions = known_codes.withColumn("suggested_code", F.col("iata_code"))
    normalized = totals.withColumn("iata_code", F.upper(F.trim("code")))
    kind = (
        F.when(all_not_null("suggested_code"), "spelling")
        .when(F.col("code").rlike(r"\A[0-9]+\z"), "numeric")
        .otherwise("unlisted")
    )
    return normalized.join(suggestions, ["column_name", "iata_code"], "left").select(
        "column_name",
        "code",
        kind.alias("kind"),
        "suggested_code",
        "row_count",
        "first_date",
        "last_date",
    )


def measure_rejection_bias(inputs: FlightInputs) -> DataFrame:
    """Compare each airline's mean arrival delay with and without the flights dropped for an unknown airport."""
    complete_flights = inputs.flights.filter(all_not_null(*MEASURES, *OTHER_VALUES))
    flights = truncate_delays(
        semi_join_lookup(complete_flights, "airline", inputs.airlines, "iata_code")
    )
    is_orphan = F.col("is_orphan")
    delay = F.col("arrival_delay")
    return (
        with_unknown_flags(flights, inputs.airports)
        .groupBy("airline")
        .agg(
            F.count_if(~is_orphan).alias("kept_flights"),
            F.count_if(is_orphan).alias("dropped_flights"),
            F.avg(F.when(~is_orphan, delay)).alias("kept_delay"),
            F.avg(F.when(is_orphan, delay)).alias("dropped_delay"),
            F.avg(delay).alias("overall_delay"),
        )
        .withColumn("bias", F.col("kept_delay") - F.col("overall_delay"))
    )


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that reference an airport missing from the lookup table."""
    return audit_airports(
        read_input(spark, data_dir, FLIGHTS), read_input(spark, data_dir, AIRPORTS)
    )


def orphan_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw records that reference an airport missing from the lookup table."""
    return find_orphans(
        read_input(spark, data_dir, FLIGHTS), read_input(spark, data_dir, AIRPORTS)
    )


def rejected_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw rows by load outcome, and log the total rejected by the second (key lookup) filter."""
    counts = materialize(
        count_rows_by_outcome(FlightInputs.from_folder(spark, data_dir))
    )
    unresolved_count = sum(
        row.row_count for row in counts.collect() if row.outcome in CODE_KEY_FILTER
    )
    log.info(
        "the second filter removes %d rows that have both delays and an air time",
        unresolved_count,
    )
    return counts


def unknown_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unknown codes that cause rejections, when they occur and which are misspellings."""
    return summarize_unknown_codes(FlightInputs.from_folder(spark, data_dir))


def rejection_bias_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much dropping flights with unknown airports biases each airline's mean arrival delay."""
    return measure_rejection_bias(FlightInputs.from_folder(spark, data_dir))
