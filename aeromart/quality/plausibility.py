"""Plausibility checks for duplicates, inconsistencies and outliers that constraints do not catch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.geo import great_circle_miles
from aeromart.functions.predicates import all_not_null
from aeromart.operators.aggregates import with_percentiles
from aeromart.operators.frames import explode_variants
from aeromart.operators.joins import broadcast_if_small, join_lookup
from aeromart.operators.repeats import find_duplicate_candidates
from aeromart.plans.dimensions import flight_date
from aeromart.plans.facts import (
    MEASURES,
    ROUTE,
    get_loaded_flights,
    read_loaded_flights,
)
from aeromart.sources.inputs import DELAY_CAUSES, FLIGHTS, FlightInputs, read_input

# Together with the date, these columns identify a flight.
FLIGHT_NATURAL_KEY = (
    "airline",
    "flight_number",
    "origin_airport",
    "scheduled_departure",
)


def find_duplicates(flights: DataFrame) -> DataFrame:
    """Return duplicated flights with their row count (``copies``) and distinct row count (``versions``).

    Rows with a null key column are excluded. Only duplicate candidates are compared on their full
    content. Identical rows are partially aggregated before the shuffle, so heavily duplicated
    flights do not cause skew.
    """
    key_cols = ["year", "month", "day", *FLIGHT_NATURAL_KEY]
    content_cols = [name for name in flights.columns if name != "line_no"]
    versions = (
        find_duplicate_candidates(flights.filter(all_not_null(*key_cols)), key_cols)
        .groupBy(*content_cols)
        .agg(
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
            F.count("*").alias("copies"),
        )
    )
    totals = versions.groupBy(*key_cols).agg(
        F.min("first").alias("first_line_no"),
        F.max("last").alias("last_line_no"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
    )
    duplicates = totals.filter(F.col("copies") > 1)
    return duplicates.select(
        "first_line_no",
        "last_line_no",
        flight_date(),
        *FLIGHT_NATURAL_KEY,
        "copies",
        "versions",
    )


def inconsistency_conditions() -> dict[str, Column]:
    """Return the violation condition of each consistency rule, by name. Comparisons with null are not violations."""
    cancelled = F.col("cancelled")
    diverted = F.col("diverted")
    departure_delay, arrival_delay, air_time = (
        F.col(name).cast("bigint") for name in MEASURES
    )
    total_cause_delay = sum(
        F.col(f"{cause}_delay").cast("bigint") for cause in DELAY_CAUSES
    )
    return {
        "cancelled_but_flown": (cancelled == 1) & all_not_null("air_time"),
        "cancelled_and_diverted": (cancelled == 1) & (diverted == 1),
        "flown_without_measures": (cancelled == 0)
        & (diverted == 0)
        & ~all_not_null(*MEASURES),
        "not_positive": (F.col("air_time") <= 0) | (F.col("distance") <= 0),
        "air_time_exceeds_trip": air_time
        > F.col("scheduled_time") + arrival_delay - departure_delay,
        "causes_differ": total_cause_delay != arrival_delay,
    }


def count_inconsistencies(flights: DataFrame) -> DataFrame:
    """Return the violation count and first failing line per rule in :func:`inconsistency_conditions`, in one scan."""
    aggs_by_rule = {
        rule: {
            "violations": F.count_if(condition),
            "first_line_no": F.min(F.when(condition, F.col("line_no"))),
        }
        for rule, condition in inconsistency_conditions().items()
    }
    return flights.select(explode_variants("rule_name", aggs_by_rule))


def audit_distances(
    loaded: DataFrame,
    airports: DataFrame,
    tolerance_miles: float = 5,
    relative_tolerance: float = 0.05,
) -> DataFrame:
    """Count flights per route whose distance differs from the great-circle distance by more than both tolerances.

    ``great_circle_miles`` and ``off_flights`` are null if either airport is missing a coordinate.
    """
    distances = loaded.groupBy(*ROUTE, "distance").count()
    for airport_col, prefix in zip(ROUTE, ("from", "to")):
        coordinate_cols = {f"{prefix}_lat": "latitude", f"{prefix}_lon": "longitude"}
        distances = join_lookup(
            distances, airport_col, airports, "iata_code", coordinate_cols
        )
    expected_miles = great_circle_miles(
        *map(F.col, ("from_lat", "from_lon", "to_lat", "to_lon"))
    )
    error = F.abs(F.col("distance") - F.col("miles"))
    exceeds_tolerance = (error > tolerance_miles) & (
        error > F.col("miles") * relative_tolerance
    )
    return (
        distances.withColumn("miles", expected_miles)
        .groupBy(*ROUTE)
        .agg(
            F.sum("count").alias("flights"),
            F.min("miles").alias("great_circle_miles"),
            F.sum(exceeds_tolerance.cast("int") * F.col("count")).alias("off_flights"),
        )
    )


def find_air_time_outliers(
    loaded: DataFrame,
    min_flights: int = 10,
    mad_threshold: float = 6,
    min_minutes: int = 15,
) -> DataFrame:
    """Return flights whose air time is more than ``mad_threshold`` MADs and ``min_minutes`` from the route median.

    The median absolute deviation (MAD) is used because it is robust to outliers. The median and MAD
    are exact, and are computed from counts per whole minute to avoid sorting each route's flights.
    """
    flights = loaded.withColumn("air_time", F.col("air_time").cast("int"))
    deviation = F.abs(F.col("air_time") - F.col("route_median"))
    counts = with_percentiles(
        flights.groupBy(*ROUTE, "air_time").count(),
        ROUTE,
        "air_time",
        {"route_median": 50},
    )
    counts = with_percentiles(
        counts.withColumn("difference", deviation),
        ROUTE,
        "difference",
        {"route_spread": 50},
    )
    routes = counts.groupBy(*ROUTE, "route_median", "route_spread").agg(
        F.sum("count").alias("flights")
    )
    route_stats = broadcast_if_small(
        routes.filter(F.col("flights") >= min_flights).drop("flights")
    )
    is_outlier = (deviation > F.col("route_spread") * mad_threshold) & (
        deviation > min_minutes
    )
    outliers = flights.join(route_stats, list(ROUTE)).filter(is_outlier)
    return outliers.select(
        "line_no", *ROUTE, "air_time", "route_median", "route_spread"
    )


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flights. The load does not deduplicate, so these are double-counted."""
    return find_duplicates(read_input(spark, data_dir, FLIGHTS))


def flight_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that violate each consistency rule."""
    return count_inconsistencies(read_input(spark, data_dir, FLIGHTS))


def route_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the loaded distances against the airports' coordinates."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    return audit_distances(get_loaded_flights(inputs), inputs.airports)


def air_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loaded flights whose air time is an outlier for their route."""
    return find_air_time_outliers(read_loaded_flights(spark, data_dir))
