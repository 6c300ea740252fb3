"""Filters and surrogate key lookups that turn raw flights into fact rows.

Two filters apply. The first drops rows with a null delay or air time, as is the case for cancelled
and diverted flights. The second drops rows with an unknown airline or airport code, or a null in
another required column. Code matching is exact, including case and whitespace. No other rows are
dropped; in particular, flights are not deduplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.predicates import all_not_null, any_of, first_matching_condition
from aeromart.operators.constraints import out_of_bounds
from aeromart.operators.joins import semi_join_lookup, join_lookup
from aeromart.plans.dimensions import build_code_dimensions, flight_date
from aeromart.schema import D_AIRLINES, D_AIRPORTS, F_FLIGHTS
from aeromart.sources.inputs import FlightInputs

DELAYS = ("departure_delay", "arrival_delay")
MEASURES = (*DELAYS, "air_time")
OTHER_VALUES = ("distance", "cancelled", "diverted")
CODE_KEYS = ("airline_id", "origin_airport_id", "destination_airport_id")
ROLES = ("origin", "destination")
ROUTE = ("origin_airport", "destination_airport")

LOADED = "loaded"
MEASURE_FILTER = {"missing_measure": MEASURES}
CODE_KEY_FILTER = {
    "unknown_airline": ("airline_id",),
    "unknown_origin": ("origin_airport_id",),
    "unknown_destination": ("destination_airport_id",),
    "missing_value": OTHER_VALUES,
}


def with_flight_date(flights: DataFrame) -> DataFrame:
    """Add ``flight_date``."""
    return flights.select("*", flight_date())


def truncate_delays(flights: DataFrame) -> DataFrame:
    """Truncate both delays toward zero to match the fact table's integer columns: -2.7 becomes -2."""
    return flights.withColumns({name: F.col(name).cast("int") for name in DELAYS})


def with_airline_key(flights: DataFrame, d_airlines: DataFrame) -> DataFrame:
    """Add ``airline_id``, which is null for an unknown airline code."""
    return join_lookup(
        flights, "airline", d_airlines, "iata_code", {"airline_id": "airline_id"}
    )


def with_airport_key(
    flights: DataFrame, airport_col: str, d_airports: DataFrame
) -> DataFrame:
    """Add ``<airport_col>_id``, which is null for an unknown airport code."""
    return join_lookup(
        flights,
        airport_col,
        d_airports,
        "iata_code",
        {f"{airport_col}_id": "airport_id"},
    )


def with_time_key(flights: DataFrame, d_time: DataFrame, *attributes: str) -> DataFrame:
    """Join the time dimension on ``flight_date`` to add ``time_id`` and any requested ``attributes``."""
    # Safe to broadcast: the rows are narrow, and the years 1 to 9999 have under 3.7 million days.
    time_lookup = F.broadcast(d_time)
    return join_lookup(
        flights,
        "flight_date",
        time_lookup,
        "date",
        {name: name for name in ("time_id", *attributes)},
    )


def with_code_keys(
    flights: DataFrame, d_airlines: DataFrame, d_airports: DataFrame
) -> DataFrame:
    """Add the surrogate keys for the airline and both airports."""
    keyed = with_airline_key(flights, d_airlines)
    for airport_col in ROUTE:
        keyed = with_airport_key(keyed, airport_col, d_airports)
    return keyed


def build_keyed_flights(inputs: FlightInputs) -> DataFrame:
    """Return all raw flights with ``flight_date`` and the airline and airport keys an initial load would assign."""
    dimensions = build_code_dimensions(inputs.airlines, inputs.airports)
    return with_code_keys(
        with_flight_date(inputs.flights), dimensions[D_AIRLINES], dimensions[D_AIRPORTS]
    )


def is_loadable() -> Column:
    """Return a predicate for keyed rows that pass both filters."""
    return all_not_null(*MEASURES, *CODE_KEYS, *OTHER_VALUES)


def has_oversized_value() -> Column:
    """Return a predicate for rows with a value that is out of bounds for its fact table column."""
    return any_of(out_of_bounds(F_FLIGHTS).values())


def outcome() -> Column:
    """Return the load status of a keyed row: its first rejection reason, or ``loaded``."""
    reject_rules = {
        reason: ~all_not_null(*columns)
        for reason, columns in (MEASURE_FILTER | CODE_KEY_FILTER).items()
    }
    return F.coalesce(first_matching_condition(reject_rules), F.lit(LOADED))


def filter_loadable(keyed: DataFrame) -> DataFrame:
    """Return the keyed rows that pass both filters, with delays truncated to whole minutes."""
    return truncate_delays(keyed.filter(is_loadable()))


def get_flights_with_known_codes(inputs: FlightInputs) -> DataFrame:
    """Return the raw flights whose airline and both airports exist in the lookup tables."""
    flights = semi_join_lookup(inputs.flights, "airline", inputs.airlines, "iata_code")
    for airport_col in ROUTE:
        flights = semi_join_lookup(flights, airport_col, inputs.airports, "iata_code")
    return flights


def get_loaded_flights(inputs: FlightInputs) -> DataFrame:
    """Return the raw flights that pass both filters, with ``flight_date`` and truncated delays but no surrogate keys.

    Use this for analyses that need columns the fact table omits, such as the aircraft.
    """
    flights = get_flights_with_known_codes(inputs).filter(
        all_not_null(*MEASURES, *OTHER_VALUES)
    )
    return truncate_delays(with_flight_date(flights))


def read_loaded_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inputs from a data directory and apply :func:`get_loaded_flights`."""
    return get_loaded_flights(FlightInputs.from_folder(spark, data_dir))
