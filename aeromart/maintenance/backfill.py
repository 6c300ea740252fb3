"""Backfill flights that were parked for an unknown airport, once the late-arriving dimension row exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.maintenance.airports import ACCEPTED_CHANGES, upsert_airports
from aeromart.operators.joins import join_lookup
from aeromart.plans.facts import ROLES, ROUTE, has_oversized_value, filter_loadable
from aeromart.plans.load import LoadOptions, load_temporary_star
from aeromart.plans.star import PARKED_FLIGHTS, StarTransaction, with_stored_keys
from aeromart.schema import STORED_FLIGHTS
from aeromart.sources.inputs import AIRPORT_CHANGES, read_input
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse


def backfill_parked_flights(
    warehouse: Warehouse, changes: DataFrame, one_spelling: bool = True
) -> DataFrame:
    """Upsert the airport changes, then move parked flights whose foreign keys now resolve into the fact table.

    Returns the moved rows with their ``flight_id`` and ``loadable_at``, the time their last missing
    airport was added. Unresolved flights stay parked, and a rerun moves nothing.
    """
    transaction = StarTransaction(warehouse, "backfill")
    warehouse.create(PARKED_FLIGHTS)
    if transaction.resumed:
        _remove_from_parked(warehouse, warehouse.read(STORED_FLIGHTS))
    upsert_airports(warehouse, changes, one_spelling)
    loadable = filter_loadable(
        with_stored_keys(warehouse, warehouse.read(PARKED_FLIGHTS)).filter(
            ~has_oversized_value()
        )
    )
    recovered = materialize(
        transaction.with_new_flight_ids(
            _with_loadable_at(loadable, warehouse.read(ACCEPTED_CHANGES))
        )
    )
    transaction.begin()
    if row_count := recovered.count():
        transaction.append_facts(recovered, row_count)
        transaction.record()
        _remove_from_parked(warehouse, recovered)
    transaction.finish()
    return recovered


def late_airport_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema with orphan flights parked, and return those backfilled by the airport changes.

    Case and accent variants of airport codes are accepted.
    """
    warehouse = load_temporary_star(spark, data_dir, LoadOptions(park_orphans=True))
    recovered = backfill_parked_flights(
        warehouse, read_input(spark, data_dir, AIRPORT_CHANGES), one_spelling=False
    )
    return recovered.select(
        "flight_id", "line_no", "flight_date", *ROUTE, "arrival_delay", "loadable_at"
    )


def _remove_from_parked(warehouse: Warehouse, loaded: DataFrame) -> None:
    warehouse.rewrite(
        PARKED_FLIGHTS,
        warehouse.read(PARKED_FLIGHTS).join(loaded, ["source", "line_no"], "left_anti"),
    )


def _with_loadable_at(parked: DataFrame, accepted_changes: DataFrame) -> DataFrame:
    first_seen = materialize(
        accepted_changes.groupBy("iata_code").agg(F.min("changed_at").alias("known_at"))
    )
    for role in ROLES:
        parked = join_lookup(
            parked,
            f"{role}_airport",
            first_seen,
            "iata_code",
            {f"{role}_known_at": "known_at"},
        )
    resolution_times = [
        F.when(F.col(f"{role}_unknown"), F.col(f"{role}_known_at")) for role in ROLES
    ]
    return parked.withColumn("loadable_at", F.greatest(*resolution_times))
