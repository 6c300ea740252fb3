"""Reset a warehouse to an empty star schema."""

from aeromart.maintenance.airports import (
    ACCEPTED_CHANGES,
    AIRPORT_HISTORY,
    REJECTED_CHANGES,
)
from aeromart.maintenance.corrections import MERGED_CORRECTIONS
from aeromart.maintenance.evolution import D_AIRCRAFT
from aeromart.maintenance.legacy import REKEYED_FLIGHTS, QUARANTINED_LEGACY_FLIGHTS
from aeromart.maintenance.repair import AIRPORT_CROSSWALK
from aeromart.maintenance.summary import (
    DELAY_COUNTS,
    MONTHLY_SUMMARY,
    SUMMARIZED_CORRECTIONS,
)
from aeromart.plans.deliveries import DELIVERED_FILES, QUARANTINED_LINES
from aeromart.plans.etl import OUTPUTS
from aeromart.plans.progress import STAR_PROGRESS
from aeromart.plans.star import PARKED_FLIGHTS, create_star
from aeromart.reports.estimates import AIRCRAFT_SKETCHES
from aeromart.schema import DIMENSIONS, STORED_FLIGHTS
from aeromart.sources.warehouse import Warehouse
from aeromart.streaming.airports import DELAY_WINDOWS, PARTIAL_EPISODES
from aeromart.streaming.flights import AIRLINE_LEADERBOARD, DAILY_ORPHANS
from aeromart.streaming.messages import LANDED_MESSAGES
from aeromart.streaming.runner import CHECKPOINTS_DIR
from aeromart.streaming.trips import COMPLETED_TRIPS, FLIGHT_STATUS, MOVEMENTS

# Derived and metadata tables of the star schema, all of which would be stale after a reload.
DERIVED_TABLES = (
    *(
        STAR_PROGRESS,
        PARKED_FLIGHTS,
        DELIVERED_FILES,
        QUARANTINED_LINES,
        *OUTPUTS,
        AIRCRAFT_SKETCHES,
    ),
    *(
        ACCEPTED_CHANGES,
        REJECTED_CHANGES,
        AIRPORT_HISTORY,
        AIRPORT_CROSSWALK,
        D_AIRCRAFT,
        MERGED_CORRECTIONS,
    ),
    *(
        MONTHLY_SUMMARY,
        DELAY_COUNTS,
        SUMMARIZED_CORRECTIONS,
        REKEYED_FLIGHTS,
        QUARANTINED_LEGACY_FLIGHTS,
    ),
    *(
        AIRLINE_LEADERBOARD,
        DAILY_ORPHANS,
        LANDED_MESSAGES,
        DELAY_WINDOWS,
        PARTIAL_EPISODES,
    ),
    *(FLIGHT_STATUS, MOVEMENTS, COMPLETED_TRIPS),
)


def reset_star(warehouse: Warehouse) -> None:
    """Recreate the star schema as four empty tables. Idempotent, and safe to run on a new location.

    Drops the fact table, then the dimensions, then the ``DERIVED_TABLES``. Checkpoints are deleted, so
    streams restart from the beginning. Other data at the location is left untouched.
    """
    warehouse.drop(
        *filter(
            warehouse.exists, (STORED_FLIGHTS, *reversed(DIMENSIONS), *DERIVED_TABLES)
        )
    )
    warehouse.folder.discard(CHECKPOINTS_DIR)
    create_star(warehouse)
