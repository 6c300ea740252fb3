"""Table definitions, including the four tables of the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and partition columns.

    ``natural_key`` must be unique ignoring case and accents. ``foreign_keys`` maps a column to the
    table whose primary key it references.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: str | None = None
    natural_key: str | None = None
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns by name and cast them; casts to integers truncate toward zero."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


D_AIRLINES = Table(
    "d_airlines",
    {"airline_id": "int", "iata_code": "string", "airline": "string"},
    primary_key="airline_id",
    natural_key="iata_code",
    required=("airline_id", "iata_code", "airline"),
    max_lengths={"iata_code": 3, "airline": 255},
)

D_AIRPORTS = Table(
    "d_airports",
    {
        "airport_id": "int",
        "iata_code": "string",
        "airport": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "latitude": "decimal(11,8)",
        "longitude": "decimal(11,8)",
    },
    primary_key="airport_id",
    natural_key="iata_code",
    required=("airport_id", "iata_code", "airport"),
    max_lengths={"iata_code": 3, "airport": 255, "city": 100, "state": 2, "country": 3},
)

D_TIME = Table(
    "d_time",
    {
        "time_id": "int",
        "date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "is_weekend": "boolean",
    },
    primary_key="time_id",
    natural_key="date",
    required=("time_id", "date"),
)

F_FLIGHTS = Table(
    "f_flights",
    {
        "flight_id": "bigint",
        "time_id": "int",
        "airline_id": "int",
        "origin_airport_id": "int",
        "destination_airport_id": "int",
        "departure_delay": "int",
        "arrival_delay": "int",
        "air_time": "float",
        "distance": "int",
        "cancelled": "tinyint",
        "diverted": "tinyint",
    },
    primary_key="flight_id",
    required=(
        "flight_id",
        "time_id",
        "airline_id",
        "origin_airport_id",
        "destination_airport_id",
    ),
    foreign_keys={
        "time_id": D_TIME,
        "airline_id": D_AIRLINES,
        "origin_airport_id": D_AIRPORTS,
        "destination_airport_id": D_AIRPORTS,
    },
)

# The Parquet fact table also tracks lineage: each row's source line, so that corrections can find it, and
# the write that stored it. It is partitioned by month, so that corrections rewrite only the affected partitions.
LINEAGE_COLUMNS = {
    "source": "string",
    "line_no": "bigint",
    "corrected": "boolean",
    "write_no": "bigint",
}
STORED_FLIGHTS = replace(
    F_FLIGHTS,
    columns={**F_FLIGHTS.columns, **LINEAGE_COLUMNS, "year": "int", "month": "int"},
    partition_by=("year", "month"),
)

DIMENSIONS = (D_AIRLINES, D_AIRPORTS, D_TIME)
