"""Schemas and readers for the raw inputs.

A data directory stores each input as Parquet under ``<name>.parquet``. Timestamps are
UTC instants.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aeromart.schema import D_AIRLINES, D_AIRPORTS, D_TIME, F_FLIGHTS, Table
from aeromart.sources.csv import read_code_list, read_csv, scan_csv
from aeromart.sources.files import existing_input

# Columns required to load a flights file.
REQUIRED_COLUMNS = {
    "year": "int",
    "month": "int",
    "day": "int",
    "airline": "string",
    "origin_airport": "string",
    "destination_airport": "string",
    "departure_delay": "double",
    "arrival_delay": "double",
    "air_time": "double",
    "distance": "int",
    "cancelled": "tinyint",
    "diverted": "tinyint",
}

DELAY_CAUSES = ("air_system", "security", "airline", "late_aircraft", "weather")

# Optional flight columns, which are not in the star schema but are used by some analyses.
DETAIL_COLUMNS = {
    "flight_number": "int",
    "tail_number": "string",
    "scheduled_departure": "int",
    "scheduled_time": "int",
    "cancellation_reason": "string",
    **{f"{cause}_delay": "int" for cause in DELAY_CAUSES},
}

AIRLINE_COLUMNS = {"iata_code": "string", "airline": "string"}
LOCATION_COLUMNS = {
    "city": "string",
    "state": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}
AIRPORT_COLUMNS = {"iata_code": "string", "airport": "string", **LOCATION_COLUMNS}

FLIGHTS = Table("flights", {"line_no": "bigint", **REQUIRED_COLUMNS, **DETAIL_COLUMNS})
AIRLINES = Table("airlines", {"line_no": "bigint", **AIRLINE_COLUMNS})
AIRPORTS = Table("airports", {"line_no": "bigint", **AIRPORT_COLUMNS})
FLIGHT_LINES = Table(
    "flight_lines", {"line_id": "bigint", "file_name": "string", "line": "string"}
)
AIRPORT_CHANGES = Table(
    "airport_changes",
    {"change_id": "bigint", "changed_at": "timestamp", **AIRPORT_COLUMNS},
)
FLIGHT_CORRECTIONS = Table(
    "flight_corrections",
    {
        "correction_id": "bigint",
        "received_at": "timestamp",
        "change_kind": "string",
        "line_no": "bigint",
        **REQUIRED_COLUMNS,
    },
)
FLIGHT_MESSAGES = Table(
    "flight_messages",
    {
        "message_id": "bigint",
        "flight_ref": "bigint",
        "kind": "string",
        "event_at": "timestamp",
        "received_at": "timestamp",
        "airline": "string",
        "origin_airport": "string",
        "destination_airport": "string",
        "delay_minutes": "int",
    },
)

# The legacy star schema, loaded with wider types and no constraints, keyed by the corresponding current table.
LEGACY_TABLES = {
    D_AIRLINES: Table("legacy_airlines", {"airline_id": "bigint", **AIRLINE_COLUMNS}),
    D_AIRPORTS: Table("legacy_airports", {"airport_id": "bigint", **AIRPORT_COLUMNS}),
    D_TIME: Table("legacy_time", {**D_TIME.columns, "time_id": "bigint"}),
    F_FLIGHTS: Table(
        "legacy_flights",
        {**dict.fromkeys(F_FLIGHTS.columns, "bigint"), "air_time": "double"},
    ),
}


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet file or directory with the table's schema; raises ``InputError`` if the path is missing."""
    with existing_input(path):
        return spark.read.schema(table.ddl).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one input table from a data directory."""
    return read_parquet(spark, f"{data_dir}/{table.name}.parquet", table)


def read_legacy_star(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    """Read the legacy versions of the given star schema tables, or of all four by default."""
    return {
        table: read_input(spark, data_dir, LEGACY_TABLES[table])
        for table in tables or LEGACY_TABLES
    }


def read_flights_csv(
    spark: SparkSession, path: str, details: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read the required columns of a flights file and, with ``details``, the optional detail columns."""
    optional = DETAIL_COLUMNS if details else {}
    return read_csv(
        spark, path, REQUIRED_COLUMNS | optional, optional, multi_line=multi_line
    )


def read_routes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Just the two airports of each line of a flights file, whatever its other columns hold."""
    return scan_csv(
        spark, path, {"origin_airport": "string", "destination_airport": "string"}
    )


def read_airlines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the airline lookup file, with ``line_no`` in file order."""
    return read_code_list(spark, path, AIRLINE_COLUMNS)


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport lookup file, with ``line_no`` in file order. Only the code and name columns are required."""
    return read_code_list(spark, path, AIRPORT_COLUMNS, optional=LOCATION_COLUMNS)


@dataclass(frozen=True)
class CsvFiles:
    """Paths of the three CSV inputs. ``multi_line`` allows quoted fields in the flights file to span lines."""

    flights: str
    airlines: str
    airports: str
    multi_line: bool = False


@dataclass(frozen=True)
class FlightInputs:
    """The inputs needed to build the star schema: the raw flights and the two lookup tables.

    ``airline`` is a code in ``flights`` and the airline's name in ``airlines``.
    """

    flights: DataFrame
    airlines: DataFrame
    airports: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> FlightInputs:
        """Read the three inputs from a data directory."""
        return cls(
            *(
                read_input(spark, data_dir, table)
                for table in (FLIGHTS, AIRLINES, AIRPORTS)
            )
        )

    @classmethod
    def from_csv(
        cls, spark: SparkSession, files: CsvFiles, details: bool = False
    ) -> FlightInputs:
        """Read the three inputs from CSV. The lookup files are read first, to fail fast if they are invalid."""
        lookup_dfs = read_airlines_csv(spark, files.airlines), read_airports_csv(
            spark, files.airports
        )
        return cls(
            read_flights_csv(spark, files.flights, details, files.multi_line),
            *lookup_dfs,
        )

    def write_folder(self, data_dir: str) -> None:
        """Write inputs that were read with ``details`` to a data directory, which must not already contain them."""
        for table, df in (
            (AIRLINES, self.airlines),
            (AIRPORTS, self.airports),
            (FLIGHTS, self.flights),
        ):
            table.conform(df).write.parquet(f"{data_dir}/{table.name}.parquet")
