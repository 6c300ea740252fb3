"""Thirteen sample flights whose expected results can be verified by hand. Airlines and airports are fictional."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aeromart.sources.inputs import (
    AIRLINES,
    AIRPORTS,
    FLIGHTS,
    REQUIRED_COLUMNS,
    FlightInputs,
)
from tests.support import create_dataframe

AIRLINE_ROWS = [
    (1, "ZZ", "Zephyr Air"),
    (2, "AB", "Alpine Blue"),
    (3, "ML", "Meadow Lines"),
    (4, "UN", "Unused Air"),
]
AIRPORT_ROWS = [
    (1, "NOR", "North Field", "Northtown", "NY", "USA", 43.12345, -75.54321),
    (2, "EAS", "East Field, Regional", "Easton", "PA", "USA", 40.5, -75.25),
    (3, "SOU", "South Field", None, "TX", "USA", None, None),
]
FLIGHT_ROWS = [
    (1, 2015, 1, 3, "ZZ", "NOR", "EAS", 10, 20, 60, 300, 0, 0),
    (2, 2015, 1, 1, "ZZ", "NOR", "SOU", -5, -60, 180, 1400, 0, 0),
    (3, 2015, 1, 4, "AB", "EAS", "NOR", 170, 180, 55, 300, 0, 0),
    (4, 2015, 1, 1, "AB", "EAS", "SOU", 200, 181, 170, 1300, 0, 0),
    (5, 2015, 1, 5, "ML", "SOU", "NOR", 2.7, -2.7, 175.5, 1400, 0, 0),
    (6, 2015, 1, 3, "ZZ", "NOR", "EAS", 10, 20, 60, 300, 0, 0),  # duplicate of line 1
    (
        7,
        2015,
        1,
        2,
        "AB",
        "NOR",
        "EAS",
        None,
        None,
        None,
        300,
        1,
        0,
    ),  # cancelled, only flight on this date
    (8, 2015, 1, 5, "ML", "NOR", "SOU", 15, None, None, 1400, 0, 1),  # diverted
    (
        9,
        2015,
        1,
        5,
        "ZZ",
        "10001",
        "10002",
        0,
        0,
        90,
        700,
        0,
        0,
    ),  # both airports unknown
    (10, 2015, 1, 5, "XX", "NOR", "EAS", 1, 1, 60, 300, 0, 0),  # unknown airline
    (
        11,
        2015,
        1,
        5,
        "AB",
        "NOR",
        "eas",
        3,
        -61,
        60,
        300,
        0,
        0,
    ),  # lowercase airport code
    (12, 2015, 1, 5, "ML", "SOU", "EAS", 4, 178, 160, None, 0, 0),  # null distance
    (
        13,
        2015,
        1,
        5,
        "ZZ",
        "10001",
        "NOR",
        None,
        None,
        None,
        700,
        1,
        0,
    ),  # cancelled, origin unknown
]

HEADER = ",".join(REQUIRED_COLUMNS).upper()


def flight(line_no: int, **changes) -> dict:
    """Return the first sample flight with the given line number and column overrides."""
    return dict(zip(FLIGHTS.columns, FLIGHT_ROWS[0])) | {"line_no": line_no} | changes


def flights(spark: SparkSession, values=FLIGHT_ROWS) -> DataFrame:
    """Create a raw flights DataFrame, using the sample rows by default."""
    return create_dataframe(spark, FLIGHTS, values)


def inputs(
    spark: SparkSession,
    values=FLIGHT_ROWS,
    airlines=AIRLINE_ROWS,
    airports=AIRPORT_ROWS,
) -> FlightInputs:
    """Build the sample inputs, optionally overriding the rows of any of the three tables."""
    return FlightInputs(
        flights(spark, values),
        create_dataframe(spark, AIRLINES, airlines),
        create_dataframe(spark, AIRPORTS, airports),
    )


def write_csv_files(
    output_dir: Path, values=FLIGHT_ROWS, airlines=AIRLINE_ROWS
) -> list[str]:
    """Write the sample as three CSV files and return the flights, airlines and airports paths."""

    def format_field(value) -> str:
        return (
            "" if value is None else f'"{value}"' if "," in str(value) else str(value)
        )

    paths = []
    for table, records in (
        (FLIGHTS, values),
        (AIRLINES, airlines),
        (AIRPORTS, AIRPORT_ROWS),
    ):
        header = [name.upper() for name in table.columns][: len(records[0])]
        path = output_dir / f"{table.name}.csv"
        path.write_text(
            "".join(
                ",".join(map(format_field, record[1:])) + "\n"
                for record in [header, *records]
            )
        )
        paths.append(str(path))
    return paths
