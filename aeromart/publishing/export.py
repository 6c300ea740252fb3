"""Export the star schema as one denormalized table partitioned by month, for reporting tools that do not join."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from aeromart.functions.text import sql_literal
from aeromart.operators.frames import content_checksum
from aeromart.plans.load import load_temporary_star
from aeromart.plans.star import Star, read_star
from aeromart.schema import Table
from aeromart.sources.inputs import read_parquet
from aeromart.sources.warehouse import (
    Warehouse,
    partition_name,
    collect_partition_names,
)

Month = tuple[int, int]

WIDE_FLIGHTS = Table(
    "wide_flights",
    {
        "flight_id": "bigint",
        "flight_date": "date",
        "year": "int",
        "month": "int",
        "is_weekend": "boolean",
        "airline_name": "string",
        "origin_name": "string",
        "origin_state": "string",
        "destination_name": "string",
        "destination_state": "string",
        "departure_delay": "int",
        "arrival_delay": "int",
    },
    partition_by=("year", "month"),
)


def export_flights(
    star: Star, target: Warehouse, months: Collection[Month] | None = None
) -> None:
    """Export flights as plain Parquet partitioned by year and month. If ``months`` is given, only those are read.

    An existing partition is overwritten only if its rows have changed. The fact table is already
    partitioned by month, so only the checksums are shuffled.
    """
    flights = WIDE_FLIGHTS.conform(star.flights())
    selected_partitions = (
        None
        if months is None
        else {f"year={year}/month={month}" for year, month in months}
    )
    if selected_partitions is not None:
        flights = flights.filter(
            partition_name(WIDE_FLIGHTS).isin(*selected_partitions)
        )
    if not target.exists(WIDE_FLIGHTS):
        target.overwrite(WIDE_FLIGHTS, flights)
    elif changed := _find_changed_months(
        flights, target.read(WIDE_FLIGHTS, selected_partitions)
    ):
        target.overwrite(
            WIDE_FLIGHTS,
            flights.filter(partition_name(WIDE_FLIGHTS).isin(*changed)),
            changed,
        )


def exported_folders(target: Warehouse) -> dict[Month, str]:
    """Return the URI of each exported partition, keyed by ``(year, month)``."""
    partition_uris = {}
    for partition in target.partitions(WIDE_FLIGHTS):
        year, month = (int(part.partition("=")[2]) for part in partition.split("/"))
        partition_uris[year, month] = (
            f"{target.location}/{WIDE_FLIGHTS.name}/{partition}"
        )
    return partition_uris


def register_export(target: Warehouse, table_name: str) -> None:
    """Register the export as an external table, for tools that use the metastore."""
    location = sql_literal(f"{target.location}/{WIDE_FLIGHTS.name}")
    table_ddl = f"({WIDE_FLIGHTS.ddl}) USING parquet PARTITIONED BY (year, month)"
    target.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl} LOCATION {location}"
    )
    target.spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")


def flight_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full export, re-export the latest month as a nightly run would, and return the exported rows."""
    star = read_star(load_temporary_star(spark, data_dir))
    target = Warehouse.temporary(spark)
    export_flights(star, target)
    export_flights(star, target, months=sorted(exported_folders(target))[-1:])
    return WIDE_FLIGHTS.conform(
        read_parquet(spark, f"{target.location}/{WIDE_FLIGHTS.name}", WIDE_FLIGHTS)
    )


def _find_changed_months(flights: DataFrame, exported: DataFrame) -> set[str]:
    new, old = (
        df.groupBy("year", "month").agg(content_checksum(df.columns))
        for df in (flights, exported)
    )
    return collect_partition_names(
        WIDE_FLIGHTS, new.union(old).groupBy(*new.columns).count().filter("count = 1")
    )
