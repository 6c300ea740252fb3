"""Command-line interface with one subcommand per job. Exits with status 1 on invalid input or a failed check."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aeromart.catalog import discover_queries
from aeromart.errors import AeromartError, InputError
from aeromart.maintenance.backfill import backfill_parked_flights
from aeromart.maintenance.compaction import TARGET_BYTES, compact
from aeromart.maintenance.corrections import merge_corrections
from aeromart.maintenance.evolution import D_AIRCRAFT, extend_star
from aeromart.maintenance.repair import load_repaired_star
from aeromart.maintenance.reset import reset_star
from aeromart.plans.deliveries import (
    DELIVERED_FILES,
    delivered_files,
    load_deliveries,
    validate_deliveries,
)
from aeromart.plans.dimensions import store_code_dimensions
from aeromart.plans.etl import OUTPUTS, combine_reports, run_etl
from aeromart.plans.load import LoadOptions, append_flights
from aeromart.plans.star import MAIN_SOURCE, read_star
from aeromart.publishing.adhoc import query_star
from aeromart.publishing.database import control_totals, copy_star, reset_database
from aeromart.publishing.export import (
    Month,
    export_flights,
    exported_folders,
    register_export,
)
from aeromart.quality.constraints import verify_star
from aeromart.quality.drift import profile_drift
from aeromart.quality.integrity import audit_airports
from aeromart.quality.profiles import AIRLINE_PROFILE, DELAY_PROFILE
from aeromart.reports.standard import MAJOR_AIRPORT_FLIGHTS
from aeromart.schema import D_AIRLINES, D_AIRPORTS, D_TIME, STORED_FLIGHTS
from aeromart.session import build_session
from aeromart.sources import inputs
from aeromart.sources.csv import read_lines
from aeromart.sources.jdbc import BATCH_SIZE, CONNECTIONS, Database
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse
from aeromart.streaming.airports import update_delay_episodes, update_delay_windows
from aeromart.streaming.flights import (
    start_fact_load,
    start_leaderboard,
    start_orphan_monitor,
)
from aeromart.streaming.messages import LANDED_MESSAGES, start_message_feed
from aeromart.streaming.runner import read_parquet_stream
from aeromart.streaming.trips import (
    COMPLETED_TRIPS,
    MOVEMENTS,
    update_flight_status,
    update_trips,
)

MESSAGE_VIEW_UPDATERS = (
    update_delay_windows,
    update_delay_episodes,
    update_flight_status,
    update_trips,
)
FREQUENTLY_APPENDED_TABLES = (
    STORED_FLIGHTS,
    D_TIME,
    DELIVERED_FILES,
    LANDED_MESSAGES,
    MOVEMENTS,
    COMPLETED_TRIPS,
)


def _parse_month(text: str) -> Month:
    year, month = text.split("-")
    return int(year), int(month)


_ARGUMENTS = {
    "flights": {"help": "CSV file of flights, or a folder of files with one layout"},
    "airlines": {"help": "CSV file of airlines"},
    "airports": {"help": "CSV file of airports"},
    "warehouse": {"help": "folder of the stored tables"},
    "data_dir": {"help": "folder that holds each input as <name>.parquet"},
    "inbox": {"help": "folder in which files arrive"},
    "corrections": {"help": "Parquet file or folder of corrections"},
    "changes": {"help": "Parquet file or folder of airport changes"},
    "target": {"help": "folder of the export"},
    "url": {"help": "JDBC URL of the database"},
    "sql": {"help": "one Spark SQL query"},
    "name": {"help": "a name that the 'queries' command lists"},
    "job": {"choices": ("facts", "leaderboard", "orphans", "messages")},
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--source": {"default": MAIN_SOURCE, "help": "the source whose lines are meant"},
    "--target-bytes": {
        "type": int,
        "default": TARGET_BYTES,
        "help": "the size of the merged files",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks in quoted fields; files are then not split",
    },
    "--slices": {
        "type": int,
        "default": 1,
        "help": "store the fact in this many restartable steps",
    },
    "--max-slices": {
        "type": int,
        "help": "stop after this many steps; the same command resumes",
    },
    "--park-orphans": {
        "action": "store_true",
        "help": "keep flights with unknown airports for a later backfill",
    },
    "--major-flights": {
        "type": int,
        "default": MAJOR_AIRPORT_FLIGHTS,
        "help": "rank airports with more departures",
    },
    "--month": {
        "type": _parse_month,
        "action": "append",
        "metavar": "YYYY-MM",
        "help": "only this month; may be repeated",
    },
    "--register": {
        "metavar": "TABLE",
        "help": "also point this catalog table at the export",
    },
    "--properties": {
        "type": Path,
        "help": "JSON file of connection properties, such as user and password",
    },
    "--batch-size": {"type": int, "default": BATCH_SIZE, "help": "rows per insert"},
    "--connections": {
        "type": int,
        "default": CONNECTIONS,
        "help": "most connections to write over",
    },
    "--resume": {"action": "store_true", "help": "finish a copy that stopped"},
    "--interval": {
        "help": "keep running and look for files this often, like '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "most files to take in one batch"},
}

Handler = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}
_LOAD_OPTIONS = ("--multi-line", "--slices", "--max-slices", "--park-orphans")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = ArgumentParser(
        prog="aeromart",
        description="Build, maintain and query a star schema of flights.",
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master), args)
    except AeromartError as error:
        print(f"aeromart: {error}", file=sys.stderr)
        return 1
    return 0


def _command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _write_or_print(df: DataFrame, output_path: str | None = None) -> None:
    """Write the DataFrame to Parquet, or print all rows untruncated, fetching one partition at a time."""
    if output_path:
        df.write.parquet(output_path)
        return
    for row in chain([df.columns], df.toLocalIterator()):
        print(
            "|",
            " | ".join("NULL" if value is None else str(value) for value in row),
            "|",
        )


def _csv_files(args: Namespace) -> inputs.CsvFiles:
    return inputs.CsvFiles(args.flights, args.airlines, args.airports, args.multi_line)


def _load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(args.slices, args.max_slices, args.park_orphans)


@_command(
    "etl",
    "flights",
    "airlines",
    "airports",
    "warehouse",
    "--major-flights",
    "--output",
    *_LOAD_OPTIONS,
)
def _etl(spark: SparkSession, args: Namespace) -> None:
    """Load the three CSV files into a star schema, then save and print its profiles and reports."""
    result = run_etl(
        spark, _csv_files(args), args.warehouse, _load_options(args), args.major_flights
    )
    print(result.load)
    for table, sort_col in ((AIRLINE_PROFILE, "place"), (DELAY_PROFILE, "bin")):
        if table in result.outputs:
            _write_or_print(result.outputs[table].orderBy(sort_col))
    if result.load.finished:
        _write_or_print(combine_reports(result).orderBy("report", "place"), args.output)
    if result.failures:
        raise AeromartError(
            f"the star is loaded, but {', '.join(table.name for table in result.failures)} failed"
        )


@_command("audit", "flights", "airports")
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Count the raw flights that reference an unknown airport."""
    airports = inputs.read_airports_csv(spark, args.airports)
    _write_or_print(
        audit_airports(inputs.read_routes_csv(spark, args.flights), airports)
    )


@_command(
    "load-repaired", "flights", "airlines", "airports", "warehouse", *_LOAD_OPTIONS
)
def _load_repaired(spark: SparkSession, args: Namespace) -> None:
    """Load the star schema, replacing five-digit airport IDs with IATA codes inferred from flight numbers."""
    raw_inputs = inputs.FlightInputs.from_csv(spark, _csv_files(args), details=True)
    load_repaired_star(
        Warehouse(spark, args.warehouse), raw_inputs, _load_options(args)
    )


@_command("reset", "warehouse")
def _reset(spark: SparkSession, args: Namespace) -> None:
    """Reset the warehouse to four empty star schema tables."""
    reset_star(Warehouse(spark, args.warehouse))


@_command("init", "airlines", "airports", "warehouse")
def _init(spark: SparkSession, args: Namespace) -> None:
    """Load only the airline and airport dimensions, to prepare for file deliveries or streaming ingestion."""
    reference_dfs = inputs.read_airlines_csv(
        spark, args.airlines
    ), inputs.read_airports_csv(spark, args.airports)
    store_code_dimensions(Warehouse(spark, args.warehouse), *reference_dfs)


@_command("append", "flights", "warehouse", *_LOAD_OPTIONS)
def _append(spark: SparkSession, args: Namespace) -> None:
    """Append a flights file to the fact table, recording its path as the source."""
    flights = inputs.read_flights_csv(spark, args.flights, multi_line=args.multi_line)
    append_flights(
        Warehouse(spark, args.warehouse), flights, args.flights, _load_options(args)
    )


@_command("validate", "inbox", "--output")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate each delivered CSV file without loading it."""
    results = materialize(validate_deliveries(read_lines(spark, args.inbox)))
    _write_or_print(results.orderBy("accepted", "file_name"), args.output)
    if rejected_count := results.filter("NOT accepted").count():
        raise InputError(f"{rejected_count} file(s) have faults")


@_command("drift", "inbox", "warehouse", "--output")
def _drift(spark: SparkSession, args: Namespace) -> None:
    """Check each delivered CSV file for drift against the profiles saved by 'etl'."""
    drift = profile_drift(
        Warehouse(spark, args.warehouse), read_lines(spark, args.inbox)
    )
    _write_or_print(drift.orderBy("file_name", "profile"), args.output)


@_command("deliver", "inbox", "warehouse", "--output")
def _load_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Append delivered CSV files, deduplicating files by content and quarantining invalid rows."""
    warehouse = Warehouse(spark, args.warehouse)
    load_deliveries(warehouse, read_lines(spark, args.inbox))
    _write_or_print(delivered_files(warehouse).orderBy("file_name"), args.output)


@_command("correct", "corrections", "warehouse", "--source")
def _correct(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections into the fact table."""
    corrections = inputs.read_parquet(
        spark, args.corrections, inputs.FLIGHT_CORRECTIONS
    )
    merge_corrections(Warehouse(spark, args.warehouse), corrections, args.source)


@_command("update-airports", "changes", "warehouse")
def _update_airports(spark: SparkSession, args: Namespace) -> None:
    """Upsert airport changes and backfill parked flights whose airport keys now resolve."""
    changes = inputs.read_parquet(spark, args.changes, inputs.AIRPORT_CHANGES)
    print(
        f"{backfill_parked_flights(Warehouse(spark, args.warehouse), changes).count()} parked flight(s) loaded"
    )


@_command("extend", "flights", "warehouse", "--source", "--multi-line")
def _extend(spark: SparkSession, args: Namespace) -> None:
    """Add aircraft and schedule data to the fact rows previously loaded from a file."""
    flights = inputs.read_flights_csv(
        spark, args.flights, details=True, multi_line=args.multi_line
    )
    extend_star(Warehouse(spark, args.warehouse), flights, args.source)


@_command("verify", "warehouse")
def _verify(spark: SparkSession, args: Namespace) -> None:
    """Check all constraints on the stored star schema."""
    verify_star(read_star(Warehouse(spark, args.warehouse)).tables())


@_command("compact", "warehouse", "--target-bytes")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files created by frequent appends and list the rewritten partitions."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in filter(warehouse.exists, FREQUENTLY_APPENDED_TABLES):
        for partition in sorted(compact(warehouse, table, args.target_bytes)):
            print(f"{warehouse.location}/{table.name}/{partition}")


@_command("sql", "warehouse", "sql", "--output")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the stored star schema, profiles and reports."""
    warehouse = Warehouse(spark, args.warehouse)
    extra_tables = {
        table.name: warehouse.read(table)
        for table in (*OUTPUTS, D_AIRCRAFT)
        if warehouse.exists(table)
    }
    _write_or_print(
        query_star(read_star(warehouse), args.sql, further=extra_tables), args.output
    )


@_command("export", "warehouse", "target", "--month", "--register")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the star schema as a denormalized table partitioned by month, and list the partition paths."""
    target = Warehouse(spark, args.target)
    export_flights(read_star(Warehouse(spark, args.warehouse)), target, args.month)
    if args.register:
        register_export(target, args.register)
    print(*(path for _, path in sorted(exported_folders(target).items())), sep="\n")


@_command("db-reset", "url", "--properties")
def _reset_database(spark: SparkSession, args: Namespace) -> None:
    """Drop and recreate the four star schema tables and their constraints in a relational database."""
    reset_database(_database(spark, args))


@_command(
    "db-load",
    "warehouse",
    "url",
    "--properties",
    "--batch-size",
    "--connections",
    "--resume",
)
def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Copy the star schema to a relational database and print the control totals computed by the database."""
    database = _database(spark, args)
    copy_star(
        read_star(Warehouse(spark, args.warehouse)),
        database,
        args.batch_size,
        args.connections,
        args.resume,
    )
    _write_or_print(control_totals(database).orderBy("airline_id", "is_weekend"))


def _database(spark: SparkSession, args: Namespace) -> Database:
    return Database(
        spark,
        args.url,
        json.loads(args.properties.read_text()) if args.properties else None,
    )


@_command("stream", "job", "inbox", "warehouse", "--interval", "--files-per-batch")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream Parquet files from an inbox into a warehouse with existing airline and airport dimensions."""
    warehouse = Warehouse(spark, args.warehouse)
    interval = args.interval
    table = inputs.FLIGHT_MESSAGES if args.job == "messages" else inputs.FLIGHTS
    stream = read_parquet_stream(spark, args.inbox, table, args.files_per_batch)
    airlines = warehouse.read(D_AIRLINES)
    airports = warehouse.read(D_AIRPORTS)
    match args.job:
        case "facts":
            query = start_fact_load(warehouse, stream, interval=interval)
        case "leaderboard":
            query = start_leaderboard(
                warehouse, inputs.FlightInputs(stream, airlines, airports), interval
            )
        case "orphans":
            query = start_orphan_monitor(warehouse, stream, airports, interval=interval)
        case _:
            query = start_message_feed(
                warehouse, stream, MESSAGE_VIEW_UPDATERS, interval
            )
    query.awaitTermination()


@_command("convert", "flights", "airlines", "airports", "data_dir", "--multi-line")
def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert the three CSV files to a Parquet data directory for the named queries."""
    inputs.FlightInputs.from_csv(spark, _csv_files(args), details=True).write_folder(
        args.data_dir
    )


@_command("queries")
def _list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:34}{query.__doc__.splitlines()[0]}")


@_command("query", "name", "data_dir", "--output")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory."""
    query = discover_queries().get(args.name)
    if query is None:
        raise InputError(f"there is no query named {args.name}")
    _write_or_print(query(spark, args.data_dir), args.output)
