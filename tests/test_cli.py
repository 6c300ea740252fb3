import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from aeromart.cli import main
from aeromart.plans import etl
from aeromart.plans.star import read_star
from aeromart.sources.inputs import (
    AIRPORT_CHANGES,
    FLIGHT_CORRECTIONS,
    FLIGHT_MESSAGES,
    FLIGHTS,
)
from aeromart.streaming.flights import AIRLINE_LEADERBOARD, DAILY_ORPHANS
from aeromart.streaming.trips import flight_status
from tests.sample import AIRLINE_ROWS, FLIGHT_ROWS, HEADER, write_csv_files
from tests.support import create_arrow_table, rows

NOON = datetime(2016, 2, 1, 12)


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command, asserts its exit status and returns its stdout and stderr."""

    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def parquet_folder(tmp_path):
    def write_parquet(table, records):
        (tmp_path / table.name).mkdir()
        pq.write_table(
            create_arrow_table(table, records), tmp_path / table.name / "part.parquet"
        )
        return tmp_path / table.name

    return write_parquet


def test_cli_loads_maintains_and_exports_warehouse(
    spark, run, parquet_folder, tmp_path
):
    location = tmp_path / "star"
    extra_csv = tmp_path / "extra.csv"
    delivery_csv = tmp_path / "delivery.csv"
    extra_csv.write_text(f"{HEADER}\n2015,3,2,ZZ,NEW,EAS,1,2,60,300,0,0\n")
    delivery_csv.write_text(f"{HEADER}\n2015,3,1,ZZ,NOR,EAS,1,2,60,300,0,0\n")
    assert "Alpine Blue" in run("etl", *write_csv_files(tmp_path), location)
    run("append", extra_csv, location, "--park-orphans")
    assert "1 parked" in run(
        "update-airports",
        parquet_folder(AIRPORT_CHANGES, [(1, NOON, "NEW", "New")]),
        location,
    )
    run("validate", delivery_csv)
    assert "| arrival_delay | 1 | 8 | 0.5 |" in run("drift", delivery_csv, location)
    assert "| ZZ | 5 | 1 |" in run("sql", location, "TABLE profile_airlines")
    run("extend", tmp_path / "flights.csv", location)
    run("deliver", delivery_csv, location, "--output", tmp_path / "record")
    assert pq.read_table(tmp_path / "record")["loaded_rows"].to_pylist() == [1]
    run(
        "correct",
        parquet_folder(FLIGHT_CORRECTIONS, [(1, NOON, "delete", 1)]),
        location,
    )
    run("verify", location)
    assert "/f_flights/" in run("compact", location)
    run(
        "sql",
        location,
        "SELECT min(flight_id) low, max(flight_id) high FROM f_flights",
        "--output",
        tmp_path / "ids",
    )
    assert rows(spark.read.parquet(str(tmp_path / "ids"))) == [(2, 8)]
    assert run("export", location, tmp_path / "export", "--month", "2015-03").endswith(
        "year=2015/month=3\n"
    )
    run("reset", location)
    assert "| 0 |" in run("sql", location, "SELECT count(*) FROM f_flights")


def test_etl_prints_untruncated_output_before_reporting_failure(
    run, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        etl,
        "top_airports",
        lambda facts, airports, major_flights: facts.select("no_such_column"),
    )
    files = write_csv_files(
        tmp_path, airlines=[(1, "ZZ", "Long" * 60), *AIRLINE_ROWS[1:]]
    )
    output = run("etl", *files, tmp_path / "star", status=1)
    expected = [
        "and 4 with an unknown code",
        "| XX | 1 | 4 |",
        "| 119 | 178 | 180 | 2 |",
        "Long" * 60,
        "Weekend",
    ]
    assert all(
        substring in output for substring in [*expected, "report_airports failed"]
    )


def test_load_repaired_resolves_numeric_airport_codes(run, warehouse, tmp_path):
    flights = [(*FLIGHT_ROWS[0], 77), (*FLIGHT_ROWS[8], 77)]
    run("load-repaired", *write_csv_files(tmp_path, flights), warehouse.location)
    assert (
        rows(read_star(warehouse).flights(), "origin_airport", "destination_airport")
        == [("NOR", "EAS")] * 2
    )


def test_streaming_jobs_populate_initialized_warehouse(
    run, parquet_folder, warehouse, tmp_path
):
    run("init", *write_csv_files(tmp_path)[1:], warehouse.location)
    flights_dir = parquet_folder(FLIGHTS, FLIGHT_ROWS)
    for job in ("facts", "leaderboard", "orphans"):
        run("stream", job, flights_dir, warehouse.location)
    run(
        "stream",
        "messages",
        parquet_folder(FLIGHT_MESSAGES, [(1, 7, "departed", NOON, NOON)]),
        warehouse.location,
    )
    run("verify", warehouse.location)
    assert (
        warehouse.read(AIRLINE_LEADERBOARD).count(),
        warehouse.read(DAILY_ORPHANS).count(),
    ) == (3, 5)
    assert rows(flight_status(warehouse), "flight_ref", "status") == [(7, "departed")]


def test_audit_and_named_queries_run_without_warehouse(run, tmp_path):
    flights_csv, airlines_csv, airports_csv = write_csv_files(tmp_path)
    assert "|13|2|2|3|" in run("audit", flights_csv, airports_csv).replace(" ", "")
    run("convert", flights_csv, airlines_csv, airports_csv, tmp_path / "data")
    assert "weekday_weekend_delay" in run("queries")
    assert "73.3333" in run("query", "weekday_weekend_delay", tmp_path / "data")


def test_errors_print_message_and_exit_with_status_one(run, tmp_path):
    assert "no input file" in run(
        "audit", tmp_path / "a.csv", tmp_path / "b.csv", status=1
    )
    assert "no query named" in run("query", "nothing", tmp_path, status=1)
    assert "no table" in run("verify", tmp_path, status=1)
