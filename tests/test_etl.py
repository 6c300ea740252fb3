import pytest

from aeromart.errors import ConstraintError, InputError
from aeromart.plans import etl
from aeromart.plans.etl import (
    AIRLINE_PROFILE,
    AIRLINE_REPORT,
    DAY_TYPE_REPORT,
    DELAY_PROFILE,
    combine_reports,
    run_etl,
)
from aeromart.sources.inputs import CsvFiles
from tests.sample import FLIGHT_ROWS, write_csv_files
from tests.support import rows


def test_etl_builds_star_schema_profiles_and_reports_from_csv(
    spark, warehouse, tmp_path
):
    result = run_etl(
        spark, CsvFiles(*write_csv_files(tmp_path)), warehouse.location, major_flights=1
    )
    assert (result.load.rows_stored, result.load.unresolved, result.failures) == (
        6,
        4,
        {},
    )
    assert rows(result.outputs[AIRLINE_PROFILE]) == [
        ("AB", 4, 2),
        ("ML", 3, 3),
        ("XX", 1, 4),
        ("ZZ", 5, 1),
    ]
    non_empty_bins_df = result.outputs[DELAY_PROFILE].filter("count > 0")
    assert rows(non_empty_bins_df, "bin", "count") == [
        (0, 1),
        (28, 1),
        (30, 2),
        (40, 2),
        (119, 2),
    ]
    assert rows(combine_reports(result)) == [
        ("airlines", "Alpine Blue", 1, 180.5),
        ("airlines", "Meadow Lines", 2, -2.0),
        ("airlines", "Zephyr Air", 3, -6.6667),
        ("airports", "East Field, Regional", 1, 185.0),
        ("airports", "North Field", 2, 5.0),
        ("day_type", "Weekday", 1, 39.6667),
        ("day_type", "Weekend", 2, 73.3333),
    ]


def test_invalid_input_fails_job_before_any_write(spark, warehouse, tmp_path):
    flights_csv, airlines_csv, airports_csv = write_csv_files(
        tmp_path, [(1, 2015, 2, 30, *FLIGHT_ROWS[0][4:])]
    )
    with pytest.raises(InputError):
        run_etl(
            spark,
            CsvFiles(flights_csv, airlines_csv, str(tmp_path / "absent.csv")),
            warehouse.location,
        )
    with pytest.raises(ConstraintError):
        run_etl(
            spark, CsvFiles(flights_csv, airlines_csv, airports_csv), warehouse.location
        )
    assert not (tmp_path / "warehouse").exists()


def test_report_failure_does_not_stop_other_reports(warehouse, inputs, monkeypatch):
    monkeypatch.setattr(
        etl, "top_airlines", lambda facts, airlines: facts.select("no_such_column")
    )
    result = etl.load_and_report(warehouse, inputs)
    assert list(result.failures) == [AIRLINE_REPORT]
    assert not warehouse.exists(AIRLINE_REPORT)
    assert warehouse.read(DAY_TYPE_REPORT).count() == 2
    assert rows(combine_reports(result), "label") == [("Weekday",), ("Weekend",)]


def test_star_etl_query_returns_only_successful_reports(spark, edge_dir, monkeypatch):
    monkeypatch.setattr(
        etl,
        "top_airports",
        lambda facts, airports, major_flights: facts.select("no_such_column"),
    )
    assert set(rows(etl.star_etl(spark, edge_dir), "report")) == {
        ("airlines",),
        ("day_type",),
    }


def test_delay_overflow_writes_nothing_and_allows_rerun_with_corrected_file(
    spark, warehouse, tmp_path
):
    overflow_row = (*FLIGHT_ROWS[0][:8], 3_000_000_000, *FLIGHT_ROWS[0][9:])
    with pytest.raises(ConstraintError, match="oversized value in 1"):
        run_etl(
            spark,
            CsvFiles(*write_csv_files(tmp_path, [overflow_row])),
            warehouse.location,
        )
    assert not (tmp_path / "warehouse").exists()
    assert (
        run_etl(
            spark, CsvFiles(*write_csv_files(tmp_path)), warehouse.location
        ).load.rows_stored
        == 6
    )
