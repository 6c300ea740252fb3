from datetime import date

import pytest

from aeromart.plans.deliveries import (
    QUARANTINED_LINES,
    delivered_files,
    load_deliveries,
    validate_deliveries,
)
from aeromart.plans.star import StarTransaction, read_star
from aeromart.quality.constraints import verify_star
from aeromart.quality.drift import profile_drift
from aeromart.quality.profiles import store_profiles
from aeromart.sources.csv import read_lines
from tests.sample import HEADER, flight, flights
from tests.support import crash_on, rows

# Synthetic delivery file; all data lines except the first and last are deliberately invalid.
DELIVERY_CSV = f"""{HEADER}
2016,1,5,ZZ,NOR,EAS,1,2.9,60,300,0,0
2016,2,30,ZZ,NOR,EAS,1,2,60,300,0,0

2016,1,5,ZZ,NOR,EAS,late,2,60,300,0,0
2016,1,5,ZZ,NOR,EAS,1,3e9,60,300,0,0
2016,1,5,ZZ,NOR,XXX,1,2,60,300,0,0
2016,1,5,ZZ,NOR,EAS,1,NA,60,300,0,0
2015,1,1,AB,EAS,NOR,1,40,60,300,0,0
"""


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (inbox_dir / "monday.csv").write_text(DELIVERY_CSV)
    return inbox_dir


def test_validation_checks_columns_dates_and_numbers_per_file(spark, inbox):
    (inbox / "no rows.csv").write_text(HEADER)
    (inbox / "short header.csv").write_text("YEAR,MONTH,DAY\n2016,1,1\n")
    validation_results = [
        row[1:] for row in rows(validate_deliveries(read_lines(spark, str(inbox))))
    ]
    assert validation_results == [
        (7, 0, 1, 2, False),
        (0, 0, 0, 0, True),
        (1, 9, 0, 0, False),
    ]


def test_lines_are_loaded_or_quarantined_with_a_reason(spark, loaded_warehouse, inbox):
    load_deliveries(loaded_warehouse, read_lines(spark, str(inbox)))
    star = read_star(loaded_warehouse)
    verify_star(star.tables())
    loaded_df = star.flights().filter("source LIKE '%monday.csv'")
    expected_loaded = [(7, 2, date(2016, 1, 5)), (8, 9, date(2015, 1, 1))]
    assert rows(loaded_df, "flight_id", "line_no", "flight_date") == expected_loaded
    reasons = {
        3: "bad_date",
        5: "bad_number",
        6: "bad_number",
        7: "unknown_destination",
        8: "missing_measure",
    }
    expected_quarantined = [
        (line_no, DELIVERY_CSV.splitlines()[line_no - 1], reason)
        for line_no, reason in reasons.items()
    ]
    assert (
        rows(loaded_warehouse.read(QUARANTINED_LINES), "line_no", "line", "reason")
        == expected_quarantined
    )


def test_load_is_idempotent_across_crashes_reruns_and_duplicate_files(
    spark, loaded_warehouse, inbox
):
    with crash_on(StarTransaction, "finish", after=False):
        load_deliveries(loaded_warehouse, read_lines(spark, str(inbox)))
    load_deliveries(loaded_warehouse, read_lines(spark, str(inbox)))
    (inbox / "again.csv").write_text(DELIVERY_CSV)
    load_deliveries(loaded_warehouse, read_lines(spark, str(inbox)))
    delivery_log_df = delivered_files(loaded_warehouse).drop("file_name")
    assert rows(delivery_log_df) == [(False, 2, 5, 42), (True, 0, 0, 0)]
    assert read_star(loaded_warehouse).facts.count() == 8
    assert loaded_warehouse.read(QUARANTINED_LINES).count() == 5


def test_drift_includes_codes_absent_from_file_and_uses_cumulative_delay_bins(
    spark, warehouse, inbox
):
    baseline = [("ZZ", -60), ("ZZ", 0), ("ZZ", 1.9), ("AB", 180), ("ML", 181)]
    store_profiles(
        warehouse,
        flights(
            spark,
            [flight(1, airline=code, arrival_delay=delay) for code, delay in baseline],
        ),
    )
    (inbox / "monday.csv").write_text(
        "ARRIVAL_DELAY,AIRLINE,AIRLINE\n2,AB,ZZ\n178,ML,ZZ\nlate,zz,ZZ\n-61,NA,ZZ\n"
    )
    (inbox / "tuesday.csv").write_text("AIRLINE\nZZ\nZZ\nZZ\nML\n")
    assert [
        row[1:] for row in rows(profile_drift(warehouse, read_lines(spark, str(inbox))))
    ] == [
        ("airline", 3, 5, pytest.approx(0.6)),
        ("arrival_delay", 2, 4, pytest.approx(0.75)),
        ("airline", 4, 5, pytest.approx(0.2)),
        ("arrival_delay", 0, 4, None),
    ]
