from collections import defaultdict

import pytest

from aeromart.plans.facts import get_loaded_flights, read_loaded_flights
from aeromart.plans.star import read_star
from aeromart.quality.profiles import airline_frequencies
from aeromart.reports.airlines import delay_percentiles, route_adjusted_delay
from aeromart.reports.airports import rolling_delay
from aeromart.reports.estimates import (
    estimate_distinct_aircraft,
    approx_distinct_aircraft,
    store_aircraft_sketches,
)
from aeromart.reports.patterns import recovery_by_distance
from aeromart.reports.standard import top_airlines, top_airports, weekday_weekend_delay
from tests import sample
from tests.support import create_dataframe, rows


def rank_airlines(spark, names_and_delays, **options):
    indexed_rows = list(enumerate(names_and_delays))
    facts_df = create_dataframe(
        spark,
        "airline_id int, arrival_delay int",
        [(key, delay) for key, (_, delay) in indexed_rows],
    )
    airlines_df = create_dataframe(
        spark,
        "airline_id int, airline string",
        [(key, name) for key, (name, _) in indexed_rows],
    )
    return top_airlines(facts_df, airlines_df, **options).collect()


def test_top_ten_airlines_are_sorted_by_delay_descending_then_name(spark):
    most_delayed = [(f"Air {i}", 100 - i) for i in range(9)]
    assert rank_airlines(spark, [("a tie", 1), ("Z tie", 1), *most_delayed[::-1]]) == [
        *most_delayed,
        ("Z tie", 1),
    ]


def test_airlines_are_grouped_by_exact_name_unless_spellings_are_merged(spark):
    airlines = [("Aero", 1), ("Aero", 2), ("AÉRO", 6)]
    assert rank_airlines(spark, airlines) == [("AÉRO", 6), ("Aero", 1.5)]
    assert rank_airlines(spark, airlines, merge_spellings=True) == [("Aero", 3)]


def test_top_airports_requires_more_than_fifty_thousand_flights(spark):
    facts_df = spark.range(100_001).selectExpr(
        "id % 2 AS origin_airport_id", "7 AS departure_delay"
    )
    airports_df = create_dataframe(
        spark, "airport_id int, airport string", [(0, "Over"), (1, "Exactly")]
    )
    assert rows(top_airports(facts_df, airports_df)) == [("Over", 50_001, 7.0)]


def test_airline_frequencies_and_day_types_are_sorted(spark, inputs, edge_dir):
    assert [row.airline for row in airline_frequencies(inputs.flights).collect()] == [
        "ZZ",
        "AB",
        "ML",
        "XX",
    ]
    assert [
        row.day_type for row in weekday_weekend_delay(spark, edge_dir).collect()
    ] == ["Weekday", "Weekend"]


@pytest.mark.parametrize("folder", ["data_dir", "edge_dir"])
def test_aircraft_estimates_are_within_tolerance_at_every_grouping_level(
    request, spark, folder
):
    path = request.getfixturevalue(folder)
    tail_numbers_by_group = defaultdict(list)
    flights_df = read_loaded_flights(spark, path).filter("tail_number IS NOT NULL")
    for airport, year, month, tail_number in rows(
        flights_df, "origin_airport", "year", "month", "tail_number"
    ):
        for key in (
            (airport, f"{year}-{month:02}"),
            (airport, None),
            (None, f"{year}-{month:02}"),
            (None, None),
        ):
            tail_numbers_by_group[key].append(tail_number)
    expected = {
        key: (len(values), pytest.approx(len(set(values)), rel=0.05, abs=2))
        for key, values in tail_numbers_by_group.items()
    }
    assert {
        row[:2]: row[2:] for row in rows(approx_distinct_aircraft(spark, path))
    } == expected


def test_aircraft_is_counted_once_across_batches(spark, warehouse):
    for tail_numbers in (["T1", "T2"], ["T2", ""]):
        batch = [
            sample.flight(line_no, tail_number=tail_number)
            for line_no, tail_number in enumerate(tail_numbers)
        ]
        store_aircraft_sketches(
            warehouse, get_loaded_flights(sample.inputs(spark, batch))
        )
    assert set(rows(estimate_distinct_aircraft(warehouse), "flights", "aircraft")) == {
        (4, 3)
    }


@pytest.mark.parametrize(
    "report",
    [rolling_delay, delay_percentiles, route_adjusted_delay, recovery_by_distance],
)
def test_reports_match_between_stored_star_and_raw_flights(
    loaded_warehouse, inputs, report
):
    assert rows(report(read_star(loaded_warehouse).flights())) == rows(
        report(get_loaded_flights(inputs))
    )
