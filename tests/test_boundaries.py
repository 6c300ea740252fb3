"""Test boundary conditions and tie-breaking in reports and audits using synthetic flights and hand-computed results."""

from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from aeromart.catalog import discover_queries
from aeromart.schema import D_AIRLINES, D_AIRPORTS, D_TIME, F_FLIGHTS
from aeromart.sources.inputs import (
    AIRLINES,
    AIRPORT_CHANGES,
    AIRPORTS,
    DELAY_CAUSES,
    FLIGHTS,
    LEGACY_TABLES,
)
from tests.sample import AIRLINE_ROWS, AIRPORT_ROWS, flight
from tests.support import create_arrow_table, rows

QUERIES = discover_queries()


def make_flight(route="NOR-EAS", **changes):
    """Build overrides for the default flight: Zephyr Air, Saturday 2015-01-03, departing 10 and arriving 20 minutes late."""
    origin, destination = route.split("-")
    return {"origin_airport": origin, "destination_airport": destination, **changes}


def make_timed_flight(route, departure_time, duration_minutes, **changes):
    schedule = {
        "scheduled_departure": departure_time,
        "scheduled_time": duration_minutes,
        "departure_delay": 0,
        "arrival_delay": 0,
    }
    return make_flight(route, **schedule | changes)


def january(day):
    return date(2015, 1, day)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given flights, assigning line numbers from 1."""

    def run_query(name, flights=(), airports=AIRPORT_ROWS, changes=(), legacy=None):
        flight_rows = [
            flight(line_no, **overrides) for line_no, overrides in enumerate(flights, 1)
        ]
        tables = {
            FLIGHTS: flight_rows,
            AIRLINES: AIRLINE_ROWS,
            AIRPORTS: airports,
            AIRPORT_CHANGES: changes,
        }
        tables |= {
            legacy_table: (legacy or {}).get(table, [])
            for table, legacy_table in LEGACY_TABLES.items()
        }
        for table, records in tables.items():
            pq.write_table(
                create_arrow_table(table, records), tmp_path / f"{table.name}.parquet"
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_dates_are_sorted_ascending(run):
    days = [9, 3, 27, 1, 14, 20, 6, 31]
    dates = run("sort_dates", [make_flight(day=day) for day in days]).collect()
    assert [row[0] for row in dates] == [*map(january, sorted(days))]


def test_weekdays_sort_before_weekends(run):
    assert [
        row.is_weekend
        for row in run(
            "sort_by_flag", [make_flight(day=3), make_flight(day=5)]
        ).collect()
    ] == [False, True]


def test_scorecard_ties_share_rank_and_change_is_null_after_missing_month(run):
    delays = [
        (1, "ZZ", 14),
        (1, "AB", 14.9),
        (1, "ML", 15),
        (2, "ML", 0),
        (3, "ZZ", 15),
    ]
    scorecard_df = run(
        "airline_monthly_scorecard",
        [make_flight(month=m, airline=a, arrival_delay=d) for m, a, d in delays],
    )
    expected = [
        (1, "AB", 1, None),
        (1, "ML", 3, None),
        (1, "ZZ", 1, None),
        (2, "ML", 1, 1),
        (3, "ZZ", 1, None),
    ]
    assert (
        rows(scorecard_df, "month", "airline", "month_rank", "share_change") == expected
    )


def test_cancellations_and_diversions_require_flag_equal_to_one(run):
    flags = [(1, 1, "B"), (1, None, "b"), (2, 0, "B"), (None, 0, None)]
    flights = [
        make_flight(cancelled=c, diverted=d, cancellation_reason=reason)
        for c, d, reason in flags
    ]
    assert rows(run("cancellation_diversion_rates", flights)) == [
        (2015, 1, "ZZ", 4, 2, 1, 1, 0.5, 0.25)
    ]


def test_year_over_year_deduplicates_legacy_rows_and_excludes_ambiguous_ids(run):
    legacy = {
        D_AIRLINES: [(1, "ZZ"), (1, "ZZ"), (2, "AB"), (2, "ML")],
        D_TIME: [(1, date(2014, 1, 31))],
        F_FLIGHTS: [(1, 1, 1, 1, 1, 0, 4)] * 2
        + [(2, 1, 1, 1, 1, 0, 8), (3, 1, 2, 1, 1, 0, 99)],
    }
    comparison_df = run(
        "year_over_year_airline_delay",
        [make_flight(), make_flight(airline="AB")],
        legacy=legacy,
    )
    assert rows(comparison_df) == [
        ("AB", 1, 0, 1, None, 20, None),
        ("ZZ", 1, 2, 1, 6, 20, 14),
    ]


def test_delay_causes_require_fifteen_minute_delay_and_ignore_negative_values(run):
    flights = [
        make_flight(
            arrival_delay=15, weather_delay=3, airline_delay=9, security_delay=-5
        ),
        make_flight(airline="AB"),
    ]
    shares = rows(
        run(
            "delay_cause_shares",
            [*flights, make_flight(arrival_delay=14.9, weather_delay=50)],
        )
    )
    assert [row[1:] for row in shares if row[3]] == [
        ("airline", 1, 9, 0.75),
        ("weather", 1, 3, 0.25),
    ]
    assert [row[4] for row in shares[:5]] == [None] * 5


def test_cube_distinguishes_null_state_from_subtotal(run):
    airports = [*AIRPORT_ROWS, (4, "SEA", "Sea Field")]
    cube_df = run(
        "delay_cube",
        [make_flight(arrival_delay=14), make_flight("SEA-NOR", arrival_delay=15)],
        airports,
    )
    by_state = rows(
        cube_df.where("total_level IN (5, 7)"),
        "total_level",
        "origin_state",
        "flights",
        "late_flights",
    )
    assert by_state == [(5, "NY", 1, 0), (5, None, 1, 1), (7, None, 2, 1)]


def test_hourly_buckets_end_at_minute_59(run):
    departures = [(3, 59), (5, 0), (4, 100), (4, None)]
    delays_df = run(
        "delay_by_weekday_and_hour",
        [make_flight(day=day, scheduled_departure=time) for day, time in departures],
    )
    assert rows(delays_df) == [
        (0, 2, 10, *[None] * 4, 10, None),
        (1, 1, *[None] * 6, 10),
    ]


def test_traffic_counts_self_loop_in_both_roles_and_breaks_ties_by_airline_code(run):
    traffic = rows(
        run(
            "airport_traffic_by_role",
            [make_flight("NOR-NOR"), make_flight(airline="AB")],
        )
    )
    assert traffic == [
        ("EAS", 0, 1, 0, None, 20, None),
        ("NOR", 2, 1, 2, 10, 20, "AB"),
        ("SOU", 0, 0, 0, *[None] * 3),
    ]


def test_route_ranking_requires_twenty_flights_and_breaks_ties_by_destination(run):
    flights = (
        [make_flight("NOR-SOU")] * 20
        + [make_flight()] * 21
        + [make_flight("NOR-NOR", arrival_delay=500)] * 19
    )
    assert rows(
        run("worst_routes_per_origin", flights), "place", "destination_airport"
    ) == [(1, "EAS"), (2, "SOU")]


def test_disruption_requires_two_consecutive_days_with_fifteen_minute_mean_delay(run):
    delays = [(1, 14), (1, 16), (2, 30), (4, 99), (5, 14), (5, 15), (6, 99)]
    disruptions_df = run(
        "airport_disruption_spells",
        [make_flight(day=day, departure_delay=delay) for day, delay in delays],
    )
    assert rows(disruptions_df) == [("NOR", january(1), january(2), 2, 3, 20)]


def test_airport_change_applies_from_first_midnight_unless_coordinate_is_out_of_range(
    run,
):
    changes = [
        (1, datetime(2015, 1, 2), "NOR", "Outranked"),
        (2, datetime(2015, 1, 2), "NOR", "At Midnight"),
        (
            3,
            datetime(2015, 1, 3, 0, 0, 1),
            "NOR",
            "Just Inside",
            None,
            None,
            None,
            999.999999996,
        ),
        (4, datetime(2015, 1, 4), "NOR", "Outside", None, None, None, 1000),
    ]
    names_df = run(
        "delay_by_airport_name_as_of",
        [make_flight(day=day) for day in range(1, 5)],
        changes=changes,
    )
    expected = [
        (january(1), "North Field", 1),
        (january(2), "At Midnight", 2),
        (january(4), "Just Inside", 1),
    ]
    assert rows(names_df, "first_date", "airport_name", "flights") == expected


def test_frequent_routes_use_raw_codes_and_exclude_null_airports(run):
    flights = (
        [make_flight()] * 996
        + [make_flight("nor-EAS")] * 3
        + [make_flight("EAS-NOR")]
        + [make_flight(origin_airport=None)] * 900
    )
    assert rows(run("approx_frequent_routes", flights)) == [
        ("NOR", "EAS", 996, 1000),
        ("nor", "EAS", 3, 1000),
    ]


def test_duplicates_require_complete_key_and_versions_use_null_safe_equality(run):
    keyed_flight = make_flight(flight_number=7, scheduled_departure=800)
    flights = [
        keyed_flight,
        make_flight(),
        make_flight(),
        keyed_flight | {"airline": "zz"},
        keyed_flight | {"air_time": None},
        keyed_flight | {"air_time": None},
    ]
    assert rows(run("duplicate_flights", flights)) == [
        (1, 6, january(3), "ZZ", 7, "NOR", 800, 3, 2)
    ]


def test_consistency_audit_compares_whole_minutes_and_ignores_nulls(run):
    causes = {f"{cause}_delay": 4 for cause in DELAY_CAUSES}
    flights = [
        make_flight(scheduled_time=50, air_time=60.9),
        make_flight(scheduled_time=49),
        make_flight(arrival_delay=20.9, **causes),
    ]
    flights += [
        make_flight(arrival_delay=21, **causes),
        make_flight(cancelled=None, air_time=None, weather_delay=1),
        make_flight(distance=0),
    ]
    violations = [
        row for row in rows(run("flight_consistency_audit", flights)) if row[1]
    ]
    assert violations == [
        ("air_time_exceeds_trip", 1, 2),
        ("causes_differ", 1, 4),
        ("not_positive", 1, 6),
    ]


def test_distance_is_flagged_only_beyond_both_tolerances_including_across_date_line(
    run,
):
    longitudes = {"WES": 179.5, "EAS": -179.5, "FAR": 169.5, "NOR": None}
    airports = [
        (n, code, code, None, None, None, 0, longitude)
        for n, (code, longitude) in enumerate(longitudes.items())
    ]
    distances = [
        ("WES-EAS", 74),
        ("WES-EAS", 75),
        ("WES-FAR", 725),
        ("WES-FAR", 726),
        ("WES-NOR", 1),
    ]
    audit = rows(
        run(
            "route_distance_audit",
            [make_flight(route, distance=distance) for route, distance in distances],
            airports,
        )
    )
    one_degree = pytest.approx(69.0941, abs=1e-4)
    ten_degrees = pytest.approx(690.941, abs=1e-3)
    assert [row[2:] for row in audit] == [
        (2, one_degree, 1),
        (2, ten_degrees, 1),
        (1, None, None),
    ]


def test_outliers_require_deviation_over_fifteen_minutes_and_ten_flights_per_route(run):
    flights = [
        make_flight(air_time=75.9),
        make_flight(air_time=76),
        *[make_flight()] * 8,
        make_flight("EAS-NOR", air_time=999),
        *[make_flight("EAS-NOR")] * 8,
    ]
    assert rows(run("air_time_outliers", flights)) == [(2, "NOR", "EAS", 76, 60, 0)]


def test_adjacent_rejected_and_missing_days_form_one_gap(run):
    flights = [
        make_flight(day=1),
        make_flight(day=3, airline="XX"),
        make_flight(day=5),
        make_flight(day=6, air_time=None),
    ]
    assert rows(run("calendar_coverage_gaps", flights)) == [
        (january(2), january(4), 3, 1),
        (january(6), january(6), 1, 1),
    ]


def test_unknown_codes_are_classified_as_misspelled_numeric_or_unlisted(run):
    summary_df = run(
        "unknown_code_summary",
        [
            make_flight(origin_airport=code)
            for code in (" nor", "123", "123 ", "ZZ", None)
        ],
    )
    expected = [
        (" nor", "spelling", "NOR"),
        ("123", "numeric", None),
        ("123 ", "unlisted", None),
    ]
    assert rows(summary_df, "code", "kind", "suggested_code") == [
        *expected,
        ("ZZ", "unlisted", None),
    ]


def test_bias_is_zero_without_rejected_flights_and_null_without_loaded_flights(run):
    flights = [
        make_flight(),
        make_flight(origin_airport=None, arrival_delay=40),
        make_flight(airline="AB"),
        make_flight("XXX-EAS", airline="ML"),
    ]
    assert rows(run("rejection_bias_by_airline", flights), "airline", "bias") == [
        ("AB", 0),
        ("ML", None),
        ("ZZ", -10),
    ]


def test_minimum_connection_time_is_thirty_minutes(run):
    flights = [
        make_timed_flight("NOR-EAS", 800, 60),
        make_timed_flight("NOR-SOU", 800, 300),
        make_timed_flight("NOR-SOU", 800, 0),
    ]
    flights += [
        make_timed_flight("EAS-SOU", 929, 10),
        make_timed_flight("EAS-SOU", 930, 60),
    ]
    arrivals = rows(
        run("earliest_arrival_from_hub", flights), "airport", "arrival_minute", "legs"
    )
    assert arrivals == [("EAS", 540, 1), ("SOU", 630, 2)]


def test_constraint_checks_match_database_semantics_at_boundaries(run):
    legacy = {
        D_AIRLINES: [
            (1, "E7", "x" * 255),
            (1, "é7", "x" * 256),
            (None, "E7 ", None),
            (2, None, "a"),
            (3, None, "b"),
        ],
        D_AIRPORTS: [(1, "ÉÉÉ", "Field", None, None, None, 999.99999999, -1000)],
        F_FLIGHTS: [(1, 1, 1, 1, 1, 2**31 - 1, 2**31, 60, -(2**31), 127, 128)],
    }
    key_violations = [
        ("legacy_airlines", 1, "duplicate", 2),
        ("legacy_airlines", None, "null_key", 1),
    ]
    assert rows(run("check_primary_keys", legacy=legacy)) == key_violations
    assert rows(run("check_unique_keys", legacy=legacy)) == [
        ("legacy_airlines", "E7", 2, 2)
    ]
    null_violations = [
        row[1:] for row in rows(run("check_not_null", legacy=legacy)) if row[2]
    ]
    assert null_violations == [
        ("airline", 1, 5),
        ("airline_id", 1, 5),
        ("iata_code", 2, 5),
    ]
    out_of_bounds_columns = [
        row[1] for row in rows(run("check_value_bounds", legacy=legacy)) if row[2]
    ]
    assert out_of_bounds_columns == [
        "airline",
        "longitude",
        "arrival_delay",
        "diverted",
    ]


def test_rebooking_selects_earliest_arrival_among_flights_not_yet_departed(run):
    flights = [
        make_timed_flight("NOR-EAS", 800, 120, cancelled=1),
        make_timed_flight("NOR-EAS", 759, 10),
        make_timed_flight("NOR-EAS", 800, 100),
    ]
    flights += [
        make_timed_flight("NOR-EAS", 830, 60, airline="AB"),
        make_timed_flight("NOR-EAS", 700, 90, departure_delay=60, arrival_delay=60),
    ]
    flights += [
        make_timed_flight("NOR-EAS", 900, 60, cancelled=1),
        make_timed_flight("NOR-EAS", 900, 60, year=2016),
    ]
    flights += [
        make_timed_flight("EAS-NOR", 900, 60, cancelled=1),
        make_timed_flight("EAS-NOR", 1000, 60, diverted=1),
    ]
    actual = rows(
        run("cancelled_flight_rebooking", flights),
        "line_no",
        "substitute_line_no",
        "delay_minutes",
    )
    assert actual == [(1, 4, -30), (6, 7, 365 * 1440), (8, None, None)]


def test_bootstrap_of_two_dates_approximates_exact_probabilities(run):
    delays = [(1, "ZZ", 0), (2, "ZZ", 20), (1, "AB", 10), (2, "AB", 10), (2, "ML", -5)]
    actual = rows(
        run(
            "airline_ranking_confidence",
            [make_flight(day=n, airline=a, arrival_delay=d) for n, a, d in delays],
        )
    )
    assert [row[1:5] for row in actual] == [
        (2, 10, 10, 10),
        (1, -5, -5, -5),
        (2, 10, 0, 20),
    ]
    assert np.array([row[5:] for row in actual]) == pytest.approx(
        np.array([[0.75, 1], [0, 0.75], [0.75, 1]]), abs=0.04
    )


def test_ranking_intervals_are_deterministic_and_match_larger_bootstrap(
    spark, data_dir
):
    actual = rows(QUERIES["airline_ranking_confidence"](spark, data_dir))
    assert actual == rows(QUERIES["airline_ranking_confidence"](spark, data_dir))
    daily_groups = (
        QUERIES["flight_wide_export"](spark, data_dir)
        .toArrow()
        .to_pandas()
        .groupby(["flight_date", "airline_name"])
    )
    sums, counts = (
        daily_groups.arrival_delay.agg(agg_func).unstack(fill_value=0).to_numpy(float)
        for agg_func in ("sum", "count")
    )
    draws = np.random.default_rng(0).multinomial(
        len(sums), np.full(len(sums), 1 / len(sums)), 20_000
    )
    means = np.ma.divide(draws @ sums, draws @ counts)
    for (*_, low, high, worst_share, top_ten_share), airline_means in zip(
        actual, means.T, strict=True
    ):
        bounds = np.quantile(airline_means.compressed(), [0.005, 0.045, 0.955, 0.995])
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
        num_higher = (means > airline_means[:, None]).sum(axis=1).filled(len(actual))
        assert (worst_share, top_ten_share) == pytest.approx(
            [np.mean(num_higher == 0), np.mean(num_higher < 10)], abs=0.05
        )
