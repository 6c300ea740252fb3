from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aeromart.errors import WarehouseError
from aeromart.plans.dimensions import store_code_dimensions
from aeromart.plans.star import StarTransaction, read_star
from aeromart.quality.constraints import verify_star
from aeromart.sources.inputs import FLIGHT_MESSAGES, FLIGHTS
from aeromart.streaming.airports import (
    DELAY_WINDOWS,
    delay_episodes,
    delay_windows,
    update_delay_episodes,
    update_delay_windows,
)
from aeromart.streaming.flights import (
    AIRLINE_LEADERBOARD,
    DAILY_ORPHANS,
    start_fact_load,
    start_leaderboard,
    start_orphan_monitor,
)
from aeromart.streaming.messages import LANDED_MESSAGES, start_message_feed
from aeromart.streaming.runner import read_parquet_stream
from aeromart.streaming.trips import (
    FLIGHT_STATUS,
    flight_status,
    trips,
    update_flight_status,
    update_trips,
)
from tests.sample import FLIGHT_ROWS, flight
from tests.support import (
    create_arrow_table,
    crash_on,
    list_data_files,
    read_rows_without_spark,
    rows,
)

MIDNIGHT = datetime(2016, 2, 2)


def at(minutes):
    return MIDNIGHT + timedelta(minutes=minutes)


def make_message(message_id, minutes, event_type="departed", flight_ref=1, delay=20):
    return (
        message_id,
        flight_ref,
        event_type,
        at(minutes),
        at(61),
        "ZZ",
        "NOR",
        "EAS",
        delay,
    )


@pytest.fixture
def warehouse(warehouse, inputs):
    store_code_dimensions(warehouse, inputs.airlines, inputs.airports)
    return warehouse


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a Parquet file to the source directory and runs a streaming query until caught up."""
    source_dir = tmp_path / "inbox"
    file_counter = count()
    source_dir.mkdir()

    def write_and_run_query(table, records, start_query):
        pq.write_table(
            create_arrow_table(table, records),
            source_dir / f"{next(file_counter)}.parquet",
        )
        start_query(
            read_parquet_stream(spark, str(source_dir), table, files_per_batch=1)
        ).awaitTermination()

    return write_and_run_query


@pytest.fixture
def feed(warehouse, deliver):
    def ingest_messages(messages, *view_updaters):
        deliver(
            FLIGHT_MESSAGES,
            messages,
            lambda stream_df: start_message_feed(warehouse, stream_df, view_updaters),
        )

    return ingest_messages


def simulate_crash_before_commit(warehouse):
    """Delete the checkpoint commit files to simulate a crash between writing and committing the first batch."""
    commit_files = list(
        Path(urlparse(warehouse.location).path).glob("_checkpoints/*/commits/*")
    )
    assert commit_files
    for path in commit_files:
        path.unlink()


def test_fact_load_is_idempotent_on_batch_replay(warehouse, deliver):
    deliver(
        FLIGHTS,
        FLIGHT_ROWS[3:],
        lambda stream_df: start_fact_load(warehouse, stream_df),
    )
    simulate_crash_before_commit(warehouse)
    deliver(
        FLIGHTS,
        FLIGHT_ROWS[:3],
        lambda stream_df: start_fact_load(warehouse, stream_df),
    )
    star = read_star(warehouse)
    assert rows(star.facts, "flight_id", "line_no") == list(
        enumerate([4, 5, 6, 1, 2, 3], 1)
    )
    verify_star(star.tables())


def test_uncommitted_facts_are_hidden_and_replaced_on_restart(warehouse, deliver):
    with crash_on(StarTransaction, "append_facts"):
        deliver(
            FLIGHTS,
            FLIGHT_ROWS[:2],
            lambda stream_df: start_fact_load(warehouse, stream_df),
        )
    assert read_star(warehouse).facts.isEmpty()
    deliver(
        FLIGHTS,
        FLIGHT_ROWS[2:3],
        lambda stream_df: start_fact_load(warehouse, stream_df),
    )
    assert rows(read_star(warehouse).facts, "flight_id", "line_no") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("damage", [{"month": None}, {"month": 2, "day": 30}])
def test_fact_stream_fails_on_invalid_date(warehouse, deliver, damage):
    deliver(
        FLIGHTS, [flight(1)], lambda stream_df: start_fact_load(warehouse, stream_df)
    )
    with pytest.raises(StreamingQueryException, match="impossible date"):
        deliver(
            FLIGHTS,
            [flight(2), flight(3, **damage)],
            lambda stream_df: start_fact_load(warehouse, stream_df),
        )
    assert read_star(warehouse).facts.count() == 1


def test_leaderboard_is_updated_after_each_batch(warehouse, deliver, inputs):
    def start_query(stream_df):
        return start_leaderboard(warehouse, replace(inputs, flights=stream_df))

    deliver(FLIGHTS, FLIGHT_ROWS[:2], start_query)
    assert rows(warehouse.read(AIRLINE_LEADERBOARD)) == [("Zephyr Air", 2, -20, 1)]
    simulate_crash_before_commit(warehouse)
    deliver(FLIGHTS, FLIGHT_ROWS[2:], start_query)
    expected = [
        ("Alpine Blue", 2, 180.5, 1),
        ("Meadow Lines", 1, -2, 2),
        ("Zephyr Air", 3, -6.6667, 3),
    ]
    assert rows(warehouse.read(AIRLINE_LEADERBOARD)) == expected


def test_orphan_monitor_alerts_only_above_five_percent(warehouse, deliver, inputs):
    def start_query(stream_df):
        return start_orphan_monitor(warehouse, stream_df, inputs.airports)

    deliver(
        FLIGHTS,
        [flight(0, origin_airport=None), *map(flight, range(1, 19))],
        start_query,
    )
    assert rows(warehouse.read(DAILY_ORPHANS)) == [(date(2015, 1, 3), 19, 1, True)]
    deliver(FLIGHTS, [flight(19)], start_query)
    assert rows(warehouse.read(DAILY_ORPHANS)) == [(date(2015, 1, 3), 20, 1, False)]


def test_messages_are_deduplicated_within_and_across_batches(warehouse, feed):
    feed([make_message(1, 0), make_message(1, 0)])
    feed([make_message(2, 1), make_message(1, 0)])
    landed_df = warehouse.read(LANDED_MESSAGES)
    assert rows(landed_df, "message_id", "lag_seconds", "is_late") == [
        (1, 3660, True),
        (2, 3600, False),
    ]


def test_partially_failed_batch_is_fully_applied_on_restart(warehouse, feed):
    failures = [OSError("the cluster went away")]

    def fail_once(batch, messages_df):
        if failures:
            raise failures.pop()

    view_updaters = update_flight_status, update_trips, fail_once, update_delay_episodes
    with pytest.raises(StreamingQueryException, match="went away"):
        feed([make_message(1, 0), make_message(3, 90, "arrived")], *view_updaters)
    feed([make_message(2, -5)], *view_updaters)
    assert rows(warehouse.read(LANDED_MESSAGES), "message_id") == [(1,), (2,), (3,)]
    assert rows(flight_status(warehouse), "message_id", "messages") == [(3, 3)]
    assert rows(trips(warehouse), "departure_id", "arrival_id") == [(1, 3), (2, 3)]
    assert rows(delay_episodes(warehouse), "departures") == [(2,)]


def test_single_message_upsert_rewrites_small_fraction_of_status_table(warehouse, feed):
    feed(
        [make_message(ref, 0, flight_ref=ref) for ref in range(0, 200_000, 10)],
        update_flight_status,
    )
    files_before = list_data_files(warehouse, FLIGHT_STATUS)
    feed([make_message(1, 90, "arrived", flight_ref=70_000)], update_flight_status)
    rows_written = sum(
        pq.read_metadata(path).num_rows
        for path in list_data_files(warehouse, FLIGHT_STATUS) - files_before
    )
    assert (
        0 < rows_written < 500
        and len(read_rows_without_spark(warehouse, FLIGHT_STATUS)) == 20_000
    )
    assert rows(
        flight_status(warehouse).filter("messages > 1"), "flight_ref", "status"
    ) == [(70_000, "arrived")]


def test_feed_rejects_new_view_after_processing_messages(feed):
    feed([make_message(1, 0)])
    with pytest.raises(WarehouseError, match="started with"):
        feed([make_message(2, 0)], update_trips)


def test_late_message_updates_only_windows_for_its_event_date(warehouse, feed):
    feed([make_message(1, 60), make_message(2, 5000)], update_delay_windows)
    other_day_file = max(list_data_files(warehouse, DELAY_WINDOWS))
    feed([make_message(3, 59, delay=0)], update_delay_windows)
    shared_windows = [(at(start), 2, 1, 10) for start in (15, 30, 45)]
    assert rows(delay_windows(warehouse).drop("origin_airport"))[:5] == [
        (at(0), 1, 0, 0),
        *shared_windows,
        (at(60), 1, 1, 20),
    ]
    assert other_day_file in list_data_files(warehouse, DELAY_WINDOWS)


def test_late_message_merges_two_episodes_across_midnight(warehouse, feed):
    feed(
        [make_message(1, -40), make_message(2, 20), make_message(3, 51)],
        update_delay_episodes,
    )
    assert delay_episodes(warehouse).count() == 3
    feed([make_message(4, -10), make_message(5, 35, delay=14)], update_delay_episodes)
    assert rows(delay_episodes(warehouse)) == [
        ("NOR", at(-40), at(20), 3, 60),
        ("NOR", at(51), at(51), 1, 20),
    ]


def test_trips_complete_regardless_of_message_order(warehouse, feed):
    feed(
        [
            make_message(1, -60),
            make_message(2, 30, "arrived", flight_ref=2),
            make_message(3, 0, flight_ref=3),
        ],
        update_trips,
    )
    assert rows(trips(warehouse), "departure_id", "arrival_id") == [
        (1, None),
        (3, None),
    ]
    feed(
        [
            make_message(4, 660, "arrived"),
            make_message(5, -30, flight_ref=2),
            make_message(6, 721, "arrived", 3),
        ],
        update_trips,
    )
    expected = [(1, 4, 43_200), (3, None, None), (5, 2, 3600)]
    assert (
        rows(trips(warehouse), "departure_id", "arrival_id", "trip_seconds") == expected
    )


def test_duplicate_only_batch_leaves_views_unchanged(warehouse, feed):
    view_updaters = (
        update_delay_windows,
        update_delay_episodes,
        update_flight_status,
        update_trips,
    )
    view_readers = delay_windows, delay_episodes, flight_status, trips
    messages = [make_message(1, 0), make_message(2, 90, "arrived")]
    feed(messages, *view_updaters)
    rows_before = [rows(read_view(warehouse)) for read_view in view_readers]
    feed(messages, *view_updaters)
    assert [rows(read_view(warehouse)) for read_view in view_readers] == rows_before
