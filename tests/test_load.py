import shutil
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext

from aeromart.errors import ConstraintError, WarehouseError
from aeromart.maintenance.reset import reset_star
from aeromart.plans.load import LoadOptions, LoadReport, append_flights, load_star
from aeromart.plans.progress import STAR_PROGRESS
from aeromart.plans.star import (
    PARKED_FLIGHTS,
    StarTransaction,
    is_unfinished,
    read_star,
)
from aeromart.schema import D_TIME, F_FLIGHTS, STORED_FLIGHTS
from aeromart.sources.files import Folder
from aeromart.sources.warehouse import Warehouse
from tests import sample
from tests.sample import AIRLINE_ROWS, AIRPORT_ROWS, flight
from tests.support import crash_on, list_data_files, read_rows_without_spark, rows

EXPECTED_FACTS = [
    (1, 3, 1, 1, 2, 10, 20, 60, 300, 0, 0),
    (2, 1, 1, 1, 3, -5, -60, 180, 1400, 0, 0),
    (3, 4, 2, 2, 1, 170, 180, 55, 300, 0, 0),
    (4, 1, 2, 2, 3, 200, 181, 170, 1300, 0, 0),
    (5, 5, 3, 3, 1, 2, -2, 175.5, 1400, 0, 0),
    (6, 3, 1, 1, 2, 10, 20, 60, 300, 0, 0),
]


def facts(warehouse):
    return rows(read_star(warehouse).facts, *F_FLIGHTS.columns)


def test_load_builds_expected_star_schema(warehouse, inputs):
    report = load_star(warehouse, inputs)
    assert report == LoadReport(
        rows_read=13, missing_measures=3, unresolved=4, rows_stored=6, finished=True
    )
    star = read_star(warehouse)
    assert rows(star.airlines) == AIRLINE_ROWS
    assert rows(star.airports, "airport_id", "latitude") == [
        (1, Decimal("43.12345")),
        (2, Decimal("40.5")),
        (3, None),
    ]
    assert rows(star.time, "time_id", "day", "day_of_week") == [
        (1, 1, 3),
        (2, 2, 4),
        (3, 3, 5),
        (4, 4, 6),
        (5, 5, 0),
    ]
    assert facts(warehouse) == EXPECTED_FACTS


def test_surrogate_keys_are_independent_of_row_order_and_partitioning(spark, warehouse):
    reversed_inputs = sample.inputs(
        spark, sample.FLIGHT_ROWS[::-1], AIRLINE_ROWS[::-1], AIRPORT_ROWS[::-1]
    )
    load_star(
        warehouse,
        replace(reversed_inputs, flights=reversed_inputs.flights.repartition(5)),
    )
    assert facts(warehouse) == EXPECTED_FACTS


def test_surrogate_keys_are_stable_across_task_retries(spark, warehouse, inputs):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")

    flaky_flights = inputs.flights.coalesce(2).mapInArrow(
        fail_first_attempt, inputs.flights.schema
    )
    load_star(warehouse, replace(inputs, flights=flaky_flights))
    assert facts(warehouse) == EXPECTED_FACTS


def test_load_keeps_cancelled_flight_with_all_measures(spark, warehouse):
    assert (
        load_star(warehouse, sample.inputs(spark, [flight(1, cancelled=1)])).rows_stored
        == 1
    )


def test_empty_input_produces_empty_fact_table(spark, warehouse):
    assert load_star(warehouse, sample.inputs(spark, [])) == LoadReport(
        0, 0, 0, 0, finished=True
    )
    assert facts(warehouse) == []


@pytest.mark.parametrize(
    ("damage", "fault"),
    [
        ({"values": [flight(1), flight(2, month=2, day=30)]}, "impossible date"),
        ({"values": [flight(1, month=None)]}, "missing or impossible date"),
        ({"values": [flight(1, arrival_delay=2.0**31)]}, "oversized value"),
        ({"airlines": [*AIRLINE_ROWS, (9, "zż", "Twin Air")]}, "repeated_iata_code"),
        ({"airlines": [*AIRLINE_ROWS, (9, "NN", None)]}, "missing_airline"),
        (
            {"airports": [*AIRPORT_ROWS, (9, "ABCD", "Long Field")]},
            "oversized_iata_code",
        ),
        (
            {"airports": [(9, "FAR", "Far Field", None, None, None, 1000.0, 0.0)]},
            "oversized_latitude",
        ),
    ],
)
def test_invalid_input_is_rejected_before_any_write(
    spark, warehouse, tmp_path, damage, fault
):
    with pytest.raises(ConstraintError, match=fault):
        load_star(warehouse, sample.inputs(spark, **damage))
    assert not list(tmp_path.iterdir())


def test_reload_requires_reset(loaded_warehouse, inputs):
    with pytest.raises(ConstraintError, match="repeated_airline_id"):
        load_star(loaded_warehouse, inputs)
    assert facts(loaded_warehouse) == EXPECTED_FACTS
    for _ in range(2):
        reset_star(loaded_warehouse)
    for table, stored_df in read_star(loaded_warehouse).tables().items():
        assert stored_df.isEmpty() and not list_data_files(loaded_warehouse, table)
        assert stored_df.select(*table.columns).dtypes == list(table.columns.items())
    load_star(loaded_warehouse, inputs)
    assert (
        facts(loaded_warehouse)
        == [
            row[:11]
            for row in read_rows_without_spark(loaded_warehouse, STORED_FLIGHTS)
        ]
        == EXPECTED_FACTS
    )


def test_reset_and_reload_can_run_in_separate_applications(
    spark, loaded_warehouse, inputs, tmp_path
):
    (tmp_path / "loaded" / "notes.txt").write_text("not a table")
    reset_star(loaded_warehouse)
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "loaded", tmp_path / "later"))
    )
    load_star(warehouse_copy, inputs)
    assert (
        facts(warehouse_copy)
        == [row[:11] for row in read_rows_without_spark(warehouse_copy, STORED_FLIGHTS)]
        == EXPECTED_FACTS
    )
    assert (tmp_path / "later" / "notes.txt").exists()


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_resumed_load_matches_uninterrupted_load(spark, warehouse, inputs, stop_after):
    assert not load_star(
        warehouse, inputs, LoadOptions(slices=4, max_slices=stop_after)
    ).finished
    reopened = Warehouse(spark, warehouse.location)
    with pytest.raises(WarehouseError, match="unfinished"):
        read_star(reopened)
    assert load_star(reopened, inputs).finished
    assert facts(reopened) == EXPECTED_FACTS


def test_sliced_load_produces_same_facts_and_parks_each_orphan_once(warehouse, inputs):
    load_star(warehouse, inputs, LoadOptions(slices=5, park_orphans=True))
    assert facts(warehouse) == EXPECTED_FACTS
    assert rows(warehouse.read(PARKED_FLIGHTS), "line_no") == [(9,), (11,)]


@pytest.mark.parametrize(
    "crash",
    [
        (Warehouse, "overwrite"),
        (StarTransaction, "append_facts"),
        (StarTransaction, "park_orphans"),
    ],
    ids=["in the dimensions", "after a batch", "after the last batch"],
)
def test_retry_after_crash_writes_uncommitted_rows_exactly_once(
    warehouse, inputs, crash
):
    options = LoadOptions(park_orphans=True, batch_rows=4)
    with crash_on(*crash):
        load_star(warehouse, inputs, options)
    assert is_unfinished(warehouse)
    load_star(warehouse, inputs, options)
    assert facts(warehouse) == EXPECTED_FACTS
    assert (
        len(read_rows_without_spark(warehouse, STORED_FLIGHTS)) == 6
        and len(read_rows_without_spark(warehouse, PARKED_FLIGHTS)) == 2
    )


def test_each_batch_is_written_separately(warehouse, inputs):
    load_star(warehouse, inputs, LoadOptions(batch_rows=4))
    assert rows(warehouse.read(STORED_FLIGHTS), "flight_id", "write_no") == list(
        enumerate([1, 1, 1, 1, 2, 2], 1)
    )
    # Spark names output files part-<task>-<write ID>.
    assert (
        len(
            {
                path.name.split("-", 2)[2]
                for path in list_data_files(warehouse, STORED_FLIGHTS)
            }
        )
        == 2
    )


def test_load_does_not_checkpoint_after_every_batch(warehouse, inputs):
    load_star(warehouse, inputs, LoadOptions(batch_rows=1))
    assert facts(warehouse) == EXPECTED_FACTS
    assert (
        len(
            {
                path.name.split("-", 2)[2]
                for path in list_data_files(warehouse, STORED_FLIGHTS)
            }
        )
        == 6
    )
    assert rows(warehouse.read(STAR_PROGRESS), "step", "last_flight_id") == [
        (1, 0),
        (7, 6),
    ]


@pytest.mark.parametrize(
    "moved", [0, 4], ids=["among the first batches", "after a record"]
)
def test_retry_after_crash_during_file_move_stores_each_batch_once(
    warehouse, inputs, monkeypatch, moved
):
    def should_crash(folder, name, new_name):
        return (
            new_name.startswith(STORED_FLIGHTS.name)
            and len(list_data_files(warehouse, STORED_FLIGHTS)) == moved
        )

    monkeypatch.setattr("aeromart.plans.star.BATCHES_PER_RECORD", 3)
    with crash_on(Folder, "move", should_crash):
        load_star(warehouse, inputs, LoadOptions(batch_rows=1))
    load_star(warehouse, inputs, LoadOptions(batch_rows=1))
    assert [
        row[:11] for row in read_rows_without_spark(warehouse, STORED_FLIGHTS)
    ] == EXPECTED_FACTS
    # Resuming also counts as a step, so write_no is one higher for batches that were not checkpointed.
    expected_steps = [
        (flight_id, flight_id + (flight_id > moved // 3 * 3))
        for flight_id in range(1, 7)
    ]
    assert (
        rows(warehouse.read(STORED_FLIGHTS), "flight_id", "write_no") == expected_steps
    )


def test_resume_rejects_changed_input(spark, warehouse, inputs):
    load_star(warehouse, inputs, LoadOptions(max_slices=0))
    with pytest.raises(WarehouseError, match="other flights"):
        load_star(
            warehouse,
            sample.inputs(
                spark, [flight(1, arrival_delay=21), *sample.FLIGHT_ROWS[1:]]
            ),
        )


def test_append_continues_key_sequence_and_is_idempotent(spark, loaded_warehouse):
    batch = sample.flights(spark, [flight(21), flight(20, year=2014)])
    assert append_flights(loaded_warehouse, batch).rows_stored == 2
    assert append_flights(loaded_warehouse, batch, source="renamed").rows_stored == 0
    assert facts(loaded_warehouse) == [
        *EXPECTED_FACTS,
        (7, 6, *EXPECTED_FACTS[0][2:]),
        (8, *EXPECTED_FACTS[0][1:]),
    ]
    assert rows(loaded_warehouse.read(D_TIME), "time_id", "date")[5:] == [
        (6, date(2014, 1, 3))
    ]


def test_append_rejects_batch_overlapping_loaded_lines(spark, loaded_warehouse):
    with pytest.raises(ConstraintError, match="1 line"):
        append_flights(loaded_warehouse, sample.flights(spark, [flight(6), flight(20)]))
    assert facts(loaded_warehouse) == EXPECTED_FACTS
