import re
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from aeromart.errors import WarehouseError
from aeromart.maintenance.airports import (
    REJECTED_CHANGES,
    build_airport_versions,
    upsert_airports,
)
from aeromart.maintenance.backfill import backfill_parked_flights
from aeromart.maintenance.compaction import compact, compact_fact
from aeromart.maintenance.corrections import merge_corrections
from aeromart.maintenance.evolution import D_AIRCRAFT, extend_star
from aeromart.maintenance.legacy import (
    REKEYED_FLIGHTS,
    QUARANTINED_LEGACY_FLIGHTS,
    rekey_legacy_facts,
)
from aeromart.maintenance.repair import AIRPORT_CROSSWALK, load_repaired_star
from aeromart.maintenance.summary import (
    MONTHLY_SUMMARY,
    build_summary,
    monthly_summary_refresh,
    refresh_summary,
)
from aeromart.plans.load import LoadOptions, append_flights, load_star
from aeromart.plans.star import PARKED_FLIGHTS, StarTransaction, read_star
from aeromart.quality.constraints import verify_star
from aeromart.schema import D_AIRLINES, D_AIRPORTS, F_FLIGHTS, STORED_FLIGHTS
from aeromart.sources.files import Folder
from aeromart.sources.inputs import (
    AIRPORT_CHANGES,
    FLIGHT_CORRECTIONS,
    FlightInputs,
    read_input,
    read_legacy_star,
)
from aeromart.sources.warehouse import Warehouse
from tests import sample
from tests.sample import flight
from tests.support import (
    crash_on,
    list_data_files,
    create_dataframe,
    get_physical_plan,
    read_rows_without_spark,
    rows,
)

MARCH = datetime(2015, 3, 1)
APRIL = datetime(2015, 4, 1)


def upsert(correction_id, line_no, received_at=MARCH, **overrides):
    return flight(
        line_no,
        correction_id=correction_id,
        received_at=received_at,
        change_kind="upsert",
        **overrides
    )


def delete(correction_id, line_no):
    return correction_id, MARCH, "delete", line_no


@pytest.fixture
def merge(spark, loaded_warehouse):
    """Provide a helper that merges corrections and returns each fact's ID, line number and arrival delay."""

    def merge_and_read(*corrections):
        merge_corrections(
            loaded_warehouse, create_dataframe(spark, FLIGHT_CORRECTIONS, corrections)
        )
        return rows(
            loaded_warehouse.read(STORED_FLIGHTS),
            "flight_id",
            "line_no",
            "arrival_delay",
        )

    return merge_and_read


def test_corrections_update_insert_and_delete_with_stable_ids(merge, loaded_warehouse):
    corrections = [
        upsert(1, 1, arrival_delay=99, month=6),
        delete(2, 2),
        upsert(3, 3, air_time=None),
        delete(4, 77),
    ]
    corrections += [upsert(5, 50), upsert(6, 9), upsert(7, 4, month=2, day=30)]
    expected = [(1, 1, 99), (5, 5, -2), (6, 6, 20), (7, 9, 20), (8, 50, 20)]
    assert merge(*corrections) == expected
    files = list_data_files(loaded_warehouse, STORED_FLIGHTS)
    assert merge(*corrections, *corrections) == expected
    assert list_data_files(loaded_warehouse, STORED_FLIGHTS) == files
    star = read_star(loaded_warehouse)
    verify_star(star.tables())
    assert rows(star.flights().filter("line_no = 1"), "flight_date", "corrected") == [
        (date(2015, 6, 3), True)
    ]


def test_crashed_merge_blocks_other_jobs_until_retried(spark, merge, loaded_warehouse):
    corrections = upsert(1, 1, arrival_delay=99, month=6), delete(2, 2), upsert(3, 50)
    with crash_on(StarTransaction, "finish", after=False):
        merge(*corrections)
    with pytest.raises(WarehouseError, match="correction .* is unfinished"):
        append_flights(loaded_warehouse, sample.flights(spark, [flight(60)]))
    assert merge(*corrections) == [
        (1, 1, 99),
        (3, 3, 180),
        (4, 4, 181),
        (5, 5, -2),
        (6, 6, 20),
        (7, 50, 20),
    ]


def test_merge_ignores_stale_correction(merge):
    merge(upsert(1, 1, APRIL, arrival_delay=1))
    assert merge(upsert(2, 1, MARCH, arrival_delay=2))[0] == (1, 1, 1)


def test_merge_does_not_reuse_deleted_ids_or_rewrite_other_partitions(
    merge, loaded_warehouse
):
    merge(delete(1, 6))
    january_files = list_data_files(loaded_warehouse, STORED_FLIGHTS)
    assert merge(upsert(2, 50, month=5))[-1] == (7, 50, 20)
    assert january_files < list_data_files(loaded_warehouse, STORED_FLIGHTS)


def test_summary_refresh_in_overlapping_batches_matches_single_refresh(
    spark, warehouse, edge_dir
):
    inputs = FlightInputs.from_folder(spark, edge_dir)
    corrections = read_input(spark, edge_dir, FLIGHT_CORRECTIONS)
    build_summary(warehouse, inputs)
    with crash_on(Warehouse, "overwrite"):
        refresh_summary(warehouse, inputs, corrections)
    for batch_filter in ("correction_id > 600", "correction_id < 300", "true"):
        refresh_summary(warehouse, inputs, corrections.filter(batch_filter))
    expected_df = monthly_summary_refresh(spark, edge_dir).drop("flights_change")
    assert rows(warehouse.read(MONTHLY_SUMMARY)) == rows(expected_df)


def test_airport_upsert_preserves_keys_with_replayed_and_late_changes(
    spark, loaded_warehouse
):
    changes = [
        (1, APRIL, "EAS", "Newer"),
        (2, MARCH, "NEW", "New Field"),
        (3, APRIL, "NOR", None),
    ]
    upsert_airports(loaded_warehouse, create_dataframe(spark, AIRPORT_CHANGES, changes))
    changes = [
        *changes[1:],
        (4, MARCH, "EAS", "Older"),
        (5, MARCH, "AAA", "Last Field"),
    ]
    upsert_airports(loaded_warehouse, create_dataframe(spark, AIRPORT_CHANGES, changes))
    names = ["North Field", "Newer", "South Field", "New Field", "Last Field"]
    assert rows(loaded_warehouse.read(D_AIRPORTS), "airport_id", "airport") == list(
        enumerate(names, 1)
    )
    assert rows(loaded_warehouse.read(REJECTED_CHANGES), "change_id", "reason") == [
        (3, "missing_airport")
    ]


def test_airport_upsert_rejects_case_and_accent_variants_of_iata_code(
    spark, loaded_warehouse
):
    changes = [
        (1, MARCH, "nor", "Lower"),
        (3, MARCH, "NEW", "Second"),
        (2, MARCH, "NÉW", "First"),
        (0, MARCH, "new"),
    ]
    upsert_airports(
        loaded_warehouse,
        create_dataframe(
            spark, AIRPORT_CHANGES, [*changes, (4, APRIL, "NO ", "Spaced")]
        ),
    )
    assert rows(loaded_warehouse.read(D_AIRPORTS), "airport_id", "iata_code")[3:] == [
        (4, "NO "),
        (5, "NÉW"),
    ]
    reasons = [
        (0, "missing_airport"),
        (1, "repeated_iata_code"),
        (3, "repeated_iata_code"),
    ]
    assert (
        rows(loaded_warehouse.read(REJECTED_CHANGES), "change_id", "reason") == reasons
    )


def test_coordinate_rounding_to_1000_is_versioned_but_rejected_by_upsert(
    spark, loaded_warehouse, inputs
):
    null_location = None, None, None
    values = [
        (1, MARCH, "SOU", "Just Inside", *null_location, 999.999999996),
        (2, APRIL, "SOU", "Outside", *null_location, 0, -1000),
    ]
    changes = create_dataframe(spark, AIRPORT_CHANGES, values)
    versions = build_airport_versions(inputs.airports, changes).filter(
        "iata_code = 'SOU'"
    )
    assert rows(versions, "version", "airport") == [
        (1, "South Field"),
        (2, "Just Inside"),
    ]
    upsert_airports(loaded_warehouse, changes)
    reasons = [("oversized_latitude",), ("oversized_longitude",)]
    assert rows(loaded_warehouse.read(REJECTED_CHANGES), "reason") == reasons


def test_airport_version_is_created_only_when_attributes_change(spark, inputs):
    changes = [
        (1, MARCH, "SOU", "South Field", None, "TX", "MEX"),
        (2, APRIL, "SOU", "Sunny Field", None, "TX"),
    ]
    versions = build_airport_versions(
        inputs.airports, create_dataframe(spark, AIRPORT_CHANGES, changes)
    ).filter("iata_code = 'SOU'")
    assert rows(versions, "version", "valid_from", "valid_to") == [
        (1, None, APRIL),
        (2, APRIL, None),
    ]


def test_backfill_loads_parked_flights_once_both_airports_exist(spark, warehouse):
    flights = [
        flight(1, origin_airport="NEW", destination_airport="ADD"),
        flight(2, origin_airport="NEW"),
        flight(3),
    ]
    flights += [
        flight(4, origin_airport="NEW", airline="XX"),
        flight(5, origin_airport=None),
    ]
    load_star(warehouse, sample.inputs(spark, flights), LoadOptions(park_orphans=True))

    def backfill(*changes):
        backfilled_df = backfill_parked_flights(
            warehouse, create_dataframe(spark, AIRPORT_CHANGES, changes)
        )
        return rows(backfilled_df, "flight_id", "line_no", "loadable_at")

    new_origin = (1, MARCH, "NEW", "New")
    renamed_airport = (2, APRIL, "EAS", "Renamed")
    new_destination = (3, APRIL, "ADD", "Added")
    assert backfill(new_origin, renamed_airport) == [(2, 2, MARCH)]
    assert backfill(new_origin, renamed_airport) == []
    assert backfill(new_destination) == [(3, 1, APRIL)]
    assert rows(warehouse.read(PARKED_FLIGHTS), "line_no") == [(5,)]
    verify_star(read_star(warehouse).tables())


@pytest.mark.parametrize("recorded", [False, True])
def test_backfill_retry_after_crash_loads_each_flight_once(spark, warehouse, recorded):
    inputs = sample.inputs(spark, [flight(1, origin_airport="NEW"), flight(2)])
    load_star(warehouse, inputs, LoadOptions(park_orphans=True))
    changes = create_dataframe(spark, AIRPORT_CHANGES, [(1, MARCH, "NEW", "New")])
    with crash_on(
        StarTransaction,
        "record",
        lambda txn: txn.progress.last_flight_id == 2,
        after=recorded,
    ):
        backfill_parked_flights(warehouse, changes)
    backfill_parked_flights(warehouse, changes)
    assert rows(read_star(warehouse).facts, "flight_id", "line_no") == [(1, 2), (2, 1)]
    assert warehouse.read(PARKED_FLIGHTS).isEmpty()


def test_backfill_applies_corrections_to_parked_flights(spark, warehouse):
    flights = [
        flight(1, origin_airport="NEW"),
        flight(2, origin_airport="NEW"),
        flight(3),
    ]
    load_star(warehouse, sample.inputs(spark, flights), LoadOptions(park_orphans=True))
    corrections = [upsert(1, 1), delete(2, 2), upsert(3, 3, origin_airport="NEW")]
    merge_corrections(
        warehouse, create_dataframe(spark, FLIGHT_CORRECTIONS, corrections)
    )
    backfill_parked_flights(
        warehouse, create_dataframe(spark, AIRPORT_CHANGES, [(1, MARCH, "NEW", "New")])
    )
    stored_df = read_star(warehouse).flights()
    assert rows(stored_df, "line_no", "origin_airport", "corrected") == [
        (1, "NOR", True),
        (3, "NEW", True),
    ]


def test_numeric_airport_codes_are_repaired_only_when_unambiguous(spark, warehouse):
    origins = [
        (1, "NOR"),
        (1, "10001"),
        (1, "10001"),
        (2, "NOR"),
        (2, "SOU"),
        (2, "10002"),
        (None, "10003"),
    ]
    flights = [
        flight(line, flight_number=number, origin_airport=code)
        for line, (number, code) in enumerate(origins)
    ]
    assert load_repaired_star(warehouse, sample.inputs(spark, flights)).rows_stored == 5
    expected = [
        ("10001", "NOR", 2, 2, 0),
        ("10002", None, 1, 1, 1),
        ("10003", None, 1, 0, 0),
    ]
    assert rows(warehouse.read(AIRPORT_CROSSWALK)) == expected


def test_every_distinct_legacy_fact_is_rekeyed_or_quarantined(
    spark, loaded_warehouse, edge_dir
):
    legacy = read_legacy_star(spark, edge_dir)
    rekey_legacy_facts(
        loaded_warehouse,
        legacy,
        loaded_warehouse.read(D_AIRLINES),
        loaded_warehouse.read(D_AIRPORTS),
    )
    rekeyed_df = loaded_warehouse.read(REKEYED_FLIGHTS)
    quarantined_df = loaded_warehouse.read(QUARANTINED_LEGACY_FLIGHTS)
    assert (
        rekeyed_df.count() + quarantined_df.count()
        == legacy[F_FLIGHTS].distinct().count()
    )
    assert {
        ("unresolved_time_id",),
        ("unresolved_airline_id",),
        ("unlisted_airline",),
    } <= set(rows(quarantined_df, "reason"))


def test_compaction_merges_files_and_preserves_rows_after_crash(
    spark, loaded_warehouse
):
    append_flights(
        loaded_warehouse, sample.flights(spark, [flight(20), flight(21, month=2)])
    )
    rows_before = read_rows_without_spark(loaded_warehouse, STORED_FLIGHTS)
    february_files = list_data_files(
        loaded_warehouse, STORED_FLIGHTS, "year=2015/month=2"
    )
    with crash_on(Warehouse, "_overwrite"):
        compact(loaded_warehouse, STORED_FLIGHTS)
    totals = rows(
        compact_fact(loaded_warehouse),
        "month",
        "flights",
        "flight_id_sum",
        "files_after",
        "bytes_after",
    )
    files = list_data_files(loaded_warehouse, STORED_FLIGHTS)
    assert totals == [
        (1, 7, 28, 1, min(files).stat().st_size),
        (2, 1, 8, 1, max(files).stat().st_size),
    ]
    assert (
        read_rows_without_spark(loaded_warehouse, STORED_FLIGHTS) == rows_before
        and february_files < files
    )
    assert (
        not compact(loaded_warehouse, STORED_FLIGHTS)
        and list_data_files(loaded_warehouse, STORED_FLIGHTS) == files
    )


def test_compaction_keeps_original_files_if_compacted_rows_differ(
    spark, loaded_warehouse, monkeypatch
):
    append_flights(loaded_warehouse, sample.flights(spark, [flight(20)]))
    files = list_data_files(loaded_warehouse, STORED_FLIGHTS)
    monkeypatch.setattr(
        loaded_warehouse,
        "_in_stored_shape",
        lambda _, facts: facts.withColumn("distance", F.lit(1)),
    )
    with pytest.raises(WarehouseError, match="differ"):
        compact(loaded_warehouse, STORED_FLIGHTS)
    assert (
        list_data_files(loaded_warehouse, STORED_FLIGHTS) == files
        and read_star(loaded_warehouse).facts.count() == 7
    )


def test_schema_evolution_preserves_keys_and_persists_across_jobs(
    spark, warehouse, tmp_path
):
    flight_specs = [(1, "XX", "N2"), (2, "ZZ", "n2"), (3, "ZZ", None), (4, "ZZ", "N2")]
    flights = [
        flight(line, airline=code, tail_number=tail, flight_number=line)
        for line, code, tail in flight_specs
    ]
    inputs = sample.inputs(spark, flights)
    load_star(warehouse, inputs)
    rows_before = rows(warehouse.read(STORED_FLIGHTS))
    extend_star(warehouse, inputs.flights)
    files = list_data_files(warehouse, STORED_FLIGHTS)
    extend_star(warehouse, inputs.flights)
    assert rows(warehouse.read(D_AIRCRAFT)) == [(1, "N2"), (2, "n2")]
    assert rows(warehouse.read(STORED_FLIGHTS), *STORED_FLIGHTS.columns) == rows_before
    assert list_data_files(warehouse, STORED_FLIGHTS) == files

    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "later"))
    )
    append_flights(warehouse_copy, sample.flights(spark, [flight(9)]))
    merge_corrections(
        warehouse_copy,
        create_dataframe(spark, FLIGHT_CORRECTIONS, [upsert(1, 2, month=3)]),
    )
    compact(warehouse_copy, STORED_FLIGHTS)
    expected = [(1, 2, 2), (2, None, 3), (3, 1, 4), (4, None, None)]
    assert (
        rows(
            read_star(warehouse_copy).facts, "flight_id", "aircraft_id", "flight_number"
        )
        == expected
    )


def test_schema_evolution_shuffles_and_writes_facts_once(spark, warehouse, monkeypatch):
    session = spark.newSession()
    plans = {}
    insert_targets = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    warehouse = Warehouse(session, warehouse.location)
    inputs = sample.inputs(
        session, [flight(line**5, flight_number=line) for line in range(1, 41)]
    )
    load_star(warehouse, inputs)
    original_rewrite = Warehouse.rewrite
    original_insert = DataFrameWriter.insertInto

    def spy_rewrite(self, table, df, *args, **kwargs):
        plans[table] = get_physical_plan(df)
        original_rewrite(self, table, df, *args, **kwargs)

    def spy_insert(self, name, **kwargs):
        insert_targets.append(name)
        original_insert(self, name, **kwargs)

    monkeypatch.setattr(Warehouse, "rewrite", spy_rewrite)
    monkeypatch.setattr(DataFrameWriter, "insertInto", spy_insert)
    extend_star(warehouse, inputs.flights)
    assert warehouse.name_of(STORED_FLIGHTS) not in insert_targets
    assert not re.search(r"hashpartitioning\(.*line_no", plans[STORED_FLIGHTS])
    facts = warehouse.read(STORED_FLIGHTS)
    assert rows(facts, "flight_id", "flight_number") == [
        (line, line) for line in range(1, 41)
    ]
    file_stats = rows(
        facts.groupBy(F.input_file_name()).agg(
            F.min("flight_id"), F.max("flight_id"), F.count("*")
        )
    )
    assert all(max_id - min_id + 1 == count for _, min_id, max_id, count in file_stats)


@pytest.mark.parametrize(
    "after", [False, True], ids=["with a month taken away", "with a month replaced"]
)
def test_schema_evolution_resumes_after_crash_without_changing_other_sources(
    spark, warehouse, tmp_path, after
):
    inputs = sample.inputs(
        spark, [flight(line, month=line, flight_number=line) for line in (1, 2)]
    )
    load_star(warehouse, inputs)
    append_flights(warehouse, sample.flights(spark, [flight(1)]), source="other")
    with crash_on(
        Folder,
        "move",
        lambda folder, name, new_name: new_name.endswith("month=1"),
        after,
    ):
        extend_star(warehouse, inputs.flights)
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "later"))
    )
    extend_star(warehouse_copy, inputs.flights)
    assert rows(read_star(warehouse_copy).facts, "flight_id", "flight_number") == [
        (1, 1),
        (2, 2),
        (3, None),
    ]
    extend_star(
        warehouse_copy,
        sample.flights(spark, [flight(1, flight_number=7)]),
        source="other",
    )
    assert rows(read_star(warehouse_copy).facts, "flight_id", "flight_number") == [
        (1, 1),
        (2, 2),
        (3, 7),
    ]
