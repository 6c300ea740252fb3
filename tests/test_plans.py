"""Test the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from aeromart.movements.congestion import departure_congestion, recent_traffic
from aeromart.movements.connections import missed_connections
from aeromart.movements.rotations import (
    aircraft_turnarounds,
    delay_propagation_chains,
    turnarounds,
)
from aeromart.operators.keys import add_global_row_number, add_row_number_by_position
from aeromart.plans.star import read_star
from aeromart.quality.integrity import integrity_audit, orphan_flights
from aeromart.reports.airlines import airline_delay_percentiles
from aeromart.reports.patterns import delay_cube
from aeromart.reports.standard import top_airlines_by_arrival_delay
from tests.support import get_physical_plan, rows


@pytest.fixture
def session(spark):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return verbose_session


def test_scan_uses_predicate_pushdown_and_column_pruning(session, data_dir):
    plan = get_physical_plan(top_airlines_by_arrival_delay(session, data_dir))
    [scan] = re.findall(r"FileScan.*/flights\.parquet.*", plan)
    assert "IsNotNull(air_time)" in scan
    assert "tail_number" not in scan and "line_no" not in scan


@pytest.mark.parametrize(
    "query",
    [
        top_airlines_by_arrival_delay,
        integrity_audit,
        airline_delay_percentiles,
        delay_cube,
    ],
)
def test_reports_aggregate_before_first_shuffle(session, data_dir, query):
    plan_above_scan = get_physical_plan(query(session, data_dir)).partition(
        "/flights.parquet"
    )[0]
    assert "HashAggregate" in plan_above_scan.rpartition("Exchange ")[2]


@pytest.mark.parametrize(
    "query",
    [
        aircraft_turnarounds,
        delay_propagation_chains,
        departure_congestion,
        missed_connections,
    ],
)
def test_row_level_analyses_avoid_single_partitions_cross_joins_and_python_udfs(
    session, data_dir, query
):
    plan = get_physical_plan(query(session, data_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_dimension_lookups_do_not_shuffle_flights(session, data_dir, loaded_warehouse):
    for result in (
        orphan_flights(session, data_dir),
        read_star(loaded_warehouse).flights(),
    ):
        assert "Exchange hashpartitioning" not in get_physical_plan(result)


@pytest.mark.parametrize("analysis", [turnarounds, recent_traffic])
def test_skewed_aircraft_and_airport_keys_are_distributed_across_partitions(
    session, analysis
):
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    flights_df = session.range(20_000).selectExpr(
        "id AS line_no",
        "date_add(DATE'2015-01-01', int(id / 20)) AS flight_date",
        "int(id % 20) * 100 AS scheduled_departure",
        *(
            f"'HOT' AS {name}"
            for name in ("tail_number", "origin_airport", "destination_airport")
        ),
        *(
            f"20 AS {name}"
            for name in ("scheduled_time", "departure_delay", "arrival_delay")
        ),
    )
    partition_counts = analysis(flights_df).groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts.collect()) < 6000


def test_recent_traffic_salts_skewed_origin_and_minute_join_key(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    flights_df = session.range(40_000, numPartitions=16).selectExpr(
        "id AS line_no",
        "date_add(DATE'2015-01-01', IF(id % 10 = 0, int(id), 0)) AS flight_date",
        "800 AS scheduled_departure",
        "'HOT' AS origin_airport",
        "-5 AS departure_delay",
    )
    traffic = recent_traffic(flights_df, flights_per_salt=200)
    partition_counts = rows(
        traffic.groupBy(F.spark_partition_id(), "recent_departures").count()
    )
    hot_key_counts = [
        count
        for _, recent_departures, count in partition_counts
        if recent_departures == 36_000
    ]
    assert sum(hot_key_counts) == 36_001 and max(hot_key_counts) < 10_000


def test_row_numbering_uses_one_shuffle_with_contiguous_partition_ranges(session):
    numbered_df = add_row_number_by_position(
        session.range(1000), "id", "key", block_bits=3, filled_range=(0, 999)
    )
    assert (
        get_physical_plan(numbered_df)
        .lower()
        .count("exchange shufflepartitionidpassthrough")
        == 1
    )
    assert "hashpartitioning(_task" not in get_physical_plan(numbered_df)
    partition_stats = rows(
        numbered_df.groupBy(F.spark_partition_id()).agg(
            F.min("key"), F.max("key"), F.count("*")
        )
    )
    assert len(partition_stats) == 8 and all(
        max_key - min_key + 1 == count for _, min_key, max_key, count in partition_stats
    )


def test_global_row_numbers_are_contiguous_across_partitions(session):
    session.conf.set("spark.sql.adaptive.enabled", False)
    counts = session.range(1000).selectExpr("id", "int(id % 100 = 0) AS flights")
    order_by = [F.desc("flights"), "id"]
    numbered_df = add_global_row_number(counts, order_by, "place")
    assert rows(numbered_df, "place", "id") == list(
        enumerate(sorted(range(1000), key=lambda n: (n % 100 > 0, n)), 1)
    )
    assert len(numbered_df.inputFiles()) == 8
    assert rows(add_global_row_number(counts.limit(0), order_by, "place")) == []
