from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from aeromart.errors import InputError
from aeromart.plans.load import load_star
from aeromart.plans.star import read_star
from aeromart.publishing.adhoc import query_star
from aeromart.publishing.export import (
    WIDE_FLIGHTS,
    export_flights,
    exported_folders,
    register_export,
)
from aeromart.sources.warehouse import Warehouse
from tests import sample
from tests.support import list_data_files, read_rows_without_spark, rows

EXPECTED_TOTALS = [
    (1, False, 2, 5, -40),
    (1, True, 2, 20, 40),
    (2, False, 1, 200, 181),
    (2, True, 1, 170, 180),
    (3, False, 1, 2, -2),
]


@pytest.fixture(scope="module")
def star(spark):
    """Build a star schema from the sample data, with a seventh fact row in February."""
    warehouse = Warehouse.temporary(spark)
    load_star(
        warehouse,
        sample.inputs(spark, [*sample.FLIGHT_ROWS, sample.flight(14, month=2)]),
    )
    return read_star(warehouse)


def test_reexport_rewrites_only_changed_partitions(star, warehouse):
    export_flights(star, warehouse)
    rows_before = read_rows_without_spark(warehouse, WIDE_FLIGHTS)
    files_before = list_data_files(warehouse, WIDE_FLIGHTS)
    export_flights(star, warehouse, months=[(2015, 2)])
    assert (
        read_rows_without_spark(warehouse, WIDE_FLIGHTS),
        list_data_files(warehouse, WIDE_FLIGHTS),
    ) == (rows_before, files_before)
    updated_facts_df = star.facts.withColumn(
        "arrival_delay", F.expr("IF(month = 2, 1, arrival_delay)")
    )
    export_flights(replace(star, facts=updated_facts_df), warehouse)
    assert read_rows_without_spark(warehouse, WIDE_FLIGHTS) == [
        *rows_before[:-1],
        (*rows_before[-1][:-3], 1, 2015, 2),
    ]
    assert {
        path.parent.name
        for path in files_before - list_data_files(warehouse, WIDE_FLIGHTS)
    } == {"month=2"}
    assert list(exported_folders(warehouse)) == [(2015, 1), (2015, 2)]


def test_catalog_table_reflects_latest_export(spark, star, warehouse):
    export_flights(star, warehouse)
    register_export(warehouse, "wide_for_tools")
    assert rows(spark.table("wide_for_tools"), *WIDE_FLIGHTS.columns) == rows(
        warehouse.read(WIDE_FLIGHTS)
    )
    export_flights(
        replace(
            star,
            facts=star.facts.filter("month = 2").withColumn("arrival_delay", F.lit(1)),
        ),
        warehouse,
    )
    register_export(warehouse, "wide_for_tools")
    assert rows(spark.table("wide_for_tools"), "flight_id", "arrival_delay") == [(7, 1)]


def test_query_preserves_order_and_binds_parameters(star):
    sql = "WITH f AS (SELECT * FROM f_flights) SELECT flight_id FROM f WHERE ARRIVAL_DELAY > :least ORDER BY 1 DESC;"
    assert [row.flight_id for row in query_star(star, sql, {"least": 0}).collect()] == [
        7,
        6,
        4,
        3,
        1,
    ]


def test_query_allows_braces_and_leaves_no_temp_views(spark, star):
    assert rows(
        query_star(
            star,
            "SELECT count(*) FROM d_airports WHERE iata_code RLIKE '^[A-Z]{3}$' -- all",
        )
    ) == [(3,)]
    assert not spark.catalog.tableExists("d_airports")


@pytest.mark.parametrize(
    "sql",
    [
        "DROP VIEW f_flights",
        "INSERT INTO d_time TABLE d_time",
        "SELECT 1; SELECT 2",
        "SELECT typo FROM d_time",
    ],
)
def test_rejects_sql_that_is_not_a_single_valid_query(star, sql):
    with pytest.raises(InputError):
        query_star(star, sql)
