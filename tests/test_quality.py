from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from aeromart.errors import ConstraintError
from aeromart.operators.repeats import find_duplicate_candidates
from aeromart.plans.star import read_star
from aeromart.quality.constraints import verify_star
from aeromart.quality.integrity import (
    count_rows_by_outcome,
    audit_airports,
    find_orphans,
)
from aeromart.quality.plausibility import find_duplicates
from aeromart.quality.reconciliation import reconcile
from tests import sample
from tests.support import get_physical_plan, rows


def test_airport_audit_counts_raw_rows_and_each_orphan_once(spark, inputs):
    assert rows(audit_airports(inputs.flights, inputs.airports)) == [(13, 2, 2, 3)]
    assert rows(find_orphans(inputs.flights, inputs.airports), "line_no") == [
        (9,),
        (11,),
        (13,),
    ]
    assert rows(audit_airports(sample.flights(spark, []), inputs.airports)) == [
        (0, 0, 0, 0)
    ]


def test_every_row_has_exactly_one_outcome(inputs):
    assert dict(rows(count_rows_by_outcome(inputs), "outcome", "row_count")) == {
        "missing_measure": 3,
        "unknown_airline": 1,
        "unknown_origin": 1,
        "unknown_destination": 1,
        "missing_value": 1,
        "loaded": 6,
    }


def test_verify_star_detects_primary_and_foreign_key_violations(loaded_warehouse):
    star = read_star(loaded_warehouse)
    verify_star(star.tables())
    with pytest.raises(ConstraintError, match="repeated_flight_id in 6"):
        verify_star(replace(star, facts=star.facts.union(star.facts)).tables())
    with pytest.raises(ConstraintError, match="unknown airline_id in 3"):
        verify_star(
            replace(star, airlines=star.airlines.filter("iata_code <> 'ZZ'")).tables()
        )


def test_reconciliation_detects_wrong_foreign_key_when_row_counts_match(
    loaded_warehouse, inputs
):
    star = read_star(loaded_warehouse)
    assert rows(reconcile(star, inputs)) == [(2015, 1, 6, 6, True)]
    corrupted_facts_df = star.facts.withColumn(
        "airline_id", F.expr("if(flight_id = 2, 4, airline_id)")
    )
    assert rows(reconcile(replace(star, facts=corrupted_facts_df), inputs)) == [
        (2015, 1, 6, 6, False)
    ]


def test_full_row_comparison_runs_only_on_duplicate_candidates(spark):
    unique_rows = [
        sample.flight(line_no, flight_number=line_no, scheduled_departure=800)
        for line_no in range(1, 50)
    ]
    duplicate_rows = [
        {**unique_rows[6], "line_no": 50},
        {**unique_rows[6], "line_no": 51, "distance": 1},
    ]
    duplicates_df = find_duplicates(sample.flights(spark, unique_rows + duplicate_rows))
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(duplicates_df).partition("partial_min(line_no")[2]
    )
    assert rows(
        duplicates_df, "first_line_no", "last_line_no", "copies", "versions"
    ) == [(7, 51, 3, 2)]


def test_duplicate_candidates_include_all_duplicates_under_key_skew(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 20 THEN id % 10 WHEN id < 2000 THEN id END AS key"
    )
    candidate_ids = {
        row_id
        for row_id, _ in rows(
            find_duplicate_candidates(skewed_df, ["key"], rows_per_task=100)
        )
    }
    assert (
        candidate_ids >= {*range(20), *range(2000, 3000)} and len(candidate_ids) < 1200
    )
