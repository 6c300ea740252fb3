"""Test the generic operators against brute-force implementations on random data with skewed keys."""

from collections import Counter
from itertools import groupby
from math import ceil
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aeromart.operators.aggregates import latest_per_key, percentiles_by
from aeromart.operators.joins import (
    broadcast_if_small,
    join_as_of,
    join_forward_range,
    join_salted,
)
from aeromart.operators.keys import add_row_number_by_position
from aeromart.operators.parallel import run_in_parallel
from aeromart.operators.profiles import column_profile, histogram
from aeromart.operators.ranges import count_pairs, with_trailing_sums
from aeromart.operators.sequences import merge_intervals_bucketed, with_previous
from tests.support import create_dataframe, get_physical_plan, rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@pytest.fixture
def timeline():
    """Return sorted (key, time, value) rows with times that are unique within each key."""
    rng = Random(1)
    key_time_pairs = {
        (rng.choice("aaabc"), rng.randrange(-150, 150)) for _ in range(250)
    }
    return sorted(
        (key, time, rng.randrange(-5, 50)) for key, time in sorted(key_time_pairs)
    )


@few_examples
@given(
    st.sets(st.integers(-40, 40) | st.integers(-(2**63), 2**63 - 1), max_size=60),
    st.sampled_from([0, 3, 16]),
)
def test_row_numbers_are_contiguous_in_position_order(spark, positions, block_bits):
    shuffled_df = create_dataframe(
        spark, "position bigint", [(position,) for position in positions]
    ).repartition(3)
    numbered_df = add_row_number_by_position(
        shuffled_df, "position", "id", after=10, block_bits=block_bits
    )
    assert rows(numbered_df, "id", "position") == list(enumerate(sorted(positions), 11))


def test_rows_are_numbered_within_groups(spark, timeline):
    numbered_df = add_row_number_by_position(
        create_dataframe(spark, "k string, t int, v int", timeline),
        "t",
        "id",
        within=["k"],
        block_bits=2,
    )
    groups = groupby(timeline, lambda row: row[0])
    assert rows(numbered_df, "k", "t", "v", "id") == [
        (*row, n) for _, group in groups for n, row in enumerate(group, 1)
    ]


def test_previous_rows_are_found_across_buckets(spark, timeline):
    lagged_df = with_previous(
        create_dataframe(spark, "k string, t int, v int", timeline),
        ["k"],
        "t",
        ["v"],
        slot=4,
    )
    expected = [
        (*row, *previous[1:])
        for previous, row in zip(timeline, timeline[1:])
        if previous[0] == row[0]
    ]
    assert rows(lagged_df, "k", "t", "v", "previous_t", "previous_v") == expected


@pytest.mark.parametrize("slot", [1, 7, 1000])
def test_intervals_are_merged_across_buckets(spark, timeline, slot):
    intervals = create_dataframe(
        spark, "k string, start int, v int", timeline
    ).withColumn("end", F.col("start"))
    expected = []
    for key, time, value in timeline:
        if expected and expected[-1][0] == key and time - expected[-1][2] <= 3:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + value)
        else:
            expected.append((key, time, time, value))
    assert (
        rows(
            merge_intervals_bucketed(
                intervals, ["k"], "start", "end", 3, {"v": F.sum}, slot
            )
        )
        == expected
    )


def test_trailing_sums_include_rows_from_previous_bucket(spark, timeline):
    result = with_trailing_sums(
        create_dataframe(spark, "k string, t int, v int", timeline),
        ["k"],
        "t",
        {"sum": "v"},
        6,
        slot=8,
    )
    expected = [
        (
            key,
            time,
            value,
            sum(v for k, t, v in timeline if k == key and time - 6 <= t < time),
        )
        for key, time, value in timeline
    ]
    assert rows(result) == expected


@pytest.mark.parametrize("length", [1, 2, 9, 11])
def test_count_pairs_matches_brute_force(spark, length):
    rng = Random(length)
    probes, points = (
        [
            (
                rng.choice("aab"),
                rng.randrange(-30, 30),
                rng.randrange(6),
                rng.randint(1, 3),
            )
            for _ in range(200)
        ]
        for _ in range(2)
    )
    in_range, below = Counter(), Counter()
    for key, x, y, weight in probes:
        for point_key, point_x, point_y, point_weight in points:
            if point_key == key and x <= point_x < x + length:
                in_range[key] += weight * point_weight
                below[key] += weight * point_weight * (point_y < y)
    cell_rows = [(*probe, 0) for probe in probes] + [
        (*point[:3], 0, point[3]) for point in points
    ]
    cells = create_dataframe(
        spark, "k string, x int, y int, probes int, points int", cell_rows
    )
    assert rows(count_pairs(cells, ["k"], length)) == [
        (key, in_range[key], below[key]) for key in "ab"
    ]


@pytest.mark.parametrize("weight", [1, 41, 10**6, 10**13])
def test_count_pairs_is_exact_regardless_of_points_per_bucket(spark, weight):
    coordinates = [(x, x * 37 % 11) for x in range(-20, 230)]
    cells = create_dataframe(
        spark,
        "k string, x int, y int, probes int, points bigint",
        [(None, *xy, 1, weight) for xy in coordinates],
    )
    below_flags = [
        point_y < y
        for x, y in coordinates
        for point_x, point_y in coordinates
        if x <= point_x < x + 91
    ]
    assert rows(count_pairs(cells, ["k"], 91)) == [
        (None, len(below_flags) * weight, sum(below_flags) * weight)
    ]


def test_count_pairs_uses_two_sorts_and_eight_window_expressions(spark):
    cells = create_dataframe(
        spark,
        "k string, x int, y int, probes int, points int",
        [("a", x, x, 1, 9) for x in range(200)],
    )
    plan = get_physical_plan(count_pairs(cells, ["k"], 91))
    assert plan.count("Sort [") == 2 and plan.count("windowspecdefinition") == 8
    assert rows(count_pairs(cells.limit(0), ["k"], 91)) == []


def test_as_of_join_matches_latest_version_at_or_before_each_row(spark):
    versions = create_dataframe(
        spark,
        "k string, t int, name string",
        [("a", None, "first"), ("a", 5, None), ("b", 5, "late")],
    )
    events = create_dataframe(
        spark, "k string, t int", [("a", 4), ("a", 5), ("b", 4), ("b", 5), ("c", 9)]
    )
    expected = [
        ("a", 4, "first"),
        ("a", 5, None),
        ("b", 4, None),
        ("b", 5, "late"),
        ("c", 9, None),
    ]
    assert rows(join_as_of(events, versions, ["k"], "t")) == expected


def test_forward_range_join_matches_later_rows_within_range(spark, timeline):
    left, right = (
        create_dataframe(spark, f"k string, {name} int", timeline)
        for name in ("start", "end")
    )
    expected = [
        (key, a, b)
        for key, a, _ in timeline
        for right_key, b, _ in timeline
        if key == right_key and 0 < b - a <= 5
    ]
    assert (
        rows(join_forward_range(left, right, ["k"], "start", "end", reach=5))
        == expected
    )


def test_salted_join_distributes_hot_key_and_preserves_all_matches(spark, timeline):
    left, right = (
        create_dataframe(spark, f"k string, {name} int", timeline)
        for name in ("a", "b")
    )
    joined_df = join_salted(left, right, ["k"], rows_per_salt=10)
    assert rows(joined_df) == [
        (key, a, b)
        for key, a, _ in timeline
        for right_key, b, _ in timeline
        if key == right_key
    ]
    assert (
        joined_df.filter("k = 'a'").select(F.spark_partition_id()).distinct().count()
        > 3
    )


def test_salted_join_handles_right_side_skew(spark):
    left = create_dataframe(spark, "k int", [(0,)])
    right = create_dataframe(
        spark, "k int, id int", [(0, value) for value in range(500)]
    )
    joined_df = join_salted(left, right, ["k"], rows_per_salt=10)
    assert rows(joined_df, "id") == [(value,) for value in range(500)]
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 3


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    large_df = session.range(1000)
    lookup_df = session.range(10)
    assert "Broadcast" in get_physical_plan(
        large_df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    )


def test_latest_per_key_preserves_nulls(spark):
    changes = create_dataframe(
        spark,
        "k int, t int, id int, v string",
        [(1, 2, 1, "b"), (1, 2, 3, None), (1, 1, 9, "a")] * 2,
    )
    assert rows(latest_per_key(changes, ["k"], ["t", "id"])) == [(1, 2, 3, None)]


@few_examples
@given(st.lists(st.integers(-4, 4), min_size=1, max_size=40))
def test_percentiles_use_nearest_rank(spark, values):
    percentiles = {"p50": 50, "p90": 90, "p100": 100}
    result = percentiles_by(
        create_dataframe(spark, "k int, v int", [(0, value) for value in values]),
        ["k"],
        "v",
        percentiles,
    )
    expected = [
        sorted(values)[ceil(len(values) * percentile / 100) - 1]
        for percentile in percentiles.values()
    ]
    assert rows(result) == [(0, len(values), *expected)]


@pytest.mark.parametrize(("low", "high", "bins"), [(-60, 180, 120), (0.0, 1.0, 10)])
def test_histogram_matches_numpy_at_bin_edges(spark, low, high, bins):
    edges = np.linspace(low, high, bins + 1)
    values = np.concatenate(
        [
            edges[::2],
            np.nextafter(edges, -np.inf)[::3],
            np.nextafter(edges, np.inf)[::5],
        ]
    )
    result = histogram(
        create_dataframe(spark, "v double", [(value,) for value in [*values, None]]),
        "v",
        low,
        high,
        bins,
    )
    assert rows(result, "bin", "count") == list(
        enumerate(np.histogram(values, bins, (low, high))[0])
    )


def test_column_profile_handles_empty_input_and_negative_zero(spark):
    schema = "code string, delay double"
    assert rows(column_profile(create_dataframe(spark, schema, []), ["code"])) == [
        ("code", 0, 0, 0, None, None)
    ]
    df = create_dataframe(spark, schema, [("a", 0.0), ("A", -0.0), (None, 2.0)])
    assert rows(column_profile(df, ["code", "delay"])) == [
        ("code", 1, 2, 1, None, None),
        ("delay", 0, 2, 2, 0, 2),
    ]


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
