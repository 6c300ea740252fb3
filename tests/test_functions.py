import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from aeromart.functions.dates import (
    calendar_attributes,
    ceil_to_utc_date,
    try_make_date,
    utc_date,
    whole_seconds_between,
)
from aeromart.functions.geo import EARTH_RADIUS_MILES, great_circle_miles
from aeromart.functions.numbers import floor_to_multiple, rounded_mean
from aeromart.functions.text import parse_number, split_csv_fields
from tests.support import create_dataframe


def evaluate_expression(spark, schema, cases, expression):
    """Evaluate a column expression and return a dict mapping each input case to its result."""
    input_df = create_dataframe(
        spark, schema, [case if isinstance(case, tuple) else (case,) for case in cases]
    )
    return dict(zip(cases, (row[0] for row in input_df.select(expression).collect())))


def test_try_make_date_accepts_only_valid_gregorian_dates(spark):
    expected = {
        (2016, 2, 29): date(2016, 2, 29),
        (2000, 2, 29): date(2000, 2, 29),
        (9999, 12, 31): date(9999, 12, 31),
        **dict.fromkeys(
            [
                (1900, 2, 29),
                (2015, 4, 31),
                (2015, 13, 1),
                (0, 1, 1),
                (10000, 1, 1),
                (2015, None, 1),
            ]
        ),
    }
    assert (
        evaluate_expression(
            spark, "y int, m int, d int", expected, try_make_date("y", "m", "d")
        )
        == expected
    )


def test_weeks_start_on_monday(spark):
    attributes = calendar_attributes("day")
    expected = {
        date(2015, 1, 2): (4, False),
        date(2015, 1, 4): (6, True),
        date(2015, 1, 5): (0, False),
    }
    weekday = F.struct(attributes["day_of_week"], attributes["is_weekend"])
    assert evaluate_expression(spark, "day date", expected, weekday) == expected


def test_utc_date_conversion_ignores_session_time_zone(spark):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    timestamp = F.timestamp_micros("micros")
    expected = {
        -1: (date(1969, 12, 31), date(1970, 1, 1)),
        0: (date(1970, 1, 1), date(1970, 1, 1)),
        1: (date(1970, 1, 1), date(1970, 1, 2)),
    }
    dates = F.struct(utc_date(timestamp), ceil_to_utc_date(timestamp))
    assert (
        evaluate_expression(non_utc_session, "micros bigint", expected, dates)
        == expected
    )


def test_seconds_truncate_toward_zero(spark):
    noon = datetime(2016, 2, 1, 12)
    later = datetime(2016, 2, 1, 12, 0, 1, 900_000)
    expected = {(noon, later): 1, (later, noon): -1, (None, noon): None}
    assert (
        evaluate_expression(
            spark, "a timestamp, b timestamp", expected, whole_seconds_between("a", "b")
        )
        == expected
    )


def test_rounded_mean_rounds_half_away_from_zero(spark):
    expected = {
        (1, 32): 0.0313,
        (-1, 32): -0.0313,
        (-20, 3): -6.6667,
        (20_029, 20_000): 1.0015,
        (2**62, 2**61): 2.0,
    }
    assert (
        evaluate_expression(
            spark,
            "total bigint, n bigint",
            expected,
            rounded_mean(F.col("total"), F.col("n")),
        )
        == expected
    )


def test_floor_to_multiple_rounds_toward_negative_infinity(spark):
    expected = {249: 0, 250: 250, -1: -250, -(2**31): -2_147_483_750}
    assert (
        evaluate_expression(
            spark, "n int", expected, floor_to_multiple(F.col("n"), 250)
        )
        == expected
    )


def test_great_circle_distance_handles_date_line_and_antipodes(spark):
    miles_per_degree = math.pi * EARTH_RADIUS_MILES / 180
    expected = {
        (0, 179.5, 0, -179.5): miles_per_degree,
        (12, 10, -12, -170): 180 * miles_per_degree,
        (5, 5, 5, 5): 0,
        (None, 0, 0, 0): None,
    }
    miles = great_circle_miles(*map(F.col, "abcd"))
    assert evaluate_expression(
        spark, "a double, b double, c double, d double", expected, miles
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("double", {" -2.5 ": -2.5, "1e2": 100.0, "+.5": 0.5, "7.": 7.0}),
        ("double", dict.fromkeys(["Infinity", "inf", "NaN", "1e400", "0x1p3", "5d"])),
        ("double", dict.fromkeys(["1 2", "1e", "-", " ", "\t1", None])),
        (
            "int",
            {"11.0": 11, "-2.7": -2, "2147483647.9": 2**31 - 1, "2147483648": None},
        ),
        ("tinyint", {"127.9": 127, "-128.9": -128, "128": None}),
    ],
)
def test_parse_number_accepts_only_finite_decimals_within_type_range(
    spark, kind, expected
):
    assert (
        evaluate_expression(
            spark, "text string", expected, parse_number(F.col("text"), kind)
        )
        == expected
    )


def test_split_csv_fields_handles_quoted_and_long_fields(spark):
    expected = {
        "a,, b ,": ["a", "", " b ", ""],
        '"x, ""y""",,"",z': ['x, "y"', "", "", "z"],
        '"' + '"",' * 50_000 + '",end': ['",' * 50_000, "end"],
    }
    assert (
        evaluate_expression(
            spark, "line string", expected, split_csv_fields(F.col("line"))
        )
        == expected
    )
