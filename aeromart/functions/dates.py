"""Dates and clock times. No result depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = MINUTES_PER_DAY * MICROS_PER_MINUTE

# Days of the week in the order of their numbers, from Monday 0, and the two that are the weekend.
WEEKDAY_NAMES = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
WEEKEND_DAYS = (5, 6)


def try_make_date(year: str, month: str, day: str) -> Column:
    """The date that three columns form; null unless that Gregorian day exists in the years 1 to 9999."""
    month_exists = F.expr(f"`{year}` BETWEEN 1 AND 9999 AND `{month}` BETWEEN 1 AND 12")
    month_length = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    # Most days need no look at the calendar.
    day_exists = F.when(F.col(day) <= 28, F.col(day) >= 1).otherwise(
        F.col(day) <= month_length
    )
    return F.when(F.when(month_exists, day_exists), F.make_date(year, month, day))


def is_weekend(date: Column | str) -> Column:
    """Whether the date is a Saturday or a Sunday."""
    return F.weekday(date).isin(*WEEKEND_DAYS)


def day_type(weekend: Column) -> Column:
    """The label under which reports show the weekend flag."""
    return F.when(weekend, "Weekend").otherwise("Weekday")


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """The descriptive columns of a date dimension, by name."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_week": F.weekday(date),
        "is_weekend": is_weekend(date),
    }


def hhmm_to_hour(hhmm: Column) -> Column:
    """The hour of a clock time written as the number HHMM (835 is 08:35)."""
    return (hhmm / 100).cast("int")


def hhmm_to_minutes(hhmm: Column) -> Column:
    """The minutes from midnight to a clock time written as the number HHMM."""
    return hhmm_to_hour(hhmm) * 60 + hhmm % 100


def date_to_epoch_minutes(date: Column | str) -> Column:
    """The minutes from the start of 1970 to the start of the date."""
    return F.unix_date(date).cast("bigint") * MINUTES_PER_DAY


def utc_date(instant: Column | str) -> Column:
    """The date of an instant on the UTC clock."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / (MINUTES_PER_DAY * 60)).cast("int")
    )


def ceil_to_utc_date(instant: Column | str) -> Column:
    """The first UTC date that starts at or after the instant."""
    after_midnight = F.unix_micros(instant) % MICROS_PER_DAY != 0
    return F.date_add(utc_date(instant), after_midnight.cast("int"))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """The seconds from one instant to another, truncated toward zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(MICROS_PER_SECOND)
    )
