"""Numeric expressions for exact arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MEAN_DECIMALS = 4


def rounded_mean(total: Column, count: Column) -> Column:
    """Divide an integer total by a count, rounding half away from zero to four decimal places.

    Uses decimal division because floating-point error can round ties in the wrong direction.
    """
    return F.round(
        total.cast("decimal(19,0)") / count.cast("decimal(19,0)"), MEAN_DECIMALS
    ).cast("double")


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of ``step``."""
    bigint_value = value.cast("bigint")
    return bigint_value - F.pmod(bigint_value, F.lit(step))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
