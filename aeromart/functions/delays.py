"""The late-flight threshold and the delay percentiles used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LATE_MINUTES = 15

# Median and tail percentiles shown in reports, keyed by output column name.
PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def is_late(delay_col: str) -> Column:
    """Return whether a delay is at least the industry-standard threshold of 15 minutes."""
    return F.col(delay_col) >= LATE_MINUTES
