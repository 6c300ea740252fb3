"""Data profiles of the raw flights, computed before any cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.operators.keys import add_global_row_number
from aeromart.operators.profiles import column_profile, histogram, value_counts
from aeromart.schema import Table
from aeromart.sources.inputs import FLIGHTS, REQUIRED_COLUMNS, read_input
from aeromart.sources.warehouse import Warehouse

# Range (in minutes) and bin count of the arrival delay histogram.
HISTOGRAM_RANGE = (-60, 180)
HISTOGRAM_BINS = 120

AIRLINE_PROFILE = Table(
    "profile_airlines", {"airline": "string", "flights": "bigint", "place": "int"}
)
DELAY_PROFILE = Table(
    "profile_arrival_delay",
    {"bin": "int", "bin_start": "int", "bin_end": "int", "count": "bigint"},
)


def airline_frequencies(flights: DataFrame) -> DataFrame:
    """Count rows per raw airline code, including unknown codes, most frequent first."""
    counts = value_counts(flights, "airline").withColumnRenamed("count", "flights")
    # A raw column has unbounded cardinality: in a file with shifted fields, every row may have a distinct value.
    ranked = add_global_row_number(counts, [F.desc("flights"), "airline"], "place")
    return ranked.withColumn("place", F.col("place").cast("int")).orderBy("place")


def delay_histogram(flights: DataFrame) -> DataFrame:
    """Build a histogram of untruncated arrival delays, in two-minute bins from -60 to 180 minutes."""
    bins = histogram(flights, "arrival_delay", *HISTOGRAM_RANGE, HISTOGRAM_BINS)
    return bins.withColumns(
        {edge: F.col(edge).cast("int") for edge in ("bin_start", "bin_end")}
    )


def store_profiles(warehouse: Warehouse, flights: DataFrame) -> None:
    """Overwrite the airline and arrival delay profile tables, as the full job does."""
    warehouse.overwrite(AIRLINE_PROFILE, airline_frequencies(flights))
    warehouse.overwrite(DELAY_PROFILE, delay_histogram(flights))


def flights_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records per airline code, most frequent first."""
    return airline_frequencies(read_input(spark, data_dir, FLIGHTS))


def arrival_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of raw arrival delays, which always has 120 bins."""
    return delay_histogram(read_input(spark, data_dir, FLIGHTS))


def flights_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and ranges for the twelve columns required by the load."""
    return column_profile(read_input(spark, data_dir, FLIGHTS), list(REQUIRED_COLUMNS))
