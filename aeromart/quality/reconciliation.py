"""Source-to-target reconciliation of the stored star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.plans.facts import DELAYS, OTHER_VALUES, ROUTE, get_loaded_flights
from aeromart.plans.load import load_temporary_star
from aeromart.plans.star import MAIN_SOURCE, Star, read_star
from aeromart.sources.inputs import FlightInputs


def reconcile(star: Star, inputs: FlightInputs, source: str = MAIN_SOURCE) -> DataFrame:
    """Compare monthly row counts and checksums of the loadable input flights with those stored from ``source``.

    Surrogate keys are resolved back to codes and dates, and each side's row hashes are aggregated
    into a checksum. This detects an incorrect key or delay without a row-level join.
    Corrected months are expected to differ from their original source.
    """
    air_time = F.col("air_time").cast("float")
    row_hash = F.xxhash64(
        "line_no", "flight_date", "airline", *ROUTE, *DELAYS, air_time, *OTHER_VALUES
    )

    def aggregate_by_month(flights: DataFrame, prefix: str) -> DataFrame:
        return flights.groupBy("year", "month").agg(
            F.count("*").alias(f"{prefix}_flights"),
            F.bit_xor(row_hash).alias(f"{prefix}_checksum"),
        )

    stored = aggregate_by_month(
        star.flights().filter(F.col("source") == source), "stored"
    )
    joined = (
        aggregate_by_month(get_loaded_flights(inputs), "source")
        .join(stored, ["year", "month"], "full")
        .fillna(0)
    )
    is_match = F.struct("source_flights", "source_checksum") == F.struct(
        "stored_flights", "stored_checksum"
    )
    return joined.select(
        "year", "month", "source_flights", "stored_flights", is_match.alias("agrees")
    )


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and reconcile each month against the raw flights."""
    return reconcile(
        read_star(load_temporary_star(spark, data_dir)),
        FlightInputs.from_folder(spark, data_dir),
    )
