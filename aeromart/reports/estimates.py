"""Reports built from small mergeable summaries, each with a documented error bound."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.delays import PERCENTILES
from aeromart.functions.predicates import all_not_null
from aeromart.operators.aggregates import percentiles_by
from aeromart.plans.facts import ROUTE, read_loaded_flights
from aeromart.schema import Table
from aeromart.sources.inputs import FLIGHTS, read_input
from aeromart.sources.warehouse import Warehouse

# 2 ** 14 registers give a standard error of 0.8%, so estimates are within 5% with very high probability.
SKETCH_BITS = 14

AIRCRAFT_SKETCHES = Table(
    "aircraft_sketches",
    {
        "origin_airport": "string",
        "year_month": "string",
        "flights": "bigint",
        "sketch": "binary",
    },
)


def compute_delay_quantiles(loaded: DataFrame) -> DataFrame:
    """Compute departure delay quantiles per origin and month.

    Delays are whole minutes, so a count per minute is a mergeable summary about as small as a
    quantile sketch, and faster to build. Its rank error is zero.
    """
    group_cols = ["origin_airport", "year", "month"]
    return percentiles_by(loaded, group_cols, "departure_delay", PERCENTILES).select(
        *group_cols, F.col("count").alias("flights"), *PERCENTILES
    )


def store_aircraft_sketches(warehouse: Warehouse, loaded: DataFrame) -> None:
    """Append one HyperLogLog sketch of tail numbers per origin and month.

    Sketches merge without double-counting aircraft, so later batches can be appended incrementally.
    """
    # Hash first so that empty strings, which the sketch would otherwise skip, are counted.
    sketch = F.hll_sketch_agg(F.xxhash64("tail_number"), SKETCH_BITS).alias("sketch")
    grouped = loaded.filter(all_not_null("tail_number")).groupBy(
        "origin_airport", "year", "month"
    )
    sketches = grouped.agg(F.count("*").alias("flights"), sketch)
    year_month = F.format_string("%04d-%02d", "year", "month")
    warehouse.append(AIRCRAFT_SKETCHES, sketches.withColumn("year_month", year_month))


def estimate_distinct_aircraft(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct aircraft from the stored sketches, cubed by origin and month. Null keys mark totals."""
    aircraft_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft")
    sketches = warehouse.read(AIRCRAFT_SKETCHES)
    return sketches.cube("origin_airport", "year_month").agg(
        F.sum("flights").alias("flights"), aircraft_count
    )


def find_frequent_routes(flights: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes, by raw code, that account for at least ``min_share`` of rows with both airports non-null.

    Each task partially aggregates to one count per route, which costs no more than maintaining a sketch.
    ``estimated_flights`` is therefore exact.
    """
    counts = (
        flights.filter(all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("estimated_flights"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_flights")).scalar()
    )
    return with_total.filter(
        F.col("estimated_flights") >= F.col("total_rows") * min_share
    )


def approx_airport_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail departure delays for every airport and month."""
    return compute_delay_quantiles(read_loaded_flights(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft per airport from stored monthly sketches."""
    warehouse = Warehouse.temporary(spark)
    store_aircraft_sketches(warehouse, read_loaded_flights(spark, data_dir))
    return estimate_distinct_aircraft(warehouse)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes in the raw flights, including those with unknown codes."""
    return find_frequent_routes(read_input(spark, data_dir, FLIGHTS))
