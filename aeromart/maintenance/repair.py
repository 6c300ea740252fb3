"""Recover flights that have five-digit numeric airport codes instead of IATA codes.

A flight number serves the same route on other days, where it is recorded with IATA codes. Each
occurrence of a numeric code therefore counts as a vote for every known IATA code that appears with
the same airline, flight number and role (origin or destination).
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions.numbers import coalesce_zero
from aeromart.operators.joins import semi_join_lookup, join_lookup
from aeromart.plans.facts import ROUTE, is_loadable, build_keyed_flights
from aeromart.plans.load import LoadOptions, LoadReport, load_star
from aeromart.plans.star import read_star
from aeromart.schema import Table
from aeromart.sources.inputs import AIRPORTS, FLIGHTS, FlightInputs, read_input
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse

NUMERIC_CODE_PATTERN = r"\A[0-9]{5}\z"

AIRPORT_CROSSWALK = Table(
    "airport_crosswalk",
    {
        "numeric_code": "string",
        "iata_code": "string",
        "occurrences": "bigint",
        "votes": "bigint",
        "runner_up_votes": "bigint",
    },
)


def infer_crosswalk(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Map each numeric code to the known IATA code with the most votes, or to null on a tie or no votes.

    Rows are pre-aggregated by airline, flight number, role and code, so the cost of the join
    does not depend on how often a flight number occurs.
    """
    join_keys = ["airline", "flight_number", "role"]
    unpivoted = flights.unpivot(
        ["airline", "flight_number"], list(ROUTE), "role", "code"
    )
    code_counts = materialize(unpivoted.groupBy(*join_keys, "code").count())
    numeric_codes = code_counts.filter(
        F.col("code").rlike(NUMERIC_CODE_PATTERN)
    ).withColumnRenamed("code", "numeric_code")
    candidates = semi_join_lookup(code_counts, "code", airports, "iata_code").select(
        *join_keys, "code"
    )
    votes = (
        numeric_codes.join(candidates, join_keys)
        .groupBy("numeric_code", "code")
        .agg(F.sum("count").alias("votes"))
    )
    rank_window = Window.partitionBy("numeric_code").orderBy(F.desc("votes"), "code")
    rank_columns = {
        "place": F.row_number().over(rank_window),
        "runner_up_votes": F.lead("votes").over(rank_window),
    }
    top_candidates = votes.withColumns(rank_columns).filter(F.col("place") == 1)
    totals = numeric_codes.groupBy("numeric_code").agg(
        F.sum("count").alias("occurrences")
    )
    results = totals.join(top_candidates, "numeric_code", "left").fillna(
        0, ["votes", "runner_up_votes"]
    )
    resolved_code = F.when(F.col("votes") > F.col("runner_up_votes"), F.col("code"))
    return AIRPORT_CROSSWALK.conform(results.withColumn("iata_code", resolved_code))


def repair_airports(flights: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Replace numeric airport codes in raw flights with IATA codes where the crosswalk has a match."""
    # Safe to broadcast: five-digit codes limit the crosswalk to 100,000 small rows.
    mapping = F.broadcast(crosswalk)
    for role in ROUTE:
        flights = join_lookup(
            flights, role, mapping, "numeric_code", {"_repaired": "iata_code"}
        )
        flights = flights.withColumn(role, F.coalesce("_repaired", role)).drop(
            "_repaired"
        )
    return flights


def load_repaired_star(
    warehouse: Warehouse, inputs: FlightInputs, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Repair numeric airport codes, run ``load_star``, and write the crosswalk to the same warehouse."""
    crosswalk = materialize(infer_crosswalk(inputs.flights, inputs.airports))
    report = load_star(
        warehouse,
        replace(inputs, flights=repair_airports(inputs.flights, crosswalk)),
        options,
    )
    warehouse.overwrite(AIRPORT_CROSSWALK, crosswalk)
    return report


def numeric_airport_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the IATA code for each five-digit numeric airport code."""
    return infer_crosswalk(
        read_input(spark, data_dir, FLIGHTS), read_input(spark, data_dir, AIRPORTS)
    )


def orphan_flight_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema with repaired airport codes, and compare monthly row counts with a standard load."""
    warehouse = Warehouse.temporary(spark)
    inputs = FlightInputs.from_folder(spark, data_dir)
    load_repaired_star(warehouse, inputs)
    month_keys = ["year", "month"]
    before = (
        build_keyed_flights(inputs)
        .groupBy(*month_keys)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_loadable()).alias("loaded_before"),
        )
    )
    after = (
        read_star(warehouse)
        .facts.groupBy(*month_keys)
        .agg(
            F.count("*").alias("loaded_after"),
            F.avg("arrival_delay").alias("average_arrival_delay"),
        )
    )
    return before.join(after, month_keys, "left").withColumn(
        "loaded_after", coalesce_zero("loaded_after")
    )
