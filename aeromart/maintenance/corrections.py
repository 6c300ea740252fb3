"""Merge late-arriving corrections into the fact table.

A correction either deletes a source line or replaces it in full, so it can change a flight's date or
airline, or add it to or remove it from the fact table. For each line, the most recently received
correction takes precedence, with ties broken by the highest id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.predicates import all_not_null
from aeromart.operators.aggregates import latest_per_key
from aeromart.plans.dimensions import extend_time_dimension
from aeromart.plans.facts import DELAYS, ROUTE, filter_loadable
from aeromart.plans.load import load_temporary_star
from aeromart.plans.star import (
    CORRECTION,
    MAIN_SOURCE,
    PARKED_FLIGHTS,
    StarTransaction,
    to_stored_facts,
    read_star,
    with_lineage,
    with_stored_keys,
)
from aeromart.schema import STORED_FLIGHTS, Table
from aeromart.sources.inputs import FLIGHT_CORRECTIONS, read_input
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse, collect_partition_names

PRECEDENCE_COLUMNS = ("received_at", "correction_id")

MERGED_CORRECTIONS = Table(
    "merged_corrections",
    {"source": "string", **FLIGHT_CORRECTIONS.columns, "write_no": "bigint"},
)

# Columns that a correction overwrites. Columns added later by schema evolution are preserved on update.
_CORRECTED_COLUMNS = STORED_FLIGHTS.columns.keys() - {
    "flight_id",
    "line_no",
    "year",
    "month",
}


def get_latest_unapplied_corrections(
    corrections: DataFrame, applied: DataFrame
) -> DataFrame:
    """Return the latest correction for each line, unless it or a newer one is already in ``applied``."""
    latest = latest_per_key(corrections, ["line_no"], PRECEDENCE_COLUMNS)
    applied_versions = applied.select(
        F.col("line_no").alias("_line_no"),
        F.struct(*PRECEDENCE_COLUMNS).alias("_precedence"),
    )
    is_stale = (F.col("line_no") == F.col("_line_no")) & (
        F.struct(*PRECEDENCE_COLUMNS) <= F.col("_precedence")
    )
    return latest.join(applied_versions, is_stale, "left_anti")


def get_correction_upserts(corrections: DataFrame) -> DataFrame:
    """Return the non-delete corrections, which can be processed like raw flights."""
    return corrections.filter(F.col("change_kind") != "delete")


def merge_corrections(
    warehouse: Warehouse, corrections: DataFrame, source: str = MAIN_SOURCE
) -> None:
    """Apply corrections to the lines of ``source`` as updates, inserts and deletes.

    Updated rows keep their ``flight_id``, and inserted rows get the next available ids in line order.
    Only the affected month partitions are rewritten. Corrections that were already merged, or are
    older than a merged one, are ignored. Parked orphan rows are corrected too, so that a later
    backfill cannot restore stale data.
    """
    txn = StarTransaction(warehouse, CORRECTION, MERGED_CORRECTIONS)
    source_filter = F.col("source") == source
    warehouse.create(MERGED_CORRECTIONS)
    pending = get_latest_unapplied_corrections(
        corrections, warehouse.read(MERGED_CORRECTIONS).filter(source_filter)
    )
    pending = materialize(pending.withColumn("source", F.lit(source)))
    first_line, last_line = pending.agg(F.min("line_no"), F.max("line_no")).first()
    if first_line is None:
        return
    stored = warehouse.read(STORED_FLIGHTS).filter(
        source_filter & F.col("line_no").between(first_line, last_line)
    )
    stale_facts = materialize(
        stored.drop(*_CORRECTED_COLUMNS).join(pending, "line_no", "left_semi")
    )
    keyed = with_lineage(
        with_stored_keys(warehouse, get_correction_upserts(pending)),
        source,
        corrected=True,
    )
    loadable = filter_loadable(keyed.filter(all_not_null("flight_date")))
    upserts = materialize(
        loadable.join(stale_facts.select("line_no", "flight_id"), "line_no", "left")
    )
    txn.begin()
    extend_time_dimension(warehouse, keyed)
    _replace_facts(txn, stale_facts, upserts)
    if warehouse.exists(PARKED_FLIGHTS):
        warehouse.create(PARKED_FLIGHTS)
        unchanged_orphans = warehouse.read(PARKED_FLIGHTS).join(
            pending, ["source", "line_no"], "left_anti"
        )
        warehouse.rewrite(PARKED_FLIGHTS, unchanged_orphans)
        txn.park_orphans(keyed)
    warehouse.append(MERGED_CORRECTIONS, txn.stamp(pending))
    txn.finish()


def fact_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, merge the corrections, and return the fact rows with their codes and dates."""
    warehouse = load_temporary_star(spark, data_dir)
    merge_corrections(warehouse, read_input(spark, data_dir, FLIGHT_CORRECTIONS))
    flights = read_star(warehouse).flights()
    return flights.select(
        "flight_id", "line_no", "flight_date", "airline", *ROUTE, *DELAYS, "corrected"
    )


def _replace_facts(
    txn: StarTransaction, stale_facts: DataFrame, upserts: DataFrame
) -> None:
    warehouse = txn.warehouse
    inserts = upserts.filter(F.isnull("flight_id"))
    upserts_with_ids = upserts.filter(all_not_null("flight_id")).unionByName(
        txn.with_new_flight_ids(inserts)
    )
    preserved_values = stale_facts.drop("line_no", "year", "month")
    new_facts = to_stored_facts(warehouse, txn.stamp(upserts_with_ids)).join(
        preserved_values, "flight_id", "left"
    )
    partitions = collect_partition_names(
        STORED_FLIGHTS, stale_facts.unionByName(upserts, allowMissingColumns=True)
    )
    unchanged_facts = warehouse.read(STORED_FLIGHTS, partitions).join(
        stale_facts, "flight_id", "left_anti"
    )
    warehouse.rewrite(
        STORED_FLIGHTS, unchanged_facts.unionByName(new_facts), partitions
    )
    txn.progress.last_flight_id += inserts.count()
