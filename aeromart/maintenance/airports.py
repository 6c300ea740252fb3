"""Apply manually entered airport changes to the current dimension (SCD Type 1) and its history (SCD Type 2).

Each change contains the full new airport record. It is valid if it satisfies the dimension's column
constraints; invalid changes are not applied. When two changes have the same effective time, the one
with the higher id takes precedence.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions.predicates import all_not_null, first_matching_condition
from aeromart.functions.text import collate_case_accent_insensitive
from aeromart.operators.aggregates import latest_per_key
from aeromart.operators.constraints import row_violation_conditions
from aeromart.operators.frames import union_all
from aeromart.operators.keys import add_dimension_key
from aeromart.plans.dimensions import build_code_dimension, max_key_subquery
from aeromart.schema import D_AIRPORTS, Table
from aeromart.sources.inputs import AIRPORT_CHANGES, AIRPORTS, read_input
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse

PRECEDENCE_COLUMNS = ("changed_at", "change_id")
COORDINATE_LIMIT = 1000
_CHANGED_RECORD = replace(D_AIRPORTS, required=("iata_code", "airport"))

# A change to any of these attributes creates a new version in the history.
TRACKED_COLUMNS = ("airport", "city", "state")

ACCEPTED_CHANGES = replace(AIRPORT_CHANGES, name="accepted_airport_changes")
REJECTED_CHANGES = Table(
    "rejected_airport_changes", {**AIRPORT_CHANGES.columns, "reason": "string"}
)
AIRPORT_HISTORY = Table(
    "airport_history",
    {
        "iata_code": "string",
        "version": "int",
        **dict.fromkeys(TRACKED_COLUMNS, "string"),
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
    },
)


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that are valid for tables that do not store coordinates.

    Coordinates are checked without rounding, so a value just below 1000 passes even if rounding would overflow.
    """
    coordinate_checks = {
        f"oversized_{name}": F.abs(name) >= COORDINATE_LIMIT
        for name in ("latitude", "longitude")
    }
    return changes.filter(
        F.isnull(
            first_matching_condition(
                row_violation_conditions(_CHANGED_RECORD) | coordinate_checks
            )
        )
    )


def upsert_airports(
    warehouse: Warehouse, changes: DataFrame, one_spelling: bool = True
) -> None:
    """Upsert the latest valid record for each IATA code, and quarantine invalid changes with a reason.

    Existing codes keep their surrogate keys, and new ones get the next available keys in code order. The
    dimension's unique key is case- and accent-insensitive, so ``one_spelling`` accepts only the stored
    spelling of a code, or the earliest spelling of a new one. Accepted changes are logged, so replayed or
    late-arriving changes never overwrite newer ones, and an interrupted run is safe to retry.
    """
    warehouse.create(D_AIRPORTS, ACCEPTED_CHANGES, REJECTED_CHANGES)
    existing = warehouse.read(D_AIRPORTS)
    checked_changes = changes.withColumn(
        "reason", first_matching_condition(row_violation_conditions(_CHANGED_RECORD))
    )
    if one_spelling:
        checked_changes = materialize(_reject_code_variants(checked_changes, existing))
    _add_to_log(
        warehouse, REJECTED_CHANGES, checked_changes.filter(all_not_null("reason"))
    )
    _add_to_log(warehouse, ACCEPTED_CHANGES, checked_changes.filter(F.isnull("reason")))
    latest = latest_per_key(
        warehouse.read(ACCEPTED_CHANGES), ["iata_code"], PRECEDENCE_COLUMNS
    )
    unchanged = existing.join(latest, "iata_code", "left_anti")
    updated = latest.join(existing.select("iata_code", "airport_id"), "iata_code")
    new_codes = latest.join(existing, "iata_code", "left_anti")
    inserted = add_dimension_key(
        new_codes, ["iata_code"], "airport_id", max_key_subquery(existing, D_AIRPORTS)
    )
    warehouse.rewrite(
        D_AIRPORTS,
        union_all(map(D_AIRPORTS.conform, (unchanged, updated, inserted))).coalesce(1),
    )


def build_airport_versions(airports: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each airport's name, city and state.

    Codes are matched exactly. The first version of an airport in ``airports`` has a null ``valid_from``.
    ``valid_to`` is exclusive, and null for the current version.
    """
    deduplicated_changes = latest_per_key(
        filter_valid_changes(changes), ["iata_code", "changed_at"], ["change_id"]
    )
    records = airports.unionByName(
        deduplicated_changes, allowMissingColumns=True
    ).withColumnRenamed("changed_at", "valid_from")
    window = Window.partitionBy("iata_code").orderBy(F.asc_nulls_first("valid_from"))
    attributes = F.struct(*TRACKED_COLUMNS)
    versions = records.withColumn(
        "opens", ~attributes.eqNullSafe(F.lag(attributes).over(window))
    ).filter("opens")
    scd_columns = {
        "version": F.row_number().over(window),
        "valid_to": F.lead("valid_from").over(window),
    }
    return AIRPORT_HISTORY.conform(
        versions.withColumns(scd_columns).withColumn("is_current", F.isnull("valid_to"))
    )


def store_airport_history(
    warehouse: Warehouse, airports: DataFrame, changes: DataFrame
) -> DataFrame:
    """Rebuild the history table with :func:`build_airport_versions` from the original list and all changes to date."""
    warehouse.overwrite(AIRPORT_HISTORY, build_airport_versions(airports, changes))
    return warehouse.read(AIRPORT_HISTORY)


def airport_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the airport changes into a stored dimension, and label each row inserted, updated or unchanged."""
    warehouse = Warehouse.temporary(spark)
    before = D_AIRPORTS.conform(
        build_code_dimension(read_input(spark, data_dir, AIRPORTS), D_AIRPORTS)
    )
    warehouse.append(D_AIRPORTS, before)
    upsert_airports(warehouse, read_input(spark, data_dir, AIRPORT_CHANGES))
    record = F.struct(*D_AIRPORTS.columns)
    joined = warehouse.read(D_AIRPORTS).join(
        before.select("airport_id", record.alias("was")), "airport_id", "left"
    )
    status = (
        F.when(F.isnull("was"), "inserted")
        .when(record == F.col("was"), "unchanged")
        .otherwise("updated")
    )
    return joined.select(*D_AIRPORTS.columns, status.alias("status"))


def airport_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of each airport's name, city and state."""
    airports = read_input(spark, data_dir, AIRPORTS)
    changes = read_input(spark, data_dir, AIRPORT_CHANGES)
    return store_airport_history(Warehouse.temporary(spark), airports, changes)


def _reject_code_variants(checked_changes: DataFrame, existing: DataFrame) -> DataFrame:
    collated_code = collate_case_accent_insensitive("iata_code")
    # Existing codes take precedence because their changed_at is null, and nulls sort first.
    variants = existing.select("iata_code").unionByName(
        checked_changes.filter(F.isnull("reason")), allowMissingColumns=True
    )
    canonical_codes = variants.groupBy(collated_code.alias("code")).agg(
        F.min_by("iata_code", F.struct(*PRECEDENCE_COLUMNS)).alias("iata_code")
    )
    flagged = checked_changes.join(
        canonical_codes.select("iata_code", F.lit(True).alias("valid")),
        "iata_code",
        "left",
    )
    return flagged.withColumn(
        "reason", F.coalesce("reason", F.when(F.isnull("valid"), "repeated_iata_code"))
    )


def _add_to_log(warehouse: Warehouse, log_table: Table, changes: DataFrame) -> None:
    warehouse.append(
        log_table, log_table.conform(changes).subtract(warehouse.read(log_table))
    )
