"""Migrate a legacy fact table to the current surrogate keys.

Surrogate keys are assigned in file order on each load, so ids are not comparable across star schemas.
Rows can only be matched by natural key, which may be ambiguous in a schema loaded without constraints.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.predicates import all_not_null, first_matching_condition
from aeromart.operators.joins import join_lookup
from aeromart.plans.dimensions import build_code_dimension
from aeromart.plans.facts import (
    CODE_KEYS,
    DELAYS,
    MEASURES,
    OTHER_VALUES,
    with_code_keys,
)
from aeromart.schema import D_AIRLINES, D_AIRPORTS, F_FLIGHTS, Table
from aeromart.sources.inputs import (
    AIRLINES,
    AIRPORTS,
    LEGACY_TABLES,
    read_input,
    read_legacy_star,
)
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse

# Maps each foreign key of the fact table to its natural key column.
NATURAL_KEY_COLUMNS = {
    "time_id": "flight_date",
    "airline_id": "airline",
    "origin_airport_id": "origin_airport",
    "destination_airport_id": "destination_airport",
}

_LEGACY_IDS = {name: f"legacy_{name}" for name in ("flight_id", *NATURAL_KEY_COLUMNS)}
_VALUE_COLUMNS = {
    name: LEGACY_TABLES[F_FLIGHTS].columns[name] for name in (*MEASURES, *OTHER_VALUES)
}

REKEYED_FLIGHTS = Table(
    "rekeyed_flights",
    {
        "legacy_flight_id": "bigint",
        "flight_date": "date",
        **dict.fromkeys(CODE_KEYS, "int"),
        **_VALUE_COLUMNS,
    },
)
QUARANTINED_LEGACY_FLIGHTS = Table(
    "unmoved_flights",
    {
        **dict.fromkeys(_LEGACY_IDS.values(), "bigint"),
        **_VALUE_COLUMNS,
        "reason": "string",
    },
)


def with_legacy_natural_keys(
    legacy: Mapping[Table, DataFrame], foreign_keys: Iterable[str] = NATURAL_KEY_COLUMNS
) -> DataFrame:
    """Deduplicate the legacy facts and add the natural key (date or code) for each of ``foreign_keys``.

    The natural key is null unless the matching dimension rows have exactly one distinct non-null value.
    """
    facts = legacy[F_FLIGHTS].distinct()
    for foreign_key in foreign_keys:
        dim = F_FLIGHTS.foreign_keys[foreign_key]
        min_key = F.min(dim.natural_key)
        max_key = F.max(dim.natural_key)
        lookup = (
            legacy[dim]
            .groupBy(dim.primary_key)
            .agg(F.when(min_key == max_key, min_key).alias("meaning"))
        )
        facts = join_lookup(
            facts,
            foreign_key,
            lookup,
            dim.primary_key,
            {NATURAL_KEY_COLUMNS[foreign_key]: "meaning"},
        )
    return facts


def rekey_legacy_facts(
    warehouse: Warehouse,
    legacy: Mapping[Table, DataFrame],
    d_airlines: DataFrame,
    d_airports: DataFrame,
) -> None:
    """Write the legacy facts with the given dimensions' keys, and quarantine unmatched rows with a reason."""
    keyed = with_code_keys(
        with_legacy_natural_keys(legacy).withColumnsRenamed(_LEGACY_IDS),
        d_airlines,
        d_airports,
    )
    reject_rules = {
        f"unresolved_{key}": F.isnull(natural_key)
        for key, natural_key in NATURAL_KEY_COLUMNS.items()
    }
    reject_rules |= {
        f"unlisted_{NATURAL_KEY_COLUMNS[key]}": F.isnull(key) for key in CODE_KEYS
    }
    validated = materialize(
        keyed.withColumn("reason", first_matching_condition(reject_rules))
    )
    warehouse.overwrite(REKEYED_FLIGHTS, validated.filter(F.isnull("reason")))
    warehouse.overwrite(
        QUARANTINED_LEGACY_FLIGHTS, validated.filter(all_not_null("reason"))
    )


def legacy_fact_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the legacy facts against the current airlines and airports, and return the migrated rows."""
    warehouse = Warehouse.temporary(spark)
    d_airlines = build_code_dimension(read_input(spark, data_dir, AIRLINES), D_AIRLINES)
    d_airports = build_code_dimension(read_input(spark, data_dir, AIRPORTS), D_AIRPORTS)
    rekey_legacy_facts(
        warehouse, read_legacy_star(spark, data_dir), d_airlines, d_airports
    )
    return warehouse.read(REKEYED_FLIGHTS).select(
        "legacy_flight_id", "flight_date", *CODE_KEYS, *DELAYS
    )
