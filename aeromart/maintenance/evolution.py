"""Schema evolution: add an aircraft dimension and timetable columns without changing existing keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.predicates import all_not_null, any_of
from aeromart.operators.joins import left_join_in_ranges, join_lookup
from aeromart.operators.keys import add_row_number_by_position
from aeromart.plans.load import load_temporary_star
from aeromart.plans.star import EXTENSION, MAIN_SOURCE, StarTransaction, read_star
from aeromart.schema import STORED_FLIGHTS, Table
from aeromart.sources.inputs import FLIGHTS, read_input
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse, collect_partition_names

D_AIRCRAFT = Table(
    "d_aircraft",
    {"aircraft_id": "int", "tail_number": "string"},
    primary_key="aircraft_id",
)

TIMETABLE_COLUMNS = ("flight_number", "scheduled_departure", "scheduled_time")
ADDED_COLUMNS = dict.fromkeys(("aircraft_id", *TIMETABLE_COLUMNS), "int")


def extend_star(
    warehouse: Warehouse, flights: DataFrame, source: str = MAIN_SOURCE
) -> None:
    """Backfill the aircraft and timetable columns of the fact rows loaded from the raw ``flights``.

    Tail numbers are matched exactly, and new ones get the next surrogate keys in order of first appearance.
    The first run rewrites every month partition that contains rows from ``source``. Later runs rewrite
    only partitions with missing or outdated values, so the operation is idempotent.
    Rows loaded afterwards have nulls in these columns until this is run for their source.
    """
    txn = StarTransaction(warehouse, EXTENSION)
    txn.begin()
    _add_aircraft(warehouse, flights)
    was_extended = ADDED_COLUMNS.keys() <= set(warehouse.read(STORED_FLIGHTS).columns)
    warehouse.add_columns(STORED_FLIGHTS, ADDED_COLUMNS)
    keyed = join_lookup(
        flights,
        "tail_number",
        warehouse.read(D_AIRCRAFT),
        "tail_number",
        {"aircraft_id": "aircraft_id"},
    )
    aliases = {name: f"given_{name}" for name in ADDED_COLUMNS}
    updates = keyed.select(
        F.lit(source).alias("source"),
        "line_no",
        F.lit(True).alias("is_given"),
        *ADDED_COLUMNS,
    )
    updates = updates.withColumnsRenamed(aliases)
    stale_facts = warehouse.read(STORED_FLIGHTS).filter(F.col("source") == source)
    if was_extended:
        has_changed = any_of(
            ~F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
        )
        stale_facts = stale_facts.join(updates, ["line_no", "source"]).filter(
            has_changed
        )
    if partitions := collect_partition_names(STORED_FLIGHTS, stale_facts):
        facts = left_join_in_ranges(
            warehouse.read(STORED_FLIGHTS, partitions), updates, "line_no", "source"
        )
        values = {
            name: F.when(F.col("is_given"), F.col(alias)).otherwise(F.col(name))
            for name, alias in aliases.items()
        }
        backfilled = facts.withColumns(values).sortWithinPartitions(
            "year", "month", "flight_id"
        )
        warehouse.rewrite(STORED_FLIGHTS, backfilled, partitions, keep_files=True)
    txn.finish()


def star_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, add the aircraft and timetable columns, and return the backfilled fact rows."""
    warehouse = load_temporary_star(spark, data_dir)
    extend_star(warehouse, read_input(spark, data_dir, FLIGHTS))
    star = read_star(warehouse)
    facts = join_lookup(
        star.facts, "time_id", star.time, "time_id", {"flight_date": "date"}
    )
    facts = join_lookup(
        facts,
        "aircraft_id",
        warehouse.read(D_AIRCRAFT),
        "aircraft_id",
        {"tail_number": "tail_number"},
    )
    return facts.select(
        "flight_id",
        "flight_date",
        "arrival_delay",
        "aircraft_id",
        "tail_number",
        *TIMETABLE_COLUMNS,
    )


def _add_aircraft(warehouse: Warehouse, flights: DataFrame) -> None:
    warehouse.create(D_AIRCRAFT)
    existing = warehouse.read(D_AIRCRAFT)
    first_seen = (
        flights.filter(all_not_null("tail_number"))
        .groupBy("tail_number")
        .agg(F.min("line_no").alias("line_no"))
    )
    new_aircraft = materialize(first_seen.join(existing, "tail_number", "left_anti"))
    if not new_aircraft.isEmpty():
        keyed = add_row_number_by_position(
            new_aircraft, "line_no", "aircraft_id", after=existing.count()
        )
        warehouse.rewrite(D_AIRCRAFT, existing.unionByName(D_AIRCRAFT.conform(keyed)))
