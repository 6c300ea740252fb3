"""Resumable initial and incremental loads of raw flights into the star schema.

A load collects input statistics, writes the dimensions, then writes the fact table. It scans the flights
twice and shuffles them once. Facts can be written in slices of consecutive lines. Progress is
checkpointed after each slice and each group of batches, so a load interrupted for any reason resumes
from its last checkpoint and produces the same tables.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.errors import ConstraintError, WarehouseError
from aeromart.operators.constraints import enforce
from aeromart.operators.keys import choose_block_bits, add_row_number_by_position
from aeromart.operators.parallel import run_in_parallel
from aeromart.plans.census import InputStats, collect_input_stats
from aeromart.plans.dimensions import (
    check_dimensions,
    build_code_dimensions,
    extend_time_dimension,
    build_time_dimension,
)
from aeromart.plans.facts import filter_loadable, with_code_keys
from aeromart.plans.star import (
    APPEND,
    LOAD,
    MAIN_SOURCE,
    PARKED_FLIGHTS,
    StarTransaction,
    with_lineage,
    with_stored_keys,
)
from aeromart.schema import (
    D_AIRLINES,
    D_AIRPORTS,
    D_TIME,
    F_FLIGHTS,
    STORED_FLIGHTS,
    Table,
)
from aeromart.sources.inputs import DETAIL_COLUMNS, FlightInputs
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Keys in the checkpoint's ``notes``: the inputs already loaded, and the plan of the load in progress.
LOADED_INPUTS, PLAN = "inputs", "plan"

# Up to this many slices, rescanning the input per slice is cheaper than materializing it.
MAX_RESCANS = 3


@dataclass(frozen=True)
class LoadOptions:
    """Execution options for a load. They do not affect the resulting keys or values.

    More ``slices`` mean smaller shuffles and less rework after a restart. ``max_slices`` caps the
    slices per run, to fit a maintenance window. ``batch_rows`` caps the fact rows per write.
    ``park_orphans`` quarantines rows rejected only for an unknown airport, for a later backfill.
    """

    slices: int = 1
    max_slices: int | None = None
    park_orphans: bool = False
    batch_rows: int | None = None


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. ``unresolved`` rows had all measures, but an unknown code or another missing value."""

    rows_read: int
    missing_measures: int
    unresolved: int
    rows_stored: int
    finished: bool

    def __str__(self) -> str:
        return (
            f"read {self.rows_read} rows; removed {self.missing_measures} without both delays and an air time, "
            f"and {self.unresolved} with an unknown code or another missing value; "
            f"stored {self.rows_stored}{'' if self.finished else ' so far'}"
        )


def load_star(
    warehouse: Warehouse, inputs: FlightInputs, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Load the three inputs into an empty star schema, or resume an unfinished initial load.

    Raises ``ConstraintError``, before any write, for an invalid date, a value out of bounds for the
    fact table, a constraint violation in a lookup table, or keys that already exist.
    """
    txn = StarTransaction(warehouse, LOAD, PARKED_FLIGHTS)
    dimensions = build_code_dimensions(inputs.airlines, inputs.airports)
    keyed = with_code_keys(
        inputs.flights, dimensions[D_AIRLINES], dimensions[D_AIRPORTS]
    )
    validate = (
        partial(enforce, dimensions)
        if txn.resumed
        else partial(check_dimensions, warehouse, dimensions)
    )
    _, stats = run_in_parallel(
        warehouse.spark,
        [validate, partial(_count_input, txn, inputs.flights, keyed, options)],
    )
    _begin_load(txn, stats, MAIN_SOURCE, options)
    if not txn.progress.last_flight_id:
        dates = stats.cells.select("flight_date").distinct()
        _store_dimensions(
            warehouse, {**dimensions, D_TIME: build_time_dimension(dates)}
        )
    return _store_slices(
        txn, with_stored_keys(warehouse, inputs.flights), stats, options
    )


def append_flights(
    warehouse: Warehouse,
    flights: DataFrame,
    source: str = MAIN_SOURCE,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Append a batch to a loaded star schema, or resume an unfinished append. Existing rows and keys are unchanged.

    ``source`` names the file that ``line_no`` refers to. Reloading a batch is a no-op, even under a
    different source name. A batch that partially overlaps its source's loaded lines is rejected.
    """
    txn = StarTransaction(warehouse, APPEND, PARKED_FLIGHTS)
    keyed = with_stored_keys(warehouse, flights)
    stats = _count_input(txn, flights, keyed, options)
    if any(
        entry["fingerprint"] == stats.fingerprint
        for entry in txn.progress.notes.get(LOADED_INPUTS, [])
    ):
        log.info("these %d rows are loaded already", stats.rows)
        return _build_load_report(stats, rows_stored=0, finished=True)
    if not txn.resumed:
        _check_lines_not_loaded(txn, flights, stats, source)
    _begin_load(txn, stats, source, options)
    extend_time_dimension(warehouse, stats.cells)
    return _store_slices(txn, keyed, stats, options)


def load_temporary_star(
    spark: SparkSession, data_dir: str, options: LoadOptions = LoadOptions()
) -> Warehouse:
    """Load a data directory into a temporary warehouse and return the warehouse."""
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, FlightInputs.from_folder(spark, data_dir), options)
    return warehouse


def fact_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return its fact table. The load logs how many rows each filter dropped."""
    return (
        load_temporary_star(spark, data_dir)
        .read(STORED_FLIGHTS)
        .select(*F_FLIGHTS.columns)
    )


def _count_input(
    change: StarTransaction, flights: DataFrame, keyed: DataFrame, options: LoadOptions
) -> InputStats:
    if not change.resumed:
        return collect_input_stats(keyed, choose_block_bits(flights, options.slices))
    plan = change.progress.notes[PLAN]
    stats = collect_input_stats(keyed, plan["block_bits"])
    if (stats.fingerprint, stats.loadable) != (plan["fingerprint"], plan["loadable"]):
        location = change.warehouse.location
        raise WarehouseError(
            f"an unfinished load of other flights holds {location}; finish it or reset"
        )
    return stats


def _check_lines_not_loaded(
    change: StarTransaction, flights: DataFrame, stats: InputStats, source: str
) -> None:
    ranges = [
        entry["lines"]
        for entry in change.progress.notes.get(LOADED_INPUTS, [])
        if entry["source"] == source
    ]
    if not any(
        first <= stats.last_line and stats.first_line <= last for first, last in ranges
    ):
        return
    in_range = (F.col("source") == source) & F.col("line_no").between(
        stats.first_line, stats.last_line
    )
    if duplicate_count := flights.join(
        change.warehouse.read(STORED_FLIGHTS).filter(in_range), "line_no", "left_semi"
    ).count():
        raise ConstraintError(
            f"{F_FLIGHTS.name}: {duplicate_count} line(s) of {source} are stored already"
        )


def _begin_load(
    change: StarTransaction, stats: InputStats, source: str, options: LoadOptions
) -> None:
    if not change.resumed:
        change.progress.notes[PLAN] = {
            "fingerprint": stats.fingerprint,
            "loadable": stats.loadable,
            "source": source,
            "block_bits": stats.block_bits,
            "park_orphans": options.park_orphans,
            "pending": stats.line_ranges(options.slices),
            "ids_before_load": change.progress.last_flight_id,
            "ids_before_slice": change.progress.last_flight_id,
        }
    change.begin()


def _store_dimensions(
    warehouse: Warehouse, dimensions: Mapping[Table, DataFrame]
) -> None:
    run_in_parallel(
        warehouse.spark,
        [partial(warehouse.overwrite, table, df) for table, df in dimensions.items()],
    )


def _store_slices(
    change: StarTransaction, keyed: DataFrame, stats: InputStats, options: LoadOptions
) -> LoadReport:
    plan = change.progress.notes[PLAN]
    slices_to_load = plan["pending"][: options.max_slices]
    if len(slices_to_load) > MAX_RESCANS:
        # Sort by line_no so that Parquet min/max statistics skip most data outside each slice.
        keyed = materialize(keyed.drop(*DETAIL_COLUMNS).sortWithinPartitions("line_no"))
    for first, last in slices_to_load:
        slice_df = keyed.filter(F.col("line_no").between(first, last))
        id_offset = plan["ids_before_slice"]
        block_kwargs = {
            "block_bits": stats.block_bits,
            "block_sizes": stats.block_sizes(first, last),
        }
        block_kwargs["filled_range"] = (first, last) if stats.is_dense else None
        facts = add_row_number_by_position(
            filter_loadable(slice_df), "line_no", "flight_id", id_offset, **block_kwargs
        )
        facts = with_lineage(facts, plan["source"])
        _append_missing_facts(
            change,
            facts,
            id_offset + stats.loadable_between(first, last),
            options.batch_rows,
        )
        if plan["park_orphans"]:
            change.park_orphans(with_lineage(slice_df, plan["source"]))
        plan.update(
            pending=plan["pending"][1:], ids_before_slice=change.progress.last_flight_id
        )
        if plan["pending"]:
            change.record()
        else:
            _finish_load(change, stats)
    report = _build_load_report(
        stats,
        change.progress.last_flight_id - plan["ids_before_load"],
        finished=not plan["pending"],
    )
    log.log(logging.WARNING if report.unresolved else logging.INFO, "%s", report)
    return report


def _append_missing_facts(
    change: StarTransaction, facts: DataFrame, last_id: int, batch_rows: int | None
) -> None:
    """Append a slice's unwritten fact rows, up to ``last_id``. The caller must checkpoint the final writes."""
    if (last_stored_id := change.progress.last_flight_id) < last_id:
        missing_facts = facts.filter(
            F.col("flight_id").between(last_stored_id + 1, last_id)
        )
        change.append_facts(missing_facts, last_id - last_stored_id, batch_rows)


def _finish_load(change: StarTransaction, stats: InputStats) -> None:
    plan = change.progress.notes.pop(PLAN)
    rows_stored = (
        change.warehouse.read(STORED_FLIGHTS)
        .filter(F.col("flight_id") > plan["ids_before_load"])
        .count()
    )
    if rows_stored != stats.loadable:
        rows_rejected = stats.rows - stats.loadable
        raise WarehouseError(
            f"read {stats.rows} rows, but stored {rows_stored} and rejected {rows_rejected}"
        )
    line_range = [stats.first_line, stats.last_line]
    entry = {
        "fingerprint": stats.fingerprint,
        "source": plan["source"],
        "lines": line_range,
    }
    change.progress.notes.setdefault(LOADED_INPUTS, []).append(entry)
    change.finish()


def _build_load_report(
    stats: InputStats, rows_stored: int, finished: bool
) -> LoadReport:
    missing_measures = stats.rows - stats.measured
    unresolved = stats.measured - stats.loadable
    return LoadReport(stats.rows, missing_measures, unresolved, rows_stored, finished)
