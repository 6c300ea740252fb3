"""Create and read the star schema, and modify it in resumable steps."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.errors import WarehouseError
from aeromart.functions.predicates import all_not_null, any_of
from aeromart.operators.joins import join_lookup
from aeromart.operators.keys import DEFAULT_BLOCK_BITS, add_row_number_by_position
from aeromart.plans.dimensions import flight_date_or_null
from aeromart.plans.facts import (
    MEASURES,
    OTHER_VALUES,
    ROLES,
    with_code_keys,
    with_time_key,
)
from aeromart.plans.progress import STAR_PROGRESS, read_progress, record_progress
from aeromart.schema import (
    D_AIRLINES,
    D_AIRPORTS,
    D_TIME,
    DIMENSIONS,
    F_FLIGHTS,
    LINEAGE_COLUMNS,
    STORED_FLIGHTS,
    Table,
)
from aeromart.sources.inputs import REQUIRED_COLUMNS
from aeromart.sources.scratch import materialize_parts, scratch_scope
from aeromart.sources.warehouse import Warehouse

MAIN_SOURCE = "flights"

# Maximum batches replayed after a restart. Odd, so checkpoints still land on steps that compact the progress table.
BATCHES_PER_RECORD = 125

# These jobs block reads of the star schema until they finish. Other jobs only append facts, in a single step.
LOAD, APPEND, CORRECTION, EXTENSION = EXCLUSIVE_JOBS = (
    "load",
    "append",
    "correction",
    "extension",
)

PARKED_FLIGHTS = Table(
    "parked_flights",
    {
        **LINEAGE_COLUMNS,
        **REQUIRED_COLUMNS,
        **{f"{role}_unknown": "boolean" for role in ROLES},
    },
)


@dataclass(frozen=True)
class Star:
    """A snapshot of the three dimensions and the fact table."""

    airlines: DataFrame
    airports: DataFrame
    time: DataFrame
    facts: DataFrame

    def tables(self) -> dict[Table, DataFrame]:
        """Return the DataFrames keyed by table definition, in the required load order."""
        return {
            D_AIRLINES: self.airlines,
            D_AIRPORTS: self.airports,
            D_TIME: self.time,
            F_FLIGHTS: self.facts,
        }

    def flights(self) -> DataFrame:
        """Return the facts denormalized with codes, names and dates from the dimensions."""
        df = join_lookup(
            self.facts,
            "time_id",
            self.time,
            "time_id",
            {"flight_date": "date", "is_weekend": "is_weekend"},
        )
        airline_cols = {"airline": "iata_code", "airline_name": "airline"}
        df = join_lookup(df, "airline_id", self.airlines, "airline_id", airline_cols)
        for role in ROLES:
            airport_cols = {
                f"{role}_airport": "iata_code",
                f"{role}_name": "airport",
                f"{role}_state": "state",
            }
            df = join_lookup(
                df, f"{role}_airport_id", self.airports, "airport_id", airport_cols
            )
        return df


def create_star(warehouse: Warehouse) -> None:
    """Create any missing dimension or fact tables, empty and with the warehouse's column types."""
    warehouse.create(*DIMENSIONS, STORED_FLIGHTS)


def read_star(warehouse: Warehouse) -> Star:
    """Read the star schema. Raises ``WarehouseError`` if it is missing or one of ``EXCLUSIVE_JOBS`` is unfinished."""
    progress = read_progress(warehouse)
    if progress.unfinished in EXCLUSIVE_JOBS:
        raise _unfinished_job_error(warehouse, progress.unfinished)
    facts = warehouse.read(STORED_FLIGHTS)
    if progress.unfinished:
        facts = facts.filter(F.col("flight_id") <= progress.last_flight_id)
    return Star(*map(warehouse.read, DIMENSIONS), facts)


def is_unfinished(warehouse: Warehouse) -> bool:
    """Return whether a job has started modifying the star schema but has not finished."""
    return read_progress(warehouse).unfinished is not None


def with_stored_keys(warehouse: Warehouse, flights: DataFrame) -> DataFrame:
    """Add ``flight_date`` (null if invalid) and the airline and airport keys from the stored dimensions."""
    flights_with_date = flights.select("*", flight_date_or_null())
    return with_code_keys(
        flights_with_date, warehouse.read(D_AIRLINES), warehouse.read(D_AIRPORTS)
    )


def to_stored_facts(warehouse: Warehouse, flights: DataFrame) -> DataFrame:
    """Conform loadable rows with IDs and lineage to the stored fact schema. Their dates must exist in ``d_time``."""
    facts = with_time_key(flights, warehouse.read(D_TIME))
    # Re-derive the partition columns from the date to keep them out of the shuffle that assigns IDs.
    partition_cols = {"year": F.year("flight_date"), "month": F.month("flight_date")}
    return STORED_FLIGHTS.conform(facts.withColumns(partition_cols))


class StarTransaction:
    """One run of a job that writes to the fact table and, optionally, to ``log_tables`` with a ``write_no`` column.

    If this job was interrupted, its writes since the last checkpoint are rolled back. If another job is
    unfinished, ``WarehouseError`` is raised. Otherwise nothing is written until :meth:`begin`.
    """

    def __init__(self, warehouse: Warehouse, job: str, *log_tables: Table):
        self.warehouse, self._job = warehouse, job
        warehouse.create(
            *filter(
                warehouse.exists,
                (STAR_PROGRESS, *DIMENSIONS, STORED_FLIGHTS, *log_tables),
            )
        )
        self.progress = read_progress(warehouse)
        self.resumed = self.progress.unfinished == job
        if self.resumed:
            warehouse.delete(
                STORED_FLIGHTS, F.col("flight_id") > self.progress.last_flight_id
            )
            for table in log_tables:
                warehouse.delete(table, F.col("write_no") >= self.progress.step)
        elif self.progress.unfinished:
            raise _unfinished_job_error(warehouse, self.progress.unfinished)

    def begin(self) -> None:
        """Mark the job as unfinished. Call this before its first write."""
        self.progress.unfinished = self._job
        self.record()
        create_star(self.warehouse)

    def record(self) -> None:
        """Write a checkpoint so that completed writes and job metadata survive a restart."""
        record_progress(self.warehouse, self.progress)

    def finish(self) -> None:
        """Write the final checkpoint and unblock other jobs."""
        self.progress.unfinished = None
        self.record()

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add a ``write_no`` column set to the current step."""
        return df.withColumn("write_no", F.lit(self.progress.step))

    def with_new_flight_ids(
        self,
        df: DataFrame,
        position: str = "line_no",
        block_bits: int = DEFAULT_BLOCK_BITS,
        block_sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Assign the next sequential ``flight_id`` values in ``position`` order. Deleted IDs are not reused."""
        offset = self.progress.last_flight_id
        return add_row_number_by_position(
            df,
            position,
            "flight_id",
            offset,
            block_bits=block_bits,
            block_sizes=block_sizes,
        )

    def append_facts(
        self, facts: DataFrame, row_count: int, batch_rows: int | None = None
    ) -> None:
        """Append ``facts``, which must have lineage columns and the next ``row_count`` flight IDs.

        With ``batch_rows``, each batch of that many IDs is a separate write and step. A checkpoint is written
        every ``BATCHES_PER_RECORD`` batches; the caller must checkpoint the final group.
        """
        if batch_rows:
            with scratch_scope(self.warehouse.spark):
                self._append_batches(facts, row_count, batch_rows)
        else:
            self.warehouse.append(
                STORED_FLIGHTS, to_stored_facts(self.warehouse, self.stamp(facts))
            )
            self.progress.last_flight_id += row_count

    def park_orphans(self, keyed: DataFrame) -> None:
        """Quarantine the keyed rows rejected only for an unknown airport, along with their lineage."""
        unknown_flags = {
            f"{role}_unknown": F.isnull(f"{role}_airport_id") for role in ROLES
        }
        otherwise_loadable = all_not_null(
            "flight_date", "airline_id", *MEASURES, *OTHER_VALUES
        )
        orphans = keyed.filter(otherwise_loadable & any_of(unknown_flags.values()))
        self.warehouse.append(
            PARKED_FLIGHTS, self.stamp(orphans.withColumns(unknown_flags))
        )

    def _append_batches(
        self, facts: DataFrame, row_count: int, batch_rows: int
    ) -> None:
        first_step = self.progress.step
        id_offset = self.progress.last_flight_id
        batched = facts.withColumn(
            "write_no",
            F.expr(f"(flight_id - {id_offset + 1}) DIV {batch_rows}") + first_step,
        )
        read_batch = materialize_parts(
            to_stored_facts(self.warehouse, batched), "write_no"
        )
        steps = range(
            first_step, first_step + (row_count + batch_rows - 1) // batch_rows
        )
        for batches_written in range(0, len(steps), BATCHES_PER_RECORD):
            if batches_written:
                self.record()
            group_steps = steps[batches_written : batches_written + BATCHES_PER_RECORD]
            self.warehouse.append_each(STORED_FLIGHTS, map(read_batch, group_steps))
            self.progress.step = group_steps[-1]
            self.progress.last_flight_id = id_offset + min(
                (batches_written + len(group_steps)) * batch_rows, row_count
            )


def with_lineage(
    df: DataFrame, source: Column | str, corrected: bool = False
) -> DataFrame:
    """Add ``source`` (the input that ``line_no`` refers to) and ``corrected`` (true for values from a correction)."""
    return df.withColumns({"source": F.lit(source), "corrected": F.lit(corrected)})


def _unfinished_job_error(warehouse: Warehouse, job: str) -> WarehouseError:
    return WarehouseError(
        f"the {job} of {warehouse.location} is unfinished; run it again with the same input"
    )
