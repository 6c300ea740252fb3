"""Progress checkpoints that make every job writing to the fact table safe to rerun.

Parquet tables are not transactional, so a job writes a checkpoint when it starts, after each step,
and when it finishes. An unfinished job blocks other jobs from modifying the star schema. When it is
rerun, it first rolls back any writes made after its last checkpoint.
"""

import json
from dataclasses import dataclass, field

from pyspark.sql import functions as F

from aeromart.schema import Table
from aeromart.sources.warehouse import Warehouse

STAR_PROGRESS = Table(
    "star_progress",
    {
        "step": "bigint",
        "last_flight_id": "bigint",
        "unfinished": "string",
        "notes": "string",
    },
)

# Only the latest checkpoint is used, so the table is compacted when the step is a multiple of this.
MAX_RECORDS = 32


@dataclass
class Progress:
    """Checkpoint state: the latest step, the last assigned flight ID, any ``unfinished`` job, and job metadata."""

    step: int = 0
    last_flight_id: int = 0
    unfinished: str | None = None
    notes: dict = field(default_factory=dict)


def read_progress(warehouse: Warehouse) -> Progress:
    """Return the latest checkpoint, or the initial state if there is none."""
    latest = (
        warehouse.exists(STAR_PROGRESS)
        and warehouse.read(STAR_PROGRESS).orderBy(F.desc("step")).first()
    )
    return Progress(*latest[:-1], json.loads(latest.notes)) if latest else Progress()


def record_progress(warehouse: Warehouse, progress: Progress) -> None:
    """Increment the step and write ``progress`` as a new checkpoint."""
    progress.step += 1
    values = vars(progress) | {"notes": json.dumps(progress.notes)}
    record = warehouse.spark.range(0, 1, 1, 1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
    write = warehouse.append if progress.step % MAX_RECORDS else warehouse.rewrite
    write(STAR_PROGRESS, record)
