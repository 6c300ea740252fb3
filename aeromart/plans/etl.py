"""End-to-end ETL job: load three CSV files into a star schema, then write two data profiles and three delay reports."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.errors import AeromartError
from aeromart.operators.frames import union_labelled
from aeromart.operators.parallel import run_in_parallel
from aeromart.plans.load import LoadOptions, LoadReport, load_star
from aeromart.plans.star import read_star
from aeromart.quality.profiles import (
    AIRLINE_PROFILE,
    DELAY_PROFILE,
    airline_frequencies,
    delay_histogram,
)
from aeromart.reports.standard import (
    MAJOR_AIRPORT_FLIGHTS,
    delay_by_day_type,
    top_airlines,
    top_airports,
)
from aeromart.schema import Table
from aeromart.sources.inputs import CsvFiles, FlightInputs
from aeromart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AIRLINE_REPORT = Table(
    "report_airlines", {"airline_name": "string", "average_delay": "double"}
)
AIRPORT_REPORT = Table(
    "report_airports",
    {
        "airport_name": "string",
        "total_flights": "bigint",
        "average_departure_delay": "double",
    },
)
DAY_TYPE_REPORT = Table(
    "report_day_type",
    {"is_weekend": "boolean", "average_arrival_delay": "double", "day_type": "string"},
)
OUTPUTS = (
    AIRLINE_PROFILE,
    DELAY_PROFILE,
    AIRLINE_REPORT,
    AIRPORT_REPORT,
    DAY_TYPE_REPORT,
)


@dataclass(frozen=True)
class EtlResult:
    """The load's row counts, the stored profiles and reports, and the exception for each failed output."""

    load: LoadReport
    outputs: Mapping[Table, DataFrame]
    failures: Mapping[Table, Exception]


def run_etl(
    spark: SparkSession,
    files: CsvFiles,
    location: str,
    options: LoadOptions = LoadOptions(),
    major_flights: int = MAJOR_AIRPORT_FLIGHTS,
) -> EtlResult:
    """Load three CSV files with headers into a star schema at ``location``, then write profiles and reports there.

    A missing file, an unparseable number, an invalid date or a constraint violation raises before
    anything is written to ``location``.
    """
    return load_and_report(
        Warehouse(spark, location),
        FlightInputs.from_csv(spark, files),
        options,
        major_flights,
    )


def load_and_report(
    warehouse: Warehouse,
    inputs: FlightInputs,
    options: LoadOptions = LoadOptions(),
    major_flights: int = MAJOR_AIRPORT_FLIGHTS,
) -> EtlResult:
    """Run the ETL job on input DataFrames. A failed report is logged and does not stop the others."""
    load_report = load_star(warehouse, inputs, options)
    if not load_report.finished:
        return EtlResult(load_report, {}, {})
    star = read_star(warehouse)
    builders = {
        AIRLINE_PROFILE: partial(airline_frequencies, inputs.flights),
        DELAY_PROFILE: partial(delay_histogram, inputs.flights),
        AIRLINE_REPORT: partial(top_airlines, star.facts, star.airlines),
        AIRPORT_REPORT: partial(
            top_airports, star.facts, star.airports, major_flights=major_flights
        ),
        DAY_TYPE_REPORT: partial(delay_by_day_type, star.facts, star.time),
    }
    write_tasks = [
        partial(_try_to_store, warehouse, table, build)
        for table, build in builders.items()
    ]
    results = dict(zip(builders, run_in_parallel(warehouse.spark, write_tasks)))
    failures = {
        table: result
        for table, result in results.items()
        if isinstance(result, Exception)
    }
    return EtlResult(
        load_report,
        {table: df for table, df in results.items() if table not in failures},
        failures,
    )


def combine_reports(result: EtlResult) -> DataFrame:
    """Union the successful reports into one DataFrame with columns ``report, label, place, average_delay``."""

    def normalize_report(
        table: Table, label_col: str, avg_col: str, ranked: bool
    ) -> DataFrame:
        window = (
            Window.orderBy(F.desc(avg_col), label_col)
            if ranked
            else Window.orderBy(label_col)
        )
        rank = F.row_number().over(window).alias("place")
        return result.outputs[table].select(
            F.col(label_col).alias("label"), rank, F.col(avg_col).alias("average_delay")
        )

    specs = {
        "airlines": (AIRLINE_REPORT, "airline_name", "average_delay", True),
        "airports": (AIRPORT_REPORT, "airport_name", "average_departure_delay", True),
        "day_type": (DAY_TYPE_REPORT, "day_type", "average_arrival_delay", False),
    }
    reports = {
        name: normalize_report(table, *spec)
        for name, (table, *spec) in specs.items()
        if table in result.outputs
    }
    if not reports:
        raise AeromartError("none of the three reports was stored")
    return union_labelled("report", reports)


def star_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job on a data directory instead of CSV files, and return the three reports combined."""
    return combine_reports(
        load_and_report(
            Warehouse.temporary(spark), FlightInputs.from_folder(spark, data_dir)
        )
    )


def _try_to_store(
    warehouse: Warehouse, table: Table, build: Callable[[], DataFrame]
) -> DataFrame | Exception:
    try:
        warehouse.overwrite(table, build())
    except Exception as error:
        log.exception("%s failed", table.name)
        warehouse.drop(table)
        return error
    return warehouse.read(table)
