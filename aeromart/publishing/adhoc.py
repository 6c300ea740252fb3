"""Ad hoc SQL queries over the star schema."""

from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from aeromart.errors import InputError
from aeromart.functions.delays import LATE_MINUTES
from aeromart.plans.load import load_temporary_star
from aeromart.plans.star import Star, read_star
from aeromart.schema import F_FLIGHTS, STORED_FLIGHTS

# Example query that joins all four tables, using the airport dimension for both origin and destination.
QUARTERLY_DELAY_SQL = """
SELECT t.year, quarter(t.date) AS quarter, a.airline AS airline_name,
       o.state <=> d.state AS within_state,
       count(*) AS flights,
       avg(f.departure_delay) AS average_departure_delay,
       avg(f.arrival_delay) AS average_arrival_delay
FROM f_flights f
JOIN d_time t USING (time_id)
JOIN d_airlines a USING (airline_id)
JOIN d_airports o ON o.airport_id = f.origin_airport_id
JOIN d_airports d ON d.airport_id = f.destination_airport_id
GROUP BY ALL
"""

# Example of a parameterized query.
LATE_ARRIVALS_SQL = """
SELECT t.date, count(*) AS flights, count_if(f.arrival_delay >= :minutes) AS late_arrivals
FROM f_flights f JOIN d_time t USING (time_id)
GROUP BY t.date
ORDER BY t.date
"""


def query_star(
    star: Star,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
    further: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run one Spark SQL query over ``d_airlines``, ``d_airports``, ``d_time``, ``f_flights`` and ``further`` tables.

    Table names are scoped to this query, and ``parameters`` are bound to named markers such as ``:airline``.
    Raises ``InputError`` for invalid SQL and for DDL or DML statements, which are never executed.
    """
    tables = {table.name: df for table, df in star.tables().items()} | dict(
        further or {}
    )
    tables[F_FLIGHTS.name] = star.facts.drop(
        *STORED_FLIGHTS.columns.keys() - F_FLIGHTS.columns.keys()
    )
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    try:
        # The parentheses make non-query statements fail to parse, while preserving a query's ORDER BY.
        return star.facts.sparkSession.sql(
            f"WITH {ctes} ({query}\n)", dict(parameters or {}), **tables
        )
    except AnalysisException as error:
        raise InputError(
            f"not a valid query of the star: {str(error).strip().splitlines()[0]}"
        ) from error


def adhoc_star_sql(
    spark: SparkSession, data_dir: str, sql: str = QUARTERLY_DELAY_SQL
) -> DataFrame:
    """Load the star schema and run ``sql``. Defaults to quarterly intrastate and interstate delays per airline."""
    return query_star(read_star(load_temporary_star(spark, data_dir)), sql)


def sql_query_source(
    spark: SparkSession, data_dir: str, minutes: int = LATE_MINUTES
) -> DataFrame:
    """Load the star schema and count daily arrivals at least ``minutes`` late, using a parameterized query."""
    return query_star(
        read_star(load_temporary_star(spark, data_dir)),
        LATE_ARRIVALS_SQL,
        {"minutes": minutes},
    )
