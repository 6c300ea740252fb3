"""Constraint checks on stored tables: the current star schema, or a legacy one loaded without enforcement."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from aeromart.errors import ConstraintError
from aeromart.operators.constraints import (
    bound_violations,
    enforce,
    foreign_key_violations,
    null_counts,
    primary_key_violations,
    unique_key_violations,
)
from aeromart.operators.frames import union_labelled
from aeromart.schema import D_AIRLINES, D_AIRPORTS, DIMENSIONS, F_FLIGHTS, Table
from aeromart.sources.inputs import LEGACY_TABLES, read_legacy_star


def verify_star(tables: Mapping[Table, DataFrame]) -> None:
    """Raise ``ConstraintError`` if any of the four tables violates a declared constraint."""
    enforce(tables)
    violations = (
        foreign_key_violations(tables[F_FLIGHTS], F_FLIGHTS, tables)
        .groupBy("column_name")
        .sum("row_count")
    )
    if errors := [
        f"{F_FLIGHTS.name}: unknown {column} in {count} row(s)"
        for column, count in violations.collect()
    ]:
        raise ConstraintError("; ".join(sorted(errors)))


def _check_each_table(
    legacy: Mapping[Table, DataFrame], check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    results = {
        LEGACY_TABLES[table].name: check(df, table) for table, df in legacy.items()
    }
    return union_labelled("table_name", results)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate primary keys in the four legacy tables, with their row counts."""
    legacy = read_legacy_star(spark, data_dir)
    return _check_each_table(
        legacy, lambda df, table: primary_key_violations(df, table.primary_key)
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate natural keys (codes and dates) in the legacy dimensions, ignoring case and accents."""
    legacy = read_legacy_star(spark, data_dir, *DIMENSIONS)
    return _check_each_table(
        legacy, lambda df, table: unique_key_violations(df, table.natural_key)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the legacy tables."""
    return _check_each_table(read_legacy_star(spark, data_dir), null_counts)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign keys in the legacy fact table, with their row counts."""
    legacy = read_legacy_star(spark, data_dir)
    return foreign_key_violations(legacy[F_FLIGHTS], F_FLIGHTS, legacy)


def check_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per column, the legacy values that exceed the length or range of the warehouse's types."""
    return _check_each_table(
        read_legacy_star(spark, data_dir, D_AIRLINES, D_AIRPORTS, F_FLIGHTS),
        bound_violations,
    )
