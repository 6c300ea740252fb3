"""Relational constraint checks, implemented as queries because Parquet does not enforce constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.errors import ConstraintError
from aeromart.functions.text import collate_case_accent_insensitive
from aeromart.operators.frames import explode_variants, union_labelled
from aeromart.schema import Table

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


def out_of_bounds(table: Table) -> dict[str, Column]:
    """Return a length or range violation condition for each bounded non-key column; null input yields null."""
    conditions = {
        name: F.length(name) > limit for name, limit in table.max_lengths.items()
    }
    for name, data_type in table.columns.items():
        if name == table.primary_key or name in table.foreign_keys:
            continue
        value = F.col(name)
        if data_type in _INTEGER_BITS:
            limit = 2 ** (_INTEGER_BITS[data_type] - 1)
            conditions[name] = (value >= limit) | (value <= -limit - 1)
        elif data_type.startswith("decimal"):
            conditions[name] = F.when(
                value.isNotNull(), value.try_cast(data_type).isNull()
            )
    return conditions


def row_violation_conditions(table: Table) -> dict[str, Column]:
    """Return the table's row-level violation conditions, keyed by violation name."""
    missing = {f"missing_{name}": F.col(name).isNull() for name in table.required}
    return missing | {
        f"oversized_{name}": condition
        for name, condition in out_of_bounds(table).items()
    }


def primary_key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate key values as ``key_value, violation, row_count``."""
    counts = rows.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    is_null = F.col("key_value").isNull()
    violation = F.when(is_null, "null_key").otherwise("duplicate").alias("violation")
    return counts.filter(is_null | (F.col("row_count") > 1)).select(
        "key_value", violation, "row_count"
    )


def unique_key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Return duplicate key values, ignoring case and accents, as ``key_value, row_count, spellings``.

    Nulls never count as duplicates. ``key_value`` is the lexicographically smallest spelling in the group.
    """
    spellings = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("spelling"))
        .count()
    )
    groups = spellings.groupBy(
        collate_case_accent_insensitive("spelling").alias("_group")
    ).agg(
        F.min("spelling").alias("key_value"),
        F.sum("count").alias("row_count"),
        F.count("*").alias("spellings"),
    )
    return groups.filter(F.col("row_count") > 1).drop("_group")


def null_counts(rows: DataFrame, table: Table) -> DataFrame:
    """Count nulls per required column, returning ``column_name, null_count, row_count``."""
    counts = {
        name: {
            "null_count": F.count_if(F.col(name).isNull()),
            "row_count": F.count("*"),
        }
        for name in table.required
    }
    return rows.select(explode_variants("column_name", counts))


def bound_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Count length or range violations per bounded column, returning ``column_name, violations``."""
    counts = {
        name: {"violations": F.count_if(condition)}
        for name, condition in out_of_bounds(table).items()
    }
    return rows.select(explode_variants("column_name", counts))


def foreign_key_violations(
    rows: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return non-null foreign key values missing from their parent table as ``column_name, key_value, row_count``.

    All keys are counted in one scan, and only their distinct values are joined to the parents.
    """
    key_values = rows.unpivot([], list(table.foreign_keys), "column_name", "key_value")
    key_counts = key_values.groupBy("column_name", "key_value").agg(
        F.count("*").alias("row_count")
    )
    parent_keys = {
        name: parents[parent].select(F.col(parent.primary_key).alias("key_value"))
        for name, parent in table.foreign_keys.items()
    }
    orphans = key_counts.join(
        union_labelled("column_name", parent_keys),
        ["column_name", "key_value"],
        "left_anti",
    )
    return orphans.filter(F.col("key_value").isNotNull())


def enforce(contents: Mapping[Table, DataFrame]) -> None:
    """Validate each table's rows and raise :class:`ConstraintError` listing all violations, if any.

    Checks primary and natural keys, required columns and bounds for all tables in one query.
    """
    counts = union_labelled(
        "table",
        {
            table.name: _count_row_violations(df, table)
            for table, df in contents.items()
        },
    )
    violations = counts.filter(F.col("rows") > 0).collect()
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{row.table}: {row.fault} in {row.rows} row(s)" for row in violations
            )
        )


def _count_row_violations(rows: DataFrame, table: Table) -> DataFrame:
    counts = {
        name: F.count_if(condition)
        for name, condition in row_violation_conditions(table).items()
    }
    if key := table.primary_key:
        counts[f"repeated_{key}"] = F.count(key) - F.count_distinct(key)
    if key := table.natural_key:
        collated_key = collate_case_accent_insensitive(F.col(key).cast("string"))
        counts[f"repeated_{key}"] = F.count(key) - F.count_distinct(collated_key)
    return rows.select(
        explode_variants(
            "fault", {name: {"rows": count} for name, count in counts.items()}
        )
    )
