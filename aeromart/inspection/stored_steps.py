"""Warehouse state after each step of writing the star schema, using a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.numbers import coalesce_zero
from aeromart.inspection.dimension_steps import build_all_dimensions
from aeromart.maintenance.reset import reset_star
from aeromart.operators.constraints import primary_key_violations, unique_key_violations
from aeromart.operators.frames import explode_variants, union_labelled
from aeromart.plans.drills import count_table_rows
from aeromart.plans.load import LoadOptions, load_temporary_star
from aeromart.plans.star import read_star
from aeromart.schema import DIMENSIONS, F_FLIGHTS, STORED_FLIGHTS
from aeromart.sources.inputs import FlightInputs
from aeromart.sources.jdbc import BATCH_SIZE
from aeromart.sources.scratch import materialize


def create_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog data type and non-null count of every column in the four tables after a load."""
    warehouse = load_temporary_star(spark, data_dir)
    summaries = {}
    for table in (*DIMENSIONS, F_FLIGHTS):
        df = spark.table(warehouse.name_of(table))
        column_stats = {
            name: {"column_type": F.lit(dtype), "filled": F.count(name)}
            for name, dtype in df.dtypes
        }
        summaries[table.name] = df.select(explode_variants("column_name", column_stats))
    return union_labelled("table_name", summaries)


def append_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each loaded dimension, before any fact rows are written."""
    warehouse = load_temporary_star(spark, data_dir, LoadOptions(max_slices=0))
    return count_table_rows({table: warehouse.read(table) for table in DIMENSIONS})


def append_fact_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fact rows in batches of 50,000 and return per-batch control totals to help locate a bad write."""
    facts = load_temporary_star(
        spark, data_dir, LoadOptions(batch_rows=BATCH_SIZE)
    ).read(STORED_FLIGHTS)
    return facts.groupBy(F.col("write_no").alias("batch")).agg(
        F.count("*").alias("flights"), F.sum("arrival_delay").alias("arrival_delay_sum")
    )


def reset_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each loaded star schema table before and after a reset."""
    warehouse = load_temporary_star(spark, data_dir)
    counts_before = materialize(count_table_rows(read_star(warehouse).tables()))
    reset_star(warehouse)
    return union_labelled(
        "moment",
        {
            "before": counts_before,
            "after": count_table_rows(read_star(warehouse).tables()),
        },
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total rows and rows with a null or duplicate primary key in each table after an initial load."""
    tables = read_star(load_temporary_star(spark, data_dir)).tables()
    summaries = {
        table.name: _summarize_violations(
            df, primary_key_violations(df, table.primary_key)
        )
        for table, df in tables.items()
    }
    return union_labelled("table_name", summaries)


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total rows and rows with a duplicate natural key in each dimension before loading."""
    tables = build_all_dimensions(FlightInputs.from_folder(spark, data_dir))
    summaries = {
        table.name: _summarize_violations(
            df, unique_key_violations(df, table.natural_key)
        )
        for table, df in tables.items()
    }
    return union_labelled("table_name", summaries)


def _summarize_violations(df: DataFrame, violations: DataFrame) -> DataFrame:
    row_count = df.agg(F.count("*")).scalar().alias("row_count")
    return violations.agg(coalesce_zero(F.sum("row_count")).alias("violations")).select(
        row_count, "violations"
    )
