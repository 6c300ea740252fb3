"""Test helpers for building small tables and comparing results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from aeromart.catalog import Query, load_equivalent_sql
from aeromart.schema import Table
from aeromart.sources.warehouse import Warehouse

ARROW_TYPES = {
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}


def create_arrow_table(
    schema: Table | str, data: Iterable[tuple | Mapping]
) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling missing columns with nulls.

    ``schema`` is a table definition or a DDL string such as ``"a int, b string"``.
    """
    columns = (
        schema.columns
        if isinstance(schema, Table)
        else dict(column_def.split() for column_def in schema.split(","))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in data
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_dataframe(
    spark: SparkSession, schema: Table | str, data: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts using :func:`create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(schema, data))


def to_sorted_tuples(table: pa.Table) -> list[tuple]:
    """Return rows as tuples in ascending order, nulls last, with timestamps normalised to naive UTC."""

    def to_naive_utc(value):
        return (
            value.replace(tzinfo=None) - value.utcoffset()
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        zip(*(map(to_naive_utc, column.to_pylist()) for column in table.columns)),
        key=sort_key,
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) using :func:`to_sorted_tuples`."""
    return to_sorted_tuples(df.select(*columns or "*").toArrow())


def list_data_files(
    warehouse: Warehouse, table: Table, partition: str = ""
) -> set[Path]:
    """Return the Parquet file paths for a table or one of its partitions."""
    return set(
        Path(urlparse(warehouse.location).path, table.name, partition).rglob(
            "*.parquet"
        )
    )


def read_rows_without_spark(warehouse: Warehouse, table: Table) -> list[tuple]:
    """Read a table's directory with PyArrow, as an external reader would, and return sorted tuples."""
    return to_sorted_tuples(
        pq.read_table(Path(urlparse(warehouse.location).path, table.name))
    )


@contextmanager
def crash_on(
    owner: object,
    name: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = True,
) -> Iterator[None]:
    """Inject a failure into function ``name`` of ``owner`` and assert that the block raises it.

    The first call whose positional arguments satisfy ``when`` fails after the original
    function runs, or before it runs if ``after`` is false.
    """
    original_func = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original_func(*args, **kwargs)
        if after:
            original_func(*args, **kwargs)
        raise OSError("the cluster went away")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="the cluster went away"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_in_background(
    spark: SparkSession, cases: Iterable[tuple[Query, str]]
) -> dict[tuple[Query, str], Future]:
    """Submit each ``(query, data_dir)`` case to a thread pool, since one small query leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        case: pool.submit(
            lambda query, data_dir: query(spark, data_dir).toArrow(), *case
        )
        for case in cases
    }
    pool.shutdown(wait=False)
    return futures


def assert_matches_sql(actual: pa.Table, query: Query, data_dir: str) -> None:
    """Assert that a query's columns and rows match the result of its equivalent SQL in DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = connection.sql(load_equivalent_sql(query)).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"{actual_row} instead of {expected_row}"
