import shutil
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from aeromart.errors import WarehouseError
from aeromart.operators.parallel import run_in_parallel
from aeromart.plans import progress
from aeromart.plans.progress import (
    STAR_PROGRESS,
    Progress,
    read_progress,
    record_progress,
)
from aeromart.schema import Table
from aeromart.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)
from aeromart.sources.warehouse import Warehouse
from tests.support import (
    crash_on,
    list_data_files,
    create_dataframe,
    read_rows_without_spark,
    rows,
)

SALES = Table("sales", {"amount": "bigint", "month": "int"}, partition_by=("month",))
TOTALS = Table("totals", SALES.columns)


@pytest.fixture
def sales(spark):
    return lambda *records: create_dataframe(spark, "month int, amount bigint", records)


def test_append_resolves_columns_by_name_and_is_visible_to_all_readers(
    spark, warehouse, sales
):
    warehouse.append(SALES, sales((1, 10)))
    warehouse.append(SALES, sales((1, 20), (2, 30)))
    expected = [(10, 1), (20, 1), (30, 2)]
    assert rows(Warehouse(spark, warehouse.location).read(SALES)) == expected
    assert (
        rows(spark.sql(f"TABLE {warehouse.name_of(SALES)}"))
        == read_rows_without_spark(warehouse, SALES)
        == expected
    )


def test_partition_overwrite_preserves_other_partitions_and_deletes_old_files(
    warehouse, sales, tmp_path
):
    warehouse.append(SALES, sales((1, 10), (2, 20), (3, 30)))
    march_files = list_data_files(warehouse, SALES, "month=3")
    warehouse.overwrite(SALES, sales((1, 11)), partitions={"month=1", "month=2"})
    assert (
        rows(warehouse.read(SALES))
        == read_rows_without_spark(warehouse, SALES)
        == [(11, 1), (30, 3)]
    )
    assert list_data_files(warehouse, SALES, "month=3") == march_files
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


@pytest.mark.parametrize("table", [SALES, TOTALS], ids=lambda table: table.name)
def test_modifying_table_from_previous_application_archives_original_files(
    spark, warehouse, sales, tmp_path, table
):
    warehouse.append(table, sales((1, 10), (1, 11), (2, 20)))
    copied_dir = shutil.copytree(tmp_path / "warehouse", tmp_path / "earlier")
    original_files = {path.name for path in copied_dir.rglob("*.parquet")}
    reopened = Warehouse(spark, str(copied_dir))
    reopened.delete(table, F.col("amount") == 10)
    assert (
        rows(reopened.read(table))
        == read_rows_without_spark(reopened, table)
        == [(11, 1), (20, 2)]
    )
    reopened.drop(table)
    assert not reopened.exists(table) and not spark.catalog.tableExists(
        reopened.name_of(table)
    )
    assert {
        path.name for path in (copied_dir / "_superseded").rglob("*.parquet")
    } >= original_files


@pytest.mark.parametrize("table", [SALES, TOTALS], ids=lambda table: table.name)
def test_interrupted_rewrite_is_recovered_after_old_files_are_deleted(
    spark, warehouse, sales, table
):
    warehouse.append(table, sales((1, 10), (2, 20)))
    with crash_on(Warehouse, "_overwrite", after=False):
        warehouse.rewrite(
            table, warehouse.read(table).withColumn("amount", F.col("amount") + 1)
        )
    for path in list_data_files(warehouse, table):
        path.unlink()
    reopened = Warehouse(spark, warehouse.location)
    with pytest.raises(WarehouseError, match="being rewritten"):
        reopened.read(table)
    reopened.create(table)
    assert (
        rows(reopened.read(table))
        == read_rows_without_spark(reopened, table)
        == [(11, 1), (21, 2)]
    )


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, warehouse, sales):
    writes = [
        partial(Warehouse(spark, warehouse.location).append, table, sales((1, 10)))
        for table in (SALES, TOTALS)
    ]
    run_in_parallel(spark, writes)
    assert rows(warehouse.read(SALES)) == rows(warehouse.read(TOTALS)) == [(10, 1)]


def test_progress_table_prunes_old_records(warehouse, monkeypatch):
    monkeypatch.setattr(progress, "MAX_RECORDS", 3)
    state = Progress(notes={"job": [1]})
    for _ in range(4):
        record_progress(warehouse, state)
    assert read_progress(warehouse) == state
    assert rows(warehouse.read(STAR_PROGRESS), "step") == [(3,), (4,)]


def test_read_fails_on_missing_table_or_schema_mismatch(warehouse):
    with pytest.raises(WarehouseError, match="no table"):
        warehouse.read(SALES)
    warehouse.create(Table("sales", {"amount": "string"}))
    with pytest.raises(WarehouseError, match="other columns"):
        warehouse.read(SALES)


def test_warehouse_location_can_contain_spaces(spark, tmp_path, sales):
    warehouse = Warehouse(spark, str(tmp_path / "flight data"))
    warehouse.append(SALES, sales((1, 10)))
    assert (
        rows(warehouse.read(SALES))
        == read_rows_without_spark(warehouse, SALES)
        == [(10, 1)]
    )


def test_intermediate_tables_are_stored_in_shared_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if checkpoint_dir is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir := str(tmp_path))
    for path in (
        scratch_path(spark, "test"),
        *materialize(spark.range(3)).inputFiles(),
    ):
        assert Path(urlparse(path).path).is_relative_to(urlparse(checkpoint_dir).path)


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert scoped_files and not any(
        Path(urlparse(path).path).exists() for path in scoped_files
    )
    assert outer_df.count() == 3
