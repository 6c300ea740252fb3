"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from aeromart.errors import AeromartError
from aeromart.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PATHS_IN_SCOPE: ContextVar[list[str]] = ContextVar("paths_in_scope")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is deleted recursively on application exit."""
    shared = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    path = f"{_application_folder(spark.sparkContext, shared)}/{prefix}-{uuid4().hex}"
    _PATHS_IN_SCOPE.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, clean up the scratch paths that this thread allocated inside the block."""
    token = _PATHS_IN_SCOPE.set(paths := [])
    try:
        yield
    finally:
        _PATHS_IN_SCOPE.reset(token)
        for parent_dir, _, name in (path.rpartition("/") for path in paths):
            Folder(spark, parent_dir).discard(name)


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to shared storage and read it back.

    This truncates the lineage, enables column pruning in later steps, and gives the optimizer the actual
    size of the result when it chooses between a broadcast and a shuffle join.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_parts(df: DataFrame, partition_col: str) -> Callable[[int], DataFrame]:
    """Materialize ``df`` partitioned by ``partition_col`` and return a function that reads only one partition's files."""
    spark, schema = df.sparkSession, df.schema
    path = scratch_path(spark, "parts")
    df.withColumn("part", df[partition_col]).write.partitionBy("part").parquet(path)
    return lambda partition: spark.read.schema(schema).parquet(
        f"{path}/part={partition}"
    )


@cache
def _application_folder(context, shared: str | None) -> str:
    if not shared:
        if context.master.partition("[")[0] != "local":
            raise AeromartError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared = "file://" + tempfile.gettempdir()
    return Folder(SparkSession.active(), shared).create_temporary("aeromart")
