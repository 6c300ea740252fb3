"""Reshaping helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that expands a row or an aggregate into one row per variant.

    Each row has the variant's name in ``label_col``, followed by its columns, which must
    have the same names and types in every variant.
    """
    names = list(next(iter(variants.values())))
    exprs = [
        expr
        for variant, columns in variants.items()
        for expr in (F.lit(variant), *map(columns.get, names))
    ]
    return F.stack(F.lit(len(variants)), *exprs).alias(label_col, *names)


def content_checksum(columns: Iterable[str]) -> Column:
    """Aggregate rows into an order-independent checksum. Collisions are possible but very unlikely."""
    names = sorted(columns)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*names, *map(F.isnull, names)).cast("decimal(28,0)")
    return F.struct(F.count("*").alias("rows"), F.sum(row_hash).alias("hashes")).alias(
        "checksum"
    )
