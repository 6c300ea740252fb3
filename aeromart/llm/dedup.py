"""Exact deduplication by progressive refinement.

Texts are grouped by length, and those with the same length by a prefix hash. Only the remaining
duplicate candidates are hashed in full, before any shuffle, and texts with equal SHA-256 digests are
treated as equal. Every grouping uses map-side aggregation, so even a heavily duplicated text shuffles
only one row per task.

A null text equals the empty string. A null ``doc_id`` sorts before any other. Identical rows are
ordinary duplicates, so exactly one row per text is kept even when the largest id is tied.
Empty input produces an empty result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.frames import (
    flag_possible_matches,
    materialize_lookup,
    row_order,
    text_or_empty,
)
from aeromart.sources.scratch import materialize

PREFIX_CHARS = 64


def mark_duplicates(
    docs: DataFrame,
    carry: Sequence[Column | str] = (),
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Mark exact duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Among rows with equal text, the one with the largest ``doc_id`` is marked ``kept``, and its id is
    the group's ``keep_id``. Other columns are ignored.
    """
    hashed = _with_digests(docs, F.struct("doc_id", *carry), prefix_chars)
    rows = materialize(hashed.withColumn("serial", F.monotonically_increasing_id()))
    row_key = F.struct("row.doc_id", "serial")
    candidates = rows.filter(F.isnotnull("digest"))
    groups = candidates.groupBy("digest").agg(
        F.max(row_key).alias("keeper"), F.count("*").alias("group_size")
    )
    singletons = rows.filter(F.isnull("digest")).withColumns(
        {"keeper": row_key, "group_size": F.lit(1)}
    )
    marked = candidates.join(materialize_lookup(groups), "digest").unionByName(
        singletons
    )
    return marked.select(
        "row.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("keeper.serial")).alias("kept"),
        *(
            F.col("row")[name].alias(name)
            for name in rows.schema["row"].dataType.names[1:]
        ),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that :func:`mark_duplicates` keeps, with all columns. Only duplicate candidates are shuffled."""
    rows = _with_digests(docs, F.struct("*"), prefix_chars)
    deduplicated = (
        rows.filter("possible")
        .groupBy("digest")
        .agg(F.max_by("row", row_order()).alias("row"))
    )
    return (
        rows.filter("NOT possible").select("row.*").union(deduplicated.select("row.*"))
    )


def _with_digests(docs: DataFrame, row_struct: Column, prefix_chars: int) -> DataFrame:
    """Return each ``row`` with a ``possible`` duplicate flag and, for flagged rows only, a full-text ``digest``."""
    text = text_or_empty()
    blocking_key = F.struct(
        F.octet_length(text).alias("length"),
        F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"),
    ).alias("outline")
    doc_keys = materialize(
        docs.select(blocking_key, F.octet_length(text).alias("length"))
    )
    duplicate_lengths = materialize_lookup(_find_duplicate_keys(doc_keys, "length"))
    duplicate_keys = materialize(
        _find_duplicate_keys(
            doc_keys.join(duplicate_lengths, "length", "left_semi"), "outline"
        )
    )
    flagged = flag_possible_matches(
        docs.select(row_struct.alias("row"), text.alias("text"), blocking_key),
        duplicate_keys,
        "outline",
    )
    return flagged.select(
        "row",
        "possible",
        F.when(F.col("possible"), F.unhex(F.sha2("text", 256))).alias("digest"),
    )


def _find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).count().filter("count > 1").select(key)
