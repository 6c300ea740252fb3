"""Best-fit packing of documents into training sequences, planned from a histogram of their lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can run on at most ``capacity``
counts, regardless of the number of documents (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). Each piece is then assigned a slot by its rank among pieces of that length.

A null or empty text is encoded as just the end token. Each row is a separate document, so null
and duplicate ids are preserved and duplicate rows are each packed. Pieces of equal length are
assigned slots in a deterministic order based on their ids. Empty input gives no sequences.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm.batches import slice_text_batches
from aeromart.llm.frames import text_or_empty, with_rank
from aeromart.llm.tokens import TextEncoder
from aeromart.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048
BLOCKS_PER_PARTITION = 4


class SlotRun(NamedTuple):
    """Slot assignments for ``count`` pieces of the same length, starting at ``first_rank``.

    They fill consecutive sequences from ``first_sequence``, with ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``, and
    its token ``ids`` as little-endian unsigned 32-bit integers. Other columns are ignored.
    """
    split_batches = partial(
        _encode_and_split, encoder=encoder, capacity=capacity, end_id=end_id
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within that sequence to rows with ``doc_id``, ``piece`` and ``length``.

    Other columns are preserved; existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    spark = pieces.sparkSession
    row_id = F.monotonically_increasing_id().alias("serial")
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"), "length", row_id
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} piece(s) are not between 1 and {capacity} tokens long"
        )

    num_blocks = BLOCKS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_pieces = sum(histogram.values())
    blocks_per_length = [
        (length, 1 + count * num_blocks // num_pieces)
        for length, count in histogram.items()
    ]
    with_block_counts = materialized.join(
        _broadcast_integers(spark, ("length", "blocks"), blocks_per_length), "length"
    )
    block = F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.col("blocks"))
    ranked = with_rank(
        with_block_counts, F.col("length"), block, ["row.doc_id", "row.piece", "serial"]
    )

    plan = _broadcast_integers(spark, SlotRun._fields, plan_slots(histogram, capacity))
    return (
        ranked.join(plan, "length")
        .filter("rank >= first_rank AND rank < first_rank + count")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, plus ``doc_ids`` and ``offsets`` for the attention mask."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same layout are tracked as one range. Each length adds at most two ranges and
    visits none twice, so the plan has fewer than ``2 * capacity ** 2`` runs regardless of the counts,
    and in practice a few per length.
    """
    runs = []
    ranges = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, num_sequences = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            num_used = min(num_sequences, (count - rank) // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            insort(
                ranges, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_sequences:
                insort(
                    ranges,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
    return runs


def _broadcast_integers(
    spark: SparkSession, column_names: tuple[str, ...], rows: list[tuple]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return F.broadcast(
        spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
    )


def _encode_and_split(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "doc_id": "int64",
            "piece": "int32",
            "start": "int64",
            "length": "int64",
            "ids": "binary",
        }
    )
    end_token = np.array([end_id], np.uint32)
    for batch in slice_text_batches(batches):
        pieces = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            token_ids = np.concatenate([encoder.encode(text), end_token], dtype="<u4")
            for piece_idx, end in enumerate(
                range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
            ):
                start = max(end - capacity, 0)
                pieces.append(
                    (
                        doc_id,
                        piece_idx,
                        start,
                        end - start,
                        token_ids[start:end].tobytes(),
                    )
                )
        yield pa.record_batch(list(zip(*pieces)), schema=schema)
