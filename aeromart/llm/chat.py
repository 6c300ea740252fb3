"""Format conversations as training windows within a token budget.

Spans of whole turns are selected using prefix sums of token counts. Every window starts with the opening
system turn, if any, and repeats a limited amount of history. The loss mask covers only assistant texts
that are new in a window, so each is trained on once. Texts are shuffled once. Long conversations are the
exception: they are first ranked with a range-partitioned sort and split into segments that are formatted
independently, so no task holds an entire long conversation, even if all its turns are identical.

Turns are ordered by ``turn``, nulls last, with ties broken by role and by text prefix, length and hash.
Duplicate rows are separate turns. A null role or text is treated as empty, and rows with a null ``conv_id``
form one conversation. Nothing is truncated or dropped: a turn that does not fit gets its own window, flagged
``over_budget``, and a system turn that uses the whole budget is not repeated. Other columns are
ignored, and empty input produces an empty result.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aeromart.llm.batches import slice_text_batches
from aeromart.llm.chat_template import (
    END_OF_TURN,
    escape,
    header,
    parse_turns,
    unescape,
)
from aeromart.llm.frames import flag_possible_matches, materialize_lookup, text_or_empty
from aeromart.llm.tokens import TextEncoder
from aeromart.operators.keys import add_global_row_number
from aeromart.sources.scratch import materialize

ROWS_PER_BATCH = 256
# Range partitioning samples the sort keys to choose its bounds, so limit how much text a key contains.
SORT_KEY_CHARS = 64

WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "repeated_turns": pa.int32(),
        "next_turn": pa.int64(),
        "over_budget": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on tokens per window, repeated history, and the number of turns a task formats at a time."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256

    def __post_init__(self):
        if (
            min(self.tokens, self.segment_turns) < 1
            or min(self.history_turns, self.history_tokens) < 0
        ):
            raise ValueError(
                "a window and a segment must hold something, and history cannot be negative"
            )


class _Turn(NamedTuple):
    rank: int
    role: str
    parts: tuple[str, str, str]
    ids: list[np.ndarray]

    @property
    def tokens(self) -> int:
        return sum(map(len, self.ids))


def format_conversations(
    turns: DataFrame, encoder: TextEncoder, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training windows with ``WINDOW_SCHEMA``.

    ``first_turn`` is the zero-based index of a window's first new turn; ``repeated_turns`` turns precede it.
    ``next_turn`` is the next window's ``first_turn``, or null for the last window.
    ``loss_spans`` are code point offsets into ``text``, and ``loss_mask`` marks the same spans in the token ``ids``.
    """
    normalized = turns.select(
        F.col("conv_id").cast("bigint"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    long_conversations = materialize(
        normalized.groupBy("conv_id")
        .count()
        .where(F.col("count") > budget.segment_turns)
    )
    flagged = flag_possible_matches(normalized, long_conversations, "conv_id")
    ranked = rank_turns(flagged.where("possible"))
    # Rank of the last turn whose window may need to repeat this turn as context.
    max_rank_sql = f"IF(rank = 0 AND role = 'system', group_rows - 1, least(rank + {budget.history_turns}, group_rows - 1))"
    segments = F.expr(
        f"sequence(rank DIV {budget.segment_turns}, {max_rank_sql} DIV {budget.segment_turns})"
    )
    single_segment = flagged.where("NOT possible").withColumn("segment", F.lit(0))
    segmented = ranked.withColumn("segment", F.explode(segments)).unionByName(
        single_segment, allowMissingColumns=True
    )

    def format_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_batches_to_records(batches), itemgetter("conv_id", "segment"))
        return _records_to_batches(
            (
                window
                for key, rows in groups
                for window in _build_segment_windows(*key, rows, encoder, budget)
            ),
            WINDOW_SCHEMA,
        )

    sort_keys = "conv_id", "segment", "rank", *_turn_order()
    ordered = (
        segmented.repartition("conv_id", "segment")
        .sortWithinPartitions(*sort_keys)
        .drop("turn", "possible")
    )
    return ordered.mapInArrow(format_segments, from_arrow_schema(WINDOW_SCHEMA))


def rank_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``rank`` in its conversation, and the conversation's turn count as ``group_rows``."""
    # The input partition id lets range partitioning split identical rows, and is stable across task retries.
    tagged = turns.withColumns(
        {"origin": F.spark_partition_id(), "conversation": F.struct("conv_id")}
    )
    numbered = add_global_row_number(
        tagged, ["conv_id", *_turn_order(), "origin"], "place"
    )
    offsets = numbered.groupBy("conversation").agg(
        F.min("place").alias("first"), F.count("*").alias("group_rows")
    )
    rank = (F.col("place") - F.col("first")).alias("rank")
    return numbered.join(materialize_lookup(offsets), "conversation").select(
        *turns.columns, rank, "group_rows"
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute a ``DIGEST_SCHEMA`` row per conversation from its formatted text alone, to audit the training input.

    The hashes cover each turn's role and text, each followed by a line feed, and the unescaped text under
    the loss mask. A conversation whose windows are contiguous and in order is hashed before the shuffle.
    Otherwise its windows are shuffled and hashed incrementally, one at a time.
    """

    def digest_before_shuffle(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_text_batches(batches):
            for conv_id, rows in groupby(batch.to_pylist(), itemgetter("conv_id")):
                rows = list(rows)
                is_complete = [0, *(row["next_turn"] for row in rows)] == [
                    *(row["first_turn"] for row in rows),
                    None,
                ]
                yield from (
                    [
                        {
                            "conv_id": conv_id,
                            "text": "",
                            "digest": _compute_digest(conv_id, rows),
                        }
                    ]
                    if is_complete
                    else rows
                )

    def digest_after_shuffle(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, digest), rows in groupby(
            _batches_to_records(batches), itemgetter("conv_id", "digest")
        ):
            yield digest or _compute_digest(conv_id, rows)

    projected = windows.select(
        "conv_id", "first_turn", "repeated_turns", "next_turn", "text", "loss_spans"
    )
    partial_schema = pa.schema(
        [
            *map(WINDOW_SCHEMA.field, projected.columns),
            pa.field("digest", pa.struct(DIGEST_SCHEMA)),
        ]
    )
    partial_results = projected.mapInArrow(
        lambda batches: _records_to_batches(
            digest_before_shuffle(batches), partial_schema
        ),
        from_arrow_schema(partial_schema),
    )
    ordered = partial_results.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return ordered.mapInArrow(
        lambda batches: _records_to_batches(
            digest_after_shuffle(batches), DIGEST_SCHEMA
        ),
        from_arrow_schema(DIGEST_SCHEMA),
    )


def choose_spans(
    token_counts: Sequence[int], start: int, max_tokens: int, budget: WindowBudget
) -> Iterator[tuple[int, int, int]]:
    """Split the turns from ``start`` onward into spans with a budget of ``max_tokens`` each.

    Yields the indices of each span's first history turn, first new turn and exclusive end.
    """
    prefix_sums = list(accumulate(token_counts, initial=0))
    while start < len(token_counts):
        history_budget = min(budget.history_tokens, max_tokens - token_counts[start])
        history_start = bisect_left(
            prefix_sums,
            prefix_sums[start] - history_budget,
            max(start - budget.history_turns, 0),
            start,
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + max_tokens) - 1,
            start + 1,
        )
        yield history_start, start, end
        start = end


def _turn_order() -> list[Column]:
    text_keys = [
        F.substring("text", 1, SORT_KEY_CHARS),
        F.octet_length("text"),
        F.xxhash64("text"),
    ]
    return [F.asc_nulls_last("turn"), F.col("role"), *text_keys]


def _build_segment_windows(
    conv_id: int,
    segment: int,
    rows: Iterable[dict],
    encoder: TextEncoder,
    budget: WindowBudget,
) -> Iterator[dict]:
    """Yield the windows for one segment. ``rank`` and ``group_rows`` are null for a whole, unranked conversation."""
    turns = []
    for index, row in enumerate(rows):
        parts = header(row["role"]), escape(row["text"]), END_OF_TURN
        turns.append(
            _Turn(
                row["rank"] or index,
                row["role"],
                parts,
                [encoder.encode(part) for part in parts],
            )
        )
    n_turns = row["group_rows"] or len(turns)
    has_repeatable_system_turn = (
        turns[0].rank == 0
        and turns[0].role == "system"
        and turns[0].tokens < budget.tokens
    )
    system_turns = (
        [turns.pop(0)] if has_repeatable_system_turn and len(turns) > 1 else []
    )
    available_tokens = budget.tokens - sum(turn.tokens for turn in system_turns)
    n_prior_turns = sum(turn.rank < segment * budget.segment_turns for turn in turns)
    for history_start, start, end in choose_spans(
        [turn.tokens for turn in turns], n_prior_turns, available_tokens, budget
    ):
        n_repeated = (
            0 if segment == start == 0 else len(system_turns) + start - history_start
        )
        next_turn = turns[end - 1].rank + 1
        window = _build_window(
            system_turns + turns[history_start:end], n_repeated, budget
        )
        yield {
            "conv_id": conv_id,
            "next_turn": next_turn if next_turn < n_turns else None,
            **window,
        }


def _build_window(
    turns: Sequence[_Turn], n_repeated: int, budget: WindowBudget
) -> dict:
    parts = [part for turn in turns for part in turn.parts]
    ids = [part for turn in turns for part in turn.ids]
    part_loss_mask = np.zeros(len(parts), bool)
    part_loss_mask[3 * n_repeated + 1 :: 3] = [
        turn.role == "assistant" for turn in turns[n_repeated:]
    ]
    offsets = list(accumulate(map(len, parts), initial=0))
    return {
        "first_turn": turns[n_repeated].rank,
        "repeated_turns": n_repeated,
        "over_budget": sum(map(len, ids)) > budget.tokens,
        "text": "".join(parts),
        "loss_spans": [
            (offsets[index], offsets[index + 1])
            for index in np.flatnonzero(part_loss_mask)
        ],
        "ids": np.concatenate(ids).view(np.int32),
        "loss_mask": np.repeat(part_loss_mask, [len(part) for part in ids]),
    }


def _compute_digest(conv_id: int, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        new_turns = parse_turns(window["text"])[window["repeated_turns"] :]
        loss_text = "".join(
            unescape(window["text"][span["start"] : span["end"]])
            for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        for name, increment in zip(
            counts, (len(new_turns), len(loss_text), len(window["text"]), 1)
        ):
            counts[name] += increment
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _batches_to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        record for batch in slice_text_batches(batches) for record in batch.to_pylist()
    )


def _records_to_batches(
    records: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(records, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
