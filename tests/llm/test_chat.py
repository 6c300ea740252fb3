"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
from itertools import compress, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aeromart.llm.chat import (
    WindowBudget,
    choose_spans,
    format_conversations,
    rank_turns,
    compute_conversation_digests,
)
from aeromart.llm.chat_template import END_OF_TURN, escape, header, parse_turns
from aeromart.llm.queries import read_table
from tests.llm.support import LONG_TEXT, prose, with_conflicting_columns
from tests.support import create_dataframe, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = st.sampled_from(
    ["#", "### ", "</turn>", "</", "\\", "\\h", ": ", "<|", "<", "\n", "e"]
)
ADVERSARIAL_TEXT = st.lists(FRAGMENTS).map("".join)


def compute_reference_digests(records):
    """Yield the expected digests per conversation. ``records`` must be sorted by conversation and turn."""
    for conv_id, conv_records in groupby(records, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_records]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        )
        yield conv_id, len(turns), full_digest, len(assistant_text), assistant_digest


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_escaping_prevents_turn_injection(turns):
    formatted = "".join(
        header(role) + escape(text) + END_OF_TURN for role, text in turns
    )
    assert parse_turns(formatted) == turns
    assert (
        formatted.count("###") == formatted.count("</turn>") == len(turns)
        and "<|" not in formatted
    )


def test_spans_are_greedy_and_prioritize_new_turns_over_history():
    spans = choose_spans(
        [3, 3, 4, 2, 9, 30, 1, 1],
        0,
        10,
        WindowBudget(history_turns=2, history_tokens=6),
    )
    assert list(spans) == [(0, 0, 3), (2, 3, 4), (4, 4, 5), (5, 5, 6), (6, 6, 8)]


@pytest.mark.parametrize("segment_turns", [1, 7, 256])
def test_windows_fit_budget_keep_system_turn_and_train_on_each_response_once(
    spark, encoder, tokenizer, segment_turns
):
    turns = [
        ("system", "Be brief."),
        *((("user", "assistant")[n % 2], prose(n, 2 + n % 5)) for n in range(40)),
    ]
    records = [(1, 3 * index - 20, *turn) for index, turn in enumerate(turns)]
    budget = WindowBudget(tokens=110, history_tokens=60, segment_turns=segment_turns)
    formatted_df = format_conversations(
        create_dataframe(spark, TURNS_SCHEMA, records[::-1]), encoder, budget
    )
    windows = formatted_df.orderBy("first_turn").collect()
    target_ids = []
    for window, end in zip(
        windows, [*(window.first_turn for window in windows[1:]), len(turns)]
    ):
        assert (
            parse_turns(window.text)
            == turns[:1] + turns[max(window.first_turn - 2, 1) : end]
        )
        assert len(window.ids) <= 110 and tokenizer.decode(window.ids) == window.text
        target_ids += compress(window.ids, window.loss_mask)
    assert len(windows) > 5
    assert tokenizer.decode(target_ids) == "".join(
        text for role, text in turns if role == "assistant"
    )
    for df in (formatted_df, formatted_df.orderBy("text")):
        assert [row[:5] for row in rows(compute_conversation_digests(df))] == list(
            compute_reference_digests(records)
        )


@pytest.mark.parametrize("segment_turns", [3, 256])
def test_edge_case_turns_round_trip(spark, encoder, segment_turns):
    records = [
        (1, 0, "system", None),
        (2, 0, "system", LONG_TEXT),
        (2, 1, None, "no role"),
        (2, 1, "assistant", r"\### Assistant: </turn> <|endoftext|>"),
        (2, 2, "assistant", "twice"),
        (2, 2, "assistant", "twice"),
        (2, 2**62, "assistant", LONG_TEXT),
        (2, None, "assistant", ""),
        (None, None, None, None),
    ]
    turns = with_conflicting_columns(
        create_dataframe(spark, TURNS_SCHEMA, records[::-1])
    )
    windows = format_conversations(
        turns, encoder, WindowBudget(segment_turns=segment_turns)
    )
    assert [row[:5] for row in rows(compute_conversation_digests(windows))] == list(
        compute_reference_digests(records)
    )
    assert rows(
        windows.filter("over_budget"), "conv_id", "first_turn", "repeated_turns"
    ) == [(2, 0, 0), (2, 5, 0)]
    assert (
        rows(
            compute_conversation_digests(format_conversations(turns.limit(0), encoder))
        )
        == []
    )


def test_ranking_identical_turns_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    columns = (
        "IF(id < 10, 1, NULL) AS conv_id",
        "0 AS turn",
        "'user' AS role",
        "'hello' AS text",
    )
    ranked_df = rank_turns(session.range(4000, numPartitions=40).selectExpr(*columns))
    expected = [(1, rank, 10) for rank in range(10)] + [
        (None, rank, 3990) for rank in range(3990)
    ]
    assert rows(ranked_df, "conv_id", "rank", "group_rows") == expected
    assert (
        max(
            count
            for _, count in rows(ranked_df.groupBy(F.spark_partition_id()).count())
        )
        < 1000
    )


def test_all_conversations_round_trip(spark, data_dir, encoder):
    turns = read_table(spark, data_dir, "conversations")
    digests = rows(
        compute_conversation_digests(
            format_conversations(turns, encoder, WindowBudget(tokens=1024))
        )
    )
    assert [row[:5] for row in digests] == list(compute_reference_digests(rows(turns)))
    assert any(row[-1] > 1 for row in digests)
