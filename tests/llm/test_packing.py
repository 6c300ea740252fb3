import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aeromart.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from aeromart.llm.queries import packed_pieces, read_table
from aeromart.llm.tokens import TextEncoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_edge_case_texts,
    documents,
    create_edge_case_documents,
)
from tests.support import create_dataframe, rows

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\xa0",
        "\x1c",
        "\x85",
        "　",
        "'s",
        "'",
        "a",
        "12",
        "é",
        "!",
    ]
)


def compute_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def get_contiguous_bin_loads(slots):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@settings(deadline=None, max_examples=500)
@given(
    st.lists(FRAGMENTS | st.text(st.characters(max_codepoint=0x7FF)), max_size=12).map(
        "".join
    )
)
@example("one <|endoftext|> two")
@example("日本語 😀" + " " * 5000 + "x")
@example("x" * 5000)
def test_token_ids_match_tokenizers_library(encoder, tokenizer, text):
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_edge_case_token_ids_match_tokenizers_library(encoder, tokenizer):
    for text in generate_edge_case_texts():
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_encoder_supports_other_tokenizer_types(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  Words"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert TextEncoder(spark, path).encode(text).tolist() == expected


@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    slots = [
        (
            run.first_sequence + sequence_index,
            run.first_offset + slot_index * run.length,
            run.length,
        )
        for run in plan_slots(Counter(lengths), 20)
        for sequence_index, slot_index in (
            divmod(rank, run.per_sequence) for rank in range(run.count)
        )
    ]
    assert sorted(length for _, _, length in slots) == sorted(lengths)
    assert get_contiguous_bin_loads(slots) == compute_best_fit_loads(lengths, 20)


def test_plan_size_is_bounded_for_large_piece_counts():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 20_000
    )


def test_query_packs_all_document_tokens(spark, data_dir, tokenizer):
    packed_df, expected = packed_pieces(spark, data_dir), []
    for doc_id, text in rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        starts = sorted({0, *range(len(token_ids) - 2048, 0, -2048)})
        pieces = enumerate(zip(starts, np.split(token_ids, starts[1:])))
        expected += [
            (doc_id, piece_index, start, len(piece_tokens), zlib.crc32(piece_tokens))
            for piece_index, (start, piece_tokens) in pieces
        ]
    assert (
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    loads = get_contiguous_bin_loads(rows(packed_df, "sequence_id", "offset", "length"))
    assert loads == compute_best_fit_loads([piece[3] for piece in expected], 2048)


def test_only_first_piece_can_be_shorter_than_capacity(spark, encoder):
    pieces_df = split_into_pieces(
        documents(spark, [None, " a" * 3, " a" * 4, " a" * 7]), encoder, capacity=4
    )
    expected = [(0, 0, 1), (1, 0, 4), (2, 0, 1), (2, 1, 4), (3, 0, 4), (3, 4, 4)]
    assert rows(pieces_df, "doc_id", "start", "length") == expected


def test_packing_edge_case_rows_preserves_all_tokens(spark, encoder, tokenizer):
    pieces_df = split_into_pieces(
        create_edge_case_documents(spark), encoder
    ).selectExpr("*", "'old' AS offset", "'extra' AS rank")
    packed_df = pack_pieces(pieces_df)
    token_counts = Counter()
    assert packed_df.columns[-3:] == ["rank", "sequence_id", "offset"]
    for _, token_bytes, doc_ids, offsets in rows(assemble_sequences(packed_df)):
        assert len(token_bytes) <= 4 * 2048
        for doc_id, piece_tokens in zip(
            doc_ids, np.split(np.frombuffer(token_bytes, "<u4"), offsets[1:])
        ):
            token_counts.update((doc_id, token) for token in piece_tokens.tolist())
    assert token_counts == Counter(
        (row[0], token)
        for row in EDGE_CASE_ROWS
        for token in [*tokenizer.encode(row[1] or "").ids, 0]
    )


def test_empty_input_returns_no_sequences_and_oversized_piece_raises(spark, encoder):
    assert rows(pack_pieces(split_into_pieces(documents(spark, []), encoder))) == []
    with pytest.raises(ValueError, match="1 piece"):
        pack_pieces(
            create_dataframe(
                spark, "doc_id bigint, piece int, length bigint", [(1, 0, 9)]
            ),
            capacity=8,
        )
