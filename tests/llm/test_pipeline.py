import logging
from collections import Counter

import pyarrow.parquet as pq

from aeromart.sources.scratch import materialize
from corpus_pipeline import STAGES, remove_near_copies, run_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, create_dataframe, rows


def test_stages_drop_expected_documents_and_pack_the_rest(spark):
    injected_rows = [
        (10, prose(10).replace(" ", " | "), "a"),
        (11, prose(5), "a"),
        (12, f"{prose(7)} more", "a"),
    ]
    docs_df, ids_by_stage = (
        with_conflicting_columns(
            create_dataframe(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS + injected_rows)
        ),
        [],
    )
    input_dtypes = docs_df.dtypes
    for _, stage in STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        ids_by_stage.append([doc_id for doc_id, in rows(docs_df, "doc_id")])
    assert ids_by_stage[:3] == [
        [-1, 4, 5, 5, 6, 6, 11, 12, None],
        [4, 6, 6, 11, 12, None],
        [4, 6, 6, 11, None],
    ]
    assert Counter(ids_by_stage[3]) == {4: 1, 6: 4, 11: 2, None: 2}
    assert [
        doc_id for doc_id, in rows(docs_df.filter("piece = 0"), "doc_id")
    ] == ids_by_stage[3]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    packed_df = run_pipeline(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()


def test_large_near_duplicate_group_keeps_one_document_and_skips_subset_join(
    spark, caplog
):
    words = [f"w{position}" for position in range(150)]
    texts = [
        " ".join([*words[: doc_id % 150], f"edit{doc_id}", *words[doc_id % 150 + 1 :]])
        for doc_id in range(300)
    ]
    with caplog.at_level(logging.INFO, "aeromart.llm.jaccard"):
        assert rows(
            remove_near_copies(spark, documents(spark, texts), ""), "doc_id"
        ) == [(0,)]
    assert "sets of up to 0 shingles are joined by their subsets" in caplog.messages
