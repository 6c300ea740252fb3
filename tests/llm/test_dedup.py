from aeromart.llm import dedup
from aeromart.llm.dedup import drop_exact_duplicates, mark_duplicates
from aeromart.llm.queries import exact_copies
from tests.llm.support import documents, create_edge_case_documents
from tests.support import assert_matches_sql, rows


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(exact_copies(spark, data_dir).toArrow(), exact_copies, data_dir)


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    docs = documents(spark, ["abc1", "abc2", "abc1", "xyz1", "abc12", "ABC1"])
    assert rows(
        dedup._with_digests(docs, docs.doc_id, prefix_chars=3).dropna(), "row"
    ) == [(0,), (1,), (2,)]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5)]
    assert rows(mark_duplicates(docs, prefix_chars=3)) == [
        (0, 2, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
        *unique_rows,
    ]


def test_keeps_exactly_one_row_per_edge_case_text(spark):
    docs = create_edge_case_documents(spark)
    marked_rows = rows(mark_duplicates(docs))
    assert [row[:3] for row in marked_rows if not row[3]] == [
        (-1, 6, 2),
        (1, 2, 3),
        (5, 5, 2),
        (None, 2, 3),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [(doc_id,) for doc_id in (2, 3, 4, 5, 6, 6, None)]
    assert (
        rows(deduplicated_df, "doc_id")
        == [row[:1] for row in marked_rows if row[3]]
        == expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(mark_duplicates(documents(spark, [])))
        == rows(drop_exact_duplicates(documents(spark, [])))
        == []
    )
