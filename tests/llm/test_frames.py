from pyspark.sql import functions as F

from aeromart.llm import frames
from aeromart.llm.frames import (
    flag_possible_matches,
    left_join_sparse,
    sample_documents,
    binary_search,
    with_rank,
)
from tests.support import rows


def test_skewed_group_is_ranked_across_partitions_without_gaps(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    ranked_df = with_rank(
        session.range(1000), F.when(F.col("id") < 10, 1), F.expr("id DIV 20"), ["id"]
    )
    assert rows(ranked_df) == [(n, n, 10) for n in range(10)] + [
        (n + 10, n, 990) for n in range(990)
    ]
    assert (
        max(
            count
            for _, count in rows(ranked_df.groupBy(F.spark_partition_id()).count())
        )
        < 300
    )


def test_binary_search_finds_every_value_in_arrays_of_any_length(spark):
    evens_df = spark.range(35).selectExpr(
        "id", "slice(sequence(0, 70, 2), 1, int(id)) AS evens"
    )
    targets_df = evens_df.withColumn(
        "wanted", F.explode(F.sequence(F.lit(-1), F.lit(70)))
    )
    matches_df = targets_df.select(
        "id", "wanted", binary_search("evens", F.col("wanted")).alias("position")
    ).dropna()
    assert rows(matches_df) == [
        (length, 2 * index, index) for length in range(35) for index in range(length)
    ]


def test_sparse_join_is_correct_with_saturated_bitmap(spark, monkeypatch):
    left_df = spark.range(2000)
    right_df = spark.range(0, 2000, 4).withColumn("note", F.col("id") + 1)
    assert (
        500
        <= flag_possible_matches(left_df, right_df, "id").filter("possible").count()
        < 510
    )
    monkeypatch.setattr(frames, "BITMAP_ROWS", 4)
    assert rows(left_join_sparse(left_df, right_df, "id")) == [
        (n, None if n % 4 else n + 1) for n in range(2000)
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(5000).selectExpr(
        "nullif(id % 2000, 0) AS doc_id", "string(id) AS text"
    )
    sample = rows(sample_documents(docs, 50))
    assert len({doc_id for doc_id, _ in sample} - {None}) == len(sample) == 50
    assert rows(sample_documents(docs.repartition(3), 50)) == sample
