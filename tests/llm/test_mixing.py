import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeromart.llm.mixing import (
    MixConfig,
    round_all_probabilities,
    mix_documents,
    pivotal_round,
    plan_mix,
)
from aeromart.llm.queries import source_mix
from tests.llm.support import DOCUMENTS_SCHEMA, documents, create_edge_case_documents
from tests.support import create_dataframe, rows


def summarize_by_source(plan_df):
    return rows(
        plan_df.groupBy("source", "source_size", "target").agg(
            F.sum("taken"), F.max("size")
        )
    )


def test_pivotal_round_preserves_weighted_sum_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = [0.3, 0.9, 0.0, 0.5, 1.0, 0.2]
    sizes = [50, 7, 3, 7, 2, 1]
    outcomes = np.array(
        [pivotal_round(probabilities, sizes, rng.random(6)) for _ in range(20_000)]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_short_documents_offset_rounding_error_of_long_document():
    rng = np.random.default_rng(0)
    sizes = [600, *range(60, 0, -1)]
    selections = np.array(
        [
            round_all_probabilities(
                [0.5] * len(sizes), sizes, rng.random(len(sizes)), 2
            )
            for _ in range(200)
        ]
    )
    assert np.abs(selections @ sizes - sum(sizes) / 2).max() <= 10
    assert selections.mean(axis=0) == pytest.approx(0.5, abs=0.15)


def test_weights_cycle_in_code_point_order_and_excess_is_fully_redistributed(spark):
    source_sizes = {"B": 10, "a": 40, "é": 200, None: 150}
    docs_df = create_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [(size, "w " * size, source) for source, size in source_sizes.items()],
    )
    targets = rows(
        plan_mix(docs_df, MixConfig((5, 2, 1), total_share=1.1)), "source", "target"
    )
    assert dict(targets) == pytest.approx(
        {"B": 20, "a": 80, "é": 340 / 6, None: 340 * 5 / 6}
    )


def test_multilevel_sampling_meets_targets_and_is_deterministic(spark):
    rng = random.Random(0)
    config = MixConfig({"hot": 3, None: 1}, fan_in=8)
    sources = rng.choices(["hot", None, "unlisted"], [4, 1, 1], k=600)
    doc_rows = [
        (doc_id, "w " * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    plan_df = plan_mix(create_dataframe(spark, DOCUMENTS_SCHEMA, doc_rows), config)
    for source, _, target, sampled_size, max_doc_size in summarize_by_source(plan_df):
        assert abs(sampled_size - target) <= max_doc_size / 2 + 1e-6
        assert (target == 0) == (source == "unlisted")
    mixed_df = mix_documents(
        create_dataframe(spark, DOCUMENTS_SCHEMA, doc_rows[::-1]).repartition(5), config
    )
    assert Counter(doc_id for doc_id, in rows(mixed_df, "doc_id")) == Counter(
        dict(rows(plan_df, "doc_id", "copies"))
    )


def test_mixing_edge_case_rows_preserves_schema(spark):
    docs_df = create_edge_case_documents(spark)
    config = MixConfig((1,), total_share=9)
    mixed_df = mix_documents(docs_df, config)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(doc_id for doc_id, in rows(mixed_df, "doc_id")) == {
        -1: 2,
        4: 2,
        5: 4,
        6: 4,
        None: 2,
    }
    assert rows(plan_mix(docs_df, config), "size", "taken") == [(0, 0)] * 4 + [
        (80, 160)
    ] * 6 + [(60_000, 120_000)]


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert rows(plan_mix(documents(spark, []), MixConfig((1,)))) == []
    with pytest.raises(ValueError):
        MixConfig({"web": -1})


def test_query_meets_targets_within_half_of_max_document_size(spark, data_dir):
    plan_df = source_mix(spark, data_dir)
    _, source_sizes, targets, sampled_sizes, max_doc_sizes = map(
        np.array, zip(*summarize_by_source(plan_df))
    )
    assert targets.sum() == pytest.approx(1.5 * source_sizes.sum())
    assert all(targets <= 2 * source_sizes) and all(
        abs(sampled_sizes - targets) <= max_doc_sizes / 2 + 1e-6
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    assert plan_df.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
