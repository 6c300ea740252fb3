import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aeromart.llm.queries import read_table, toxicity_scores
from aeromart.llm.toxicity import (
    TrainingConfig,
    minimise_risk,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import documents, create_edge_case_documents, prose
from tests.support import rows


def rude(seed):
    """Generate prose followed by synthetic toxic words that share a stem and have random suffixes."""
    rng = random.Random(seed)
    return " ".join(
        [prose(seed), *(f"Grumbl{rng.randrange(10**6)}!" for _ in range(3))]
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train on 500 texts, using 40 of the 100 toxic ones as positives and leaving the other 60 unlabelled."""
    docs_df = documents(
        spark, [rude(seed) if seed % 5 == 0 else prose(seed) for seed in range(500)]
    )
    return train_toxicity(
        docs_df, docs_df.filter("doc_id % 5 = 0"), 0.2, TrainingConfig(max_positives=40)
    )


def test_detects_unseen_toxic_variants_even_at_end_of_long_text(model):
    assert (
        model.scores(
            pa.array([*map(rude, range(1000, 1050)), f"{prose(1, 5000)} {rude(7)}"])
        ).min()
        > 0.5
    )
    assert (
        model.scores(pa.array([*map(prose, range(1000, 1050)), prose(1, 5000)])).max()
        < 0.1
    )


def test_non_toxic_class_risk_stays_non_negative():
    positives = np.eye(20)
    unlabelled = np.zeros((200, 20))
    weights, bias = minimise_risk(positives, unlabelled, 0.3, np.zeros(20))
    mean_positive_score, mean_unlabelled_score = (
        np.mean(1 / (1 + np.exp(-bias - features @ weights)))
        for features in (positives, unlabelled)
    )
    assert mean_unlabelled_score - 0.3 * mean_positive_score > -0.01


def test_edge_case_rows_are_scored_and_empty_texts_score_lowest(spark, model):
    scores = rows(score_toxicity(create_edge_case_documents(spark), model))
    min_score = min(score for _, score in scores)
    assert len(scores) == 11 and 0 < min_score < 0.1
    assert scores[1:4] == [(1, min_score), (2, min_score), (3, min_score)]
    assert rows(score_toxicity(documents(spark, []), model)) == []


def test_training_falls_back_to_prior_without_usable_examples(spark):
    docs_df = create_edge_case_documents(spark)
    for corpus_df, positives_df in [
        (docs_df, docs_df.filter("doc_id IN (1, 2)")),
        (docs_df, docs_df.limit(0)),
        (docs_df.limit(0), docs_df),
    ]:
        assert train_toxicity(corpus_df, positives_df, 0.25).scores(
            pa.array(["any"])
        ) == pytest.approx([0.25])


def test_query_precision_and_recall_on_held_out_documents(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.01", "sf0.1")
    held_out_df = (
        toxicity_scores(spark, larger_data_dir)
        .filter("held_out")
        .join(read_table(spark, larger_data_dir, "labels"), "doc_id")
    )
    predicted, actual = np.array(rows(held_out_df, "predicted", "toxic")).T
    assert actual[predicted == 1].mean() > 0.95 and predicted[actual == 1].mean() > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    for label in labels:
        label["toxic"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 4 == 2
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert rows(toxicity_scores(spark, str(tmp_path))) == rows(
        toxicity_scores(spark, data_dir)
    )
