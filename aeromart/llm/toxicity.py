"""Train and apply a toxicity classifier using positive-unlabelled (PU) learning.

Moderation provides confirmed toxic examples but no reliable negatives. Given the class prior, the
negative risk is estimated as the loss on unlabelled documents minus the prior-weighted loss on
positives. An estimate below zero indicates overfitting, so training reverses the gradient when that
happens (Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017).

Features are hashed words and word prefixes, which match inflected forms. Spark counts them and selects
those associated with the positives; NumPy fits their weights on a matrix of bounded size. A score depends
only on the document's full text. Null text is treated as empty and gets the lowest score. Rows are scored
independently, so null ids and duplicate rows pass through, and empty input gives an empty result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm.batches import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    Words,
    build_list_array,
    mark_run_starts,
    slice_text_batches,
)
from aeromart.llm.frames import sample_documents, text_or_empty
from aeromart.sources.scratch import materialize

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
STEM_BYTES = (4, 5, 6, 7, 8)
FEATURE_BITS = 40
FILTER_BITS = 18
# Length normalization discounts chance matches in long texts. The floor keeps length from masking a toxic passage.
TYPICAL_WORDS, LEAST_WEIGHT = 300, 2 / 3
# Weights indexed by term frequency. Repeats add weight because abusive terms are bursty and chance matches are not.
VOTE_WEIGHTS = np.array([0, 1, 1.5, 2, 2.25, 2.5, 2.75, 3])


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits, feature selection thresholds and optimizer hyperparameters."""

    max_positives: int = 3_000
    max_unlabelled: int = 9_000
    max_features: int = 512
    min_evidence: float = 16.0
    penalty: float = 1e-4
    bias_decay: float = 1e-3
    steps: int = 400
    learning_rate: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with one weight per feature hash. The hashes are sorted in ascending order."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each non-null text is toxic."""
        rows, columns, values = _compute_sparse_features(texts, self.features)
        return _sigmoid(
            self.bias + np.bincount(rows, values * self.weights[columns], len(texts))
        )


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model given the ``doc_id`` of ``confirmed`` positives and ``prior``, the toxic fraction of ``docs``.

    The unlabelled sample is drawn from all documents. If there are no positives, or no feature
    distinguishes them, every text scores ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must lie between 0 and 1")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    positives = sample_documents(texts, config.max_positives, confirmed).withColumn(
        "confirmed", F.lit(True)
    )
    unlabelled = sample_documents(texts, config.max_unlabelled).withColumn(
        "confirmed", F.lit(False)
    )
    sample = materialize(
        positives.union(unlabelled).select("doc_id", "confirmed", "text")
    )
    label_counts = dict(sample.groupBy("confirmed").count().collect())
    features, g_statistics = _select_features(sample, config)
    if not len(features):
        return ToxicityModel(features, g_statistics, _logit(prior))
    schema = "doc_id bigint, confirmed boolean, values array<float>"
    table = sample.mapInArrow(
        partial(_build_feature_rows, features=features), schema
    ).toArrow()
    table = table.sort_by([("confirmed", "ascending"), ("doc_id", "ascending")])
    matrix = (
        pc.list_flatten(table["values"]).to_numpy().reshape(len(table), len(features))
    )
    # Regularize features more the weaker they are relative to the best, favouring stems over the words they match.
    penalties = (
        config.penalty * config.min_evidence * g_statistics.max() / g_statistics**2
    )
    weights, bias = minimise_risk(
        matrix[label_counts[False] :],
        matrix[: label_counts[False]],
        prior,
        penalties,
        config,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` in [0, 1], without a shuffle. Other columns are ignored."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(score_batches, "doc_id bigint, score double")


def minimise_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    penalties: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with Adam and return the non-negative weights and the bias.

    False positives use the sigmoid loss, because a difference of two means needs a bounded loss. False
    negatives use the logistic loss, whose gradient does not vanish on badly misclassified positives.
    """

    def compute_negative_loss(rows: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean loss and its gradient, treating every row as a negative example."""
        scores = _sigmoid(rows @ parameters)
        return scores.mean(), scores * (1 - scores) @ rows / len(rows)

    positives, unlabelled = (
        np.insert(rows, 0, 1, axis=1).astype(np.float32)
        for rows in (positives, unlabelled)
    )
    parameters, penalties = np.zeros(positives.shape[1], np.float32), np.insert(
        penalties, 0, 0
    )
    parameters[0] = _logit(prior)
    momentum = np.zeros_like(penalties)
    variance = np.zeros_like(penalties)
    for step in range(1, config.steps + 1):
        (positive_loss, positive_grad), (unlabelled_loss, unlabelled_grad) = (
            compute_negative_loss(positives),
            compute_negative_loss(unlabelled),
        )
        negative_risk = unlabelled_loss - prior * positive_loss
        negative_risk_grad = unlabelled_grad - prior * positive_grad
        positive_risk_grad = (
            -prior * _sigmoid(-(positives @ parameters)) @ positives / len(positives)
        )
        grad = (
            positive_risk_grad + negative_risk_grad
            if negative_risk >= 0
            else -negative_risk_grad
        ) + penalties
        # Decay the bias toward the prior's logit, or it would fall low enough to mask weak signals in unseen texts.
        grad[0] += config.bias_decay * (parameters[0] - _logit(prior))
        momentum += 0.1 * (grad - momentum)
        variance += 0.001 * (grad**2 - variance)
        learning_rate = config.learning_rate * (1 - step / (config.steps + 1))
        parameters -= (
            learning_rate
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.999**step)) + 1e-8)
        )
        np.maximum(parameters[1:], 0, out=parameters[1:])
    return parameters[1:].astype(np.float64), float(parameters[0])


def _select_features(
    sample: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features most associated with positives by G-test; return their sorted hashes and G statistics."""
    counts = sample.mapInArrow(
        _count_votes, "feature bigint, confirmed double, votes double"
    )
    totals = materialize(
        counts.groupBy("feature").agg(
            *(F.sum(name).alias(name) for name in ("confirmed", "votes"))
        )
    )
    confirmed = F.col("confirmed")
    votes = F.col("votes")
    base_rate = F.lit(totals.agg(F.sum(confirmed) / F.sum(votes)).first()[0] or 0.0)
    classes = (confirmed, base_rate), (votes - confirmed, 1 - base_rate)
    g_statistic = 2 * sum(
        observed * F.log(F.try_divide(F.greatest(observed, F.lit(1)), votes * rate))
        for observed, rate in classes
    )
    scored = totals.filter(confirmed > votes * base_rate).select(
        "feature", g_statistic.alias("evidence")
    )
    ranked = scored.filter(F.col("evidence") >= config.min_evidence).orderBy(
        F.desc("evidence"), "feature"
    )
    table = ranked.limit(config.max_features).toArrow().sort_by("feature")
    return table["feature"].to_numpy(), table["evidence"].to_numpy()


def _count_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each feature's ``VOTE_WEIGHTS`` per batch, over all texts and over the confirmed positives."""
    for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
        words = Words(pc.utf8_lower(batch["text"]), SEPARATORS)
        group_keys = np.concatenate(
            [
                hashes * len(batch) + rows
                for rows, hashes in _iter_feature_occurrences(words)
            ]
        )
        group_keys, counts = np.unique(group_keys, return_counts=True)
        (features, rows), votes = np.divmod(group_keys, len(batch)), VOTE_WEIGHTS.take(
            counts, mode="clip"
        )
        run_starts = np.flatnonzero(mark_run_starts(features))
        yield pa.record_batch(
            {
                "feature": features[run_starts],
                "confirmed": np.add.reduceat(
                    votes * batch["confirmed"].to_numpy(zero_copy_only=False)[rows],
                    run_starts,
                ),
                "votes": np.add.reduceat(votes, run_starts),
            }
        )


def _build_feature_rows(
    batches: Iterable[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        rows, columns, values = _compute_sparse_features(batch["text"], features)
        matrix = np.zeros((len(batch), len(features)), np.float32)
        matrix[rows, columns] = values
        feature_vectors = build_list_array(matrix.ravel(), [len(features)] * len(batch))
        yield batch.drop_columns("text").append_column("values", feature_vectors)


def _compute_sparse_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log-scaled, length-normalized feature counts in sparse COO format: rows, columns and values."""
    words = Words(pc.utf8_lower(texts), SEPARATORS)
    prefilter = np.zeros(1 << FILTER_BITS, bool)
    prefilter[features >> (FEATURE_BITS - FILTER_BITS)] = True
    padded_features = np.append(features, -1)
    flat_indices = []
    for rows, hashes in _iter_feature_occurrences(words):
        candidates = np.flatnonzero(prefilter[hashes >> (FEATURE_BITS - FILTER_BITS)])
        columns = np.searchsorted(features, hashes[candidates])
        flat_indices.append(
            (rows[candidates] * len(padded_features) + columns)[
                padded_features[columns] == hashes[candidates]
            ]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, len(padded_features))
    length_weights = np.maximum(
        (1 + words.per_text / TYPICAL_WORDS) ** -0.25, LEAST_WEIGHT
    )
    return rows, columns, np.log1p(counts) * length_weights[rows]


def _iter_feature_occurrences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and feature hashes of all occurrences, for whole words and then for each stem length."""

    def hash_features(values: np.ndarray) -> np.ndarray:
        return ((values * GOLDEN_RATIO_64) >> (64 - FEATURE_BITS)).view(np.int64)

    rows = words.text_numbers()
    yield rows, hash_features(words.hashes())
    for length in STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths >= length)
        yield rows[word_indices], hash_features(words.beginnings(length)[word_indices])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return float(np.log(probability / (1 - probability)))
