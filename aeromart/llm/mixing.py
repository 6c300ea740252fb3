"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target gives each of its documents the same fractional number of copies. Pairs of
unrounded documents randomly exchange word mass, preserving each one's expectation, until one has
an integer number of copies. The other is paired with the next document. Each leaf of a reduction
tree therefore passes one residual to its parent. Only the root's residual is rounded to the nearest
integer, and the root's other documents compensate where possible. A source therefore deviates from
its target by at most half a document, and usually by far less.

Leaf assignments and random draws are derived from row hashes, so results are deterministic under
any input partitioning, and a source of any size is split into bounded groups. A null source is
treated as a separate source. A text that is null or has no words has size 0 and gets no copies.
Rows with the same id, source and text are sampled together as one document, and null ids are
treated like any other id. Empty input gives an empty result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.frames import (
    WORD_PATTERN,
    materialize_lookup,
    row_join_key,
    text_or_empty,
    with_rank,
)
from aeromart.operators.frames import union_all
from aeromart.sources.scratch import materialize

# Relative deviation from a source's target above which the root node retries the rounding.
TOLERANCE = 0.001


@dataclass(frozen=True)
class MixConfig:
    """Configuration for weighted sampling across sources.

    ``weights`` maps sources to weights, defaulting to 0; a sequence is cycled over the sources in
    code point order, nulls last. A budget of ``total_share`` times the total word count is allocated
    by weight. Each source is capped at ``max_copies`` times its size, and the excess is redistributed.
    Each node of the reduction tree processes about ``fan_in`` documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 512

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.total_share, self.max_copies) < 0
            or self.fan_in < 2
        ):
            raise ValueError(
                "a mix needs weights, no negative number, and a fan-in of at least 2"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, ``target``, words ``taken``, ``copies`` and ``source``.

    Columns other than ``doc_id``, ``source`` and ``text`` are ignored.
    """
    word_counts = _count_document_words(docs)
    return word_counts.join(_allocate_copies(word_counts, config), "unit").select(
        "unit.identity.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        F.col("unit.source.name").alias("source"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row once per copy allocated by :func:`plan_mix`, leaving its id and all other columns unchanged."""
    allocations = (
        _allocate_copies(_count_document_words(docs), config)
        .filter("copies > 0")
        .select("unit", "copies")
    )
    sampled = docs.select(F.struct("*").alias("row"), _document_key()).join(
        allocations, "unit"
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _document_key() -> Column:
    """Build a document's join key. Wrapping the fields in a struct makes the join null-safe."""
    source = F.struct(F.col("source").cast("string").alias("name"))
    return F.struct(source.alias("source"), row_join_key().alias("identity")).alias(
        "unit"
    )


def _count_document_words(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select(
            _document_key(),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
    )


def _allocate_copies(word_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``copies``, ``source_size`` and ``target`` for each document key (``unit``)."""
    totals = F.sum("size").alias("source_size"), F.ceil(
        F.count("*") / config.fan_in
    ).alias("leaves")
    sources = materialize(
        _with_weights(
            word_counts.groupBy(F.col("unit.source").alias("source")).agg(*totals),
            config.weights,
        )
    )
    targets = materialize_lookup(
        sources.withColumn("target", _compute_target_words(sources, config))
    )
    units = (
        word_counts.groupBy("unit")
        .agg(F.sum("size").alias("words"))
        .withColumn("source", F.col("unit.source"))
    )
    sampling_rate = F.when(
        F.col("words") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    pending = units.join(targets, "source").select(
        "unit",
        "words",
        "source_size",
        "target",
        "leaves",
        F.col("source.name").alias("source"),
        F.pmod(F.xxhash64(F.lit(config.seed), "unit"), F.col("leaves")).alias("node"),
        F.floor(sampling_rate).alias("whole"),
        (sampling_rate - F.floor(sampling_rate)).alias("chance"),
    )
    rounded = _round_probabilities_in_tree(
        pending, sources.agg(F.max("leaves")).first()[0] or 1, config
    )
    copies = F.col("whole") + F.col("chance").cast("bigint")
    return rounded.select("unit", "source_size", "target", copies.alias("copies"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [((name,), float(weight)) for name, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            weight_rows, "source struct<name: string>, weight double"
        )
        return sources.join(weight_lookup, "source", "left").fillna({"weight": 0.0})
    order = F.asc_nulls_last("source.name")
    partitioned = materialize(
        materialize(sources)
        .repartitionByRange(order)
        .withColumn("range", F.spark_partition_id())
    )
    weight_cycle = F.array(*(F.lit(float(weight)) for weight in weights))
    ranked = with_rank(partitioned, F.lit(0), F.col("range"), [order])
    return ranked.select(
        *sources.columns,
        weight_cycle[(F.col("rank") % len(weights)).cast("int")].alias("weight"),
    )


def _compute_target_words(sources: DataFrame, config: MixConfig) -> Column:
    """Compute each source's target word count by water-filling, redistributing the excess from capped sources."""
    max_words = F.col("source_size") * float(config.max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * config.total_share - F.sum(
            F.when(is_capped, max_words).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return F.least(max_words, F.col("weight") * words_per_weight)
        words_per_weight = next_words_per_weight


def _round_probabilities_in_tree(
    pending: DataFrame, max_leaves: int, config: MixConfig
) -> DataFrame:
    """Round each extra-copy probability (``chance``) to 0 or 1, approximately preserving each source's word total."""
    resolved = []
    is_fractional = (F.col("chance") > 0) & (F.col("chance") < 1)
    while True:
        height = len(resolved)
        draw = F.shiftrightunsigned(
            F.xxhash64("unit", F.lit(config.seed), F.lit(height)), 11
        ) / float(1 << 53)
        with_draws = pending.withColumns(
            {"draw": draw, "is_root": F.col("leaves") <= config.fan_in**height}
        )
        rounded = with_draws.groupBy("source", "node").applyInArrow(
            _pivotal_round_node, with_draws.schema.simpleString()
        )
        if max_leaves <= config.fan_in**height:
            return union_all([*resolved, rounded])
        rounded = materialize(rounded)
        resolved.append(rounded.filter(~is_fractional))
        pending = rounded.filter(is_fractional).withColumn(
            "node", F.expr(f"node DIV {config.fan_in}")
        )


def _pivotal_round_node(node: pa.Table) -> pa.Table:
    # Pair the longest documents first so that the residual tends to be a short one.
    identity = node["unit"].combine_chunks().field("identity")
    sort_keys = pa.table(
        [node["words"], *identity.flatten()], ["words", "doc_id", "text_hash"]
    )
    node = node.take(
        pc.sort_indices(
            sort_keys, [(name, "descending") for name in sort_keys.column_names]
        )
    )
    inputs = [node[name].to_pylist() for name in ("chance", "words", "draw")]
    probs = (
        round_all_probabilities(*inputs, TOLERANCE * node["target"][0].as_py())
        if node["is_root"][0].as_py()
        else pivotal_round(*inputs)
    )
    return node.set_column(
        node.column_names.index("chance"), "chance", pa.array(probs, pa.float64())
    )


def pivotal_round(
    probs: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round probabilities to 0 or 1 using uniform ``draws``, leaving at most one fractional residual.

    Preserves each value's expectation and the size-weighted sum.
    """
    result, residual_idx = list(probs), None
    for idx, prob in enumerate(probs):
        if not 0 < prob < 1:
            continue
        if residual_idx is not None:
            total_mass = result[residual_idx] * sizes[residual_idx] + prob * sizes[idx]
            max_mass = min(total_mass, sizes[idx])
            min_mass = max(total_mass - sizes[residual_idx], 0.0)
            current_wins = (
                min_mass + draws[idx] * (max_mass - min_mass) < prob * sizes[idx]
            )
            winner, loser = (idx, residual_idx) if current_wins else (residual_idx, idx)
            result[winner] = min(total_mass / sizes[winner], 1.0)
            result[loser] = max(total_mass - sizes[winner], 0.0) / sizes[loser]
            idx = loser if result[winner] == 1 else winner
        residual_idx = idx if 0 < result[idx] < 1 else None
    return result


def round_all_probabilities(
    probs: Sequence[float],
    sizes: Sequence[int],
    draws: Sequence[float],
    tolerance: float,
) -> list[float]:
    """Round every probability to 0 or 1, changing the size-weighted sum by at most half of one item's size.

    If rounding the residual of :func:`pivotal_round` gives an error above ``tolerance``, fix the
    residual at 0 or 1, shift the other probabilities to compensate, and retry.
    """
    probs, weights = np.array(probs), np.array(sizes)
    target, candidates = probs @ weights, []
    while True:
        partly_rounded = np.array(pivotal_round(probs.tolist(), sizes, draws))
        rounded = np.round(partly_rounded)
        candidates.append((abs(rounded @ weights - target), rounded.tolist()))
        is_residual = partly_rounded != rounded
        is_free = (probs > 0) & (probs < 1) & ~is_residual
        if candidates[-1][0] <= tolerance or not (is_residual.any() and is_free.any()):
            return min(candidates)[1]
        # Round to the nearest integer unless the free probabilities cannot compensate for it.
        remaining_mass = (
            target - probs[~is_free & ~is_residual] @ weights[~is_free & ~is_residual]
        )
        nearest = rounded[is_residual]
        can_round_down = remaining_mass <= weights[is_free].sum()
        can_round_up = remaining_mass >= weights[is_residual].sum()
        probs[is_residual] = nearest if can_round_down == can_round_up else can_round_up
        probs[is_free] = np.clip(
            probs[is_free] + (target - probs @ weights) / weights[is_free].sum(), 0, 1
        )
