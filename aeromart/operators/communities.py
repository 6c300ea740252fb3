"""Modularity-based community detection on weighted graphs.

Modularity (Newman and Girvan, 2004) is the fraction of edge weight within communities, minus the
fraction expected by chance. A community's ``volume`` is the sum of its nodes' weighted degrees.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.numbers import coalesce_zero
from aeromart.functions.predicates import all_not_null
from aeromart.operators.joins import join_lookup
from aeromart.sources.scratch import materialize

MIN_IMPROVEMENT = 0.005


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``community``, labelled by the member with the highest total edge ``weight``.

    The algorithm is deterministic and ignores edge direction. Communities merge in parallel into their
    highest-gain neighbour, if it is larger, until no such merge has a positive gain. Individual nodes
    are then reassigned until modularity improves by less than ``MIN_IMPROVEMENT``.
    """
    symmetric_edges = materialize(_symmetrize_edges(edges))
    total_weight = symmetric_edges.agg(F.sum("weight")).first()[0] or 1.0
    nodes = symmetric_edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    members = _with_volumes(
        nodes.withColumns({"community": F.col("node"), "moved": F.lit(True)})
    )
    while not members.filter("moved").isEmpty():
        members = _merge_communities(symmetric_edges, members, total_weight)
    modularity = _modularity(symmetric_edges, members, total_weight)
    improvement = MIN_IMPROVEMENT
    while improvement >= MIN_IMPROVEMENT:
        candidate = _move_nodes(symmetric_edges, members, total_weight)
        if (
            improvement := _modularity(symmetric_edges, candidate, total_weight)
            - modularity
        ) > 0:
            members = candidate
            modularity = modularity + improvement
    representative = F.first("node").over(
        Window.partitionBy("community").orderBy(F.desc("strength"), "node")
    )
    return members.select("node", representative.alias("community"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    reversed_edges = edges.select(
        F.col("target").alias("source"), F.col("source").alias("target"), weight
    )
    return edges.select("source", "target", weight).unionByName(reversed_edges)


def _with_volumes(members: DataFrame) -> DataFrame:
    volume = F.sum("strength").over(Window.partitionBy("community")).alias("volume")
    return materialize(members.select("node", "strength", "community", "moved", volume))


def _with_endpoint_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    df = join_lookup(
        edges,
        "source",
        members,
        "node",
        {name: name for name in ("strength", "community", "volume")},
    )
    return join_lookup(
        df, "target", members, "node", {"other": "community", "other_volume": "volume"}
    )


def _argmax_gain(gain: Column) -> Column:
    return F.max(F.struct(gain.alias("gain"), "other_volume", "other")).alias("best")


def _merge_communities(
    edges: DataFrame, members: DataFrame, total_weight: float
) -> DataFrame:
    cross_edges = _with_endpoint_communities(edges, members).filter(
        F.col("community") != F.col("other")
    )
    weights = cross_edges.groupBy("community", "volume", "other", "other_volume").agg(
        F.sum("weight").alias("weight")
    )
    gain = F.col("weight") - F.col("volume") * F.col("other_volume") / total_weight
    best = (
        weights.groupBy("community", "volume")
        .agg(_argmax_gain(gain))
        .select("community", "volume", "best.*")
    )
    # Merging only into larger communities prevents cycles, so at least one proposal can always be applied.
    proposals = best.filter(
        (F.col("gain") > 0)
        & (F.struct("other_volume", "other") > F.struct("volume", "community"))
    )
    moves = proposals.join(
        proposals.select(F.col("community").alias("other")), "other", "left_anti"
    )
    return _apply_moves(members, moves, "community")


def _move_nodes(edges: DataFrame, members: DataFrame, total_weight: float) -> DataFrame:
    # Zero-weight self-loops make each node's current community one of its candidates.
    loops = members.select(
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(0.0).alias("weight"),
    )
    df = _with_endpoint_communities(
        edges.filter(F.col("source") != F.col("target")).unionByName(loops), members
    )
    weights = df.groupBy(
        "source", "strength", "community", "other", "other_volume"
    ).agg(F.sum("weight").alias("tie"))
    strength = F.col("strength")
    volume_without_node = F.col("other_volume") - F.when(
        F.col("other") == F.col("community"), strength
    ).otherwise(0)
    moves = weights.groupBy("source").agg(
        _argmax_gain(F.col("tie") - strength * volume_without_node / total_weight)
    )
    return _apply_moves(
        members, moves.select(F.col("source").alias("node"), "best.other"), "node"
    )


def _apply_moves(members: DataFrame, moves: DataFrame, join_key: str) -> DataFrame:
    updates = {
        "moved": all_not_null("other"),
        "community": F.coalesce("other", "community"),
    }
    return _with_volumes(
        members.join(moves.select(join_key, "other"), join_key, "left").withColumns(
            updates
        )
    )


def _modularity(edges: DataFrame, members: DataFrame, total_weight: float) -> float:
    same_community = (F.col("community") == F.col("other")).cast("int")
    excess_weight = F.sum(
        F.col("weight") * (same_community - F.col("volume") / total_weight)
    )
    return (
        _with_endpoint_communities(edges, members)
        .agg(coalesce_zero(excess_weight) / total_weight)
        .first()[0]
    )
