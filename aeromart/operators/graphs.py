"""Algorithms on directed graphs, given as ``edges`` with one row per ``source`` and ``target``.

All run to convergence, with no fixed iteration count. Each pass is materialized to shared
storage, which truncates the lineage and limits recomputation after executor loss to one pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.predicates import any_of
from aeromart.operators.frames import union_all, union_labelled
from aeromart.operators.linear import solve
from aeromart.sources.scratch import materialize

STEPS_PER_PASS = 3


def page_rank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` using edge ``weight``; dangling nodes always teleport.

    Before normalisation, each score is 1 plus the damped contributions from its incoming edges. Solving
    this linear system takes a few dozen passes over the edges, whereas power iteration would take
    about two hundred on a hub-and-spoke network.
    """
    edges = materialize(edges)
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    inflows = edges.join(outflow, "source").withColumn(
        "coefficient", -damping * F.col("weight") / F.col("outflow")
    )
    diagonal = _build_self_loops(edges).selectExpr(
        "target AS equation", "source AS unknown", "1D AS coefficient", "1D AS target"
    )
    solution = solve(
        diagonal.union(inflows.selectExpr("target", "source", "coefficient", "0D"))
    )
    score = F.col("value") / solution.agg(F.sum("value")).scalar()
    return solution.select(F.col("unknown").alias("node"), score.alias("score"))


def shortest_paths(edges: DataFrame, costs: Sequence[str]) -> DataFrame:
    """Compute the minimum path costs from each ``source`` to every other reachable ``target``.

    Costs must be positive. Each cost column is minimised independently, possibly along different paths.
    """
    edges = materialize(edges.filter(F.col("source") != F.col("target")))
    initial_paths = edges.select(
        F.col("source").alias("start"), F.col("target").alias("node"), *costs
    )
    edge_costs = edges.withColumnsRenamed({cost: f"_{cost}" for cost in costs})
    paths = _propagate_minima(
        initial_paths,
        edge_costs,
        {cost: F.col(cost) + F.col(f"_{cost}") for cost in costs},
    )
    non_self_paths = paths.filter(F.col("start") != F.col("node"))
    return non_self_paths.select(
        F.col("start").alias("source"), F.col("node").alias("target"), *costs
    )


def strong_components(edges: DataFrame) -> DataFrame:
    """Find the strongly connected ``component`` of each ``node``. Singleton components may be omitted.

    Each node is labelled with the smallest node ID that reaches it and the smallest that it reaches.
    If the two match, that ID is its component. An edge whose endpoints have different labels cannot
    be part of a cycle, so it is removed before the next iteration.
    """
    edges = materialize(
        edges.select("source", "target").filter(F.col("source") != F.col("target"))
    )
    components = [
        edges.select(
            F.col("source").alias("node"), F.col("source").alias("component")
        ).limit(0)
    ]
    while not edges.isEmpty():
        labels = _min_labels_by_direction(edges)
        is_resolved = F.col("labels.forward") == F.col("labels.backward")
        components.append(
            labels.filter(is_resolved).select(
                "node", F.col("labels.forward").alias("component")
            )
        )
        sources, targets = (
            labels.filter(~is_resolved).withColumnRenamed("node", end)
            for end in ("source", "target")
        )
        edges = materialize(
            edges.join(sources, "source")
            .join(targets, ["target", "labels"])
            .drop("labels")
        )
    return union_all(components)


def _min_labels_by_direction(edges: DataFrame) -> DataFrame:
    reversed_edges = edges.select(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    directions = {"forward": edges, "backward": reversed_edges}
    tagged = union_labelled("direction", directions)
    keyed = tagged.select(
        *(
            F.struct("direction", F.col(end).alias("id")).alias(end)
            for end in ("source", "target")
        )
    )
    initial_labels = _build_self_loops(keyed).select(
        F.col("source").alias("node"), F.col("source.id").alias("label")
    )
    min_labels = _propagate_minima(initial_labels, keyed, {"label": F.col("label")})
    labels = [
        F.min(F.when(F.col("node.direction") == name, F.col("label"))).alias(name)
        for name in directions
    ]
    return min_labels.groupBy(F.col("node.id").alias("node")).agg(
        F.struct(*labels).alias("labels")
    )


def _propagate_minima(
    state: DataFrame, edges: DataFrame, messages: Mapping[str, Column]
) -> DataFrame:
    """Propagate values along the edges, keeping the minimum per ``node``, until convergence.

    ``messages`` maps each value column to the expression sent along an edge; other state columns identify
    independent searches. Only rows that improved in the last step propagate. Self-loops retain the
    rest, so each step reads the previous state only once and several steps fit in one query plan.
    """
    search_keys = [name for name in state.columns if name not in ("node", *messages)]
    edges = materialize(
        edges.unionByName(_build_self_loops(edges), allowMissingColumns=True)
    )
    is_self_loop = F.col("source") == F.col("target")
    join_condition = (F.col("node") == F.col("source")) & (
        F.col("_improved") | is_self_loop
    )
    minima = {
        name: F.min(F.when(is_self_loop, F.col(name)).otherwise(value))
        for name, value in messages.items()
    }
    improved = any_of(
        ~value.eqNullSafe(F.min(F.when(is_self_loop, F.col(name))))
        for name, value in minima.items()
    )
    aggs = [
        *(value.alias(name) for name, value in minima.items()),
        improved.alias("_improved"),
    ]
    state = state.withColumn("_improved", F.lit(True))
    while True:
        if search_keys:
            # Searches are independent, so this is the only shuffle per pass if the edges can be broadcast.
            state = state.repartition(
                state.sparkSession.sparkContext.defaultParallelism, *search_keys
            )
        for _ in range(STEPS_PER_PASS):
            state = (
                state.join(edges, join_condition)
                .groupBy(*search_keys, F.col("target").alias("node"))
                .agg(*aggs)
            )
        state = materialize(state)
        if state.filter("_improved").isEmpty():
            return state.drop("_improved")


def _build_self_loops(edges: DataFrame) -> DataFrame:
    """Return one self-loop per node."""
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("source")
    ).distinct()
    return nodes.withColumn("target", F.col("source"))
