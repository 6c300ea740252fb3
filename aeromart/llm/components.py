"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm.frames import materialize_lookup
from aeromart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node itself has no output row. Neighbours are only aggregated to their minimum, never
    collected, and the number of iterations grows with the logarithm of the component size. Each iteration
    is materialized, so losing an executor recomputes at most one.
    """
    while True:
        edges = materialize(edges.distinct())
        endpoints = edges.select(
            F.explode(F.array("node", "root")).alias("end"), "root"
        )
        out_degree = F.count_if(F.col("end") != F.col("root"))
        in_star = (out_degree == 0) | (F.count("*") == 1)
        nodes = endpoints.groupBy("end").agg(
            F.min("root").alias("least"), in_star.alias("in_star")
        )
        unconverged = materialize_lookup(
            nodes.filter("NOT in_star").select(F.col("end").alias("root"), "least")
        )
        if unconverged.isEmpty():
            return edges
        updated_edges = edges.join(unconverged, "root", "left").select(
            "node", F.coalesce("least", "root").alias("root")
        )
        edges = _merge_roots(updated_edges)


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Run the small-star step: connect each node and its other roots to its smallest root."""
    min_roots = materialize_lookup(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(min_roots, "node").select(
        source_node.alias("node"), F.col("least").alias("root")
    )
