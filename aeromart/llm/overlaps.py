"""Exact Jaccard similarity within groups of candidate sets, computed in tiles of bounded size.

``members`` has one row per ``group`` and ``node``, with the set's ``size``; ``sets`` maps each ``node``
to its ``shingles``. Each group is split into blocks, and a tile is a pair of blocks. Within a tile,
intersections are counted from an inverted index of shingles, so candidate pairs are never
materialized as rows.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.batches import mark_run_starts
from aeromart.llm.components import connected_components
from aeromart.llm.frames import materialize_lookup

SETS_PER_BLOCK = 512
# Sets with more shingles than this use proportionally more of a block's capacity.
SHINGLES_PER_SET = 512
LISTS_PER_PRODUCT = 2048


def find_linked_components(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    The first pass compares each block only with the first block of its group. This resolves small
    groups and connects a large group of near-duplicates in linear time. The second pass compares
    members outside a large group's main component with all others, so no connecting edge is missed.
    """
    find_edges = partial(
        _apply_per_tile,
        sets,
        lambda tile: _find_tile_components(tile, threshold),
        "node bigint, root bigint",
    )
    groups = materialize_lookup(
        members.groupBy("group").agg(
            F.ceil(F.sum(_block_fraction(sets_per_block))).alias("blocks")
        )
    )
    with_block_counts = members.join(groups, "group")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    tile_ids = F.when(block > 0, F.array(block)).otherwise(
        _index_range(F.greatest("blocks", F.lit(2)), start=1)
    )
    components = connected_components(
        find_edges(
            with_block_counts.select("group", "node", F.explode(tile_ids).alias("tile"))
        )
    )
    if groups.filter("blocks > 2").isEmpty():
        return components
    labelled = with_block_counts.filter("blocks > 2").join(components, "node", "left")
    tiles = _build_unresolved_tiles(
        labelled.select(
            "group", "node", "size", F.coalesce("root", "node").alias("root")
        ),
        sets_per_block,
    )
    return connected_components(find_edges(tiles).unionByName(components))


def find_linked_pairs(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return the pairs with ``node`` < ``other`` whose Jaccard ``similarity`` is at least ``threshold``."""
    tiles = _build_unresolved_tiles(
        members.withColumn("root", F.col("node")), sets_per_block
    )
    schema = "node bigint, other bigint, similarity double"
    return _apply_per_tile(
        sets, lambda tile: _find_tile_pairs(tile, threshold), schema, tiles
    ).distinct()


def _block_fraction(sets_per_block: int) -> Column:
    """Return the fraction of a block's capacity that a set uses."""
    return F.least(
        F.greatest(F.col("size") / SHINGLES_PER_SET, F.lit(1.0)) / sets_per_block,
        F.lit(1.0),
    )


def _index_range(end: Column, start: int = 0) -> Column:
    return F.sequence(F.lit(start).cast("bigint"), end - 1)


def _build_unresolved_tiles(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Build tiles covering every pair of members in a group, except pairs within its largest component."""
    component_sizes = members.groupBy("group", "root").agg(
        F.sum(_block_fraction(sets_per_block)).alias("room")
    )
    layouts = component_sizes.groupBy("group").agg(
        F.max(F.struct("room", "root"))["root"].alias("main"),
        F.ceil(F.max("room")).alias("inner"),
        F.ceil(F.sum("room") - F.max("room")).alias("outer"),
    )
    main_blocks = F.col("inner")
    other_blocks = F.col("outer")
    is_main = F.col("root") == F.col("main")
    block = F.when(
        is_main, other_blocks + F.pmod(F.xxhash64("node"), main_blocks)
    ).otherwise(F.pmod(F.xxhash64("node"), other_blocks))
    partner_blocks = F.array_remove(
        _index_range(
            F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks)
        ),
        block,
    )
    with_layouts = members.join(
        materialize_lookup(layouts.filter(other_blocks > 0)), "group"
    )
    block_pairs = with_layouts.select(
        "group",
        "node",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    tile_id = F.shiftleft(F.least("block", "partner"), 32) + F.greatest(
        "block", "partner"
    )
    return block_pairs.select("group", "node", tile_id.alias("tile"))


def _apply_per_tile(
    sets: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    tiles: DataFrame,
) -> DataFrame:
    return (
        tiles.join(sets.select("node", "shingles"), "node")
        .groupBy("group", "tile")
        .applyInArrow(compare, schema)
    )


def _find_tile_components(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Map each node to the smallest node reachable within the tile, emitting at most one row per node."""
    nodes, (intersection, union) = tile["node"].to_numpy(), _compute_overlap_sizes(
        tile["shingles"]
    )
    adjacency = intersection * threshold.denominator >= union * threshold.numerator
    roots = nodes.copy()
    unvisited = np.ones(len(nodes), bool)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            unvisited[frontier], roots[frontier] = False, nodes[start]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})


def _find_tile_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    nodes, (intersection, union) = tile["node"].to_numpy(), _compute_overlap_sizes(
        tile["shingles"]
    )
    is_match = (intersection * threshold.denominator >= union * threshold.numerator) & (
        nodes[:, None] < nodes
    )
    left, right = np.nonzero(is_match)
    return pa.table(
        {
            "node": nodes[left],
            "other": nodes[right],
            "similarity": intersection[is_match] / union[is_match],
        }
    )


def _compute_overlap_sizes(sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of pairwise intersection and union sizes. Only off-diagonal entries are valid."""
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    shingles = pc.list_flatten(sets).to_numpy()
    order = np.argsort(shingles)
    is_run_start = mark_run_starts(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order][is_shared]
    posting_list_ids = np.cumsum(is_run_start[is_shared]) - 1
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_offsets = [
        *np.flatnonzero(mark_run_starts(posting_list_ids // LISTS_PER_PRODUCT)),
        len(posting_list_ids),
    ]
    for start, end in zip(chunk_offsets, chunk_offsets[1:]):
        columns = posting_list_ids[start:end] - posting_list_ids[start]
        incidence = np.zeros((len(sizes), columns[-1] + 1), np.float32)
        incidence[set_ids[start:end], columns] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection, sizes[:, None] + sizes - intersection
