"""Exact, size-aware Jaccard similarity join over word shingle sets.

Based on Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees" (2018):

1. Identical sets are deduplicated into one node, and sets with too many unshared shingles to match are pruned.
2. Shingles are ordered by frequency across the remaining sets. Matching sets must share some of their
   rarest shingles, so only those are indexed (prefix filtering), which excludes most boilerplate.
3. A small set is indexed by each fixed-size subset of these shingles, which few other sets share. A
   large set would have too many subsets, so it scans each shingle's inverted list instead. The size
   boundary is chosen to minimize the combined cost of both strategies.
4. Candidates from either strategy are verified by counting their full overlap; see :mod:`aeromart.llm.overlaps`.

A null, empty or wordless text has an empty set and matches nothing. Each row is compared by its own
text, even if its id is null or duplicated, and duplicate rows match each other. The threshold is
inclusive. Other columns are ignored, and empty input produces an empty result.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from math import factorial, log, prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.llm.frames import (
    flag_possible_matches,
    materialize_lookup,
    row_join_key,
    row_order,
    text_or_empty,
)
from aeromart.llm.overlaps import (
    SETS_PER_BLOCK,
    find_linked_components,
    find_linked_pairs,
)
from aeromart.llm.shingles import count_private_shingles, fingerprint_shingle_sets
from aeromart.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Upper limit for the size boundary search, which caps the number of subsets per set.
LARGEST_SMALL_SET = 1024


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings: sets of ``width``-word shingles match if their Jaccard similarity is at least ``threshold``.

    The other fields only affect performance: the subset size, the largest set treated as small
    (chosen to minimize cost by default), and the number of sets compared per block.
    """

    width: int = 5
    threshold: float = 0.8
    subset_size: int = 2
    boundary: int | None = None
    block_sets: int = SETS_PER_BLOCK

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.subset_size, self.block_sets) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and sizes must be positive"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self) -> Column:
        """Return the minimum number of shingles that a set of a given ``size`` must share with any match."""
        return F.expr(
            f"(size * {self.ratio.numerator} + {self.ratio.denominator - 1}) DIV {self.ratio.denominator}"
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``component_size``.
    """
    doc_sets, groups = _compute_set_components(docs, config)
    return doc_sets.join(materialize_lookup(groups), "fingerprint", "left").select(
        "identity.doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first_id", "identity.doc_id").alias("component_id"),
        F.coalesce("rows", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls first) in each component, with all its columns.

    Rows with no matches are not shuffled.
    """
    doc_sets, groups = _compute_set_components(docs, config)
    membership = materialize(
        doc_sets.join(materialize_lookup(groups), "fingerprint")
        .select("identity", "root")
        .distinct()
    )
    keyed = docs.select(F.struct("*").alias("row"), row_join_key().alias("identity"))
    flagged = flag_possible_matches(keyed, membership, "identity")
    candidates = flagged.filter("possible").join(membership, "identity", "left")
    deduplicated = (
        candidates.filter(F.isnotnull("root"))
        .groupBy("root")
        .agg(F.min_by("row", row_order()).alias("row"))
    )
    singletons = (
        flagged.filter("NOT possible")
        .select("row")
        .union(candidates.filter(F.isnull("root")).select("row"))
    )
    return singletons.union(deduplicated.select("row")).select("row.*")


def find_similar_pairs(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its smallest document id. The first DataFrame has ``set_id``, ``other_set_id`` and
    ``similarity``; the second has ``doc_id`` and ``set_id`` for each document containing words. Large clusters of
    near duplicates produce very many pairs; :func:`find_near_duplicate_groups` needs only a few to group them.
    """
    doc_sets, nodes, shingle_sets = _deduplicate_sets(docs, config)
    pairs = find_linked_pairs(
        _build_candidate_groups(shingle_sets, config),
        shingle_sets,
        config.ratio,
        config.block_sets,
    )
    pairs_with_ids = pairs.join(nodes.selectExpr("node", "first_id AS one"), "node")
    pairs_with_ids = pairs_with_ids.join(
        nodes.selectExpr("node AS other", "first_id AS two"), "other"
    )
    similar_pairs = pairs_with_ids.selectExpr(
        "least(one, two) AS set_id", "greatest(one, two) AS other_set_id", "similarity"
    )
    return materialize(similar_pairs), doc_sets.join(nodes, "fingerprint").selectExpr(
        "identity.doc_id", "first_id AS set_id"
    )


def count_links(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """Count each document's matches as ``n_links``, given the output of :func:`find_similar_pairs`.

    Documents with identical sets are counted without enumerating their pairs.
    """
    doc_counts = membership.groupBy("set_id").count()
    symmetric_pairs = pairs.select("set_id", "other_set_id").union(
        pairs.select("other_set_id", "set_id")
    )
    match_counts = symmetric_pairs.join(
        doc_counts.withColumnRenamed("set_id", "other_set_id"), "other_set_id"
    ).select("set_id", "count")
    totals = (
        match_counts.union(doc_counts)
        .groupBy("set_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    return membership.join(materialize_lookup(totals), "set_id", "left").select(
        "doc_id", "set_id", "n_links"
    )


def find_min_cost_boundary(costs: Iterable[tuple[int, float, float]]) -> int:
    """Return the small-set size limit with the lowest total cost, given (size, subset cost, inverted list cost)."""
    boundary, savings, max_savings = 0, 0.0, 0.0
    for size, subset_cost, scan_cost in sorted(costs):
        savings += scan_cost - subset_cost
        if savings > max_savings:
            boundary, max_savings = size, savings
    return boundary


def _compute_set_components(
    docs: DataFrame, config: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set fingerprint, and a lookup from ``fingerprint`` to its connected component.

    The lookup covers only multi-row components, giving their ``root``, ``first_id`` and row count ``rows``.
    """
    doc_sets, nodes, shingle_sets = _deduplicate_sets(docs, config)
    components = find_linked_components(
        _build_candidate_groups(shingle_sets, config),
        shingle_sets,
        config.ratio,
        config.block_sets,
    )
    node_roots = nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_stats = node_roots.groupBy("root").agg(
        F.min("first_id").alias("first_id"), F.sum("rows").alias("rows")
    )
    return doc_sets, node_roots.select("fingerprint", "root").join(
        materialize_lookup(component_stats.filter("rows > 1")), "root"
    )


def _deduplicate_sets(
    docs: DataFrame, config: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set fingerprint, a ``node`` per distinct non-empty set, and the shingles of candidate sets.

    Shingles take more space than their texts, so the texts are re-read instead of materializing all shingles.
    """
    owner_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("owner")
    texts = docs.select(
        row_join_key().alias("identity"), owner_id, text_or_empty().alias("text")
    )

    def prefilter_texts(owners: DataFrame) -> DataFrame:
        return flag_possible_matches(texts, owners, "owner").filter("possible")

    doc_sets = materialize(
        fingerprint_shingle_sets(texts, config.width).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    nodes = materialize(
        doc_sets.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(
            F.min("serial").alias("node"),
            F.min("owner").alias("owner"),
            F.min("identity.doc_id").alias("first_id"),
            F.count("*").alias("rows"),
        )
    )
    private_counts = count_private_shingles(
        prefilter_texts(nodes), config.width, nodes.agg(F.sum("size")).first()[0] or 0
    )
    # Only prune unique ids: the count for a duplicated id cannot be attributed to any single row.
    unique_owners = (
        doc_sets.groupBy("owner")
        .agg(F.max("size").alias("size"), F.count("*").alias("rows"))
        .filter("rows = 1")
    )
    unmatchable = unique_owners.join(private_counts, "owner").filter(
        F.col("size") - F.col("private") < config.least_overlap()
    )
    candidates = materialize(
        nodes.join(unmatchable, "owner", "left_anti").select(
            "fingerprint", "node", "owner"
        )
    )
    shingle_sets = fingerprint_shingle_sets(
        prefilter_texts(candidates).select("text"), config.width, with_shingles=True
    )
    shingle_sets = shingle_sets.dropDuplicates(["fingerprint"]).join(
        candidates, "fingerprint"
    )
    return doc_sets, nodes, materialize(shingle_sets.select("node", "size", "shingles"))


def _build_candidate_groups(
    shingle_sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return rows of ``group``, ``node`` and ``size`` such that any two matching sets share a group.

    Near duplicates share many signatures. Merging inverted lists with the same smallest node means
    they are compared only once or a few times, rather than once per signature.
    """
    prefixes = _select_rarest_shingles(shingle_sets, config)
    boundary = (
        _choose_boundary(prefixes, config.subset_size)
        if config.boundary is None
        else config.boundary
    )
    logger.info("sets of up to %d shingles are joined by their subsets", boundary)
    postings = prefixes.select(
        "node", "size", F.explode(_signatures(config, boundary)).alias("signature")
    )
    signature_stats = postings.groupBy("signature").agg(
        F.min("node").alias("group"), F.count("*").alias("length")
    )
    members = postings.join(
        materialize_lookup(signature_stats.filter("length > 1").drop("length")),
        "signature",
    )
    return materialize(members.select("group", "node", "size").distinct())


def _select_rarest_shingles(
    shingle_sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Select each set's prefix filter shingles: a match must share one of its ``probes`` and a subset of its ``pool``.

    If two sets share n shingles, the k rarest of those are not among the n - k most frequent of either.

    ``scanned`` estimates the inverted list scan cost that indexing by subsets would save. If at least
    ``subset_size`` lists have the same smallest node, they are assumed to hold the same sets, such as near
    duplicates. Those sets would share every subset too, so only list entries in excess of their number count.
    """
    postings = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.min("node").alias("head")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle")
    )
    shared_postings = postings.join(
        materialize_lookup(shingle_stats.filter("frequency > 1")), "shingle"
    )
    prefix_postings = shared_postings.withColumn(
        "beyond", frequency_rank - config.least_overlap()
    ).filter(F.col("beyond") > -config.subset_size)
    is_probe = F.col("beyond") >= 0
    frequency = F.col("frequency")
    is_correlated = (
        F.count("*").over(Window.partitionBy("node", "head")) >= config.subset_size
    )
    unavoidable_cost = F.max(F.when(F.col("alike"), frequency).otherwise(0))
    list_lengths = F.collect_list(F.when(is_probe, frequency))
    scan_cost = F.aggregate(
        list_lengths,
        F.lit(0.0),
        lambda total, length: total + F.greatest(length - unavoidable_cost, F.lit(1)),
    )
    return materialize(
        prefix_postings.withColumn("alike", is_correlated)
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list("shingle")).alias("pool"),
            F.collect_list(F.when(is_probe, F.col("shingle"))).alias("probes"),
            scan_cost.alias("scanned"),
        )
    )


def _choose_boundary(prefixes: DataFrame, subset_size: int) -> int:
    n_subsets = prod(F.size("pool") - float(i) for i in range(subset_size)) / factorial(
        subset_size
    )
    costs = (
        prefixes.filter(F.col("size") <= LARGEST_SMALL_SET)
        .groupBy("size")
        .agg(F.sum(n_subsets), F.sum("scanned"))
    )
    return find_min_cost_boundary(costs.collect())


def _signatures(config: JaccardJoinConfig, boundary: int) -> Column:
    """Build a set's index keys for its own size band and for that of its smallest possible match."""

    def hash_subsets(items: Column, subset_size: int, key: Column) -> Column:
        def hash_subsets_starting_with(item: Column, index: Column) -> Column:
            return hash_subsets(
                F.slice(items, index + 2, F.size(items)),
                subset_size - 1,
                F.xxhash64(key, item),
            )

        return (
            F.flatten(F.transform(items, hash_subsets_starting_with))
            if subset_size
            else F.array(key)
        )

    def array_or_empty(condition: Column, array_col: str) -> Column:
        return F.when(condition, F.col(array_col)).otherwise(
            F.array().cast("array<bigint>")
        )

    size = F.col("size")
    min_overlap = config.least_overlap()
    # Inverted lists also include small sets that may match a large set, or match on fewer shingles than a subset has.
    use_inverted_lists = (
        size * config.ratio.denominator > boundary * config.ratio.numerator
    ) | (min_overlap < config.subset_size)
    pool = array_or_empty(size <= boundary, "pool")
    probes = array_or_empty(use_inverted_lists, "probes")
    band_width = 0.1 - 3 * log(config.ratio)
    bands = F.sequence(
        F.floor(F.log(min_overlap) / band_width), F.floor(F.log(size) / band_width)
    )
    return F.flatten(
        F.transform(
            bands,
            lambda band: F.concat(
                hash_subsets(pool, config.subset_size, band),
                hash_subsets(probes, 1, band),
            ),
        )
    )
