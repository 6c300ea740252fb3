import logging
import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aeromart.llm.components import connected_components
from aeromart.llm.jaccard import (
    JaccardJoinConfig,
    find_min_cost_boundary,
    count_links,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from aeromart.llm.queries import shingle_components
from aeromart.llm.shingles import count_private_shingles, compute_shingle_sets
from tests.llm.support import (
    generate_edge_case_texts,
    documents,
    create_edge_case_documents,
    prose,
    split_words,
)
from tests.support import assert_matches_sql, create_dataframe, rows


def extract_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def compute_reference_similar_pairs(texts, config):
    shingle_sets = [extract_shingles(text, config.width) for text in texts]
    non_empty_ids = [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles]
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(non_empty_ids, 2)
    }
    return shingle_sets, {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= config.ratio
    }


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicate_texts():
    """Generate near-duplicate clusters of varying text length by successive small edits; some share a passage."""
    rng = random.Random(1)
    texts = [None, "", "One", "one", "one two"]
    for cluster_id, length in enumerate([2, 3, 5, 8, 12, 20, 24, 30, 60, 150]):
        words = (
            prose(cluster_id, length) + f" {prose(77, 12)}" * (cluster_id % 3 == 2)
        ).split()
        for _ in range(14):
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randrange(2)] = [
                f"w{rng.randrange(50)}"
            ] * rng.randrange(2)
            texts.append(" ".join(words))
    return rng.sample(texts, len(texts))


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé \n\x00", max_size=60), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed_sets = [
        set(hashes) for hashes in compute_shingle_sets(pa.array(texts), width)
    ]
    reference_sets = [extract_shingles(t, width) for t in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_private_shingles_are_counted_across_partitions(spark):
    texts_df = create_dataframe(
        spark,
        "owner bigint, text string",
        enumerate(["a b c d", "c d e", "e", "x y x"]),
    ).repartition(3)
    assert rows(count_private_shingles(texts_df, 1, 10).filter("private > 0")) == [
        (0, 2),
        (3, 2),
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(3, 0.9),
        JaccardJoinConfig(5, 0.8, boundary=24, block_sets=2),
        JaccardJoinConfig(1, 0.5, subset_size=3, boundary=30),
    ],
    ids=[
        "by cost",
        "boundary inside a family, tiny blocks",
        "overlaps smaller than a subset",
    ],
)
def test_groups_match_brute_force(spark, join):
    texts = generate_near_duplicate_texts()
    shingle_sets, similar_pairs = compute_reference_similar_pairs(texts, join)
    labels = label_connected_components(len(texts), similar_pairs)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]
    assert rows(find_near_duplicate_groups(documents(spark, texts), join)) == expected


@pytest.mark.parametrize(
    "boundary", [0, 22, 1000], ids=["all large", "both kinds", "all small"]
)
def test_finds_all_similar_pairs_of_distinct_sets(spark, boundary):
    texts = generate_near_duplicate_texts()
    config = JaccardJoinConfig(2, 0.75, boundary=boundary, block_sets=4)
    shingle_sets, similar_pairs = compute_reference_similar_pairs(texts, config)
    assert Fraction(3, 4) in similar_pairs.values()
    pairs_df, membership_df = find_similar_pairs(documents(spark, texts), config)
    representative_ids = {shingle_sets.index(shingles) for shingles in shingle_sets}
    assert rows(pairs_df) == [
        (a, b, float(similarity))
        for (a, b), similarity in similar_pairs.items()
        if {a, b} <= representative_ids
    ]
    members = [
        (
            doc_id,
            shingle_sets.index(shingles),
            sum(doc_id in pair for pair in similar_pairs),
        )
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert rows(count_links(pairs_df, membership_df)) == [
        member for member in members if shingle_sets[member[0]]
    ]


def test_boundary_minimises_total_cost():
    assert find_min_cost_boundary([]) == find_min_cost_boundary([(5, 9, 2)]) == 0
    assert find_min_cost_boundary([(5, 1, 4), (20, 10, 8), (90, 300, 20)]) == 5
    assert (
        find_min_cost_boundary([(90, 300, 20), (20, 10, 8), (40, 50, 5000), (5, 1, 4)])
        == 40
    )


def get_groups_and_boundary(spark, caplog, texts, config):
    with caplog.at_level(logging.INFO, "aeromart.llm.jaccard"):
        component_ids = {
            label
            for (label,) in rows(
                find_near_duplicate_groups(documents(spark, texts), config),
                "component_id",
            )
        }
    [boundary] = [
        record.args[0]
        for record in caplog.records
        if record.name == "aeromart.llm.jaccard"
    ]
    return component_ids, boundary


def test_large_near_duplicate_group_skips_subset_join(spark, caplog):
    words = [f"w{position}" for position in range(100)]
    texts = [
        " ".join([*words[: doc_id % 100], f"edit{doc_id}", *words[doc_id % 100 + 1 :]])
        for doc_id in range(300)
    ]
    assert get_groups_and_boundary(spark, caplog, texts, JaccardJoinConfig(3, 0.8)) == (
        {0},
        0,
    )


def test_small_sets_sharing_one_frequent_word_use_subset_join(spark, caplog):
    texts = [
        " ".join(f"w{position}-{(a + b * position) % 17}" for position in range(5))
        for a in range(17)
        for b in range(17)
    ]
    assert get_groups_and_boundary(spark, caplog, texts, JaccardJoinConfig(1, 0.8)) == (
        set(range(289)),
        5,
    )


def test_connected_components_maps_long_chains_to_their_roots(spark):
    nodes = random.Random(2).sample(range(120), 120)
    edges = [
        (max(pair), min(pair))
        for position, pair in enumerate(zip(nodes, nodes[1:]))
        if position != 70
    ]
    expected = [
        (node, root)
        for node, root in enumerate(label_connected_components(120, edges))
        if node != root
    ]
    assert (
        rows(
            connected_components(
                create_dataframe(spark, "node bigint, root bigint", edges)
            )
        )
        == expected
    )


def test_edge_case_rows_are_deduplicated_by_text(spark):
    docs_df = create_edge_case_documents(spark)
    empty_text_rows = [(doc_id, 0, doc_id, 1) for doc_id in (1, 2, 3)]
    assert rows(find_near_duplicate_groups(docs_df)) == [
        (-1, 76, -1, 2),
        *empty_text_rows,
        (4, 59_996, 4, 1),
        (5, 76, 5, 2),
        (5, 76, 5, 2),
        (6, 76, -1, 2),
        (6, 76, 6, 1),
        (None, 0, None, 1),
        (None, 76, None, 1),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (-1, 1, 2, 3, 4, 5, 6, None, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_equivalent_sql(spark, data_dir):
    assert_matches_sql(
        shingle_components(spark, data_dir).toArrow(), shingle_components, data_dir
    )


def test_word_splitting_and_case_folding_are_ascii_only(spark):
    texts = [
        variant
        for text in generate_edge_case_texts(80)
        for variant in (text, text.lower(), f"{text} more")
    ]
    config = JaccardJoinConfig(width=3, threshold=0.9)
    shingle_sets, similar_pairs = compute_reference_similar_pairs(texts, config)
    expected = list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            label_connected_components(len(texts), similar_pairs),
        )
    )
    assert (
        rows(
            find_near_duplicate_groups(documents(spark, texts), config).drop(
                "component_size"
            )
        )
        == expected
    )
