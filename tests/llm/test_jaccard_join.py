"""Test the prefix-tree Jaccard join and connected components against an all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywatch.llm import jobs, joins
from tallywatch.llm.components import connected_components
from tallywatch.llm.jaccard_join import (
    JoinParams,
    drop_near_duplicates,
    near_duplicate_components,
)
from tallywatch.llm.prefix_tree import PrefixTree
from tests.llm import brute_force
from tests.llm.corpora import (
    collect,
    create_df,
    build_edge_case_documents,
    sort_rows,
    generate_text,
    read_rows,
)


def build_similar_documents():
    """Build a large cluster with outliers, a transitive chain, and pairs at and below the threshold."""
    rng = random.Random(7)
    rows = build_edge_case_documents()
    for i in range(60):
        words = generate_text("hot", 100).split()
        for _ in range(i % 5):
            words[rng.randrange(100)] = f"edit{rng.randrange(2)}"
        rows.append((200 - i, " ".join(words)))
    chain, at_threshold, below_threshold = (
        generate_text(seed, 200).split() for seed in ("chain", "even", "below")
    )
    rows += [
        (300 + step, " ".join(chain[8 * step : 8 * step + 80])) for step in range(10)
    ]
    prefix_specs = [
        (at_threshold, 34),
        (at_threshold, 44),
        (below_threshold, 34),
        (below_threshold, 45),
    ]
    return rows + [
        (400 + i, " ".join(words[:size]))
        for i, (words, size) in enumerate(prefix_specs)
    ]


@pytest.mark.parametrize("chunk_load", [100_000, 700])
def test_components_are_independent_of_chunking(spark, chunk_load):
    rows = build_similar_documents()
    result_df = near_duplicate_components(
        create_df(spark, rows), params=JoinParams(chunk_load=chunk_load)
    )
    actual = collect(result_df, "doc_id", "n_shingles", "component_id")
    assert actual == sort_rows(brute_force.find_connected_components(rows))
    assert {
        (2, 0, 2),
        (5, 1, 4),
        (309, 76, 300),
        (401, 40, 400),
        (403, 41, 403),
    } <= set(actual)


def test_salted_lookup_joins_produce_same_components(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rows = build_similar_documents() + [
        (500 + i, generate_text("copied", 20)) for i in range(40)
    ]
    result_df = near_duplicate_components(create_df(spark, rows))
    actual = collect(result_df, "doc_id", "n_shingles", "component_id")
    assert actual == sort_rows(brute_force.find_connected_components(rows))


def test_keeps_one_row_per_component(spark):
    actual = collect(
        drop_near_duplicates(create_df(spark, build_edge_case_documents())), "doc_id"
    )
    expected_ids = [1, 2, 3, 4, 6, 7, 8, 9, 9, None, None, -(2**62), 2**62]
    assert actual == sort_rows((doc_id,) for doc_id in expected_ids)


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force.find_connected_components(
        read_rows(small_dir, "documents", "doc_id", "text")
    )
    assert sorted(jobs.jaccard_components(spark, small_dir).collect()) == sorted(
        expected
    )


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.sampled_from([30, 75, 100]),
)
def test_prefix_tree_pruning_preserves_components(set_specs, threshold_pct):
    weights = np.array([1, 3, 1, 2, 1, 1, 5, 1])
    sets = [
        {(token, j) for token in tokens for j in range(weights[token])}
        | {("private", i, j) for j in range(n_unique)}
        for i, (tokens, n_unique) in enumerate(set_specs)
    ]
    paths = [np.array(sorted(tokens)) for tokens, _ in set_specs]
    tree = PrefixTree(paths, weights, np.array([len(elements) for elements in sets]))
    labels = tree.connect(np.arange(len(sets)), threshold_pct)
    assert labels.tolist() == brute_force.label_similar_sets(sets, threshold_pct)


def test_shuffled_path_graph_converges_to_single_root(spark):
    nodes = random.Random(2).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(51, 50)]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node long, root long").coalesce(2)
    )
    assert sorted(roots_df.collect()) == [(node, 0) for node in range(1, 24)] + [
        (51, 50)
    ]


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_components(create_df(spark, [])).collect() == []
