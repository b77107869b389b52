"""Tests comparing the graph and nearest-neighbor operators with brute-force implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_same_rows, sql_rows
from textpulse.learning.embeddings import count_context_words, train_embeddings
from textpulse.operators import joins
from textpulse.operators.analyzer import Analyzer
from textpulse.operators.components import connected_components
from textpulse.operators.modularity import cluster_by_modularity
from textpulse.operators.neighbors import nearest_vectors
from textpulse.operators.pagerank import pagerank
from textpulse.operators.pairs import generate_item_pairs
from textpulse.operators.similarity import nearest_by_cosine
from textpulse.operators.trees import aggregate_subtrees
from textpulse.plans.networks.entity_graph import entity_influence_rank, entity_themes
from textpulse.sources.dataset import Dataset

EDGES_SQL = """
    SELECT a.entity_name, b.entity_name, count(*) FROM entries a JOIN entries b USING (id)
    WHERE a.entity_name <> b.entity_name
"""


def symmetrize_edges(edges):
    return [
        edge
        for src, dst, weight in edges
        for edge in ((src, dst, weight), (dst, src, weight))
    ]


def exact_pagerank(edges):
    nodes = sorted({src for src, _, _ in edges})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(dst), nodes.index(src)] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(0)
    ranks = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return list(
        zip(
            nodes,
            (weights > 0).sum(0).tolist(),
            weights.sum(0).astype(int).tolist(),
            ranks.tolist(),
        )
    )


def test_influence_rank_matches_exact_pagerank(spark, odd_dir):
    expected = exact_pagerank(sql_rows(f"{EDGES_SQL} GROUP BY ALL", odd_dir))
    assert_same_rows(
        entity_influence_rank(spark, odd_dir).collect(), expected, tolerance=1e-7
    )


@pytest.mark.parametrize("max_broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_pagerank_converges_on_star_and_chain_graphs(
    spark, eager_salting, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    edges = symmetrize_edges(
        [(0, n, n) for n in range(1, 30)] + [(n, n + 1, 1) for n in range(40, 55)]
    )
    ranks_df = pagerank(spark.createDataFrame(edges, "src int, dst int, weight long"))
    assert_same_rows(ranks_df.collect(), exact_pagerank(edges), tolerance=1e-7)


@pytest.mark.parametrize("dataset", ["sample_dir", "large_dir"])
def test_entity_themes_have_high_modularity(spark, request, record_property, dataset):
    data_dir = request.getfixturevalue(dataset)
    edges = sql_rows(
        f"{EDGES_SQL} AND a.mid IS NOT NULL AND b.mid IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    rows = entity_themes(spark, data_dir).collect()
    theme_by_entity = {row.entity_name: row.theme for row in rows}
    strength = Counter()
    volume = Counter()
    for src, _, weight in edges:
        strength[src] += weight
        volume[theme_by_entity[src]] += weight
    assert_same_rows([row[:2] for row in rows], strength.items())
    assert all(
        theme_by_entity[label] == label <= name
        for name, label in theme_by_entity.items()
    )
    internal_weight = sum(
        weight
        for src, dst, weight in edges
        if theme_by_entity[src] == theme_by_entity[dst]
    )
    modularity = internal_weight / volume.total() - sum(
        (size / volume.total()) ** 2 for size in volume.values()
    )
    record_property("modularity", modularity)
    assert modularity >= 0.72


def test_clustering_recovers_planted_cliques_regardless_of_row_order(spark):
    cliques = [range(0, 6), range(6, 12), range(12, 18), range(18, 20)]
    edges = symmetrize_edges(
        [(a, b, 2) for clique in cliques for a, b in combinations(clique, 2)]
        + [(0, 6, 1), (7, 12, 1)]
    )
    for rows in (edges, edges[::-1]):
        clusters_df = cluster_by_modularity(
            spark.createDataFrame(rows, "src int, dst int, weight long")
        ).select("node", "group")
        assert_same_rows(
            clusters_df.collect(),
            [(node, clique[0]) for clique in cliques for node in clique],
        )


@pytest.mark.parametrize("job", [entity_influence_rank, entity_themes])
def test_graph_jobs_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_connected_components_handles_long_chains_and_hubs(spark, eager_salting):
    nodes = random.Random(2).sample(range(1000), 260)
    chain, star = nodes[:200], nodes[200:]
    edges = (
        list(zip(chain, chain[1:]))
        + [(node, max(star)) for node in star] * 2
        + [(5000, None)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    )
    assert_same_rows(
        components_df.collect(),
        [(node, min(component)) for component in (chain, star) for node in component],
    )


def test_aggregate_subtrees_handles_deep_and_wide_trees_and_excludes_cycles(
    spark, eager_salting
):
    rng = random.Random(3)
    parents = {n: n - 1 for n in range(130)} | {
        n: rng.choice([7, 7, rng.randrange(n)]) for n in range(130, 300)
    }
    cyclic_parents = {1000 + n: 1000 + (n + 1) % 8 for n in range(8)} | {
        1010: 1000,
        1011: 1010,
    }
    depths = {-1: -1}
    totals = {node: node for node in parents}
    for node, parent in parents.items():
        depths[node] = depths[parent] + 1
    for node in range(299, 0, -1):
        totals[parents[node]] += totals[node]
    nodes_df = spark.createDataFrame(
        [(n, p, n) for n, p in (parents | cyclic_parents).items()],
        "id int, parent_id int, total int",
    )
    assert_same_rows(
        aggregate_subtrees(nodes_df, ["total"]).collect(),
        [(node, 0, depths[node], totals[node]) for node in parents],
    )


def test_tiled_pair_generation_counts_each_pair_once(spark):
    item_lists = [list(range(size)) for size in (0, 1, 2, 2, 3, 4, 9, 10)]
    pairs_df = generate_item_pairs(
        spark.createDataFrame([(items,) for items in item_lists], "items array<int>"),
        tile_size=3,
    )
    expected = Counter(pair for items in item_lists for pair in combinations(items, 2))
    assert_same_rows(
        pairs_df.groupBy("a", "b").sum("copies").collect(),
        [(*pair, n) for pair, n in expected.items()],
    )


@pytest.mark.parametrize("max_direct_holders", [1, 10, 1000])
def test_pruned_cosine_search_matches_brute_force(spark, max_direct_holders):
    rng = random.Random(4)
    sizes = rng.choices([1, 2, 3, 12], k=250)
    vectors = {
        f"k{n}": Counter(int(rng.paretovariate(0.6)) for _ in range(size))
        for n, size in enumerate(sizes)
    }

    def cosine(a, b):
        return (
            sum(a[feature] * b[feature] for feature in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )

    expected = []
    for key, query_vector in vectors.items():
        candidates = [
            (
                other_key,
                cosine(query_vector, other_vector),
                len(query_vector & other_vector),
            )
            for other_key, other_vector in vectors.items()
            if other_key != key and query_vector & other_vector
        ]
        candidates.sort(key=lambda candidate: (-round(candidate[1], 9), candidate[0]))
        expected += [
            (key, rank, *candidate)
            for rank, candidate in enumerate(candidates[:5], start=1)
        ]
    rows = [
        (key, *entry) for key, vector in vectors.items() for entry in vector.items()
    ]
    features_df = spark.createDataFrame(rows, "key string, feature long, value long")
    neighbors_df = nearest_by_cosine(features_df, 5, max_direct_holders)
    assert_same_rows(neighbors_df.collect(), expected)


@pytest.mark.parametrize("bucket_size, recall", [(1000, 1.0), (8, 0.95)])
def test_lsh_search_meets_recall_threshold(spark, bucket_size, recall):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((30, 16)).repeat(
        20, axis=0
    ) + 0.4 * rng.standard_normal((600, 16))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:6]
    rows = [(str(n), point.tolist()) for n, point in enumerate(points)]
    vectors_df = spark.createDataFrame(rows, "key string, vector array<double>")
    actual = defaultdict(set)
    for row in nearest_vectors(vectors_df, 5, bucket_size).collect():
        actual[int(row.key)].add(int(row.neighbor))
    assert (
        sum(len(actual[n] & set(neighbors)) for n, neighbors in enumerate(expected))
        >= recall * expected.size
    )


def test_entity_neighbors_meet_recall_threshold_with_small_lsh_buckets(
    spark, large_dir, path, record_property
):
    dataset = Dataset(spark, large_dir)
    counts_df = count_context_words(
        dataset["posts"], Analyzer(aliases=dataset["entity_aliases"])
    )
    vectors_df = train_embeddings(counts_df, path("vectors")).toDF("key", "vector")
    keys, points = map(np.array, zip(*vectors_df.collect()))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True).clip(
        min=1e-300
    )
    tenth_best_cosine = dict(zip(keys, np.sort(unit_vectors @ unit_vectors.T)[:, -11]))
    neighbors = nearest_vectors(
        vectors_df, 10, bucket_size=len(keys) // 2**6 + 1
    ).collect()
    recall = sum(
        row.cosine >= tenth_best_cosine[row.key] - 1e-6 for row in neighbors
    ) / (10 * len(keys))
    record_property("recall", recall)
    assert recall >= 0.9
