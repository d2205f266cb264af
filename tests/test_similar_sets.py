"""Tests for clustering sets by Jaccard similarity, checked against a brute-force all-pairs reference."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from bidloom.analytics import similar_sets
from bidloom.analytics.similar_sets import cluster_similar_sets


def reference_component_roots(sets, min_similarity):
    roots = list(range(len(sets)))
    for (left_node, left_set), (right_node, right_set) in combinations(
        enumerate(map(set, sets)), 2
    ):
        if left_set and len(left_set & right_set) >= min_similarity * len(
            left_set | right_set
        ):
            min_root, max_root = sorted([roots[left_node], roots[right_node]])
            roots = [min_root if root == max_root else root for root in roots]
    return {node: root for node, root in enumerate(roots) if root != node}


@pytest.mark.parametrize("min_similarity", ["0.6", "0.75"])
def test_clusters_match_brute_force_reference(spark, min_similarity):
    rng = Random(min_similarity)
    sets = [rng.sample(range(18), rng.randint(0, 9)) for _ in range(300)]
    sets_df = spark.createDataFrame(
        [*enumerate(sets), (-1, None)], "node long, items array<int>"
    )
    expected = reference_component_roots(sets, Fraction(min_similarity))
    assert len(set(expected.values())) > 10
    assert (
        dict(cluster_similar_sets(sets_df, float(min_similarity)).collect()) == expected
    )


@pytest.mark.parametrize(
    "n_own, n_linked", [(1, 19_999), (3, 0)], ids=["all similar", "none quite similar"]
)
def test_many_overlapping_sets_generate_few_edges(spark, monkeypatch, n_own, n_linked):
    edge_counts = []
    original_connected_components = similar_sets.connected_components
    monkeypatch.setattr(
        similar_sets,
        "connected_components",
        lambda edges_df: edge_counts.append(edges_df.count())
        or original_connected_components(edges_df),
    )
    items_expr = f"concat(sequence(-6L, -1L), sequence({n_own} * id, {n_own} * (id + 1) - 1)) AS items"
    assert (
        cluster_similar_sets(
            spark.range(20_000).selectExpr("id AS node", items_expr), 0.6
        ).count()
        == n_linked
    )
    assert sum(edge_counts) <= 3 * 20_000
