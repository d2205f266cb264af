from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidloom.llm import shingles as shingling
from bidloom.llm.jaccard import JaccardJoin, drop_near_duplicates, suffix_overlap_bound
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_colliding_columns,
)
from tests.support.plans import count_shuffled_rows_with_column


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def find_similar_pairs(rows, width=5, threshold_pct=75):
    shingle_sets = {row[0]: shingles(row[1], width) for row in rows}
    return {
        (left, right): len(shingle_sets[left] & shingle_sets[right])
        / len(shingle_sets[left] | shingle_sets[right])
        for left, right in combinations(sorted(shingle_sets), 2)
        if shingle_sets[left]
        and 100 * len(shingle_sets[left] & shingle_sets[right])
        >= threshold_pct * len(shingle_sets[left] | shingle_sets[right])
    }


def find_connected_components(rows):
    component_ids = {row[0]: row[0] for row in rows}
    edges = find_similar_pairs(rows)
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for left, right in unmerged_edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicate_clusters(seed):
    """Generate clusters by editing randomly chosen earlier members, so many pairs fall near the similarity threshold."""
    rng, texts = Random(seed), []
    for cluster_id in range(8):
        members = [generate_text(f"{seed}-{cluster_id}", rng.randint(25, 90))]
        for _ in range(24):
            members.append(
                apply_random_edits(rng.choice(members), rng, rng.randint(1, 2))
            )
        texts += members
    return list(zip(rng.sample(range(900), len(texts)), texts, strict=True))


def test_groups_match_brute_force_connected_components(spark):
    base_text = " ".join(f"w{i}" for i in range(8))
    rows = generate_near_duplicate_clusters(1) + make_edge_case_rows()[:7]
    rows += [
        (901, base_text),
        (902, base_text[:-3].upper()),
        (903, base_text[:-6]),
        (904, "A  b"),
        (905, "a\nB"),
        (906, "a b c"),
    ]
    groups_df = JaccardJoin(
        create_documents_df(spark, rows), block_bytes=40_000
    ).groups()
    component_ids = find_connected_components(rows)
    assert (
        component_ids[902],
        component_ids[903],
        component_ids[905],
        component_ids[906],
        component_ids[1001],
    ) == (901, 903, 904, 906, 1001)
    assert to_sorted_tuples(
        groups_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == to_sorted_tuples(
        (row[0], len(shingles(row[1])), component_ids[row[0]]) for row in rows
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (1, 40)])
def test_candidate_filters_have_no_false_negatives(spark, width, percent):
    rows = list(
        {
            text: (doc_id, text) for doc_id, text in generate_near_duplicate_clusters(2)
        }.values()
    )
    actual = (
        JaccardJoin(
            create_documents_df(spark, rows), width, percent / 100, block_bytes=30_000
        )
        .links()
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*pair, similarity)
        for pair, similarity in find_similar_pairs(rows, width, percent).items()
    )


def test_link_counts_include_exact_duplicates(spark):
    rows = generate_near_duplicate_clusters(5) + make_edge_case_rows()[:7]
    rows += [
        (2000 + i, row[1])
        for i, row in enumerate(rows[::9] * 2 + make_edge_case_rows()[:3])
    ]
    expected_counts = Counter(
        doc_id for pair in find_similar_pairs(rows) for doc_id in pair
    )
    counts_df = JaccardJoin(
        with_colliding_columns(create_documents_df(spark, rows))
    ).link_counts()
    assert to_sorted_tuples(counts_df.collect()) == to_sorted_tuples(
        (row[0], expected_counts[row[0]]) for row in rows
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the candidate pairs passed to ``JaccardJoin._verify``."""
    pairs, original_verify = [], JaccardJoin._verify
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda self, candidates_df: pairs.extend(candidates_df.collect())
        or original_verify(self, candidates_df),
    )
    return pairs


def test_large_near_duplicate_cluster_verifies_few_pairs(spark, verified):
    rng = Random(3)
    original = generate_text("original", 120)
    rows = [
        (0, original),
        *((i, apply_random_edits(original, rng, 2)) for i in range(1, 1500)),
    ]
    assert (
        JaccardJoin(create_documents_df(spark, rows))
        .groups()
        .filter("component_id = 0")
        .count()
        == 1500
    )
    assert (
        len({(pair.node, pair.other) for pair in verified})
        == len(verified)
        < 4 * len(rows)
    )


def test_large_cluster_just_below_threshold_verifies_few_pairs(spark, verified):
    rng = Random(4)
    original = generate_text("original", 200)
    rows = [(i, apply_random_edits(original, rng, 6)) for i in range(600)]
    groups_df = (
        JaccardJoin(create_documents_df(spark, rows))
        .groups()
        .select("doc_id", "component_id")
    )
    assert dict(groups_df.collect()) == find_connected_components(rows)
    assert len(verified) < len(rows) ** 2 / 50


def test_texts_are_shuffled_once_and_deduplicated_before_shuffle(
    spark, monkeypatch, tmp_path
):
    rows = [(i, generate_text(max(i, 2000), 30)) for i in range(2200)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents"))
    shuffled_row_counts = []
    original_materialise = shingling.materialise

    def materialise_spy(df, purpose):
        shuffled_row_counts.append(count_shuffled_rows_with_column(df, "text"))
        return original_materialise(df, purpose)

    monkeypatch.setattr(shingling, "materialise", materialise_spy)
    assert (
        shingling.build_shingle_sets(
            spark.read.parquet(str(tmp_path / "documents")), 5, 0.75, 50_000
        ).sets.count()
        == 200
    )
    assert 200 <= sum(shuffled_row_counts) < 210


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark):
    text = generate_text("text", 100)
    rows = [
        *make_edge_case_rows(),
        (5, text),
        (9, text),
        (3, text + " more"),
        (3, generate_text("other", 60)),
        (None, text + " too"),
    ]
    docs_df = with_colliding_columns(create_documents_df(spark, rows))
    expected = {
        tuple(row) for row in docs_df.collect() if row.text not in (text, text + " too")
    }
    assert to_sorted_tuples(
        drop_near_duplicates(docs_df).collect()
    ) == to_sorted_tuples(expected)


@given(
    st.sets(st.integers(0, 80), min_size=1),
    st.sets(st.integers(0, 80)),
    st.integers(0, 80),
)
def test_suffix_filter_never_underestimates_overlap(left, right, met_at):
    assert suffix_overlap_bound(
        np.array(sorted(left)), np.array(sorted(right)), met_at
    ) >= len(left & right)


def test_suffix_filter_rejects_sets_that_diverge_after_prefix():
    assert suffix_overlap_bound(np.arange(100), np.r_[0:10, 200:290], met_at=0) < 20
