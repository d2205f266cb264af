"""Tests for keyword search over a store of synthetic records."""

import math

import pytest

from bidloom.plans.insights import tender_search
from tests.support.compare import collect_sorted_values


def test_ranking_favours_rare_terms_and_short_records_and_breaks_ties_by_recency(
    spark, site, tmp_path
):
    site.stored("long", title="Road", work_description="resurfacing of the old ring")
    site.stored("early", title="ROAD works")
    site.stored("late", title="works", work_description="road")
    site.stored(
        "late",
        title="a repeated key, of which only the first record counts: road road road",
    )
    site.stored("rare", title="पुल/bridge", work_description=None)
    site.stored("wordless", title=None)
    queries = [
        "road bridge",
        "Bridge, road, ROAD!",
        "road bridge",
        "पुल",
        "unheard",
        "?",
        None,
    ]
    results_df = tender_search(spark, site.write(tmp_path), queries, limit=3)

    ranked_hits = [(1, "rare", 4), (2, "late", 4), (3, "early", 4)]
    expected = [
        (query, *hit) for query in (queries[1], queries[0]) for hit in ranked_hits
    ] + [("पुल", 1, "rare", 1)]
    assert (
        collect_sorted_values(
            results_df, "search_text", "rank_no", "tender_id", "n_matches"
        )
        == expected
    )
    expected_bm25_score = (
        math.log(1 + 4.5 / 1.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / (12 / 5)))
    )
    assert collect_sorted_values(
        results_df.filter("rank_no = 1"), "score"
    ) == pytest.approx([expected_bm25_score] * 3)


def test_returns_no_results_when_store_has_no_searchable_terms(spark, site, tmp_path):
    assert tender_search(spark, site.write(tmp_path), ["road"]).isEmpty()
    site.stored("A", sub_category="road")
    assert tender_search(spark, site.write(tmp_path)).isEmpty()
