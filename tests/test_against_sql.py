"""Compare queries that have a SQL equivalent against DuckDB results."""

import pytest

from bidloom.plans import extraction, insights, landing, steps, upkeep
from bidloom.plans.sql import build_statement
from tests.support.compare import assert_matches_sql

QUERIES = [
    landing.capture_intake,
    extraction.current_pages,
    steps.page_scan,
    steps.enabled_source_pages,
    steps.fetch_stamp,
    upkeep.known_ids,
    upkeep.key_index,
    upkeep.source_progress,
    upkeep.store_dedup,
    upkeep.store_validation,
    upkeep.typed_tenders,
    upkeep.sheet_header_check,
    upkeep.sheet_export,
    insights.closing_soon,
    insights.tender_search,
    insights.chain_rollup,
    insights.monthly_demand,
    insights.top_tenders,
    insights.discovery_lag,
    insights.latest_versions,
    insights.retender_chains,
    insights.duplicate_groups,
    insights.organisation_aliases,
    insights.frequent_authorities,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_equivalent_sql(result_of, data_dir, query):
    assert_matches_sql(result_of(query), build_statement(query.__name__), data_dir)
