"""Run the queries that cover most of the library on the sample tables. Set ``TEST_DATASETS`` to run the rest too."""

import pytest

from bidloom.plans import extraction, runs, upkeep
from tests.support.compare import assert_same_rows

QUERIES = [
    extraction.html_cells,
    runs.union_sources,
    upkeep.store_upsert,
    upkeep.store_repair,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_model_on_sample_tables(
    spark, sample_dir, model_of, query
):
    assert_same_rows(
        query(spark, sample_dir), getattr(model_of(sample_dir), query.__name__)
    )
