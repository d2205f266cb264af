"""Tests for the full-table queries on sample data and empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidloom.llm import queries
from tests.llm.support import DOCUMENT_SCHEMA, to_sorted_tuples


@pytest.mark.parametrize(
    ("whole_table_query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.near_copy_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.best_matches, queries.BEST_MATCHES_SQL),
    ],
    ids=["exact copies", "near copies", "repeated passages", "best matches"],
)
def test_query_matches_reference_sql(spark, sample_dir, whole_table_query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).fetchall()
    assert to_sorted_tuples(
        whole_table_query(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_quality_verdicts_match_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    labelled_df = quality_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labelled_df.agg(F.expr("avg(int(kept = (quality = 1)))")).first()[0] > 0.99


def test_language_accuracy_on_test_split(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(queries.read_table(spark, sample_dir), "doc_id")
    assert labelled_df.agg(F.expr("avg(int(lang_pred = lang))")).first()[0] > 0.97


def test_toxicity_recall_and_false_positive_rate_on_test_split(spark, sample_dir):
    predictions_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.6 and positive_rate_by_label[0] < 0.05


@pytest.mark.parametrize(
    "whole_table_query",
    [
        queries.exact_copies,
        queries.quality_verdicts,
        queries.token_digests,
        queries.shuffled_shards,
        queries.near_copy_groups,
        queries.predicted_languages,
        queries.main_texts,
        queries.packed_batches,
        queries.license_labels,
        queries.toxicity_scores,
        queries.repeated_passages,
        queries.best_matches,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, whole_table_query):
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "pages": pa.schema(
            {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
        ),
        "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
        "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    }
    for name, schema in schemas.items():
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert whole_table_query(spark, str(tmp_path)).collect() == []
