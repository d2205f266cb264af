"""Analytical queries over the stored tenders. Unless noted, tenders are deduplicated, keeping the first record."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.analytics import (
    buyers,
    demand,
    id_filter,
    profiles,
    refloats,
    relations,
    search,
)
from bidloom.functions.text import trimmed
from bidloom.operators.records import known_ids
from bidloom.plans.crawl import INDEX_KINDS, Crawl
from bidloom.plans.job import Workspace
from bidloom.schema import TENDER_KEY
from bidloom.sources.store import stored_records, stored_rows, typed_records
from bidloom.sources.tables import Tables


def closing_soon(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 5, 20, 12, 0),
    horizon: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return the tenders whose deadline falls within ``horizon`` of ``as_of``, in portal-local time."""
    return demand.filter_closing_within(
        typed_records(Tables(spark, data_dir)), as_of, horizon
    )


def tender_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the top matches per search on title and work description. Defaults to one search per sub-category."""
    records = stored_records(Tables(spark, data_dir))
    if searches is None:
        queries = records.select(trimmed("sub_category").alias("search_text")).filter(
            "search_text NOT IN ('', 'NA')"
        )
    else:
        queries = spark.createDataFrame(
            [(text,) for text in searches], "search_text string"
        )
    return search.search_tenders(records, queries.distinct(), limit)


def chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tender count and value at every level of the buyer hierarchy."""
    return demand.aggregate_by_chain_level(typed_records(Tables(spark, data_dir)))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tender count and value by publication month, portal and product category."""
    return demand.aggregate_by_month(typed_records(Tables(spark, data_dir)))


def top_tenders(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each organisation's largest tenders and their share of its total tender value."""
    return demand.get_top_tenders_per_organisation(
        typed_records(Tables(spark, data_dir)), top
    )


def discovery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from publication to ingestion, and count the tenders ingested too late to bid on."""
    return demand.compute_ingestion_lag(typed_records(Tables(spark, data_dir)))


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest numbered version of each tender."""
    return relations.get_latest_versions(stored_records(Tables(spark, data_dir)))


def retender_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each tender's lineage back to the first attempt, using the earlier IDs referenced in descriptions."""
    return relations.build_retender_lineage(stored_records(Tables(spark, data_dir)))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the records of the same procurement across portals and versions, so that it is counted once."""
    return relations.group_by_procurement(stored_records(Tables(spark, data_dir)))


def refloated_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenders that an organisation reissued under a new ID, by matching near-duplicate titles."""
    return refloats.find_earlier_attempts(stored_records(Tables(spark, data_dir)))


def organisation_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map organisation names that differ only in case, spacing or punctuation to a canonical name."""
    return buyers.build_spelling_aliases(stored_records(Tables(spark, data_dir)))


def buyer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution on buyers across all portals, matching abbreviated and misspelt names."""
    return buyers.resolve_buyers(stored_records(Tables(spark, data_dir)))


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 40 fields (blanks, longest value, approximate distinct count) over all rows, including duplicates."""
    return profiles.profile_fields(stored_rows(Tables(spark, data_dir)))


def value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tender value quantiles per product category and overall."""
    return profiles.compute_value_quantiles(typed_records(Tables(spark, data_dir)))


def frequent_authorities(
    spark: SparkSession, data_dir: str, min_per_mille: int = 5
) -> DataFrame:
    """Return the inviting authorities that account for at least ``min_per_mille`` per thousand tenders."""
    return profiles.find_frequent_authorities(
        stored_records(Tables(spark, data_dir)), min_per_mille
    )


def publish_id_filter(workspace: Workspace) -> DataFrame:
    """Write a Bloom filter of the store's IDs to ``id_filter``, for crawlers to fetch, and return the written copy."""
    table = workspace.table("id_filter", id_filter.FILTER_SCHEMA)
    table.replace(id_filter.build_bloom_filter(known_ids(workspace.store.read())))
    return table.read()


def known_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe the published Bloom filter with each listed ID to check whether the store might contain it."""
    tables = Tables(spark, data_dir)
    crawl = Crawl.standard(tables, INDEX_KINDS)
    listed_ids = (
        crawl.listing_rows(crawl.visits())
        .filter(F.col("tender_id") != "")
        .select(*TENDER_KEY)
        .distinct()
    )
    return id_filter.probe_bloom_filter(
        listed_ids, publish_id_filter(Workspace.preview(tables))
    )
