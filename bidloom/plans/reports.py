"""Reports on the captured crawls of the standard portals: outcomes, failures, coverage gaps and extraction quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.catalog import DIRECTORY_QUERY, STANDARD_TEMPLATE_NAME
from bidloom.functions.values import to_portal_time
from bidloom.operators import (
    audits,
    coverage,
    details,
    directories,
    listings,
    rejects,
    sequential,
)
from bidloom.plans import runs
from bidloom.plans.crawl import INDEX_KINDS, Crawl
from bidloom.plans.extraction import get_pending_visits
from bidloom.schema import ROW_KEY
from bidloom.sources.scratch import materialise, create_scratch_folder
from bidloom.sources.store import saved_positions, stored_ids
from bidloom.sources.tables import Tables


def org_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each pending organisation: has new tenders, is up to date, has no tenders, or failed."""
    tables = Tables(spark, data_dir)
    crawl = Crawl.standard(tables, INDEX_KINDS)
    visits = materialise(get_pending_visits(crawl, tables), "visits")
    return audits.organisation_status(visits, crawl.stubs(visits))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records the next job would extract, write and drop, per organisation, per portal and in total."""
    return runs.run(
        spark,
        data_dir,
        create_scratch_folder(spark, "preview"),
        templates=[STANDARD_TEMPLATE_NAME],
    ).summary()


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the organisations in the latest directory and the stored IDs for each catalogued portal."""
    tables = Tables(spark, data_dir)
    organisations = Crawl.standard(tables, ["directory"]).organisations
    return audits.build_source_inventory(
        tables.read("sources"), organisations, stored_ids(tables)
    )


def missed_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed tenders that are neither stored nor extracted by the next job, with the reason for each."""
    tables = Tables(spark, data_dir)
    crawl = Crawl.standard(tables)
    organisations = directories.mark_pending(
        crawl.organisations, saved_positions(tables)
    )
    visits = materialise(
        listings.join_listings(organisations, crawl.listing_pages, stored_ids(tables)),
        "visits",
    )
    extracted = _extract_ids(crawl, visits.filter("is_pending"))
    return audits.explain_missed_tenders(
        crawl.listing_rows(visits), extracted, stored_ids(tables)
    )


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each organisation's tender count in the directory with the rows parsed from its listing."""
    crawl = Crawl.standard(Tables(spark, data_dir), INDEX_KINDS)
    visits = materialise(crawl.visits(), "visits")
    return audits.reconcile_counts(visits, crawl.listing_rows(visits))


def listing_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing rows that violate newest-first order, which the cutoff at the first known tender assumes."""
    crawl = Crawl.standard(Tables(spark, data_dir), INDEX_KINDS)
    rows = crawl.listing_rows(crawl.visits()).withColumn(
        "published_at", to_portal_time("published_text")
    )
    return audits.find_out_of_order_rows(
        materialise(rows.select(*ROW_KEY, "tender_id", "published_at"), "dated-rows")
    )


def id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenders whose listing row and detail page have different IDs. Every run may refetch these."""
    crawl = Crawl.standard(Tables(spark, data_dir))
    rows = listings.filter_linked_rows(crawl.listing_rows(crawl.visits()))
    return audits.find_id_mismatches(crawl.follow(rows, fields=("tender_id",)))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured listing and detail pages that are unreachable from any directory."""
    tables = Tables(spark, data_dir)
    crawl = Crawl(
        tables.read("captures"), tables.enabled_portals(STANDARD_TEMPLATE_NAME)
    )
    visits = materialise(crawl.visits(), "visits")
    orphan_details = audits.find_orphan_details(
        crawl.current_pages(["detail"]), crawl.listing_rows(visits)
    )
    return audits.find_orphan_listings(crawl.listing_pages, visits).union(
        orphan_details
    )


def crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    run_id: int | None = None,
    directory_query: str = DIRECTORY_QUERY,
) -> DataFrame:
    """Return the pages to fetch next: those the job needs that have not been captured.

    Fetching and re-querying until the frontier is empty never loads a page beyond a listing's first stored tender.
    Passing ``run_id`` starts that run by requesting its directory pages. If there are no captures, it defaults to 1.
    """
    tables = Tables(spark, data_dir)
    crawl = Crawl(
        tables.read_or_empty("captures"), tables.enabled_portals(STANDARD_TEMPLATE_NAME)
    )
    run_ids = crawl.captures.select("run_id")
    if run_id is not None or run_ids.isEmpty():
        run_ids = run_ids.union(
            spark.range(1, numPartitions=1).select(
                F.lit(1 if run_id is None else run_id)
            )
        )
    visits = materialise(get_pending_visits(crawl, tables), "visits")
    return audits.find_pages_to_fetch(
        rejects.find_failed_directories(run_ids, crawl.directory_pages, crawl.portals),
        rejects.find_failed_organisations(visits),
        listings.mark_captured(crawl.stubs(visits), crawl.current_pages(["detail"])),
        directory_query,
    )


def sequential_stubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a sequential crawl would follow, treating IDs extracted for earlier organisations as known."""
    tables = Tables(spark, data_dir)
    crawl = Crawl(
        tables.read("captures"), tables.enabled_portals(STANDARD_TEMPLATE_NAME)
    )
    rows = listings.take_rows_until_known(
        get_pending_visits(crawl, tables), crawl.listing_pages
    )
    flagged_rows = listings.mark_captured(
        rows.select(*ROW_KEY, "tender_id", "detail_url"),
        crawl.current_pages(["detail"]),
    )
    stubs = listings.filter_linked_rows(
        sequential.apply_sequential_cutoffs(materialise(flagged_rows, "uncut-rows"))
    )
    return stubs.select(*ROW_KEY, "tender_id", "detail_url")


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of populated fields and the names of the empty fields for each detail page."""
    return coverage.compute_completeness(
        _pages_with_empty_fields(Tables(spark, data_dir))
    )


def field_fill_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each field's fill rate across runs. A sudden drop suggests that the portal was redesigned."""
    return coverage.detect_fill_rate_drift(
        _pages_with_empty_fields(Tables(spark, data_dir))
    )


def unmapped_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captions that match no rule, whose values are therefore missing from the extracted records."""
    crawl = Crawl.standard(Tables(spark, data_dir))
    unmapped = coverage.unmapped_pairs(details.pairs_by_origin(crawl.templates))
    return coverage.count_unmapped(crawl.extract(["detail"], unmapped=unmapped))


def extraction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the differences between default and strict extraction per portal and field."""
    crawl = Crawl.standard(Tables(spark, data_dir))
    default_values, strict_values = (
        details.field_values(crawl.templates, strict) for strict in (False, True)
    )
    return coverage.count_strict_effects(
        crawl.extract(
            ["detail"], effects=coverage.strict_effects(default_values, strict_values)
        )
    )


def _extract_ids(crawl: Crawl, visits: DataFrame) -> DataFrame:
    """Return the position, organisation and final ID of each record that a job would extract for these visits."""
    extracted = crawl.follow(crawl.stubs(visits), fields=("tender_id",)).filter(
        "has_detail"
    )
    return materialise(
        extracted.select(*ROW_KEY, "organisation", "source_website", "tender_id"),
        "extracted-ids",
    )


def _pages_with_empty_fields(tables: Tables) -> DataFrame:
    crawl = Crawl.standard(tables)
    return crawl.extract(
        ["detail"],
        empty_fields=coverage.empty_fields(details.field_values(crawl.templates)),
    )
