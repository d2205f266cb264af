"""Queries that expose each extraction stage as a table, from the page corpus to the enriched records.

Except for the corpus-wide queries at the top, these read the enabled portals that use the standard template.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.operators import details, directories, pages, records
from bidloom.plans.crawl import INDEX_KINDS, Crawl
from bidloom.schema import DETAIL_FIELDS, FIELDS, ORG_KEY, ROW_KEY, RUN_KEY
from bidloom.sources.store import saved_positions, stored_ids
from bidloom.sources.tables import Tables


def get_pending_visits(crawl: Crawl, tables: Tables) -> DataFrame:
    """Return the organisations that the next job would process, each with its listing's extent and cutoff."""
    return crawl.visits(stored_ids(tables), saved_positions(tables))


def extract_pending_records(
    tables: Tables, fields: tuple[str, ...] = DETAIL_FIELDS
) -> DataFrame:
    """Return every listing row that the next job would process, joined to its detail record if the page exists."""
    crawl = Crawl.standard(tables)
    return crawl.follow(crawl.stubs(get_pending_visits(crawl, tables)), fields=fields)


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usable capture of each page of the enabled portals, ignoring any later failed loads."""
    tables = Tables(spark, data_dir)
    return Crawl(tables.read("captures"), tables.enabled_portals()).current_pages()


def html_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, classes, link and text of every table cell on current pages, as a base for new extractors."""
    tables = Tables(spark, data_dir)
    # A page's cells are larger than its HTML, so deduplicate before parsing to avoid shuffling them.
    latest_captures = pages.get_current_versions(
        tables.read("captures"), tables.enabled_portals()
    )
    outlined = pages.with_outline(latest_captures.select("capture_id", "html"))
    return outlined.select("capture_id", F.inline(pages.positioned_cells()))


def challenge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each capture's visible text looks like a bot challenge, and list the matching phrases."""
    captures = Tables(spark, data_dir).read("captures")
    flagged = pages.flag_challenges(
        captures.select("capture_id", *RUN_KEY, "page_kind", "html")
    )
    return flagged.select(
        "capture_id", *RUN_KEY, "page_kind", "is_challenge", "indicators"
    ).distinct()


def org_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portal's organisations per run, with directory position, advertised tender count and listing URL."""
    crawl = Crawl.standard(Tables(spark, data_dir), ["directory"])
    numbered = directories.number_organisations(crawl.directory_pages)
    return numbered.select(*ORG_KEY, "org_name", "tender_count", "org_url")


def pending_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisations each run must process, resuming from the saved position and restarting at the end."""
    tables = Tables(spark, data_dir)
    organisations = Crawl.standard(tables, ["directory"]).organisations
    pending = directories.filter_pending_organisations(
        organisations, saved_positions(tables)
    )
    return pending.select(*ORG_KEY, "org_name", "org_url", "start_index")


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages reachable from each organisation's URL through consecutive Next links."""
    crawl = Crawl.standard(Tables(spark, data_dir), INDEX_KINDS)
    return crawl.reachable_pages(crawl.visits()).select(
        *ORG_KEY, "page_no", "capture_id", "has_next"
    )


def listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tender row on the reachable listing pages, with its title, dates, ID and detail URL."""
    crawl = Crawl.standard(Tables(spark, data_dir), INDEX_KINDS)
    rows = crawl.listing_rows(crawl.visits())
    return rows.select(
        *ROW_KEY, "title", "published_text", "closing_text", "tender_id", "detail_url"
    )


def listing_stubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked rows before each listing's first stored tender, for all organisations."""
    tables = Tables(spark, data_dir)
    crawl = Crawl.standard(tables, INDEX_KINDS)
    return crawl.stubs(crawl.visits(stored_ids(tables))).select(
        *ROW_KEY, "title", "tender_id", "detail_url"
    )


def caption_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the caption-value pairs of every detail page, each with the rule and field that its caption maps to."""
    crawl = Crawl.standard(Tables(spark, data_dir))
    extracted = crawl.extract(["detail"], pairs=details.caption_pairs(crawl.templates))
    return details.explode_pairs(extracted.select("capture_id", "pairs"))


def section_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of every detail page's named sections, each with the rule and field that it maps to."""
    crawl = Crawl.standard(Tables(spark, data_dir))
    extracted = crawl.extract(
        ["detail"], sections=details.section_pairs(crawl.templates)
    )
    return details.explode_pairs(extracted.select("capture_id", F.inline("sections")))


def tender_details(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one wide record of cleaned text per detail page, even if no rule matches the page."""
    return (
        Crawl.standard(Tables(spark, data_dir))
        .details(strict)
        .select("capture_id", *RUN_KEY, "url", *DETAIL_FIELDS)
    )


def strict_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``tender_details`` in strict mode.

    Strict mode avoids overwritten fees, concatenated values, spurious caption matches and malformed amounts.
    """
    return tender_details(spark, data_dir, strict=True)


def enriched_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new listing row to its detail record, adding the portal, organisation, tender count and fetch date."""
    return (
        extract_pending_records(Tables(spark, data_dir))
        .filter("has_detail")
        .select(*records.CRAWL_ORDER, *FIELDS)
    )
