"""Debugging queries that show each job step alongside its input, to trace where a value or tender was dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.catalog import is_source_in, lookup_portal_setting
from bidloom.functions import links, text, values
from bidloom.operators import details, directories, listings, records
from bidloom.plans import extraction
from bidloom.plans.crawl import INDEX_KINDS, Crawl
from bidloom.plans.job import Workspace
from bidloom.schema import (
    AMOUNT_FIELDS,
    DETAIL_FIELDS,
    FIELDS,
    ORG_KEY,
    PAGE_KEY,
    PAGE_KINDS,
    ROW_KEY,
    RUN_KEY,
)
from bidloom.sources.scratch import create_scratch_folder
from bidloom.sources.store import TenderStore, stored_ids, stored_rows
from bidloom.sources.tables import Tables


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise captures per portal, run and page kind: row count, failed loads, HTML bytes and fetch time range."""
    return (
        Tables(spark, data_dir)
        .read("captures")
        .groupBy(*RUN_KEY, "page_kind")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(text.is_blank("html")).alias("n_failed"),
            F.sum(F.octet_length("html")).alias("html_bytes"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
    )


def enabled_source_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures of enabled portals, before unusable ones are filtered out."""
    tables = Tables(spark, data_dir)
    is_enabled = is_source_in(tables.enabled_portals())
    return (
        tables.read("captures")
        .filter(is_enabled)
        .select("capture_id", *PAGE_KEY)
        .distinct()
    )


def fetch_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch date assigned to the records of each portal and run."""
    run_timestamps = (
        Tables(spark, data_dir).read("captures").select(*RUN_KEY, "run_ts").distinct()
    )
    return run_timestamps.withColumn(
        "fetch_date", values.format_utc_timestamp("run_ts")
    )


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link on the current pages, both as a raw href and resolved against the portal's base URL."""
    tables = Tables(spark, data_dir)
    crawl = Crawl(tables.read("captures"), tables.enabled_portals())
    hrefs = crawl.extract(PAGE_KINDS, hrefs=F.array_compact("anchors.href"))
    url = links.resolve_link(
        lookup_portal_setting(crawl.portals, "base_url"), F.col("href")
    )
    return hrefs.select(
        "capture_id", "source", F.posexplode("hrefs").alias("link_pos", "href")
    ).withColumn("url", url)


def challenge_page_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loads matching each challenge indicator per portal and run. A steady count suggests a false positive."""
    flagged_pages = extraction.challenge_pages(spark, data_dir).filter("is_challenge")
    indicator_matches = flagged_pages.withColumn(
        "indicator", F.explode(F.split("indicators", ","))
    )
    return indicator_matches.groupBy(*RUN_KEY, "indicator").agg(
        F.count("*").alias("n_loads")
    )


def cell_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells whose text differs under directory, listing and detail page normalisation."""
    text_columns = ("tight_text", "spaced_text", "clean_text")
    cells = extraction.html_cells(spark, data_dir).select(
        "capture_id", "row_pos", "cell_pos", *text_columns
    )
    return cells.filter(F.least(*text_columns) != F.greatest(*text_columns))


def directory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of each directory page, including unlinked rows, which do not count as organisations."""
    crawl = Crawl.standard(Tables(spark, data_dir), ["directory"])
    pages = crawl.extract(
        ["directory"], entries=directories.directory_entries(crawl.templates)
    )
    entries = pages.select(
        "capture_id", F.posexplode("entries").alias("row_pos", "entry")
    )
    return entries.select("capture_id", "row_pos", "entry.*")


def first_orgs(
    spark: SparkSession, data_dir: str, max_orgs: int | None = 5
) -> DataFrame:
    """Return the first ``max_orgs`` organisations per portal and run, as selected by a capped run."""
    organisations = Crawl.standard(Tables(spark, data_dir), ["directory"]).organisations
    return directories.limit_organisations(organisations, max_orgs).drop("run_ts")


def org_listing_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's URL and last reachable listing page, which is null if the listing was not captured."""
    visits = Crawl.standard(Tables(spark, data_dir), INDEX_KINDS).visits()
    return visits.select(*ORG_KEY, "org_url", "last_page", "read_to_end")


def detail_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing rows that link to a detail page, with the raw href and the resolved URL."""
    crawl = Crawl.standard(Tables(spark, data_dir), INDEX_KINDS)
    return listings.filter_linked_rows(crawl.listing_rows(crawl.visits())).select(
        *ROW_KEY, "href", "detail_url"
    )


def mark_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each listing row with whether its tender is already stored."""
    flagged_rows = listings.mark_known(
        extraction.listing_rows(spark, data_dir), stored_ids(Tables(spark, data_dir))
    )
    return flagged_rows.select(*ROW_KEY, "tender_id", "is_known")


def take_until_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows above each listing's first stored tender, including those without a usable link."""
    tables = Tables(spark, data_dir)
    crawl = Crawl.standard(tables, INDEX_KINDS)
    rows = listings.take_rows_until_known(
        crawl.visits(stored_ids(tables)), crawl.listing_pages
    )
    return rows.select(*ROW_KEY, "tender_id", "detail_url")


def tender_id_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing ID, detail page ID and final tender ID of each extracted record."""
    return _extract_records(spark, data_dir).select(
        *ROW_KEY, "listing_id", "detail_id", "tender_id"
    )


def first_tenders_per_org(
    spark: SparkSession, data_dir: str, max_per_org: int | None = 10
) -> DataFrame:
    """Return the records that count towards each pending organisation's limit in a capped run."""
    return records.limit_records_per_org(
        _extract_records(spark, data_dir), max_per_org
    ).select(*ROW_KEY, "tender_id", "title")


def drop_blank_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted records that have an ID, before duplicates and already stored records are dropped."""
    return records.drop_blank_ids(_extract_records(spark, data_dir)).select(
        *ROW_KEY, "tender_id", "title"
    )


def dedup_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing row that deduplication keeps for each new tender."""
    known_ids = stored_ids(Tables(spark, data_dir))
    return records.select_new_records(
        _extract_records(spark, data_dir), known_ids, records.CRAWL_ORDER
    ).select(*ROW_KEY, "tender_id")


def resolve_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct caption in the caption tables with its matching rule and occurrence count."""
    pairs = extraction.caption_pairs(spark, data_dir)
    return pairs.groupBy("caption", "priority", "field_name").agg(
        F.count("*").alias("n_pairs")
    )


def resolve_section_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct caption per section with its matching rule and occurrence count."""
    pairs = extraction.section_pairs(spark, data_dir)
    return pairs.groupBy("section_label", "caption", "priority", "field_name").agg(
        F.count("*").alias("n_pairs")
    )


def pivot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of each detail page that multiple caption-value pairs map to, with the resolved value."""
    crawl = Crawl.standard(Tables(spark, data_dir))
    pages = crawl.extract(
        ["detail"], contested=details.find_conflicting_fields(crawl.templates)
    )
    return pages.select("capture_id", F.inline("contested"))


def custom_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail fields extracted by custom templates, to test a template before it writes to the store."""
    tables = Tables(spark, data_dir)
    extracted = Crawl.of_layouts(tables, tables.custom_template_names()).details()
    return extracted.select("capture_id", *RUN_KEY, "url", *DETAIL_FIELDS)


def conform_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every stored row to the record schema: the 40 fields in order, with nulls replaced by ''."""
    return records.conform_to_schema(
        stored_rows(Tables(spark, data_dir)), before=["row_id"]
    )


def tender_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a self-contained store by appending the input records to an empty one, and read it back."""
    store = Workspace(spark, create_scratch_folder(spark, "preview")).store
    store.add_unseen(
        records.filter_keyed_rows(stored_rows(Tables(spark, data_dir))),
        ("row_id",),
        "adopt",
    )
    return store.read().select(*FIELDS)


def store_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the store's columns with the record schema and count their nulls, to diagnose why a job rejects it."""
    return TenderStore(Tables(spark, data_dir).folder).describe()


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored values that text cleaning would change, which indicates that they were edited manually."""
    cleaned = _unpivot_stored_values(spark, data_dir, FIELDS).withColumn(
        "cleaned", text.clean_text(F.col("stored"))
    )
    return cleaned.filter(F.col("cleaned") != F.col("stored"))


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored amount in both default and strict mode."""
    return _unpivot_stored_values(spark, data_dir, AMOUNT_FIELDS).withColumns(
        {
            "default_amount": values.digits_and_dots("stored"),
            "strict_amount": values.first_number("stored"),
        }
    )


def extract_tender_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored ID and the ID a listing would yield for it. If they differ, it never triggers the cutoff."""
    tenders = stored_rows(Tables(spark, data_dir))
    return tenders.select(
        "row_id", "tender_id", values.last_tender_id("tender_id").alias("listed_as")
    )


def _extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.extract_pending_records(
        Tables(spark, data_dir), ("tender_id", "title")
    ).filter("has_detail")


def _unpivot_stored_values(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...]
) -> DataFrame:
    return stored_rows(Tables(spark, data_dir)).unpivot(
        "row_id", list(fields), "field_name", "stored"
    )
