"""Data quality checks for a crawl: record counts per organisation, missed tenders and violated assumptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.text import is_blank, trimmed
from bidloom.functions.values import parse_advertised_count
from bidloom.operators import listings, records
from bidloom.operators.keyed import first_per_key, look_up, with_preceding_min
from bidloom.schema import (
    LISTING_ORDER,
    ORG_KEY,
    PAGE_KEY,
    ROW_KEY,
    RUN_KEY,
    TENDER_KEY,
)

EXTRACTION_COUNTS_SCHEMA = """source string, run_id bigint, org_pos int, commit_no int, organisation string, n_extracted bigint,
    n_blank bigint"""


def organisation_status(visits: DataFrame, stubs: DataFrame) -> DataFrame:
    """Return the number of new listing rows and the crawl status for each visited organisation."""
    counts = stubs.groupBy(*ORG_KEY).agg(F.count("*").alias("n_new"))
    status = (
        F.when(F.col("last_page").isNull(), "failed")
        .when(F.col("n_new") > 0, "new")
        .when(F.col("hit_known"), "up-to-date")
        .otherwise("no tenders")
    )
    return visits.join(counts, list(ORG_KEY), "left").select(
        *ORG_KEY,
        "org_name",
        F.zeroifnull("n_new").alias("n_new"),
        "hit_known",
        status.alias("status"),
    )


def count_extracted(
    extracted: DataFrame, organisations: DataFrame | None, commit_no: int
) -> DataFrame:
    """Count one commit's records as ``EXTRACTION_COUNTS_SCHEMA`` rows, with zeros for organisations that have none.

    Reprocessing after a restart produces identical rows. Each row is identified by its organisation's position, or
    by the commit number when the records have no position.
    """
    position_columns = [
        name for name in ("run_id", "org_pos") if name in extracted.columns
    ]
    rows = records.conform_to_schema(extracted, before=position_columns).select(
        F.col("source_website").alias("source"),
        *position_columns,
        "organisation",
        is_blank("tender_id").alias("is_blank"),
    )
    placeholders = rows.selectExpr(
        "bigint(NULL) AS run_id", "int(NULL) AS org_pos"
    ).limit(0)
    if organisations is not None:
        placeholders = organisations.select(
            *ORG_KEY, F.col("org_name").alias("organisation")
        )
    return (
        rows.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(
            *ORG_KEY,
            F.when(F.col("org_pos").isNull(), commit_no).alias("commit_no"),
            "organisation",
        )
        .agg(
            F.count("is_blank").alias("n_extracted"),
            F.count_if("is_blank").alias("n_blank"),
        )
    )


def summarise_run(
    portals: DataFrame, extraction_counts: DataFrame, written: DataFrame
) -> DataFrame:
    """Roll up extracted, written and dropped record counts to the ``organisation``, ``source`` and ``total`` levels.

    ``extraction_counts`` holds a job's counts and ``written`` its stored rows. Placeholder rows are added for every
    portal and for the total, so that zero counts appear in the output.
    """
    rollup_columns = ("source", "organisation")
    combined = portals.sparkSession.range(1, numPartitions=1).drop("id")
    for df in (
        portals.select("source"),
        extraction_counts.distinct().select(*rollup_columns, "n_extracted", "n_blank"),
        written.selectExpr(
            "source_website AS source", "organisation", "1L AS n_written"
        ),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    level = (
        F.when(F.col("organisation").isNotNull(), "organisation")
        .when(F.col("source").isNotNull() & (F.grouping("organisation") == 1), "source")
        .when(F.grouping("source") == 1, "total")
    )
    counts = {
        name: F.zeroifnull(F.sum(name))
        for name in ("n_extracted", "n_written", "n_blank")
    }
    counts["n_repeated"] = (
        counts["n_extracted"] - counts["n_written"] - counts["n_blank"]
    )
    totals = combined.rollup(*rollup_columns).agg(
        level.alias("level"), *(count.alias(name) for name, count in counts.items())
    )
    return totals.dropna(subset="level").select("level", *rollup_columns, *counts)


def build_source_inventory(
    sources: DataFrame, organisations: DataFrame, known_ids: DataFrame
) -> DataFrame:
    """Count the runs, the organisations in the latest run and the stored IDs for each portal in the catalog."""
    run_stats = (
        organisations.groupBy(*RUN_KEY)
        .count()
        .groupBy("source")
        .agg(
            F.count("*").alias("n_runs"),
            F.max("run_id").alias("latest_run"),
            F.max_by("count", "run_id").alias("n_orgs"),
        )
    )
    id_counts = known_ids.groupBy("source").agg(F.count("*").alias("n_known"))
    portals = sources.select(
        "source", "template", F.coalesce("enabled", F.lit(True)).alias("enabled")
    )
    inventory = portals.join(run_stats, "source", "left").join(
        id_counts, "source", "left"
    )
    return inventory.fillna(0, ["n_runs", "n_orgs", "n_known"])


def summarise_portal_states(
    sources: DataFrame, existing: DataFrame, added: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return each catalog portal's row count before a job, the rows and distinct IDs added, and its progress."""
    portal = trimmed("source_website").alias("source")
    existing_counts = existing.groupBy(portal).agg(F.count("*").alias("rows_before"))
    added_counts = added.groupBy(portal).agg(
        F.count("*").alias("rows_added"),
        F.count_distinct("tender_id").alias("ids_added"),
    )
    states = sources.select("source")
    for portal_stats in (existing_counts, added_counts, positions):
        states = states.join(portal_stats, "source", "left")
    return states.fillna(0).fillna("")


def explain_missed_tenders(
    listing_rows: DataFrame, extracted: DataFrame, known_ids: DataFrame
) -> DataFrame:
    """Return the listed IDs that are neither stored nor extracted, with a cause derived from the latest listing row.

    ``listing_rows`` must include the ``is_pending`` and ``cut`` columns.
    """
    rows_with_id = listing_rows.filter(F.col("tender_id") != "")
    latest_rows = first_per_key(
        rows_with_id, TENDER_KEY, [F.desc("run_id"), "org_pos", *LISTING_ORDER]
    )
    processed_ids = known_ids.select(*TENDER_KEY).union(
        extracted.select(*TENDER_KEY).distinct()
    )
    missed = latest_rows.join(processed_ids, list(TENDER_KEY), "left_anti")
    cause = (
        F.when(~F.col("is_pending"), "not_pending")
        .when(~listings.is_before_cutoff(), "below_known")
        .when(F.col("detail_url").isNull(), "no_link")
        .when(F.col("other_id").isNull(), "no_detail")
        .otherwise("other_id")
    )
    extracted_ids = extracted.select(*ROW_KEY, F.col("tender_id").alias("other_id"))
    return missed.join(extracted_ids, list(ROW_KEY), "left").select(
        *TENDER_KEY, "run_id", "org_name", cause.alias("cause")
    )


def reconcile_counts(visits: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Compare each organisation's advertised tender count with the number of distinct detail links in its listing."""
    link_counts = listing_rows.groupBy(*ORG_KEY).agg(
        F.count_distinct("detail_url").alias("n_listed")
    )
    counts = visits.join(link_counts, list(ORG_KEY), "left").select(
        *ORG_KEY,
        "org_name",
        parse_advertised_count("tender_count").alias("advertised"),
        F.zeroifnull("last_page").cast("bigint").alias("n_pages"),
        F.zeroifnull("n_listed").alias("n_listed"),
    )
    shortfall = F.col("advertised") - F.col("n_listed")
    status = (
        F.when(shortfall == 0, "complete")
        .when(shortfall > 0, "short")
        .when(shortfall < 0, "over")
    )
    return counts.withColumns(
        {"shortfall": shortfall, "status": status.otherwise("unknown")}
    )


def find_out_of_order_rows(dated_rows: DataFrame) -> DataFrame:
    """Return the listing rows whose ``published_at`` is later than that of at least one preceding row."""
    with_running_min = with_preceding_min(
        dated_rows,
        ORG_KEY,
        LISTING_ORDER,
        listings.page_block(),
        "published_at",
        "oldest_above",
    )
    return with_running_min.filter(
        F.col("published_at") > F.col("oldest_above")
    ).select(*dated_rows.columns, "oldest_above")


def find_id_mismatches(followed_links: DataFrame) -> DataFrame:
    """Return the links whose listing row and detail page have different or blank tender IDs."""
    listing_id = F.col("listing_id")
    detail_id = F.col("detail_id")
    kind = (
        F.when((listing_id == "") & (detail_id == ""), "both_blank")
        .when(listing_id == "", "listing_blank")
        .when(detail_id == "", "detail_blank")
        .when(F.lower(listing_id) == F.lower(detail_id), "case_only")
        .otherwise("different")
    )
    mismatches = followed_links.filter(
        F.col("has_detail") & ((listing_id != detail_id) | (listing_id == ""))
    )
    return mismatches.select(
        *RUN_KEY, "detail_url", listing_id, detail_id, kind.alias("kind")
    ).distinct()


def find_orphan_listings(listing_pages: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the listing pages that no organisation links to, or that are past the end of pagination."""
    last_pages = visits.groupBy(*listings.LISTING_KEY).agg(
        F.zeroifnull(F.max("last_page")).alias("last_page")
    )
    last_page = F.col("last_page")
    cause = F.when(last_page.isNull(), "no_organisation").when(
        F.col("page_no") > last_page, "past_end"
    )
    return (
        look_up(listing_pages, last_pages, listings.LISTING_KEY, "left")
        .withColumns(
            {"page_kind": F.lit("listing"), "url": F.col("org_url"), "cause": cause}
        )
        .dropna(subset="cause")
        .select("capture_id", *PAGE_KEY, "cause")
    )


def find_orphan_details(detail_pages: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Return the detail pages that no reachable listing row links to."""
    links = listings.filter_linked_rows(listing_rows).select(
        *RUN_KEY, F.col("detail_url").alias("url"), F.lit(1).alias("page_no")
    )
    orphans = detail_pages.join(links.distinct(), links.columns, "left_anti")
    return orphans.select(
        "capture_id", *PAGE_KEY, F.lit("no_listing_row").alias("cause")
    )


def find_pages_to_fetch(
    failed_directories: DataFrame,
    failed_organisations: DataFrame,
    stubs: DataFrame,
    directory_query: str,
) -> DataFrame:
    """Return the distinct page keys of failed directories, each listing's first missing page, and missing details."""
    directory_url = F.concat("url", F.lit(directory_query))
    return (
        failed_directories.select(*RUN_KEY, F.lit("directory"), directory_url, F.lit(1))
        .union(
            failed_organisations.select(*RUN_KEY, F.lit("listing"), "url", "page_no")
        )
        .union(
            stubs.filter(~F.col("has_detail")).select(
                *RUN_KEY, F.lit("detail"), "detail_url", F.lit(1)
            )
        )
        .toDF(*PAGE_KEY)
        .distinct()
    )
