"""Extract tender rows from listing pages, resolve pagination, and cut each listing off at its first known tender.

One listing may hold a large share of all rows, so no listing is sorted or scanned in a single task. Its
last page and its cutoff are both minimums over its pages, which Spark partially aggregates before the
shuffle. Its pages are then joined in blocks of page numbers.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.catalog import Template, template_setting
from bidloom.functions import outline
from bidloom.functions.arrays import find_first, let, struct_of
from bidloom.functions.links import resolve_link
from bidloom.functions.reuse import built_once
from bidloom.functions.text import null_to_empty
from bidloom.functions.values import last_tender_id
from bidloom.operators.keyed import look_up
from bidloom.schema import LISTING_ORDER, RUN_KEY, TENDER_KEY

LISTING_KEY = (*RUN_KEY, "org_url")
# All fields extracted from a listing row, and the subset needed to find the cutoff and follow detail links.
ROW_FIELDS = (
    "title",
    "published_text",
    "closing_text",
    "tender_id",
    "href",
    "detail_url",
)
LINK_FIELDS = ("tender_id", "detail_url")

_PAGES_PER_BLOCK = 256


@built_once
def tender_rows(
    templates: tuple[Template, ...], fields: tuple[str, ...] = ROW_FIELDS
) -> Column:
    """Extract the data rows of a listing page outline as an array of structs. Only ``fields`` are extracted.

    ``detail_url`` is null unless the title's ``href`` contains the template's link marker.
    """
    get_setting = partial(template_setting, templates)

    def get_title_cell(row: Column) -> Column:
        return outline.cell_at(row, get_setting("title_cell"))

    def build_tender(row: Column, title: Column, href: Column) -> Column:
        field_exprs = dict(
            title=title,
            published_text=null_to_empty(outline.spaced_text(outline.cell_at(row, 1))),
            closing_text=null_to_empty(outline.spaced_text(outline.cell_at(row, 2))),
            tender_id=last_tender_id(title),
            href=href,
            detail_url=F.when(
                href.contains(get_setting("link_marker")),
                resolve_link(F.col("base_url"), href),
            ),
        )
        return struct_of(**{name: field_exprs[name] for name in fields})

    def parse_row(row: Column) -> Column:
        title = null_to_empty(outline.spaced_text(get_title_cell(row)))
        href = outline.first_href(get_title_cell(row))
        return let(
            title, lambda text: let(href, lambda link: build_tender(row, text, link))
        )

    rows = outline.data_rows(
        get_setting("row_marker"),
        get_setting("listing_cells"),
        lambda row: get_title_cell(row)["n_anchors"] > 0,
    )
    return F.transform(rows, parse_row)


@built_once
def has_next(templates: tuple[Template, ...]) -> Column:
    """Check whether a page outline has an enabled next-page link.

    The link is the first anchor whose label contains the template's ``next_word``, even if it is a tender title.
    """
    next_word = F.lower(template_setting(templates, "next_word"))

    def is_enabled(link: Column) -> Column:
        return (
            link.isNotNull()
            & ~link["disabled"]
            & ~null_to_empty(link["classes"]).contains("disabled")
        )

    return let(
        find_first(
            F.col("anchors"),
            lambda anchor: F.lower(anchor["label"]).contains(next_word),
        ),
        is_enabled,
    )


def page_block(page_no_col: str = "page_no") -> Column:
    """Return the block number of a listing page. Most listings fit in block 0."""
    return F.floor(F.col(page_no_col) / _PAGES_PER_BLOCK)


def compute_listing_extents(listing_pages: DataFrame) -> DataFrame:
    """Compute the reachable ``last_page`` and the ``read_to_end`` flag for each listing that has a first page.

    Pagination stops at the first page with no enabled next link (the end) or whose next page was not captured (a gap).
    A page that failed to parse has no next link; if it is the last page, ``listing_error`` holds its error.
    """
    pages_df = listing_pages.select(*LISTING_KEY, "page_no", "has_next", "parse_error")
    page_no = F.col("page_no")
    successors_df = pages_df.filter(page_no > 1).select(
        *LISTING_KEY, (page_no - 1).alias("page_no"), F.lit(1).alias("followed")
    )
    bounds_df = (
        pages_df.join(successors_df, [*LISTING_KEY, "page_no"], "left")
        .groupBy(*LISTING_KEY)
        .agg(
            F.min(page_no).alias("first_page"),
            F.min(F.when(~F.col("has_next"), page_no)).alias("end"),
            F.min(F.when(F.col("followed").isNull(), page_no)).alias("before_gap"),
            F.min(
                F.when(
                    F.col("parse_error").isNotNull(), F.struct(page_no, "parse_error")
                )
            ).alias("broken"),
        )
    )
    last_page = F.least("end", "before_gap")
    return bounds_df.filter(F.col("first_page") == 1).select(
        *LISTING_KEY,
        last_page.alias("last_page"),
        last_page.eqNullSafe(F.col("end")).alias("read_to_end"),
        F.when(F.col("broken.page_no") == last_page, F.col("broken.parse_error")).alias(
            "listing_error"
        ),
    )


def explode_tenders(pages: DataFrame) -> DataFrame:
    """Explode each page's ``tenders`` into one row per tender, numbered by ``row_pos``."""
    page_cols = [column for column in pages.columns if column != "tenders"]
    return pages.select(
        *page_cols, F.posexplode("tenders").alias("row_pos", "tender")
    ).select(*page_cols, "row_pos", "tender.*")


def mark_known(rows: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Add ``is_known``: whether the row's tender ID is already stored for the same portal."""
    flags_df = known_ids.select(*TENDER_KEY, F.lit(1).alias("is_known"))
    return look_up(rows, flags_df, TENDER_KEY, "left").withColumn(
        "is_known", F.col("is_known").isNotNull()
    )


def find_first_known_rows(listing_pages: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the cutoff for each listing with a stored tender: ``cut``, the ``(page_no, row_pos)`` of the first one."""
    rows_df = explode_tenders(
        listing_pages.select(*LISTING_KEY, "page_no", "tenders")
    ).filter(F.col("tender_id") != "")
    known_df = mark_known(rows_df, known_ids).filter("is_known")
    return known_df.groupBy(*LISTING_KEY).agg(
        F.min(F.struct(*LISTING_ORDER)).alias("cut")
    )


def join_listings(
    organisations: DataFrame,
    listing_pages: DataFrame,
    known_ids: DataFrame | None = None,
) -> DataFrame:
    """Left-join organisations to their listings. ``last_page`` and ``read_to_end`` are null if there is no first page.

    If ``known_ids`` is given, also add the listing's ``cut`` and ``hit_known``: whether pagination reaches the cutoff.
    """
    listings_df = compute_listing_extents(listing_pages)
    if known_ids is None:
        return look_up(organisations, listings_df, LISTING_KEY, "left")
    listings_df = listings_df.join(
        find_first_known_rows(listing_pages, known_ids), list(LISTING_KEY), "left"
    )
    hit_known = F.coalesce(F.col("cut.page_no") <= F.col("last_page"), F.lit(False))
    return look_up(organisations, listings_df, LISTING_KEY, "left").withColumn(
        "hit_known", hit_known
    )


def reachable_pages(org_listings: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Return one row per organisation and page up to ``last_page``. Organisations sharing a URL each get its pages."""
    blocks_df = org_listings.withColumn(
        "block", F.explode(F.sequence(F.lit(0), page_block("last_page")))
    )
    pages_df = listing_pages.drop("run_ts", "fetched_at", "parse_error").withColumn(
        "block", page_block()
    )
    return (
        blocks_df.join(pages_df, [*LISTING_KEY, "block"])
        .filter(F.col("page_no") <= F.col("last_page"))
        .drop("block")
    )


def is_unreadable() -> Column:
    """Check whether a listing hit a parse error before reaching a known tender. Such a listing yields no rows."""
    return F.col("listing_error").isNotNull() & ~F.col("hit_known")


def is_before_cutoff() -> Column:
    return F.col("cut").isNull() | (F.struct(*LISTING_ORDER) < F.col("cut"))


def take_rows_until_known(
    org_listings: DataFrame, listing_pages: DataFrame
) -> DataFrame:
    """Return the rows before each listing's cutoff. Listings are newest first, so the rest are assumed to be stored."""
    truncated_df = org_listings.filter(~is_unreadable()).withColumn(
        "last_page", F.least("last_page", "cut.page_no")
    )
    return explode_tenders(reachable_pages(truncated_df, listing_pages)).filter(
        is_before_cutoff()
    )


def filter_linked_rows(rows: DataFrame) -> DataFrame:
    """Keep rows that link to a detail page. Apply after the cutoff: a known row ends a listing even without a link."""
    return rows.filter(F.col("detail_url").isNotNull())


def mark_captured(rows: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Add ``has_detail``: whether the row's detail page was captured. This does not require parsing the page."""
    captured_df = detail_pages.filter(F.col("page_no") == 1).select(
        *RUN_KEY, F.col("url").alias("detail_url"), "page_kind"
    )
    joined_df = look_up(rows, captured_df, [*RUN_KEY, "detail_url"], "left")
    return joined_df.select(
        *rows.columns, F.col("page_kind").isNotNull().alias("has_detail")
    )
