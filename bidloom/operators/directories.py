"""Extract each portal's ordered organisations from directory pages and select those a run must process."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.catalog import Template, template_setting
from bidloom.functions import outline
from bidloom.functions.arrays import struct_of
from bidloom.functions.links import resolve_link
from bidloom.functions.reuse import built_once
from bidloom.functions.text import null_to_empty, trimmed
from bidloom.functions.values import format_utc_timestamp, parse_unsigned_int
from bidloom.operators.keyed import (
    last_per_key,
    look_up,
    with_preceding_min,
    with_preceding_sum,
)
from bidloom.schema import RUN_KEY

_ROWS_PER_BLOCK = 4096


@built_once
def directory_entries(templates: tuple[Template, ...]) -> Column:
    """Extract the data rows of a directory page outline as an array of ``(org_name, tender_count, org_url)``.

    ``org_url`` is null when the count cell has no link. Such rows do not count as organisations.
    """
    get_setting = partial(template_setting, templates)

    def extract_name(row: Column) -> Column:
        return outline.tight_text(outline.cell_at(row, get_setting("name_cell")))

    def build_entry(row: Column) -> Column:
        count_cell = outline.cell_at(row, get_setting("count_cell"))
        return struct_of(
            org_name=null_to_empty(extract_name(row)),
            tender_count=outline.tight_text(count_cell),
            org_url=resolve_link(F.col("base_url"), outline.first_href(count_cell)),
        )

    rows = outline.data_rows(
        get_setting("row_marker"),
        get_setting("directory_cells"),
        lambda row: extract_name(row) != "",
    )
    return F.transform(rows, build_entry)


def number_organisations(directory_pages: DataFrame) -> DataFrame:
    """Return one row per linked directory entry, with a zero-based ``org_pos`` across all pages of its run.

    Only the per-page counts are sorted. An organisation's position is its page's offset plus its index on the page.
    """
    linked_entries = F.filter(
        "entries", lambda entry: entry["org_url"].isNotNull()
    ).alias("entries")
    pages_df = directory_pages.select(
        *RUN_KEY, "run_ts", "page_no", "url", linked_entries
    )
    block = F.floor(F.col("page_no") / _ROWS_PER_BLOCK)
    counts_df = pages_df.select(
        *RUN_KEY, "page_no", "url", F.size("entries").alias("n_entries")
    )
    offsets_df = with_preceding_sum(
        counts_df, RUN_KEY, ["page_no", "url"], block, "n_entries", "offset"
    )
    joined_df = pages_df.join(offsets_df, [*RUN_KEY, "page_no", "url"])
    return joined_df.select(
        *RUN_KEY, "run_ts", "offset", F.posexplode("entries").alias("place", "entry")
    ).select(
        *RUN_KEY,
        (F.col("offset") + F.col("place")).cast("int").alias("org_pos"),
        "entry.*",
        "run_ts",
    )


def position_block() -> Column:
    """Return the block number for ``org_pos``, used to distribute running aggregates across tasks."""
    return F.floor(F.col("org_pos") / _ROWS_PER_BLOCK)


def limit_organisations(organisations: DataFrame, max_orgs: int | None) -> DataFrame:
    """Keep the first ``max_orgs`` organisations per portal and run; 0 or None keeps all."""
    return (
        organisations.filter(F.col("org_pos") < max_orgs) if max_orgs else organisations
    )


def get_resume_positions(
    checkpoints: DataFrame, order: tuple[str, ...] = ("batch_id",)
) -> DataFrame:
    """Return each portal's latest checkpoint. An invalid index defaults to 0 rather than to an older checkpoint."""
    next_index = F.col("next_org_index")
    return last_per_key(checkpoints, ["source"], order).select(
        "source",
        F.zeroifnull(parse_unsigned_int(trimmed(next_index), max_digits=18)).alias(
            "next_org_index"
        ),
        null_to_empty(F.when(next_index != "", F.col("last_org_name"))).alias(
            "last_org_name"
        ),
        null_to_empty("last_run").alias("last_run"),
    )


def mark_pending(organisations: DataFrame, resume_positions: DataFrame) -> DataFrame:
    """Add each run's ``start_index`` and flag the organisations at or after it with ``is_pending``.

    A portal's first run resumes at its checkpoint, and each later run resumes where the previous one
    ended. A position at or past the end of the directory starts a new cycle at 0.
    ``share_before`` is the fraction of the portal's pending work, across all runs, that precedes the row.
    """
    portal_window = Window.partitionBy("source")
    run_order_window = portal_window.orderBy("run_id")
    resume_index = F.coalesce(
        F.lag("n_orgs").over(run_order_window), F.col("next_org_index")
    )
    n_pending = F.col("n_orgs") - F.col("start_index")
    runs_df = (
        organisations.groupBy(*RUN_KEY)
        .agg(F.count("*").alias("n_orgs"))
        .join(resume_positions.select("source", "next_org_index"), "source", "left")
        .withColumn(
            "start_index",
            F.when(resume_index < F.col("n_orgs"), resume_index)
            .otherwise(0)
            .cast("int"),
        )
        .select(
            *RUN_KEY,
            "start_index",
            (F.sum(n_pending).over(run_order_window) - n_pending).alias(
                "in_earlier_runs"
            ),
            F.sum(n_pending).over(portal_window).alias("in_all_runs"),
        )
    )
    relative_pos = F.col("org_pos") - F.col("start_index")
    return (
        look_up(organisations, runs_df, RUN_KEY)
        .withColumn("is_pending", relative_pos >= 0)
        .withColumn(
            "share_before",
            (F.col("in_earlier_runs") + relative_pos) / F.col("in_all_runs"),
        )
        .drop("in_earlier_runs", "in_all_runs")
    )


def filter_pending_organisations(
    organisations: DataFrame, resume_positions: DataFrame
) -> DataFrame:
    return (
        mark_pending(organisations, resume_positions)
        .filter("is_pending")
        .drop("is_pending")
    )


def compute_progress(organisations: DataFrame) -> DataFrame:
    """Compute each portal's checkpoint after these organisations are processed, whether or not they failed."""
    last_org = F.max(
        F.struct("run_id", "org_pos", "org_name", "run_ts", "crawl_hour")
    ).alias("last")
    progress_df = organisations.groupBy("source").agg(
        last_org, F.count("*").alias("n_orgs")
    )
    return progress_df.select("source", "n_orgs", "last.*").select(
        "source",
        (F.col("org_pos") + 1).cast("string").alias("next_org_index"),
        F.col("org_name").alias("last_org_name"),
        format_utc_timestamp("run_ts").alias("last_run"),
        "run_id",
        "crawl_hour",
        "n_orgs",
    )


def with_crawl_hours(organisations: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Add ``crawl_hour``: the running maximum of whole hours from the run's start to each listing's first page fetch.

    ``stretch`` is a zero-based index of the hours that have organisations, per portal and run.
    """
    join_keys = [*RUN_KEY, "org_url"]
    fetch_hour = F.timestamp_diff("HOUR", "run_ts", "fetched_at").alias("own_hour")
    joined_df = look_up(
        organisations,
        listing_pages.filter("page_no = 1").select(*join_keys, fetch_hour),
        join_keys,
        "left",
    )
    hours_df = (
        with_preceding_min(
            joined_df,
            RUN_KEY,
            ["org_pos"],
            position_block(),
            -F.col("own_hour"),
            "negated",
        )
        .withColumn("crawl_hour", F.greatest("own_hour", -F.col("negated"), F.lit(0)))
        .drop("own_hour", "negated")
    )
    window = Window.partitionBy(*RUN_KEY).orderBy("crawl_hour")
    ranked_df = (
        hours_df.select(*RUN_KEY, "crawl_hour")
        .distinct()
        .withColumn("stretch", F.row_number().over(window) - 1)
    )
    return look_up(hours_df, ranked_df, [*RUN_KEY, "crawl_hour"])


def filter_unprocessed(organisations: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Keep the organisations at or after the furthest resume position an interrupted job saved for their portal."""
    resume_position = F.struct(
        "run_id", F.col("next_org_index").cast("int").alias("org_pos")
    )
    max_positions_df = checkpoints.groupBy("source").agg(
        F.max(resume_position).alias("reached")
    )
    is_unprocessed = F.col("reached").isNull() | (
        F.struct("run_id", "org_pos") >= F.col("reached")
    )
    return (
        look_up(organisations, max_positions_df, ["source"], "left")
        .filter(is_unprocessed)
        .drop("reached")
    )
