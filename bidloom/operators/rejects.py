"""Record a run's failures as reject rows with a reason and a URL to retry. A failure never blocks other work."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.catalog import Portal, create_portals_df, lookup_portal_setting
from bidloom.functions.arrays import nested_literal
from bidloom.functions.text import is_blank
from bidloom.operators.listings import is_unreadable
from bidloom.schema import ORG_KEY, ROW_KEY, RUN_KEY

_POSITION_TYPES = {
    "source": "string",
    "run_id": "bigint",
    "org_pos": "int",
    "page_no": "int",
    "row_pos": "int",
}
REJECTS_SCHEMA = """level string, source string, run_id bigint, org_pos int, page_no int, row_pos int,
    url string, reason string, error string"""


def find_failed_directories(
    captures: DataFrame, directory_pages: DataFrame, portals: Sequence[Portal]
) -> DataFrame:
    """Return rejects for the portals whose directory is missing or has no organisations, for each captured run."""
    has_organisation = F.exists("entries", lambda entry: entry["org_url"].isNotNull())
    pages_df = directory_pages.select(
        *RUN_KEY, F.when(has_organisation, F.col("source")).alias("listing_source")
    )
    runs_df = (
        pages_df.unionByName(captures.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.collect_set("source").alias("captured"),
            F.collect_set("listing_source").alias("sound"),
        )
    )
    expected_sources = nested_literal([portal.source for portal in portals])
    failed_df = runs_df.withColumn(
        "source", F.explode(F.array_except(expected_sources, "sound"))
    )
    reason = F.when(
        F.array_contains("captured", F.col("source")), "empty_directory"
    ).otherwise("no_directory")
    return _to_rejects(
        failed_df, "source", RUN_KEY, lookup_portal_setting(portals, "base_url"), reason
    )


def build_portal_rejects(
    spark: SparkSession,
    portals: Sequence[Portal],
    reason: str,
    error: str | None = None,
) -> DataFrame:
    """Build rejects for portal-level failures that are not tied to a specific run."""
    portals_df = create_portals_df(spark, portals)
    return _to_rejects(
        portals_df,
        "source",
        ["source"],
        lookup_portal_setting(portals, "base_url"),
        F.lit(reason),
        F.lit(error),
    )


def failed_files(
    spark: SparkSession, file_errors: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build rejects for unreadable files from ``(uri, error)`` pairs. The affected portals are unknown."""
    files_df = spark.tvf.explode(
        nested_literal(
            {unquote(uri): error for uri, error in file_errors}, "map<string, string>"
        )
    )
    return _to_rejects(
        files_df, "file", [], F.col("key"), F.lit("unreadable_file"), F.col("value")
    )


def find_failed_organisations(org_listings: DataFrame) -> DataFrame:
    """Return rejects for organisations whose listing is missing, or has a parse error or gap before a known tender."""
    reason = (
        F.when(F.col("last_page").isNull(), "no_listing")
        .when(is_unreadable(), "listing_error")
        .when(~F.col("read_to_end") & ~F.col("hit_known"), "listing_gap")
    )
    failed_pages_df = org_listings.withColumn(
        "page_no", F.zeroifnull("last_page") + (~is_unreadable()).cast("int")
    )
    return _to_rejects(
        failed_pages_df,
        "organisation",
        [*ORG_KEY, "page_no"],
        F.col("org_url"),
        reason,
        F.col("listing_error"),
    )


def find_failed_tenders(tender_rows: DataFrame) -> DataFrame:
    """Return rejects for listing rows whose detail page is missing or failed to parse, or with no ID on either page."""
    error = F.col("parse_error")
    reason = (
        F.when(error.isNotNull(), "detail_error")
        .when(~F.col("has_detail"), "no_detail")
        .when(is_blank("tender_id"), "blank_id")
    )
    return _to_rejects(
        tender_rows, "tender", ROW_KEY, F.col("detail_url"), reason, error
    )


def _to_rejects(
    df: DataFrame,
    level: str,
    position_cols: Sequence[str],
    url: Column,
    reason: Column,
    error: Column | None = None,
) -> DataFrame:
    """Project rows with a non-null ``reason`` to ``REJECTS_SCHEMA``. Positions not in ``position_cols`` are null."""
    position_exprs = (
        (
            F.col(name)
            if name in position_cols
            else F.lit(None).cast(data_type).alias(name)
        )
        for name, data_type in _POSITION_TYPES.items()
    )
    error_exprs = reason.alias("reason"), F.lit(error).cast("string").alias("error")
    return df.select(
        F.lit(level).alias("level"), *position_exprs, url.alias("url"), *error_exprs
    ).dropna(subset="reason")
