"""Validate raw captures, accepting the current version of each page and recording why the rest are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.catalog import Portal, is_source_in
from bidloom.functions.text import is_blank
from bidloom.operators.pages import latest_per_page
from bidloom.schema import PAGE_KEY, PAGE_KINDS


def check_captures(captures: DataFrame, portals: Sequence[Portal]) -> DataFrame:
    """Validate and deduplicate captures, returning one narrow row per distinct capture.

    ``n_rows`` is the number of times it was delivered, and ``fault`` is its first failed check, or null if valid.
    """
    failure_reason = (
        F.when(~is_source_in(portals), "unknown_source")
        .when(
            ~is_source_in([portal for portal in portals if portal.enabled]), "disabled"
        )
        .when(~F.col("page_kind").isin(*PAGE_KINDS), "bad_kind")
        .when(F.col("page_no") < 1, "bad_page_no")
        .when(is_blank("html"), "empty")
    )
    grouped = captures.groupBy(
        "capture_id", *PAGE_KEY, "fetched_at", failure_reason.alias("fault")
    )
    return grouped.agg(F.count("*").alias("n_rows"))


def assign_outcomes(checked_df: DataFrame) -> DataFrame:
    """Assign each capture an ``outcome``: its ``fault`` if invalid, otherwise ``accepted`` or ``superseded``."""
    valid_df = checked_df.filter(F.col("fault").isNull())
    latest_df = latest_per_page(valid_df).select(
        "capture_id", F.lit("accepted").alias("won")
    )
    return checked_df.join(latest_df, "capture_id", "left").select(
        "capture_id",
        "source",
        "run_id",
        "n_rows",
        F.coalesce("fault", "won", F.lit("superseded")).alias("outcome"),
    )
