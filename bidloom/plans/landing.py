"""Ingest raw captures: usable page versions go to a page table, and the rest are quarantined with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.operators import intake
from bidloom.operators.keyed import (
    first_per_key,
    prefilter_by_keys,
    split_by_bloom_filter,
)
from bidloom.schema import PAGE_KEY, RUN_KEY, TABLE_SCHEMAS
from bidloom.sources.batches import KeyedTable
from bidloom.sources.folders import Folder
from bidloom.sources.scratch import materialise, create_scratch_folder
from bidloom.sources.tables import Tables


def page_table(output: Folder) -> KeyedTable:
    """Return the table of each page's accepted capture, partitioned by portal and page kind for partition pruning."""
    return KeyedTable(
        output / "pages",
        TABLE_SCHEMAS["captures"],
        PAGE_KEY,
        partition_by=["source", "page_kind"],
    )


def read_landed_captures(output: Folder) -> DataFrame:
    """Read all rows of ``page_table`` without deduplicating. A run selects each page's latest version after parsing."""
    table = page_table(output)
    return table.scan(table.live_batches()).drop("batch")


def capture_quarantine_table(output: Folder) -> KeyedTable:
    return KeyedTable(
        output / "quarantined_captures",
        f"{TABLE_SCHEMAS['captures']}, outcome string",
        ["capture_id"],
    )


def land_captures(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Route the captures to ``page_table`` or ``capture_quarantine_table``, and count them by outcome.

    Only captures missing from their target table are written, so reruns are idempotent.
    """
    tables = Tables(spark, input_dir)
    output = Folder(spark, output_dir)
    captures = tables.read("captures")
    validated = materialise(
        intake.check_captures(captures, tables.portals), "checked-captures"
    )
    outcomes = materialise(intake.assign_outcomes(validated), "outcomes")
    is_accepted = F.col("outcome") == "accepted"
    pages = page_table(output)
    quarantine = capture_quarantine_table(output)
    if (
        missing := _find_missing_rows(
            outcomes.filter(is_accepted).select("capture_id"), pages
        )
    ) is not None:
        # Most captures are accepted and have no duplicates. They bypass the exact join, so only the write shuffles them.
        slow_path_ids = outcomes.join(
            missing,
            (outcomes.n_rows == 1) & (outcomes.capture_id == missing.capture_id),
            "left_anti",
        )
        slow_path_df, fast_path_df = split_by_bloom_filter(
            prefilter_by_keys(captures, missing, ["capture_id"]),
            slow_path_ids,
            ["capture_id"],
        )
        pages.append(
            fast_path_df.unionByName(_select_distinct_captures(slow_path_df, missing)),
            "intake",
        )
    if (
        missing := _find_missing_rows(
            outcomes.filter(~is_accepted).select("capture_id", "outcome"), quarantine
        )
    ) is not None:
        quarantine.append(
            _select_distinct_captures(
                prefilter_by_keys(captures, missing, ["capture_id"]), missing
            ),
            "intake",
        )
    return outcomes.groupBy(*RUN_KEY, "outcome").agg(
        F.count("*").alias("n_captures"), F.sum("n_rows").alias("n_rows")
    )


def capture_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the captures in a scratch folder, and count them per portal, run and outcome."""
    return land_captures(spark, data_dir, create_scratch_folder(spark, "preview"))


def _find_missing_rows(expected: DataFrame, table: KeyedTable) -> DataFrame | None:
    """Return the rows of ``expected`` that are missing from the table, or None if there is nothing to write."""
    missing = materialise(
        expected.join(table.read(), expected.columns, "left_anti"), "to-land"
    )
    return None if table.batches() and missing.isEmpty() else missing


def _select_distinct_captures(captures: DataFrame, capture_ids: DataFrame) -> DataFrame:
    return first_per_key(captures, ["capture_id"], ["fetched_at"]).join(
        capture_ids, "capture_id"
    )
