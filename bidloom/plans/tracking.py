"""Change tracking across crawls of the standard portals: directory changes, lifetimes, amendments and history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.operators import changes
from bidloom.plans.crawl import INDEX_KINDS, Crawl
from bidloom.schema import ORG_KEY, RUN_KEY
from bidloom.sources.batches import KeyedTable
from bidloom.sources.folders import Folder
from bidloom.sources.scratch import materialise, create_scratch_folder
from bidloom.sources.tables import Tables

HISTORY_FIELDS = ("tender_id", *changes.TRACKED_FIELDS)


def directory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisations added, removed or moved between runs. Any of these misaligns a saved resume position."""
    return changes.detect_directory_changes(
        Crawl.standard(Tables(spark, data_dir), ["directory"]).organisations
    )


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each tender was first and last seen in a listing, and whether it has been delisted."""
    crawl = Crawl.standard(Tables(spark, data_dir), INDEX_KINDS)
    rows = crawl.listing_rows(crawl.visits()).select(
        *ORG_KEY, "org_name", "read_to_end", "tender_id"
    )
    return changes.compute_lifetimes(
        materialise(rows, "listing-rows"), crawl.organisations
    )


def tender_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level amendments to each tender between crawls, such as extended deadlines."""
    return changes.detect_amendments(
        changes.snapshots(Crawl.standard(Tables(spark, data_dir)).details(strict=True))
    )


def history_table(output_folder: Folder) -> KeyedTable:
    return KeyedTable(
        output_folder / "tender_history", changes.HISTORY_SCHEMA, changes.VERSION_KEY
    )


def extend_history(history: KeyedTable, details: DataFrame) -> None:
    """Merge strict-mode detail records from later runs, upserting only the versions they extend, close or open."""
    history.append(
        changes.build_history_upserts(history.read(), changes.snapshots(details)),
        "merge",
    )


def tender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each tender's title, value and dates, with validity ranges given as runs.

    The earlier runs are loaded first, then the latest run is merged incrementally, as it would be after a crawl.
    """
    details = Crawl.standard(Tables(spark, data_dir)).details(
        strict=True, fields=HISTORY_FIELDS
    )
    tracked_details = materialise(
        details.select(*RUN_KEY, "capture_id", *HISTORY_FIELDS), "tracked-fields"
    )
    is_latest = F.col("run_id") == tracked_details.agg(F.max("run_id")).scalar()
    history = history_table(Folder(spark, create_scratch_folder(spark, "preview")))
    extend_history(history, tracked_details.filter(~is_latest))
    extend_history(history, tracked_details.filter(is_latest))
    return history.read().drop("last_seen_run")
