"""Change detection between crawls, for directories, listed tenders and each tender's fields.

Every window here runs over one row per crawl of a portal or tender, so its size is bounded by the
number of crawls, regardless of how many captures a tender has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.text import null_to_empty
from bidloom.operators.details import field_names
from bidloom.operators.keyed import last_per_key, look_up
from bidloom.schema import CONTENT_FIELDS, RUN_KEY, TENDER_KEY

TRACKED_FIELDS = (
    "title",
    "tender_value_rs",
    "bid_submission_end_date",
    "bid_opening_date",
)
VERSION_KEY = (*TENDER_KEY, "version_no")
HISTORY_SCHEMA = (
    "source string, tender_id string, version_no int, from_run bigint, to_run bigint, n_runs bigint, "
    + "".join(f"{name} string, " for name in TRACKED_FIELDS)
    + "last_seen_run bigint"
)


def detect_directory_changes(organisations: DataFrame) -> DataFrame:
    """Return the organisations added, removed or moved since their portal's previous run, matched by name."""
    run_window = Window.partitionBy("source").orderBy("run_id")
    runs = organisations.select(*RUN_KEY).distinct()
    adjacent_runs = runs.withColumns(
        {
            "before": F.lag("run_id").over(run_window),
            "after": F.lead("run_id").over(run_window),
        }
    )
    # Emit each row twice: as the new side of this run's comparison and as the old side of the next run's.
    stacked = look_up(organisations, adjacent_runs, RUN_KEY).selectExpr(
        "source",
        "org_name",
        """stack(2, run_id, before, NULL, org_pos,
                    after, run_id, org_pos, NULL) AS (run_id, previous_run, old_pos, new_pos)""",
    )
    positions = (
        stacked.dropna(subset=["run_id", "previous_run"])
        .groupBy(*RUN_KEY, "org_name", "previous_run")
        .agg(F.min("old_pos").alias("old_pos"), F.min("new_pos").alias("new_pos"))
    )
    old_pos = F.col("old_pos")
    new_pos = F.col("new_pos")
    change_kind = (
        F.when(old_pos.isNull(), "added")
        .when(new_pos.isNull(), "removed")
        .otherwise("moved")
    )
    return positions.filter(~old_pos.eqNullSafe(new_pos)).withColumn(
        "change_kind", change_kind
    )


def compute_lifetimes(listing_rows: DataFrame, organisations: DataFrame) -> DataFrame:
    """Return the first and last run in which each tender was listed, and its current listing status.

    A tender only counts as ``delisted`` if the latest run read its organisation's listing to the end.
    """
    tender_runs = (
        listing_rows.filter(F.col("tender_id") != "")
        .groupBy(*TENDER_KEY, "run_id")
        .agg(F.min_by("org_name", "org_pos").alias("org_name"))
    )
    lifetimes = tender_runs.groupBy(*TENDER_KEY).agg(
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.count("*").alias("n_runs"),
        F.max_by("org_name", "run_id").alias("org_name"),
    )
    latest_runs = organisations.groupBy("source").agg(
        F.max("run_id").alias("latest_run")
    )
    last_full_reads = (
        listing_rows.filter("read_to_end")
        .groupBy("source", "org_name")
        .agg(F.max("run_id").alias("whole_in"))
    )
    status = (
        F.when(F.col("last_run") == F.col("latest_run"), "listed")
        .when(F.col("whole_in") == F.col("latest_run"), "delisted")
        .otherwise("unknown")
    )
    enriched = look_up(
        look_up(lifetimes, latest_runs, ["source"]),
        last_full_reads,
        ["source", "org_name"],
        "left",
    )
    return enriched.select(*lifetimes.columns, status.alias("status"))


def snapshots(details: DataFrame) -> DataFrame:
    """Return the latest captured detail record for each tender and run."""
    return last_per_key(
        details.filter(F.col("tender_id") != ""),
        [*TENDER_KEY, "run_id"],
        ["capture_id"],
    )


def detect_amendments(tender_snapshots: DataFrame) -> DataFrame:
    """Return one row per field change. Empty values are skipped, so a truncated page is not an amendment."""
    has_multiple_runs = F.count("*").over(Window.partitionBy(*TENDER_KEY)) > 1
    # Explode the fields only after this shuffle, whose partitioning is reused by the window below.
    recrawled = tender_snapshots.withColumn("several_runs", has_multiple_runs).filter(
        "several_runs"
    )
    values = recrawled.select(
        *TENDER_KEY,
        "run_id",
        F.posexplode(F.array(*CONTENT_FIELDS)).alias("field_no", "new_value"),
    ).filter(F.col("new_value") != "")
    field_window = Window.partitionBy(*TENDER_KEY, "field_no").orderBy("run_id")
    return values.select(
        *TENDER_KEY,
        "run_id",
        field_names()[F.col("field_no")].alias("field_name"),
        F.lag("run_id").over(field_window).alias("previous_run"),
        F.lag("new_value").over(field_window).alias("old_value"),
        "new_value",
    ).filter(F.col("old_value") != F.col("new_value"))


def build_history_upserts(history: DataFrame, tender_snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 rows to upsert into ``history``: extended or closed open versions, and new versions.

    A tender's open version summarises all its earlier snapshots, so runs produce the same history
    whether they are merged in one batch or incrementally. Runs already merged for a tender are ignored.
    """
    open_versions = history.filter(F.col("to_run").isNull()).drop("to_run")
    incoming = tender_snapshots.select(
        *TENDER_KEY,
        *TRACKED_FIELDS,
        F.col("run_id").alias("from_run"),
        F.col("run_id").alias("last_seen_run"),
        F.lit(1).cast("bigint").alias("n_runs"),
    )
    tender_window = Window.partitionBy(*TENDER_KEY)
    ordered_window = tender_window.orderBy("from_run")
    is_open = F.col("version_no").isNotNull()
    last_merged_run = F.max(F.when(is_open, F.col("last_seen_run"))).over(tender_window)
    has_new_runs = (
        ~F.max("last_seen_run").over(tender_window).eqNullSafe(last_merged_run)
    )
    should_merge = has_new_runs & (
        is_open | last_merged_run.isNull() | (F.col("from_run") > last_merged_run)
    )
    rows_to_merge = (
        open_versions.unionByName(incoming, allowMissingColumns=True)
        .withColumn("counts", should_merge)
        .filter("counts")
    )

    forward_filled = {
        name: null_to_empty(
            F.last(F.when(F.col(name) != "", F.col(name)), ignorenulls=True).over(
                ordered_window
            )
        )
        for name in TRACKED_FIELDS
    }
    tracked_values = F.struct(*TRACKED_FIELDS)
    version_no = F.coalesce(
        F.max("version_no").over(ordered_window), F.lit(1)
    ) + F.count_if("differs").over(ordered_window)
    versioned_rows = (
        rows_to_merge.withColumns(forward_filled)
        .withColumn(
            "differs", tracked_values != F.lag(tracked_values).over(ordered_window)
        )
        .withColumn("version_no", version_no.cast("int"))
    )
    versions = versioned_rows.groupBy(*VERSION_KEY, *TRACKED_FIELDS).agg(
        F.min("from_run").alias("from_run"),
        F.sum("n_runs").alias("n_runs"),
        F.max("last_seen_run").alias("last_seen_run"),
    )
    to_run = F.lead("from_run").over(ordered_window).alias("to_run")
    return versions.select(
        *VERSION_KEY, "from_run", to_run, "n_runs", *TRACKED_FIELDS, "last_seen_run"
    )
