"""Resume a portal's crawl by organisation key instead of position, so directory changes never skip an organisation.

A portal's organisations are visited in cycles. Each run's directory is joined to the visit log on the organisation's
exact name and its rank among organisations with the same name. Those not yet visited in the current cycle are due,
regardless of their current position. A visit still counts while its organisation is missing from the directory, and
a new cycle starts once no organisation is due.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.operators.directories import position_block
from bidloom.operators.keyed import look_up, with_preceding_sum

ORG_IDENTITY_KEY = ("source", "org_name", "namesake_no")
VISITS_SCHEMA = """source string, org_name string, namesake_no bigint, run_id bigint, org_pos int, cycle int,
    status string"""
VISIT_COLUMNS = (*ORG_IDENTITY_KEY, "run_id", "org_pos", "cycle", "status")


def filter_unplanned_runs(organisations: DataFrame, visits: DataFrame) -> DataFrame:
    """Keep the organisations from runs after each portal's last logged run, and add ``is_last_run``."""
    run_bounds = (
        organisations.groupBy("source")
        .agg(F.max("run_id").alias("last_run"))
        .join(
            visits.groupBy("source").agg(F.max("run_id").alias("logged_run")),
            "source",
            "left",
        )
    )
    return (
        look_up(organisations, run_bounds, ["source"])
        .filter("logged_run IS NULL OR run_id > logged_run")
        .select(*organisations.columns, F.expr("run_id = last_run AS is_last_run"))
    )


def mark_visited(
    organisations: DataFrame, visits: DataFrame, positions: DataFrame
) -> DataFrame:
    """Add ``namesake_no``, the portal's current ``cycle`` and ``is_visited`` to the organisations of one run.

    A portal with no logged visits resumes from its saved position: organisations before it count as visited.
    """
    ranked = with_preceding_sum(
        organisations,
        ["source", "org_name"],
        ["org_pos"],
        position_block(),
        F.lit(1),
        "namesake_no",
    )
    portal_state = (
        organisations.groupBy("source")
        .agg(F.count("*").alias("n_orgs"))
        .join(
            visits.groupBy("source").agg(F.max("cycle").alias("cycle")),
            "source",
            "left",
        )
        .join(positions, "source", "left")
        .selectExpr(
            "source",
            "zeroifnull(cycle) AS cycle",
            "if(cycle IS NULL AND next_org_index < n_orgs, next_org_index, 0) AS start_index",
        )
    )
    visited = visits.filter(F.col("status") != "left").select(
        *ORG_IDENTITY_KEY, F.col("cycle").alias("visited_in")
    )
    joined = look_up(ranked, portal_state, ["source"]).join(
        visited, list(ORG_IDENTITY_KEY), "left"
    )
    is_visited = F.expr("org_pos < start_index OR visited_in <=> cycle AS is_visited")
    return joined.select(*organisations.columns, "namesake_no", "cycle", is_visited)


def plan_run(marked_orgs: DataFrame, processed_fraction: float = 1.0) -> DataFrame:
    """Add a ``status`` to the output of ``mark_visited``: ``skipped`` (not due), ``processed`` or ``left`` (still due).

    A portal's last run processes all due organisations. Earlier runs process the first ``processed_fraction`` of
    them, rounded up.
    """
    n_unvisited = F.count_if(~F.col("is_visited"))
    portal_stats = marked_orgs.groupBy("source").agg(
        (n_unvisited == 0).alias("starts_over"),
        F.ceil(
            F.when(n_unvisited == 0, F.count("*")).otherwise(n_unvisited)
            * processed_fraction
        ).alias("n_reached"),
    )
    flagged = look_up(marked_orgs, portal_stats, ["source"]).withColumn(
        "is_due", F.expr("starts_over OR NOT is_visited")
    )
    ranked = with_preceding_sum(
        flagged,
        ["source"],
        ["org_pos"],
        position_block(),
        F.col("is_due").cast("int"),
        "n_due_before",
    )
    is_reached = F.expr("is_last_run OR n_due_before < n_reached")
    status = (
        F.when(~F.col("is_due"), "skipped")
        .when(is_reached, "processed")
        .otherwise("left")
    )
    planned = ranked.withColumn("cycle", F.expr("cycle + int(starts_over)"))
    return planned.select(*marked_orgs.columns, status.alias("status")).drop(
        "is_visited", "is_last_run"
    )
