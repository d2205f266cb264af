"""Streaming jobs that monitor a running crawl across all portals and page kinds, deduplicating by capture ID."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.text import is_blank
from bidloom.functions.values import floor_time
from bidloom.operators.pages import flag_challenges
from bidloom.schema import RUN_KEY
from bidloom.streaming.follower import UpsertStreamingJob

SESSION_GAP_MINUTES = 10
RUN_TIME_LIMIT = timedelta(hours=1)


class HealthStream(UpsertStreamingJob):
    """Counts page loads, failed loads and challenge pages per portal and clock hour."""

    output_mode = "update"
    table_name = "portal_health"
    table_schema = """source string, hour_start timestamp_ntz, n_loads bigint, n_failed bigint, n_challenged bigint,
        trouble_rate double"""
    table_key = ("source", "hour_start")

    def transform(self, captures: DataFrame) -> DataFrame:
        hour_start = floor_time("fetched_at", 60).alias("hour_start")
        is_failed = is_blank("html").alias("failed")
        loads = flag_challenges(
            captures.select("capture_id", "source", hour_start, is_failed, "html")
        )
        hourly_counts = (
            loads.dropDuplicates(["capture_id"])
            .groupBy("source", "hour_start")
            .agg(
                F.count("*").alias("n_loads"),
                F.count_if("failed").alias("n_failed"),
                F.count_if("is_challenge").alias("n_challenged"),
            )
        )
        return hourly_counts.withColumn(
            "trouble_rate",
            (F.col("n_failed") + F.col("n_challenged")) / F.col("n_loads"),
        )


class SessionStream(UpsertStreamingJob):
    """Sessionises each run's page loads to reveal stalls and sessions that exceed the run time limit.

    The stream keeps one row per tumbling window (``slot``). Each window is as long as the session gap, so its
    loads always belong to one session. Windows are merged into sessions at read time, which lets a late load
    bridge two sessions and needs only six rows per hour of a run, regardless of how many pages it loads.
    """

    output_mode = "update"
    table_name = "crawl_activity"
    table_schema = """source string, run_id bigint, slot timestamp_ntz, started_at timestamp_ntz,
        ended_at timestamp_ntz, n_loads bigint, n_details bigint"""
    table_key = (*RUN_KEY, "slot")

    def transform(self, captures: DataFrame) -> DataFrame:
        loads = captures.select(
            "capture_id", *RUN_KEY, "page_kind", "fetched_at"
        ).dropDuplicates(["capture_id"])
        return loads.groupBy(
            *RUN_KEY, floor_time("fetched_at", SESSION_GAP_MINUTES).alias("slot")
        ).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("n_loads"),
            F.count_if(F.col("page_kind") == "detail").alias("n_details"),
        )

    def read(self) -> DataFrame:
        run_window = Window.partitionBy(*RUN_KEY).orderBy("slot")
        gap = F.col("started_at") - F.lag("ended_at").over(run_window)
        slots = (
            self.table.read()
            .withColumn(
                "after_gap", gap > F.lit(timedelta(minutes=SESSION_GAP_MINUTES))
            )
            .withColumn("session_no", F.count_if("after_gap").over(run_window))
        )
        sessions = slots.groupBy(*RUN_KEY, "session_no").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_loads").alias("n_loads"),
            F.sum("n_details").alias("n_details"),
        )
        over_limit = F.col("ended_at") - F.col("started_at") > F.lit(RUN_TIME_LIMIT)
        return sessions.drop("session_no").withColumn("over_limit", over_limit)
