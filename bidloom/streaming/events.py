"""Streaming jobs whose results depend on event-time order, with no limit on how late events can arrive.

Each job reduces captures to small events, appends them to a log, and recomputes the keys affected by the
micro-batch from that log. The log is a table rather than keyed state because a late event can fall anywhere
in its key's history, and one key can have more events than fit in a task's memory. The log is partitioned
by key, and each micro-batch reads only the partitions it wrote to.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidloom.catalog import Portal, Template
from bidloom.functions.values import floor_time, to_portal_time
from bidloom.operators import listings, pages
from bidloom.operators.keyed import look_up
from bidloom.plans.crawl import Crawl
from bidloom.schema import RUN_KEY, TENDER_KEY
from bidloom.sources.batches import BatchTable
from bidloom.streaming.follower import UpsertStreamingJob

_HOUR = timedelta(hours=1)
_LINK_KEY = (*RUN_KEY, "detail_url")


class _EventStream(UpsertStreamingJob):
    event_schema: str
    event_key: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        portals: Sequence[Portal],
        templates: Sequence[Template],
    ):
        super().__init__(spark, inbox, output_dir)
        self.portals = portals
        self.templates = tuple(templates)
        self.events = BatchTable(
            self.output / f"{self.table_name}_log",
            f"{self.event_schema}, part bigint",
            ["part"],
        )

    @abstractmethod
    def part(self) -> Column:
        """Return the log's partition expression. All events for a key must fall in the same partition."""

    @abstractmethod
    def answer(self, events: DataFrame) -> DataFrame:
        """Compute output rows from the full event history of a set of keys. Duplicates must not affect the result."""

    def write(self, batch_df: DataFrame, tag: str) -> None:
        self.events.append(batch_df.withColumn("part", self.part()), tag)
        affected_keys = (
            self.events.tagged(tag).select("part", *self.event_key).distinct()
        )
        # Collects only one value per partition directory written by this batch.
        partitions = [
            row.part for row in affected_keys.select("part").distinct().collect()
        ]
        history = self.events.read().filter(F.col("part").isin(partitions)).drop("part")
        super().write(
            self.answer(look_up(history, affected_keys, self.event_key, "left_semi")),
            tag,
        )
        self.events.compact_if_scattered(self.max_live_batches)


class DetailMatchStream(_EventStream):
    """Matches each link on a captured listing to the first load of its detail page within one hour, if any."""

    event_schema = """source string, run_id bigint, detail_url string, capture_id bigint, fetched_at timestamp_ntz,
        is_link boolean"""
    event_key = _LINK_KEY
    table_name = "detail_matches"
    table_schema = """capture_id bigint, detail_url string, source string, run_id bigint, listed_at timestamp_ntz,
        detail_capture_id bigint, detail_at timestamp_ntz"""
    table_key = ("capture_id", "detail_url")

    def part(self) -> Column:
        """Partition by run. A link is valid for only one run, so events from earlier runs are not reread."""
        return F.col("run_id")

    def transform(self, captures: DataFrame) -> DataFrame:
        is_link = F.col("page_kind") == "listing"
        usable_captures = pages.filter_usable_captures(
            captures, self.portals, ["listing", "detail"]
        )
        outlined = pages.with_outline(
            usable_captures.withColumn("html", F.when(is_link, F.col("html")))
        )
        links = F.array_distinct(
            F.array_compact(listings.tender_rows(self.templates)["detail_url"])
        )
        urls = F.explode(F.when(is_link, links).otherwise(F.array("url")))
        return outlined.select(
            *RUN_KEY,
            urls.alias("detail_url"),
            "capture_id",
            "fetched_at",
            is_link.alias("is_link"),
        )

    def answer(self, events: DataFrame) -> DataFrame:
        """Run an as-of join without generating candidate pairs, scanning each link's hourly buckets newest first.

        A match falls in the link's hour or the next, so each load is also replicated to the preceding hour's bucket.
        """
        event_times = events.groupBy(*_LINK_KEY, "fetched_at").agg(
            F.min(F.when(~F.col("is_link"), F.col("capture_id"))).alias("load_id")
        )
        load = F.when(F.col("load_id").isNotNull(), F.struct("load_id", "fetched_at"))
        event_hour = floor_time("fetched_at", 60)
        bucketed = event_times.withColumn(
            "hour", F.explode(F.array(event_hour, event_hour - F.lit(_HOUR)))
        )
        desc_window = Window.partitionBy(*_LINK_KEY, "hour").orderBy(
            F.desc("fetched_at")
        )
        matches = (
            bucketed.filter((F.col("hour") == event_hour) | load.isNotNull())
            .withColumn("next_load", F.last(load, ignorenulls=True).over(desc_window))
            .filter(
                (F.col("hour") == event_hour)
                & (F.col("next_load.fetched_at") - F.col("fetched_at") <= F.lit(_HOUR))
            )
        )
        return look_up(
            events.filter("is_link").distinct(),
            matches,
            [*_LINK_KEY, "fetched_at"],
            "left",
        ).select(
            *self.table_key,
            *RUN_KEY,
            F.col("fetched_at").alias("listed_at"),
            F.col("next_load.load_id").alias("detail_capture_id"),
            F.col("next_load.fetched_at").alias("detail_at"),
        )


class DeadlineStream(_EventStream):
    """Tracks tenders whose deadline was extended or brought forward between two loads of their detail page."""

    event_schema = """source string, tender_id string, fetched_at timestamp_ntz, capture_id bigint,
        deadline timestamp_ntz"""
    event_key = TENDER_KEY
    table_name = "deadline_changes"
    table_schema = """source string, tender_id string, first_deadline timestamp_ntz, latest_deadline timestamp_ntz,
        n_extended bigint, n_advanced bigint, last_moved_at timestamp_ntz"""
    table_key = TENDER_KEY
    # Must not change once the log has been created.
    buckets_per_year = 8

    def part(self) -> Column:
        """Partition by source, the ID's year prefix and a hash bucket.

        Partitions for past years go cold, and a small batch touches only a few of the remaining buckets.
        """
        bucket = F.pmod(F.xxhash64("tender_id"), F.lit(self.buckets_per_year))
        return F.xxhash64(
            "source", F.regexp_extract("tender_id", "^(20[0-9]{2})_", 1), bucket
        )

    def transform(self, captures: DataFrame) -> DataFrame:
        crawl = Crawl(captures, self.portals, self.templates)
        extracted = crawl.detail_loads(
            strict=True, fields=("tender_id", "bid_submission_end_date")
        )
        deadline = to_portal_time("bid_submission_end_date").alias("deadline")
        return extracted.select(*TENDER_KEY, "fetched_at", "capture_id", deadline)

    def answer(self, events: DataFrame) -> DataFrame:
        """Aggregate observations per minute and then per tender, so no task processes all of a tender's events."""
        observations = events.filter(
            (F.col("tender_id") != "") & F.col("deadline").isNotNull()
        ).distinct()
        intervals = observations.select(
            *TENDER_KEY,
            floor_time("fetched_at", 1).alias("minute"),
            F.struct("fetched_at", "capture_id").alias("start"),
            F.col("deadline").alias("first_deadline"),
            F.col("deadline").alias("latest_deadline"),
            F.lit(0).alias("n_extended"),
            F.lit(0).alias("n_advanced"),
            F.lit(None).cast("timestamp_ntz").alias("last_moved_at"),
        )
        merged = _merge_observation_intervals(
            _merge_observation_intervals(intervals, [*TENDER_KEY, "minute"]), TENDER_KEY
        )
        return merged.dropna(subset="last_moved_at").drop("start")


def _merge_observation_intervals(
    intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge each key's consecutive observation intervals into one, counting deadline changes at their boundaries."""
    lagged_deadline = F.lag("latest_deadline").over(
        Window.partitionBy(*keys).orderBy("start")
    )
    first_deadline = F.col("first_deadline")
    previous_deadline = F.col("previous")
    changed_at = F.coalesce(
        "last_moved_at",
        F.when(first_deadline != previous_deadline, F.col("start.fetched_at")),
    )
    return (
        intervals.withColumn("previous", lagged_deadline)
        .groupBy(*keys)
        .agg(
            F.min("start").alias("start"),
            F.min_by(first_deadline, "start").alias("first_deadline"),
            F.max_by("latest_deadline", "start").alias("latest_deadline"),
            (
                F.sum("n_extended") + F.count_if(first_deadline > previous_deadline)
            ).alias("n_extended"),
            (
                F.sum("n_advanced") + F.count_if(first_deadline < previous_deadline)
            ).alias("n_advanced"),
            F.max(changed_at).alias("last_moved_at"),
        )
    )
