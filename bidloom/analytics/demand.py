"""Demand analytics by category, buyer and time. Inputs are typed records, deduplicated by portal and ID.

A tender value of 0 means undisclosed, so only positive values are counted and summed.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.text import trimmed
from bidloom.functions.values import (
    PORTAL_UTC_OFFSET_MINUTES,
    minutes_between,
    month_start,
)
from bidloom.operators.keyed import top_n_per_key, look_up, with_preceding_sum
from bidloom.schema import RECORD_KEY
from bidloom.sources.scratch import materialise

_MINUTES_PER_BUCKET = 65_536


def disclosed_value() -> Column:
    return F.when(F.col("tender_value_rs") > 0, F.col("tender_value_rs"))


def filter_closing_within(
    tenders: DataFrame, as_of: datetime, horizon: timedelta
) -> DataFrame:
    """Return tenders that are open at ``as_of`` (portal-local time) and close within ``horizon``."""
    now = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    deadline = F.col("bid_submission_end_date")
    is_published = F.coalesce(F.col("published_date") <= now, F.lit(True))
    return tenders.filter(
        (deadline > now) & (deadline <= now + F.lit(horizon)) & is_published
    ).select(
        *RECORD_KEY,
        "organisation",
        "title",
        "product_category",
        "tender_value_rs",
        "emd_amount_rs",
        deadline,
        minutes_between(now, deadline).alias("minutes_left"),
    )


def aggregate_by_chain_level(tenders: DataFrame) -> DataFrame:
    """Roll up totals to every prefix of ``organization_chain``. Chains are pre-aggregated before the explode."""
    chains = tenders.groupBy("source_website", "organization_chain").agg(*_totals())
    offices = F.array_remove(
        F.transform(F.split("organization_chain", r"\|\|"), lambda name: trimmed(name)),
        "",
    )
    leaf_depth = F.greatest(F.size("offices"), F.lit(1))
    levels = chains.withColumn("offices", offices).withColumn(
        "depth", F.explode(F.sequence(F.lit(1), leaf_depth))
    )
    path = F.array_join(F.slice("offices", 1, F.col("depth")), "||")
    return levels.groupBy("source_website", path.alias("chain_path"), "depth").agg(
        F.sum("n_tenders").alias("n_tenders"),
        F.sum(
            F.when(F.col("depth") == leaf_depth, F.col("n_tenders")).otherwise(0)
        ).alias("n_own"),
        F.sum("n_valued").alias("n_valued"),
        F.sum("total_value").cast("decimal(28,2)").alias("total_value"),
    )


def aggregate_by_month(tenders: DataFrame) -> DataFrame:
    """Return totals per portal, product category and publication month, with the previous month's tender count."""
    group_cols = (
        "source_website",
        trimmed("product_category").alias("product_category"),
    )
    monthly_totals = tenders.groupBy(
        *group_cols, month_start("published_date").alias("month_start")
    ).agg(*_totals())
    window = Window.partitionBy("source_website", "product_category").orderBy(
        "month_start"
    )
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    previous_count = F.when(is_consecutive, F.lag("n_tenders").over(window)).otherwise(
        0
    )
    return monthly_totals.withColumn("previous_tenders", previous_count).dropna(
        subset="month_start"
    )


def get_top_tenders_per_organisation(tenders: DataFrame, top_n: int) -> DataFrame:
    """Return each organisation's ``top_n`` tenders by value, with each tender's share of the organisation's total."""
    buyer_key = ("source_website", "organisation")
    named = tenders.withColumn("organisation", trimmed("organisation")).filter(
        F.col("organisation") != ""
    )
    valued = named.filter(F.col("tender_value_rs") > 0).select(
        *buyer_key, "row_id", "tender_id", "title", "tender_value_rs"
    )
    totals = valued.groupBy(*buyer_key).agg(F.sum("tender_value_rs").alias("total"))
    top_tenders = top_n_per_key(
        valued, buyer_key, [F.desc("tender_value_rs"), "row_id"], top_n, "rank_no"
    )
    share = F.col("tender_value_rs").cast("double") / F.col("total").cast("double")
    return top_tenders.join(totals, list(buyer_key)).select(
        *buyer_key,
        "rank_no",
        "tender_id",
        "title",
        "tender_value_rs",
        share.alias("value_share"),
    )


def compute_ingestion_lag(tenders: DataFrame) -> DataFrame:
    """Compute the exact median, p90 and maximum publication-to-fetch lag in minutes, per portal and fetch month.

    Percentiles come from a histogram with one row per distinct lag, so no single task sorts a whole group.
    """
    group_cols = ("source_website", "month_start")
    local_fetch_time = F.col("fetch_date") + F.lit(
        timedelta(minutes=PORTAL_UTC_OFFSET_MINUTES)
    )
    lags = tenders.select(
        "source_website",
        month_start("fetch_date").alias("month_start"),
        minutes_between(F.col("published_date"), local_fetch_time).alias("lag"),
        (F.col("bid_submission_end_date") < local_fetch_time).alias("too_late"),
    )
    counts = lags.groupBy(*group_cols, "lag").agg(
        F.count("*").alias("n"), F.count_if("too_late").alias("n_too_late")
    )
    histogram = materialise(counts, "lag-histogram").dropna(subset="lag")
    cumulative = with_preceding_sum(
        histogram,
        group_cols,
        ["lag"],
        F.floor(F.col("lag") / _MINUTES_PER_BUCKET),
        "n",
        "n_below",
    )
    group_sizes = histogram.groupBy(*group_cols).agg(F.sum("n").alias("n_tenders"))

    def lag_percentile(percent: int) -> Column:
        return F.max(
            F.when(F.col("n_below") * 100 < F.col("n_tenders") * percent, F.col("lag"))
        )

    return (
        look_up(cumulative, group_sizes, group_cols)
        .groupBy(*group_cols, "n_tenders")
        .agg(
            lag_percentile(50).alias("median_minutes"),
            lag_percentile(90).alias("p90_minutes"),
            F.max("lag").alias("max_minutes"),
            F.sum("n_too_late").alias("n_too_late"),
        )
    )


def _totals() -> list[Column]:
    return [
        F.count("*").alias("n_tenders"),
        F.count(disclosed_value()).alias("n_valued"),
        F.zeroifnull(F.sum(disclosed_value()))
        .cast("decimal(28,2)")
        .alias("total_value"),
    ]
