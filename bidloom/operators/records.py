"""Build tender records from listing rows and detail pages, and deduplicate and upsert them by the store's key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions import values
from bidloom.functions.text import is_blank, trimmed
from bidloom.operators.keyed import (
    first_per_key,
    top_n_per_key,
    last_per_key,
    look_up,
    prefilter_by_keys,
)
from bidloom.schema import (
    AMOUNT_FIELDS,
    CONTENT_FIELDS,
    COUNT_FIELDS,
    DETAIL_FIELDS,
    FIELDS,
    LISTING_ORDER,
    ORG_KEY,
    PORTAL_DATE_FIELDS,
    RECORD_KEY,
    RUN_KEY,
    TENDER_KEY,
)

# The order in which a portal's tenders are crawled.
CRAWL_ORDER = ("run_id", "org_pos", *LISTING_ORDER)

_FIELD_PARSERS = {
    "fetch_date": values.from_stamp,
    **dict.fromkeys(AMOUNT_FIELDS, values.to_amount),
    **dict.fromkeys(COUNT_FIELDS, values.to_count),
    **dict.fromkeys(PORTAL_DATE_FIELDS, values.to_portal_time),
}


def conform_to_schema(
    df: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
) -> DataFrame:
    """Select ``before``, the 40 record fields in order, then ``after``. Null or missing record fields become ''."""
    existing_cols = set(df.columns)
    field_exprs = (
        f"coalesce({name}, '') AS {name}" if name in existing_cols else f"'' AS {name}"
        for name in FIELDS
    )
    return df.selectExpr(*before, *field_exprs, *after)


def join_details(listing_rows: DataFrame, details: DataFrame) -> DataFrame:
    """Join listing rows to their detail pages; ``has_detail`` is false if the page is missing or failed to parse.

    The tender ID comes from the detail page, falling back to the listing's ID when the page has none.
    """
    detail_cols = [name for name in details.columns if name in DETAIL_FIELDS]
    pages_df = details.filter(F.col("page_no") == 1).select(
        *RUN_KEY,
        F.col("url").alias("detail_url"),
        values.format_utc_timestamp("run_ts").alias("fetch_date"),
        "capture_id",
        "parse_error",
        *detail_cols,
    )
    links_df = listing_rows.withColumnsRenamed(
        {"tender_id": "listing_id", "org_name": "organisation"}
    )
    return look_up(links_df, pages_df, [*RUN_KEY, "detail_url"], "left").withColumns(
        {
            "source_website": F.col("source"),
            "has_detail": F.col("fetch_date").isNotNull()
            & F.col("parse_error").isNull(),
            "detail_id": F.col("tender_id"),
            "tender_id": F.when(F.col("tender_id") != "", F.col("tender_id")).otherwise(
                F.col("listing_id")
            ),
        }
    )


def limit_records_per_org(records: DataFrame, max_per_org: int | None) -> DataFrame:
    """Keep each organisation's first ``max_per_org`` records in listing order, ranked as ``nth``; 0 or None keeps all."""
    return (
        top_n_per_key(records, ORG_KEY, LISTING_ORDER, max_per_org, "nth")
        if max_per_org
        else records
    )


def filter_within_quota(tender_rows: DataFrame, max_per_org: int | None) -> DataFrame:
    """Keep the rows a run attempts until each organisation reaches its quota; see ``limit_records_per_org``.

    Rows without a detail page do not count towards the quota. Records that are dropped downstream do.
    """
    if not max_per_org:
        return tender_rows
    quota_cutoffs_df = (
        limit_records_per_org(tender_rows.filter("has_detail"), max_per_org)
        .filter(F.col("nth") == max_per_org)
        .select(*ORG_KEY, F.struct(*LISTING_ORDER).alias("last_taken"))
    )
    is_within_quota = F.col("last_taken").isNull() | (
        F.struct(*LISTING_ORDER) <= F.col("last_taken")
    )
    return (
        look_up(tender_rows, quota_cutoffs_df, ORG_KEY, "left")
        .filter(is_within_quota)
        .drop("last_taken")
    )


def drop_blank_ids(records: DataFrame) -> DataFrame:
    return records.filter(~is_blank("tender_id"))


def select_new_records(
    records: DataFrame, known_ids_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the first record by ``order`` for each portal and non-blank tender ID that is not already stored."""
    existing_keys_df = known_ids_df.select(
        F.col("source").alias("source_website"), "tender_id"
    )
    return first_per_key(drop_blank_ids(records), RECORD_KEY, order).join(
        existing_keys_df, list(RECORD_KEY), "left_anti"
    )


def trim_keys(records: DataFrame) -> DataFrame:
    return records.withColumns({key: trimmed(key) for key in RECORD_KEY})


def has_key() -> Column:
    return ~is_blank("source_website") & ~is_blank("tender_id")


def filter_keyed_rows(tenders: DataFrame) -> DataFrame:
    """Keep the stored rows that have a non-blank portal and tender ID, and trim both key columns."""
    return trim_keys(tenders.filter(has_key()))


def known_ids(tenders: DataFrame, candidate_keys: DataFrame | None = None) -> DataFrame:
    """Return the distinct ``(source, tender_id)`` keys in the store, with the row count of each.

    If ``candidate_keys`` is given, other keys may be omitted, so a small crawl shuffles little of a large store.
    """
    keys_df = filter_keyed_rows(tenders.select(*RECORD_KEY)).toDF(*TENDER_KEY)
    if candidate_keys is not None:
        keys_df = prefilter_by_keys(keys_df, candidate_keys, TENDER_KEY)
    return keys_df.groupBy(*TENDER_KEY).agg(F.count("*").alias("n_rows"))


def deduplicate_store(tenders: DataFrame) -> DataFrame:
    """Return the earliest appended record for each key, including its ``row_id``."""
    return conform_to_schema(
        first_per_key(filter_keyed_rows(tenders), RECORD_KEY, ["row_id"]),
        before=["row_id"],
    )


def compact(tenders: DataFrame) -> DataFrame:
    """Apply ``deduplicate_store`` and add ``n_copies``, the number of stored rows for each key."""
    counts_df = known_ids(tenders).toDF(*RECORD_KEY, "n_copies")
    return (
        deduplicate_store(tenders)
        .join(counts_df, list(RECORD_KEY))
        .select("row_id", *FIELDS, "n_copies")
    )


def cast_fields(records: DataFrame) -> DataFrame:
    """Parse any amount, count and date columns that are present. Invalid values become null."""
    return records.withColumns(
        {
            name: _FIELD_PARSERS[name](name)
            for name in records.columns
            if name in _FIELD_PARSERS
        }
    )


def merge_updates(target: DataFrame, details: DataFrame) -> DataFrame:
    """Upsert each tender's latest detail record into ``target``, which has one record per key.

    ``action`` records the outcome for each key. Empty values never overwrite stored ones, and a changed
    link alone does not count as an update. Inserted records have a null ``row_id``.
    """
    latest_df = last_per_key(
        details.filter(F.col("tender_id") != ""), TENDER_KEY, ["run_id", "capture_id"]
    )
    updates_df = latest_df.select(
        F.col("source").alias("source_website"),
        "tender_id",
        F.struct(
            values.format_utc_timestamp("run_ts").alias("fetch_date"), *DETAIL_FIELDS
        ).alias("new"),
    )
    has_changes_sql = " OR ".join(
        f"new.{name} NOT IN ('', {name})" for name in CONTENT_FIELDS
    )
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("row_id").isNull(), "inserted")
        .when(F.expr(has_changes_sql), "updated")
        .otherwise("unchanged")
    )
    update_exprs = {
        name: F.expr(
            f"if(action IN ('inserted', 'updated') AND new.{name} != '', new.{name}, {name})"
        )
        for name in ("fetch_date", *DETAIL_FIELDS)
    }
    merged_df = (
        target.join(updates_df, list(RECORD_KEY), "full")
        .withColumn("action", action)
        .withColumns(update_exprs)
    )
    return conform_to_schema(merged_df, before=["row_id"], after=["action"])
