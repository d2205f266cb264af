"""Record linkage for tenders: versions of one tender, retenders of the same work, and duplicates across portals.

All functions expect the store deduplicated by portal and ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.analytics.graphs import connected_components, find_roots
from bidloom.functions.text import normalise_text
from bidloom.functions.values import extract_tender_ids
from bidloom.operators.keyed import look_up
from bidloom.schema import RECORD_KEY
from bidloom.sources.scratch import materialise

_VERSIONED_ID_PATTERN = r"^([0-9]{4}_[A-Z0-9]+_[0-9]+)_([0-9]{1,9})\z"


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the highest version per ``stem``: the ID without its version suffix, or the full ID if unversioned."""
    stem = F.regexp_replace("tender_id", _VERSIONED_ID_PATTERN, "$1")
    version_no = F.zeroifnull(
        F.regexp_extract("tender_id", _VERSIONED_ID_PATTERN, 2).try_cast("int")
    )
    version_struct = F.struct(
        version_no.alias("version_no"),
        "row_id",
        "tender_id",
        "title",
        "bid_submission_end_date",
    )
    return (
        records.groupBy("source_website", stem.alias("stem"))
        .agg(F.max(version_struct).alias("newest"), F.count("*").alias("n_versions"))
        .select("source_website", "stem", "newest.*", "n_versions")
        .drop("row_id")
    )


def build_retender_lineage(records: DataFrame) -> DataFrame:
    """Return each record's parent (the latest earlier record it references on the same portal) and root tender."""
    referenced_ids = F.array_distinct(extract_tender_ids("work_description")).alias(
        "quoted"
    )
    nodes = materialise(
        records.select(F.col("row_id").alias("node"), *RECORD_KEY, referenced_ids),
        "quoted-ids",
    )
    references = nodes.select(
        "node", "source_website", F.explode("quoted").alias("tender_id")
    )
    parents = (
        look_up(
            references,
            nodes.select(*RECORD_KEY, F.col("node").alias("parent")),
            RECORD_KEY,
        )
        .filter(F.col("parent") < F.col("node"))
        .groupBy("node")
        .agg(
            F.max("parent").alias("parent"),
            F.max_by("tender_id", "parent").alias("parent_id"),
        )
    )
    parents = materialise(parents, "parents")
    descendants = find_roots(parents).join(parents, "node")
    families = (
        descendants.groupBy("root")
        .agg((F.count("*") + 1).alias("family_size"))
        .join(
            nodes.select(
                F.col("node").alias("root"), F.col("tender_id").alias("root_id")
            ),
            "root",
        )
    )
    with_roots = nodes.join(descendants, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return look_up(with_roots, families, ["root"], "left").select(
        *RECORD_KEY,
        "parent_id",
        F.coalesce("root_id", "tender_id").alias("root_id"),
        F.zeroifnull("depth").alias("depth"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def group_by_procurement(records: DataFrame) -> DataFrame:
    """Transitively group records that share an ID, or both a reference number and a title.

    Each record links only to the first record with the same key, so a key with n records produces n edges.
    """
    reference_no = normalise_text("tender_reference_number")
    title = normalise_text("title")
    has_reference_and_title = ~reference_no.isin("", "na") & ~title.isin("", "na")
    # Trimmed IDs never start with a space, so the prefix prevents collisions between the two key types.
    content_key = F.when(
        has_reference_and_title,
        F.concat(F.lit(" "), F.sha2(F.concat_ws("\n", reference_no, title), 256)),
    )
    nodes = materialise(
        records.select("row_id", *RECORD_KEY, content_key.alias("description")),
        "link-keys",
    )

    keys = nodes.select(
        "row_id", F.explode(F.array("tender_id", "description")).alias("key")
    ).dropna(subset="key")
    shared_keys = (
        keys.groupBy("key")
        .agg(F.min("row_id").alias("first"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    components = connected_components(
        look_up(keys, shared_keys, ["key"]).select("row_id", "first")
    ).toDF("row_id", "root")

    grouped = nodes.join(components, "row_id", "left").select(
        "row_id", *RECORD_KEY, F.coalesce("root", "row_id").alias("group_id")
    )
    group_sizes = grouped.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_distinct("source_website").alias("n_portals"),
    )
    return look_up(grouped, group_sizes, ["group_id"]).select(
        *grouped.columns, "group_size", "n_portals"
    )
