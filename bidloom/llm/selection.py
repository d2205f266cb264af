"""Document selection: apply filter decisions computed on narrow rows, and draw training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.operators.keyed import look_up, prefilter_by_keys, split_by_bloom_filter
from bidloom.sources.scratch import materialise

N_FOLDS = 5


def is_held_out() -> Column:
    """Flag one in five documents as held out. The split hashes the ID, so it is stable; null IDs are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0,
        F.lit(True),
    )


def apply_filter_decisions(
    docs: DataFrame,
    fingerprint: Column,
    flagged_df: DataFrame,
    retained_df: DataFrame,
    *,
    once: bool
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that match ``retained_df`` on ``doc_id`` and ``fingerprint``.

    ``flagged_df`` holds the ``doc_id`` of every row that may be dropped. Other rows bypass the join, so little text
    is shuffled. With ``once``, flagged rows are deduplicated on both keys, keeping an arbitrary row.
    """
    candidates_df, passthrough_df = split_by_bloom_filter(docs, flagged_df, ["doc_id"])
    keyed_df = candidates_df.select(
        "doc_id", fingerprint.alias("fingerprint"), F.struct("*").alias("row")
    )
    retained_keys_df = (
        prefilter_by_keys(retained_df, flagged_df, ["doc_id"])
        .select("doc_id", "fingerprint")
        .toDF("kept_id", "kept_print")
    )
    # Plain equality would make Spark push a null check on the fingerprint down to the scan, computing it for all rows.
    join_condition = F.expr("doc_id <=> kept_id AND fingerprint <=> kept_print")
    matched_df = keyed_df.join(retained_keys_df, join_condition, "left_semi")
    return passthrough_df.union(
        (
            matched_df.dropDuplicates(["doc_id", "fingerprint"]) if once else matched_df
        ).select("row.*")
    )


def balanced_sample(
    labelled_df: DataFrame, key: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct ``(key, label)`` rows, balanced across labels, with a ``turn`` sort key.

    Sampling uses a hash of the key, so the sample and its order do not depend on partitioning.
    """
    label_counts_df = materialise(
        labelled_df.groupBy("label").agg(F.count("*").alias("size")), "labels"
    )
    rows_per_label = max_rows / max(label_counts_df.count(), 1)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2**53
    ranked_df = look_up(labelled_df, label_counts_df, ["label"]).select(
        (uniform_hash * F.col("size")).alias("turn"), "label", key
    )
    return (
        ranked_df.filter(F.col("turn") < rows_per_label)
        .distinct()
        .orderBy(*ranked_df.columns)
        .limit(max_rows)
    )
