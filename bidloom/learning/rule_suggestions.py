"""Mapping rule suggestions for new or renamed captions, based on their similarity to mapped captions.

Each field and each unmapped caption is profiled by the distribution of its pairs over caption words,
neighbouring captions and value patterns. A renamed caption has a profile similar to its field's, and
it appears only on pages where that field is empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.arrays import struct_of
from bidloom.operators.details import field_names
from bidloom.operators.keyed import first_per_key, look_up
from bidloom.schema import AMOUNT_FIELDS, DETAIL_FIELDS
from bidloom.sources.scratch import materialise

# Weight of each similarity aspect. Wording has the lowest weight because it changes when a caption is renamed.
SIMILARITY_WEIGHTS = {"wording": 0.2, "position": 0.4, "values": 0.4}
MIN_SCORE = 0.5
MIN_PAIRS = 3

_CAPTION_KEY_COLUMNS = ("origin", "caption")


def flatten_pairs_with_context(origins: Column) -> Column:
    """Flatten ``details.pairs_by_origin`` into one array, adding hashes of each pair's previous and next captions."""

    def add_context(origin: Column) -> Column:
        pairs = origin["pairs"]
        return F.transform(
            pairs,
            lambda pair, index: struct_of(
                origin=origin["origin"],
                caption=F.lower(pair["caption"]),
                field_name=pair["rule"]["field_name"],
                follows=F.xxhash64(F.lower(F.get(pairs, index - 1)["caption"])),
                precedes=F.xxhash64(F.lower(F.get(pairs, index + 1)["caption"])),
                value_text=pair["value_text"],
            ),
        )

    return F.flatten(F.transform(origins, add_context))


def suggest_rules(
    pages: DataFrame, min_score: float = MIN_SCORE, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Return the best-matching field for each unmapped caption.

    The ``pairs`` column of ``pages`` must come from ``flatten_pairs_with_context``.

    ``score`` is the weighted similarity multiplied by ``vacancy``, the fraction of the caption's pages where
    the field is empty. A caption is ``recommended`` if it meets both ``min_score`` and ``min_pairs``. A low score
    usually means the record schema has no field for the data. Captions that are mapped elsewhere are excluded.
    """
    populated_fields = F.filter("pairs", lambda pair: pair["value_text"] != "")[
        "field_name"
    ]
    pairs = pages.withColumn(
        "empty_fields", F.array_except(field_names(), populated_fields)
    ).select("source", "empty_fields", F.inline("pairs"))
    unmapped = pairs.filter(F.col("field_name").isNull() & (F.col("caption") != ""))
    caption_stats = unmapped.groupBy(*_CAPTION_KEY_COLUMNS).agg(
        F.count("*").alias("n_pairs"),
        F.size(F.collect_set("source")).alias("n_portals"),
        F.max("value_text").alias("example_value"),
    )
    empty_field_counts = (
        unmapped.withColumn("field_name", F.explode("empty_fields"))
        .groupBy(*_CAPTION_KEY_COLUMNS, "field_name")
        .agg(F.count("*").alias("n_vacant"))
    )
    candidates = (
        _compute_similarity(materialise(_count_features(pairs), "caption-features"))
        .join(empty_field_counts, [*_CAPTION_KEY_COLUMNS, "field_name"], "left")
        .join(caption_stats, list(_CAPTION_KEY_COLUMNS))
        .join(
            pairs.dropna(subset="field_name").select("caption").distinct(),
            "caption",
            "left_anti",
        )
        .withColumn("vacancy", F.zeroifnull("n_vacant") / F.col("n_pairs"))
        .withColumn(
            "likeness",
            sum(
                F.col(aspect) * weight for aspect, weight in SIMILARITY_WEIGHTS.items()
            ),
        )
        .withColumn("score", F.col("likeness") * F.col("vacancy"))
    )
    return first_per_key(
        candidates,
        _CAPTION_KEY_COLUMNS,
        [F.desc("score"), F.desc("likeness"), "field_name"],
    ).select(
        "origin",
        F.col("caption").alias("match_key"),
        "field_name",
        F.col("field_name").isin(*AMOUNT_FIELDS).alias("is_amount"),
        ((F.col("score") >= min_score) & (F.col("n_pairs") >= min_pairs)).alias(
            "recommended"
        ),
        "score",
        *SIMILARITY_WEIGHTS,
        "vacancy",
        "n_pairs",
        "n_portals",
        "example_value",
    )


def _count_features(pairs: DataFrame) -> DataFrame:
    """Count the occurrences of each feature per field and per unmapped caption."""
    value_pattern = F.regexp_replace(
        F.regexp_replace("value_text", r"[\p{L}\p{M}]+", "a"), r"\p{Nd}[\p{Nd},]*", "9"
    )
    context_columns = ("follows", "precedes", F.xxhash64(value_pattern).alias("shape"))
    context_counts = pairs.groupBy(
        *_CAPTION_KEY_COLUMNS, "field_name", *context_columns
    ).count()
    features = F.create_map(
        F.lit("wording"),
        F.transform(F.split("caption", " "), lambda word: F.xxhash64(word)),
        F.lit("position"),
        F.array("follows", F.bitwise_not("precedes")),
        F.lit("values"),
        F.array("shape"),
    )
    unmapped_caption_key = (
        F.when(F.col("field_name").isNull(), F.col(name)).otherwise("").alias(name)
        for name in _CAPTION_KEY_COLUMNS
    )
    return (
        context_counts.select("*", F.explode(features).alias("aspect", "features"))
        .withColumn("feature", F.explode("features"))
        .groupBy(
            *unmapped_caption_key,
            F.coalesce("field_name", F.lit("")).alias("field_name"),
            "aspect",
            "feature",
        )
        .agg(F.sum("count").alias("n"))
    )


def _compute_similarity(feature_counts: DataFrame) -> DataFrame:
    """Compute the histogram intersection of the feature distributions per caption, field and aspect.

    Join fan-out is bounded because each feature matches at most one row per field.
    """
    profile_key = (*_CAPTION_KEY_COLUMNS, "field_name", "aspect")
    totals = feature_counts.groupBy(*profile_key).agg(F.sum("n").alias("total"))
    # Cast to decimal so that scores do not depend on summation order.
    share = (F.col("n") / F.col("total")).cast("decimal(10,9)")
    shares = look_up(feature_counts, totals, profile_key).withColumn("share", share)
    caption_shares = shares.filter(F.col("field_name") == "").select(
        *_CAPTION_KEY_COLUMNS, "aspect", "feature", "share"
    )
    field_shares = shares.filter(F.col("field_name").isin(*DETAIL_FIELDS)).select(
        "field_name", "aspect", "feature", F.col("share").alias("field_share")
    )

    def sum_overlap(aspect: str) -> Column:
        overlap = F.when(
            F.col("aspect") == aspect, F.least("share", "field_share")
        ).otherwise(0)
        return F.sum(overlap).cast("double").alias(aspect)

    return (
        caption_shares.join(field_shares, ["aspect", "feature"])
        .groupBy(*_CAPTION_KEY_COLUMNS, "field_name")
        .agg(*map(sum_overlap, SIMILARITY_WEIGHTS))
    )
