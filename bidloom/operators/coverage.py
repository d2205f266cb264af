"""Rule coverage metrics for detail pages: empty fields, unmapped captions and the effect of strict mode.

Each metric is computed as a small per-page column, which is then aggregated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.arrays import let, struct_of
from bidloom.operators.details import field_names
from bidloom.schema import DETAIL_FIELDS, RUN_KEY

_EFFECTS = ("n_same", "n_recovered", "n_lost", "n_changed")


def empty_fields(field_values: Column) -> Column:
    """Return the names of a page's empty fields, in schema order."""
    return F.array_compact(
        F.zip_with(
            field_names(), field_values, lambda name, value: F.when(value == "", name)
        )
    )


def compute_completeness(pages: DataFrame) -> DataFrame:
    """Count each page's populated fields and list the empty ones. Requires the ``empty_fields`` column."""
    n_filled = (len(DETAIL_FIELDS) - F.size("empty_fields")).alias("n_filled")
    return pages.select(
        "capture_id",
        *RUN_KEY,
        n_filled,
        F.array_join("empty_fields", ",").alias("empty_fields")
    )


def detect_fill_rate_drift(pages: DataFrame) -> DataFrame:
    """Compute each field's fill rate per portal and run, and flag rates below half of the previous run's."""
    counts = (
        pages.withColumn("field_name", F.explode(field_names()))
        .groupBy(*RUN_KEY, "field_name")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(~F.array_contains("empty_fields", F.col("field_name"))).alias(
                "n_filled"
            ),
        )
    )
    n_pages = F.col("n_pages")
    n_filled = F.col("n_filled")
    field_window = Window.partitionBy("source", "field_name").orderBy("run_id")
    prev_n_pages = F.lag(n_pages).over(field_window)
    prev_n_filled = F.lag(n_filled).over(field_window)
    is_below_half = (
        n_filled.cast("decimal(18,0)") * 2 * prev_n_pages
        < prev_n_filled.cast("decimal(18,0)") * n_pages
    )
    return counts.withColumns(
        {
            "fill_rate": n_filled / n_pages,
            "previous_rate": prev_n_filled / prev_n_pages,
            "dropped": F.coalesce(is_below_half, F.lit(False)),
        }
    )


def strict_effects(default_values: Column, strict_values: Column) -> Column:
    """Classify the effect of strict mode on each field of a page, as an index into ``_EFFECTS``."""

    def classify_effect(default: Column, strict: Column) -> Column:
        return (
            F.when(default == strict, 0)
            .when(default == "", 1)
            .when(strict == "", 2)
            .otherwise(3)
        )

    return F.zip_with(default_values, strict_values, classify_effect)


def count_strict_effects(pages: DataFrame) -> DataFrame:
    """Aggregate ``effects`` per portal and field: pages where strict mode keeps, recovers, loses or changes a value."""
    counts = (
        F.count_if(F.col("effect") == code).alias(name)
        for code, name in enumerate(_EFFECTS)
    )
    return (
        pages.select("source", F.posexplode("effects").alias("field_no", "effect"))
        .groupBy("source", field_names()[F.col("field_no")].alias("field_name"))
        .agg(F.count("*").alias("n_pages"), *counts)
    )


def unmapped_pairs(origins: Column) -> Column:
    """Return the pairs from ``details.pairs_by_origin`` that match no rule, with lower-cased captions.

    ``is_first`` marks a caption's first occurrence in its origin, so that pages can be counted with a plain sum.
    """

    def select_unmapped(origin: Column) -> Column:
        pairs = F.filter(origin["pairs"], lambda pair: pair["rule"].isNull())
        return F.transform(
            pairs,
            lambda pair: struct_of(
                place=struct_of(
                    origin=origin["origin"], caption=F.lower(pair["caption"])
                ),
                value_text=pair["value_text"],
            ),
        )

    def mark_first_occurrences(pairs: Column) -> Column:
        return let(
            pairs["place"],
            lambda caption_keys: F.transform(
                pairs,
                lambda pair, i: pair.withField(
                    "is_first", F.array_position(caption_keys, pair["place"]) == i + 1
                ),
            ),
        )

    return let(F.flatten(F.transform(origins, select_unmapped)), mark_first_occurrences)


def count_unmapped(pages: DataFrame) -> DataFrame:
    """Aggregate ``unmapped`` pairs by portal, origin and caption: counts, first and last run, and most common value."""
    caption_key = ("source", "origin", "caption")
    value_counts = (
        pages.select(*RUN_KEY, F.inline("unmapped"))
        .groupBy("source", "place.origin", "place.caption", "value_text")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if("is_first").alias("n_pages"),
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
        )
    )
    frequency_sort_key = F.when(
        F.col("value_text") != "", F.struct(-F.col("n_pairs"), "value_text")
    )
    return value_counts.groupBy(*caption_key).agg(
        F.sum("n_pairs").alias("n_pairs"),
        F.sum("n_pages").alias("n_pages"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
        F.min(frequency_sort_key)["value_text"].alias("top_value"),
    )
