"""Data profiling of the store using mergeable sketches, so each task shuffles only a few kilobytes per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.arrays import nested_literal
from bidloom.functions.text import normalise_text, null_to_empty, trimmed
from bidloom.schema import FIELDS
from bidloom.sources.scratch import materialise

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The KLL sketch is exact for up to k values; beyond that, its rank error is under 0.05%.
_KLL_K = 8192


def profile_fields(tenders: DataFrame) -> DataFrame:
    """Compute each field's blank count, maximum length and approximate distinct count per portal.

    Rows with a null ``source`` cover all portals.
    """
    metrics_sql = ", ".join(
        f"""struct(count_if({name} = '') AS n_blank, max(length({name})) AS max_chars,
            hll_sketch_agg(if({name} = '', NULL, {name}), {_HLL_LG_CONFIG_K}) AS sketch)"""
        for name in FIELDS
    )
    # Aggregate before exploding the fields, so the groups are few enough to fit in the aggregation hash table.
    per_portal = (
        tenders.select(*(trimmed(null_to_empty(name)).alias(name) for name in FIELDS))
        .groupBy(F.col("source_website").alias("source"))
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"array({metrics_sql})").alias("fields"),
        )
        .select("source", "n_rows", F.posexplode("fields").alias("field_no", "field"))
        .select("source", "n_rows", "field_no", "field.*")
    )
    return (
        per_portal.withColumn("source", F.explode(F.array("source", F.lit(None))))
        .groupBy(
            "source", nested_literal(FIELDS)[F.col("field_no")].alias("field_name")
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_blank").alias("n_blank"),
            F.max("max_chars").alias("max_chars"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def compute_value_quantiles(typed_tenders: DataFrame) -> DataFrame:
    """Compute ``QUANTILES`` of disclosed values per product category, plus an overall row with a null category.

    Values are sketched as integer paise because doubles cannot represent every amount exactly.
    """
    amounts = typed_tenders.filter(F.col("tender_value_rs") > 0).select(
        F.explode(F.array(trimmed("product_category"), F.lit(None))).alias(
            "product_category"
        ),
        (F.col("tender_value_rs") * 100).cast("bigint").alias("paise"),
    )
    sketches = amounts.groupBy("product_category").agg(
        F.count("*").alias("n_tenders"),
        F.kll_sketch_agg_bigint("paise", _KLL_K).alias("sketch"),
    )

    def quantile_rupees(rank: float) -> Column:
        quantile_paise = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        return (quantile_paise.cast("decimal(18,0)") / 100).cast("decimal(18,2)")

    return sketches.withColumns(
        {name: quantile_rupees(rank) for name, rank in QUANTILES.items()}
    ).drop("sketch")


def find_frequent_authorities(records: DataFrame, min_per_mille: int) -> DataFrame:
    """Return inviting authorities that account for at least ``min_per_mille`` per 1,000 records with an authority.

    A plain count benefits from partial aggregation as much as a sketch would, so ``approx_tenders`` is exact.
    """
    all_counts = records.groupBy(
        normalise_text("authority_name").alias("authority")
    ).agg(F.count("*").alias("approx_tenders"))
    counts = materialise(all_counts, "authority-counts").filter(
        ~F.col("authority").isin("", "na")
    )
    with_total = counts.withColumn(
        "n_total", counts.agg(F.sum("approx_tenders")).scalar()
    )
    return with_total.filter(
        F.col("approx_tenders") * 1000 >= F.col("n_total") * min_per_mille
    )
