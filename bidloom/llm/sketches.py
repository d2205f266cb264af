"""Mergeable quantile sketches stored as DataFrames, based on Masson, Rim and Lee, "DDSketch" (2019).

A sketch counts values in bins whose bounds grow geometrically. Sketches merge by adding their counts, so they
are built map-side, and sketches from several sources or days combine losslessly with a union. The algorithm is
deterministic: the quantiles do not depend on partitioning or task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Lower than the bin of any positive double, and low enough that its value underflows to 0.
_ZERO_BIN = -100_000


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch a non-negative column as ``(*keys, bin, n)``, ignoring nulls. Each order of magnitude takes 115 bins."""
    bin_index = F.when(
        F.col(value_col) > 0, F.ceil(F.log(value_col) / math.log(_BIN_GROWTH_FACTOR))
    ).otherwise(_ZERO_BIN)
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bin_index.alias("bin"))
        .agg(F.count("*").alias("n"))
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Merge the sketches by ``keys`` and return each group's count ``n`` and the requested ``quantiles``."""
    merged = sketches.groupBy(*keys, "bin").agg(F.sum("n").alias("n"))
    window = Window.partitionBy(*keys)
    cdf = merged.withColumn(
        "share", F.sum("n").over(window.orderBy("bin")) / F.sum("n").over(window)
    )
    bin_value = 2 * F.pow(F.lit(_BIN_GROWTH_FACTOR), "bin") / (_BIN_GROWTH_FACTOR + 1)
    return cdf.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(
            F.min(F.when(F.col("share") >= quantile, bin_value)).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def resample_sketches(sketches: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Merge the sketches by ``keys`` and downsample or upsample each to ``n`` evenly spaced quantiles."""
    window = Window.partitionBy(*keys)
    cumulative = F.sum("n").over(window.orderBy("bin"))
    total = F.sum("n").over(window)
    scaled = (
        F.round(n * cumulative / total) - F.round(n * (cumulative - F.col("n")) / total)
    ).cast("bigint")
    return (
        sketches.groupBy(*keys, "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("n", scaled)
        .filter("n > 0")
    )
