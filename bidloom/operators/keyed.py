"""Skew-resistant per-key operations: ranking, pagination, joins, Bloom filters and running aggregates."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

# Maximum number of 64-bit words in a Bloom filter, regardless of key count. This bounds the broadcast size.
FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 4
_NUM_SALTS = 256
_ROWS_PER_PAGE = 100


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit before and after the shuffle, so each task emits at most ``limit`` rows of a hot key.
    That optimisation only covers small limits, so a large one is first applied within salted partitions of each key.
    """
    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_window = Window.partitionBy(
            *keys, F.pmod(F.xxhash64(*rows.columns), F.lit(_NUM_SALTS))
        ).orderBy(*order)
        rows = (
            rows.withColumn(rank_col, F.row_number().over(salted_window))
            .filter(F.col(rank_col) <= limit)
            .drop(rank_col)
        )
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Unlike ``min_by`` over a struct, this allows column pruning."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return first_per_key(rows, keys, [F.desc(column) for column in order])


def iter_sorted_pages(rows: DataFrame, key: str, page_size: int) -> Iterator[list[Row]]:
    """Yield pages of rows sorted by a unique key, using keyset pagination to collect one page at a time."""
    remaining_df = rows
    while page := remaining_df.orderBy(key).take(page_size):
        yield page
        if len(page) < page_size:
            break
        remaining_df = rows.filter(F.col(key) > page[-1][key])


def iter_sorted_rows(rows: DataFrame, key: str) -> Iterator[Row]:
    return (
        row for page in iter_sorted_pages(rows, key, _ROWS_PER_PAGE) for row in page
    )


def iter_distinct_values(rows: DataFrame, column: str) -> Iterator:
    return (
        row[column] for row in iter_sorted_rows(rows.select(column).distinct(), column)
    )


def look_up(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle, and a
    side that was just aggregated on the join keys does not. Adding their hash as a join key restores that shuffle.
    """
    key_hash = F.xxhash64(*keys)
    left = rows.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def join_skewed(
    left: DataFrame, right: DataFrame, key: str, pairs_per_part: int = 1 << 22
) -> DataFrame:
    """Run a salted inner join for keys that may have many rows on both sides. Both sides are read twice.

    AQE detects skew by input bytes, not output rows. Each key's left rows are therefore salted into buckets that
    produce about ``pairs_per_part`` output rows each, and its right rows are replicated to every bucket.
    """
    counts_df = (
        left.groupBy(key)
        .agg(F.count("*").alias("n_left"))
        .join(right.groupBy(key).count(), key)
    )
    n_salts = F.least(
        F.ceil(F.col("n_left") / pairs_per_part * F.col("count")), "n_left"
    )
    salt_counts_df = counts_df.select(key, n_salts.alias("_n_parts"))
    salt = F.pmod(F.xxhash64(*left.columns), "_n_parts").alias("_part")
    salted_df = look_up(left, salt_counts_df, [key]).select(*left.columns, salt)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_n_parts") - 1)).alias("_part")
    return salted_df.join(
        look_up(right, salt_counts_df, [key]).select(*right.columns, all_salts),
        [key, "_part"],
    ).drop("_part")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Bloom-filter wide rows without shuffling them. False positives remain, so callers still need an exact join."""
    return split_by_bloom_filter(rows, keys_df, keys)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``keys_df`` and those whose key definitely is not.

    Matching is null-safe and uses a blocked Bloom filter, stored as a table of its non-zero words. The query plan
    is the same at any size; more keys only raise the false positive rate, to about 1% at ten million keys.
    """
    key_hash = F.xxhash64(*keys)
    # With a modulo, Spark would push a null check down into ``keys_df``, preventing shuffle reuse with other consumers.
    word_index = key_hash.bitwiseAND(FILTER_WORDS - 1)
    # A shift uses only the low six bits of its amount, so each shift selects a bit from a different slice of the hash.
    shifts = (
        F.shiftrightunsigned(key_hash, 58 - 6 * bit).cast("int")
        for bit in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        ),
    )
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word_no")).agg(F.bit_or(mask).alias("_word"))
    )
    might_contain = (word_index == bloom_df["_word_no"]) & (
        bloom_df["_word"].bitwiseAND(mask) == mask
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def with_preceding_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column | str,
    name: str,
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows per key; see ``_aggregate_preceding_rows`` for ``block``."""
    partials_df = _aggregate_preceding_rows(rows, keys, order, block, F.sum, value)
    return partials_df.withColumn(
        name, F.zeroifnull("_carried") + F.zeroifnull("_local")
    ).drop("_carried", "_local")


def with_preceding_min(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column | str,
    name: str,
) -> DataFrame:
    """Add the minimum of ``value`` over all preceding rows per key, or null for the key's first row."""
    partials_df = _aggregate_preceding_rows(rows, keys, order, block, F.min, value)
    return partials_df.withColumn(name, F.least("_carried", "_local")).drop(
        "_carried", "_local"
    )


def _aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    agg_fn: Callable[[Column | str], Column],
    value: Column | str,
) -> DataFrame:
    """Compute a two-level running aggregate so that no single task processes all rows of a key.

    ``block`` splits a key's rows into contiguous ranges and must be non-decreasing in ``order``. One window runs
    within each block (``_local``); another runs over the block totals, one row per block (``_carried``).
    """
    block_key = [*keys, "_block"]
    intra_block_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inter_block_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocked_df = rows.withColumn("_block", block)
    preceding_totals_df = (
        blocked_df.groupBy(*block_key)
        .agg(agg_fn(value).alias("_total"))
        .select(*block_key, agg_fn("_total").over(inter_block_window).alias("_carried"))
    )
    return blocked_df.withColumn("_local", agg_fn(value).over(intra_block_window)).join(
        preceding_totals_df, block_key
    )
