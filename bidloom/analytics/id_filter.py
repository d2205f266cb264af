"""Blocked Bloom filter of known IDs, which lets a crawler detect definitely new tenders without reading the store.

The filter is a table of 256-bit blocks. An ID sets two bits in each of the four words of one block, so building
is one aggregation and probing is one join; a portal's filter never has to be collected on a single node.
A block and its index take 36 bytes and cover 12 IDs: 3 bytes per ID, for a false positive rate of about 1 in 2,000.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.operators.keyed import look_up

IDS_PER_BLOCK = 12
FILTER_SCHEMA = "source string, n_blocks int, block int, word0 bigint, word1 bigint, word2 bigint, word3 bigint"

_WORD_COLUMNS = ("word0", "word1", "word2", "word3")


def build_bloom_filter(known_ids: DataFrame) -> DataFrame:
    """Build a Bloom filter from distinct ``(source, tender_id)`` pairs, sized per portal by its ID count."""
    block_counts = known_ids.groupBy("source").agg(
        F.ceil(F.count("*") / IDS_PER_BLOCK).cast("int").alias("n_blocks")
    )
    return (
        look_up(known_ids, block_counts, ["source"])
        .groupBy("source", "n_blocks", _block_index().alias("block"))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in _bit_masks().items()))
        .sortWithinPartitions("source", "block")
    )


def probe_bloom_filter(ids: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known`` to ``(source, tender_id)`` rows. False positives are rare; there are no false negatives."""
    with_n_blocks = look_up(
        ids, bloom_filter.select("source", "n_blocks").distinct(), ["source"], "left"
    )
    probed = with_n_blocks.withColumn("block", _block_index()).join(
        bloom_filter.drop("n_blocks"), ["source", "block"], "left"
    )
    all_bits_set = reduce(
        and_,
        (F.col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks().items()),
    )
    return probed.select(
        *ids.columns, F.coalesce(all_bits_set, F.lit(False)).alias("maybe_known")
    )


def _block_index() -> Column:
    return F.pmod(F.xxhash64("tender_id"), F.col("n_blocks")).cast("int")


def _bit_masks() -> dict[str, Column]:
    """Return the ID's two-bit mask for each word, derived from consecutive 6-bit slices of a second hash."""

    def bit_expr(slice_index: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64(tender_id, source), {6 * slice_index}) & 63))"

    return {
        word: F.expr(f"{bit_expr(2 * i)} | {bit_expr(2 * i + 1)}")
        for i, word in enumerate(_WORD_COLUMNS)
    }
