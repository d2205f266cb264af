"""Two-pass external shuffle into shards of equal row counts.

The first pass hash-partitions the records, using a seed, into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenated, the buckets form a uniform permutation of the whole table,
which is then split into shards. No task has to hold a whole shard, and no global sort is needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.operators.keyed import split_by_bloom_filter, with_preceding_sum
from bidloom.sources.scratch import materialise

BUCKET_BYTES = 16 << 20

# Estimated bytes per record in addition to its values.
_RECORD_OVERHEAD = 128
_BUCKETS_PER_BLOCK = 4096
_DUPLICATES_PER_BLOCK = 1 << 16


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one row.

    The result depends only on the seed and the rows, not on their order or partitioning, so task retries are
    deterministic. Nulls are hashed like any other value. Duplicate rows are all kept: they share a bucket if their
    total size is small, and are otherwise distributed like distinct rows. Existing ``shard`` or ``slot`` columns are
    replaced, a very long text only makes its bucket larger, and empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive: {n_shards}")
    records, shuffle_keys = _assign_shuffle_keys(
        docs.drop("shard", "slot"), seed, max_surplus=bucket_bytes // 16
    )
    n_rows, n_bytes = shuffle_keys.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    bucket = F.pmod("draw", F.lit(n_bytes // bucket_bytes + 1))

    sizes = shuffle_keys.groupBy(bucket.alias("bucket")).count()
    starts = with_preceding_sum(
        sizes,
        [],
        ["bucket"],
        F.floor(F.col("bucket") / _BUCKETS_PER_BLOCK),
        "count",
        "start",
    )
    bucketed = records.withColumn("bucket", bucket)

    def shuffle_bucket(rows: pa.Table, bucket_start: pa.Table) -> pa.Table:
        # Input order is nondeterministic, so sort by shuffle key before shuffling.
        order = pc.sort_indices(rows["draw"]).to_numpy().copy()
        np.random.default_rng(
            [seed % 2**64, bucket_start["bucket"][0].as_py()]
        ).shuffle(order)
        positions = bucket_start["start"][0].as_py() + np.arange(len(order))
        shards = positions * n_shards // n_rows
        shard_starts = -(-shards * n_rows // n_shards)
        columns = {
            "record": rows["record"].take(order),
            "shard": shards.astype(np.int32),
        }
        return pa.table(columns | {"slot": positions - shard_starts})

    schema = (
        bucketed.select("record").schema.add("shard", "integer").add("slot", "long")
    )
    shuffled = (
        bucketed.groupBy("bucket")
        .cogroup(starts.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )
    return shuffled.select("record.*", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle and write the rows to ``path/shard=<n>``, each file sorted by slot, and return the written table."""
    sharded = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _assign_shuffle_keys(
    docs: DataFrame, seed: int, max_surplus: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows as ``(record, draw)``, along with a narrow ``(size, draw)`` projection.

    The shuffle key ``draw`` is the hash of the whole record. If the duplicates of a record exceed ``max_surplus``
    bytes, each key is salted with the duplicate's index. Duplicates are interchangeable, so any numbering gives the
    same result.
    """
    serialized = F.col("record").cast("string")
    # Hash the field lengths too: once serialized, a null looks like "null" and a comma in a value like a delimiter.
    lengths = (
        F.coalesce(F.octet_length(F.col("record")[name].cast("string")), F.lit(-1))
        for name in docs.columns
    )
    shuffle_key = F.xxhash64(F.lit(seed).cast("bigint"), serialized, *lengths).alias(
        "draw"
    )
    size = (F.octet_length(serialized) + _RECORD_OVERHEAD).alias("size")
    records = docs.select(F.struct("*").alias("record")).select(
        "record", size, shuffle_key
    )
    shuffle_keys = materialise(records.drop("record"), "draws")
    duplicate_bytes = shuffle_keys.groupBy("draw").agg(
        (F.sum("size") - F.max("size")).alias("surplus")
    )
    hot_keys = materialise(
        duplicate_bytes.filter(F.col("surplus") > max_surplus), "floods"
    )

    hot_rows, other_rows = split_by_bloom_filter(records, hot_keys, ["draw"])
    duplicates = materialise(
        hot_rows.withColumn("serial", F.monotonically_increasing_id()), "copies"
    )
    numbered = with_preceding_sum(
        duplicates,
        ["draw"],
        ["serial"],
        F.expr(f"serial div {_DUPLICATES_PER_BLOCK}"),
        F.lit(1),
        "copy_no",
    )
    salted = numbered.select(
        "record", "size", F.xxhash64("draw", "copy_no").alias("draw")
    )
    _, other_keys = split_by_bloom_filter(shuffle_keys, hot_keys, ["draw"])
    return other_rows.union(salted).drop("size"), other_keys.union(
        salted.drop("record")
    )
