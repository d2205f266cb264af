"""Length-bucketed batching that minimises padding for a given number of buckets.

Every sequence is padded to the upper bound of its bucket. Dynamic programming over the length histogram
finds the optimal boundaries, and each bucket is then split into batches that fill a token budget.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.llm.texts import counts_to_offsets
from bidloom.sources.scratch import materialise

MAX_LENGTH = 2048
TOKEN_BUDGET = 65_536
N_BUCKETS = 16

# Number of low bits in which monotonically_increasing_id() stores the row number within a partition.
_ROW_BITS = 33


def compute_bucket_boundaries(
    histogram: Mapping[int, int], n_buckets: int
) -> list[int]:
    """Return ascending upper bounds for at most ``n_buckets`` buckets that minimise padding; ties favour lower bounds."""
    lengths = sorted(histogram)
    cumulative_counts = counts_to_offsets(
        np.array([histogram[length] for length in lengths])
    )
    n_buckets = min(n_buckets, len(lengths))
    # cost[k, end]: minimum token count, including padding, for the ``end`` shortest lengths in exactly k buckets.
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    backpointers = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], backpointers[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    bounds, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        bounds.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return bounds[::-1]


def pack_batches(
    docs: DataFrame,
    n_tokens: Column,
    max_length: int = MAX_LENGTH,
    token_budget: int = TOKEN_BUDGET,
    n_buckets: int = N_BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence with its document, token range, bucket, batch and slot.

    A document longer than ``max_length`` is split into several sequences, so every token is assigned exactly once.
    ``(bucket, batch_no)`` identifies a batch; all but the last in a bucket hold ``token_budget // padded_length``
    sequences, in a seeded random order. A document with a zero or null token count produces one empty
    sequence, which is bucketed as length 1. Duplicate rows and null IDs are packed like any others, only
    ``doc_id`` and ``n_tokens`` are read, and empty input returns no rows.
    """
    _validate_settings(max_length, token_budget, n_buckets)
    lengths = materialise(
        docs.select(
            "doc_id", F.greatest(n_tokens.cast("long"), F.lit(0)).alias("total")
        ),
        "lengths",
    )
    sequences = lengths.select(
        "doc_id",
        "total",
        F.posexplode(_starts(max_length)).alias("piece_no", "token_start"),
    )
    return _assign_batches(sequences, max_length, token_budget, n_buckets, seed)


def pack_tokens(
    encoded: DataFrame,
    pad_id: int,
    max_length: int = MAX_LENGTH,
    token_budget: int = TOKEN_BUDGET,
    n_buckets: int = N_BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Pack ``(doc_id, token_ids)`` into the batches of ``pack_batches``, with one row per ``(bucket, batch_no)``.

    ``input_ids`` is the batch matrix, one row per slot, padded to ``padded_length`` with ``pad_id``. ``spans`` holds
    each row's ``doc_id``, ``token_start`` and ``n_tokens``, from which an attention mask can be derived. Null
    ``token_ids`` are treated as empty, and other edge cases are handled as in ``pack_batches``. No batch holds more
    than ``token_budget`` IDs.
    """
    _validate_settings(max_length, token_budget, n_buckets)
    tokens = F.coalesce("token_ids", F.array())
    chunks = F.transform(
        _starts(max_length),
        lambda start: F.slice("token_ids", (start + 1).cast("int"), max_length),
    )
    sequences = (
        encoded.select(
            "doc_id",
            tokens.alias("token_ids"),
            F.size(tokens).cast("long").alias("total"),
        )
        .select("doc_id", "total", F.posexplode(chunks).alias("piece_no", "token_ids"))
        .withColumn("token_start", F.col("piece_no").cast("long") * max_length)
    )
    batched = _assign_batches(
        materialise(sequences, "sequences"),
        max_length,
        token_budget,
        n_buckets,
        seed,
        ["token_ids"],
    )

    def pad_sequence(ids: Column) -> Column:
        return F.concat(
            ids,
            F.array_repeat(
                F.lit(pad_id), (F.col("padded_length") - F.size(ids)).cast("int")
            ),
        )

    batch_row = F.struct(
        "slot", F.struct("doc_id", "token_start", "n_tokens").alias("span"), "token_ids"
    )
    return (
        batched.groupBy("bucket", "batch_no", "padded_length")
        .agg(F.sort_array(F.collect_list(batch_row)).alias("rows"))
        .withColumns(
            {
                "spans": F.col("rows.span"),
                "input_ids": F.transform("rows.token_ids", pad_sequence),
            }
        )
        .drop("rows")
    )


def _validate_settings(max_length: int, token_budget: int, n_buckets: int) -> None:
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "max_length must lie between 1 and token_budget, and n_buckets must be positive"
        )


def _starts(max_length: int) -> Column:
    return F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )


def _assign_batches(
    sequences: DataFrame,
    max_length: int,
    token_budget: int,
    n_buckets: int,
    seed: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign sequences to batches. ``extra_cols`` are passed through and break ties, so retries are deterministic."""
    sequences = sequences.withColumn(
        "n_tokens", F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    )
    effective_length = F.greatest("n_tokens", F.lit(1))
    # Safe to collect: the histogram has at most ``max_length`` rows.
    histogram = dict(sequences.groupBy(effective_length).count().collect())
    bounds = F.lit(compute_bucket_boundaries(histogram, n_buckets)).cast(
        "array<bigint>"
    )

    bucketed = (
        sequences.withColumn(
            "bucket", F.size(F.filter(bounds, lambda bound: bound < effective_length))
        )
        .withColumn("padded_length", F.get(bounds, "bucket"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "piece_no", "total"))
    )
    ranked = _rank_in_buckets(
        bucketed, ["draw", "doc_id", "piece_no", *map(F.xxhash64, extra_cols)]
    )
    return ranked.withColumn(
        "capacity", F.expr(f"{token_budget:d} div padded_length")
    ).select(
        "doc_id",
        "piece_no",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        F.expr("rank div capacity").alias("batch_no"),
        (F.col("rank") % F.col("capacity")).alias("slot"),
        *extra_cols,
    )


def _rank_in_buckets(
    sequences: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based ``rank`` per bucket: the position in a range partition plus the bucket's rows in earlier ones.

    Partition boundaries may split rows that tie on ``order_by``, so neither a large bucket nor a heavily duplicated
    row is confined to a single task.
    """
    sorted_sequences = sequences.withColumn(
        "place", F.monotonically_increasing_id()
    ).orderBy("bucket", *order_by, "place")
    indexed = materialise(
        sorted_sequences.withColumn("place", F.monotonically_increasing_id()), "places"
    )
    indexed = indexed.withColumn("range", F.shiftright("place", _ROW_BITS))
    partition_stats = indexed.groupBy("bucket", "range").agg(
        F.max("place").alias("last"), F.count("*").alias("n")
    )
    last_rank = F.sum("n").over(Window.partitionBy("bucket").orderBy("range")) - 1
    offsets = partition_stats.select(
        "bucket", "range", (last_rank - F.col("last")).alias("shift")
    )
    return indexed.join(offsets, ["bucket", "range"]).withColumn(
        "rank", F.col("place") + F.col("shift")
    )
