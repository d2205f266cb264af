from collections import Counter, defaultdict
from itertools import combinations
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidloom.llm.packing import (
    _rank_in_buckets,
    compute_bucket_boundaries,
    pack_batches,
    pack_tokens,
)
from tests.llm.support import to_sorted_tuples, with_colliding_columns


def count_padded_tokens(histogram, bounds):
    return sum(
        count * min(bound for bound in bounds if bound >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        [*subset, max_length]
        for count in range(n_buckets)
        for subset in combinations(shorter_lengths, count)
    )
    bounds = compute_bucket_boundaries(histogram, n_buckets)
    assert len(bounds) <= n_buckets
    assert count_padded_tokens(histogram, bounds) == min(
        count_padded_tokens(histogram, candidate) for candidate in candidates
    )


def test_pack_batches_assigns_each_token_once_and_fills_batches(spark):
    rng = Random(1)
    rows = [(i, 17 if i % 3 == 0 else rng.randint(1, 150)) for i in range(900)]
    rows += [
        (900, 0),
        (901, None),
        (902, 64),
        (903, 128),
        (904, 5000),
        (None, 9),
        (905, 9),
        (905, 9),
    ]

    def run_packing(n_partitions):
        docs_df = with_colliding_columns(
            spark.createDataFrame(rows, "doc_id long, n int")
        ).repartition(n_partitions)
        return pack_batches(
            docs_df, F.col("n"), max_length=64, token_budget=500, n_buckets=4
        ).collect()

    sequences = run_packing(3)
    assert to_sorted_tuples(sequences) == to_sorted_tuples(run_packing(5))
    assert to_sorted_tuples(
        (row.doc_id, row.token_start, row.n_tokens) for row in sequences
    ) == to_sorted_tuples(
        (doc_id, start, min(64, (n or 0) - start))
        for doc_id, n in rows
        for start in range(0, n or 1, 64)
    )
    bounds = compute_bucket_boundaries(
        Counter(max(row.n_tokens, 1) for row in sequences), 4
    )
    positions_by_length = defaultdict(list)
    for row in sequences:
        assert (
            row.padded_length
            == bounds[row.bucket]
            == min(bound for bound in bounds if bound >= row.n_tokens)
        )
        positions_by_length[row.padded_length].append((row.batch_no, row.slot))
    for length, positions in positions_by_length.items():
        assert sorted(positions) == [
            divmod(rank, 500 // length) for rank in range(len(positions))
        ]


def test_pack_tokens_matches_batch_plan_and_pads_sequences(spark):
    rng = Random(2)
    rows = [(i, rng.choices(range(50), k=rng.randint(1, 90))) for i in range(200)]
    rows += [
        (200, []),
        (201, None),
        (202, list(range(3000))),
        (None, [7]),
        (203, [1, 2]),
        (203, [1, 2]),
        (203, [3, 4]),
    ]
    encoded_df = with_colliding_columns(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )
    settings = {"max_length": 32, "token_budget": 200, "n_buckets": 3}
    batches = pack_tokens(encoded_df, pad_id=-1, **settings).collect()
    assert to_sorted_tuples(batches) == to_sorted_tuples(
        pack_tokens(encoded_df.repartition(5), pad_id=-1, **settings).collect()
    )

    assignments, chunks = [], []
    for batch in batches:
        assert len(batch.input_ids) * batch.padded_length <= 200
        for slot, (span, ids) in enumerate(
            zip(batch.spans, batch.input_ids, strict=True)
        ):
            assert ids[span.n_tokens :] == [-1] * (batch.padded_length - span.n_tokens)
            assignments.append((*span, batch.bucket, batch.batch_no, slot))
            chunks.append((span.doc_id, span.token_start, ids[: span.n_tokens]))
    plan_df = pack_batches(encoded_df, F.array_size("token_ids"), **settings).drop(
        "piece_no", "padded_length"
    )
    assert to_sorted_tuples(assignments) == to_sorted_tuples(plan_df.collect())
    doc_tokens = [(doc_id, ids or []) for doc_id, ids in rows]
    assert to_sorted_tuples(chunks) == to_sorted_tuples(
        (doc_id, start, ids[start : start + 32])
        for doc_id, ids in doc_tokens
        for start in range(0, len(ids) or 1, 32)
    )


def test_ranking_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sequences_df = session.range(8000).selectExpr(
        "0 AS bucket", "if(id % 10 = 0, id, 4001) AS draw"
    )
    ranked = _rank_in_buckets(sequences_df, ["draw"]).orderBy("rank").collect()
    assert [(row.rank, row.draw) for row in ranked] == list(
        enumerate(sorted(row.draw for row in ranked))
    )
    assert max(Counter(row.range for row in ranked).values()) < len(ranked) / 2


def test_empty_input_produces_no_batches(spark):
    assert (
        pack_tokens(
            spark.createDataFrame([], "doc_id long, token_ids array<int>"), pad_id=0
        ).collect()
        == []
    )
