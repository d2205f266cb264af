from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from bidloom.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    to_sorted_tuples,
    with_colliding_columns,
)

# One third of the rows share the same text.
ROWS = [(i, "copy" if i % 3 == 0 else f"text {i}") for i in range(1000)]


def get_shuffled_doc_ids(docs_df, seed):
    shuffled_df = shuffle_into_shards(docs_df, 4, seed, bucket_bytes=10_000)
    return [
        row.doc_id
        for row in sorted(shuffled_df.collect(), key=lambda row: (row.shard, row.slot))
    ]


def test_writes_each_row_once_to_balanced_shards_with_contiguous_slots(spark, tmp_path):
    docs_df = with_colliding_columns(
        create_documents_df(spark, [*ROWS, *make_edge_case_rows()])
    )
    written_df = write_shards(
        docs_df.selectExpr("*", "'old' AS slot"),
        str(tmp_path / "shards"),
        7,
        bucket_bytes=20_000,
    )
    assert to_sorted_tuples(
        written_df.select(docs_df.columns).collect()
    ) == to_sorted_tuples(docs_df.collect())
    slots_by_shard = defaultdict(list)
    for path in (tmp_path / "shards").glob("*/*.parquet"):
        file_slots = pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        assert file_slots == sorted(file_slots)
        slots_by_shard[path.parent.name] += file_slots
    assert sorted(slots_by_shard) == [f"shard={shard}" for shard in range(7)]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {len(slots) for slots in slots_by_shard.values()} == {144, 145}


def test_shuffle_order_is_well_mixed_and_depends_only_on_seed(spark):
    order = get_shuffled_doc_ids(create_documents_df(spark, ROWS), seed=1)
    assert order == get_shuffled_doc_ids(
        create_documents_df(spark, ROWS[::-1], partitions=5), seed=1
    )
    other_seed_order = get_shuffled_doc_ids(create_documents_df(spark, ROWS), seed=-2)
    correlations = np.corrcoef(
        [range(1000), order, other_seed_order, np.roll(order, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.1
    assert all(
        55 < sum(doc_id % 3 == 0 for doc_id in shard) < 110
        for shard in np.split(np.array(order), 4)
    )


def test_assigns_distinct_shards_when_fewer_rows_than_shards(spark):
    sharded_rows = shuffle_into_shards(
        create_documents_df(spark, ROWS[:3]), 16
    ).collect()
    assert len({row.shard for row in sharded_rows}) == 3 and {
        row.slot for row in sharded_rows
    } == {0}


@pytest.mark.parametrize(
    "extra",
    ["map('copy', 0)", "map('copy', id)"],
    ids=["repeated rows", "other columns differ"],
)
def test_skewed_key_is_spread_across_all_shards(spark, extra):
    def run_sharding(n_partitions):
        docs_df = spark.range(0, 1200, 1, n_partitions).selectExpr(
            "if(id % 3 = 0, NULL, id) AS doc_id",
            "if(id % 3 = 0, 'copy', string(id)) AS text",
            f"{extra} AS serial",
        )
        shuffled = shuffle_into_shards(docs_df, 4, bucket_bytes=10_000).collect()
        assert to_sorted_tuples(row[:3] for row in shuffled) == to_sorted_tuples(
            docs_df.collect()
        )
        return sorted(shuffled, key=lambda row: (row.shard, row.slot))

    rows = run_sharding(n_partitions=2)
    assert [(row.shard, row.slot) for row in rows] == [
        divmod(position, 300) for position in range(1200)
    ]
    assert all(
        70 < sum(row.text == "copy" for row in rows if row.shard == shard) < 130
        for shard in range(4)
    )
    assert rows == run_sharding(n_partitions=7)


def test_shuffle_distinguishes_rows_with_same_string_representation(spark):
    rows = [
        (i, *values)
        for i in range(30)
        for values in ((None, "a, b", "c"), ("null", "a", "b, c"))
    ]
    forward_result, reverse_result = (
        shuffle_into_shards(create_documents_df(spark, input_rows, 1), 2).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert to_sorted_tuples(forward_result) == to_sorted_tuples(reverse_result)
