import hashlib
import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bidloom.llm.exact_dedup import DedupStream, drop_exact_duplicates, find_duplicates
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    to_sorted_tuples,
    with_colliding_columns,
)


def write_input_file(input_dir: Path, name: str, texts_by_id: dict[int, str]) -> None:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.table({"doc_id": list(texts_by_id), "text": list(texts_by_id.values())}),
        input_dir / f"{name}.parquet",
    )


def collect_dedup_results(stream):
    return sorted(
        stream.read().select("doc_id", "keep_id", "group_size", "kept").collect()
    )


def test_case_folds_ascii_only_and_keeps_largest_id(spark):
    rows = [(1, "Same Text"), (7, "sAME tEXT"), (3, "ÉTÉ"), (4, "Été"), (5, "ÉtÉ")]
    rows += [(6, None), (2, ""), (None, "")]
    results_by_id = {
        row.doc_id: row
        for row in find_duplicates(create_documents_df(spark, rows)).collect()
    }
    assert {doc_id: row.keep_id for doc_id, row in results_by_id.items()} == {
        1: 7,
        7: 7,
        3: 5,
        5: 5,
        4: 4,
        6: 6,
        2: 6,
        None: 6,
    }
    assert {doc_id for doc_id, row in results_by_id.items() if row.kept} == {7, 5, 4, 6}
    assert (results_by_id[2].group_size, results_by_id[3].digest) == (
        3,
        hashlib.sha256("ÉtÉ".encode()).hexdigest(),
    )


def test_state_survives_restart_and_hash_collisions_do_not_merge_groups(
    spark, tmp_path
):
    def run_stream():
        # Use the text length as the digest to force hash collisions.
        stream = DedupStream(
            spark,
            str(tmp_path / "in box"),
            str(tmp_path / "out"),
            lambda text: F.hex(F.length(text)),
        )
        stream.files_per_fetch = 1
        stream.drain(state_partitions=2)
        return stream

    write_input_file(tmp_path / "in box", "a", {5: "red", 2: "Tan", 9: "RED"})
    assert collect_dedup_results(run_stream()) == [
        (2, 2, 1, True),
        (5, 9, 2, False),
        (9, 9, 2, True),
    ]
    write_input_file(tmp_path / "in box", "b", {1: "tan", 10: "Red", 3: "sky"})
    os.utime(tmp_path / "in box" / "b.parquet", (time.time() - 30 * 86_400,) * 2)
    assert collect_dedup_results(run_stream()) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (5, 10, 3, False),
        (9, 10, 3, False),
        (10, 10, 3, True),
    ]
    assert any((tmp_path / "out").rglob("*.changelog"))


def test_batch_replay_is_idempotent(spark, tmp_path):
    class FailingDedupStream(DedupStream):
        def write(self, batch_df, tag):
            super().write(batch_df, tag)
            raise OSError("lost before the batch was acknowledged")

    write_input_file(tmp_path / "inbox", "a", {1: "x", 2: "X"})
    paths = str(tmp_path / "inbox"), str(tmp_path / "out")
    with pytest.raises(StreamingQueryException, match="lost before"):
        FailingDedupStream(spark, *paths).drain(state_partitions=1)
    stream = DedupStream(spark, *paths)
    stream.drain()
    assert collect_dedup_results(stream) == [(1, 2, 2, False), (2, 2, 2, True)]


def test_ledger_is_compacted_as_batches_accumulate(spark, tmp_path):
    for i, text in enumerate(["x", "y", "X"]):
        write_input_file(tmp_path / "inbox", str(i), {i: text})
    stream = DedupStream(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
    stream.max_live_batches = 2
    stream.drain(max_files_per_batch=1, state_partitions=1)
    assert len(stream.ledger.live_batches()) == 1
    assert collect_dedup_results(stream) == [
        (0, 2, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
    ]


def test_drop_exact_duplicates_keeps_one_unmodified_row_per_text(spark):
    docs_df = with_colliding_columns(create_documents_df(spark, make_edge_case_rows()))
    expected = {tuple(row) for row in docs_df.collect() if row.text is not None}
    assert to_sorted_tuples(
        drop_exact_duplicates(docs_df).collect()
    ) == to_sorted_tuples(expected)
