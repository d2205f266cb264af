"""Streaming tests for late, duplicate and out-of-order input, restarts and batch replay."""

import os
import time
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from bidloom.operators.records import known_ids
from bidloom.plans.upkeep import compact_store
from bidloom.sources.tables import Tables
from bidloom.streaming.events import DetailMatchStream
from bidloom.streaming.follower import StreamingJob
from tests.support.build import tender_id, write_table
from tests.support.compare import collect_sorted_values
from tests.support.plain import strip


def crash_after_write(stream):
    original_write = stream.write

    def write_and_crash(batch_df, tag):
        original_write(batch_df, tag)
        raise OSError("crash")

    stream.write = write_and_crash
    with pytest.raises(StreamingQueryException, match="crash"):
        stream.drain()


def split_with_overlap(rows, overlap):
    shuffled = Random(0).sample(rows, len(rows))
    return [shuffled[: len(rows) // 2 + overlap], shuffled[len(rows) // 2 :]]


@pytest.fixture
def compacting(monkeypatch):
    """Force streaming jobs to compact any table with more than one live batch."""
    monkeypatch.setattr(StreamingJob, "max_live_batches", 1)


@pytest.fixture
def tables(spark, data_dir):
    return Tables(spark, data_dir)


def test_micro_batch_does_not_read_events_from_unrelated_runs(spark, site, tmp_path):
    tables = Tables(spark, site.write(tmp_path / "input"))
    folders = str(tmp_path / "inbox"), str(tmp_path / "output")
    stream = DetailMatchStream(
        spark, *folders, tables.portals, tables.templates(["standard"])
    )
    for run_id in (1, 2):
        write_table(
            tmp_path / "inbox" / f"{run_id}.parquet",
            "captures",
            [site.listing("Roads", ["A"], run_id=run_id)],
        )
        stream.drain()
        event_files = list(Path(stream.events.folder.path).rglob("*.parquet"))
        assert len(event_files) == run_id
        for file in event_files:
            file.write_text("made-up bytes that would fail any batch that read them")
    assert collect_sorted_values(stream.read(), "run_id") == [1, 2]
