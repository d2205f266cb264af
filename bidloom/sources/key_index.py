"""A hash-bucketed index of the store's keys, so a run reads only the buckets for the keys it looks up.

The index consists of segments. Each aggregates a range of the store's commits into ``(source, tender_id, n_rows)``,
with a bucket count that scales with its size. A new segment is compacted with its predecessors as long as they are
not much larger, which keeps both the segment count and the write amplification logarithmic.

Segments are derived from immutable commits. Writers therefore need no coordination, a missing segment
affects only performance, and any earlier version of the store can still be queried.
"""

import math
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.operators.keyed import prefilter_by_keys
from bidloom.schema import TENDER_KEY
from bidloom.sources.folders import Folder
from bidloom.sources.tables import empty_table

KEYS_PER_BUCKET_SETTING = "spark.bidloom.keysPerBucket"
DEFAULT_KEYS_PER_BUCKET = 100_000

_SCHEMA = "source string, tender_id string, n_rows bigint"
# Limits the number of bucket IDs that a lookup collects to the driver.
_MAX_BUCKET_BITS = 20
_COMPACTION_SIZE_RATIO = 2


class Segment(NamedTuple):
    """An index segment for commits ``first`` to ``last``. ``n_written`` is the total rows written as of ``last``."""

    first: int
    last: int
    n_written: int
    bucket_bits: int
    folder: Folder


class KeyIndex:
    """A key index over commits from ``first`` on. ``read_changes(first, last)`` reads a commit range from the store."""

    def __init__(
        self, folder: Folder, first: int, read_changes: Callable[[int, int], DataFrame]
    ):
        self.spark = folder.spark
        self.folder = folder
        self._first = first
        self._changes = read_changes

    def look_up(self, lookup_df: DataFrame, version: int) -> DataFrame:
        """Return the keys in ``lookup_df`` that exist at ``version``. The result may include other stored keys."""
        segments = self.segments(version)
        max_bits = max((segment.bucket_bits for segment in segments), default=0)
        bucket_ids = (
            [
                row[0]
                for row in lookup_df.select(_bucket_id(max_bits)).distinct().collect()
            ]
            if max_bits
            else [0]
        )
        folders = [
            folder
            for segment in segments
            for folder in _list_bucket_folders(segment, bucket_ids, max_bits)
        ]
        keys_df = self._read(folders).union(
            self._changes(self._next_after(segments), version)
        )
        return _sum_row_counts(prefilter_by_keys(keys_df, lookup_df, TENDER_KEY))

    def read(self, version: int) -> DataFrame:
        """Return all indexed keys as of ``version``, ignoring commits that no segment covers yet."""
        return _sum_row_counts(
            self._read([segment.folder for segment in self.segments(version)])
        )

    def catch_up(self, version: int, n_written: int) -> None:
        """Add a segment that extends the index to ``version``. ``n_written`` is the total rows written by then."""
        segments = self.segments(version)
        folders_to_merge = []
        if self._next_after(segments) > version:
            return
        unindexed_df = self._changes(self._next_after(segments), version)
        offsets = [0, *(segment.n_written for segment in segments)]
        while segments and offsets[-1] - offsets[-2] <= _COMPACTION_SIZE_RATIO * (
            n_written - offsets[-1]
        ):
            folders_to_merge.append(segments.pop().folder)
            offsets.pop()
        keys_per_bucket = int(
            self.spark.conf.get(KEYS_PER_BUCKET_SETTING, str(DEFAULT_KEYS_PER_BUCKET))
        )
        bits = min(
            math.ceil(math.log2(max((n_written - offsets[-1]) / keys_per_bucket, 1))),
            _MAX_BUCKET_BITS,
        )
        keys_df = self._read(folders_to_merge).union(unindexed_df)
        # Avoid a shuffle when all keys fit in a single bucket.
        bucketed_df = _sum_row_counts(
            keys_df if bits else keys_df.coalesce(1)
        ).withColumn("bucket", _bucket_id(bits))
        writer = (
            bucketed_df.repartition("bucket") if bits else bucketed_df
        ).write.partitionBy("bucket")
        name = f"{self._next_after(segments)}-{version}-{n_written}-{bits}-{uuid.uuid4().hex}"
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet((self.folder / name).path)

    def segments(self, version: int) -> list[Segment]:
        """Return contiguous completed segments from the first commit up to ``version``, preferring the longest."""
        candidates = (
            Segment(*map(int, name.split("-")[:-1]), self.folder / name)
            for name in self.folder.names()
        )
        selected = []
        for segment in sorted(
            candidates, key=lambda segment: (segment.first, -segment.last)
        ):
            is_eligible = (
                segment.first == self._next_after(selected) and segment.last <= version
            )
            if is_eligible and (segment.folder / "_SUCCESS").exists():
                selected.append(segment)
        return selected

    def _next_after(self, segments: Sequence[Segment]) -> int:
        return segments[-1].last + 1 if segments else self._first

    def _read(self, folders: Sequence[Folder]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(
            *(folder.path for folder in folders), recursiveFileLookup=True
        )


def _bucket_id(bits: int) -> Column:
    """Return the top ``bits`` bits of the key hash, so right-shifting a bucket ID gives its coarser bucket."""
    return (
        F.shiftrightunsigned(F.xxhash64(*TENDER_KEY), 64 - bits) if bits else F.lit(0)
    )


def _list_bucket_folders(
    segment: Segment, bucket_ids: Sequence[int], bits: int
) -> list[Folder]:
    partition_names = {
        f"bucket={bucket >> bits - segment.bucket_bits}" for bucket in bucket_ids
    }
    return [
        segment.folder / name
        for name in segment.folder.names()
        if name in partition_names
    ]


def _sum_row_counts(keys_df: DataFrame) -> DataFrame:
    """Sum row counts per key. A retracted row counts as -1, so keys whose rows are all retracted are dropped."""
    return (
        keys_df.groupBy(*TENDER_KEY)
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter("n_rows != 0")
    )
