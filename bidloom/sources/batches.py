"""Append-only Parquet tables written in atomic batches.

Each write goes to a new ``batch=<number>-<tag>`` folder and is committed once Spark writes its
``_SUCCESS`` marker. Nothing is renamed, overwritten or deleted, so an interrupted job always leaves
the table readable, even on object stores. The tag lets a restarted job identify its own batches.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from bidloom.operators.keyed import last_per_key
from bidloom.sources.folders import Folder
from bidloom.sources.tables import empty_table

# Tag for a batch that contains the full table and supersedes all earlier batches.
SNAPSHOT = "snapshot"
# Tag prefix for a compacted batch. The suffix is the number of the first batch it supersedes.
_MERGED_FROM = "merged-from."

_TAG = r"[\w.-]+"
_BATCH_FOLDER = re.compile(rf"batch=(\d+)-({_TAG})")


class Batch(NamedTuple):
    number: int
    tag: str
    folder: Folder
    is_logged: bool = False

    def is_committed(self) -> bool:
        return self.is_logged or (self.folder / "_SUCCESS").exists()

    @property
    def first_number(self) -> int:
        """The number of the earliest batch this one supersedes, or its own number if it supersedes none."""
        if self.tag.startswith(_MERGED_FROM):
            return int(self.tag.removeprefix(_MERGED_FROM))
        return 1 if self.tag == SNAPSHOT else self.number


def list_incomplete_batches(folder: Folder) -> list[str]:
    """Return the names of batch folders that have no ``_SUCCESS`` marker. Non-batch entries are ignored."""
    names = filter(_BATCH_FOLDER.fullmatch, folder.names())
    return [name for name in names if not (folder / name / "_SUCCESS").exists()]


class BatchTable:
    """A single-writer, append-only table. A missing folder reads as empty; non-batch entries raise an error."""

    def __init__(self, folder: Folder, schema: str, partition_by: Sequence[str] = ()):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by

    def append(self, df: DataFrame, tag: str) -> None:
        self._write(df, self._batch_folder(self.version() + 1, tag))

    def append_if_unchanged(
        self, df: DataFrame, tag: str, expected_version: int
    ) -> bool:
        """Append ``df`` only if the table is still at ``expected_version``, and return whether it was appended."""
        if is_unchanged := self.version() == expected_version:
            self.append(df, tag)
        return is_unchanged

    def append_missing(self, df: DataFrame, key: Sequence[str], tag: str) -> None:
        """Append only rows whose key is not in the table yet, so a rejected record is not quarantined twice."""
        self.append(df.join(self.read(), list(key), "left_anti"), tag)

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents with a snapshot. Earlier batches can be archived once no job is in progress."""
        self.append(df, SNAPSHOT)

    def batches(self, tag: str | None = None) -> list[Batch]:
        """Return the committed batches, oldest first, optionally filtered by ``tag``."""
        return [
            batch
            for batch in self._attempts()
            if tag in (None, batch.tag) and batch.is_committed()
        ]

    def version(self, before_tag: str | None = None) -> int:
        """Return the highest batch number, or the number just before the first committed ``before_tag`` batch."""
        attempts = self._attempts()
        prior_versions = (
            batch.number - 1
            for batch in attempts
            if batch.tag == before_tag and batch.is_committed()
        )
        return next(prior_versions, attempts[-1].number if attempts else 0)

    def live_batches(self, version: int | None = None) -> list[Batch]:
        """Return the committed batches that are not superseded. Superseded batches skip the commit check.

        If ``version`` is given, return the batches live as of that version, even if a later snapshot replaced them.
        """
        upper_bound = 1 + (self.version() if version is None else version)
        live = []
        for batch in reversed(self._attempts()):
            if batch.number < upper_bound and batch.is_committed():
                live.append(batch)
                upper_bound = batch.first_number
        return live[::-1]

    def scan(self, batches: Sequence[Batch]) -> DataFrame:
        """Read the given batches, including a ``batch`` column that sorts in write order."""
        schema = f"{self.schema}, batch string"
        if not batches:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(batch.folder.path for batch in batches))

    def read(self) -> DataFrame:
        return self._rows_of(self.live_batches())

    def tagged(self, tag: str) -> DataFrame:
        """Return the rows appended with ``tag``, even if a later snapshot replaced them."""
        return self.scan(self.batches(tag)).drop("batch")

    def compact(self) -> None:
        """Rewrite the table as a single batch to reduce the number of files readers must open."""
        version = self.version()
        self.append_if_unchanged(
            self._rows_of(self.live_batches(version)), SNAPSHOT, version
        )

    def compact_if_scattered(self, max_batches: int) -> None:
        """Compact the latest batches into one if more than ``max_batches`` are live.

        An older batch is included only once at least as many batches have followed it as it covers. This keeps
        write amplification logarithmic in the number of batches, unless ``max_batches`` is below that logarithm.
        """
        live = self.live_batches(version := self.version())
        if len(live) <= max_batches:
            return
        is_eligible = [
            live[-1].number - batch.number > batch.number - batch.first_number
            for batch in live
        ]
        start = [*is_eligible[: max_batches - 1], True].index(True)
        tag = f"{_MERGED_FROM}{live[start].first_number}" if start else SNAPSHOT
        self.append_if_unchanged(self._rows_of(live[start:]), tag, version)

    @staticmethod
    def _checked(tag: str) -> str:
        if not re.fullmatch(_TAG, tag):
            raise ValueError(
                f"a batch tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        return tag

    def _batch_folder(self, number: int, tag: str) -> Folder:
        return self.folder / f"batch={number:010d}-{self._checked(tag)}"

    def _write(self, df: DataFrame, folder: Folder) -> None:
        if self.partition_by:
            # Rebalance so that tasks don't each write a small file to every partition. It also splits skewed ones.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder.path, partitionBy=list(self.partition_by) or None)

    def _rows_of(self, batches: Sequence[Batch]) -> DataFrame:
        return self.scan(batches).drop("batch")

    def _attempts(self) -> list[Batch]:
        attempts = []
        for name in self.folder.names():
            match = _BATCH_FOLDER.fullmatch(name)
            if not match:
                raise ValueError(
                    f"{self.folder.path} is not a table of batches: it holds {name!r}"
                )
            attempts.append(Batch(int(match[1]), match[2], self.folder / name))
        return attempts


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, where each append is an upsert.

    Reads keep the row with the highest ``version_columns`` per key, by default the one from the latest
    batch. An upsert writes only the new rows and reads none, so its cost is independent of table size.
    Keys must be unique within each batch.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        version_columns: Sequence[str] = ("batch",),
        partition_by: Sequence[str] = (),
    ):
        super().__init__(folder, schema, partition_by)
        self.key = key
        self._row_version = version_columns

    def _rows_of(self, batches: Sequence[Batch]) -> DataFrame:
        df = self.scan(batches)
        return (
            last_per_key(df, self.key, self._row_version) if len(batches) > 1 else df
        ).drop("batch")
