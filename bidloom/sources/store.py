"""State that persists across runs: the tender store and each portal's crawl progress.

A folder's state consists of its optional input table (``tenders.parquet``, ``progress.parquet``) followed by
the batches that jobs wrote there. A folder can also inherit the state of a read-only ``base`` folder, which
provides a working copy of a store of any size without rewriting any rows.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.arrays import nested_literal, struct_of
from bidloom.operators import records, rotation
from bidloom.operators.directories import get_resume_positions
from bidloom.operators.keyed import last_per_key
from bidloom.schema import FIELDS, RECORD_KEY, TABLE_SCHEMAS, TENDER_KEY
from bidloom.sources.batches import SNAPSHOT, Batch
from bidloom.sources.commits import SharedKeyedTable, SharedTable
from bidloom.sources.folders import Folder
from bidloom.sources.key_index import KeyIndex
from bidloom.sources.tables import Tables, empty_table

# Optional provenance columns that follow the 40 record fields.
_PROVENANCE_COLUMNS = {
    "run_id": "bigint",
    "org_pos": "int",
    "capture_id": "bigint",
    "crawl_hour": "bigint",
    "sheet_id": "bigint",
    "row_no": "int",
    "action": "string",
    "n_copies": "bigint",
    "repaired": "string",
}
_STORE_SCHEMA = ", ".join(
    [
        TABLE_SCHEMAS["tenders"],
        *(f"{name} {dtype}" for name, dtype in _PROVENANCE_COLUMNS.items()),
    ]
)
_PROGRESS_LOG_SCHEMA = (
    f"{TABLE_SCHEMAS['progress']}, run_id bigint, crawl_hour bigint, n_orgs bigint"
)
_MAX_VISIT_BATCHES = 16
_MAX_REWRITE_ATTEMPTS = 3
_UNREADABLE_STATE_FILE = re.compile(
    r"FAILED_READ_FILE.*/(key_index/|(tenders|progress|visits)(\.parquet|/batch=))"
)

# Hidden paths in a commit's folder: cumulative stats, tombstones for earlier rows, and keys skipped on conflict.
_TOTALS = "_totals"
_WITHDRAWN = "_withdrawn/rows"
_GIVEN_UP = "_given_up/rows"
_SIDE_TABLE_SCHEMA = "row_id bigint, source_website string, tender_id string"
# Tag prefix for commits that delete rows, so readers need not check other commits for tombstones.
_REVISION_TAG_PREFIX = "revision."


class StoreSchemaError(ValueError):
    """The store's columns do not match the 40 record fields in order. The store is left unchanged."""


class StoreBusyError(RuntimeError):
    """Every rewrite attempt conflicted with a concurrent commit. The other writers' commits are preserved."""


def is_state_error(error: Exception) -> bool:
    """Return whether the error is a failed read of a store, key index, progress log or visit log file."""
    return bool(_UNREADABLE_STATE_FILE.search(str(error)))


def validate_store_schema(table: Folder) -> None:
    """Raise unless the Parquet table has the 40 record fields, in order and as strings."""
    actual = _to_storage_schema([table]).dtypes
    expected = [(name, "string") for name in FIELDS]
    if actual != expected:
        raise StoreSchemaError(
            f"{table.path} differs in {sorted(set(actual) ^ set(expected)) or 'field order'}"
        )


def describe_fields(df: DataFrame) -> DataFrame:
    """Return one row per actual or expected column, with its 1-based positions, null count and ``status``."""
    column_stats = (
        struct_of(
            field_name=F.lit(name),
            found_pos=F.lit(position),
            found_type=F.lit(dtype),
            n_null=F.count_if(df[position - 1].isNull()),
        )
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    )
    expected = df.sparkSession.tvf.posexplode(nested_literal(FIELDS)).toDF(
        "place", "field_name"
    )
    status = (
        F.when(F.col("found_pos").isNull(), "missing")
        .when(F.col("expected_pos").isNull(), "extra")
        .when(F.col("found_type") != "string", "wrong_type")
        .when(F.col("found_pos") != F.col("expected_pos"), "moved")
        .otherwise("ok")
    )
    return (
        expected.select("field_name", (F.col("place") + 1).alias("expected_pos"))
        .join(
            df.agg(F.array(*column_stats).alias("found")).select(F.inline("found")),
            "field_name",
            "full",
        )
        .withColumn("status", status)
    )


def _to_storage_schema(folders: Sequence[Folder]) -> DataFrame:
    """Read store folders using their merged file schema, dropping ``row_id`` and the provenance columns."""
    merged = folders[0].spark.read.parquet(
        *(folder.path for folder in folders), mergeSchema=True
    )
    return merged.drop("row_id", *_PROVENANCE_COLUMNS)


def get_tombstone_glob(table_folder: Folder) -> str:
    """Return a glob for the tombstones (``row_id`` and key) written by the commits in a store's own folder."""
    return (table_folder / f"batch=*-{_REVISION_TAG_PREFIX}*" / _WITHDRAWN).path


def has_tombstones(table_folder: Folder) -> bool:
    return any(
        name.partition("-")[2].startswith(_REVISION_TAG_PREFIX)
        for name in table_folder.names()
    )


def stored_rows(tables: Tables) -> DataFrame:
    return TenderStore(tables.folder).read()


def stored_records(tables: Tables) -> DataFrame:
    return records.deduplicate_store(stored_rows(tables))


def typed_records(tables: Tables) -> DataFrame:
    return records.cast_fields(stored_records(tables))


def stored_ids(tables: Tables) -> DataFrame:
    return records.known_ids(stored_rows(tables))


def saved_positions(tables: Tables) -> DataFrame:
    return ProgressLog(tables.folder).positions()


class _CommitStats(NamedTuple):
    """Cumulative stats saved with each commit, so the next commit can get them without scanning rows."""

    highest_row_id: int
    n_written: int


@dataclass(frozen=True)
class StagedCommit:
    """Rows that are written but not yet committed. They are valid only while the store is at ``version``."""

    staged: Folder
    version: int
    n_rows: int
    tag: str


class TenderStore:
    """The tender table: a ``row_id`` in append order, the 40 record fields, and provenance columns.

    Appends use optimistic concurrency control. Each writer prepares a ``StagedCommit`` against the version it read
    and, on conflict, drops only the keys committed in the meantime. Every key is therefore appended exactly once.
    """

    def __init__(self, folder: Folder, base: Folder | None = None):
        self.spark = folder.spark
        self._table = SharedTable(folder / "tenders", _STORE_SCHEMA)
        self._input = folder / "tenders.parquet"
        self._indexes = folder / "key_index"
        self._base = TenderStore(base) if base else None

    def check(self) -> None:
        """Raise if the store exists but cannot be read, or does not have the 40 fields in order."""
        if self._base:
            self._base.check()
        if self._input.exists():
            validate_store_schema(self._input)
        for latest_batch in self._table.live_batches()[-1:]:
            validate_store_schema(latest_batch.folder)

    def describe(self) -> DataFrame:
        """Run ``describe_fields`` on this folder's files as written. A missing store counts as valid and empty."""
        live_batches = self._table.live_batches()
        has_input = self._input.exists() and not _get_snapshot_number(live_batches)
        folders = [self._input] * has_input + [batch.folder for batch in live_batches]
        return describe_fields(
            _to_storage_schema(folders) if folders else self.read().select(*FIELDS)
        )

    def version(self, without_job: str | None = None) -> int:
        """Return the latest commit number, or the last one before the first commit of ``without_job``."""
        return self._table.version(before_tag=without_job)

    def read(self, version: int | None = None) -> DataFrame:
        """Read all rows. With ``version``, read the store as of that version, regardless of later rewrites."""
        batches = self._table.live_batches(version)
        return self._without_withdrawn(
            self._written(batches, inherits=not _get_snapshot_number(batches)), batches
        )

    def added(self, job_filter: str | Callable[[str], bool] | None = None) -> DataFrame:
        """Return rows appended to this working copy and not deleted, optionally filtered by job name or predicate."""
        matches_job = (
            job_filter
            if callable(job_filter)
            else lambda job: job_filter in (None, job)
        )
        appends = [batch for batch in self._table.batches() if batch.tag != SNAPSHOT]
        selected = [
            batch
            for batch in appends
            if matches_job(batch.tag.removeprefix(_REVISION_TAG_PREFIX))
        ]
        later_batches = [
            batch for batch in appends if selected and batch.number > selected[0].number
        ]
        return self._without_withdrawn(
            self._table.scan(selected).drop("batch"), later_batches
        )

    def given_up(self, job: str) -> DataFrame:
        """Return the keys that the job staged but skipped because a concurrent writer committed them first."""
        rebased_batches = [
            batch
            for batch in self._table.batches(job)
            if (batch.folder / _GIVEN_UP).exists()
        ]
        return self._side_table(
            [batch.folder for batch in rebased_batches], _GIVEN_UP
        ).select(*RECORD_KEY)

    def known_ids(
        self, lookup_keys: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Return ``records.known_ids`` from the key index, covering at least the given ``(source, tender_id)`` keys."""
        version = self.version() if version is None else version
        return self.key_index(version).look_up(lookup_keys, version)

    def key_index(self, version: int) -> KeyIndex:
        """Return the key index for this version. Rewriting the store or changing its input starts a new index."""
        snapshot = _get_snapshot_number(self._table.live_batches(version))
        index_name = (
            f"snapshot-{snapshot}"
            if snapshot
            else f"input-{sha256(repr(self._stamp()).encode()).hexdigest()}"
        )
        return KeyIndex(self._indexes / index_name, snapshot, self._key_changes)

    def update_index(self) -> None:
        """Update the key index to the latest commit. Until then, lookups scan the unindexed commits in full."""
        version = self.version()
        self.key_index(version).catch_up(version, self._totals(version).n_written)

    def add_unseen(
        self, candidates: DataFrame, order_by: tuple[str, ...], job: str
    ) -> int:
        """Append the first candidate for each new key and return the number of rows written. Idempotent."""
        n_written = self.commit(self.prepare(candidates, order_by, job))
        self.update_index()
        return n_written

    def prepare(
        self,
        candidates: DataFrame,
        order_by: tuple[str, ...],
        job: str,
        withdrawn: DataFrame | None = None,
    ) -> StagedCommit:
        """Stage the rows that ``add_unseen`` would append now, without making them visible to readers.

        New rows get a ``row_id`` above all existing ones, increasing with ``order_by`` within each portal. The stored
        rows in ``withdrawn`` are deleted in the same commit, so a candidate can replace one of them.
        """
        version = self.version()
        known_ids = self.known_ids(
            candidates.select(*RECORD_KEY).toDF(*TENDER_KEY), version
        )
        if withdrawn is not None:
            known_ids = known_ids.join(
                withdrawn.select(*RECORD_KEY).toDF(*TENDER_KEY),
                list(TENDER_KEY),
                "left_anti",
            )
        new_rows = (
            records.select_new_records(candidates, known_ids, order_by)
            .orderBy("source_website", *order_by)
            .drop("row_id")
        )
        return self._offer(
            new_rows,
            job if withdrawn is None else _REVISION_TAG_PREFIX + job,
            version,
            withdrawn,
        )

    def commit(self, pending: StagedCommit) -> int:
        """Commit the staged rows, skipping keys that other writers have since stored, and return the row count."""
        while not self._try_commit(pending):
            stale, pending = pending, self._rebase(pending)
            self._table.abandon(stale.staged)
        return pending.n_rows

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Atomically replace the store with ``transform`` applied to all rows, retrying on a write conflict.

        Rows with a null ``row_id`` are assigned one above all stored IDs.
        """
        for _ in range(_MAX_REWRITE_ATTEMPTS):
            version = self.version()
            pending = self._offer(transform(self.read(version)), SNAPSHOT, version)
            if self._try_commit(pending):
                return
            self._table.abandon(pending.staged)
        raise StoreBusyError(
            f"{self._table.folder.path} changed during each of {_MAX_REWRITE_ATTEMPTS} rewrites"
        )

    def _try_commit(self, pending: StagedCommit) -> bool:
        return self._table.commit(pending.staged, pending.version)

    def _offer(
        self, df: DataFrame, tag: str, version: int, withdrawn: DataFrame | None = None
    ) -> StagedCommit:
        max_row_id, n_written = self._totals(version)
        new_row_id = F.monotonically_increasing_id() + (max_row_id + 1)
        with_ids = df.withColumn(
            "row_id",
            F.coalesce("row_id", new_row_id) if "row_id" in df.columns else new_row_id,
        )
        conformed = records.conform_to_schema(
            with_ids,
            ["row_id"],
            [name for name in _PROVENANCE_COLUMNS if name in df.columns],
        )
        staged = self._table.stage(conformed, tag)
        stats = _compute_commit_stats(
            self.spark.read.schema("row_id bigint").parquet(staged.path)
        )
        if withdrawn is not None:
            _write_side_table(withdrawn, staged / _WITHDRAWN)
        totals = _CommitStats(
            max(max_row_id, stats.highest_row_id),
            stats.n_written + (0 if tag == SNAPSHOT else n_written),
        )
        (staged / _TOTALS / "_".join(map(str, totals))).create()
        return StagedCommit(staged, version, stats.n_written, tag)

    def _rebase(self, pending: StagedCommit) -> StagedCommit:
        """Rebase a staged commit onto the latest version, reading only the commits made since it was staged."""
        version = self.version()
        staged_rows = self.spark.read.schema(_STORE_SCHEMA).parquet(pending.staged.path)
        newer_batches = [
            batch
            for batch in self._table.live_batches(version)
            if batch.number > pending.version
        ]
        committed = records.filter_keyed_rows(
            self._without_withdrawn(self._table.scan(newer_batches), newer_batches)
        )
        withdrawn = (
            self._side_table([pending.staged], _WITHDRAWN)
            if pending.tag.startswith(_REVISION_TAG_PREFIX)
            else None
        )
        if withdrawn is not None:
            committed = committed.join(withdrawn, "row_id", "left_anti")
        remaining = (
            staged_rows.join(committed, list(RECORD_KEY), "left_anti")
            .orderBy("row_id")
            .drop("row_id")
        )
        rebased = self._offer(remaining, pending.tag, version, withdrawn)
        prior_conflicts = self._side_table(
            [pending.staged] * (pending.staged / _GIVEN_UP).exists(), _GIVEN_UP
        )
        conflicts = staged_rows.join(committed, list(RECORD_KEY), "left_semi").select(
            *prior_conflicts.columns
        )
        _write_side_table(conflicts.union(prior_conflicts), rebased.staged / _GIVEN_UP)
        return rebased

    def _totals(self, version: int) -> _CommitStats:
        for latest_batch in self._table.live_batches(version)[-1:]:
            for encoded_stats in (latest_batch.folder / _TOTALS).names():
                return _CommitStats(*map(int, encoded_stats.split("_")))
        return _compute_commit_stats(self.read(version))

    def _key_changes(self, first_version: int, last_version: int) -> DataFrame:
        """Return ``(source, tender_id, n_rows)`` deltas for these commits: 1 per row written, -1 per row deleted.

        Version 0 represents the rows that this folder inherits.
        """
        batches = [
            batch
            for batch in self._table.live_batches(last_version)
            if batch.number >= first_version
        ]
        inserts = self._written(batches, inherits=first_version == 0).selectExpr(
            *RECORD_KEY, "1L AS n_rows"
        )
        changes = inserts.union(self._withdrawn(batches).selectExpr(*RECORD_KEY, "-1L"))
        return records.filter_keyed_rows(changes).toDF(*TENDER_KEY, "n_rows")

    def _written(self, batches: Sequence[Batch], inherits: bool) -> DataFrame:
        dfs = [self._base.read()] if inherits and self._base else []
        if inherits and self._input.exists():
            dfs.append(self.spark.read.schema(_STORE_SCHEMA).parquet(self._input.path))
        if batches or not dfs:
            dfs.append(self._table.scan(batches).drop("batch"))
        return reduce(DataFrame.union, dfs)

    def _stamp(self) -> tuple:
        """Return a fingerprint that changes whenever the inherited rows change."""
        return self._input.stamp(), self._base and (
            self._base.version(),
            self._base._stamp(),
        )

    def _withdrawn(self, batches: Sequence[Batch]) -> DataFrame:
        return self._side_table(
            [
                batch.folder
                for batch in batches
                if batch.tag.startswith(_REVISION_TAG_PREFIX)
            ],
            _WITHDRAWN,
        )

    def _without_withdrawn(self, df: DataFrame, batches: Sequence[Batch]) -> DataFrame:
        if not any(batch.tag.startswith(_REVISION_TAG_PREFIX) for batch in batches):
            return df
        return df.join(
            self._withdrawn(batches), ["row_id", *RECORD_KEY], "left_anti"
        ).select(*df.columns)

    def _side_table(self, batch_folders: Sequence[Folder], name: str) -> DataFrame:
        if not batch_folders:
            return empty_table(self.spark, _SIDE_TABLE_SCHEMA)
        return self.spark.read.schema(_SIDE_TABLE_SCHEMA).parquet(
            *((folder / name).path for folder in batch_folders)
        )


def _get_snapshot_number(live_batches: Sequence[Batch]) -> int:
    """Return the number of the snapshot that the live batches start from, or 0 if they extend the inherited rows."""
    return (
        live_batches[0].number
        if live_batches and live_batches[0].tag == SNAPSHOT
        else 0
    )


def _compute_commit_stats(df: DataFrame) -> _CommitStats:
    """Compute the maximum ``row_id`` and the row count.

    An ``Observation`` would avoid this scan, but in Spark 4.1 it breaks every later MLlib model in the session.
    """
    return _CommitStats(*df.agg(F.zeroifnull(F.max("row_id")), F.count("*")).first())


def _write_side_table(df: DataFrame, folder: Folder) -> None:
    df.select("row_id", *RECORD_KEY).write.parquet(folder.path)


class ProgressLog:
    """An append-only log of crawl checkpoints. A portal's latest checkpoint is its current position."""

    def __init__(self, folder: Folder, base: Folder | None = None):
        self._table = SharedKeyedTable(
            folder / "progress", _PROGRESS_LOG_SCHEMA, ["source"]
        )
        self._input = folder / "progress.parquet"
        self._base = ProgressLog(base) if base else None

    def positions(self, without_job: str | None = None) -> DataFrame:
        """Return the resume position of each checkpointed portal; with ``without_job``, as of that job's start."""
        return get_resume_positions(
            self._saves(without_job), order=("is_copy", "batch", "batch_id")
        )

    def saves_of(self, job: str) -> DataFrame:
        """Return the checkpoints that this job has saved so far."""
        return self._table.tagged(job)

    def save(self, checkpoints: DataFrame, job: str) -> None:
        self._table.append(checkpoints, job)

    def compact_if_scattered(self, max_batches: int) -> None:
        """Compact to each portal's latest checkpoint, so the cost of reading positions does not grow with history."""
        self._table.compact_if_scattered(max_batches)

    def _saves(self, without_job: str | None = None) -> DataFrame:
        """Read the checkpoints. Rows from the input table have a null ``batch``, which sorts before every batch."""
        checkpoints = self._table.scan(
            self._table.live_batches(self._table.version(before_tag=without_job))
        )
        if self._input.exists():
            checkpoints = checkpoints.union(
                self._input.spark.read.schema(checkpoints.schema).parquet(
                    self._input.path
                )
            )
        checkpoints = checkpoints.withColumn("is_copy", F.lit(self._base is not None))
        return checkpoints.union(self._base._saves()) if self._base else checkpoints


class VisitLog:
    """Each organisation's outcome in the latest run that listed it, used to resume a crawl by name."""

    def __init__(self, folder: Folder, base: Folder | None = None):
        self._table = SharedKeyedTable(
            folder / "visits",
            rotation.VISITS_SCHEMA,
            rotation.ORG_IDENTITY_KEY,
            ["run_id"],
        )
        self._base = VisitLog(base) if base else None

    def read(self) -> DataFrame:
        visits = self._table.scan(self._table.live_batches()).drop("batch")
        return last_per_key(
            visits.union(self._base.read()) if self._base else visits,
            rotation.ORG_IDENTITY_KEY,
            ["run_id"],
        )

    def saves_of(self, job: str) -> DataFrame:
        return self._table.tagged(job)

    def save(self, visits: DataFrame, job: str) -> None:
        self._table.append(visits, job)
        self._table.compact_if_scattered(_MAX_VISIT_BATCHES)
