"""The incremental job: run each portal's extractor, append the new records, and checkpoint progress.

The job is independent of page formats. An extractor is any callable that takes the job and its portals and
yields ``ExtractionBatch`` objects; see ``plans.extractors`` for the built-in ones. It may also implement
``can_read(portals)``, a cheap check that helps to isolate the failing portal after an error, and
``set_aside_damage()``, which is called after an error and returns the corrupt files that it will skip from then on.

Every write is tagged with the job's name, and the job is marked finished last. Until then a restart resumes
the same job: it reads the same starting state as the first attempt, and skips the work already committed.
Restarts are therefore idempotent, wherever and however often a job is interrupted. Several jobs may run
concurrently in one workspace; see ``sources.commits``.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.catalog import Portal, create_portals_df
from bidloom.operators import audits
from bidloom.operators.rejects import REJECTS_SCHEMA, failed_files, build_portal_rejects
from bidloom.schema import ORG_KEY, RUN_KEY
from bidloom.session import run_concurrently
from bidloom.sources.commits import SharedTable
from bidloom.sources.folders import Folder
from bidloom.sources.scratch import (
    is_computable,
    is_scratch_error,
    create_scratch_folder,
    scratch_scope,
    get_shared_root,
)
from bidloom.sources.screening import CorruptFile, ParquetFiles
from bidloom.sources.store import ProgressLog, TenderStore, VisitLog, is_state_error
from bidloom.sources.tables import Tables

log = logging.getLogger(__name__)

# Error messages in rejects are truncated to this length, since they can include long stack traces.
_MAX_ERROR_CHARS = 1000


@dataclass(frozen=True)
class RunOptions:
    """Run configuration for a job.

    ``max_orgs`` and ``max_per_org`` limit a trial run to each portal's first organisations and their
    first records; 0 or None is unlimited. ``strict`` runs a corrected full sweep: listings have no cutoff,
    progress is neither read nor saved, and details are extracted in strict mode. ``commits`` splits
    each portal's pending organisations into that many chunks, committed sequentially.
    ``hourly`` instead commits each hour of each captured run separately.

    ``aligned`` resumes by organisation instead of position (see ``operators.rotation``) and commits once per run.
    To simulate a time limit, each run except a portal's last then stops after the fraction ``reach`` of its work.

    Concurrent jobs of the same kind each need a ``writer`` name, so that one is not mistaken for a restart of another.
    """

    max_orgs: int | None = None
    max_per_org: int | None = None
    strict: bool = False
    commits: int = 1
    hourly: bool = False
    aligned: bool = False
    reach: float = 1.0
    writer: str | None = None

    def __post_init__(self):
        if self.commits < 1 or (self.max_orgs or 0) < 0 or (self.max_per_org or 0) < 0:
            raise ValueError(
                f"caps must not be negative and a job needs at least one commit: {self}"
            )
        if self.strict and (self.commits > 1 or self.hourly):
            raise ValueError("a strict sweep saves no progress, so it commits once")
        if self.hourly and self.commits > 1:
            raise ValueError(
                "a job commits either hourly or in a given number of stretches"
            )
        if self.aligned and (
            self.strict or self.hourly or self.commits > 1 or self.max_orgs
        ):
            raise ValueError(
                "an aligned job takes whole directories and commits once per run"
            )
        if not 0 < self.reach <= 1 or (self.reach < 1 and not self.aligned):
            raise ValueError(
                "reach is a share above 0, and only an aligned job can leave work to a later run"
            )
        if self.writer is not None and not re.fullmatch(r"\w+", self.writer):
            raise ValueError(
                f"a writer's name may hold only letters, digits and '_': {self.writer!r}"
            )

    @property
    def kind(self) -> str:
        """The job name prefix. Sweeps and trials are numbered separately so they never resume a regular run."""
        kind = (
            "sweep"
            if self.strict
            else "trial" if self.max_orgs or self.max_per_org else "run"
        )
        return f"{kind}.{self.writer}" if self.writer else kind


@dataclass(frozen=True)
class ExtractionBatch:
    """An extractor's output for one commit.

    ``records`` holds any of the 40 fields plus the ``order`` columns, which determine the first record to keep per
    key. The job itself drops blank, duplicate and already stored IDs. ``organisations`` lists those processed, so
    that the summary includes those with no records, and ``visits`` is written to the workspace's visit log.
    """

    records: DataFrame
    order: tuple[str, ...]
    rejects: DataFrame | None = None
    progress: DataFrame | None = None
    organisations: DataFrame | None = None
    visits: DataFrame | None = None

    def is_computable(self) -> bool:
        """Return whether every DataFrame can be evaluated, to distinguish input errors from workspace errors."""
        return all(
            is_computable(value)
            for value in vars(self).values()
            if isinstance(value, DataFrame)
        )


Extractor = Callable[["Job", Sequence[Portal]], Iterable[ExtractionBatch]]


class Workspace:
    """An output folder holding the store, progress, rejects and job completion markers. Several jobs may share it.

    The store and progress continue from ``seed``, which may be the same folder, or start empty without one.
    Opening a workspace validates the store's schema, so no job can start on an incompatible store.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, seed: Tables | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, output_dir)
        seed_folder = (
            seed.folder if seed and not seed.folder.is_same(self.folder) else None
        )
        self.store = TenderStore(self.folder, seed_folder)
        self.store.check()
        self.progress = ProgressLog(self.folder, seed_folder)
        self.visits = VisitLog(self.folder, seed_folder)
        self.rejects = self.table("rejects", REJECTS_SCHEMA)
        self.tallies = self.table("tallies", audits.EXTRACTION_COUNTS_SCHEMA)
        self.reports = self.table(
            "reports", "source string, n_written bigint, n_rejected bigint"
        )
        self._finished = self.folder / "finished_jobs"

    @classmethod
    def preview(cls, tables: Tables) -> "Workspace":
        """Create a workspace in a new scratch folder, seeded with the store and progress of ``tables``."""
        return cls(tables.spark, create_scratch_folder(tables.spark, "preview"), tables)

    def table(self, name: str, schema: str) -> SharedTable:
        return SharedTable(self.folder / name, schema)

    def read_sound(self, files: ParquetFiles, job_name: str) -> DataFrame:
        """Return the rows of the fully readable files, and record each corrupt file as a reject."""
        if is_computable(df := files.read()):
            return df
        corrupt_files = files.find_damaged()
        self.reject_files(corrupt_files, job_name)
        return files.read(without=corrupt_files)

    def reject_files(self, corrupt_files: Sequence[CorruptFile], job_name: str) -> None:
        """Record the files as rejects, skipping any that an earlier attempt already recorded."""
        if corrupt_files:
            self.rejects.append_missing(
                failed_files(self.spark, corrupt_files), ["url", "reason"], job_name
            )

    def next_job_name(self, kind: str) -> str:
        """Return ``<kind>-<n>`` for the first unfinished job of this kind."""
        return f"{kind}-{1 + sum(name.rpartition('-')[0] == kind for name in self._finished.names())}"

    def is_finished(self, job_name: str) -> bool:
        return (self._finished / job_name).exists()

    def mark_finished(self, job_name: str) -> None:
        (self._finished / job_name).create()


@dataclass(frozen=True)
class Job:
    """A single incremental run against a workspace.

    The ``before_append`` hook is called whenever records are ready to commit, and ``after_append`` between that commit
    and the progress checkpoint.
    """

    workspace: Workspace
    name: str
    portals: tuple[Portal, ...]
    options: RunOptions = RunOptions()
    after_append: Callable[[], None] | None = None
    before_append: Callable[[], None] | None = None

    def run(self, extractors: Mapping[str, Extractor]) -> "Job":
        """Process each portal with its template's extractor. Portals that share an extractor are processed together.

        An error fails only the portal that causes it, which is recorded as a reject and keeps its progress. Workspace,
        scratch folder and cluster errors are raised, leaving the job unfinished so that it can be retried.
        """
        get_shared_root(self.workspace.spark)
        portals_by_extractor = defaultdict(list)
        for portal in self.portals:
            portals_by_extractor[extractors.get(portal.template)].append(portal)
        if unsupported_portals := portals_by_extractor.pop(None, None):
            self._reject(unsupported_portals, "no_extractor")
        for extractor, portals in portals_by_extractor.items():
            self._harvest(extractor, portals)
        self.workspace.mark_finished(self.name)
        return self

    def known_at_start(self, asked: DataFrame) -> DataFrame:
        return self.workspace.store.known_ids(
            asked, self.workspace.store.version(without_job=self.name)
        )

    def positions_at_start(self) -> DataFrame:
        return self.workspace.progress.positions(without_job=self.name)

    def records(self) -> DataFrame:
        """Return the records that this job appended, read back from the store."""
        return self.workspace.store.added(self.name)

    def rejects(self) -> DataFrame:
        """Return this job's rejects, deduplicated so that a chunk reprocessed after a restart counts once."""
        return self.workspace.rejects.tagged(self.name).distinct()

    def write_report(self) -> DataFrame:
        """Count new records and rejects per portal, zeros included, and in total under a null ``source``."""
        events = (
            create_portals_df(self.workspace.spark, self.portals)
            .select("source", F.lit(None).alias("written"))
            .union(self.records().select("source_website", F.lit(True)))
            .union(self.rejects().select("source", F.lit(False)))
        )
        counts = F.count_if("written").alias("n_written"), F.count_if(
            ~F.col("written")
        ).alias("n_rejected")
        # A rejected file belongs to no portal, so it counts only in the total.
        report = events.rollup("source").agg(
            F.grouping("source").alias("is_total"), *counts
        )
        self.workspace.reports.append(
            report.filter("is_total = 1 OR source IS NOT NULL").drop("is_total"),
            self.name,
        )
        return self.workspace.reports.tagged(self.name).orderBy(
            F.asc_nulls_last("source")
        )

    def summary(self) -> DataFrame:
        """Count extracted, written, blank and duplicate records per organisation, per portal and in total.

        The counts come from committed data, so they need no second extraction and stay correct across restarts.
        """
        extraction_counts = self.workspace.tallies.tagged(self.name)
        return audits.summarise_run(
            create_portals_df(self.workspace.spark, self.portals),
            extraction_counts,
            self.records(),
        )

    def contention(self) -> DataFrame:
        """Count per portal the new records staged, written, and dropped because a concurrent writer committed first."""
        write_attempts = (
            create_portals_df(self.workspace.spark, self.portals)
            .select("source", F.lit(None).alias("won"))
            .union(self.records().select("source_website", F.lit(True)))
            .union(
                self.workspace.store.given_up(self.name).select(
                    "source_website", F.lit(False)
                )
            )
        )
        counts = (
            "count(won) AS n_offered",
            "count_if(won) AS n_written",
            "count_if(NOT won) AS n_dropped",
        )
        writer = F.lit(self.options.writer or self.name).alias("writer")
        return write_attempts.groupBy(writer, "source").agg(*map(F.expr, counts))

    def outcome(self) -> DataFrame:
        """Return each portal's status (done or failed), failure counts, records written and resume position."""
        errors = self.rejects().dropna(subset="error")
        level = F.col("level")
        failure_stats = errors.groupBy("source").agg(
            F.when(F.bool_or(level == "source"), "failed").alias("status"),
            F.count_if(level == "organisation").alias("n_failed_orgs"),
            F.count_if(level == "tender").alias("n_failed_tenders"),
        )
        written_counts = (
            self.records()
            .groupBy(F.col("source_website").alias("source"))
            .agg(F.count("*").alias("n_written"))
        )
        outcome = create_portals_df(self.workspace.spark, self.portals)
        for portal_stats in (
            failure_stats,
            written_counts,
            self.workspace.progress.positions().select("source", "next_org_index"),
        ):
            outcome = outcome.join(portal_stats, "source", "left")
        return outcome.fillna(0).fillna("done", "status")

    def hourly_pieces(self) -> DataFrame:
        """Return an hourly job's commits: one row per portal, run and crawl hour, with the saved progress."""
        chunk_key = [*RUN_KEY, "crawl_hour"]
        written_counts = (
            self.records()
            .withColumnRenamed("source_website", "source")
            .groupBy(*chunk_key)
            .count()
        )
        return (
            self.workspace.progress.saves_of(self.name)
            .join(written_counts, chunk_key, "left")
            .select(
                *chunk_key,
                "n_orgs",
                F.zeroifnull("count").alias("n_written"),
                F.col("next_org_index").cast("bigint"),
                "last_org_name",
            )
        )

    def visit_report(self) -> DataFrame:
        """Return an aligned job's visit status and number of records written for each organisation in each run."""
        written_counts = (
            self.records()
            .withColumnRenamed("source_website", "source")
            .groupBy(*ORG_KEY)
            .count()
        )
        visits = self.workspace.visits.saves_of(self.name).join(
            written_counts, list(ORG_KEY), "left"
        )
        return visits.select(
            *ORG_KEY, "org_name", "status", F.zeroifnull("count").alias("n_written")
        )

    def _commit(self, batch: ExtractionBatch, commit_no: int) -> None:
        """Commit a batch, saving progress last. A crash before then replays the chunk, skipping stored records."""
        workspace = self.workspace
        extraction_counts = audits.count_extracted(
            batch.records, batch.organisations, commit_no
        )
        audit_writes = [
            (workspace.tallies, extraction_counts),
            (workspace.rejects, batch.rejects),
        ]
        staged_commit, *_ = run_concurrently(
            workspace.spark,
            partial(workspace.store.prepare, batch.records, batch.order, self.name),
            *(
                partial(table.append, df, self.name)
                for table, df in audit_writes
                if df is not None
            ),
        )
        if self.before_append:
            self.before_append()
        n_written = workspace.store.commit(staged_commit)
        log.info("%s committed %d records", self.name, n_written)
        if self.after_append:
            self.after_append()
        run_concurrently(
            workspace.spark,
            workspace.store.update_index,
            partial(self._save_state, batch),
        )

    def _save_state(self, batch: ExtractionBatch) -> None:
        for state_log, df in (
            (self.workspace.progress, batch.progress),
            (self.workspace.visits, batch.visits),
        ):
            if df is not None:
                state_log.save(df, self.name)

    def _harvest(self, extractor: Extractor, portals: Sequence[Portal]) -> None:
        """Process the portals together. On error, retry without corrupt files, then recursively in smaller groups."""
        with scratch_scope():
            error = self._attempt(extractor, portals)
        if error and (corrupt_files := getattr(extractor, "set_aside_damage", list)()):
            self.workspace.rejects.append(
                failed_files(self.workspace.spark, corrupt_files), self.name
            )
            self._harvest(extractor, portals)
        elif error and len(portals) > 1:
            for group in _split_portals_for_retry(extractor, portals):
                self._harvest(extractor, group)
        elif error:
            log.error("%s failed on %s: %s", self.name, portals[0].source, error)
            self._reject(portals, "extractor_failed", error)

    def _attempt(self, extractor: Extractor, portals: Sequence[Portal]) -> str | None:
        """Commit every extracted batch. Return the message of an input error, or None on success; re-raise others."""
        current_batch = None
        try:
            for commit_no, current_batch in enumerate(extractor(self, portals)):
                self._commit(current_batch, commit_no)
                current_batch = None
        except Exception as error:
            if (
                is_scratch_error(error)
                or is_state_error(error)
                or (current_batch and current_batch.is_computable())
            ):
                raise
            return " ".join(f"{type(error).__name__}: {error}".split())[
                :_MAX_ERROR_CHARS
            ]
        return None

    def _reject(
        self, portals: Sequence[Portal], reason: str, error: str | None = None
    ) -> None:
        self.workspace.rejects.append(
            build_portal_rejects(self.workspace.spark, portals, reason, error),
            self.name,
        )


def _split_portals_for_retry(
    extractor: Extractor, portals: Sequence[Portal]
) -> list[Sequence[Portal]]:
    """Group the readable portals together and isolate each unreadable one, or split in half if all are readable."""
    can_read = getattr(extractor, "can_read", lambda portals: True)

    def split_in_half(subset: Sequence[Portal]) -> list[Sequence[Portal]]:
        return [subset[: len(subset) // 2], subset[len(subset) // 2 :]]

    def find_unreadable(subset: Sequence[Portal]) -> Sequence[Portal]:
        if can_read(subset):
            return []
        return (
            subset
            if len(subset) == 1
            else [
                portal
                for half in split_in_half(subset)
                for portal in find_unreadable(half)
            ]
        )

    if not (unreadable := find_unreadable(portals)):
        return split_in_half(portals)
    readable = [portal for portal in portals if portal not in unreadable]
    return [
        group for group in (readable, *([portal] for portal in unreadable)) if group
    ]
