"""Entry points of the incremental job.

``run`` and ``backfill`` are the entry points to schedule. The named queries below them are dry runs:
each executes one kind of run in a scratch folder and returns its output without modifying any state.
"""

from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from functools import partial
from itertools import count
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.catalog import (
    FEED_TEMPLATE_NAME,
    STANDARD_TEMPLATE_NAME,
    CustomParsers,
    is_source_in,
    lookup_portal_setting,
)
from bidloom.functions.lenient import lenient_listing
from bidloom.operators import audits
from bidloom.operators.keyed import iter_sorted_rows
from bidloom.plans.crawl import Crawl
from bidloom.plans.extractors import HtmlExtractor, default_extractors
from bidloom.plans.job import Extractor, Job, RunOptions, Workspace
from bidloom.plans.upkeep import compact_store
from bidloom.schema import FIELDS, RECORD_KEY, RUN_KEY
from bidloom.session import run_concurrently
from bidloom.sources.scratch import create_scratch_folder, scratch_scope
from bidloom.sources.screening import ParquetFiles
from bidloom.sources.store import stored_rows
from bidloom.sources.tables import Tables


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: RunOptions = RunOptions(),
    *,
    templates: Collection[str] | None = None,
    captures: DataFrame | ParquetFiles | None = None,
    extractors: Mapping[str, Extractor] | None = None,
    stages: Mapping[str, CustomParsers] | None = None,
    ignore_input_state: bool = False,
    before_append: Callable[[], None] | None = None,
    after_append: Callable[[], None] | None = None,
) -> Job:
    """Run the job on the enabled portals, or resume it if it was interrupted.

    Records, progress and rejects are written to ``output_dir``. The store and progress in
    ``input_dir`` are used as the initial state, unless ``ignore_input_state`` is set.

    :param templates: restrict the job to portals that use these templates.
    :param captures: pages to read instead of the input table, e.g. from the landing zone or JSON Lines. When reading
        the input table or other ``ParquetFiles``, a corrupt file is recorded as a reject and skipped.
    :param extractors: additional or replacement extractors, keyed by template name.
    :param stages: custom parsers that override the template for a page kind, keyed by portal name.
    :param before_append: called whenever records are ready to commit.
    :param after_append: called after each append, before its progress is checkpointed.
    """
    tables = Tables(spark, input_dir, stages)
    portals = tuple(
        portal
        for portal in tables.enabled_portals()
        if templates is None or portal.template in templates
    )
    workspace = Workspace(spark, output_dir, None if ignore_input_state else tables)
    job = Job(
        workspace,
        workspace.next_job_name(options.kind),
        portals,
        options,
        after_append,
        before_append,
    )
    return job.run(
        {**default_extractors(tables, portals, captures), **(extractors or {})}
    )


def backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: RunOptions = RunOptions(),
    *,
    templates: Collection[str] | None = None,
    stages: Mapping[str, CustomParsers] | None = None,
) -> Workspace:
    """Replay the captured runs of the HTML portals in order, as if the job had run after each crawl."""
    tables = Tables(spark, input_dir, stages)
    workspace = Workspace(spark, output_dir, tables)
    job_name = workspace.next_job_name("backfill")
    crawl = Crawl.of_layouts(tables, templates)
    if tables.location("captures").exists():
        files = tables.files("captures")
        workspace.reject_files(files.find_without_bytes(), job_name)
        crawl = Crawl(
            workspace.read_sound(files, job_name), crawl.portals, crawl.templates
        )
    backfill_runs(workspace, job_name, crawl, options)
    return workspace


def backfill_runs(
    workspace: Workspace,
    name: str,
    crawl: Crawl,
    options: RunOptions = RunOptions(),
    skip: DataFrame | None = None,
) -> list[Job]:
    """Run one job per captured run, oldest first, on the portals captured in that run, and return the jobs.

    Each job sees the records stored by earlier ones. Rerunning with the same ``name`` skips finished runs.
    If several runs are pending, their pages are first partitioned by run to avoid rescanning all captures per run.
    ``skip`` lists additional crawls to exclude, by ``source`` and ``run_id``.
    """
    captures = crawl.captures.filter(is_source_in(crawl.portals))
    crawls = (
        captures
        if skip is None
        else captures.select(*RUN_KEY).distinct().join(skip, list(RUN_KEY), "left_anti")
    )
    jobs = {}
    for run_id, sources in iter_sorted_rows(
        crawls.groupBy("run_id").agg(F.collect_set("source")), "run_id"
    ):
        portals = tuple(portal for portal in crawl.portals if portal.source in sources)
        jobs[run_id] = Job(workspace, f"{name}.run{run_id}", portals, options)
    pending_run_ids = [
        run_id for run_id, job in jobs.items() if not workspace.is_finished(job.name)
    ]
    with scratch_scope():
        extractor = HtmlExtractor(
            captures.filter(F.col("run_id") >= min(pending_run_ids, default=0)),
            crawl.templates,
        )
        if len(pending_run_ids) > 1:
            extractor = extractor.parsed_once(crawl.portals, options.strict)
        for run_id in pending_run_ids:
            jobs[run_id].run(extractor.of_run(run_id).by_template())
    workspace.mark_finished(name)
    return list(jobs.values())


def new_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a single job over all captured runs appends for the standard portals.

    For each pending organisation, the job selects the linked rows above the first stored tender, parses
    their detail pages, and keeps the first record for each ID that is not already stored.
    """
    return _run_preview(spark, data_dir).records().select(*FIELDS)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portals, organisations and tenders that the ``new_tenders`` job fails on, with URLs to retry."""
    return _run_preview(spark, data_dir).rejects().drop("error")


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store created by an initial load. No IDs are known yet, so no listing is truncated."""
    return (
        _run_preview(spark, data_dir, ignore_input_state=True)
        .workspace.store.read()
        .select(*FIELDS)
    )


def capped_run(
    spark: SparkSession,
    data_dir: str,
    max_orgs: int | None = 5,
    max_per_org: int | None = 10,
) -> DataFrame:
    """Preview a run limited to the first ``max_orgs`` organisations per portal and ``max_per_org`` records each."""
    return (
        _run_preview(spark, data_dir, options=RunOptions(max_orgs, max_per_org))
        .records()
        .select(*FIELDS)
    )


def catch_up_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a strict run, which also finds tenders listed below a stored one or before the resume position."""
    return (
        _run_preview(spark, data_dir, options=RunOptions(strict=True))
        .records()
        .select(*FIELDS)
    )


def custom_template_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new records for portals whose template is defined only in the layout and rule tables."""
    templates = Tables(spark, data_dir).custom_template_names()
    return _run_preview(spark, data_dir, templates).records().select(*FIELDS)


def custom_stage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ``new_tenders`` job using ``lenient_listing`` for every second portal in name order.

    ``extractor`` is ``own`` if that custom parser read the record's listing, and ``standard`` otherwise.
    """
    custom_sources = [
        portal.source
        for portal in Tables(spark, data_dir).enabled_portals(STANDARD_TEMPLATE_NAME)
    ][1::2]
    job = _run_preview(
        spark,
        data_dir,
        stages=dict.fromkeys(custom_sources, CustomParsers(listing=lenient_listing)),
    )
    extractor = F.when(F.col("source_website").isin(custom_sources), "own").otherwise(
        "standard"
    )
    return job.records().select(extractor.alias("extractor"), *FIELDS)


def aligned_resume(spark: SparkSession, data_dir: str, reach: float = 0.5) -> DataFrame:
    """Return each organisation's outcome when runs stop after the fraction ``reach`` of their work and resume by name."""
    return _run_preview(
        spark, data_dir, options=RunOptions(aligned=True, reach=reach)
    ).visit_report()


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new records from the JSON feed portals. Malformed responses are quarantined."""
    return _run_preview(spark, data_dir, [FEED_TEMPLATE_NAME]).records().select(*FIELDS)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a single job appends across all enabled portals, each with its portal's template."""
    job = _run_preview(spark, data_dir, templates=None)
    job.write_report()
    template = lookup_portal_setting(job.portals, "template", source="source_website")
    return job.records().select(template.alias("template"), *FIELDS)


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from a backfill of the standard portals, each with the ID of the run that wrote it."""
    workspace = backfill(
        spark,
        data_dir,
        create_scratch_folder(spark, "preview"),
        templates=[STANDARD_TEMPLATE_NAME],
    )
    return workspace.store.added().select("run_id", *FIELDS)


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` so that ``except Exception`` handlers do not catch it."""


def crash_after(num_appends: int) -> Callable[[], None]:
    """Return an ``after_append`` hook that crashes the job at the worst point: between an append and its checkpoint."""
    call_counter = count(1)

    def hook() -> None:
        if next(call_counter) == num_appends:
            raise SimulatedCrash

    return hook


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash midway through the job, resume from the persisted state, and return each portal's state."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "preview")
    with suppress(SimulatedCrash):
        run(
            spark,
            data_dir,
            output_dir,
            RunOptions(commits=3),
            templates=[STANDARD_TEMPLATE_NAME],
            after_append=crash_after(2),
        )
    workspace = run(
        spark, data_dir, output_dir, templates=[STANDARD_TEMPLATE_NAME]
    ).workspace
    return audits.summarise_portal_states(
        tables.read("sources"),
        stored_rows(tables),
        workspace.store.added(),
        workspace.progress.positions(),
    )


def hourly_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches that an hourly job commits, one per portal, run and crawl hour.

    To exercise recovery, the job crashes during its second commit and the store is compacted before it resumes.
    """
    output_dir = create_scratch_folder(spark, "preview")
    run_job = partial(
        run,
        spark,
        data_dir,
        output_dir,
        RunOptions(hourly=True),
        templates=[STANDARD_TEMPLATE_NAME],
    )
    with suppress(SimulatedCrash):
        return run_job(after_append=crash_after(2)).hourly_pieces()
    compact_store(Workspace(spark, output_dir, Tables(spark, data_dir)))
    return run_job().hourly_pieces()


def concurrent_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate concurrent writers on one store: a ``crawl`` of all portals and a strict ``sweep`` of the standard ones.

    Both prepare their records before either commits, and the crawl commits first. Return the appended rows with their
    ``writer`` and a ``contested`` flag for keys that both tried to write. Counts are saved to the ``contention`` table.
    """
    run_job = partial(run, spark, data_dir, create_scratch_folder(spark, "preview"))
    sweep_is_ready, crawl_is_done = Event(), Event()

    def run_crawl() -> Job:
        try:
            return run_job(
                RunOptions(writer="crawl"), before_append=sweep_is_ready.wait
            )
        finally:
            crawl_is_done.set()

    def wait_for_crawl() -> None:
        sweep_is_ready.set()
        crawl_is_done.wait()

    def run_sweep() -> Job:
        try:
            return run_job(
                RunOptions(strict=True, writer="sweep"),
                templates=[STANDARD_TEMPLATE_NAME],
                before_append=wait_for_crawl,
            )
        finally:
            sweep_is_ready.set()

    def get_appended_records(job: Job, other_job: Job) -> DataFrame:
        conflicting_keys = job.workspace.store.given_up(other_job.name).withColumn(
            "contested", F.lit(True)
        )
        flagged_records = (
            job.records().join(conflicting_keys, list(RECORD_KEY), "left").fillna(False)
        )
        return flagged_records.select(
            F.lit(job.options.writer).alias("writer"), "contested", *FIELDS
        )

    crawl_job, sweep_job = run_concurrently(spark, run_crawl, run_sweep)
    contention = crawl_job.contention().union(sweep_job.contention())
    crawl_job.workspace.table("contention", contention.schema.toDDL()).append(
        contention, "drill"
    )
    return get_appended_records(crawl_job, sweep_job).union(
        get_appended_records(sweep_job, crawl_job)
    )


def _run_preview(
    spark: SparkSession,
    data_dir: str,
    templates: Collection[str] | None = (STANDARD_TEMPLATE_NAME,),
    **settings,
) -> Job:
    return run(
        spark,
        data_dir,
        create_scratch_folder(spark, "preview"),
        templates=templates,
        **settings,
    )
