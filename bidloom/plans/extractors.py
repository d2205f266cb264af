"""Built-in extractors: one for all HTML templates and one for JSON feeds."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.catalog import FEED_TEMPLATE_NAME, Portal, Template, is_source_in
from bidloom.operators import (
    directories,
    feeds,
    listings,
    pages,
    records,
    rejects,
    rotation,
)
from bidloom.operators.keyed import iter_sorted_rows, iter_distinct_values
from bidloom.plans.crawl import Crawl, ParsedCrawl
from bidloom.plans.job import Extractor, ExtractionBatch, Job, RunOptions
from bidloom.schema import TABLE_SCHEMAS
from bidloom.sources.scratch import drop_scratch_table, is_computable, materialise
from bidloom.sources.screening import CorruptFile, ParquetFiles
from bidloom.sources.tables import Tables


class HtmlExtractor:
    """Extracts new tenders from captured pages by following directories to listings and listings to detail pages.

    ``prepare`` preprocesses each page's HTML, for instance to undo a portal's obfuscation. Errors are isolated:
    a detail page that raises fails only its tender, a listing page its organisation, and a directory page its portal.
    """

    def __init__(
        self,
        captures: DataFrame,
        templates: Sequence[Template],
        prepare: Callable[[str], str] | None = None,
    ):
        self.captures = captures
        self.templates = tuple(templates)
        self.prepare = prepare

    def by_template(self) -> dict[str, Extractor]:
        return {template.template: self for template in self.templates}

    def parsed_once(self, portals: Sequence[Portal], strict: bool) -> "HtmlExtractor":
        """Parse and materialise the portals' pages, partitioned by run, and return an extractor that jobs can reuse.

        Outside strict mode, detail pages are stored unparsed, since each run needs only those above its cutoffs.
        """
        crawl = self._crawl(self.captures, portals)
        materialise_by_run = partial(materialise, partition_by="run_id")
        if strict:
            return _ParsedExtractor(
                materialise_by_run(crawl.all_loads(strict), "parsed-pages"),
                self.templates,
            )
        details = pages.filter_usable_captures(
            self.captures, portals, ["detail"]
        ).select(*self.captures.columns)
        detail_extractor = HtmlExtractor(
            materialise_by_run(details, "detail-pages"), self.templates, self.prepare
        )
        return _ParsedIndexExtractor(
            materialise_by_run(crawl.index_loads(), "parsed-pages"), detail_extractor
        )

    def of_run(self, run_id: int) -> "HtmlExtractor":
        return type(self)(
            self.captures.filter(F.col("run_id") == run_id),
            self.templates,
            self.prepare,
        )

    def can_read(self, portals: Sequence[Portal]) -> bool:
        return is_computable(self.captures.filter(is_source_in(portals)))

    def __call__(
        self, job: Job, portals: Sequence[Portal]
    ) -> Iterator[ExtractionBatch]:
        """Yield one batch per commit. A chunk's detail pages are parsed only after the previous chunk is committed."""
        options = job.options
        crawl = self._crawl(self.captures, portals)
        for batch_index, (organisations, linked_rows, visit_log) in enumerate(
            self._commits(crawl, job)
        ):
            materialised_rows = materialise(linked_rows, "records")
            tenders = records.filter_within_quota(
                materialised_rows, options.max_per_org
            )
            failures = rejects.find_failed_organisations(organisations).union(
                rejects.find_failed_tenders(tenders)
            )
            if batch_index == 0:
                runs = self._runs(portals)
                failures = failures.union(
                    rejects.find_failed_directories(
                        runs, crawl.directory_pages, portals
                    )
                )
            progress = (
                None if options.strict else directories.compute_progress(organisations)
            )
            extracted = tenders.filter("has_detail")
            yield ExtractionBatch(
                extracted,
                records.CRAWL_ORDER,
                failures,
                progress,
                organisations,
                visit_log,
            )
            drop_scratch_table(materialised_rows)

    def _commits(
        self, crawl: Crawl, job: Job
    ) -> Iterator[tuple[DataFrame, DataFrame, DataFrame | None]]:
        """Yield each commit's organisations, their listing rows joined to the detail pages, and any visits to log."""
        strict = job.options.strict
        passthrough_cols = ["crawl_hour"]
        planner = (
            _plan_full_sweep
            if strict
            else _resume_by_name if job.options.aligned else _resume_by_position
        )
        for run_filter, organisations, visit_log, chunk_ids in planner(crawl, job):
            stubs = (
                _select_unknown_rows(crawl, job, organisations)
                if strict
                else crawl.stubs(organisations)
            )
            detail_crawl = self._detail_crawl(run_filter, crawl.portals)
            if not chunk_ids:
                yield organisations, detail_crawl.follow(
                    stubs, strict, carry=passthrough_cols
                ), visit_log
            for linked_rows, chunk_id in zip(
                detail_crawl.follow_in_turn(stubs, chunk_ids, strict, passthrough_cols),
                chunk_ids,
                strict=True,
            ):
                yield organisations.filter(
                    F.col("stretch") == chunk_id
                ), linked_rows, visit_log

    def _crawl(self, captures: DataFrame, portals: Sequence[Portal]) -> Crawl:
        """Build a crawl with ``spread`` on: a run's or chunk's pages were fetched together and often span few files."""
        outliner = partial(pages.with_guarded_outline, prepare=self.prepare)
        return Crawl(
            captures,
            portals,
            self.templates,
            outliner,
            spread=True,
            row_fields=listings.LINK_FIELDS,
        )

    def _detail_crawl(self, run_filter: Column, portals: Sequence[Portal]) -> Crawl:
        return self._crawl(self.captures.filter(run_filter), portals)

    def _runs(self, portals: Sequence[Portal]) -> DataFrame:
        """Return the runs in which a portal should have a directory: all, unless another portal's files are corrupt."""
        runs = self.captures.select("run_id")
        return (
            runs
            if is_computable(runs)
            else self.captures.filter(is_source_in(portals)).select("run_id")
        )


class _ParsedExtractor(HtmlExtractor):
    def _crawl(self, captures: DataFrame, portals: Sequence[Portal]) -> Crawl:
        return ParsedCrawl(captures, portals, self.templates)


class _ParsedIndexExtractor(_ParsedExtractor):
    """Reads pre-parsed directories and listings, and delegates detail pages to the ``details`` extractor."""

    def __init__(self, captures: DataFrame, details: HtmlExtractor):
        super().__init__(captures, details.templates)
        self.details = details

    def of_run(self, run_id: int) -> HtmlExtractor:
        return type(self)(
            self.captures.filter(F.col("run_id") == run_id), self.details.of_run(run_id)
        )

    def can_read(self, portals: Sequence[Portal]) -> bool:
        return super().can_read(portals) and self.details.can_read(portals)

    def _detail_crawl(self, run_filter: Column, portals: Sequence[Portal]) -> Crawl:
        return self.details._detail_crawl(run_filter, portals)

    def _runs(self, portals: Sequence[Portal]) -> DataFrame:
        return self.captures.select("run_id").union(
            self.details.captures.select("run_id")
        )


class FeedExtractor:
    """Extracts every bid from every response. Feeds have no directory, so there are no cutoffs or saved progress."""

    QUARANTINE = "unreadable_responses"

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def __call__(
        self, job: Job, portals: Sequence[Portal]
    ) -> Iterator[ExtractionBatch]:
        responses = materialise(
            feeds.with_bids(self.responses.filter(is_source_in(portals))), "responses"
        )
        quarantine = job.workspace.table(self.QUARANTINE, TABLE_SCHEMAS["feed_pages"])
        quarantine.append_missing(
            feeds.find_unreadable_responses(responses), ["response_id"], job.name
        )
        no_response_rejects = rejects.build_portal_rejects(
            job.workspace.spark, portals, "no_response"
        ).join(responses.select("source").distinct(), "source", "left_anti")
        yield ExtractionBatch(
            materialise(feeds.extract_feed_records(responses, portals), "records"),
            feeds.FEED_ORDER,
            no_response_rejects,
        )


class CorruptFileTolerantExtractor:
    """Wraps an extractor over a table's files so that it can skip the corrupt ones after an error.

    Files are scanned for corruption only after an error, so a healthy table is not read twice. A corrupt file in a
    portal's own partition is not skipped: that portal fails instead, and keeps its progress until the file is replaced.
    Zero-byte files raise no error, so they are detected and reported up front.
    """

    def __init__(
        self, files: ParquetFiles, extractor_factory: Callable[[DataFrame], Extractor]
    ):
        self._files = files
        self._extractor_of = extractor_factory
        self._rows = files.read()
        self._is_screened = self._has_started = False

    def __call__(
        self, job: Job, portals: Sequence[Portal]
    ) -> Iterable[ExtractionBatch]:
        if not self._has_started and (empty_files := self._files.find_without_bytes()):
            job.workspace.rejects.append(
                rejects.failed_files(job.workspace.spark, empty_files), job.name
            )
        self._has_started = True
        return self._extractor_of(self._rows)(job, portals)

    def can_read(self, portals: Sequence[Portal]) -> bool:
        return is_computable(self._rows.filter(is_source_in(portals)))

    def set_aside_damage(self) -> list[CorruptFile]:
        if self._is_screened:
            return []
        corrupt_files = [
            file for file in self._files.find_damaged() if "/source=" not in file.uri
        ]
        self._rows, self._is_screened = self._files.read(without=corrupt_files), True
        return corrupt_files


def default_extractors(
    tables: Tables,
    portals: Sequence[Portal],
    captures: DataFrame | ParquetFiles | None = None,
) -> dict[str, Extractor]:
    """Return an extractor for each HTML template and feed that the portals use, reading only the required tables."""
    template_names = {portal.template for portal in portals}
    extractors = {}
    if templates := tables.templates(template_names):
        extractor_factory = partial(HtmlExtractor, templates=templates)
        captures = tables.files("captures") if captures is None else captures
        extractor = (
            CorruptFileTolerantExtractor(captures, extractor_factory)
            if isinstance(captures, ParquetFiles)
            else extractor_factory(captures)
        )
        extractors = {template.template: extractor for template in templates}
    if FEED_TEMPLATE_NAME in template_names and tables.location("feed_pages").exists():
        extractors[FEED_TEMPLATE_NAME] = CorruptFileTolerantExtractor(
            tables.files("feed_pages"), FeedExtractor
        )
    elif FEED_TEMPLATE_NAME in template_names:
        extractors[FEED_TEMPLATE_NAME] = FeedExtractor(
            tables.read_or_empty("feed_pages")
        )
    return extractors


class _WorkUnit(NamedTuple):
    """A filter on runs, the organisations in those runs with their listing cutoffs, and any visits to log.

    Produces a single commit, or one per chunk ID in ``stretches`` (values of the organisations' ``stretch`` column).
    """

    in_runs: Column
    organisations: DataFrame
    visit_log: DataFrame | None = None
    stretches: Sequence[int] = ()


def _resume_by_position(crawl: Crawl, job: Job) -> Iterator[_WorkUnit]:
    """Yield work units for the pending organisations that this job has not processed yet.

    A restart skips parsing the listings of completed organisations, unless they are needed to derive crawl hours.
    """
    options = job.options
    checkpoints = job.workspace.progress.saves_of(job.name)

    def filter_remaining(all_organisations: DataFrame) -> DataFrame:
        organisations = directories.limit_organisations(
            all_organisations, options.max_orgs
        )
        pending = directories.filter_pending_organisations(
            organisations, job.positions_at_start()
        )
        if options.hourly:
            pending = directories.with_crawl_hours(
                materialise(pending, "pending"), crawl.listing_pages
            )
        else:
            pending = _with_null_crawl_hour(pending).withColumn(
                "stretch", F.floor(F.col("share_before") * options.commits)
            )
        return directories.filter_unprocessed(pending, checkpoints)

    remaining = (
        filter_remaining(crawl.organisations)
        if options.hourly or checkpoints.isEmpty()
        else crawl.narrow_to(filter_remaining)
    )
    visits = _compute_cutoffs(remaining, crawl.listing_pages, job)
    for run_filter, chunk_ids in _plan_commit_chunks(visits, options):
        yield _WorkUnit(run_filter, visits.filter(run_filter), stretches=chunk_ids)


def _plan_commit_chunks(
    visits: DataFrame, options: RunOptions
) -> Iterable[tuple[Column, range]]:
    """Return (run filter, chunk IDs) pairs in commit order. A job with no work still commits, to record its rejects."""
    if not options.hourly or visits.isEmpty():
        return [(F.lit(True), range(options.commits))]
    chunk_bounds = iter_sorted_rows(
        visits.groupBy("run_id").agg(F.min("stretch"), F.max("stretch")), "run_id"
    )
    return (
        (F.col("run_id") == run_id, range(first, last + 1))
        for run_id, first, last in chunk_bounds
    )


def _resume_by_name(crawl: Crawl, job: Job) -> Iterator[_WorkUnit]:
    """Yield the due organisations of each run not yet logged. Planning relies only on the persisted visit log."""
    visit_log = job.workspace.visits
    positions = job.positions_at_start()
    unplanned = rotation.filter_unplanned_runs(crawl.organisations, visit_log.read())
    organisations = _compute_cutoffs(
        _with_null_crawl_hour(unplanned), crawl.listing_pages, job
    )
    run_id = None
    for run_id in iter_distinct_values(organisations, "run_id"):
        run_filter = F.col("run_id") == run_id
        marked = materialise(
            rotation.mark_visited(
                organisations.filter(run_filter), visit_log.read(), positions
            ),
            "visited",
        )
        planned = materialise(rotation.plan_run(marked, job.options.reach), "planned")
        yield _WorkUnit(
            run_filter,
            planned.filter(F.col("status") == "processed"),
            planned.select(*rotation.VISIT_COLUMNS),
        )
    if run_id is None:
        yield _WorkUnit(F.lit(False), organisations)


def _plan_full_sweep(crawl: Crawl, job: Job) -> Iterator[_WorkUnit]:
    """Yield a single work unit covering every organisation, with no listing cutoffs."""
    organisations = directories.limit_organisations(
        crawl.organisations, job.options.max_orgs
    )
    full_listings = listings.join_listings(
        organisations, crawl.listing_pages
    ).withColumn("hit_known", F.lit(False))
    yield _WorkUnit(
        F.lit(True), materialise(_with_null_crawl_hour(full_listings), "visits")
    )


def _with_null_crawl_hour(organisations: DataFrame) -> DataFrame:
    return organisations.withColumn("crawl_hour", F.lit(None).cast("bigint"))


def _compute_cutoffs(
    organisations: DataFrame, listing_pages: DataFrame, job: Job
) -> DataFrame:
    known_ids = job.known_at_start(asked=listings.explode_tenders(listing_pages))
    return materialise(
        listings.join_listings(organisations, listing_pages, known_ids), "visits"
    )


def _select_unknown_rows(crawl: Crawl, job: Job, visits: DataFrame) -> DataFrame:
    """Return all linked rows with an unknown ID, regardless of their position in the listing."""
    known_ids = job.known_at_start(asked=listings.explode_tenders(crawl.listing_pages))
    return listings.mark_known(
        listings.filter_linked_rows(crawl.listing_rows(visits)), known_ids
    ).filter(~F.col("is_known"))
