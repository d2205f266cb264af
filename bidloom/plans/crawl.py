"""Reconstruct a crawl from page captures: directories link to listings, and listings link to detail pages."""

from collections.abc import Callable, Collection, Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.catalog import STANDARD_TEMPLATE_NAME, Portal, Template, is_source_in
from bidloom.operators import details, directories, listings, pages, records
from bidloom.operators.keyed import prefilter_by_keys
from bidloom.operators.stages import CustomStages
from bidloom.schema import DETAIL_FIELDS, PAGE_KEY, PAGE_KINDS, ROW_KEY, RUN_KEY
from bidloom.sources.scratch import drop_scratch_table, materialise
from bidloom.sources.tables import Tables

INDEX_KINDS = ("directory", "listing")

_LOAD_COLUMNS = (*PAGE_KEY, "capture_id", "run_ts", "fetched_at")
_LINK_COLUMNS = (*ROW_KEY, "org_name", "tender_count", "tender_id", "detail_url")
_LINK_KEY = (*RUN_KEY, "url")
# Partitioning pages on disk costs a read, a write and another read, so it only pays off above this many scans.
_MAX_SCANS = 3


class Crawl:
    """Pipeline stages shared by jobs and reports. Stages that feed several branches are materialised once and reused.

    By default, a parse error on any page fails the query. With ``pages.with_guarded_outline`` as ``outline_fn``, the
    error is returned in ``parse_error`` for the job to report. With ``spread``, pages are repartitioned across all
    cores before parsing, which helps when the captures are stored in few files. Only ``row_fields`` are extracted
    from listing rows.
    """

    def __init__(
        self,
        captures: DataFrame,
        portals: Sequence[Portal],
        templates: Sequence[Template] = (Template(),),
        outline_fn: Callable[[DataFrame], DataFrame] = pages.with_outline,
        spread: bool = False,
        row_fields: Sequence[str] = listings.ROW_FIELDS,
    ):
        self.captures = captures
        self.portals = tuple(portals)
        self.templates = tuple(templates)
        self._outliner = outline_fn
        self._spread = spread
        self._row_fields = tuple(row_fields)

    @classmethod
    def standard(cls, tables: Tables, kinds: Sequence[str] = PAGE_KINDS) -> "Crawl":
        """Build a crawl of the standard template's enabled portals. Rule tables are only read for detail pages."""
        templates = (
            tables.templates([STANDARD_TEMPLATE_NAME])
            if "detail" in kinds
            else [Template()]
        )
        captures = tables.read("captures").filter(F.col("page_kind").isin(list(kinds)))
        return cls(captures, tables.enabled_portals(STANDARD_TEMPLATE_NAME), templates)

    @classmethod
    def of_layouts(
        cls, tables: Tables, template_names: Collection[str] | None = None
    ) -> "Crawl":
        """Build a crawl of the enabled portals that use the named HTML templates (all templates by default).

        The captures table does not need to exist yet.
        """
        templates = tables.templates(
            {portal.template for portal in tables.portals}
            if template_names is None
            else template_names
        )
        portals = [
            portal
            for template in templates
            for portal in tables.enabled_portals(template.template)
        ]
        return cls(tables.read_or_empty("captures"), portals, templates)

    def current_pages(self, kinds: Sequence[str] = PAGE_KINDS) -> DataFrame:
        """Return the latest usable capture of each page, without its HTML."""
        usable = pages.filter_usable_captures(self.captures, self.portals, kinds)
        metadata_columns = (
            "template",
            "capture_id",
            "run_ts",
            "fetched_at",
            F.length("html").alias("html_chars"),
        )
        return pages.latest_per_page(usable.select(*PAGE_KEY, *metadata_columns))

    def parse(
        self,
        kinds: Sequence[str],
        link_keys: DataFrame | None = None,
        current: bool = False,
        **columns: Column
    ) -> DataFrame:
        """Return one row per usable capture of the given page kinds, with ``columns`` computed from its outline.

        Supports streaming DataFrames.
        ``link_keys`` lists the required pages by ``source``, ``run_id`` and ``url``; other pages may be skipped.
        ``current`` keeps only each page's latest capture. With ``spread``, pages are shuffled anyway, so older
        captures are dropped before parsing.
        """
        captures = pages.filter_usable_captures(self.captures, self.portals, kinds)
        if link_keys is not None:
            captures = prefilter_by_keys(captures, link_keys, [*RUN_KEY, "url"])
        if self._spread:
            captures = (
                pages.latest_per_page(
                    pages.repartition_across_cores(captures, PAGE_KEY)
                )
                if current
                else pages.repartition_across_cores(captures)
            )
        aliased_columns = (column.alias(name) for name, column in columns.items())
        custom_stages = CustomStages(self.portals, kinds)
        outlined = self._outliner(custom_stages.apply(captures))
        error = custom_stages.error(
            F.expr(
                "parse_error" if "parse_error" in outlined.columns else "string(NULL)"
            )
        )
        parsed = outlined.select(
            *_LOAD_COLUMNS, error.alias("parse_error"), *aliased_columns
        )
        return pages.latest_per_page(parsed) if current and not self._spread else parsed

    def extract(self, kinds: Sequence[str], **columns: Column) -> DataFrame:
        """Call ``parse``, keeping only the latest capture of each page."""
        return self.parse(kinds, current=True, **columns)

    @cached_property
    def directory_pages(self) -> DataFrame:
        return _select_directory_pages(self._index_pages)

    @cached_property
    def listing_pages(self) -> DataFrame:
        return _select_listing_pages(self._index_pages)

    @cached_property
    def organisations(self) -> DataFrame:
        return materialise(
            directories.number_organisations(self.directory_pages), "organisations"
        )

    def narrow_to(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the ``organisations`` selected by ``filter_fn``. Afterwards, ``listing_pages`` may omit all others.

        Call this before any other stage. It avoids parsing the other listings, at the cost of an extra scan of the
        captures.
        """
        self.directory_pages = _select_directory_pages(
            self._current_index(["directory"])
        )
        selected_orgs = materialise(filter_fn(self.organisations), "chosen")
        link_keys = selected_orgs.withColumnRenamed("org_url", "url")
        self.listing_pages = _select_listing_pages(
            self._current_index(["listing"], link_keys)
        )
        return selected_orgs

    def visits(
        self, known_ids: DataFrame | None = None, positions: DataFrame | None = None
    ) -> DataFrame:
        """Return each organisation with the extent of its listing.

        ``known_ids`` sets each listing's cutoff, and ``positions`` restricts the result to pending organisations.
        """
        organisations = self.organisations
        if positions is not None:
            organisations = directories.filter_pending_organisations(
                organisations, positions
            )
        return listings.join_listings(organisations, self.listing_pages, known_ids)

    def reachable_pages(self, visits: DataFrame) -> DataFrame:
        return listings.reachable_pages(visits, self.listing_pages)

    def listing_rows(self, visits: DataFrame) -> DataFrame:
        return listings.explode_tenders(self.reachable_pages(visits))

    def stubs(self, visits: DataFrame) -> DataFrame:
        """Return the linked rows before each listing's first known tender, which identify the detail pages to parse."""
        return listings.filter_linked_rows(
            listings.take_rows_until_known(visits, self.listing_pages)
        )

    def detail_loads(
        self,
        strict: bool = False,
        fields: tuple[str, ...] = DETAIL_FIELDS,
        link_keys: DataFrame | None = None,
        current: bool = False,
    ) -> DataFrame:
        """Return one wide record per usable detail page capture, including superseded ones unless ``current`` is set."""
        parsed = self.parse(
            ["detail"],
            link_keys,
            current,
            field_values=self._field_values(strict, fields),
        )
        return details.expand_field_values(parsed, fields)

    def index_loads(self) -> DataFrame:
        """Parse directory and listing captures like ``all_loads``, omitting detail pages and ``field_values``."""
        return self.parse(INDEX_KINDS, **self._index_columns())

    def all_loads(self, strict: bool = False) -> DataFrame:
        """Parse every usable capture in one pass into ``entries``, ``tenders``, ``has_next`` and ``field_values``."""
        field_values = F.when(
            F.col("page_kind") == "detail", self._field_values(strict, DETAIL_FIELDS)
        )
        return self.parse(
            PAGE_KINDS, field_values=field_values, **self._index_columns()
        )

    def details(
        self, strict: bool = False, fields: tuple[str, ...] = DETAIL_FIELDS
    ) -> DataFrame:
        """Return one wide record per detail page, from its latest capture."""
        return self.detail_loads(strict, fields, current=True)

    def follow(
        self,
        stubs: DataFrame,
        strict: bool = False,
        fields: tuple[str, ...] = DETAIL_FIELDS,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Join listing rows to their details with ``records.join_details``, keeping their position and ``carry`` columns."""
        links = materialise(stubs.select(*_LINK_COLUMNS, *carry), "links")
        link_keys = links.withColumnRenamed("detail_url", "url")
        return records.join_details(
            links, self.detail_loads(strict, fields, link_keys, current=True)
        )

    def follow_in_turn(
        self,
        stubs: DataFrame,
        chunk_ids: Sequence[int],
        strict: bool = False,
        carry: Sequence[str] = (),
    ) -> Iterator[DataFrame]:
        """Yield the result of ``follow`` for each chunk of rows, as identified by the ``stretch`` column.

        Each result is only valid until the next one is requested. With many chunks, the linked pages are first
        written out unparsed and partitioned by chunk, so that each chunk reads only its own partition.
        """
        chunk_filters = [F.col("stretch") == chunk_id for chunk_id in chunk_ids]
        if len(chunk_filters) <= _MAX_SCANS:
            yield from (
                self.follow(stubs.filter(in_chunk), strict, carry=carry)
                for in_chunk in chunk_filters
            )
            return
        links = stubs.select(*_LINK_COLUMNS, *carry, "stretch").hint(
            "rebalance", "stretch"
        )
        links = materialise(links, "links", partition_by="stretch")
        partitioned_pages = materialise(
            self._with_stretches(links), "detail-pages", partition_by="stretch"
        )
        for in_chunk in chunk_filters:
            chunk_crawl = type(self)(
                partitioned_pages.filter(in_chunk).drop("stretch"),
                self.portals,
                self.templates,
                self._outliner,
            )
            yield records.join_details(
                links.filter(in_chunk).drop("stretch"), chunk_crawl.details(strict)
            )
        drop_scratch_table(partitioned_pages)
        drop_scratch_table(links)

    def _with_stretches(self, links: DataFrame) -> DataFrame:
        """Return each detail capture once per chunk that links to it, with every chunk distributed across all tasks."""
        link_keys = links.select(*RUN_KEY, F.col("detail_url").alias("url"), "stretch")
        chunks_by_link = pages.repartition_across_cores(
            link_keys.distinct(), _LINK_KEY
        ).groupBy(*_LINK_KEY)
        detail_captures = self.captures.filter(
            is_source_in(self.portals) & (F.col("page_kind") == "detail")
        )
        return (
            pages.repartition_across_cores(
                prefilter_by_keys(detail_captures, link_keys, _LINK_KEY), _LINK_KEY
            )
            .join(
                chunks_by_link.agg(F.collect_list("stretch").alias("stretch")),
                list(_LINK_KEY),
            )
            .withColumn("stretch", F.explode("stretch"))
        )

    @cached_property
    def _index_pages(self) -> DataFrame:
        """Directory and listing pages, parsed in one pass over the captures."""
        return self._current_index(INDEX_KINDS)

    def _current_index(
        self, kinds: Sequence[str], link_keys: DataFrame | None = None
    ) -> DataFrame:
        extracted = self.parse(
            kinds, link_keys, current=True, **self._index_columns(kinds)
        )
        # Fail on directory parse errors: a missing page would misnumber all of the portal's later organisations.
        has_directory_error = (F.col("page_kind") == "directory") & F.col(
            "parse_error"
        ).isNotNull()
        entries = F.when(
            has_directory_error, F.raise_error(F.col("parse_error"))
        ).otherwise(F.col("entries"))
        return materialise(extracted.withColumn("entries", entries), "index-pages")

    def _index_columns(self, kinds: Sequence[str] = INDEX_KINDS) -> dict[str, Column]:
        custom_stages = CustomStages(self.portals, kinds)
        kind = F.col("page_kind")
        fields = self._row_fields
        return {
            "entries": F.when(
                kind == "directory",
                custom_stages.entries(directories.directory_entries(self.templates)),
            ),
            "tenders": F.when(
                kind == "listing",
                custom_stages.tenders(
                    listings.tender_rows(self.templates, fields), fields
                ),
            ),
            "has_next": custom_stages.has_next(listings.has_next(self.templates)),
        }

    def _field_values(self, strict: bool, fields: tuple[str, ...]) -> Column:
        template_values = details.field_values(self.templates, strict, fields)
        return CustomStages(self.portals, ["detail"]).field_values(
            template_values, fields
        )


class ParsedCrawl(Crawl):
    """A crawl whose ``captures`` are the persisted output of ``all_loads``, so jobs do not need to read any HTML."""

    def parse(
        self,
        kinds: Sequence[str],
        link_keys: DataFrame | None = None,
        current: bool = False,
        **columns: Column
    ) -> DataFrame:
        captures = self.captures.filter(
            is_source_in(self.portals) & F.col("page_kind").isin(list(kinds))
        )
        if link_keys is not None:
            captures = prefilter_by_keys(captures, link_keys, [*RUN_KEY, "url"])
        parsed = captures.select(*_LOAD_COLUMNS, "parse_error", *columns)
        return pages.latest_per_page(parsed) if current else parsed


def _select_directory_pages(index_pages: DataFrame) -> DataFrame:
    return index_pages.filter(F.col("page_kind") == "directory").drop(
        "has_next", "tenders"
    )


def _select_listing_pages(index_pages: DataFrame) -> DataFrame:
    listing_pages = index_pages.filter(F.col("page_kind") == "listing")
    return listing_pages.drop("page_kind", "entries").withColumnRenamed(
        "url", "org_url"
    )
