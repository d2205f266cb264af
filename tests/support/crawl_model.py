"""In-memory, row-by-row reference implementation of extraction and the incremental job.

An attribute named after a query holds that query's expected rows, possibly with extra columns.
"""

import json
import re
from collections import Counter
from functools import cache, cached_property
from itertools import count, takewhile
from pathlib import Path

import pyarrow.parquet as pq

from bidloom.schema import DETAIL_FIELDS, FIELDS, PAGE_KINDS
from tests.support import dom, plain
from tests.support.plain import (
    Row,
    clean,
    deduplicate_by,
    group_by,
    index_by,
    sort_by,
    strip,
)

PAGE_KEY = "source run_id page_kind url page_no"
ORG_KEY = "source run_id org_pos"
ROW_KEY = f"{ORG_KEY} page_no row_pos"


def get_concatenated_text(cell):
    return "".join(map(str.strip, cell.texts()))


def get_space_joined_text(cell):
    return " ".join(filter(None, map(str.strip, cell.texts())))


def get_cleaned_text(*cells):
    return clean(" ".join("".join(cell.texts()) for cell in cells))


def filter_new_records(records, known_keys):
    new_records = (
        r
        for r in records
        if strip(r.tender_id) and r.pick("source_website tender_id") not in known_keys
    )
    return deduplicate_by(new_records, "source_website tender_id")


class CrawlModel:
    def __init__(self, data_dir, template="standard"):
        self.data_dir, self.template = data_dir, template
        self.table = cache(self._read)
        self.tree = cache(lambda capture_id: dom.parse(self.captures[capture_id,].html))

    def _read(self, name):
        return [
            Row(row)
            for row in pq.read_table(Path(self.data_dir, f"{name}.parquet")).to_pylist()
        ]

    @cached_property
    def layout(self):
        return index_by(self.table("page_layouts"), "template")[self.template,]

    @cached_property
    def portals(self):
        return {
            row.source: row for row in self.table("sources") if row.enabled is not False
        }

    @cached_property
    def captures(self):
        return index_by(self.table("captures"), "capture_id")

    @cached_property
    def usable(self):
        captures = (
            c
            for c in self.captures.values()
            if c.source in self.portals and c.page_kind in PAGE_KINDS
        )
        return sort_by(
            (
                c(**self.portals[c.source])
                for c in captures
                if c.page_no > 0 and strip(c.html)
            ),
            "fetched_at capture_id",
        )

    @cached_property
    def current_pages(self):
        return [
            page(html_chars=len(page.html))
            for page in index_by(self.usable, PAGE_KEY).values()
        ]

    def pages(self, kind, candidates=None):
        return [
            p
            for p in candidates or self.current_pages
            if p.pick("page_kind template") == (kind, self.template)
        ]

    @cached_property
    def html_cells(self):
        return [
            Row(
                capture_id=page.capture_id,
                row_pos=row_pos,
                cell_pos=cell_pos,
                row_marker=row.attrs.get("id"),
            )(
                classes=cell.attrs.get("class"),
                href=cell.first_href(),
                tight_text=get_concatenated_text(cell),
                spaced_text=get_space_joined_text(cell),
                clean_text=get_cleaned_text(cell),
            )
            for page in self.current_pages
            for row_pos, row in enumerate(self.tree(page.capture_id).below("tr"))
            for cell_pos, cell in enumerate(row.below("td"))
        ]

    def data_rows(self, page, min_cells, fallback_filter):
        rows = [
            (row.attrs.get("id", "").lower(), row.below("td"))
            for row in self.tree(page.capture_id).below("tr")
        ]
        marker = self.layout.row_marker.lower()
        use_marker = sum(marker in row_id for row_id, _ in rows) >= 3
        candidates = [
            (row_id, cells) for row_id, cells in rows if len(cells) >= min_cells
        ]
        return [
            cells
            for row_id, cells in candidates
            if (marker in row_id if use_marker else fallback_filter(cells))
        ]

    @cached_property
    def directory_rows(self):
        name_idx, count_idx = self.layout.pick("name_cell count_cell")
        return [
            page(
                row_pos=row_pos,
                org_name=get_concatenated_text(cells[name_idx]),
                tender_count=get_concatenated_text(cells[count_idx]),
            )(
                org_url=(
                    None
                    if (href := cells[count_idx].first_href()) is None
                    else plain.resolve_url(page.base_url, href)
                )
            )
            for page in sort_by(self.pages("directory"), "source run_id page_no url")
            for row_pos, cells in enumerate(
                self.data_rows(
                    page,
                    self.layout.directory_cells,
                    lambda c: get_concatenated_text(c[name_idx]),
                )
            )
        ]

    @cached_property
    def org_directory(self):
        runs = group_by(
            (row for row in self.directory_rows if row.org_url is not None),
            "source run_id",
        )
        return [
            org(org_pos=position)
            for orgs in runs.values()
            for position, org in enumerate(orgs)
        ]

    @cached_property
    def source_progress(self):
        checkpoints = index_by(sort_by(self.table("progress"), "batch_id"), "source")
        default_state = Row(next_org_index=None, last_org_name=None, last_run=None)
        return [
            portal(
                next_org_index=(
                    int(index)
                    if re.fullmatch("[0-9]{1,18}", index := strip(state.next_org_index))
                    else 0
                ),
                last_org_name=(state.next_org_index and state.last_org_name) or "",
                last_run=state.last_run or "",
            )
            for portal in self.table("sources")
            for state in [checkpoints.get((portal.source,), default_state)]
        ]

    def pending(self, max_orgs=None):
        offsets = {row.source: row.next_org_index for row in self.source_progress}
        pending = []
        for (source, _), orgs in group_by(self.org_directory, "source run_id").items():
            org_count = len(orgs[:max_orgs])
            start, offsets[source] = (
                offsets[source] * (offsets[source] < org_count),
                org_count,
            )
            pending += [org(start_index=start) for org in orgs[start:org_count]]
        return pending

    @cached_property
    def pending_orgs(self):
        return self.pending()

    def has_next(self, page):
        for anchor in self.tree(page.capture_id).below("a"):
            label = next(
                (child.data for child in anchor.children if child.tag == "#text"), ""
            )
            if self.layout.next_word.lower() in label.lower():
                return (
                    "disabled" not in anchor.attrs
                    and "disabled" not in anchor.attrs.get("class", "")
                )
        return False

    @cached_property
    def reachable_pages(self):
        pages_by_key = index_by(self.pages("listing"), "source run_id url page_no")
        reachable = []
        for org in self.org_directory:
            for page in takewhile(
                bool,
                (
                    pages_by_key.get((*org.pick("source run_id org_url"), n))
                    for n in count(1)
                ),
            ):
                reachable.append(org(**page, has_next=self.has_next(page)))
                if not reachable[-1].has_next:
                    break
        return reachable

    def rows_on(self, page):
        title_idx, marker = self.layout.pick("title_cell link_marker")
        return [
            page(
                row_pos=row_pos,
                title=get_space_joined_text(cells[title_idx]),
                tender_id=plain.extract_last_id(
                    get_space_joined_text(cells[title_idx])
                ),
            )(
                published_text=get_space_joined_text(cells[1]),
                closing_text=get_space_joined_text(cells[2]),
                href=(href := cells[title_idx].first_href()),
                detail_url=(
                    plain.resolve_url(page.base_url, href)
                    if marker in (href or "")
                    else None
                ),
            )
            for row_pos, cells in enumerate(
                self.data_rows(
                    page, self.layout.listing_cells, lambda c: c[title_idx].below("a")
                )
            )
        ]

    @cached_property
    def listing_rows(self):
        return [row for page in self.reachable_pages for row in self.rows_on(page)]

    @cached_property
    def listings(self):
        return group_by(self.listing_rows, ORG_KEY)

    @cached_property
    def store_dedup(self):
        rows = (
            Row({name: row[name] or "" for name in FIELDS}, row_id=row.row_id)
            for row in self.table("tenders")
        )
        rows = (
            row(
                source_website=row.source_website.strip(),
                tender_id=row.tender_id.strip(),
            )
            for row in rows
        )
        rows_by_key = group_by(sort_by(rows, "row_id"), "source_website tender_id")
        return [
            group[0](n_copies=len(group))
            for key, group in rows_by_key.items()
            if all(key)
        ]

    @cached_property
    def known(self):
        return set(index_by(self.store_dedup, "source_website tender_id"))

    def until_known(self, orgs, known_keys):
        listings = (self.listings[org.pick(ORG_KEY)] for org in orgs)
        return [
            row
            for rows in listings
            for row in takewhile(
                lambda r: r.pick("source tender_id") not in known_keys, rows
            )
        ]

    def stubs(self, orgs, known_keys):
        return [row for row in self.until_known(orgs, known_keys) if row.detail_url]

    @cached_property
    def listing_stubs(self):
        return self.stubs(self.org_directory, self.known)

    def rules(self, table_name):
        return sort_by(
            (rule for rule in self.table(table_name) if rule.template == self.template),
            "priority",
        )

    def captions_on(self, page, strict=False):
        pairs = []
        rules = self.rules("caption_rules")
        layout = self.layout
        tables = [
            table
            for table in self.tree(page.capture_id).below("table")
            if table.has_class(layout.table_class)
        ]
        for cells in (row.below("td") for table in tables for row in table.below("tr")):
            while cells:
                if (cell := cells.pop(0)).has_class(layout.caption_class):
                    has_value = cells and cells[0].has_class(layout.value_class)
                    pairs.append(
                        (
                            get_cleaned_text(cell),
                            get_cleaned_text(cells.pop(0)) if has_value else "",
                        )
                    )

        def match_rules(text):
            if strict:
                return [rule for rule in rules if rule.match_key == text] + [
                    r for r in rules if r.match_key in text
                ]
            return [
                rule
                for rule in rules
                if rule.match_key in text or (rule.two_way and text in rule.match_key)
            ]

        return self._numbered(page(origin="generic"), pairs, match_rules)

    def sections_on(self, page, strict=False):
        section_pairs = []
        for (number, label), rules in sorted(
            group_by(self.rules("section_rules"), "section_no section_label").items()
        ):
            label_nodes = [
                node
                for node in self.tree(page.capture_id).below("#text", "#comment")
                if label in node.data
            ]
            tables = filter(None, (node.nearest({"table"}) for node in label_nodes[:1]))
            rows = [
                cells
                for table in tables
                for row in table.below("tr")
                if len(cells := row.below("td")) > 1
            ]
            pairs = [
                (
                    get_cleaned_text(caption_cell),
                    get_cleaned_text(
                        *takewhile(
                            lambda c: not (
                                strict and c.has_class(self.layout.caption_class)
                            ),
                            rest,
                        )
                    ),
                )
                for caption_cell, *rest in rows
            ]
            section = page(origin=label, section_no=number, section_label=label)
            section_pairs += self._numbered(
                section,
                pairs,
                lambda text, section_rules=rules: [
                    r for r in section_rules if r.match_key.lower() in text
                ],
            )
        return section_pairs

    @staticmethod
    def _numbered(context, pairs, match_rules):
        fallback = Row(priority=None, field_name=None, is_amount=False)
        return [
            context(pair_no=pair_no, caption=caption, value_text=value)(
                **[*match_rules(caption.lower()), fallback][0]
            )
            for pair_no, (caption, value) in enumerate(pairs)
        ]

    @cached_property
    def caption_pairs(self):
        return [
            pair for page in self.pages("detail") for pair in self.captions_on(page)
        ]

    @cached_property
    def section_pairs(self):
        return [
            pair for page in self.pages("detail") for pair in self.sections_on(page)
        ]

    def detail_record(self, page, strict):
        parse_amount = plain.first_number if strict else plain.digits_and_dots
        pairs = self.captions_on(page, strict) + self.sections_on(page, strict)
        updates = [
            (p.field_name, parse_amount(p.value_text) if p.is_amount else p.value_text)
            for p in pairs
        ]
        fields = {"tender_detail_url": page.url} | {
            name: value for name, value in updates if value or not strict
        }
        return page(**{name: fields.get(name, "") for name in DETAIL_FIELDS})

    @cached_property
    def tender_details(self):
        return [self.detail_record(page, strict=False) for page in self.pages("detail")]

    @cached_property
    def strict_details(self):
        return [self.detail_record(page, strict=True) for page in self.pages("detail")]

    def enrich(self, rows, strict=False):
        pages = index_by(
            self.strict_details if strict else self.tender_details,
            "source run_id url page_no",
        )
        return [
            row(**{name: page[name] for name in DETAIL_FIELDS})(
                source_website=row.source,
                fetch_date=plain.stamp(page.run_ts),
                organisation=row.org_name,
                listing_id=row.tender_id,
                detail_id=page.tender_id,
                tender_id=page.tender_id or row.tender_id,
            )
            for row in rows
            if (page := pages.get((*row.pick("source run_id detail_url"), 1)))
        ]

    @cached_property
    def enriched_tenders(self):
        return self.enrich(self.stubs(self.pending_orgs, self.known))

    @cached_property
    def new_tenders(self):
        return filter_new_records(self.enriched_tenders, self.known)

    @property
    def hourly_commits(self):
        first_pages = index_by(
            (page for page in self.reachable_pages if page.page_no == 1), ORG_KEY
        )
        tenders_by_org = group_by(self.new_tenders, ORG_KEY)
        orgs_with_hour = []
        for orgs in group_by(self.pending_orgs, "source run_id").values():
            hour = 0
            for org in orgs:
                if page := first_pages.get(org.pick(ORG_KEY)):
                    hour = max(
                        hour,
                        int((page.fetched_at - page.run_ts).total_seconds() // 3600),
                    )
                orgs_with_hour.append(org(crawl_hour=hour))
        return [
            orgs[-1](
                n_orgs=len(orgs),
                n_written=sum(len(tenders_by_org[org.pick(ORG_KEY)]) for org in orgs),
            )(next_org_index=orgs[-1].org_pos + 1, last_org_name=orgs[-1].org_name)
            for orgs in group_by(orgs_with_hour, "source run_id crawl_hour").values()
        ]

    @property
    def store_repair(self):
        return [row(**plain.get_repaired_fields(row)) for row in self.store_dedup]

    @property
    def first_load(self):
        model = CrawlModel(self.data_dir)
        model.table = lambda name: (
            [] if name in ("tenders", "progress") else self.table(name)
        )
        return model.new_tenders

    @property
    def capped_run(self):
        tenders_by_org = group_by(
            self.enrich(self.stubs(self.pending(max_orgs=5), self.known)), ORG_KEY
        )
        return filter_new_records(
            (row for rows in tenders_by_org.values() for row in rows[:10]), self.known
        )

    @property
    def catch_up_run(self):
        new_rows = (
            row
            for row in self.listing_rows
            if row.pick("source tender_id") not in self.known
        )
        return filter_new_records(self.enrich(new_rows, strict=True), self.known)

    @property
    def replay_runs(self):
        written_records = []
        for _, orgs in sorted(group_by(self.pending_orgs, "run_id").items()):
            known_keys = self.known | set(
                index_by(written_records, "source_website tender_id")
            )
            written_records += filter_new_records(
                self.enrich(self.stubs(orgs, known_keys)), known_keys
            )
        return written_records

    @property
    def sequential_stubs(self):
        stubs = []
        detail_pages = index_by(self.pages("detail"), "source run_id url page_no")
        for orgs in group_by(self.pending_orgs, "source run_id").values():
            known_keys = set(self.known)
            for org in orgs:
                org_stubs = self.stubs([org], known_keys)
                known_keys |= {
                    r.pick("source tender_id")
                    for r in org_stubs
                    if r.tender_id
                    and (*r.pick("source run_id detail_url"), 1) in detail_pages
                }
                stubs += org_stubs
        return stubs

    @cached_property
    def custom_models(self):
        templates = [
            layout.template
            for layout in self.table("page_layouts")
            if layout.template != "standard"
        ]
        return [CrawlModel(self.data_dir, template) for template in templates]

    @property
    def custom_template_run(self):
        return [row for model in self.custom_models for row in model.new_tenders]

    def lenient_rows_on(self, page):
        rows = (
            [cell for cell in row.children if cell.tag == "td"]
            for row in self.tree(page.capture_id).below("tr")
        )
        for title in (cells[4] for cells in rows if len(cells) >= 6):
            links = [
                a.attrs["href"]
                for a in title.below("a")
                if "service=direct" in a.attrs.get("href", "").lower()
            ]
            listing_id = "".join(
                re.findall(r"\d{4}_[A-Za-z0-9]+_\d+_\d+", get_space_joined_text(title))[
                    -1:
                ]
            )
            yield page(
                tender_id=listing_id,
                detail_url=(
                    plain.resolve_url(page.base_url, links[0]) if links else None
                ),
            )

    @property
    def custom_stage_run(self):
        custom_sources = sorted(
            name
            for name, portal in self.portals.items()
            if portal.template == "standard"
        )[1::2]
        model = CrawlModel(self.data_dir)
        model.rows_on = lambda page: (
            self.lenient_rows_on(page)
            if page.source in custom_sources
            else self.rows_on(page)
        )
        return [
            row(extractor="own" if row.source in custom_sources else "standard")
            for row in model.new_tenders
        ]

    @property
    def aligned_resume(self):
        planned_orgs, first_pending = [], index_by(
            deduplicate_by(self.pending_orgs, "source"), "source"
        )
        for source, source_orgs in group_by(self.org_directory, "source").items():
            runs, visited = list(group_by(source_orgs, "run_id").values()), None
            for orgs in runs:
                names = [org.org_name for org in orgs]
                org_keys = [
                    (name, names[:position].count(name))
                    for position, name in enumerate(names)
                ]
                visited = (
                    set(org_keys[: first_pending[source].start_index])
                    if visited is None
                    else visited
                )
                visited = set() if visited >= set(org_keys) else visited
                pending_keys = [key for key in org_keys if key not in visited]
                processed_keys = (
                    pending_keys
                    if orgs is runs[-1]
                    else pending_keys[: (len(pending_keys) + 1) // 2]
                )
                status_by_key = dict.fromkeys(pending_keys, "left") | dict.fromkeys(
                    processed_keys, "processed"
                )
                planned_orgs += [
                    org(status=status_by_key.get(org_keys[org.org_pos], "skipped"))
                    for org in orgs
                ]
                visited |= set(processed_keys)
        stubs = self.stubs(
            [org for org in planned_orgs if org.status == "processed"], self.known
        )
        tenders_by_org = group_by(
            filter_new_records(self.enrich(stubs), self.known), ORG_KEY
        )
        return [
            org(n_written=len(tenders_by_org[org.pick(ORG_KEY)]))
            for org in planned_orgs
        ]

    @property
    def concurrent_appends(self):
        crawl, sweep = (
            index_by(rows, "source_website tender_id")
            for rows in (self.union_sources, self.catch_up_run)
        )
        crawl_rows = [
            row(writer="crawl", contested=key in sweep) for key, row in crawl.items()
        ]
        return crawl_rows + [
            row(writer="sweep", contested=False)
            for key, row in sweep.items()
            if key not in crawl
        ]

    @cached_property
    def feed_ingest(self):
        feeds = {
            name: portal
            for name, portal in self.portals.items()
            if portal.template == "feed"
        }
        responses = sort_by(
            (r for r in self.table("feed_pages") if r.source in feeds),
            "run_id fetched_at response_id",
        )
        return filter_new_records(
            (
                _build_bid_record(r(**feeds[r.source]), bid)
                for r in responses
                for bid in parse_bids(r.payload) or []
            ),
            self.known,
        )

    @property
    def union_sources(self):
        return self.new_tenders + self.custom_template_run + self.feed_ingest

    @property
    def resume_after_stop(self):
        stored_counts = Counter(
            strip(row.source_website) for row in self.table("tenders")
        )
        new_counts = Counter(row.source for row in self.new_tenders)
        final_checkpoints = {
            org.source: {
                "next_org_index": org.org_pos + 1,
                "last_org_name": org.org_name,
                "last_run": plain.stamp(org.run_ts),
            }
            for org in self.org_directory
        }
        return [
            row(
                rows_before=stored_counts[row.source],
                rows_added=new_counts[row.source],
                ids_added=new_counts[row.source],
            )(**final_checkpoints.get(row.source, {}))
            for row in self.source_progress
        ]


def _get_typed_field(record, name, expected_type):
    value = record.get(name) if isinstance(record, dict) else None
    return value if isinstance(value, expected_type) else expected_type()


def parse_bids(payload):
    """Return the list of bids in a JSON payload, or None if the payload is malformed or has no such list."""
    try:
        bids = json.loads(payload)["bids"]
    except (TypeError, ValueError, KeyError):
        return None
    return bids if isinstance(bids, list) else None


def _build_bid_record(response, bid):
    buyer = _get_typed_field(bid, "buyer", dict)
    link = _get_typed_field(bid, "link", str)
    offices = [
        _get_typed_field(buyer, "name", str),
        *_get_typed_field(buyer, "offices", list),
    ]
    return plain.make_record(
        template="feed",
        source_website=response.source,
        fetch_date=plain.stamp(response.run_ts),
        tender_id=clean(_get_typed_field(bid, "bid_no", str)),
        title=clean(_get_typed_field(bid, "title", str)),
        organisation=clean(offices[0]),
        organization_chain="||".join(
            clean(office)
            for office in offices
            if isinstance(office, str) and clean(office)
        ),
        product_category=clean(_get_typed_field(bid, "category", str)),
        tender_value_rs=plain.digits_and_dots(_get_typed_field(bid, "value", str)),
        published_date=clean(_get_typed_field(bid, "published", str)),
        bid_submission_end_date=clean(_get_typed_field(bid, "closes", str)),
        tender_detail_url=link and plain.resolve_url(response.base_url, link),
    )
