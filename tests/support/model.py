"""Brute-force reference for reports, store maintenance, single steps and streaming results, built on ``CrawlModel``."""

import re
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from functools import cached_property
from itertools import groupby, pairwise

from bidloom.catalog import DIRECTORY_QUERY
from bidloom.schema import AMOUNT_FIELDS, CONTENT_FIELDS, DETAIL_FIELDS, FIELDS
from tests.support import plain
from tests.support.crawl_model import (
    ORG_KEY,
    PAGE_KEY,
    ROW_KEY,
    CrawlModel,
    filter_new_records,
)
from tests.support.plain import Row, deduplicate_by, group_by, index_by, sort_by, strip

CHALLENGE_INDICATORS = (
    "captcha",
    "verify",
    "robot",
    "recaptcha",
    "not a robot",
    "enter the code",
    "security check",
)
TRACKED_FIELDS = "title tender_value_rs bid_submission_end_date bid_opening_date"


def first_true(default, **conditions):
    return next((name for name, condition in conditions.items() if condition), default)


class Model(CrawlModel):
    def is_known(self, row):
        return row.pick("source tender_id") in self.known

    @cached_property
    def pages_of_org(self):
        return group_by(self.reachable_pages, ORG_KEY)

    @cached_property
    def challenge_pages(self):
        flagged = []
        for capture in self.captures.values():
            text = plain.normalise_whitespace(
                " ".join(self.tree(capture.capture_id).texts())
            ).lower()
            matches = [phrase for phrase in CHALLENGE_INDICATORS if phrase in text]
            flagged.append(
                capture(is_challenge=bool(matches), indicators=",".join(matches))
            )
        return flagged

    @cached_property
    def org_status(self):
        rows = []
        for org in self.pending_orgs:
            n_new = len(self.stubs([org], self.known))
            hit_known = any(map(self.is_known, self.listings[org.pick(ORG_KEY)]))
            status = first_true(
                "no tenders",
                failed=not self.pages_of_org[org.pick(ORG_KEY)],
                new=n_new,
                **{"up-to-date": hit_known},
            )
            rows.append(org(n_new=n_new, hit_known=hit_known, status=status))
        return rows

    @property
    def rejected_rows(self):
        runs_with_pages, runs_with_orgs = (
            index_by(rows, "source run_id")
            for rows in (self.pages("directory"), self.org_directory)
        )
        for portal in (
            portal
            for portal in self.portals.values()
            if portal.template == self.template
        ):
            for run_key in {
                (portal.source, capture.run_id) for capture in self.captures.values()
            } - set(runs_with_orgs):
                reason = (
                    "empty_directory" if run_key in runs_with_pages else "no_directory"
                )
                yield portal(
                    level="source",
                    run_id=run_key[1],
                    org_pos=None,
                    page_no=None,
                    row_pos=None,
                    url=portal.base_url,
                    reason=reason,
                )
        for org in self.org_status:
            pages = self.pages_of_org[org.pick(ORG_KEY)]
            if not pages or (pages[-1].has_next and not org.hit_known):
                reason = "listing_gap" if pages else "no_listing"
                yield org(
                    level="organisation",
                    page_no=len(pages) + 1,
                    row_pos=None,
                    url=org.org_url,
                    reason=reason,
                )
        extracted = index_by(self.enriched_tenders, ROW_KEY)
        for stub in self.stubs(self.pending_orgs, self.known):
            tender = extracted.get(stub.pick(ROW_KEY))
            if not tender or not tender.tender_id:
                yield stub(
                    level="tender",
                    url=stub.detail_url,
                    reason="blank_id" if tender else "no_detail",
                )

    @property
    def crawl_frontier(self):
        request_builders = {
            "source": lambda row: row(
                page_kind="directory", url=row.url + DIRECTORY_QUERY, page_no=1
            ),
            "organisation": lambda row: row(page_kind="listing"),
            "tender": lambda row: row(page_kind="detail", page_no=1),
        }
        return deduplicate_by(
            (
                request_builders[row.level](row)
                for row in self.rejected_rows
                if row.reason != "blank_id"
            ),
            PAGE_KEY,
        )

    @property
    def run_summary(self):
        standard_sources = [
            name
            for name, portal in self.portals.items()
            if portal.template == "standard"
        ]
        rollup_groups = [
            ("total", ()),
            *(("source", (name,)) for name in standard_sources),
        ]
        rollup_groups += [
            ("organisation", group_key)
            for group_key in index_by(self.pending_orgs, "source org_name")
        ]
        for level, group_key in rollup_groups:
            extracted, written = (
                [
                    row
                    for row in rows
                    if row.pick("source org_name")[: len(group_key)] == group_key
                ]
                for rows in (self.enriched_tenders, self.new_tenders)
            )
            n_blank = sum(not row.tender_id for row in extracted)
            source, organisation = (*group_key, None, None)[:2]
            yield Row(
                level=level,
                source=source,
                organisation=organisation,
                n_extracted=len(extracted),
            )(
                n_written=len(written),
                n_blank=n_blank,
                n_repeated=len(extracted) - len(written) - n_blank,
            )

    @property
    def source_inventory(self):
        for portal in self.table("sources"):
            orgs_per_run = Counter(
                org.run_id for org in self.org_directory if org.source == portal.source
            )
            latest_run = max(orgs_per_run, default=None)
            n_known = sum(source == portal.source for source, _ in self.known)
            yield portal(
                enabled=portal.enabled is not False,
                n_runs=len(orgs_per_run),
                latest_run=latest_run,
                n_orgs=orgs_per_run[latest_run],
                n_known=n_known,
            )

    @property
    def missed_tenders(self):
        pending = index_by(self.pending_orgs, ORG_KEY)
        extracted = index_by(self.enriched_tenders, ROW_KEY)
        rows_before_known = index_by(self.take_until_known, ROW_KEY)
        known_or_new_keys = self.known | set(
            index_by(self.new_tenders, "source tender_id")
        )
        for key, rows in group_by(self.listing_rows, "source tender_id").items():
            if key[1] and key not in known_or_new_keys:
                row = max(rows, key=lambda r: r.run_id)
                cause = first_true(
                    "other_id",
                    not_pending=row.pick(ORG_KEY) not in pending,
                    below_known=row.pick(ROW_KEY) not in rows_before_known,
                    no_link=not row.detail_url,
                    no_detail=row.pick(ROW_KEY) not in extracted,
                )
                yield row(cause=cause)

    @property
    def count_reconciliation(self):
        for org in self.org_directory:
            digits = org.tender_count.replace(",", "")
            advertised = int(digits) if re.fullmatch("[0-9]{1,9}", digits) else None
            n_listed = len(
                {row.detail_url for row in self.listings[org.pick(ORG_KEY)]} - {None}
            )
            shortfall = None if advertised is None else advertised - n_listed
            status = (
                "unknown"
                if shortfall is None
                else first_true("complete", short=shortfall > 0, over=shortfall < 0)
            )
            n_pages = len(self.pages_of_org[org.pick(ORG_KEY)])
            yield org(
                advertised=advertised,
                n_pages=n_pages,
                n_listed=n_listed,
                shortfall=shortfall,
                status=status,
            )

    @property
    def listing_order_check(self):
        for rows in self.listings.values():
            dated_rows = [
                row(published_at=time)
                for row in rows
                if (time := plain.parse_portal_time(row.published_text))
            ]
            for index, row in enumerate(dated_rows[1:], 1):
                if row.published_at > (
                    oldest_above := min(
                        preceding.published_at for preceding in dated_rows[:index]
                    )
                ):
                    yield row(oldest_above=oldest_above)

    @property
    def id_mismatches(self):
        for row in deduplicate_by(
            self.enrich(self.listing_rows), "source run_id detail_url listing_id"
        ):
            listing_id, detail_id = row.pick("listing_id detail_id")
            if not listing_id or listing_id != detail_id:
                blank_checks = {
                    "both_blank": not listing_id + detail_id,
                    "listing_blank": not listing_id,
                    "detail_blank": not detail_id,
                }
                yield row(
                    kind=first_true(
                        "different",
                        **blank_checks,
                        case_only=listing_id.lower() == detail_id.lower(),
                    )
                )

    @property
    def orphan_pages(self):
        reachable_ids = {page.capture_id for page in self.reachable_pages}
        linked_urls = index_by(self.org_directory, "source run_id org_url")
        for page in self.pages("listing"):
            if page.capture_id not in reachable_ids:
                yield page(
                    cause=(
                        "past_end"
                        if page.pick("source run_id url") in linked_urls
                        else "no_organisation"
                    )
                )
        linked_urls = index_by(self.listing_rows, "source run_id detail_url")
        for page in self.pages("detail"):
            if page.page_no != 1 or page.pick("source run_id url") not in linked_urls:
                yield page(cause="no_listing_row")

    @property
    def field_completeness(self):
        for page in self.tender_details:
            empty_fields = [name for name in DETAIL_FIELDS if not page[name]]
            yield page(
                n_filled=36 - len(empty_fields), empty_fields=",".join(empty_fields)
            )

    @property
    def field_fill_drift(self):
        rates = {}
        for (source, _), pages in sorted(
            group_by(self.tender_details, "source run_id").items()
        ):
            for name in DETAIL_FIELDS:
                n_filled = sum(page[name] != "" for page in pages)
                rate = Fraction(n_filled, len(pages))
                previous_rate = rates.get((source, name))
                rates[source, name] = rate
                yield pages[0](
                    field_name=name,
                    n_pages=len(pages),
                    n_filled=n_filled,
                    fill_rate=float(rate),
                )(
                    previous_rate=(
                        None if previous_rate is None else float(previous_rate)
                    ),
                    dropped=2 * rate < (previous_rate or 0),
                )

    @property
    def unmapped_captions(self):
        pairs = (
            p(caption=p.caption.lower())
            for p in self.caption_pairs + self.section_pairs
            if not p.field_name
        )
        for group in group_by(pairs, "source origin caption").values():
            value_counts = Counter(p.value_text for p in group if p.value_text)
            run_ids = [pair.run_id for pair in group]
            yield group[0](
                n_pairs=len(group),
                n_pages=len(index_by(group, "capture_id")),
                first_run=min(run_ids),
            )(
                last_run=max(run_ids),
                top_value=max(sorted(value_counts), key=value_counts.get, default=None),
            )

    @property
    def extraction_diff(self):
        counts_by_field = {}
        for default, strict in zip(
            self.tender_details, self.strict_details, strict=True
        ):
            for name in DETAIL_FIELDS:
                old, new = default[name], strict[name]
                initial_counts = Row(
                    source=default.source,
                    field_name=name,
                    n_pages=0,
                    n_same=0,
                    n_recovered=0,
                    n_lost=0,
                    n_changed=0,
                )
                counts = counts_by_field.setdefault(
                    (default.source, name), initial_counts
                )
                counts["n_pages"] += 1
                counts[
                    first_true(
                        "n_changed",
                        n_same=old == new,
                        n_recovered=not old,
                        n_lost=not new,
                    )
                ] += 1
        return counts_by_field.values()

    @property
    def directory_changes(self):
        for (source,), orgs in group_by(self.org_directory, "source").items():
            runs = [
                (run, {o.org_name: o.org_pos for o in rows[::-1]})
                for (run,), rows in group_by(orgs, "run_id").items()
            ]
            for (previous_run, old), (run_id, new) in pairwise(runs):
                for name in {name for name, _ in old.items() ^ new.items()}:
                    yield Row(
                        source=source,
                        run_id=run_id,
                        org_name=name,
                        previous_run=previous_run,
                    )(
                        old_pos=old.get(name),
                        new_pos=new.get(name),
                        change_kind=first_true(
                            "moved", added=name not in old, removed=name not in new
                        ),
                    )

    @property
    def listing_lifetimes(self):
        latest_runs = {org.source: org.run_id for org in self.org_directory}
        final_pages = (
            page
            for page in self.reachable_pages
            if not page.has_next and self.listings[page.pick(ORG_KEY)]
        )
        complete_listings = index_by(final_pages, "source run_id org_name")
        for (source, tender_id), rows in group_by(
            self.listing_rows, "source tender_id"
        ).items():
            latest_row = max(rows, key=lambda row: row.run_id)
            is_delisted = (
                source,
                latest_runs[source],
                latest_row.org_name,
            ) in complete_listings
            status = first_true(
                "unknown",
                listed=latest_row.run_id == latest_runs[source],
                delisted=is_delisted,
            )
            if tender_id:
                yield latest_row(
                    first_run=rows[0].run_id,
                    last_run=latest_row.run_id,
                    n_runs=len(index_by(rows, "run_id")),
                    status=status,
                )

    @cached_property
    def snapshots(self):
        pages_with_id = sort_by(
            (page for page in self.strict_details if page.tender_id),
            "run_id capture_id",
        )
        return group_by(
            index_by(pages_with_id, "source tender_id run_id").values(),
            "source tender_id",
        ).values()

    @property
    def tender_changes(self):
        return [
            new(
                field_name=name,
                previous_run=old.run_id,
                old_value=old[name],
                new_value=new[name],
            )
            for pages in self.snapshots
            for name in CONTENT_FIELDS
            for old, new in pairwise(page for page in pages if page[name])
            if old[name] != new[name]
        ]

    @property
    def tender_history(self):
        for pages in self.snapshots:
            states = pages[:1]
            for page in pages[1:]:
                states.append(
                    page(
                        **{
                            name: page[name] or states[-1][name]
                            for name in TRACKED_FIELDS.split()
                        }
                    )
                )
            versions = [
                list(group)
                for _, group in groupby(
                    states, key=lambda state: state.pick(TRACKED_FIELDS)
                )
            ]
            end_runs = [version[0].run_id for version in versions[1:]] + [None]
            for version_no, (version, end_run) in enumerate(
                zip(versions, end_runs, strict=True), 1
            ):
                yield version[0](
                    version_no=version_no,
                    from_run=version[0].run_id,
                    to_run=end_run,
                    n_runs=len(version),
                )

    @property
    def store_upsert(self):
        merged = {
            key: row(action="kept")
            for key, row in index_by(
                self.store_dedup, "source_website tender_id"
            ).items()
        }
        for *_, page in self.snapshots:
            key = page.pick("source tender_id")
            updates = {name: page[name] for name in DETAIL_FIELDS if page[name]} | {
                "fetch_date": plain.stamp(page.run_ts)
            }
            if key not in merged:
                merged[key] = plain.make_record(
                    action="inserted", source_website=page.source, **updates
                )
            elif any(
                page[name] not in ("", merged[key][name]) for name in CONTENT_FIELDS
            ):
                merged[key].update(updates, action="updated")
            else:
                merged[key].update(action="unchanged")
        return merged.values()

    @property
    def sheet_import(self):
        records = []
        for header_row, *rows in group_by(
            sort_by(
                (r for r in self.table("sheet_rows") if r.row_no > 0), "sheet_id row_no"
            ),
            "sheet_id",
        ).values():
            header = [
                strip(cell).lower()
                for cell in (header_row.row_no == 1 and header_row.cells) or []
            ]
            for row in rows:
                by_header = dict(
                    reversed(
                        list(
                            zip(
                                header,
                                [*(row.cells or []), *[""] * len(header)],
                                strict=False,
                            )
                        )
                    )
                )
                values = Row(
                    {
                        f.field_name: by_header.get(f.header_text.lower()) or ""
                        for f in self.table("record_fields")
                    }
                )
                portal = strip(values.source_website) or strip(row.source)
                records.append(
                    row(**values)(
                        source_website=portal, tender_id=strip(values.tender_id)
                    )
                )
        return filter_new_records(
            (
                row
                for row in records
                if row.source_website and row.tender_id.lower() != "tender id"
            ),
            self.known,
        )

    @property
    def stream_portal_health(self):
        captures = (
            c(hour_start=c.fetched_at.replace(minute=0, second=0, microsecond=0))
            for c in self.challenge_pages
        )
        for group in group_by(captures, "source hour_start").values():
            n_failed = sum(not strip(c.html) for c in group)
            n_challenged = sum(c.is_challenge for c in group)
            trouble_rate = (n_failed + n_challenged) / len(group)
            yield group[0](
                n_loads=len(group),
                n_failed=n_failed,
                n_challenged=n_challenged,
                trouble_rate=trouble_rate,
            )

    @property
    def stream_detail_matches(self):
        details_by_key = group_by(
            self.pages("detail", self.usable), "source run_id url"
        )
        for listing in self.pages("listing", self.usable):
            for url in {row.detail_url for row in self.rows_on(listing)} - {None}:
                delays = (
                    (detail, detail.fetched_at - listing.fetched_at)
                    for detail in details_by_key[listing.source, listing.run_id, url]
                )
                within_window = (
                    detail
                    for detail, delay in delays
                    if timedelta(0) <= delay <= timedelta(hours=1)
                )
                match = next(within_window, Row(capture_id=None, fetched_at=None))
                yield listing(
                    detail_url=url,
                    listed_at=listing.fetched_at,
                    detail_capture_id=match.capture_id,
                    detail_at=match.fetched_at,
                )

    @property
    def stream_deadline_changes(self):
        pages = (
            self.detail_record(page, strict=True)
            for page in self.pages("detail", self.usable)
        )
        pages_with_deadline = (
            p(deadline=time)
            for p in pages
            if p.tender_id
            and (time := plain.parse_portal_time(p.bid_submission_end_date))
        )
        for history in group_by(pages_with_deadline, "source tender_id").values():
            if changes := [
                new(later=new.deadline > old.deadline)
                for old, new in pairwise(history)
                if old.deadline != new.deadline
            ]:
                n_extended = sum(change.later for change in changes)
                yield history[0](
                    first_deadline=history[0].deadline,
                    latest_deadline=history[-1].deadline,
                    n_extended=n_extended,
                )(
                    n_advanced=len(changes) - n_extended,
                    last_moved_at=changes[-1].fetched_at,
                )

    @property
    def resolve_links(self):
        for page in self.current_pages:
            hrefs = [
                anchor.attrs["href"]
                for anchor in self.tree(page.capture_id).below("a")
                if "href" in anchor.attrs
            ]
            yield from (
                page(
                    link_pos=pos, href=href, url=plain.resolve_url(page.base_url, href)
                )
                for pos, href in enumerate(hrefs)
            )

    @property
    def challenge_page_flag(self):
        flagged = (page for page in self.challenge_pages if page.is_challenge)
        matches = (
            page(indicator=phrase)
            for page in flagged
            for phrase in page.indicators.split(",")
        )
        return [
            group[0](n_loads=len(group))
            for group in group_by(matches, "source run_id indicator").values()
        ]

    @property
    def cell_text(self):
        return [
            cell
            for cell in self.html_cells
            if not cell.tight_text == cell.spaced_text == cell.clean_text
        ]

    @property
    def custom_template(self):
        return [page for model in self.custom_models for page in model.tender_details]

    @property
    def conform_record(self):
        return [
            row(**{name: row[name] or "" for name in FIELDS})
            for row in self.table("tenders")
        ]

    @property
    def first_orgs(self):
        return [org for org in self.org_directory if org.org_pos < 5]

    @property
    def org_listing_join(self):
        for org in self.org_directory:
            pages = self.pages_of_org[org.pick(ORG_KEY)]
            yield org(
                last_page=len(pages) or None,
                read_to_end=not pages[-1].has_next if pages else None,
            )

    @property
    def detail_links(self):
        return [row for row in self.listing_rows if row.detail_url]

    @property
    def mark_known(self):
        return [row(is_known=self.is_known(row)) for row in self.listing_rows]

    @property
    def take_until_known(self):
        return self.until_known(self.org_directory, self.known)

    @property
    def tender_id_fallback(self):
        return self.enriched_tenders

    @property
    def first_tenders_per_org(self):
        return [
            row
            for rows in group_by(self.enriched_tenders, ORG_KEY).values()
            for row in rows[:10]
        ]

    @property
    def drop_blank_ids(self):
        return [row for row in self.enriched_tenders if row.tender_id]

    @property
    def dedup_tenders(self):
        return self.new_tenders

    @property
    def resolve_captions(self):
        return [
            pairs[0](n_pairs=len(pairs))
            for pairs in group_by(self.caption_pairs, "caption").values()
        ]

    @property
    def resolve_section_keys(self):
        return [
            pairs[0](n_pairs=len(pairs))
            for pairs in group_by(self.section_pairs, "section_label caption").values()
        ]

    @property
    def pivot_fields(self):
        write_counts = Counter(
            pair.pick("capture_id field_name")
            for pair in self.caption_pairs + self.section_pairs
        )
        return [
            page(field_name=name, n_writes=n_writes, value=page[name])
            for page in self.tender_details
            for name in DETAIL_FIELDS
            if (n_writes := write_counts[page.capture_id, name]) > 1
        ]

    @property
    def tender_append(self):
        return self.store_dedup

    @property
    def store_schema_check(self):
        for position, name in enumerate(FIELDS, 1):
            n_null = sum(row[name] is None for row in self.table("tenders"))
            yield Row(
                field_name=name,
                expected_pos=position,
                found_pos=position,
                found_type="string",
                n_null=n_null,
                status="ok",
            )

    @property
    def clean_text(self):
        values = (
            Row(row_id=row.row_id, field_name=name, stored=row[name])
            for row in self.table("tenders")
            for name in FIELDS
        )
        return [
            value(cleaned=text)
            for value in values
            if value.stored and (text := plain.clean(value.stored)) != value.stored
        ]

    @property
    def clean_amounts(self):
        return [
            row(field_name=name, stored=(text := row[name]))(
                default_amount=text and plain.digits_and_dots(text),
                strict_amount=text and plain.first_number(text),
            )
            for row in self.table("tenders")
            for name in AMOUNT_FIELDS
        ]

    @property
    def extract_tender_ids(self):
        return [
            row(listed_as=plain.extract_last_id(row.tender_id))
            for row in self.table("tenders")
        ]
