"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, and much of it is intentionally malformed.
"""

import json
from random import Random

from bidloom.schema import FIELDS, HEADERS, PORTAL_DATE_FIELDS
from tests.support.build import BASE_URL, SiteBuilder, html_row, table

PORTALS = ("P", "Q / R's & Co", "Narrow", "Off", "Stranger")
IDS = [
    f"2026_A_{number}_{version}" for number in range(22) for version in (1, 9, 10)
] + ["२०२६_A_५_1"]
NAMES = (
    "Roads",
    "Dept <b>of</b> Roads",
    "Water&nbsp;",
    "Power",
    "Ports",
    "",
    "Zoo 🦓",
    "Canals",
)
DATES = (
    *(
        f"{day:02d}-May-2026 {time}"
        for day in (1, 20, 21, 27)
        for time in ("12:00 PM", "12:01 AM", "03:30 PM")
    ),
    *(
        "08-Mar-2026 02:30 AM",
        "30-APR-2026 11:59 pm Next Caption",
        "\xa025-dec-2025 01:00 AM",
        "29-Feb-2024 01:00 AM",
    ),
    *(
        "29-Feb-2026 01:00 AM",
        "01-May-2026 00:30 AM",
        "1-May-2026 01:30 AM",
        "01-Mai-2026 01:30 AM",
        "NA",
        "",
    ),
)
AMOUNTS = (
    "1,000",
    "Rs. 1,000",
    "12,34,567.50",
    "0.00",
    ".1180",
    "1.2.3",
    "125.505",
    "१२३",
    "NA",
    "",
    " 77 ",
    "9" * 16 + ".99",
)
CAPTIONS = {
    "Tender Fee in ₹": AMOUNTS,
    "Tender Fee Exemption Allowed": ("No", "Yes"),
    "Tender\xa0Value :": AMOUNTS,
    "Title": ("Road", "Road  repair::", "a : :", "<b>Bridge</b><!-- old -->works", ""),
    "Bid Submission End Date": DATES,
    "Bid Opening Date": DATES,
    "Address": ("Hall&nbsp;2",),
    "Payment Mode": ("Online", "Draft", ""),
    "PAYMENT  MODE": ("Online", "É"),
    "Tender Detail URL": ("elsewhere", ""),
    "": ("stray",),
}
WORDS = """repair road bridge east west ward lot phase canal tank
    roof wall gate pipe pump line main drain yard shed""".split()


def build_edge_case_site(seed):
    site, rng = SiteBuilder(), Random(seed)
    _add_catalogue(site)
    for source in PORTALS:
        for run_id in rng.sample(range(1, 5), 3):
            _crawl(site, rng, {"source": source, "run_id": run_id})
        for _ in range(2):
            checkpoint_index = rng.choice(
                [None, "", " 2 ", "-1", "3", "2.0", "99", "1"]
            )
            site.saved(
                checkpoint_index,
                source,
                last_org_name=rng.choice([None, "Roads"]),
                last_run=rng.choice([None, "then"]),
            )
    site.capture("directory", "", "<p>Security\n<b>check</b></p>", source="Blocked")
    _inject_capture_faults(site, rng)
    _add_stored_records(site, rng)
    _add_sheets(site, rng)
    _add_feeds(site, rng)
    return site


def _add_catalogue(site):
    site.portal(PORTALS[1], enabled=None)
    site.portal("Off", enabled=False)
    for source, template in {
        "Narrow": "narrow",
        "Never": "standard",
        "Blocked": "standard",
        "Feed": "feed",
        "Lost": "?",
    }.items():
        site.portal(source, template)
    layouts = site.tables["page_layouts"]
    layouts.append(
        layouts[0]
        | {
            "template": "narrow",
            "row_marker": "FORMAL_",
            "listing_cells": 5,
            "next_word": "Nex",
        }
    )
    for table_name in ("caption_rules", "section_rules"):
        site.tables[table_name] += [
            rule | {"template": "narrow", "priority": -rule["priority"]}
            for rule in site.tables[table_name][::2]
        ]


def _random_link(rng, query):
    prefix = rng.choice(
        [
            "",
            "app",
            "/buy/app",
            "../buy/./app",
            BASE_URL,
            BASE_URL.removeprefix("https:"),
        ]
    )
    return f"{prefix}?{query}".replace("&", rng.choice(["&", "&amp;"]))


def _render_page(rng, body):
    if rng.random() < 0.3:
        body = body.replace("</td>", "").replace("</tr>", "").replace("<td", "<TD")
    if rng.random() < 0.15:
        body = table(html_row(body), classes="frame")
    return f"<html><head><title>robots</title><script>verify('<td>')</script></head><body>{body}</body></html>"


def _crawl(site, rng, run_fields):
    def random_marker():
        return rng.choice(["informal", "INFORMAL_1", "informal_2", "informal_3", None])

    for page_no, link in ((1, "?b"), (1, "?a"), (5000, "?a")):
        rows = []
        for _ in range(rng.randrange(5)):
            count = rng.choice(["2", "3", "1,204", "2 <sup>*</sup>", ""])
            anchor = f'<a name="x"></a><a href="{_random_link(rng, f"org={rng.randrange(8)}")}">{count}</a>'
            rows.append(
                html_row(
                    "1",
                    rng.choice(NAMES),
                    anchor if rng.random() < 0.9 else count,
                    marker=random_marker(),
                )
            )
        site.capture(
            "directory",
            link,
            _render_page(rng, table(html_row("No", "Name", "Count"), *rows)),
            page_no=page_no,
            **run_fields,
        )

    for org in range(8):
        for page_no in (n for n in range(1, 4) if rng.random() < 0.85):
            rows = []
            for _ in range(rng.randrange(8)):
                id_index = rng.randrange(len(IDS))
                href = _random_link(
                    rng,
                    f"service={rng.choice(['direct'] * 9 + ['Direct'])}&sp={id_index}",
                )
                label = rng.choice(
                    ["Work"] * 30
                    + ["Annexe next door", "<i>next</i>", f"After {IDS[0]}"]
                )
                title = f'<a href="{href}">{label}</a>\n [{rng.choice([IDS[id_index]] * 9 + [IDS[id_index].lower()])}]'
                cells = ["1", rng.choice(DATES), rng.choice(DATES), "", title, "chain"]
                rows.append(
                    html_row(
                        *cells[: rng.choice([6] * 9 + [5, 1])], marker=random_marker()
                    )
                )
            enabled_next_links = ["<a>Next</a>", "<a><img src=x> NEXT &gt;</a>"] * 3
            pagination = rng.choice(
                [
                    *enabled_next_links,
                    "",
                    "<a disabled>Next</a>",
                    '<a class="is-disabled">Next</a>',
                    "<a><b>Next</b></a>",
                ]
            )
            html = _render_page(rng, table(*rows) + pagination)
            site.capture(
                "listing",
                f"?org={org}",
                html,
                page_no=page_no,
                seconds=600 * rng.randrange(8),
                **run_fields,
            )

    for id_index in (id_index for id_index in range(len(IDS)) if rng.random() < 0.85):
        seconds = 600 * rng.randrange(14) + rng.choice([0, 0, 1e-6])
        site.capture(
            "detail",
            f"?service=direct&sp={id_index}",
            _random_detail_page(rng, IDS[id_index]),
            seconds=seconds,
            **run_fields,
        )


def _random_detail_page(rng, displayed_id):
    def render_cells(caption, value):
        caption_class = rng.choice(
            ["td_caption"] * 6 + ["x\ttd_caption", "td_caption td_field", "td_captions"]
        )
        value_class = rng.choice(["td_field"] * 6 + ["td_field td_caption", "other"])
        return f'<td class="{caption_class}">{caption}</td><td class="{value_class}">{value}</td>'

    def generate_rows():
        for _ in range(rng.randrange(5)):
            captions = rng.choices(list(CAPTIONS), k=rng.choice([1, 1, 2]))
            yield "<tr>" + "".join(
                render_cells(caption, rng.choice(CAPTIONS[caption]))
                for caption in captions
            ) + "</tr>"

    displayed_id = rng.choice(
        [displayed_id] * 8 + ["", displayed_id.lower(), rng.choice(IDS)]
    )
    nested_rows = (
        [html_row(table(*generate_rows(), classes="tablebg"))]
        if rng.random() < 0.2
        else []
    )
    parts = [
        rng.choice(
            [""] * 6
            + ["<!-- Critical Dates -->", "<p>Work Item Details of Robotics</p>"]
        ),
        table(
            f"<tr>{render_cells('Tender ID', displayed_id)}</tr>",
            *generate_rows(),
            *nested_rows,
            classes="wide tablebg",
        ),
        *(
            table(html_row(label), *generate_rows())
            for label in (
                "Work Item Details",
                "<!--Critical Dates-->",
                "Tender Inviting Authority",
            )
        ),
    ]
    return _render_page(rng, "".join(parts))


def _inject_capture_faults(site, rng):
    captures = site.tables["captures"]
    for original in rng.sample(captures, len(captures) // 5):
        fault = rng.choice(
            [
                {"html": rng.choice([None, "", "\xa0\n"])},
                {"html": "<p>I am not a <b>robot</b>: reCAPTCHA</p>"},
                {"html": _random_detail_page(rng, rng.choice(IDS))},
                {"page_kind": "Detail"},
                {"page_no": rng.choice([0, 2])},
                {"capture_id": original["capture_id"]},
            ]
        )
        faulty_capture = site.capture("", "", None)
        faulty_capture.update(
            original | {"capture_id": faulty_capture["capture_id"]} | fault
        )
    rng.shuffle(captures)


def _random_stored_values(rng):
    referenced_ids = rng.sample(
        IDS[:6] + [f"2025_OLD_{number}_1" for number in range(40)], 3
    )
    return {
        **{name: rng.choice([*DATES, None]) for name in PORTAL_DATE_FIELDS},
        **{
            name: rng.choice([*AMOUNTS, None])
            for name in ("tender_fee_rs", "emd_amount_rs", "tender_value_rs")
        },
        "fetch_date": rng.choice(
            [
                "2026-05-20 06:30 UTC",
                " 2026-03-08 02:30 UTC",
                "2026-02-30 01:00 UTC",
                "2026-05-20 06:30",
                None,
            ]
        ),
        "organisation": rng.choice(
            [
                "Dept of Roads",
                "DEPT of Roads.",
                " Dept of Roads",
                "जल बोर्ड",
                "…",
                "",
                None,
            ]
        ),
        "organization_chain": rng.choice(
            ["A||B||C", " A || ||B", "A|||B", "||", "A", "", None]
        ),
        "tender_count": rng.choice(["1,204 x", "12\tx", "1234567890", "007", None]),
        "tender_reference_number": rng.choice(["R/1", "r/1\xa0", "NA", None]),
        "title": rng.choice(
            [
                " ".join(
                    rng.sample(WORDS[: rng.choice([6, 11, 20])], 5)
                    + WORDS[: rng.choice([0, 9, 16])]
                ),
                "Road",
                " ROAD",
                "na",
                None,
            ]
        ),
        "work_description": f'Retender of {", ".join(referenced_ids)}',
        "product_category": rng.choice(["Roads", "Roads ", "Water", "NA", "", None]),
        "authority_name": rng.choice(
            ["Chief  Engineer", "chief engineer ", "Clerk", "NA", None]
        ),
        "authority_address": rng.choice(
            [
                'a,"b"',
                "x\r\ny\rz\n",
                "back\\",
                '\\"',
                "#1",
                " pad ",
                "\N{ZERO WIDTH NO-BREAK SPACE}é",
                '""',
                "nul\0l",
            ]
        ),
    }


def _add_stored_records(site, rng):
    for _ in range(220):
        source = rng.choice([*PORTALS[:3] * 3, " P\xa0", "p", "Stranger", " ", None])
        old_id = (
            f"2025_OLD_{rng.randrange(40)}_{rng.choice([1, 1, 1, '01', 9, 10, 10**9])}"
        )
        stored_id = rng.choice(
            [old_id] * 6
            + [rng.choice(IDS), f" {rng.choice(IDS)} ", "2025_OLD_1", "", None]
        )
        site.stored(stored_id, source, **_random_stored_values(rng))
    site.stored("B/1", "Feed")


def _add_sheets(site, rng):
    headers = list(HEADERS.values())
    header_variants = [
        headers,
        headers[::-1],
        headers[2:],
        [*headers, "Tender ID", None],
        [" TENDER id", "Title", "title"],
        ["x"],
        [],
        None,
    ]
    for sheet_id, header in enumerate([*header_variants, headers]):
        for row_no in range(
            1 + (sheet_id == len(header_variants)), rng.randrange(2, 12)
        ):
            values = dict.fromkeys(FIELDS) | _random_stored_values(rng)
            values["source_website"] = rng.choice(["P", " P", "", None])
            values["tender_id"] = rng.choice(
                [rng.choice(IDS), f" S{row_no} ", " ", "tender ID"]
            )
            values_by_header = {
                HEADERS[name].lower(): value for name, value in values.items()
            }
            cells = [
                values_by_header.pop((name or "").strip().lower(), "extra")
                for name in header or []
            ]
            cells = (
                header
                if row_no == 1
                else rng.choice([cells] * 5 + [cells[:8], [*cells, "more"], [], None])
            )
            site.tables["sheet_rows"].append(
                {
                    "sheet_id": sheet_id,
                    "row_no": row_no,
                    "source": rng.choice(["P ", None]),
                    "cells": cells,
                }
            )


def _add_feeds(site, rng):
    def random_json_value(*choices):
        return rng.choice([*choices * 3, None, 7, {"a": "b"}, ["c"], True])

    for run_id in (2, 1, 1, 3):
        bids = [
            {
                "bid_no": random_json_value(f"B/{rng.randrange(25)}", " B/2 :", " "),
                "title": random_json_value("Pumps\xa0 and pipes:", "\U0001f6a7"),
                "buyer": random_json_value(
                    {
                        "name": random_json_value("Water", ""),
                        "offices": random_json_value(
                            ["North ", "", None, 3, "Yard:"], "North"
                        ),
                    }
                ),
                "value": random_json_value(*AMOUNTS),
                "closes": random_json_value(*DATES),
                "link": random_json_value("/bids/1", "../2?x=./y", ""),
                "Category": "in the wrong case",
            }
            for _ in range(12)
        ]
        site.response(
            json.dumps({"page": 1, "bids": [*bids, None, 5, "text", []]}),
            "Feed",
            run_id,
        )
    valid_payload = '{"bids": [{"bid_no": "B/unreadable"}]}'
    for payload in (
        None,
        "",
        "<p>Busy</p>",
        '{"error": 1}',
        '{"bids": {}}',
        valid_payload[:-1],
        valid_payload + " x",
        f"[{valid_payload}]",
    ):
        site.response(payload, "Feed")
    site.response(valid_payload, "Stranger")
    site.tables["feed_pages"] += site.tables["feed_pages"][::3]
