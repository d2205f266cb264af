"""Tests for the extraction rules, each using a minimal set of pages."""

import time
from random import Random

import pytest

from bidloom.operators.pages import flag_challenges
from bidloom.plans import extraction, reports
from bidloom.schema import DETAIL_FIELDS
from bidloom.standard import build_settings_rows
from tests.support.build import (
    BASE_URL,
    caption_table,
    listing_row,
    caption_value_cells,
    html_row,
    table,
    tender_id,
)
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.model import Model

FEE_PAIR = ("Tender Fee in ₹", "1,180")
DATES_TABLE = table(
    html_row("Critical Dates"),
    f"<tr>{caption_value_cells('Published Date', 'then')}{caption_value_cells('Bid Opening Date', 'later')}</tr>",
)

# Each case is (page HTML, expected fields in default mode, expected fields in strict mode).
DETAIL_CASES = [
    (
        caption_table(("Organisation Chain :", "A&nbsp; B")),
        {"organization_chain": "A B"},
        {"organization_chain": "A B"},
    ),
    (
        caption_table(FEE_PAIR, ("Tender Fee Exemption Allowed", "No")),
        {},
        {"tender_fee_rs": "1180", "tender_fee_exemption_allowed": "No"},
    ),
    (
        caption_table(("", "x"), ("Address", "Hall")),
        {"organization_chain": "x", "pre_bid_meeting_address": "Hall"},
        {},
    ),
    (
        caption_table(("Tender Type", "Open"), ("Tender Type", "")),
        {},
        {"tender_type": "Open"},
    ),
    (
        caption_table(("EMD Amount", "Rs. 1,000")),
        {"emd_amount_rs": ".1000"},
        {"emd_amount_rs": "1000"},
    ),
    (
        DATES_TABLE,
        {"published_date": "then Bid Opening Date later"},
        {"published_date": "then"},
    ),
    ("<!-- Critical Dates -->" + DATES_TABLE, {}, {}),
    (
        table(
            html_row("Tender Inviting Authority"),
            html_row("Address", "Block A", "Town"),
        ),
        {"authority_address": "Block A Town"},
        {"authority_address": "Block A Town"},
    ),
]


def test_extracts_detail_fields_in_default_and_strict_modes(spark, site, tmp_path):
    for i, (html, *_) in enumerate(DETAIL_CASES):
        site.capture("detail", f"?{i}", html)
    data_dir = site.write(tmp_path)
    for expected_index, query in enumerate(
        [extraction.tender_details, extraction.strict_details], 1
    ):
        records = query(spark, data_dir).orderBy("capture_id").collect()
        populated = [
            {name: record[name] for name in DETAIL_FIELDS[:-1] if record[name] != ""}
            for record in records
        ]
        assert populated == [case[expected_index] for case in DETAIL_CASES]
        assert all(record.tender_detail_url == record.url for record in records)


def test_directory_includes_unmarked_rows_only_when_fewer_than_three_are_marked(
    spark, site, tmp_path
):
    def build_org_row(name, marker):
        return html_row("1", name, f'<a href="../x?{name}">4</a>', marker=marker)

    rows = [
        build_org_row("Roads", "informal"),
        build_org_row("Power", "Informal_0"),
        build_org_row("Ports", None),
    ]
    site.capture("directory", "", table(*rows), run_id=1)
    site.capture(
        "directory",
        "",
        table(html_row("1", "Unlinked", "0", marker="informal_1"), *rows),
        run_id=2,
    )
    orgs_df = extraction.org_directory(spark, site.write(tmp_path))
    expected = [
        (1, 0, "Roads"),
        (1, 1, "Power"),
        (1, 2, "Ports"),
        (2, 0, "Roads"),
        (2, 1, "Power"),
    ]
    assert collect_sorted_values(
        orgs_df, "run_id", "org_pos", "org_name", "org_url"
    ) == [(*org, f"https://portal.example/x?{org[2]}") for org in expected]


def test_listing_stops_at_known_tender_missing_next_link_or_page_gap(
    spark, site, tmp_path
):
    site.stored(f" {tender_id('KNOWN')}\xa0")
    site.stored(tender_id("A"), source="Another portal")
    site.directory("Cut", "Unlinked", "Dead", "Gap")
    site.listing("Cut", ["A", listing_row("B", href="?service=page")], more=True)
    site.listing("Cut", ["C", "KNOWN", "HIDDEN"], page_no=2)
    site.listing("Unlinked", ["D", listing_row("KNOWN", href="#"), "HIDDEN"])
    site.listing("Dead", ["E"])
    site.listing("Dead", ["HIDDEN"], page_no=2)
    site.listing("Gap", ["F"], more=True)
    site.listing("Gap", ["HIDDEN"], page_no=3)
    stubs_df = extraction.listing_stubs(spark, site.write(tmp_path))
    assert collect_sorted_values(stubs_df, "tender_id", "detail_url") == [
        (tender_id(name), f"{BASE_URL}?service=direct&sp={name}") for name in "ACDEF"
    ]


def test_listing_order_is_preserved_across_blocks(spark, site, tmp_path):
    site.stored(tender_id("T700"))
    site.directory("Long")
    for page_no in range(1, 801):
        published = "01-Jan-2026 01:00 PM" if page_no == 200 else "05-Jun-2026 03:30 PM"
        site.listing(
            "Long",
            [listing_row(f"T{page_no}", published=published)],
            more=True,
            page_no=page_no,
        )
    data_dir = site.write(tmp_path)
    assert set(
        collect_sorted_values(extraction.listing_stubs(spark, data_dir), "page_no")
    ) == set(range(1, 700))
    assert set(
        collect_sorted_values(reports.listing_order_check(spark, data_dir), "page_no")
    ) == set(range(201, 801))


def test_rows_after_cutoff_do_not_trigger_cutoff_in_next_organisation(
    spark, site, tmp_path
):
    site.crawl({f"Org{i}": [f"T{i}", f"T{i + 1}"] for i in range(7)})
    stubs_df = reports.sequential_stubs(spark, site.write(tmp_path))
    assert collect_sorted_values(stubs_df, "org_pos", "row_pos") == [
        (org_pos, row_pos) for org_pos in (0, 2, 4, 6) for row_pos in (0, 1)
    ]


def test_crawl_frontier_requests_only_new_pages(spark, site, tmp_path):
    site.stored(tender_id("KNOWN"))
    directory = site.directory("Roads")
    expected_pages = [
        site.listing("Roads", ["A"], more=True),
        site.listing("Roads", ["B", "KNOWN"], more=True, page_no=2),
        site.detail("A"),
        site.detail("B"),
    ]
    pending_pages = {(page["url"], page["page_no"]): page for page in expected_pages}
    site.tables["captures"] = fetched = [directory]
    while frontier := reports.crawl_frontier(
        spark, site.write(tmp_path / str(len(fetched)))
    ).collect():
        fetched += [pending_pages.pop((page.url, page.page_no)) for page in frontier]
    assert not pending_pages


@pytest.mark.parametrize(
    "query", [extraction.tender_details, extraction.strict_details]
)
def test_nested_caption_tables_match_reference_model_and_parse_within_time_limit(
    spark, site, tmp_path, query
):
    rng = Random(1)
    fragments = [
        "<table class=tablebg><tr>",
        "<table><tr>",
        "</table>",
        "<tr>",
        "<td>",
        "Title",
        "Location",
        "x",
        "7",
    ]
    fragments += [
        f"<td class='{classes}'>"
        for classes in ("td_caption", "td_field", "td_caption td_field")
    ] * 2
    for i in range(300):
        site.capture(
            "detail",
            f"?{i}",
            "".join(rng.choices([*fragments, "Work Item Details"], k=60)),
        )
    data_dir = site.write(tmp_path / "shallow")
    assert_same_rows(query(spark, data_dir), getattr(Model(data_dir), query.__name__))

    site.tables["captures"].clear()
    level_template = (
        "<table class=tablebg><tr><td class=td_caption>Title<td class=td_field>{}"
    )
    site.capture("detail", "?deep", "".join(map(level_template.format, range(400))))
    start_time = time.monotonic()
    assert collect_sorted_values(
        query(spark, site.write(tmp_path / "deep")), "title"
    ) == ["399"]
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(
    "level",
    ["<table><tr><td>Tender Value<td>none", "<table><tr><td>Tender Value<td>: "],
)
def test_strict_mode_parses_deeply_nested_empty_values_within_time_limit(
    spark, site, tmp_path, level
):
    section = (
        "<table><tr><td>Work Item Details<tr><td>Tender Value<td>Rs.<td>1,500<tr><td>"
    )
    site.capture("detail", "?deep", section + level * 800)
    start_time = time.monotonic()
    assert collect_sorted_values(
        extraction.strict_details(spark, site.write(tmp_path)), "tender_value_rs"
    ) == ["1500"]
    assert time.monotonic() - start_time < 30


def test_flag_challenges_handles_invalid_utf8(spark):
    captures_df = spark.range(1).selectExpr(
        "concat('<p>', string(unhex('FF')), 'captcha') AS html"
    )
    assert collect_sorted_values(flag_challenges(captures_df), "indicators") == [
        "captcha"
    ]


def test_built_in_settings_match_sample_tables(sample_dir):
    for name, rows in build_settings_rows().items():
        assert rows == [
            row
            for row in Model(sample_dir).table(name)
            if row.get("template", "standard") == "standard"
        ]
