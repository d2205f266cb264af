"""Tests for portals that use a custom parser for one page type. The page formats are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidloom.catalog import CustomParsers
from bidloom.functions import markup
from bidloom.functions.lenient import lenient_listing
from bidloom.plans import runs
from tests.support import dom
from tests.support.build import BASE_URL, html_row, table, tender_id
from tests.support.compare import collect_sorted_values


def render_listing(*names, more=False):
    rows = [
        {"tender_id": tender_id(name), "href": f"?service=direct&sp={name}"}
        for name in names
    ]
    return json.dumps(rows) + "\n<a>Next</a>" * more


def test_custom_listing_parser_supports_resume_pagination_cutoff_and_rejects(
    spark, site, tmp_path
):
    site.portal("Q")
    site.crawl({"Roads": ["A"]}, source="Q")
    site.saved("1")
    site.stored(tender_id("OLD"))
    site.directory("Done", "Roads", "Water")
    site.capture("listing", "?org=Done", render_listing("SKIPPED"))
    site.capture("listing", "?org=Roads", render_listing("A", "NOPAGE", more=True))
    site.capture(
        "listing", "?org=Roads", render_listing("B", "OLD", "HIDDEN"), page_no=2
    )
    site.capture("listing", "?org=Water", render_listing("LOST", more=True))
    site.capture("listing", "?org=Water", "cut off\n<a>Next</a>", page_no=2)
    site.capture("listing", "?org=Water", render_listing("OLD"), page_no=3)
    for name in ("SKIPPED", "A", "B", "HIDDEN", "LOST"):
        site.detail(name)

    parsers = {
        "P": CustomParsers(listing=lambda html: json.loads(html.splitlines()[0]))
    }
    job = runs.run(
        spark, site.write(tmp_path / "input"), tmp_path / "output", stages=parsers
    )
    expected_keys = [(source, tender_id(name)) for source, name in ("PA", "PB", "QA")]
    assert (
        collect_sorted_values(job.records(), "source_website", "tender_id")
        == expected_keys
    )
    assert collect_sorted_values(job.rejects(), "org_pos", "page_no", "reason") == [
        (1, 1, "no_detail"),
        (2, 2, "listing_error"),
    ]
    assert sorted(job.outcome().collect()) == [
        ("P", "done", 1, 0, 2, 3),
        ("Q", "done", 0, 0, 1, 1),
    ]


def test_directory_and_detail_parsers_can_be_overridden_independently(
    spark, site, tmp_path
):
    for source in "QR":
        site.portal(source)
    site.capture(
        "directory",
        "",
        json.dumps(
            [{"org_name": "No link"}, {"org_name": "Roads", "href": "?org=Roads"}]
        ),
    )
    site.listing("Roads", ["A"])
    site.detail("A", ("Title", "Standard"))
    site.directory("Water", source="Q")
    site.listing("Water", ["B", "C"], source="Q")
    site.capture(
        "detail", "?service=direct&sp=B", '{"title": 42, "location": null}', source="Q"
    )
    site.capture("detail", "?service=direct&sp=C", '{"no_such_field": "x"}', source="Q")
    site.crawl({"Ports": ["D"]}, source="R")

    parsers = {
        "P": CustomParsers(directory=json.loads),
        "Q": CustomParsers(detail=json.loads),
        "R": CustomParsers(directory=json.loads),
    }
    job = runs.run(
        spark, site.write(tmp_path / "input"), tmp_path / "output", stages=parsers
    )
    assert collect_sorted_values(
        job.records(), "organisation", "tender_id", "title", "tender_detail_url"
    ) == [
        ("Roads", tender_id("A"), "Standard", f"{BASE_URL}?service=direct&sp=A"),
        ("Water", tender_id("B"), "42", f"{BASE_URL}?service=direct&sp=B"),
    ]
    assert collect_sorted_values(job.rejects(), "source", "reason") == [
        ("Q", "detail_error"),
        ("R", "extractor_failed"),
    ]


def test_custom_parser_for_unknown_portal_raises(spark, site, tmp_path):
    with pytest.raises(ValueError, match="Misspelt"):
        runs.run(
            spark,
            site.write(tmp_path),
            tmp_path,
            stages={"Misspelt": CustomParsers(listing=lenient_listing)},
        )


def test_lenient_listing_skips_nested_cells_and_unrelated_links():
    title = '<a href="help">?</a> <a href="?SERVICE=Direct&amp;sp=1">Road</a> [2025_X_1_1] [2026_pWd_7_1]'
    html = table(
        html_row(table(html_row("inner", "cells")), "", "", "", title, ""),
        html_row(*"short"),
    )
    actual = [(tender["tender_id"], tender["href"]) for tender in lenient_listing(html)]
    assert actual == [("2026_pWd_7_1", "?SERVICE=Direct&sp=1")]


@given(
    st.lists(
        st.sampled_from(
            ["<table>", "</table>", "<tr>", "</tr>", "<td>", "<td>x</td>", "<th>"]
        ),
        max_size=40,
    )
)
def test_direct_cells_match_dom_children(fragments):
    html = "<table>" + "".join(fragments)
    tree = dom.parse(html)
    cells = tree.below("td")
    expected = [
        [cells.index(child) for child in row.children if child.tag == "td"]
        for row in tree.below("tr")
    ]
    assert markup.get_direct_cells(next(markup.outlines([html]))[3]) == expected
