"""Tests for HTML outline parsing on synthetic markup, much of it intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidloom.functions import markup
from tests.support import dom

PIECES = (
    *(
        "<table>",
        "</table>",
        "<tr>",
        "</tr>",
        "<TD>",
        "</td>",
        "<td>x</td>",
        "<th>",
        "</th>",
        "<tbody>",
        "</tbody>",
    ),
    *("<thead>", "</thead>", "<b>", "</b>", "<br>", "</font>"),
    *(
        "<a href='>'>",
        "</a>",
        "<!-- <td> -->",
        "<script>'<tr>'</script>",
        "one",
        "&lt;two",
        " ",
    ),
)


def parse_cell_text_nodes(html):
    [(nodes, _, cells, rows, _)] = markup.outlines([html])
    cell_texts = [
        [text for text, _, _ in nodes[start : start + count] if text]
        for _, start, count, _, _ in cells
    ]
    return [cell_texts[start : start + count] for _, start, count in rows]


def parse_cell_texts(html):
    return [["".join(cell) for cell in row] for row in parse_cell_text_nodes(html)]


def anchors(html):
    return next(markup.outlines([html]))[1]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<TABLE><TR><TD>a<TD>b<TR><TD>c", [["a", "b"], ["c"]]),
        ("<table><td>a<th>h<td>b</table>after", [["a", "b"]]),
        (
            "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>",
            [["abc", "b", "d"], ["b"]],
        ),
        ("<table><tr><td>a</td><table><tr><td>b", [["a"], ["b"]]),
        ("<table><tr><td>a</th>b</td>", [["ab"]]),
        (
            "<table><tr><td>a<script>x = '</td><td>'</script><style>td{}</style><!-- <td> -->b",
            [["ab"]],
        ),
        ("<table><tr><td>1 < 2 &amp;&nbsp;&#8377;&bogus;", [["1 < 2 &\xa0₹&bogus;"]]),
        ('<table><tr><td title="a>b">c</td><td class="cut o', [["c"]]),
        ("<table><tr><td>a<!-- never closed <td>b", [["a"]]),
        ("<tr><td>no table</td></tr>", []),
        (None, []),
    ],
)
def test_cell_nesting_matches_browser_parsing(html, expected):
    assert parse_cell_texts(html) == expected


def test_attribute_parsing_preserves_query_strings_and_keeps_first_duplicate():
    html = (
        "<A HREF=?a=1&copy=2&notice=3&amp;b=&#52; href=\"second\" Class='x y' DISABLED>"
    )
    assert anchors(html) == [("?a=1&copy=2&notice=3&b=4", "x y", True, None)]


def test_anchor_label_is_first_direct_text_node():
    html = "<a><b>x</b>one<br>two</a> <a><span>inner</span></a>outside <a><img src=x>three</a> <a>four<!-- -->five"
    assert [label for *_, label in anchors(html)] == ["one", None, "three", "four"]


def test_body_text_excludes_non_visible_content():
    html = "<title>robot</title><meta name=robots><body>Enter<b>the</b>&nbsp;code<script>captcha</script><!--verify-->"
    assert next(markup.body_texts([html]))[0].split() == ["Enter", "the", "code"]


def test_tags_ignored_by_browsers_do_not_split_words_in_body_text():
    html = "<body>cap</font>t<td>cha <font>ro</font>bot"
    assert next(markup.body_texts([html]))[0].split() == ["captcha", "ro", "bot"]


@pytest.mark.parametrize(
    ("html", "is_read"),
    [
        ("CAP</i>tch&#97;", True),
        ("not<p>a\n robot", True),
        ("<TEXTAREA><captcha>", True),
        ("x<a id=captcha>", False),
    ],
)
def test_phrase_prefilter_skips_only_pages_that_cannot_match(html, is_read):
    [(text,)] = markup.body_texts([html], ["captcha", "not a robot"])
    assert text == (next(markup.body_texts([html]))[0] if is_read else "")


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<head><noscript>Please verify JavaScript is on</noscript></head>shown",
            "shown",
        ),
        (
            "<!DOCTYPE html>\n<html><HEAD><meta a='>'><template><p>captcha</p></template><body>shown",
            "shown",
        ),
        ("<head><title>t</title></head><noscript>shown</noscript>", "shown"),
        ("<head><link><p>shown</p></head>", "shown"),
        ("<header>shown</header>", "shown"),
    ],
)
def test_body_text_excludes_head(html, expected):
    assert next(markup.body_texts([html]))[0].strip() == expected


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ("Public </font>Works", ["Public Works"]),
        ("<font>Public </font>Works", ["Public ", "Works"]),
        ("Public </th></body>Works</p>again", ["Public Works", "again"]),
        ("&am</i>p;", ["&amp;"]),
    ],
)
def test_tags_split_text_nodes_unless_ignored_by_browsers(content, expected):
    assert parse_cell_text_nodes(f"<font><table><td>{content}") == [[expected]]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(PIECES), max_size=30))
def test_outline_matches_reference_dom(fragments):
    html = "<table>" + "".join(fragments)
    tree = dom.parse(html)
    assert parse_cell_text_nodes(html) == [
        [cell.texts() for cell in row.below("td")] for row in tree.below("tr")
    ]
    direct_texts = (
        [child.data for child in anchor.children if child.tag == "#text"]
        for anchor in tree.below("a")
    )
    assert [label for *_, label in anchors(html)] == [
        texts[0] if texts else None for texts in direct_texts
    ]


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<a b='",
        "<td ",
        "<td>",
        "<!--",
        "<script>",
        "<table><td>",
        "<a><b>",
        "<b>",
        "9",
        "&",
    ]
    + ["<b>x</i>", "x</i>"],
)
def test_pathological_html_parses_in_linear_time(piece):
    html = "<table><td><a>&#" + piece * 100_000
    start_time = time.process_time()
    assert next(markup.outlines([html])) and next(markup.body_texts([html]))
    assert time.process_time() - start_time < 10
