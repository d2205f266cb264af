"""Tests for column functions on hand-picked synthetic values, some intentionally malformed."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidloom.functions import text, values
from bidloom.functions.arrays import nested_literal
from bidloom.functions.links import resolve_link
from tests.support import plain

CASES = {
    text.clean_text: {
        "  Tender\xa0ID : ": "Tender ID",
        "a\n\t b": "a b",
        "x:::": "x",
        ":": "",
        "a : :": "a :",
        "10:30": "10:30",
    },
    text.is_blank: {
        None: True,
        "": True,
        "\x1c\x85\N{IDEOGRAPHIC SPACE}": True,
        "\N{ZERO WIDTH SPACE}": False,
    },
    text.name_key: {
        "DEPT of Roads.": "deptofroads",
        "जल-बोर्ड २": "जलबोर्ड२",
        "& ²": "",
    },
    values.digits_and_dots: {
        "₹ 1,23,456.50": "123456.50",
        "NA": "",
        "Rs. 1,000": ".1000",
        "-5": "5",
        "१२,३": "१२३",
    },
    values.first_number: {
        "Rs. 1,000": "1000",
        "1.5 Lakh": "1.5",
        "1.2.3": "1.2",
        "7.": "7",
        "१२": "",
    },
    values.last_tender_id: {
        "[Road] [2025_OLD_1_1][2026_PWD_42_2]": "2026_PWD_42_2",
        "2026_MixED_9_1": "",
        "12026_PWD_1_1": "2026_PWD_1_1",
        None: "",
    },
    values.to_amount: {
        "\xa012,34,567.5": Decimal("1234567.50"),
        "9" * 16: Decimal("9" * 16),
        **dict.fromkeys(["9" * 17, ".1000", "1.2.3", "125.505", "१२", "1e3", "-1", ""]),
    },
    values.to_count: {
        "90 Period of Work 135": 90,
        " 1,204": 1204,
        "1234567890": None,
        "90\tdays": None,
    },
    values.to_portal_time: {
        "05-jun-2026 12:30 am and more": datetime(2026, 6, 5, 0, 30),
        "08-Mar-2026 02:30 AM": datetime(2026, 3, 8, 2, 30),
        "10-Oct-1582 01:00 PM": datetime(1582, 10, 10, 13),
        **dict.fromkeys(
            [
                "31-Apr-2026 01:00 PM",
                "05-Jun-2026 13:00 PM",
                "5-Jun-2026 01:00 PM",
                "NA",
                None,
            ]
        ),
    },
    values.from_stamp: {
        "2026-06-05 10:11 UTC\n": datetime(2026, 6, 5, 10, 11),
        **dict.fromkeys(
            ["2026-06-05 24:00 UTC", "2026-13-05 10:11 UTC", "2026-06-05 10:11 UTC x"]
        ),
    },
}

# Reference resolution examples from RFC 3986 section 5.4, with base URI http://a/b/c/d;p?q.
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g..": "http://a/b/c/g..",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/./x": "http://a/b/c/g#s/./x",
    "http:g": "http:g",
}


def apply(spark, function, inputs):
    input_df = spark.range(1, numPartitions=1).select(
        F.explode(nested_literal(list(inputs))).alias("text")
    )
    return dict(input_df.select("text", function(F.col("text"))).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert apply(spark, function, CASES[function]) == CASES[function]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text(alphabet=text.WHITE_SPACE[::3] + "  ::aé🦓"), min_size=30))
def test_clean_text_matches_python_reference(spark, texts):
    assert apply(spark, text.clean_text, texts) == {
        value: plain.clean(value) for value in texts
    }


def test_resolve_link_matches_rfc_3986_examples(spark):
    assert (
        apply(
            spark,
            lambda href: resolve_link(F.lit("http://a/b/c/d;p?q"), href),
            RFC_EXAMPLES,
        )
        == RFC_EXAMPLES
    )


def test_resolve_link_handles_base_url_without_path(spark):
    expected = {
        "g": "http://a/g",
        "../g": "http://a/g",
        " ?y\n": "http://a?y",
        "x//../y": "http://a/x/y",
        None: None,
    }
    assert (
        apply(spark, lambda href: resolve_link(F.lit("http://a"), href), expected)
        == expected
    )
