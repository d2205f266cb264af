import re
from random import Random

import pytest

from bidloom.llm import license_expressions as expressions
from bidloom.llm.licenses import NOTICES, scan_licenses
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    to_sorted_tuples,
    with_colliding_columns,
)


def evaluate_license_expression(text):
    return expressions.evaluate_postfix(
        expressions.to_postfix(
            expressions.tokenize_expression(text.lower().encode())[0]
        )
    )


@pytest.mark.parametrize(
    ("text", "restriction", "licenses"),
    [
        ("MIT", expressions.PERMISSIVE, ["mit"]),
        (
            "MIT OR GPL-2.0+ AND CC-BY-NC-4.0",
            expressions.PERMISSIVE,
            ["mit", "gpl-2.0+", "cc-by-nc-4.0"],
        ),
        (
            "(MIT OR GPL-2.0+) AND CC-BY-NC-4.0",
            expressions.LIMITED_USE,
            ["mit", "gpl-2.0+", "cc-by-nc-4.0"],
        ),
        (
            "CC0-1.0 and GPL-2.0 with Classpath-exception-2.0",
            expressions.WEAK_COPYLEFT,
            ["cc0-1.0", "gpl-2.0"],
        ),
        ("((LicenseRef-Own)) */ int main", expressions.UNKNOWN, ["licenseref-own"]),
        ("Apache-2.0. See the file", expressions.PERMISSIVE, ["apache-2.0"]),
        ("ISC) applies\nOR GPL-3.0", expressions.PERMISSIVE, ["isc"]),
    ],
)
def test_expressions_follow_operator_precedence(text, restriction, licenses):
    assert evaluate_license_expression(text) == (restriction, tuple(licenses))


@pytest.mark.parametrize(
    "text",
    ["", "MIT OR", "OR MIT", "(MIT", "()", "MIT AND OR ISC", "GPL-2.0 WITH (A OR B)"],
)
def test_malformed_expressions_raise_value_error(text):
    with pytest.raises(ValueError):
        evaluate_license_expression(text)


def test_match_positions_agree_with_naive_word_search(spark):
    def naive_search(text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        first_words = {phrase.split()[0] for phrase in NOTICES}
        candidates = [
            (start, phrase)
            for start, word in enumerate(words)
            if word in first_words
            for phrase in NOTICES
        ]
        return len(words), sorted(
            c
            for c in candidates
            if words[c[0] : c[0] + len(c[1].split())] == c[1].split()
        )

    rng = Random(1)
    fragments = [
        "CC BY-NC",
        "cc by",
        "nc",
        "4.0",
        "under the MIT",
        "License",
        "Apache License,\nVersion 2",
    ]
    fragments += ["é", "_", "K"]
    texts = (
        "".join(
            rng.choice(fragments) + rng.choice(["", " ", " -- "]) for _ in range(40)
        )
        for _ in range(100)
    )
    rows = [*enumerate(texts), *make_edge_case_rows()]
    results = scan_licenses(
        with_colliding_columns(create_documents_df(spark, rows))
    ).collect()
    assert to_sorted_tuples(
        (
            row.doc_id,
            row.n_words,
            sorted((finding.word_no, finding.phrase) for finding in row.findings),
        )
        for row in results
    ) == to_sorted_tuples((row[0], *naive_search(row[1])) for row in rows)


def test_spdx_tags_and_notices_produce_labels_and_most_restrictive_score(spark):
    texts = [
        "é // SPDX-License-Identifier: MIT OR GPL-3.0-only\ncode",
        "SPDX-License-Identifier: (MIT\nAll rights reserved.",
        "An SPDX license identifier names a licence.",
        None,
    ]
    result_df = (
        scan_licenses(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .select("labels", "score")
    )
    expected = [
        ("gpl-3.0-only,mit", 0.2),
        ("all-rights-reserved,invalid-expression", 1),
        ("", 0),
        ("", 0),
    ]
    assert result_df.collect() == expected


def test_phrase_inside_spdx_expression_is_labeled_but_not_scored(spark):
    tag = "SPDX-License-Identifier: MIT OR CC-BY-NC-4.0"
    texts = [tag, f"{tag}\nThe images are CC BY-NC.", f"{tag} OR"]
    results = (
        scan_licenses(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert results[0].labels == "cc-by-nc,cc-by-nc-4.0,mit" and [
        row.score for row in results
    ] == [0.2, 0.8, 0.8]


def test_megabyte_line_of_spdx_tags_is_parsed_once(spark):
    [result] = scan_licenses(
        create_documents_df(
            spark, [(1, "spdx-license-identifier:mit or " * 35_000 + "mit")]
        )
    ).collect()
    assert [len(finding.labels) for finding in result.findings] == [
        2
    ] and result.score == 0.2
