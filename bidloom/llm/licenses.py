"""Detect licence notices and SPDX tags with one Aho-Corasick automaton, in a single pass and without a shuffle.

Phrases are matched on whole words, ignoring case, punctuation and line breaks. A word is a run of ASCII
letters, digits and non-ASCII characters.
"""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm import license_expressions as expressions
from bidloom.llm.texts import map_texts

SPDX_TAG = "spdx license identifier"
INVALID_EXPRESSION = "invalid-expression"

# Notice phrases mapped to their licence labels.
CORE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = CORE_NOTICES | {
    "under the mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "under the isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "open database license": "odbl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
    "proprietary and confidential": "proprietary",
}

_FINDING_TYPE = pa.struct(
    {
        "word_no": pa.int64(),
        "phrase": pa.string(),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)
_SCAN_RESULT_DDL = (
    "struct<n_words: bigint,"
    " findings: array<struct<word_no: bigint, phrase: string, labels: array<string>, restriction: double>>>"
)

_SEPARATOR_TO_SPACE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_SPDX_TAG_SUFFIX_RE = re.compile(rb"""identifier["']?[ \t]*+[:=][ \t"']*+""")


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add ``n_words``, ``findings``, ``labels`` and ``score`` to every row, overwriting columns with those names.

    A finding is one occurrence of a phrase, with the zero-based index of its first word. An SPDX tag's finding lists
    the licences in its expression, or ``INVALID_EXPRESSION``. ``score`` is the highest restriction found, from
    0 (public domain, or no findings) to 1 (proprietary). A phrase inside a valid expression keeps its label but has
    a null restriction, so that it does not override the less restrictive side of an OR.

    A null text is treated as empty and has no findings. Texts and lines of any length are scanned in full, in linear
    time. Rows are processed independently, so duplicate rows get the same result. Empty input returns no rows.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, SPDX_TAG: None}.items():
        pattern = _join_with_spaces(
            phrase.encode().lower().translate(_SEPARATOR_TO_SPACE_TABLE).split()
        )
        automaton.add_word(pattern, (phrase, label, pattern.count(" ") - 1))
    automaton.make_automaton()

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _scan_text(automaton, text.lower())
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            _SCAN_RESULT_TYPE,
        )

    scan_result = map_texts(scan_batch, _SCAN_RESULT_DDL)
    findings = F.col("findings")
    return docs.withColumns(
        {"n_words": scan_result["n_words"], "findings": scan_result["findings"]}
    ).withColumns(
        {
            "labels": format_labels(findings),
            "score": F.coalesce(F.array_max(findings["restriction"]), F.lit(0.0)),
        }
    )


def format_labels(findings: Column) -> Column:
    """Return the distinct labels of the findings as a sorted, comma-separated string."""
    return F.array_join(
        F.array_sort(F.array_distinct(F.flatten(findings["labels"]))), ","
    )


def _join_with_spaces(words: list[bytes]) -> str:
    """Surround each word with single spaces so that only whole words match. Each byte decodes to one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes
) -> tuple[int, list[tuple]]:
    normalised = text.translate(_SEPARATOR_TO_SPACE_TABLE)
    words = normalised.split()
    findings, word_starts = [], None
    # Track the word indices of the last parsed expression, so that no word is parsed twice.
    expression_span, is_valid = range(0), False
    for word_no, phrase, label in _iter_matches(automaton, _join_with_spaces(words)):
        if label is not None:
            is_operand = is_valid and word_no in expression_span
            findings.append(
                (
                    word_no,
                    phrase,
                    [label],
                    None if is_operand else expressions.get_restriction_score(label),
                )
            )
            continue
        if word_starts is None:
            is_space = np.frombuffer(b" " + normalised, np.uint8) == 0x20
            word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        last_word_no = word_no + SPDX_TAG.count(" ")
        if last_word_no not in expression_span and (
            tag_match := _SPDX_TAG_SUFFIX_RE.match(text, word_starts[last_word_no])
        ):
            tokens, end = expressions.tokenize_expression(text, tag_match.end())
            terms = _evaluate_license_tokens(tokens)
            expression_span = range(last_word_no + 1, word_starts.searchsorted(end))
            is_valid = INVALID_EXPRESSION not in terms.licenses
            findings.append((word_no, phrase, terms.licenses, terms.restriction))
    return len(words), findings


def _iter_matches(
    automaton: ahocorasick.Automaton, spaced_text: str
) -> Iterator[tuple[int, str, str | None]]:
    """Yield ``(word_no, phrase, label)`` per match. Matches are ordered by end offset, so words are counted once."""
    previous_end = word_count = 0
    for end, (phrase, label, n_words) in automaton.iter(spaced_text):
        word_count += spaced_text.count(" ", previous_end, end)
        previous_end = end
        yield word_count - n_words, phrase, label


def _evaluate_license_tokens(tokens: list[str]) -> expressions.LicenseTerms:
    try:
        return expressions.evaluate_postfix(expressions.to_postfix(tokens))
    except ValueError:
        return expressions.LicenseTerms(expressions.UNKNOWN, (INVALID_EXPRESSION,))
