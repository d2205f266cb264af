"""Quality filters with adaptive thresholds per language and source.

Typical values vary by group: German words are long, and programming forums contain many symbols. Each rule's
metric is therefore summarised in a quantile sketch per language and source, and a document fails if it lies
beyond its group's outer Tukey fences: three interquartile ranges outside the quartiles. Unlike a fixed
percentile cutoff, this removes nothing from a group that has no outliers.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm import sketches
from bidloom.llm.selection import apply_filter_decisions
from bidloom.llm.texts import map_texts, split_words, whole_text
from bidloom.operators.keyed import look_up
from bidloom.sources.scratch import materialise

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FENCE_WIDTH = 3.0
MARGIN_STANDARD_ERRORS = 2.0
PRIOR_WEIGHT_DOCS = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)

_GROUP_COLUMNS = ["lang", "source"]
_WHITE_SPACE = " \t\n\v\f\r"


class QualityRule(NamedTuple):
    """A ratio of two ``COUNT_COLUMNS`` and the tails in which outliers are rejected. Thresholds are fitted separately."""

    name: str
    numerator: str
    denominator: str
    rejects_low: bool = False
    rejects_high: bool = False


QUALITY_RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", rejects_low=True, rejects_high=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", rejects_high=True),
    QualityRule("letters", "n_letters", "word_chars", rejects_low=True),
    QualityRule("capitals", "n_capitals", "word_chars", rejects_high=True),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", rejects_high=True),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return one narrow row per document with ``doc_id``, ``fingerprint``, the group columns and ``COUNT_COLUMNS``."""
    counts = map_texts(
        _compute_counts,
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>",
    )
    group_cols = (whole_text(column).alias(column) for column in _GROUP_COLUMNS)
    return docs.select(
        "doc_id",
        _row_fingerprint().alias("fingerprint"),
        *group_cols,
        *(counts[c].alias(c) for c in COUNT_COLUMNS),
    )


def build_metric_sketches(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build one quantile sketch per language, source and rule. Sketches of several corpora can be merged by union."""
    ratios_df = metrics_df.select(
        *_GROUP_COLUMNS, *(_smoothed_ratio(rule).alias(rule.name) for rule in rules)
    )
    return sketches.build_sketch(
        ratios_df.unpivot(_GROUP_COLUMNS, None, "rule", "value"),
        [*_GROUP_COLUMNS, "rule"],
        "value",
    )


def fit_thresholds(
    sketches_df: DataFrame,
    fence_width: float = FENCE_WIDTH,
    prior_weight: int = PRIOR_WEIGHT_DOCS,
) -> DataFrame:
    """Return ``fences`` per language and source: a map from each rule to its ``low`` and ``high`` threshold.

    Each group's sketch is merged with a language-level prior scaled to ``prior_weight`` documents, and that prior is
    smoothed with the corpus-level sketch in the same way. Shrinkage thus decreases with group size, with no hard cutoff.
    """

    def add_prior(
        group_df: DataFrame, keys: list[str], parent_df: DataFrame
    ) -> DataFrame:
        prior_df = look_up(
            group_df.select(*keys).distinct(),
            sketches.resample_sketches(parent_df, keys[:-1], prior_weight),
            keys[:-1],
        )
        return group_df.select(*keys, "bin", "n").unionByName(prior_df)

    smoothed_df = add_prior(
        sketches_df,
        ["rule", *_GROUP_COLUMNS],
        add_prior(sketches_df, ["rule", "lang"], sketches_df),
    )
    quartiles_df = sketches.estimate_quantiles(
        smoothed_df, [*_GROUP_COLUMNS, "rule"], {"lower": 0.25, "upper": 0.75}
    )
    lower = F.col("lower") * (1 - sketches.RELATIVE_ERROR)
    upper = F.col("upper") * (1 + sketches.RELATIVE_ERROR)
    margin = fence_width * (upper - lower)
    fence = F.struct((lower - margin).alias("low"), (upper + margin).alias("high"))
    return quartiles_df.groupBy(*_GROUP_COLUMNS).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", fence))).alias("fences")
    )


def apply_thresholds(
    metrics_df: DataFrame,
    thresholds_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept``. Only the base rules apply to groups without thresholds.

    Ratios are noisy for short texts, so a rule fails only if the ratio is more than ``MARGIN_STANDARD_ERRORS``
    standard errors past a fence. The standard error is estimated from the document's own count.
    """

    def rule_name_if_failed(rule: QualityRule) -> Column:
        fence = F.try_element_at("fences", F.lit(rule.name))
        margin = (
            MARGIN_STANDARD_ERRORS
            * _smoothed_ratio(rule)
            / F.sqrt(F.col(rule.numerator) + 1)
        )
        too_low = _smoothed_ratio(rule) + margin < fence["low"]
        too_high = _smoothed_ratio(rule) - margin > fence["high"]
        return F.when(
            too_low & F.lit(rule.rejects_low) | too_high & F.lit(rule.rejects_high),
            rule.name,
        )

    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        look_up(metrics_df, thresholds_df, _GROUP_COLUMNS, "left")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("failed_rules", F.concat_ws(",", *map(rule_name_if_failed, rules)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("failed_rules") == ""))
        .drop("fences")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    fence_width: float = FENCE_WIDTH,
    prior_weight: int = PRIOR_WEIGHT_DOCS,
) -> DataFrame:
    """Compute metrics for ``docs`` of any length, fit thresholds on them and return one filter decision per row.

    Texts with fewer than ``MIN_WORDS`` words (including null and empty ones) and mostly repetitive texts fail in
    every group. A null language or source is treated as ''. Duplicate rows are each counted and get the same
    decision. Values exactly on a fence pass, other columns are not read, and empty input gives an empty result.
    """
    metrics_df = materialise(compute_text_metrics(docs), "measures")
    sketches_df = materialise(build_metric_sketches(metrics_df, rules), "sketches")
    return apply_thresholds(
        metrics_df,
        materialise(
            fit_thresholds(sketches_df, fence_width, prior_weight), "thresholds"
        ),
        rules,
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    decisions_df = materialise(
        evaluate_quality(docs, rules).select("doc_id", "fingerprint", "kept"),
        "verdicts",
    )
    return apply_filter_decisions(
        docs,
        _row_fingerprint(),
        decisions_df.where("NOT kept"),
        decisions_df.where("kept"),
        once=False,
    )


def _smoothed_ratio(rule: QualityRule) -> Column:
    """Return the rule's ratio with add-one smoothing, so a group still has a spread if all its numerators are zero."""
    return (F.col(rule.numerator) + 1) / (F.col(rule.denominator) + 1)


def _row_fingerprint() -> Column:
    """Hash the group columns and text to distinguish rows that share an ID but may get different decisions."""
    return F.xxhash64(*map(whole_text, [*_GROUP_COLUMNS, "text"]))


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    words, text_indices = split_words(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()

    def count_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    def count_chars(char_class: str | None = None) -> np.ndarray:
        matching_chars = (
            pc.replace_substring_regex(encoded.dictionary, f"[^{char_class}]+", "")
            if char_class
            else encoded.dictionary
        )
        return count_per_text(
            text_indices, pc.utf8_length(matching_chars).to_numpy()[word_ids]
        )

    line_text_indices, is_duplicate_line = _flag_duplicate_lines(texts)
    counts = {
        "n_words": count_per_text(text_indices),
        "word_chars": count_chars(),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": count_per_text(line_text_indices[is_duplicate_line]),
        "n_repeat_words": count_per_text(
            text_indices[
                _flag_repeated_trigrams(word_ids, text_indices, len(encoded.dictionary))
            ]
        ),
        "n_lines": count_per_text(line_text_indices),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _flag_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank line's text index and whether it duplicates an earlier line of the same text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_ltrim(lines.flatten(), _WHITE_SPACE), "")
    encoded = lines.flatten().filter(is_non_blank).dictionary_encode()
    text_indices = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    return (
        text_indices,
        pd.Index(
            text_indices * len(encoded.dictionary) + encoded.indices.to_numpy()
        ).duplicated(),
    )


def _flag_repeated_trigrams(
    word_ids: np.ndarray, text_indices: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Flag the words of every trigram that occurs more than once in its text. Uses exact IDs rather than hashes."""
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_ids, _ = pd.factorize(
        (text_indices[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    repeat_starts = starts[
        pd.Index(bigram_ids * vocab_size + word_ids[starts + 2]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return is_repeated
