import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from bidloom.llm import quality, sketches
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_colliding_columns,
)


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def add_symbols(text):
    return " ".join(word + "#" * (i % 2) for i, word in enumerate(text.split()))


def test_quality_counts_match_python_reference(spark):
    rng = Random(1)
    fragments = [
        "a",
        "B",
        "é#",
        "<|>",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\xa0",
        "\x1c",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(300)))) for i in range(150)
    ]
    half_repeated = " ".join(["x y z"] * 10 + [f"w{i}" for i in range(30)])
    rows += [
        (200, half_repeated),
        (201, half_repeated.removesuffix(" w29")),
        *make_edge_case_rows(),
    ]
    actual_df = quality.evaluate_quality(create_documents_df(spark, rows)).select(
        "doc_id", *quality.COUNT_COLUMNS[:5], "base_failed"
    )
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
        (row[0], *reference_quality_counts(row[1])) for row in rows
    )


def test_quality_thresholds_adapt_to_each_group(spark):
    rows = [(i, generate_text(i, 80), "aa", "news") for i in range(500)]
    rows += [
        (500 + i, add_symbols(generate_text(i, 80)), "aa", "forum") for i in range(110)
    ]
    symbol_text = add_symbols(generate_text("probe", 80))
    rows += [
        (900, symbol_text, "aa", "news"),
        (901, symbol_text, "aa", "forum"),
        (902, symbol_text, "aa", "tiny"),
    ]
    rows += [
        (903, symbol_text, "zz", "x"),
        (904, generate_text("shouting", 80).upper(), "aa", "news"),
    ]
    rejected_df = (
        quality.evaluate_quality(create_documents_df(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert dict(rejected_df.collect()) == {
        900: "symbols",
        902: "symbols",
        903: "symbols",
        904: "capitals",
    }


def test_drop_low_quality_preserves_valid_rows_including_duplicates_and_shared_ids(
    spark,
):
    docs_df = with_colliding_columns(
        create_documents_df(
            spark, [*make_edge_case_rows(), (1, generate_text(1, 80)), (1, "too short")]
        )
    )
    expected = [
        row for row in docs_df.collect() if not reference_quality_counts(row.text)[-1]
    ]
    assert len(expected) == 5 and to_sorted_tuples(
        quality.drop_low_quality(docs_df).collect()
    ) == to_sorted_tuples(expected)


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(1).lognormal(0, 3, 1700)]
    )
    df = spark.createDataFrame(
        [(0, i % 7, float(value)) for i, value in enumerate(values)],
        ["k", "part", "value"],
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    [estimates] = sketches.estimate_quantiles(
        sketches.build_sketch(df, ["k", "part"], "value"), ["k"], quantiles
    ).collect()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert estimates.n == 2000 and [
        estimates[name] for name in quantiles
    ] == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)
