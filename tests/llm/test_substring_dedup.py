"""Check substring deduplication on synthetic texts against a brute-force reference that tracks every k-gram."""

from random import Random

import numpy as np
import pytest

from bidloom.llm import walks
from bidloom.llm.substring_dedup import DeBruijnGraph
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_colliding_columns,
)


def reference_substring_dedup(rows, k):
    seen, deduplicated_rows = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - k + 1):
            if (kgram := tuple(words[start : start + k])) in seen:
                removed_positions.update(range(start, start + k))
            seen.add(kgram)
        deduplicated_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        ).decode()
        deduplicated_rows.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                deduplicated_text,
            )
        )
    return to_sorted_tuples(deduplicated_rows)


def run_substring_dedup(docs_df, **settings):
    def expand_spans(spans):
        return [
            pos for span in spans for pos in range(span.start, span.start + span.length)
        ]

    rows = DeBruijnGraph(docs_df, **settings).deduplicate().collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_words, row.n_removed, expand_spans(row.spans), row.text)
        for row in rows
    )


@pytest.mark.parametrize(
    ("k", "alphabet"),
    [(2, "abcdefghijklmnopqrstuvwxyz"), (3, "abcdefgh"), (6, "abc"), (9, "ab")],
)
def test_highly_branched_graph_matches_reference(spark, k, alphabet):
    rng = Random(k)
    rows = [
        (i, " ".join(rng.choices(alphabet, k=rng.randrange(30)))) for i in range(80)
    ]
    assert run_substring_dedup(
        create_documents_df(spark, rows), k=k, block_bytes=600
    ) == reference_substring_dedup(rows, k)


def test_handles_shared_passages_duplicates_cycles_and_edge_cases(spark):
    rng = Random(1)
    passage = generate_text("passage", 90).split()
    rows = [
        (500, "la " * 300),
        (501, "tick tock " * 15),
        (502, "tock tick " * 10),
        *make_edge_case_rows(),
    ]
    for i in range(120):
        start = rng.randrange(70)
        excerpt = passage[start : start + rng.choice([19, 20, 21, 60])]
        excerpt[rng.randrange(len(excerpt))] += rng.choice(["", "", "", "x"])
        rows.append(
            (
                i,
                "\n\t".join(
                    [
                        generate_text(i, rng.randrange(40)),
                        *excerpt,
                        generate_text(i % 7, 25),
                    ]
                ),
            )
        )
    docs_df = with_colliding_columns(create_documents_df(spark, rows))
    assert (
        run_substring_dedup(docs_df, block_bytes=20_000)
        == run_substring_dedup(docs_df)
        == reference_substring_dedup(rows, 20)
    )


def test_bubble_branches_are_deduplicated_independently(spark):
    prefix = generate_text("start", 30)
    suffix = generate_text("end", 30)
    repeated_branch = generate_text("often", 45)
    unique_branch = generate_text("once", 45)
    rows = [
        (i, f"{prefix} {branch} {suffix}")
        for i, branch in enumerate([repeated_branch, unique_branch, repeated_branch])
    ]
    assert run_substring_dedup(
        create_documents_df(spark, rows)
    ) == reference_substring_dedup(rows, 20)


def test_shared_passage_compacts_to_one_path_per_document(spark):
    rows = [
        (i, f"{generate_text(i, 30)} only{i} {generate_text('shared', 500)} last{i}")
        for i in range(40)
    ]
    paths = (
        DeBruijnGraph(create_documents_df(spark, rows), block_bytes=30_000)
        .paths()
        .collect()
    )
    assert [path.last - path.first + 20 for path in paths] == [500] * 40


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    def hash_by_length(self):
        return np.array([len(word) for word in self.words.to_pylist()], np.uint64)

    monkeypatch.setattr(walks.Walks, "_word_hashes", property(hash_by_length))
    rows = [
        (i, " ".join(letter * length for length in range(1, 30)))
        for i, letter in enumerate("abab")
    ]
    assert run_substring_dedup(
        create_documents_df(spark, rows)
    ) == reference_substring_dedup(rows, 20)


def test_heavily_duplicated_row_is_spread_across_blocks(spark):
    rows = [(7, generate_text("flood", 30))] * 300 + [
        (None, generate_text(i % 50, 30)) for i in range(100)
    ]
    graph = DeBruijnGraph(create_documents_df(spark, rows), block_bytes=5000)
    assert (
        max(count for _, count in graph.paths().groupBy("block").count().collect()) < 60
    )
    assert run_substring_dedup(
        create_documents_df(spark, rows), block_bytes=5000
    ) == reference_substring_dedup(rows, 20)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [(1, "few words"), (2, "few words")],
        [(1, generate_text(1, 19))] * 2,
    ],
)
def test_handles_input_without_kgrams(spark, rows):
    assert run_substring_dedup(
        create_documents_df(spark, rows)
    ) == reference_substring_dedup(rows, 20)
