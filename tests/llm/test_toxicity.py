from collections import Counter
from itertools import combinations
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidloom.llm import string_kernel, toxicity
from bidloom.llm.sentences import split_sentences
from bidloom.llm.spellings import expand_spelling_variants
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

# Mild insults inserted into synthetic sentences to create toxic examples.
INSULTS = ("numbskull", "dimwit", "blockhead")


@pytest.fixture(scope="module")
def trained(spark):
    benign_rows = [
        (f"{generate_text(i, 15)}. A dim block, {generate_text(-i, 15)}.", 0)
        for i in range(200)
    ]
    toxic_rows = [
        (
            f"{generate_text(i, 15)}. {generate_text(-i, 6)} {INSULTS[i % 3]} {generate_text(i / 2, 6)}.",
            1,
        )
        for i in range(200, 245)
    ]
    rows = [
        *benign_rows,
        *toxic_rows,
        toxic_rows[0],
        (None, 1),
        ("", 0),
        ("dimwit", None),
        ("the", 7),
    ]
    labelled_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int"
    )
    return toxicity.train_toxicity_model(
        with_colliding_columns(labelled_df), labelled_df, n_landmarks=64
    )


def reference_kernel(word_a, word_b):
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for positions in combinations(range(len(padded)), 3):
            if (gap := positions[2] - positions[0] - 2) <= string_kernel.MAX_GAP:
                weights[tuple(padded[pos] for pos in positions)] += (
                    string_kernel.DECAY**gap
                )
        return weights

    def dot(left, right):
        return sum(
            weight * extract_features(right)[key]
            for key, weight in extract_features(left).items()
        )

    return (
        dot(word_a, word_b) / (dot(word_a, word_a) * dot(word_b, word_b)) ** 0.5
    ) ** string_kernel.DEGREE


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.text("abé", min_size=1, max_size=7), min_size=1, max_size=4, unique=True
    )
)
def test_kernel_matches_reference_and_landmark_features_reconstruct_it(words):
    landmarks = string_kernel.Landmarks(words)
    [kernel_matrix] = landmarks.kernel(words)
    assert kernel_matrix == pytest.approx(
        np.array([[reference_kernel(a, b) for b in words] for a in words]), abs=1e-5
    )
    features = kernel_matrix @ landmarks.whitening()
    assert features @ features.T == pytest.approx(kernel_matrix, abs=1e-3)


def test_svm_maximizes_margin():
    features = np.array(
        [[1, 5], [1, -5], [4, 0], [-1, 5], [-1, -5], [-9, 2]], np.float32
    )
    weights, bias = string_kernel.fit_svm(features, np.repeat([1, -1], 3), cost=1000)
    assert [*weights, bias] == pytest.approx([1, 0, 0], abs=0.01)


def test_words_are_deobfuscated_within_document_boundaries():
    parsed = split_sentences(pa.array(["So D-i.m*wit! You d o l t\nx y", "z w"]))
    sentences = [
        set(parsed.vocabulary[parsed.words[parsed.sentences == i]])
        for i in range(len(parsed.owners))
    ]
    assert (
        sentences[0] == {"so", "dimwit"}
        and "dolt" in sentences[1]
        and sentences[2:] == [{"x", "y"}, {"z", "w"}]
    )


def test_detects_insults_in_obfuscated_and_long_texts(spark, trained):
    variants = [
        "dimwit",
        "NUMBSKULL",
        "d.i.m.w.i.t",
        "b l o c k h e a d",
        "numbsxkull",
        "blockkhead",
        "dim1wit",
    ]
    variants += [
        "bl0ckh34d",
        "numbskuuuuull",
        "dzizmzwzizt",
        "ＤＩＭＷＩＴ",
        "you,dimwit,you",
    ]
    toxic_texts = [
        f"{generate_text(word, 9)} {word} {generate_text(word * 2, 9)}"
        for word in variants
    ] + [generate_text(1, 20_000) + " dimwit"]
    rows = [
        *enumerate(toxic_texts),
        *((100 + i, f"A dim block {generate_text(f'new{i}', 200)}") for i in range(40)),
        *make_edge_case_rows(),
    ]
    docs_df = with_colliding_columns(
        create_documents_df(spark, [*rows, (99, "z" * 100_000)])
    ).selectExpr("*", "'old' AS score")
    scored = toxicity.score_toxicity(docs_df, trained).collect()
    assert len(scored) == len(rows) + 1 and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.predicted} == set(
        range(len(toxic_texts))
    )


@pytest.mark.parametrize(
    "token", ["d1mw17", "dimwiiiit", "dxixmxwxixt", "ｄｉｍｗｉｔ", "you,dimwit"]
)
def test_spelling_variants_include_deobfuscated_word(token):
    assert "dimwit" in expand_spelling_variants(pa.array(["plain", token]))[1].as_py()


def test_ordinary_tokens_have_no_spelling_variants():
    tokens = ["", "banana", "(really),", "2026", "añejo.", "it's", "---", "\U0001f600"]
    assert expand_spelling_variants(pa.array(tokens)).to_pylist() == [[]] * len(tokens)


@pytest.mark.parametrize(("n_inserted", "least_found"), [(1, 0.99), (2, 0.9)])
def test_recall_is_robust_to_random_letter_insertions(trained, n_inserted, least_found):
    def insert_random_letters(word):
        for _ in range(n_inserted):
            pos = rng.randrange(1, len(word))
            word = word[:pos] + rng.choice(ascii_lowercase) + word[pos:]
        return word

    rng = Random(n_inserted)
    texts = [
        f"{generate_text(i, 6)} {insert_random_letters(INSULTS[i % 3])} {generate_text(-i, 6)}"
        for i in range(300)
    ]
    assert (trained.margins(pa.array(texts)) >= 0).mean() >= least_found


def test_threshold_increases_with_length_only_if_long_benign_texts_score_higher():
    log_lengths = np.tile(np.arange(10.0), 20)
    is_toxic = np.repeat([True, False], 100)
    assert (
        toxicity._fit_threshold(np.where(is_toxic, 9, -2), log_lengths, is_toxic)[1]
        == 0
    )
    margins = np.where(is_toxic, 1, -1) + 0.2 * log_lengths
    assert toxicity._fit_threshold(margins, log_lengths, is_toxic) == pytest.approx(
        (0, 0.2), abs=1e-9
    )


def test_model_trained_on_single_class_predicts_non_toxic(spark):
    docs_df = create_documents_df(spark, [(1, "dimwit"), (2, None)])
    single_class_model = toxicity.train_toxicity_model(
        docs_df, docs_df.selectExpr("doc_id", "1 AS toxic")
    )
    assert [
        row.predicted
        for row in toxicity.score_toxicity(docs_df, single_class_model).collect()
    ] == [0, 0]


def test_training_sample_respects_max_bytes(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, *args: texts.to_pylist())
    labelled_df = spark.range(1000).selectExpr(
        "id AS doc_id", "lpad(id, 10, 'x') AS text", "id % 2 AS toxic"
    )
    assert (
        len(
            toxicity.train_toxicity_model(
                labelled_df, labelled_df, max_rows=500, max_bytes=1005
            )
        )
        == 100
    )


def test_learns_toxic_phrases_composed_of_benign_words():
    toxic_phrases = ["go to hell", "shut your face", "drop dead", "nobody likes you"]
    benign_phrases = [
        "go to town",
        "road to hell",
        "shut your door",
        "wash your face",
        "drop it",
        "dead battery",
    ]
    benign_phrases += [
        "nobody likes rain",
        "she likes you",
        "hell froze",
        "face to face",
    ]

    def make_sentences(phrases, start, count):
        return [
            f"{generate_text(i, 3 + i % 22)} {phrases[i % len(phrases)]} {generate_text(-i, 4)}."
            for i in range(start, start + count)
        ]

    texts = make_sentences(toxic_phrases, 0, 100) + make_sentences(
        benign_phrases, 100, 200
    )
    model = toxicity.fit(
        pa.array(texts), np.arange(300) < 100, toxicity.N_LANDMARKS, seed=0
    )
    assert (
        model.margins(pa.array(make_sentences(toxic_phrases, 1000, 200))) >= 0
    ).mean() >= 0.95
    assert (
        model.margins(
            pa.array(make_sentences(["go to helxl", "dropp dead"], 2000, 100))
        )
        >= 0
    ).mean() >= 0.9
    assert (
        model.margins(pa.array(make_sentences(benign_phrases, 3000, 200))) >= 0
    ).mean() <= 0.02


def test_long_word_chunking_keeps_insult_intact_in_at_least_one_chunk():
    words = [
        "z" * prefix_length + "blockhead" + "z" * 90 for prefix_length in range(150)
    ]
    parsed = split_sentences(pa.array(words))
    contains_insult = np.array(["blockhead" in word for word in parsed.vocabulary])
    assert parsed.highest(parsed.totals(contains_insult), len(words)).all()


@pytest.mark.parametrize(
    "max_bytes_per_text",
    [toxicity.MAX_BYTES_PER_TEXT, 20_000],
    ids=["whole", "sampled"],
)
def test_learns_insult_from_very_long_training_texts(spark, max_bytes_per_text):
    def make_long_text(seed, target_word):
        words = generate_text(seed, 33_000).split()
        words[500::1000] = [target_word] * 33
        return " ".join(word + "." * (pos % 12 == 0) for pos, word in enumerate(words))

    rows = [
        (i, make_long_text(i, "dimwit" if i % 2 else "friend"), i % 2)
        for i in range(24)
    ]
    assert min(len(row[1]) for row in rows) > 200_000
    labelled_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(
        labelled_df, labelled_df, max_bytes_per_text=max_bytes_per_text, n_landmarks=64
    )
    margins = model.margins(
        pa.array(["you dimwit", "you friend", generate_text("new", 9)])
    )
    assert (margins >= 0).tolist() == [True, False, False]
