import numpy as np
import pyarrow as pa
import pytest

from bidloom.llm import language
from bidloom.llm.byte_cnn import ByteCnn, split_into_windows
from bidloom.llm.selection import balanced_sample
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

TRAINING_ROWS = [
    (i, generate_text(i, 60, lang), lang, "web")
    for i, lang in enumerate(list(SYLLABLES) * 40)
]


@pytest.fixture(scope="module")
def trained(spark):
    return language.train_language_id_model(
        create_documents_df(spark, TRAINING_ROWS + make_edge_case_rows()), steps=120
    )


def test_gradients_match_finite_differences():
    network = ByteCnn(n_classes=3, filters_per_width=2, seed=1)
    labels = np.array([0, 2])
    windows = split_into_windows(pa.array(["the thin", "schön"]))[0]

    def compute_loss():
        network._pair_tables = None
        return -np.log(network.probabilities(windows)[[0, 1], labels]).mean()

    parameters = network.filters, network.weights, network.bias
    for parameter, gradient in zip(
        parameters, network.gradients(windows, labels), strict=True
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        parameter[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.03
        )


def test_predictions_match_naive_convolution():
    network = ByteCnn(n_classes=3, filters_per_width=2, seed=2)
    [window] = split_into_windows(pa.array(["Straße an der Ecke"]))[0]
    kernel_size, _, n_filters = network.filters.shape

    def convolve_at(filter_idx, start):
        return sum(
            network.filters[offset, window[start + offset], filter_idx]
            for offset in range(kernel_size)
        )

    pooled = [
        max(
            0,
            *(
                convolve_at(filter_idx, start)
                for start in range(len(window) - kernel_size + 1)
            ),
        )
        for filter_idx in range(n_filters)
    ]
    exp_logits = np.exp(np.array(pooled) @ network.weights + network.bias)
    assert network.probabilities(window[None])[0] == pytest.approx(
        exp_logits / exp_logits.sum(), rel=1e-5
    )


def test_ties_resolve_to_first_language_for_every_duplicate_row(spark):
    network = ByteCnn(n_classes=2, filters_per_width=1, seed=0)
    network.weights[:] = 0
    uniform_model = language.LanguageIdModel(("aa", "bb"), network)
    predictions_df = language.identify_languages(
        create_documents_df(spark, [(1, "either")] * 3), uniform_model
    )
    assert predictions_df.select("lang_pred", "score").collect() == [("aa", 0.5)] * 3


def test_windows_cover_every_byte_once():
    texts = ["", "a", "é" * 62 + "x", "b" * 126, "c" * 1000]
    _, text_indices, n_bytes = split_into_windows(pa.array(texts))
    assert np.bincount(text_indices, n_bytes).tolist() == [
        len(text.encode()) for text in texts
    ]


def test_unseen_documents_are_classified_from_full_text_only(spark, trained):
    languages = list(SYLLABLES) * 20
    rows = [
        (i, generate_text(f"new{i}", 12, lang), "aa", "web")
        for i, lang in enumerate(languages)
    ]
    rows += [
        (60, generate_text(1, 500, "aa") + " " + generate_text(1, 5000, "cc")),
        (61, None),
        (62, "12 + 3 = 15 \U0001f600"),
    ]
    predictions_df = language.identify_languages(
        create_documents_df(spark, rows).selectExpr("*", "'old' AS score"), trained
    )
    predictions = predictions_df.orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [*languages, "cc", "und", "und"]
    assert (
        all(0.8 < row.score <= 1 for row in predictions[:-2])
        and predictions[-1].score == 0
    )


def test_filter_drops_mixed_language_and_non_alphabetic_texts(spark, trained):
    mixed_lang_text = " ".join(generate_text(1, 900, lang)[:3000] for lang in SYLLABLES)
    docs_df = with_colliding_columns(
        create_documents_df(
            spark,
            [
                (1, generate_text(1, 50, "bb")),
                (2, mixed_lang_text),
                (3, "42"),
                (4, None),
            ],
        )
    )
    assert (
        language.drop_unidentified(docs_df, trained).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_model_without_labels_predicts_undetermined_and_keeps_prose(spark):
    docs_df = create_documents_df(
        spark, [(1, "some words", None, None), (2, "42", "aa", None)]
    )
    untrained_model = language.train_language_id_model(docs_df)
    assert {
        row.lang_pred
        for row in language.identify_languages(docs_df, untrained_model).collect()
    } == {"und"}
    assert [
        row.doc_id
        for row in language.drop_unidentified(docs_df, untrained_model).collect()
    ] == [1]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "concat('text ', id) AS text", "if(id % 50 = 0, 'rare', 'common') AS label"
    )
    sample = balanced_sample(df, "text", max_rows=100, seed=1).collect()
    assert 80 < len(sample) <= 100
    assert 30 < sum(row.label == "rare" for row in sample) < 60
    assert sample == balanced_sample(df.repartition(7), "text", 100, seed=1).collect()
