"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.byte_cnn import WINDOW_BYTES, ByteCnn, split_into_windows
from bidloom.llm.selection import balanced_sample
from bidloom.llm.texts import map_texts, whole_text
from bidloom.sources.scratch import materialise

UNDETERMINED_LANGUAGE = "und"
MAX_TRAINING_ROWS = 32_000
MIN_SCORE = 0.4

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdModel:
    languages: tuple[str, ...]
    network: ByteCnn

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the language's mean probability over the text's windows.

        Null texts and texts without letters get ``UNDETERMINED_LANGUAGE`` with score 0, as does every text if the
        model is untrained. Ties go to the first language in sort order.
        """
        return map_texts(
            self._predict, "struct<lang_pred: string, score: double>", text
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        windows, text_indices, n_bytes = split_into_windows(texts)
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            weights = n_bytes / np.bincount(text_indices, n_bytes)[text_indices]
            np.add.at(
                scores[:, 1:],
                text_indices,
                self.network.probabilities(windows) * weights[:, None],
            )
        scores[
            ~pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        ] = 0
        predicted_labels = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predicted_labels, scores.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )


def train_language_id_model(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    filters_per_width: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> LanguageIdModel:
    """Train a model on ``text`` and ``lang``, using rows that have an ID, a language and at least one letter.

    Texts are split into windows, which serve as the training rows. At most ``max_rows`` are collected to the driver,
    sampled evenly across languages, from as many documents as possible, and from any position in each. All sampled
    documents have equal weight, which limits the impact of a long, mislabelled one.
    """
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string").alias("label"), "text"
    ).dropna(subset="label")
    sampled_docs = materialise(
        balanced_sample(labelled, "doc_id", max_rows, seed), "drawn"
    )
    chars_per_document = WINDOW_BYTES * max_rows / max(sampled_docs.count(), 1)
    chunks = F.regexp_extract_all(whole_text(), F.lit(f"(?s).{{1,{WINDOW_BYTES}}}"), 0)
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "place"), 11) / 2**53
    )
    training_rows = (
        labelled.join(F.broadcast(sampled_docs), ["doc_id", "label"])
        .select(
            "doc_id", "label", F.length("text").alias("length"), chunks.alias("pieces")
        )
        .select(
            "doc_id", "label", "length", F.posexplode("pieces").alias("place", "text")
        )
        .select(
            (uniform_hash * F.greatest("length", F.lit(WINDOW_BYTES))).alias("turn"),
            "doc_id",
            "label",
            "text",
        )
        .filter(
            (F.col("turn") < chars_per_document) & F.col("text").rlike(_LETTER_PATTERN)
        )
        .orderBy("turn", "label", "text")
        .limit(max_rows)
        .toArrow()
    )
    languages, class_ids = np.unique(
        training_rows["label"].to_numpy(), return_inverse=True
    )
    network = ByteCnn(len(languages), filters_per_width, seed)
    if len(training_rows):
        windows, row_indices, n_bytes = split_into_windows(
            training_rows["text"].combine_chunks()
        )
        doc_indices = np.unique(
            training_rows["doc_id"].to_numpy(), return_inverse=True
        )[1][row_indices]
        network.train(
            windows,
            class_ids[row_indices],
            n_bytes / np.bincount(doc_indices, n_bytes)[doc_indices],
            steps,
        )
    return LanguageIdModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, overwriting existing columns with those names.

    Predictions depend only on ``text``, so duplicate rows get the same result. Texts are never truncated; their
    windows are processed in bounded batches. Empty input returns no rows. See ``LanguageIdModel.predict`` for how
    nulls and ties are handled.
    """
    prediction = model.predict()
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def drop_unidentified(
    docs: DataFrame, model: LanguageIdModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows predicted to be in a known language with a score of at least ``min_score``, columns unchanged.

    An untrained model cannot classify anything, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(whole_text().rlike(_LETTER_PATTERN))
    prediction = model.predict()
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED_LANGUAGE)
        & (prediction["score"] >= min_score)
    )
