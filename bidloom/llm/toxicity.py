"""Toxicity classification using an SVM with a subsequence string kernel, approximated with Nyström landmarks.

The kernel between two sentences is the sum of the string kernel over their word pairs. A sentence's margin is
therefore a sum over its words, and each distinct word is compared with the landmarks only once. A text is scored by
its most toxic sentence, so an insult is not diluted by a long surrounding text. Longer texts have more chances of a
false positive, so the threshold rises slightly each time the sentence count doubles, by an amount fitted to the labels.

Some insults consist of harmless words. When the labels indicate such a phrase, each similar word sequence is added to
its sentence as an extra string, so that subsequences can span the word boundaries.

Labels may apply to sentences or to whole documents. Most sentences in a toxic document are harmless, so only those
containing a cue, a word associated with toxic labels, are treated as toxic.
"""

from dataclasses import dataclass, field, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.llm.cues import select_cue_words, find_toxic_phrases
from bidloom.llm.selection import balanced_sample
from bidloom.llm.sentences import Sentences, split_sentences
from bidloom.llm.spellings import generate_misspellings
from bidloom.llm.string_kernel import Landmarks, fit_svm
from bidloom.llm.texts import map_texts, mark_run_starts, whole_text
from bidloom.sources.scratch import materialise

MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 12 << 20
MAX_BYTES_PER_TEXT = 256 << 10
MAX_TRAINING_SENTENCES = 10_000
N_LANDMARKS = 384
THRESHOLD = 0.5

# Matches a sentence, or a chunk of a very long one, ending at a word boundary where possible.
_SENTENCE_PATTERN = r"(?s)[^.!?\n]{0,1000}+[.!?\n]|.{1,1000}(?:\s|\z)|.{1000}"
_SVM_COST = 50.0
_MAX_DOUBT = 0.3
_INSERTIONS_PER_POSITION = 3
_CACHED_WORDS = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM that scores texts for toxicity.

    A word's margin is the dot product of its landmark kernel row and ``weights``, and ``bias`` is the margin of an
    empty sentence. A text's margin is its highest sentence margin, minus the length penalty ``doubt`` for each
    doubling of its sentence count.
    """

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    phrases: tuple[tuple[str, ...], ...] = ()
    doubt: float = 0.0
    slope: float = 3.0
    _cache: dict[str, float] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1. Null texts and texts without letters get the low score of an empty sentence."""
        return map_texts(
            lambda texts: pa.array(_sigmoid(self.slope * self.margins(texts))),
            "double",
            text,
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        parsed = split_sentences(texts).with_phrases(self.phrases)
        if len(self._cache) > _CACHED_WORDS:
            self._cache.clear()
        uncached = [word for word in parsed.vocabulary if word not in self._cache]
        self._cache.update(
            zip(uncached, self.word_margins(uncached).tolist(), strict=True)
        )
        word_margins = np.fromiter(
            map(self._cache.__getitem__, parsed.vocabulary), float
        )
        max_margins = parsed.highest(parsed.totals(word_margins), len(texts))
        return (
            max_margins
            + self.bias
            - self.doubt * _log2_sentence_counts(parsed, len(texts))
        )

    def word_margins(self, words: list[str]) -> np.ndarray:
        margins = (
            np.einsum("wl,l->w", rows, self.weights)
            for rows in self.landmarks.kernel(words)
        )
        return np.concatenate([[], *margins])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    max_bytes_per_text: int = MAX_BYTES_PER_TEXT,
    max_sentences: int = MAX_TRAINING_SENTENCES,
    n_landmarks: int = N_LANDMARKS,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the texts whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``; other labels are ignored.

    Collects at most ``max_rows`` texts and ``max_bytes`` in total, with up to half of the texts toxic. A text larger
    than ``max_bytes_per_text`` is downsampled to about that size by sampling sentences uniformly. Cues are selected
    from the whole sample, and the SVM is then fitted on at most ``max_sentences`` labelled sentences plus misspelt
    cues. If either class is missing, the model gives every text the same low score.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    sampled_labels = F.broadcast(
        balanced_sample(valid_labels, "doc_id", max_rows, seed)
    )
    candidates = materialise(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("label", _sample_sentences(max_bytes_per_text, seed).alias("text"))
        .agg(F.min("turn").alias("turn"))
        .withColumns({"size": F.octet_length("text"), "digest": F.sha2("text", 256)}),
        "candidates",
    )
    # Apply the byte budget without the text column, so that no task has to hold the texts that exceed it.
    sort_keys = ["turn", "label", "digest"]
    ranked = candidates.drop("text").orderBy(*sort_keys).limit(max_rows)
    cumulative = ranked.select(
        *sort_keys, F.sum("size").over(Window.orderBy(*sort_keys)).alias("bytes_so_far")
    )
    selected = F.broadcast(cumulative.filter(F.col("bytes_so_far") <= max_bytes))
    sample = (
        candidates.join(selected, sort_keys, "left_semi")
        .toArrow()
        .sort_by([(key, "ascending") for key in sort_keys])
    )
    return fit(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy() == 1,
        n_landmarks,
        seed,
        max_sentences,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` columns, replacing any existing columns with those names.

    The score depends only on ``text``, so duplicate rows get the same score. Texts are never truncated, a score of
    exactly ``THRESHOLD`` counts as toxic, and empty input gives an empty result.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    n_landmarks: int,
    seed: int,
    max_sentences: int = MAX_TRAINING_SENTENCES,
) -> ToxicityModel:
    """Train on in-memory texts. A quarter of the sentence budget goes to toxic sentences and half to hard negatives."""
    rng = np.random.default_rng(seed)
    quota = max_sentences // 4
    parsed = split_sentences(texts)
    phrases = tuple(find_toxic_phrases(parsed, is_toxic, np.random.default_rng(seed)))
    parsed = parsed.with_phrases(phrases)
    cues = select_cue_words(parsed, is_toxic, rng)
    if not cues:
        return ToxicityModel(Landmarks([]), np.zeros(0, np.float32), -1.0)

    in_toxic_text = is_toxic[parsed.owners]
    is_cue = np.isin(np.arange(len(parsed.vocabulary)), list(cues))
    toxic, harmless = np.flatnonzero(
        in_toxic_text & (parsed.totals(is_cue) > 0)
    ), np.flatnonzero(~in_toxic_text)
    harmless_counts = (
        np.bincount(
            parsed.words[~in_toxic_text[parsed.sentences]], minlength=len(is_cue)
        )
        * ~is_cue
    )
    is_top_cue = np.isin(np.arange(len(is_cue)), list(cues)[: 2 * n_landmarks // 3])
    landmarks, similarity = _choose_landmarks(
        parsed.vocabulary, is_top_cue, harmless_counts, n_landmarks
    )
    whitening = landmarks.whitening().astype(np.float32)

    # Augment the positives by adding misspelt cues to harmless sentences, so the model generalises to such spellings.
    toxic, negatives = (
        rng.permutation(sentences)[:quota] for sentences in (toxic, harmless)
    )
    confident_cues = parsed.vocabulary[
        [cue for cue, is_confident in cues.items() if is_confident]
    ]
    misspellings = _generate_cue_misspellings(
        confident_cues, set(parsed.vocabulary[harmless_counts > 0]), rng
    )
    negative_kernels = _kernel_sums(parsed, negatives, landmarks)
    augmented = (
        rows + rng.choice(negative_kernels, len(rows))
        for rows in landmarks.kernel(misspellings)
    )
    positives = np.concatenate([_kernel_sums(parsed, toxic, landmarks), *augmented])

    # Two rounds of hard negative mining: first by similarity to the cues, then by the first model's margins.
    sentence_scores = parsed.totals(similarity**2)
    empty_sentence = np.zeros_like(positives[:1])
    for _ in range(2):
        negatives = np.union1d(
            negatives,
            harmless[np.argsort(-sentence_scores[harmless], kind="stable")[:quota]],
        )
        features = (
            np.concatenate(
                [positives, _kernel_sums(parsed, negatives, landmarks), empty_sentence]
            )
            @ whitening
        )
        weights, bias = fit_svm(
            features,
            np.where(np.arange(len(features)) < len(positives), 1, -1),
            _SVM_COST,
        )
        model = ToxicityModel(landmarks, whitening @ weights, bias, phrases)
        sentence_scores = parsed.totals(model.word_margins(parsed.vocabulary))
    threshold, length_penalty = _fit_threshold(
        parsed.highest(sentence_scores, len(texts)) + bias,
        _log2_sentence_counts(parsed, len(texts)),
        is_toxic,
    )
    return replace(model, bias=bias - threshold, doubt=length_penalty)


def _sample_sentences(max_bytes: int, seed: int) -> Column:
    """Sample sentences so that about ``max_bytes`` of the text remain. Most texts already fit and are kept in full."""
    text, size = whole_text(), F.octet_length("text")
    sentences = F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0)
    sampled = F.filter(
        sentences,
        lambda sentence, i: F.pmod(F.xxhash64(F.lit(seed), sentence, i), size)
        < max_bytes,
    )
    return F.when(size > max_bytes, F.array_join(sampled, "")).otherwise(text)


def _choose_landmarks(
    vocabulary: np.ndarray,
    is_cue: np.ndarray,
    harmless_counts: np.ndarray,
    n_landmarks: int,
) -> tuple[Landmarks, np.ndarray]:
    """Return the landmarks and each word's highest similarity to a cue.

    The landmarks are the cues and the harmless words most similar to them, as the decision boundary lies between these.
    """
    similarity = np.concatenate(
        [rows.max(axis=1) for rows in Landmarks(vocabulary[is_cue]).kernel(vocabulary)]
    )
    priority = np.where(is_cue, np.inf, similarity * np.sqrt(np.log1p(harmless_counts)))
    return (
        Landmarks(vocabulary[np.argsort(-priority, kind="stable")[:n_landmarks]]),
        similarity,
    )


def _generate_cue_misspellings(
    cues: np.ndarray, harmless_words: set[str], rng: np.random.Generator
) -> list[str]:
    """Generate misspellings of each cue, excluding any that match a harmless word."""
    variants = (
        variant
        for cue in cues
        for variant in generate_misspellings(cue, _INSERTIONS_PER_POSITION, rng)
    )
    return [word for word in variants if word not in harmless_words]


def _kernel_sums(
    parsed: Sentences, sentence_ids: np.ndarray, landmarks: Landmarks
) -> np.ndarray:
    """Return the kernel matrix between the given sentences, in ascending ID order, and the landmarks."""
    entries = np.flatnonzero(np.isin(parsed.sentences, sentence_ids))
    rows = np.searchsorted(np.sort(sentence_ids), parsed.sentences[entries])
    sums = np.zeros((len(sentence_ids), len(landmarks.words)), np.float32)
    offset = 0
    for kernel in landmarks.kernel(parsed.vocabulary[parsed.words[entries]]):
        batch_rows = rows[offset : offset + len(kernel)]
        offset = offset + len(kernel)
        run_starts = np.flatnonzero(mark_run_starts(batch_rows))
        sums[batch_rows[run_starts]] += np.add.reduceat(kernel, run_starts)
    return sums


def _log2_sentence_counts(parsed: Sentences, n_texts: int) -> np.ndarray:
    return np.log2(np.bincount(parsed.owners, minlength=n_texts).clip(1))


def _fit_threshold(
    margins: np.ndarray, log2_counts: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Grid-search the threshold within the SVM's margin and the length penalty that best classify whole texts.

    The penalty applies per doubling of the sentence count. It is regularised, so it is 0 unless the labels support it.
    """
    signs = np.where(is_toxic, 1, -1)

    def loss(params: tuple[float, float]) -> float:
        threshold, penalty = params
        return (
            np.logaddexp(
                0, -4 * signs * (margins - threshold - penalty * log2_counts)
            ).sum()
            + penalty / _MAX_DOUBT
        )

    return min(
        product(
            np.linspace(-0.5, 0.5, 21).tolist(), np.linspace(0, _MAX_DOUBT, 7).tolist()
        ),
        key=loss,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
