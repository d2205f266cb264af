"""Find words and phrases that indicate toxicity, using only document-level labels."""

import numpy as np
import pandas as pd

from bidloom.llm.hashing import hash_windows
from bidloom.llm.sentences import Sentences
from bidloom.llm.texts import mark_run_starts

# Minimum ratio of toxic to non-toxic documents among those that contain a cue.
MIN_ODDS_RATIO = 3
# Words that share a prefix of this length are treated as one stem, and their counts are pooled.
STEM_LENGTH = 5
MAX_PHRASE_WORDS = 4

_MIN_GAIN = 0.6
# A significant term with at least this precision explains its sentence, which is then skipped for longer phrases.
_EXPLAINED_THRESHOLD = 0.9
_N_MINHASHES = 8
_MIN_SENTENCE_WORDS = 6


def find_toxic_phrases(
    corpus: Sentences, is_toxic: np.ndarray, rng: np.random.Generator
) -> list[tuple[str, ...]]:
    """Return n-grams significantly associated with toxicity in sentences not explained by a word or shorter n-gram."""
    if len(np.unique(is_toxic[corpus.owners])) < 2 or not len(corpus.running.words):
        return []
    tokens = corpus.running
    weights = 1 / _estimate_near_duplicate_counts(corpus, len(is_toxic), rng)
    hashes = rng.integers(1 << 64, size=len(corpus.vocabulary), dtype=np.uint64)[
        tokens.words
    ]
    phrases = []
    is_explained = np.zeros(len(corpus.owners), bool)
    for n_words in range(1, MAX_PHRASE_WORDS + 1):
        starts = tokens.phrase_starts(n_words)
        if not len(starts := starts[~is_explained[tokens.sentences[starts]]]):
            break
        term_ids = pd.factorize(hash_windows(hashes, n_words)[starts])[0]
        sentence_ids = tokens.sentences[starts]
        precision, is_significant = _score_terms(
            *_distinct_pairs(corpus.owners[sentence_ids], term_ids), weights, is_toxic
        )
        is_explained[
            sentence_ids[
                (is_significant & (precision >= _EXPLAINED_THRESHOLD))[term_ids]
            ]
        ] = True
        if n_words > 1:
            ngrams = np.unique(
                tokens.words[
                    starts[is_significant[term_ids], None] + np.arange(n_words)
                ],
                axis=0,
            )
            phrases += map(tuple, corpus.vocabulary[ngrams])
    return phrases


def select_cue_words(
    corpus: Sentences, is_toxic: np.ndarray, rng: np.random.Generator
) -> dict[int, bool]:
    """Greedily select words that cover the toxic documents, and map each word ID to whether it is significant.

    A word that is statistically significant, by itself or through its stem, also gets credit for documents that are
    already covered, halved for each cue they contain. Any other word must cover several toxic documents with no cue.
    """
    if len(np.unique(is_toxic[corpus.owners])) < 2 or not len(corpus.words):
        return {}
    weights = 1 / _estimate_near_duplicate_counts(corpus, len(is_toxic), rng)
    stem_ids = pd.factorize(
        np.array([word[:STEM_LENGTH] for word in corpus.vocabulary], object)
    )[0]
    doc_ids, word_ids = _distinct_pairs(corpus.owners[corpus.sentences], corpus.words)
    precision, is_significant = _score_terms(doc_ids, word_ids, weights, is_toxic)
    is_significant_stem = _score_terms(
        *_distinct_pairs(doc_ids, stem_ids[word_ids]), weights, is_toxic
    )[1]

    is_eligible = is_toxic[doc_ids] & (precision[word_ids] > 0)
    doc_ids, (candidates, word_ids) = doc_ids[is_eligible], np.unique(
        word_ids[is_eligible], return_inverse=True
    )
    precision = precision[candidates]
    is_supported = (
        is_significant[candidates] | is_significant_stem[stem_ids[candidates]]
    )
    cues, discounts = {}, np.ones(len(is_toxic))
    while len(cues) < len(candidates):
        discounted_gains = (
            np.bincount(word_ids, (weights * discounts)[doc_ids]) * precision
        )
        uncovered_gains = (
            np.bincount(word_ids, (weights * (discounts == 1))[doc_ids]) * precision
        )
        gains = np.where(
            is_supported,
            discounted_gains,
            uncovered_gains * (uncovered_gains >= _MIN_GAIN),
        )
        if not gains[best := gains.argmax()]:
            break
        cues[candidates[best]], precision[best] = is_significant[candidates[best]], 0
        discounts[doc_ids[word_ids == best]] /= 2
    return cues


def _distinct_pairs(
    doc_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(doc_ids.astype(np.int64) << 32 | term_ids)
    pairs = pairs[mark_run_starts(pairs)]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.uint32)


def _score_terms(
    doc_ids: np.ndarray, term_ids: np.ndarray, weights: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-term smoothed precision (0 below ``MIN_ODDS_RATIO``) and significance, corrected for multiple tests."""
    n_toxic, n_non_toxic = (
        np.bincount(term_ids, (weights * mask)[doc_ids])
        for mask in (is_toxic, ~is_toxic)
    )
    base_rate = np.clip(n_toxic.sum() / (n_toxic + n_non_toxic).sum(), 1e-6, 1 - 1e-6)
    toxic_rate = np.clip(
        n_toxic / np.maximum(n_toxic + n_non_toxic, 1e-9), 1e-9, 1 - 1e-9
    )
    log_likelihood_ratio = n_toxic * np.log(
        toxic_rate / base_rate
    ) + n_non_toxic * np.log((1 - toxic_rate) / (1 - base_rate))
    is_precise = (
        n_toxic > MIN_ODDS_RATIO * max(base_rate / (1 - base_rate), 1) * n_non_toxic
    )
    return is_precise * n_toxic / (n_toxic + n_non_toxic + 1), is_precise & (
        log_likelihood_ratio > np.log(len(toxic_rate))
    )


def _estimate_near_duplicate_counts(
    corpus: Sentences, n_docs: int, rng: np.random.Generator
) -> np.ndarray:
    """Estimate the size of each document's near-duplicate group, using MinHash over its longer sentences."""
    is_long_sentence = (
        np.bincount(corpus.sentences, minlength=len(corpus.owners))
        >= _MIN_SENTENCE_WORDS
    )
    max_bucket_sizes = np.ones(n_docs)
    for _ in range(_N_MINHASHES):
        hashes = corpus.totals(rng.integers(1 << 40, size=len(corpus.vocabulary))) % (
            1 << 40
        )
        signatures = corpus.highest(hashes * is_long_sentence, n_docs)
        _, bucket_ids, bucket_sizes = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        max_bucket_sizes = np.maximum(
            max_bucket_sizes, bucket_sizes[bucket_ids] * (signatures > 0)
        )
    return max_bucket_sizes
