"""Gap-weighted subsequence kernel between words (Lodhi et al., 2002), and a support vector machine that uses it.

Two words are similar if they share three-character subsequences, each down-weighted by the number of characters
it skips. This makes the similarity robust to inserted or deleted characters.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd

from bidloom.llm.texts import counts_to_offsets, ranks_within_runs, mark_run_starts

DECAY = 0.5
MAX_GAP = 2
# The normalised kernel is raised to this power, which keeps it a valid kernel and suppresses weak similarities.
DEGREE = 3

_WORDS_PER_BATCH = 1024


class Landmarks:
    """Basis words for the Nyström approximation of the kernel, with an inverted index of their subsequences."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        word_ids, codes, weights = _build_subsequence_vectors(self.words)
        order = np.argsort(codes, kind="stable")
        distinct, self._counts = np.unique(codes, return_counts=True)
        self._codes, self._starts = pd.Index(distinct), counts_to_offsets(self._counts)
        self._owners = word_ids[order]
        self._weights = weights[order]

    def kernel(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` (rows) and the landmarks (columns) in batches of rows."""
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words[start : start + _WORDS_PER_BATCH]
            word_ids, codes, weights = _build_subsequence_vectors(batch)
            entries = self._codes.get_indexer(codes)
            hits = np.flatnonzero(entries >= 0)
            counts = self._counts[entries[hits]]
            matches = np.repeat(
                self._starts[entries[hits]], counts
            ) + ranks_within_runs(counts)
            flat_indices = (
                np.repeat(word_ids[hits] * len(self.words), counts)
                + self._owners[matches]
            )
            products = np.repeat(weights[hits], counts) * self._weights[matches]
            cosines = np.bincount(
                flat_indices, products, len(batch) * len(self.words)
            ).astype(np.float32)
            powers = cosines.copy()
            for _ in range(1, DEGREE):
                powers *= cosines
            yield powers.reshape(len(batch), len(self.words))

    def whitening(self) -> np.ndarray:
        """Return the Nyström projection of ``kernel`` rows to features whose inner products approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(
            np.concatenate(list(self.kernel(self.words))).astype(np.float64)
        )
        return eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])


def fit_svm(
    features: np.ndarray, signs: np.ndarray, cost: float, max_steps: int = 50
) -> tuple[np.ndarray, float]:
    """Fit a squared-hinge linear SVM by Newton's method on the support vectors, and return its weights and bias."""
    rows = np.column_stack([features, np.ones(len(features), features.dtype)]) * signs[
        :, None
    ].astype(features.dtype)

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost
            * np.square(np.maximum(1 - rows @ weights, 0), dtype=np.float64).sum()
        )

    weights = np.zeros(rows.shape[1], rows.dtype)
    for _ in range(max_steps):
        support = rows[rows @ weights < 1]
        target = np.linalg.solve(
            support.T @ support + np.eye(len(weights)) / (2 * cost), support.sum(axis=0)
        )
        candidates = (
            weights + (target - weights).astype(rows.dtype) / 2**halvings
            for halvings in range(10)
        )
        loss_threshold = objective(weights) * (1 - 1e-4)
        next_weights = next(
            (
                candidate
                for candidate in candidates
                if objective(candidate) < loss_threshold
            ),
            None,
        )
        if next_weights is None:
            break
        weights = next_weights
    return weights[:-1], float(weights[-1])


def _build_subsequence_vectors(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit vectors as (word index, subsequence code, weight) arrays. Spaces mark the word boundaries."""
    units = np.frombuffer(
        "".join(f" {word} " for word in words).encode("utf-16-le"), np.uint16
    ).astype(np.uint64)
    word_ids = ((np.cumsum(units == 0x20) - 1) // 2).astype(np.uint64)
    # Pack the word index (14 bits), three code units (48 bits) and the gap (2 bits) into one key to group in one sort.
    heads = word_ids << 50 | units << 34
    middles = units << 18
    tails = units << 2
    keys = np.concatenate(
        [
            (heads[:-last] | middles[middle : middle - last] | tails[last:] | last - 2)[
                word_ids[:-last] == word_ids[last:]
            ]
            for middle, last in combinations(range(1, MAX_GAP + 3), 2)
        ]
    )
    keys.sort()
    is_first = mark_run_starts(keys >> 2)
    weights = np.bincount(
        np.cumsum(is_first) - 1, (DECAY ** np.arange(4))[(keys & 3).view(np.int64)]
    )
    keys = keys[is_first]
    word_ids, codes = (keys >> 50).view(np.int64), (keys >> 2 & (1 << 48) - 1).view(
        np.int64
    )
    return (
        word_ids,
        codes,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )
