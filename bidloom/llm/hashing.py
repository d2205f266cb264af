"""Vectorised 64-bit hashing of words and of sliding windows of words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` consecutive hashes. Results are odd, so 0 can be a sentinel for no window."""
    return reduce_sliding_windows(hashes, width, _combine_hashes) | np.uint64(1)


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each window of ``width`` values, doubling the span at each step. The last two spans may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    mixed = earlier * _HASH_MULTIPLIER
    mixed += later
    mixed ^= mixed >> np.uint64(29)
    mixed *= _HASH_MULTIPLIER
    return mixed
