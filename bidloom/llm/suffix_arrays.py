"""Suffix arrays over integer tokens, used to find substrings shared by several pages."""

import numpy as np

from bidloom.llm.texts import mark_run_starts


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens, using prefix doubling (Manber and Myers, 1993).

    Returns the suffix start positions in sorted order, and a mask marking the first suffix of each interval.
    Suffixes within an interval share a prefix of at least ``depth`` tokens.
    """
    keys, sorted_depth = tokens.astype(np.int64), 1
    while True:
        suffixes = np.argsort(keys)
        is_interval_start = mark_run_starts(keys[suffixes])
        if sorted_depth >= depth or is_interval_start.all():
            return suffixes, is_interval_start
        ranks = np.empty_like(keys)
        ranks[suffixes] = np.cumsum(is_interval_start)
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks * (len(tokens) + 1)
        keys[:-step] += ranks[step:]
        sorted_depth += step


def count_pages_per_substring(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position per distinct substring of ``length`` tokens, and its count of distinct pages.

    ``page_ids`` holds the page index of each token, or -1 for excluded pages. An occurrence counts towards the
    page on which it starts.
    """
    suffixes, is_interval_start = build_suffix_array(tokens, length)
    intervals = np.cumsum(is_interval_start) - 1
    n_pages = page_ids.max() + 2
    starts = suffixes[is_interval_start]
    pair_keys = np.sort(
        (intervals * n_pages + page_ids[suffixes])[page_ids[suffixes] >= 0]
    )
    counts = np.bincount(
        pair_keys[mark_run_starts(pair_keys)] // n_pages, minlength=len(starts)
    )
    is_full_length = starts <= len(tokens) - length
    return starts[is_full_length], counts[is_full_length]
