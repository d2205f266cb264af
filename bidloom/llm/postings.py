"""Compressed posting lists for a single shard, with Block-Max MaxScore top-k search.

Each list is split into blocks of variable-byte encoded (document gap, term frequency) pairs. Every block has an
uncompressed skip entry with its document range and maximum impact, so it can be pruned without being decoded.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from bidloom.llm.texts import counts_to_offsets, ranks_within_runs, mark_run_starts

SKIP_ENTRY_DTYPE = np.dtype(
    [
        ("first_doc", "<i4"),
        ("last_doc", "<i4"),
        ("max_impact", "<i4"),
        ("n_bytes", "<i4"),
    ]
)

# Without a minimum score, a search starts with a small window to get a threshold cheaply, then grows the window.
_INITIAL_WINDOW_SIZE = 256
_WINDOW_GROWTH_FACTOR = 6


def compute_impact_scores(frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return BM25's saturated term frequency, scaled by 1e6. Norms are k1 times the length factor, scaled by 1e3."""
    return 1_000_000_000 * frequencies // (1000 * frequencies + norms)


class EncodedPostingLists(NamedTuple):
    """Posting lists for consecutive term IDs. The offsets mark where each term's skip entries and bytes start."""

    n_docs: np.ndarray
    skips: np.ndarray
    skip_offsets: np.ndarray
    data: np.ndarray
    data_offsets: np.ndarray


def encode_posting_lists(
    term_ids: np.ndarray, docs: np.ndarray, norms: np.ndarray, block_size: int
) -> EncodedPostingLists:
    """Build posting lists from ``(term ID, document index)`` occurrences. Term IDs must be contiguous from 0."""
    pairs, frequencies = np.unique(
        term_ids.astype(np.int64) * len(norms) + docs, return_counts=True
    )
    term_ids, docs = np.divmod(pairs, len(norms))
    n_docs = np.bincount(term_ids)
    block_starts = np.flatnonzero(ranks_within_runs(n_docs) % block_size == 0)
    gaps = np.diff(docs, prepend=0)
    gaps[block_starts] = 0
    data, widths = _encode_varbytes(
        np.stack([gaps, frequencies], axis=1, dtype=np.uint32, casting="unsafe").ravel()
    )
    skips = np.empty(len(block_starts), SKIP_ENTRY_DTYPE)
    skips["first_doc"], skips["last_doc"] = docs[block_starts], np.maximum.reduceat(
        docs, block_starts
    )
    skips["max_impact"] = np.maximum.reduceat(
        compute_impact_scores(frequencies, norms[docs]), block_starts
    )
    skips["n_bytes"] = np.add.reduceat(widths, 2 * block_starts, dtype=np.int32)
    skip_offsets = counts_to_offsets(-(-n_docs // block_size))
    return EncodedPostingLists(
        n_docs,
        skips,
        skip_offsets,
        data,
        counts_to_offsets(skips["n_bytes"])[skip_offsets],
    )


@dataclass
class _TopKHeap:
    """The current top ``k`` documents, best first. Documents arrive in ascending order, so the earlier one wins ties."""

    k: int
    floor: int
    docs: np.ndarray
    scores: np.ndarray

    @property
    def threshold(self) -> int:
        return (
            int(self.scores[-1])
            if len(self.scores) == self.k
            else max(self.floor - 1, 0)
        )

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        above_threshold = scores > self.threshold
        docs = np.append(self.docs, docs[above_threshold])
        scores = np.append(self.scores, scores[above_threshold])
        top_k = np.argsort(-scores, kind="stable")[: self.k]
        self.docs, self.scores = docs[top_k], scores[top_k]


class ShardSearcher:
    """Top-k search over a subset of one shard's posting lists. ``n_decoded`` counts the blocks decompressed."""

    def __init__(self, skips: list[bytes], data: list[bytes], norms: np.ndarray):
        all_skips = np.frombuffer(b"".join(skips), SKIP_ENTRY_DTYPE)
        self._first_docs, last_docs, self._max_impacts, self._n_bytes = (
            all_skips[name].astype(np.int64) for name in SKIP_ENTRY_DTYPE.names
        )
        self._data, self._starts = np.frombuffer(
            b"".join(data), np.uint8
        ), counts_to_offsets(self._n_bytes)
        self._norms = norms
        n_blocks = np.array(
            [len(skip_bytes) // SKIP_ENTRY_DTYPE.itemsize for skip_bytes in skips]
        )
        self._list_maxima = np.maximum.reduceat(
            self._max_impacts, counts_to_offsets(n_blocks)[:-1]
        )
        # Composite keys (list ID * shard size + document index) let a binary search on one array locate any block.
        self._list_keys = np.repeat(np.arange(len(skips)), n_blocks) * len(norms)
        self._first_keys, self._last_keys = (
            self._list_keys + self._first_docs,
            self._list_keys + last_docs,
        )
        self.n_decoded = 0

    def search(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, min_score: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents with a positive score, and their scores. Ties go to the lowest index.

        ``min_score`` is inclusive, because a document with exactly that score may win the tie-break across shards.
        Lists whose combined upper bounds cannot exceed the threshold are non-essential and generate no candidates.
        """
        bound_order = np.argsort(weights * self._list_maxima[list_ids], kind="stable")
        list_ids = list_ids[bound_order]
        weights = weights[bound_order]
        cumulative_bounds = np.cumsum(weights * self._list_maxima[list_ids])
        heap = _TopKHeap(k, min_score, np.empty(0, np.int64), np.empty(0, np.int64))
        start = 0
        end = (
            len(self._norms)
            if min_score
            else min(_INITIAL_WINDOW_SIZE, len(self._norms))
        )
        while start < end and cumulative_bounds[-1] > heap.threshold:
            pivot = np.searchsorted(cumulative_bounds, heap.threshold, side="right")
            docs, scores = self._score_essential(
                list_ids[pivot:], weights[pivot:], start, end
            )
            heap.offer(
                *self._complete(
                    docs, scores, list_ids[:pivot], weights[:pivot], heap.threshold
                )
            )
            start = end
            end = min(end * _WINDOW_GROWTH_FACTOR, len(self._norms))
        return heap.docs, heap.scores

    def _score_essential(
        self, list_ids: np.ndarray, weights: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, ...]:
        """Return the documents in ``[start, end)`` that appear in any of the given lists, with their partial scores."""
        first_blocks = np.searchsorted(
            self._last_keys, list_ids * len(self._norms) + start
        )
        n_blocks = (
            np.searchsorted(self._first_keys, list_ids * len(self._norms) + end)
            - first_blocks
        )
        block_indices, docs, impacts = self._decode(
            np.repeat(first_blocks, n_blocks) + ranks_within_runs(n_blocks)
        )
        in_window = (docs >= start) & (docs < end)
        scores = np.zeros(end - start, np.int64)
        np.add.at(
            scores,
            docs[in_window] - start,
            (np.repeat(weights, n_blocks)[block_indices] * impacts)[in_window],
        )
        scored_offsets = np.flatnonzero(scores)
        return scored_offsets + start, scores[scored_offsets]

    def _complete(
        self,
        docs: np.ndarray,
        scores: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add scores from the non-essential lists, highest-bound half first, pruning candidates by block maxima."""
        keys = list_ids[:, None] * len(self._norms) + docs
        blocks = np.searchsorted(self._last_keys[:-1], keys)
        in_block = (self._first_keys[blocks] <= keys) & (
            keys <= self._last_keys[blocks]
        )
        upper_bounds = in_block * self._max_impacts[blocks] * weights[:, None]
        candidates = np.arange(len(docs))
        n_remaining = len(list_ids)
        while n_remaining and len(candidates):
            candidates = candidates[
                scores[candidates] + upper_bounds[:n_remaining, candidates].sum(axis=0)
                > threshold
            ]
            rows, columns = np.nonzero(
                upper_bounds[n_remaining // 2 : n_remaining, candidates]
            )
            n_remaining //= 2
            cells = rows + n_remaining, candidates[columns]
            np.add.at(
                scores,
                cells[1],
                weights[cells[0]] * self._look_up(keys[cells], blocks[cells]),
            )
        return docs[candidates], scores[candidates]

    def _look_up(self, keys: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Return each key's impact, or 0 if absent. Only ``blocks`` are decoded, and each must span its key."""
        blocks = np.unique(blocks)
        block_indices, docs, impacts = self._decode(blocks)
        decoded_keys = self._list_keys[blocks][block_indices] + docs
        positions = np.searchsorted(decoded_keys, keys)
        return impacts[positions] * (decoded_keys[positions] == keys)

    def _decode(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode the given blocks and return each posting's index into ``blocks``, document and impact."""
        if not len(blocks):
            return blocks, blocks, blocks
        self.n_decoded += len(blocks)
        sizes = self._n_bytes[blocks]
        block_indices = np.repeat(np.arange(len(blocks)), sizes)
        byte_shifts = self._starts[blocks] - (np.cumsum(sizes) - sizes)
        values, first_bytes = _decode_varbytes(
            self._data[byte_shifts[block_indices] + np.arange(len(block_indices))]
        )
        block_indices = block_indices[first_bytes[::2]]
        gap_sums = np.cumsum(values[::2])
        docs = (
            gap_sums
            + (self._first_docs[blocks] - gap_sums[mark_run_starts(block_indices)])[
                block_indices
            ]
        )
        return (
            block_indices,
            docs,
            compute_impact_scores(values[1::2], self._norms[docs]),
        )


def _encode_varbytes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each value's byte width.

    Each byte holds seven bits, least significant first. The high bit is set on every byte but a value's first.
    """
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max()).bit_length(), 7):
        widths += values >= 1 << bits
    data = np.repeat((values & 127).astype(np.uint8), widths)
    multibyte_indices = np.flatnonzero(widths > 1)
    n_extra_bytes = widths[multibyte_indices].astype(np.int64) - 1
    indices = np.repeat(multibyte_indices, n_extra_bytes)
    data[indices + np.arange(len(indices)) + 1] = (
        values[indices] >> 7 * (ranks_within_runs(n_extra_bytes) + 1) & 127 | 128
    )
    return data, widths


def _decode_varbytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded values and the byte offset at which each starts."""
    first_bytes = np.flatnonzero(data < 128)
    extra_bytes = np.flatnonzero(data >= 128)
    values = data[first_bytes].astype(np.int64)
    indices = extra_bytes - np.arange(len(extra_bytes)) - 1
    np.add.at(
        values,
        indices,
        (data[extra_bytes] & 127).astype(np.int64)
        << 7 * (extra_bytes - first_bytes[indices]),
    )
    return values, first_bytes
