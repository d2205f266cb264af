"""Represent a block of texts as walks in a De Bruijn graph whose edges are word k-grams and nodes are (k - 1)-grams."""

import hashlib
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidloom.llm.hashing import hash_windows, hash_words, reduce_sliding_windows
from bidloom.llm.texts import counts_to_offsets, mark_run_starts, split_words

# Sentinel for "no unique context": at a text boundary, or where walks differ. No window hashes to this value.
NO_CONTEXT = 0

_DIGEST_BYTES = 16


class Walks:
    """The words of one block's ``(block, doc_id, fingerprint, text)`` rows, concatenated in a deterministic order.

    A ``position`` is a word's index in that order. Together with the block number, it locates the word in the corpus.
    """

    def __init__(self, rows: pa.Table, k: int):
        self.rows = rows.sort_by(
            [("doc_id", "ascending"), ("fingerprint", "ascending")]
        )
        self.k = k
        self.words, self.owners = split_words(self.rows["text"].combine_chunks())
        self.text_starts = counts_to_offsets(
            np.bincount(self.owners, minlength=len(rows))
        )

    def minimizers(self) -> pa.Table:
        """Count each minimizer (a node's lowest half-window hash), with all edges touching its nodes as context.

        Equal nodes have equal minimizers, so a junction's minimizer occurs more than once and has no unique context.
        See ``_sightings`` for the output schema.
        """
        half_hashes, min_hashes = self._minimizers
        width = self._halves_per_node
        positions = np.flatnonzero(
            half_hashes
            == reduce_sliding_windows(np.pad(min_hashes, width - 1), width, np.maximum)[
                : len(half_hashes)
            ]
        )
        contexts = np.pad(self._hash_windows(self.k + width), (width, self.k))
        return self._sightings(half_hashes[positions], contexts[positions])

    def nodes(self, minimizers: pa.Table) -> pa.Table:
        """Count each node that has one of these minimizers, with its incoming and outgoing edges as context."""
        positions = _find_key_positions(minimizers, self._minimizers[1])
        contexts = np.pad(self._hash_windows(self.k + 1), 1)
        return self._sightings(
            self._hash_windows(self.k - 1)[positions], contexts[positions]
        )

    def stretches(self, junctions: pa.Table) -> pa.Table:
        """Return ``(block, first, last, edge)`` for each path between consecutive junctions, with its first edge."""
        positions = _find_key_positions(junctions, self._hash_windows(self.k - 1))
        is_same_text = self.owners[positions[:-1]] == self.owners[positions[1:]]
        first = positions[:-1][is_same_text]
        last = positions[1:][is_same_text] - 1
        return self._table(
            first=first,
            last=last,
            edge=self._hash_windows(self.k)[first].view(np.int64),
        )

    def spell(self, paths: pa.Table) -> pa.Table:
        """Return each path with its text's ``doc_id`` and ``fingerprint``, and a BLAKE2b ``digest`` of its words."""
        first = paths["first"].to_numpy()
        end = paths["last"].to_numpy() + self.k
        padded_words = pc.binary_join_element_wise(self.words, "", " ")
        offsets = np.frombuffer(padded_words.buffers()[1], np.int32)
        data = memoryview(padded_words.buffers()[2])
        byte_ranges = zip(offsets[first].tolist(), offsets[end].tolist(), strict=True)
        digests = [
            hashlib.blake2b(data[start:stop], digest_size=_DIGEST_BYTES).digest()
            for start, stop in byte_ranges
        ]
        doc_columns = {
            name: self.rows[name].take(self.owners[first])
            for name in ("doc_id", "fingerprint")
        }
        return self._table(
            first=first,
            last=paths["last"],
            **doc_columns,
            digest=pa.array(digests, pa.binary())
        )

    def without(self, paths: pa.Table) -> pa.Table:
        """Remove these paths from each text and report their merged ``spans``. A ``sign`` of -1 cancels a path."""
        first = paths["first"].to_numpy()
        end = paths["last"].to_numpy() + self.k
        signs = paths["sign"].to_numpy()
        n_bins = len(self.words) + 1
        is_removed = (
            np.cumsum(
                np.bincount(first, signs, n_bins) - np.bincount(end, signs, n_bins)
            )[:-1]
            > 0
        )
        run_starts = np.flatnonzero(mark_run_starts(self.owners, is_removed))
        starts = run_starts[is_removed[run_starts]]
        lengths = np.diff(run_starts, append=len(self.words))[is_removed[run_starts]]
        relative_starts = starts - self.text_starts[self.owners[starts]]
        spans = pa.StructArray.from_arrays(
            [relative_starts, lengths], ["start", "length"]
        )
        retained_offsets = counts_to_offsets(~is_removed)[self.text_starts]
        retained_words = pa.ListArray.from_arrays(
            retained_offsets, self.words.filter(~is_removed)
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_words": np.diff(self.text_starts),
                "n_removed": np.diff(self.text_starts - retained_offsets),
                "spans": pa.ListArray.from_arrays(
                    np.searchsorted(starts, self.text_starts), spans
                ),
                "text": pc.binary_join(retained_words, " "),
            }
        )

    @property
    def _halves_per_node(self) -> int:
        return self.k - self.k // 2

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return hash_words(self.words)

    @cached_property
    def _minimizers(self) -> tuple[np.ndarray, np.ndarray]:
        """The half-window hashes, and their minimum within the node at each position (0 where there is no node)."""
        half_hashes = hash_windows(self._word_hashes, self.k // 2)
        return half_hashes, reduce_sliding_windows(
            half_hashes, self._halves_per_node, np.minimum
        ) * self._in_one_text(self.k - 1)

    def _hash_windows(self, width: int) -> np.ndarray:
        """Hash the window of ``width`` words at each position. Windows that cross a text boundary get 0."""
        return hash_windows(self._word_hashes, width) * self._in_one_text(width)

    def _in_one_text(self, width: int) -> np.ndarray:
        end_text_indices = self.owners[width - 1 :]
        return self.owners[: len(end_text_indices)] == end_text_indices

    def _sightings(self, keys: np.ndarray, contexts: np.ndarray) -> pa.Table:
        """Return ``(block, key, n, context)``: each hash's count in this block, and its context if that is unique."""
        order = np.argsort(keys)
        group_starts = np.flatnonzero(mark_run_starts(keys[order]))
        min_context = np.minimum.reduceat(contexts[order], group_starts)
        max_context = np.maximum.reduceat(contexts[order], group_starts)
        unique_context = np.where(
            min_context == max_context, min_context, NO_CONTEXT
        ).view(np.int64)
        return self._table(
            key=keys[order[group_starts]].view(np.int64),
            n=np.diff(group_starts, append=len(keys)),
            context=unique_context,
        )

    def _table(self, **columns) -> pa.Table:
        table = pa.table(columns)
        return table.add_column(
            0, "block", pa.repeat(self.rows["block"][0], len(table))
        )


def _find_key_positions(key_table: pa.Table, hashes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.asarray(pc.is_in(hashes.view(np.int64), key_table["key"]))
    ).astype(np.int32)
