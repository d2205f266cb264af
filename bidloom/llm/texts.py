"""Helpers for processing full texts as Arrow arrays within tasks, one slice at a time to bound memory use."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def whole_text(text: Column | str = "text") -> Column:
    """Return the sanitised text that all operators read: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to slices of the text column as an Arrow UDF. The other columns stay in the JVM."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_size(pc.binary_length(texts))]
        )
        # Python workers are reused across tasks and would otherwise retain the freed buffers in all later stages.
        pa.default_memory_pool().release_unused()
        return results

    return F.arrow_udf(process_batch, return_type)(whole_text(text))


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size exceeds ``limit`` by at most one row."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy() + 1, dtype=np.int64) // limit
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts on ASCII whitespace and return all words in order, along with each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where any of the equal-length arrays starts a new run of values."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranks_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
