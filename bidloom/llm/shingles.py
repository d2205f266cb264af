"""Represent each distinct text as a set of word shingles, ordered by ascending corpus frequency.

Counting is the expensive part of a similarity join, since there are as many shingles as words. Distinct texts are
therefore partitioned into blocks of bounded size, and each block shuffles its partial counts to hash buckets as packed
arrays, about four bytes per shingle. Each bucket sums the counts and returns only the shingles found in several texts.
A shingle that occurs in every text costs one entry per block, and no shingle ever needs its own row.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.texts import (
    counts_to_offsets,
    ranks_within_runs,
    mark_run_starts,
    split_words,
    whole_text,
)
from bidloom.operators.keyed import split_by_bloom_filter
from bidloom.sources.scratch import materialise

BLOCK_BYTES = 4 << 20
PARITY_WORDS = 8

_BLOCKS_PER_BUCKET = 2
_TEXT_OVERHEAD = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A token is a shingle's frequency level followed by this many bits of its hash, so rare tokens sort first.
_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 3


class ShingledCorpus(NamedTuple):
    """The ``(doc_id, digest)`` of each row (``members``) and ``(digest, node, size, tokens)`` of each text (``sets``).

    ``tokens`` lists, in ascending order, only the shingles that may also occur in another text. The rest are the
    rarest and can never match, so they only count towards ``size``. Each token flips one bit of ``parities``.
    """

    members: DataFrame
    sets: DataFrame


def text_digest() -> Column:
    return F.unhex(F.sha2(whole_text(), 256))


def build_shingle_sets(
    docs: DataFrame, width: int, min_shared: float, block_bytes: int = BLOCK_BYTES
) -> ShingledCorpus:
    """Shingle all texts. A text gets no tokens if under ``min_shared`` of its shingles occur in any other text."""
    row_bytes = (F.octet_length(whole_text()) + _TEXT_OVERHEAD).alias("weight")
    members = materialise(
        docs.select("doc_id", text_digest().alias("digest"), row_bytes), "members"
    )
    n_blocks = members.agg(F.zeroifnull(F.sum("weight"))).first()[0] // block_bytes + 1
    n_buckets = -(-n_blocks // _BLOCKS_PER_BUCKET)

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, width, n_buckets)

    def rank_shingles(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return _rank(block, block_totals, width, min_shared)

    texts = docs.select(text_digest().alias("digest"), whole_text().alias("text"))
    # Duplicates hash to the same block and are dropped there. Deduplicate hot keys beforehand to avoid skew.
    duplicate_bytes = members.groupBy("digest").agg(
        (F.sum("weight") - F.max("weight")).alias("surplus")
    )
    hot_keys = materialise(
        duplicate_bytes.filter(F.col("surplus") > block_bytes / 16), "floods"
    )
    hot_rows, other_rows = split_by_bloom_filter(texts, hot_keys, ["digest"])
    deskewed = other_rows.union(
        materialise(hot_rows.dropDuplicates(["digest"]), "originals")
    )
    by_block = deskewed.withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks))
    ).groupBy("block")
    counts = by_block.applyInArrow(
        count_shingles,
        "bucket long, block long, start long, keys binary, counts binary",
    )
    totals = counts.groupBy("bucket").applyInArrow(
        _merge_shingle_counts, "block long, places binary, totals binary"
    )
    sets = by_block.cogroup(totals.groupBy("block")).applyInArrow(
        rank_shingles,
        "digest binary, node long, size long, tokens array<long>, parities array<long>",
    )
    return ShingledCorpus(members.drop("weight"), materialise(sets, "sets"))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, concatenated, and the text index of each hash."""
    words, text_ids = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that the single window of a short text does not overlap the next text.
    positions = np.arange(len(words)) + text_ids * width
    padded = np.zeros(len(words) + (len(texts) + 1) * width, np.uint64)
    padded[positions] = word_hashes[encoded.indices.to_numpy()]
    windows = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        windows += padded[offset : offset + len(windows)]
        windows *= _HASH_MULTIPLIER
        windows ^= windows >> np.uint64(32)

    n_words = np.bincount(text_ids, minlength=len(texts))
    n_windows = np.minimum(n_words, np.maximum(n_words - width + 1, 1))
    is_window_start = ranks_within_runs(n_words) < n_windows[text_ids]
    hashes = windows[positions[is_window_start]]
    text_ids = text_ids[is_window_start]
    for start, end in pairwise(counts_to_offsets(n_windows).tolist()):
        hashes[start:end].sort()
    is_first = mark_run_starts(text_ids, hashes)
    return hashes[is_first], text_ids[is_first]


def _deduplicate_texts(texts: pa.Table) -> pa.Table:
    """Return one row per digest, sorted by digest so that the order does not depend on the input order."""
    return texts.take(np.unique(texts["digest"].to_numpy(), return_index=True)[1])


def _count_block_shingles(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Count the block's shingles. A hash's high 32 bits select the bucket, and only the low 32 bits are shuffled.

    Shingles that collide on both bucket and low bits are counted as one. This only overestimates their frequency,
    and does so consistently across blocks.
    """
    hashes = np.sort(
        shingle_hashes(_deduplicate_texts(block)["text"].combine_chunks(), width)[0]
    )
    run_starts = np.flatnonzero(mark_run_starts(hashes))
    hashes, counts = hashes[run_starts], np.diff(run_starts, append=len(hashes))
    buckets = (
        (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    ).astype(np.int64)
    starts = np.flatnonzero(mark_run_starts(buckets))
    pack = partial(_pack_segments, starts=starts)
    columns = {
        "bucket": buckets[starts],
        "block": np.full(len(starts), block["block"][0].as_py()),
        "start": starts,
    }
    return pa.table(
        columns
        | {
            "keys": pack(hashes.astype(np.uint32)),
            "counts": pack(counts.astype(np.uint32)),
        }
    )


def _merge_shingle_counts(tallies: pa.Table) -> pa.Table:
    """Sum the partial counts. Return each block's totals for shared shingles, keyed by index in its sorted hashes."""
    keys = _unpack_segments(tallies["keys"], np.uint32)
    counts = _unpack_segments(tallies["counts"], np.uint32)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(mark_run_starts(keys[order]))
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], run_starts, dtype=np.int64),
        np.diff(run_starts, append=len(keys)),
    )

    shared = np.flatnonzero(totals > 1)
    offsets = counts_to_offsets(
        pc.binary_length(tallies["keys"]).to_numpy() // keys.itemsize
    )
    source_rows = np.searchsorted(offsets, shared, side="right") - 1
    indices = (
        tallies["start"].to_numpy()[source_rows] + shared - offsets[source_rows]
    ).astype(np.uint32)
    starts = np.flatnonzero(mark_run_starts(source_rows))
    blocks = tallies["block"].to_numpy()[source_rows[starts]]
    return pa.table(
        {
            "block": blocks,
            "places": _pack_segments(indices, starts),
            "totals": _pack_segments(totals[shared], starts),
        }
    )


def _rank(
    block: pa.Table, block_totals: pa.Table, width: int, min_shared: float
) -> pa.Table:
    texts = _deduplicate_texts(block)
    hashes, text_ids = shingle_hashes(texts["text"].combine_chunks(), width)
    distinct, inverse = np.unique(hashes, return_inverse=True)
    totals = np.ones(len(distinct), np.int64)
    totals[_unpack_segments(block_totals["places"], np.uint32)] = _unpack_segments(
        block_totals["totals"], np.int64
    )
    totals = totals[inverse]

    sizes, n_shared = (
        np.bincount(ids, minlength=len(texts))
        for ids in (text_ids, text_ids[totals > 1])
    )
    is_token = (totals > 1) & (n_shared >= np.floor(min_shared * sizes))[text_ids]
    levels = (np.log2(totals[is_token] + 0.5) * _LEVELS_PER_DOUBLING).astype(np.int64)
    tokens = levels << _HASH_BITS | (
        hashes[is_token] >> np.uint64(64 - _HASH_BITS)
    ).astype(np.int64)
    text_ids = text_ids[is_token]
    offsets = counts_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    parities = np.zeros((len(texts), PARITY_WORDS), np.int64)
    np.bitwise_xor.at(
        parities, (text_ids, (tokens >> 6) % PARITY_WORDS), 1 << (tokens & 63)
    )
    return pa.table(
        {
            "digest": texts["digest"],
            "node": (block["block"][0].as_py() << 32) + np.arange(len(texts)),
            "size": sizes,
            "tokens": pa.ListArray.from_arrays(
                offsets, tokens[np.lexsort((tokens, text_ids))]
            ),
            "parities": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * PARITY_WORDS, parities.ravel()
            ),
        }
    )


def _pack_segments(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` and pack each segment into one binary value."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_segments(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
