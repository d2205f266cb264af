"""Represent one partition of a host's pages as a token stream, and find the substrings repeated across pages."""

import json
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from bidloom.llm.hashing import hash_windows, hash_words, reduce_sliding_windows
from bidloom.llm.html_blocks import Block, select_main_blocks, extract_text_blocks
from bidloom.llm.suffix_arrays import count_pages_per_substring
from bidloom.llm.texts import counts_to_offsets, split_words

# XOR masks for token hashes, so that page ends are distinct and the same words differ inside and outside an article.
_PAGE_END = np.uint64(1 << 63)
_OPEN_TEXT = np.uint64(1 << 62)


class RepetitionConfig(NamedTuple):
    """Thresholds for detecting repeated blocks.

    A block is covered if at least a ``coverage`` fraction of its words lie in shared substrings of ``min_tokens`` or
    more tokens. It belongs to the template if those substrings appear on at least a ``template_share`` fraction of
    the pages, and on at least ``template_pages`` pages.
    """

    min_tokens: int = 6
    coverage: float = 0.8
    template_share: float = 0.6
    template_pages: int = 5


def pack_pages(htmls: pa.Array) -> pa.Array:
    """Parse HTML into compressed text blocks. This runs map-side, so that only compressed text is shuffled."""
    compress = zstandard.ZstdCompressor(level=1).compress
    serialised = (
        json.dumps(extract_text_blocks(html), ensure_ascii=False).encode()
        for html in htmls.to_pylist()
    )
    return pa.array(map(compress, serialised), pa.binary())


class _Tokens(NamedTuple):
    hashes: np.ndarray
    pages: np.ndarray
    is_open: np.ndarray
    word_slots: np.ndarray
    word_blocks: np.ndarray


class PageStream:
    """The token stream for one partition of a host's pages.

    Input rows hold ``(host, part, n_parts, page_id, url, blocks)`` and the ``content`` hash. In the stream, each
    block's words sit between two markup tokens, and each page ends with its own separator token. A ``key`` is the
    hash of a substring of ``min_tokens`` tokens. The tables passed to the methods hold these keys, as well as the
    ``content`` hashes of duplicate pages that are counted in another partition.
    """

    def __init__(self, rows: pa.Table, repetition: RepetitionConfig):
        self.rows = rows
        self.repetition = repetition
        deserialised = map(
            json.loads,
            map(zstandard.ZstdDecompressor().decompress, rows["blocks"].to_pylist()),
        )
        self.pages = [
            (list(map(Block._make, blocks)), zone) for blocks, zone in deserialised
        ]
        self.blocks = [block for blocks, _ in self.pages for block in blocks]

    def propose(self, duplicates: pa.Table) -> pa.Table:
        """Return this partition's candidate template substrings as ``(host, part, key, excess)``.

        ``excess`` is the substring's page count minus half of ``template_share`` times the partition's page count.
        """
        is_counted = ~_is_in_table(self.rows["content"], duplicates)
        starts, n_pages = self._substrings(is_counted)
        excess = n_pages - self.repetition.template_share / 2 * len(
            self.rows["content"].filter(is_counted).unique()
        )
        # Most hosts have only a few pages, all in one partition, so a template can be ruled out locally.
        can_reach_min_pages = (n_pages >= self.repetition.template_pages) | (
            self.rows["n_parts"][0].as_py() > 1
        )
        is_candidate = (excess > 0) & can_reach_min_pages
        return self._table(
            key=self._keys[starts[is_candidate]], excess=excess[is_candidate]
        )

    def tally(self, duplicates_and_candidates: pa.Table) -> pa.Table:
        """Return ``(host, part, key, n_pages)`` for the candidate substrings and for all that overlap open text."""
        if not len(duplicates_and_candidates) and not any(
            block.is_open for block in self.blocks
        ):
            return self._table(key=np.empty(0, np.int64), n_pages=np.empty(0, np.int64))
        starts, n_pages = self._substrings(
            ~_is_in_table(self.rows["content"], duplicates_and_candidates)
        )
        is_open = reduce_sliding_windows(
            self._tokens.is_open, self.repetition.min_tokens, np.logical_or
        )[starts]
        should_emit = is_open | _is_in_table(
            self._keys[starts], duplicates_and_candidates
        )
        return self._table(
            key=self._keys[starts[should_emit]], n_pages=n_pages[should_emit]
        )

    def clean(self, shared_substrings: pa.Table) -> pa.Table:
        """Return each page's main text, given ``(key, is_template)`` for substrings on two or more of the host's pages."""
        is_template = self._covered_by(
            shared_substrings.filter(shared_substrings["is_template"])
        )
        is_repeated = (
            self._covered_by(shared_substrings)
            & np.array([block.is_open for block in self.blocks], bool)
            | is_template
        )
        spans = [
            slice(*span)
            for span in pairwise(
                counts_to_offsets([len(blocks) for blocks, _ in self.pages]).tolist()
            )
        ]
        texts = [
            "\n\n".join(
                select_main_blocks(
                    blocks, zone, is_repeated[span].tolist(), is_template[span].tolist()
                )
            )
            for (blocks, zone), span in zip(self.pages, spans, strict=True)
        ]
        cleaned = self.rows.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
        return cleaned.append_column(
            "n_repeated_blocks", pa.array([is_repeated[span].sum() for span in spans])
        )

    def _substrings(self, is_counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one start offset per distinct substring, and the number of distinct counted pages that contain it."""
        content_ids = np.where(
            is_counted, np.unique(self.rows["content"], return_inverse=True)[1], -1
        )
        return count_pages_per_substring(
            self._tokens.hashes,
            content_ids[self._tokens.pages],
            self.repetition.min_tokens,
        )

    def _covered_by(self, substrings: pa.Table) -> np.ndarray:
        if not len(substrings):
            return np.zeros(len(self.blocks), bool)
        width = self.repetition.min_tokens
        is_covered = reduce_sliding_windows(
            np.pad(_is_in_table(self._keys, substrings), width - 1),
            width,
            np.logical_or,
        )
        n_covered = np.bincount(
            self._tokens.word_blocks, is_covered[self._tokens.word_slots]
        )
        return n_covered >= self.repetition.coverage * np.bincount(
            self._tokens.word_blocks
        )

    @cached_property
    def _keys(self) -> np.ndarray:
        return hash_windows(self._tokens.hashes, self.repetition.min_tokens).view(
            np.int64
        )

    @cached_property
    def _tokens(self) -> _Tokens:
        words, word_blocks = split_words(
            pa.array([block.text for block in self.blocks], pa.string())
        )
        block_pages = np.repeat(
            np.arange(len(self.pages)), [len(blocks) for blocks, _ in self.pages]
        )
        block_sizes = np.bincount(word_blocks, minlength=len(self.blocks)) + 2
        token_pages = np.repeat(
            np.arange(len(self.pages)),
            np.bincount(block_pages, block_sizes, len(self.pages)).astype(int) + 1,
        )
        block_positions = np.arange(block_sizes.sum()) + np.repeat(
            block_pages, block_sizes
        )
        word_positions = block_positions[np.arange(len(words)) + 2 * word_blocks + 1]

        hashes = (
            self.rows["content"].to_numpy().view(np.uint64)[token_pages] ^ _PAGE_END
        )
        hashes[block_positions] = np.repeat(
            [block.style for block in self.blocks], block_sizes
        )
        hashes[word_positions] = hash_words(words)
        is_open = np.zeros(len(token_pages), bool)
        is_open[block_positions] = np.repeat(
            [block.is_open for block in self.blocks], block_sizes
        )
        return _Tokens(
            hashes ^ is_open * _OPEN_TEXT,
            token_pages,
            is_open,
            word_positions,
            word_blocks,
        )

    def _table(self, **columns: np.ndarray) -> pa.Table:
        partition_columns = {
            name: pa.repeat(self.rows[name][0], len(columns["key"]))
            for name in ("host", "part")
        }
        return pa.table(partition_columns | columns)


def _is_in_table(keys: np.ndarray | pa.ChunkedArray, table: pa.Table) -> np.ndarray:
    return np.asarray(pc.is_in(keys, table["key"]))
