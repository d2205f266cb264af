"""Byte-level BPE tokenisation using tiktoken and a local rank file. Requires no shuffle or download."""

import base64
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidloom.llm.texts import map_texts, slice_by_size, whole_text

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
SEGMENT_CHARS = 1 << 15

# Pre-tokenisation pattern for the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that are always a boundary between two SPLIT_PATTERN matches, regardless of the wider context.
_SAFE_BOUNDARY_RE = regex.compile(
    r"""  (?<=\P{White_Space}) (?=\p{White_Space})
        | (?<=\p{White_Space}) (?=\p{White_Space}\P{White_Space})
        | (?<=[\p{L}\p{N}]) (?=\p{P})
        | (?<=\p{L}) (?=[0-9])""",
    regex.VERBOSE,
)
_TRAILING_SPACE_RE = regex.compile(r"\p{White_Space}*\Z", regex.REVERSE)


class ByteBpeTokenizer:
    """Encodes and decodes DataFrame columns. Special-token strings are treated as ordinary text.

    Nulls are treated as empty. Each input row produces one output row, so empty input gives empty output. Other
    columns pass through unless an output column has the same name, in which case they are overwritten. The rank file
    is read only on the driver, and its fixed vocabulary is broadcast to the executors.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        segment_chars: int = SEGMENT_CHARS,
    ):
        path = (
            Path(rank_file)
            if rank_file
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
        )
        entries = (line.split() for line in path.read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._segment_chars = segment_chars
        self._splitting, self._unsplit = (
            spark.sparkContext.broadcast(
                tiktoken.Encoding(
                    path.stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
                )
            )
            for pattern in (SPLIT_PATTERN, "(?s).+")
        )

    def count(self, text: Column | str = "text") -> Column:
        """Count the tokens in each text."""
        return map_texts(
            lambda texts: pa.array(map(len, self._encode_all(texts)), pa.int64()),
            "bigint",
            text,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``token_ids``."""

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            return [pa.array(self._encode_all(texts), pa.list_(pa.int32()))]

        return _replace(
            docs, "text", whole_text(), encode_batch, "token_ids array<int>"
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace ``token_ids`` with ``decoded``, raw bytes that may end partway through a character.

        Rows containing a null or out-of-vocabulary ID decode to null.
        """

        def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
            return [
                pa.array(
                    [self._decode(ids or []) for ids in id_lists.to_pylist()],
                    pa.binary(),
                )
            ]

        return _replace(
            df, "token_ids", F.col("token_ids"), decode_batch, "decoded binary"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``packed_ids`` (little-endian 32-bit integers) and their ``decoded`` bytes in one pass."""

        def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
            id_lists = self._encode_all(texts)
            packed = [np.array(ids, "<u4").tobytes() for ids in id_lists]
            return [
                pa.array(packed, pa.binary()),
                pa.array(map(self._decode, id_lists), pa.binary()),
            ]

        return _replace(
            docs,
            "text",
            whole_text(),
            round_trip_batch,
            "packed_ids binary, decoded binary",
        )

    def _encode_all(self, texts: pa.Array) -> list[list[int]]:
        return [self._encode(text) for text in texts.to_pylist()]

    def _encode(self, text: str) -> list[int]:
        ids = []
        for segment in split_at_safe_boundaries(text, self._segment_chars):
            # Trailing whitespace is a single match, and a very long run would overflow tiktoken's regex stack.
            tail_start = _TRAILING_SPACE_RE.match(segment).start()
            if len(segment) - tail_start > self._segment_chars:
                ids += self._splitting.value.encode_ordinary(segment[:tail_start])
                ids += self._unsplit.value.encode_ordinary(segment[tail_start:])
            else:
                ids += self._splitting.value.encode_ordinary(segment)
        return ids

    def _decode(self, ids: list[int]) -> bytes | None:
        try:
            return self._splitting.value.decode_bytes(ids)
        except (KeyError, OverflowError, TypeError):
            return None


def split_at_safe_boundaries(text: str, segment_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``segment_chars`` characters.

    Encoding the segments separately produces the same tokens as encoding the whole text.
    """
    start = 0
    while len(text) - start > segment_chars and (
        boundary := _SAFE_BOUNDARY_RE.search(text, start + segment_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _replace(
    df: DataFrame,
    input_col: str,
    input_expr: Column,
    transform: Callable[[pa.Array], list[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Replace a column with computed columns. The output can be large, so each batch is yielded in slices."""
    added_schema = StructType.fromDDL(output_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, passthrough = batch[input_col], batch.drop_columns(input_col)
            sizes = (
                pc.list_value_length(values)
                if pa.types.is_list(values.type)
                else pc.binary_length(values)
            )
            for row_slice in slice_by_size(sizes):
                columns = [
                    column[row_slice] for column in passthrough.columns
                ] + transform(values[row_slice])
                yield pa.RecordBatch.from_arrays(
                    columns, passthrough.column_names + added_schema.names
                )

    input_df = df.drop(*added_schema.names).withColumn(input_col, input_expr)
    return input_df.mapInArrow(
        process_partition,
        StructType(input_df.drop(input_col).schema.fields + added_schema.fields),
    )
