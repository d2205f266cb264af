"""Deduplicate repeated passages across a corpus by compacting its De Bruijn graph.

Each window of k words is an edge, and each text is a walk. A passage shared by many texts is a long run of repeated
edges along which no walk joins, leaves, begins or ends. Such a run is compacted into one path, so it is verified and
deduplicated once per occurrence, not once per word. As in TwoPaCo (Minkin et al., 2017), junctions are found first,
and a path is the part of a walk between two junctions. Paths are never extended edge by edge, however long they are.

1. A node is a junction if it is repeated and its occurrences lack a common context. Minimizers, a fifth as many as the
   nodes, are tested first, which rules out all unique text and the interior of every long repeat.
2. The remaining nodes are tested directly.
3. Joining the junctions back to the walks splits the walks into segments. Joining the segments to the repeated edges
   keeps those shared by several walks, each of which is one occurrence of a whole path.
4. The words at each path's positions are read again, and paths are equal only if their digests match, so a hash
   collision cannot cause an incorrect removal.
5. All occurrences of a path except the earliest are removed.

Texts are shuffled once, into blocks of bounded size that all steps read. A block emits one row per distinct minimizer
or node, and hot edges are pre-aggregated or split, so even a passage in a third of all texts overloads no task.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from bidloom.llm.texts import whole_text
from bidloom.llm.walks import NO_CONTEXT, Walks
from bidloom.operators.keyed import look_up, split_by_bloom_filter
from bidloom.sources.scratch import materialise

WINDOW_WORDS = 20
BLOCK_BYTES = 2 << 20

_TEXT_OVERHEAD = 64
_OCCURRENCES_SCHEMA = "block bigint, key bigint, n bigint, context bigint"
_PATH_SCHEMA = "block bigint, first int, last int"
_CLEANED_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start bigint, length bigint>>,
    text string"""


class DeBruijnGraph:
    """The repeated part of the De Bruijn graph of a ``(doc_id, text)`` table. Words are split on ASCII whitespace.

    A null text is treated as empty, and a text of fewer than ``k`` words has no windows. Each text is processed in full
    by one task, whatever its length. Every row is a separate text. Rows are ordered by ``doc_id``, nulls last, with
    ties broken by a hash of the text, so only one of a set of duplicate rows keeps its words. Other columns are
    ignored, and empty input gives an empty result.
    """

    def __init__(
        self, docs: DataFrame, k: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
    ):
        if k < 2:
            raise ValueError(f"a window has at least two words, not {k}")
        self.k = k
        self._blocks = _partition_into_blocks(docs, block_bytes)

    def junctions(self) -> DataFrame:
        """Return ``(block, key)``: the hash of each junction node, for every block in which it occurs."""
        minimizers = _find_branching_keys(
            self._walk(Walks.minimizers, _OCCURRENCES_SCHEMA)
        )
        return _find_branching_keys(
            self._walk(Walks.nodes, _OCCURRENCES_SCHEMA, minimizers)
        )

    def paths(self) -> DataFrame:
        """Return ``(block, first, last)``: the first and last edge positions of each occurrence of a compacted path."""
        segments = self._walk(
            Walks.stretches, f"{_PATH_SCHEMA}, edge bigint", self.junctions()
        )
        repeated_edges = segments.groupBy("edge").count().filter("count > 1")
        return look_up(segments, repeated_edges.hint("merge"), ["edge"]).select(
            "block", "first", "last"
        )

    def deduplicate(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_removed``, removed word ``spans`` and remaining ``text``.

        A word is removed if it lies in a window that also occurs earlier in the corpus. Windows are matched against
        the original input, not the deduplicated text. The remaining words are joined with single spaces.
        """
        paths = self.paths()
        digests = self._walk(
            Walks.spell,
            f"{_PATH_SCHEMA}, doc_id bigint, fingerprint bigint, digest binary",
            paths,
        )
        sort_key = F.struct(F.isnull("doc_id"), "doc_id", "fingerprint", *paths.columns)
        first_occurrences = (
            digests.groupBy("digest")
            .agg(F.min(sort_key).alias("origin"))
            .select("origin.*")
        )
        signed_paths = paths.withColumn("sign", F.lit(1)).union(
            first_occurrences.select(*paths.columns, F.lit(-1))
        )
        return self._walk(Walks.without, _CLEANED_SCHEMA, signed_paths)

    def _walk(
        self,
        method: Callable[..., pa.Table],
        schema: str,
        block_rows: DataFrame | None = None,
    ) -> DataFrame:
        """Apply a ``Walks`` method to each block, cogrouped with ``block_rows`` if given."""
        k = self.k
        if block_rows is None:
            return self._blocks.applyInArrow(
                lambda texts: method(Walks(texts, k)), schema
            )
        cogrouped = self._blocks.cogroup(block_rows.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda texts, rows: method(Walks(texts, k), rows), schema
        )


def _partition_into_blocks(docs: DataFrame, block_bytes: int) -> GroupedData:
    """Group the texts into blocks by a hash of ``doc_id``. Hot IDs are salted with a row number to avoid skew."""
    texts = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    size = F.octet_length("text") + _TEXT_OVERHEAD
    id_sizes = texts.groupBy("doc_id").agg(
        F.sum(size).alias("weight"), (F.sum(size) - F.max(size)).alias("surplus")
    )
    is_hot_key = F.col("surplus") > block_bytes / 4
    total_bytes, has_hot_keys = id_sizes.agg(
        F.zeroifnull(F.sum("weight")), F.bool_or(is_hot_key)
    ).first()
    salted = texts.withColumn("row_no", F.lit(0).cast("bigint"))
    if has_hot_keys:
        hot_rows, other_rows = split_by_bloom_filter(
            salted, materialise(id_sizes.filter(is_hot_key), "floods"), ["doc_id"]
        )
        salted = other_rows.union(
            materialise(
                hot_rows.withColumn("row_no", F.monotonically_increasing_id()),
                "flooding",
            )
        )
    block = F.pmod(
        F.xxhash64("doc_id", "row_no"), F.lit(total_bytes // block_bytes + 1)
    ).alias("block")
    return salted.select(
        block, "doc_id", F.xxhash64("text").alias("fingerprint"), "text"
    ).groupBy("block")


def _find_branching_keys(occurrences: DataFrame) -> DataFrame:
    """Return ``(block, key)`` for repeated keys that lack a common context. A key has at most one row per block."""
    key_window = Window.partitionBy("key")
    min_context = F.min("context").over(key_window)
    max_context = F.max("context").over(key_window)
    is_branching = (F.sum("n").over(key_window) > 1) & (
        (min_context != max_context) | (min_context == NO_CONTEXT)
    )
    return (
        occurrences.withColumn("branches", is_branching)
        .filter("branches")
        .select("block", "key")
    )
