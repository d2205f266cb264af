"""An exact Jaccard self-join on word shingles, after Xiao et al., "Efficient Similarity Joins" (PPJoin+, 2008).

Two sets that meet the similarity threshold must share one of their rarest shingles, so only those prefixes are joined.
The length and positional filters run in the join, and the suffix filter runs before each pair is verified once.

Near-duplicate groups do not need an all-pairs comparison. Each text is first compared only with the leader of each of
its prefix shingles, which connects most of any group in linear work. The remaining candidate pairs are then verified
if their texts are still in different groups, so the result equals the connected components of the full link graph.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.analytics.graphs import connected_components
from bidloom.llm.selection import apply_filter_decisions
from bidloom.llm.shingles import (
    BLOCK_BYTES,
    PARITY_WORDS,
    build_shingle_sets,
    text_digest,
)
from bidloom.operators.keyed import join_skewed, look_up
from bidloom.sources.scratch import materialise

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75

_SUFFIX_PARTITIONS = 16


class JaccardJoin:
    """A prefix index for a Jaccard self-join over ``(doc_id, text)``; other columns are not read.

    Each text is represented by its distinct shingles of ``width`` words, with ASCII letters lower-cased. A shorter
    text forms a single shingle. Shingles are compared by hash. Null texts and texts without words never match, not
    even their exact duplicates. Each text is shingled in full in a single task, regardless of length.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        min_similarity: float = MIN_SIMILARITY,
        block_bytes: int = BLOCK_BYTES,
    ):
        if width < 1 or not 0 < min_similarity <= 1:
            raise ValueError(
                "width must be positive, and min_similarity above 0 and at most 1"
            )
        # Store the threshold as numerator and denominator: integer comparisons keep pairs exactly at the threshold.
        self._shared, self._of = (
            Fraction(min_similarity).limit_denominator(10**6).as_integer_ratio()
        )
        self.members, self._sets = build_shingle_sets(
            docs, width, min_similarity, block_bytes
        )
        self._linkable = self._sets.filter(F.size("tokens") > 0)

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts as ``(doc_id, other_id, similarity)``.

        Each text is identified by its minimum ID. The output is quadratic in the size of a near-duplicate group;
        ``groups`` avoids that cost.
        """
        text_ids = (
            self.members.groupBy("digest")
            .agg(F.min("doc_id").alias("id"))
            .join(self._sets, "digest")
        )
        links_with_ids = look_up(
            self._all_links(), text_ids.select("node", "id"), ["node"]
        )
        return look_up(
            links_with_ids,
            text_ids.select("node", "id").toDF("other", "second_id"),
            ["other"],
        ).select(
            F.least("id", "second_id").alias("doc_id"),
            F.greatest("id", "second_id").alias("other_id"),
            (F.col("overlap") / (F.col("sizes") - F.col("overlap"))).alias(
                "similarity"
            ),
        )

    def link_counts(self) -> DataFrame:
        """Return one row per document with ``doc_id`` and ``n_links``, the number of other rows similar to it.

        Exact duplicates are counted without generating pairs. Distinct texts cost as much as they do in ``links``.
        """
        copy_counts = self.members.groupBy("digest").agg(F.count("*").alias("n_copies"))
        texts = materialise(
            copy_counts.join(self._sets.select("digest", "node", "size"), "digest"),
            "texts",
        )
        symmetric_links = self._all_links().selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbours = look_up(
            symmetric_links,
            texts.select(F.col("node").alias("other"), "n_copies"),
            ["other"],
        )
        neighbour_counts = neighbours.groupBy("node").agg(
            F.sum("n_copies").alias("n_reached")
        )
        n_links = F.when(
            F.col("size") > 0, F.col("n_copies") - 1 + F.zeroifnull("n_reached")
        ).otherwise(0)
        counts_per_text = texts.join(neighbour_counts, "node", "left").select(
            "digest", n_links.alias("n_links")
        )
        return look_up(self.members, counts_per_text, ["digest"]).select(
            "doc_id", "n_links"
        )

    def groups(self) -> DataFrame:
        """Assign each document to a near-duplicate group.

        Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``group_size``, ``kept``, ``digest``.
        ``component_id`` is the minimum ID in the connected component, and ``kept`` flags the row with that ID and any
        duplicates of that row. Null IDs sort last, so ``component_id`` is null only if every ID in the group is null.
        Empty input returns no rows.
        """
        texts = _join_roots(self._sets.select("digest", "node", "size"), self._roots())
        docs_with_roots = materialise(
            look_up(self.members, texts, ["digest"]), "groups"
        )
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("is_last"), "doc_id", "digest"
        )
        group_stats = (
            docs_with_roots.filter("size > 0")
            .groupBy("root")
            .agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
        )
        representative = F.coalesce("first", sort_key)
        return look_up(docs_with_roots, group_stats, ["root"], "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            representative["doc_id"].alias("component_id"),
            F.coalesce("n", F.lit(1)).alias("group_size"),
            (sort_key == representative).alias("kept"),
            "digest",
        )

    def _all_links(self) -> DataFrame:
        return self._verify(
            self._pairs_across(self._postings().withColumn("root", F.col("node")))
        )

    def _roots(self) -> DataFrame:
        postings = materialise(self._postings(), "postings")
        leader_pairs = materialise(self._pairs_with_leaders(postings), "pairs")
        roots = connected_components(self._verify(leader_pairs).select("node", "other"))
        remaining_pairs = self._pairs_across(_join_roots(postings, roots)).join(
            leader_pairs, ["node", "other"], "left_anti"
        )
        remaining_pairs = materialise(remaining_pairs, "pairs")
        if remaining_pairs.isEmpty():
            return roots
        return connected_components(
            roots.union(self._verify(remaining_pairs).select("node", "other"))
        )

    def _postings(self) -> DataFrame:
        """Return one row per prefix token. ``rest`` is the number of tokens left in the set, including this one."""
        prefix_length = (
            F.size("tokens")
            - F.expr(f"(size * {self._shared} + {self._of - 1}) div {self._of}")
            + 1
        )
        prefix = F.slice("tokens", 1, F.greatest(prefix_length, F.lit(0)).cast("int"))
        prefixes = self._linkable.select(
            "node", "size", F.size("tokens").alias("n_tokens"), prefix.alias("prefix")
        )
        exploded = prefixes.select(
            "node",
            "size",
            "n_tokens",
            F.posexplode("prefix").alias("position", "token"),
        )
        return exploded.selectExpr(
            "token", "node", "size", "bigint(n_tokens - position) AS rest"
        )

    def _indexed(self, postings: DataFrame) -> DataFrame:
        """Filter postings to the shorter indexing prefix, which must overlap any matching set of equal or larger size."""
        return postings.filter(
            F.col("rest") * (self._of + self._shared)
            >= 2 * self._shared * F.col("size")
        )

    def _positions_allow(self) -> Column:
        """Build the positional filter: from the first shared token, overlap is bounded by the shorter remainder."""
        total_size = F.col("size") + F.col("other_size")
        return (
            F.least("rest", "other_rest") * (self._of + self._shared)
            >= self._shared * total_size
        )

    def _lengths_allow(self) -> Column:
        return F.least("size", "other_size") * self._of >= self._shared * F.greatest(
            "size", "other_size"
        )

    def _parities_allow(self) -> Column:
        """Build the bitmap filter of Sandes et al. (2020), which prunes clusters of texts just below the threshold.

        The symmetric difference of two sets is at least the number of shingles that occur in no other text, plus the
        Hamming distance between their parity bitmaps.
        """
        xor_bit_counts = (
            F.expr(f"bit_count(parities[{word}] ^ other_parities[{word}])")
            for word in range(PARITY_WORDS)
        )
        min_difference = F.col("n_own") + F.col("other_n_own") + sum(xor_bit_counts)
        total_size = F.col("size") + F.col("other_size")
        return (
            min_difference * (self._of + self._shared)
            <= (self._of - self._shared) * total_size
        )

    def _pairs_with_leaders(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs between each set and the leader of each of its prefix tokens.

        A token's leader is the set with the smallest fraction of rarer tokens, typically the original among edited copies.
        """
        sort_key = F.struct(
            (-F.col("rest") / F.col("size")).alias("rank"), "node", "size", "rest"
        )
        leaders = (
            self._indexed(postings)
            .groupBy("token")
            .agg(F.min(sort_key).alias("leader"))
        )
        return self._candidates(
            look_up(
                postings,
                _alias_as_other(leaders.select("token", "leader.*")),
                ["token"],
            )
        )

    def _pairs_across(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs with different roots. The largest group for each token is never self-joined.

        Tokens that are still skewed are salted, so that filtering their pairs is spread across many tasks.
        """
        indexed = self._indexed(postings)
        best_case_aggs = F.min("size").alias("size"), F.max("rest").alias("rest")
        token_stats = (
            indexed.groupBy("token", "root")
            .agg(F.count("*").alias("n"), *best_case_aggs)
            .groupBy("token")
            .agg(
                F.max(F.struct("n", "root"))["root"].alias("largest"),
                F.count("*").alias("n_roots"),
                *best_case_aggs,
            )
            .withColumnsRenamed({"size": "other_size", "rest": "other_rest"})
        )
        in_largest_group = F.col("root") == F.col("largest")
        sides = F.array_compact(
            F.array(
                F.when(~in_largest_group, True), F.when(F.col("n_roots") > 1, False)
            )
        )
        # Prune postings that fail the positional filter even against the token's best-case size and remainder.
        viable_postings = look_up(postings, token_stats, ["token"]).filter(
            self._positions_allow()
        )
        probes = materialise(
            viable_postings.select(
                *postings.columns, "largest", F.explode(sides).alias("side")
            ),
            "probes",
        )
        probed_postings = look_up(
            indexed, probes.select("token", "largest").distinct(), ["token"]
        )

        signatures = self._linkable.select(
            "node", (F.col("size") - F.size("tokens")).alias("n_own"), "parities"
        )
        index_side = _alias_as_other(
            probed_postings.withColumn("side", in_largest_group)
            .drop("largest")
            .join(signatures, "node")
        )
        join_key = F.struct("token", "side")
        probe_side = materialise(
            probes.join(signatures, "node").withColumn("meeting", join_key), "seekers"
        )
        index_side = materialise(
            index_side.withColumn("meeting", join_key).drop("token", "side"), "sought"
        )
        joined = join_skewed(probe_side, index_side, "meeting")
        is_ordered_cross_pair = F.expr(
            "root != other_root AND (other_size < size OR other_size = size AND other < node)"
        )
        return self._candidates(
            joined.filter(is_ordered_cross_pair & self._parities_allow())
        )

    def _candidates(self, joined: DataFrame) -> DataFrame:
        """Apply the length and positional filters and deduplicate pairs, keeping the rarest token each joined on."""
        filtered = joined.filter(
            (F.col("node") != F.col("other"))
            & self._lengths_allow()
            & self._positions_allow()
        )
        pair = F.greatest("node", "other").alias("node"), F.least(
            "node", "other"
        ).alias("other")
        total_size = (F.col("size") + F.col("other_size")).alias("sizes")
        return (
            filtered.select(*pair, total_size, "token")
            .groupBy("node", "other", "sizes")
            .agg(F.min("token").alias("token"))
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        tokens = self._linkable.select("node", "tokens")
        pairs_with_tokens = pairs.join(tokens, "node").join(
            tokens.toDF("other", "other_tokens"), "other"
        )
        divisor = self._of + self._shared
        return pairs_with_tokens.withColumn(
            "needed", F.expr(f"(sizes * {self._shared} + {divisor - 1}) div {divisor}")
        ).mapInArrow(
            _verify_candidate_pairs, "node long, other long, sizes long, overlap long"
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Keep the row with the minimum ID from each group in ``JaccardJoin.groups``, with all columns unchanged."""
    groups = JaccardJoin(docs, width, min_similarity).groups()
    decisions = materialise(
        groups.withColumnRenamed("digest", "fingerprint"), "verdicts"
    )
    return apply_filter_decisions(
        docs,
        text_digest(),
        decisions.filter("group_size > 1"),
        decisions.filter("kept"),
        once=True,
    )


def suffix_overlap_bound(
    tokens: np.ndarray, other_tokens: np.ndarray, met_at: int
) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted sets, using only binary search.

    Both sets are partitioned at the same pivots, taken from the suffix that starts at the shared token ``met_at``.
    The overlap within each partition is at most the size of its smaller side.
    """
    suffix = tokens[tokens.searchsorted(met_at) :]
    pivots = suffix[:: len(suffix) // _SUFFIX_PARTITIONS + 1]
    boundaries = np.array(
        [[0, *side.searchsorted(pivots), len(side)] for side in (tokens, other_tokens)]
    )
    return (boundaries[:, 1:] - boundaries[:, :-1]).min(axis=0).sum()


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        min_overlaps = batch["needed"].to_numpy()
        overlaps = np.zeros(len(batch), np.int64)
        pairs = zip(
            _iter_numpy_arrays(batch["tokens"]),
            _iter_numpy_arrays(batch["other_tokens"]),
            batch["token"].to_numpy(),
            strict=True,
        )
        for row, (tokens, other_tokens, shared_token) in enumerate(pairs):
            if (
                suffix_overlap_bound(tokens, other_tokens, shared_token)
                >= min_overlaps[row]
            ):
                overlaps[row] = len(
                    np.intersect1d(tokens, other_tokens, assume_unique=True)
                )
        with_overlap = batch.select(["node", "other", "sizes"]).append_column(
            "overlap", pa.array(overlaps)
        )
        yield with_overlap.filter(overlaps >= min_overlaps)


def _iter_numpy_arrays(list_array: pa.ListArray) -> Iterator[np.ndarray]:
    values = list_array.values.to_numpy()
    return (values[start:end] for start, end in pairwise(list_array.offsets.to_numpy()))


def _join_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _alias_as_other(postings: DataFrame) -> DataFrame:
    columns_to_prefix = ("size", "rest", "root", "n_own", "parities")
    return postings.withColumnsRenamed(
        {"node": "other"} | {name: f"other_{name}" for name in columns_to_prefix}
    )
