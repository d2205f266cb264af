"""Exact single-linkage clustering of small sets by Jaccard similarity, without enumerating all similar pairs.

Two similar sets must share one of their rarest items, so only those prefixes are joined (Xiao et al., "Efficient
Similarity Joins", 2008). Each set is first compared only with one leader set per prefix item, which connects a
cluster of near-duplicates in linear time. After that, only sets that are still in different clusters are compared.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.analytics.graphs import connected_components
from bidloom.operators.keyed import first_per_key, join_skewed, look_up
from bidloom.sources.scratch import materialise


def cluster_similar_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``connected_components`` of similar ``(node, items)`` rows. Each node's items must be distinct.

    The threshold is inclusive. Empty and null sets never match.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1: {min_similarity}"
        )
    numerator, denominator = (
        Fraction(min_similarity).limit_denominator(10**6).as_integer_ratio()
    )
    size, suffix_length = F.col("size"), F.col("rest")
    postings = materialise(
        _postings(sets).filter(suffix_length * denominator >= numerator * size),
        "postings",
    )
    # This shorter index prefix is enough to find any similar set of equal or larger size.
    is_indexed = suffix_length * (denominator + numerator) >= 2 * numerator * size
    overlap = F.size(F.array_intersect("items", "other.items")).cast("bigint")
    is_similar = overlap * (denominator + numerator) >= numerator * (
        size + F.col("other.size")
    )

    leaders = materialise(
        first_per_key(
            postings.filter(is_indexed), ["item"], [size / suffix_length, "node"]
        ),
        "leaders",
    )
    leader_matches = look_up(postings, _alias_as_other(leaders), ["item"]).filter(
        is_similar
    )
    roots = connected_components(_pairs_to_edges(leader_matches))

    leader_roots = _join_roots(leaders, roots).select(
        "item", F.col("root").alias("leading_root")
    )
    with_roots = materialise(
        look_up(_join_roots(postings, roots), leader_roots, ["item"]), "placed"
    )
    # Split the postings to avoid a self-join of the leader's cluster.
    in_cluster = with_roots.filter("root = leading_root")
    out_of_cluster = with_roots.filter("root != leading_root")
    candidate_pairs = join_skewed(
        out_of_cluster, _alias_as_other(with_roots.filter(is_indexed)), "item"
    ).union(
        join_skewed(
            in_cluster, _alias_as_other(out_of_cluster.filter(is_indexed)), "item"
        )
    )
    cross_cluster_matches = candidate_pairs.filter(
        (F.col("root") != F.col("other.root")) & is_similar
    )
    return connected_components(roots.union(_pairs_to_edges(cross_cluster_matches)))


def _postings(sets: DataFrame) -> DataFrame:
    """Return one row per item of each set. ``rest`` is the item's 1-based rank in its set, most frequent first."""
    exploded = sets.select("node", F.explode("items").alias("item"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "item")
    with_counts = look_up(exploded, exploded.groupBy("item").count(), ["item"])
    ranked = with_counts.select(
        "node",
        "item",
        F.row_number().over(frequency_window).cast("bigint").alias("rest"),
    )
    return ranked.join(
        sets.select("node", "items", F.size("items").cast("bigint").alias("size")),
        "node",
    )


def _join_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _alias_as_other(postings: DataFrame) -> DataFrame:
    return postings.select("item", F.struct("*").alias("other"))


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select("node", F.col("other.node").alias("other"))
