"""Forest roots and connected components, computed with iterative joins over narrow ID tables.

Each iteration is materialised to shared storage, so the query plan does not grow and losing an executor
recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.operators.keyed import look_up
from bidloom.sources.scratch import drop_scratch_table, materialise


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for each non-root node of a forest given as ``(node, parent)`` edges.

    Uses pointer jumping, so a path of length n takes about log2(n) iterations.
    """
    ancestors = materialise(
        parents.select("node", F.col("parent").alias("root"), F.lit(1).alias("depth")),
        "ancestors",
    )
    max_depth = 1
    # A node whose depth is below the maximum for this iteration has already reached its root.
    while not ancestors.filter(F.col("depth") == max_depth).isEmpty():
        next_hops = ancestors.toDF("root", "next_root", "next_depth")
        is_active = F.col("depth") == max_depth
        advanced = look_up(
            ancestors.filter(is_active), next_hops, ["root"], "left"
        ).select(
            "node",
            F.coalesce("next_root", "root"),
            F.col("depth") + F.zeroifnull("next_depth"),
        )
        previous = ancestors
        ancestors = materialise(
            ancestors.filter(~is_active).union(advanced), "ancestors"
        )
        drop_scratch_table(previous)
        max_depth *= 2
    return ancestors


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list, where ``root`` is the smallest node in the component.

    Root nodes get no row of their own. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count and converge quickly.
    """
    oriented = links.select(
        F.greatest(*links.columns).alias("node"), F.least(*links.columns).alias("root")
    )
    edges = materialise(
        oriented.filter(F.col("node") != F.col("root")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        previous = edges
        edges = materialise(_small_star(_large_star(edges)), "edges")
        drop_scratch_table(previous)
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        look_up(edges, min_neighbours, ["root"], "left")
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        look_up(edges, _get_min_neighbours(edges), ["node"])
        .select(src_node, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    unconverged = (
        endpoints.groupBy("id")
        .agg(((F.max("points") == 1) & (F.count("*") > 1)).alias("tangled"))
        .filter("tangled")
    )
    return unconverged.isEmpty()
