"""Clustering of pages by structure, to find portals that can share a template. Does not use the catalogue.

Each page is represented by its markers, the same features a template refers to: table and cell classes,
row ID stems, and row width and link position. Pages with identical markers are first deduplicated into
one signature, so clustering runs on far fewer rows than there are pages.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.analytics.similar_sets import cluster_similar_sets
from bidloom.functions import outline
from bidloom.functions.arrays import index_of, let
from bidloom.functions.text import is_blank
from bidloom.operators.keyed import look_up
from bidloom.operators.pages import with_outline
from bidloom.schema import PAGE_KINDS
from bidloom.sources.scratch import materialise

MIN_SIMILARITY = 0.6


def extract_layout_markers() -> Column:
    """Extract the sorted layout markers from a page outline. Wrapper tables and plain text produce no markers."""
    table_classes = _class_markers(
        "table.", _innermost_elements("tables", "first_row", "n_rows")["classes"]
    )
    cell_classes = _class_markers("td.", F.col("cells.classes"))
    row_markers = F.flatten(
        F.transform(_innermost_elements("rows", "first_cell", "n_cells"), _row_markers)
    )
    return F.sort_array(
        F.array_compact(
            F.array_distinct(F.concat(table_classes, cell_classes, row_markers))
        )
    )


def add_layout_markers(captures: DataFrame) -> DataFrame:
    """Return one row per successfully loaded page, with its ``markers``."""
    pages = captures.filter(~is_blank("html")).select(
        "capture_id", "source", "page_kind", "html"
    )
    return (
        with_outline(pages)
        .select(
            "capture_id",
            "source",
            "page_kind",
            extract_layout_markers().alias("markers"),
        )
        .distinct()
    )


def cluster_layouts(
    pages_with_markers: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return one row per portal, page kind and layout, with the portal's template group.

    A layout is a connected component of pages, where an edge means a marker similarity of at least ``min_similarity``.
    ``layout_id`` is the layout's lowest capture ID, and ``markers`` is its most frequent signature on the portal.
    """
    page_counts = pages_with_markers.groupBy("source", "page_kind", "markers").agg(
        F.count("*").alias("n_pages"), F.min("capture_id").alias("example_capture_id")
    )
    signature_counts = materialise(page_counts, "layout-usage")
    layouts = materialise(
        look_up(
            signature_counts,
            _cluster_signatures(signature_counts, min_similarity),
            ["markers"],
        )
        .groupBy("source", "page_kind", "layout_id")
        .agg(
            F.array_join(F.max(F.struct("n_pages", "markers"))["markers"], " ").alias(
                "markers"
            ),
            F.sum("n_pages").alias("n_pages"),
            F.min("example_capture_id").alias("example_capture_id"),
        ),
        "layouts",
    )
    return look_up(layouts, _group_portals_by_template(layouts), ["source"], "left")


def _innermost_elements(
    elements_col: str, start_field: str, length_field: str
) -> Column:
    """Filter to tables or rows with none nested inside, i.e. where the next element starts after their span."""

    def is_innermost(element: Column, index: Column) -> Column:
        return F.coalesce(
            F.get(elements_col, index + 1)[start_field]
            >= element[start_field] + element[length_field],
            F.lit(True),
        )

    return F.filter(elements_col, is_innermost)


def _class_markers(prefix: str, classes: Column) -> Column:
    class_names = F.array_remove(
        F.split(F.array_join(F.array_distinct(classes), " "), r"\s+"), ""
    )
    return F.transform(class_names, lambda name: F.concat(F.lit(prefix), name))


def _row_markers(row: Column) -> Column:
    """Return width, link position and ID stem markers for a multi-cell row with a link, otherwise an empty array."""

    def build_markers(link_index: Column) -> Column:
        stem = F.lower(F.regexp_substr(row["marker"], F.lit(r"\p{L}+")))
        values_by_prefix = {"width=": row["n_cells"], "link@": link_index, "tr#": stem}
        markers = F.array(
            *(
                F.concat(F.lit(prefix), value)
                for prefix, value in values_by_prefix.items()
            )
        )
        return F.when((link_index >= 0) & (row["n_cells"] > 1), markers).otherwise(
            F.array()
        )

    has_link = F.transform(
        outline.descendant_cells(row), lambda cell: cell["n_anchors"] > 0
    )
    return let(index_of(has_link, F.lit(True)), build_markers)


def _cluster_signatures(
    signature_counts: DataFrame, min_similarity: float
) -> DataFrame:
    """Cluster the distinct signatures and return ``(markers, layout_id)`` for each."""
    signatures = materialise(
        signature_counts.groupBy("markers").agg(
            F.min("example_capture_id").alias("node")
        ),
        "signatures",
    )
    roots = cluster_similar_sets(
        signatures.withColumnRenamed("markers", "items"), min_similarity
    )
    return signatures.join(roots, "node", "left").select(
        "markers", F.coalesce("root", "node").alias("layout_id")
    )


def _group_portals_by_template(layouts: DataFrame) -> DataFrame:
    """Assign each portal a ``template_of``: the highest-coverage portal matching its main layout for all its page kinds."""
    main_layouts = (
        F.max(F.when(F.col("page_kind") == kind, F.struct("n_pages", "layout_id")))[
            "layout_id"
        ]
        for kind in PAGE_KINDS
    )
    structured_layouts = layouts.filter(
        (F.col("markers") != "") & F.col("page_kind").isin(*PAGE_KINDS)
    )
    portals = structured_layouts.groupBy("source").agg(
        F.array(*main_layouts).alias("mains"), F.sum("n_pages").alias("n_pages")
    )
    layout_subsets = (
        F.zip_with(
            "mains",
            F.lit(list(mask)),
            lambda layout, is_included: F.when(is_included, layout),
        )
        for mask in product((False, True), repeat=len(PAGE_KINDS))
    )
    coverage = F.struct(F.size(F.array_compact("mains")), "n_pages", "source")
    template_portals = (
        portals.select(
            coverage.alias("coverage"),
            F.explode(F.array(*layout_subsets)).alias("mains"),
        )
        .groupBy("mains")
        .agg(F.max("coverage")["source"].alias("template_of"))
    )
    assignments = portals.join(template_portals, "mains").select(
        "source", "template_of"
    )
    group_sizes = assignments.groupBy("template_of").agg(
        F.count("*").alias("n_template_portals")
    )
    return assignments.join(group_sizes, "template_of").withColumn(
        "needs_own_template", F.col("n_template_portals") == 1
    )
