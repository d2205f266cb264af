"""Column expressions over a parsed page outline; see ``markup.OUTLINE_SCHEMA`` for its columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidloom.functions.arrays import find_first, let, slice_array
from bidloom.functions.text import clean_text, null_to_empty, trimmed

# A page with fewer marked rows than this is assumed not to use row markers.
MIN_MARKED_ROWS = 3


def rows_of(table: Column) -> Column:
    """Return all descendant rows of a table, including those of nested tables."""
    return slice_array(F.col("rows"), table["first_row"], table["n_rows"])


def descendant_cells(row: Column) -> Column:
    """Return all descendant ``td`` cells of a row, including those of nested tables."""
    return slice_array(F.col("cells"), row["first_cell"], row["n_cells"])


def cell_at(row: Column, index: Column | int) -> Column:
    """Return the row's cell at a 0-based index, or null if the row has too few cells."""
    return F.when(row["n_cells"] > index, F.get("cells", row["first_cell"] + index))


def has_class(element: Column, class_name: Column) -> Column:
    """Check whether the element has this exact CSS class. The cheap checks short-circuit the split for most cells."""
    classes = element["classes"]
    return (classes == class_name) | (
        classes.contains(class_name)
        & F.array_contains(F.split(classes, r"\s+"), class_name)
    )


def first_href(cell: Column) -> Column:
    anchors = slice_array(F.col("anchors"), cell["first_anchor"], cell["n_anchors"])
    return F.when(cell["n_anchors"] > 0, F.get(F.array_compact(anchors["href"]), 0))


def cell_text_at(index: Column) -> Column:
    """Concatenate the raw text nodes of the page's cell at this index."""
    return _raw_text(F.col("cells")[index])


def cleaned_text(first_cell: Column, n_cells: Column | None = None) -> Column:
    """Return the cleaned text of a cell or span of cells. Text nodes are concatenated, and cells joined by a space."""
    text = cell_text_at(first_cell)
    if n_cells is not None:
        joined_text = F.array_join(
            F.transform(slice_array(F.col("cells"), first_cell, n_cells), _raw_text),
            " ",
        )
        text = F.when(n_cells == 1, text).otherwise(joined_text)
    return let(text, clean_text)


def cell_span_text(first_cell: Column, n_cells: Column) -> Column:
    """Return all text within a span of cells. Unlike ``cleaned_text``, this includes nested cells only once."""
    start = F.col("cells")[first_cell]["first_node"]
    ends = F.transform(
        slice_array(F.col("cells"), first_cell, n_cells),
        lambda cell: cell["first_node"] + cell["n_nodes"],
    )
    return F.array_join(
        slice_array(F.col("nodes"), start, F.array_max(ends) - start)["text"], ""
    )


def tight_text(cell: Column) -> Column:
    """Trim the cell's text nodes and join them without a separator. Used for directory pages."""
    return _trimmed_text(cell, separator="")


def spaced_text(cell: Column) -> Column:
    """Trim the cell's text nodes and join the non-blank ones with a space. Used for listing pages."""
    return _trimmed_text(cell, separator=" ")


def data_rows(
    marker: Column, min_cells: Column, is_data_row: Callable[[Column], Column]
) -> Column:
    """Return rows with enough cells whose id contains the marker, falling back to ``is_data_row`` if too few are marked."""
    marked_rows = F.filter(
        "rows", lambda row: F.lower(row["marker"]).contains(F.lower(marker))
    )
    fallback_rows = F.filter("rows", is_data_row)
    selected_rows = let(
        marked_rows,
        lambda rows: F.when(F.size(rows) >= MIN_MARKED_ROWS, rows).otherwise(
            fallback_rows
        ),
    )
    return F.filter(selected_rows, lambda row: row["n_cells"] >= min_cells)


def find_enclosing_table(label: Column) -> Column:
    """Return the innermost table enclosing the label's first occurrence, even if that is in a comment or script."""
    label_node = find_first(
        F.col("nodes"),
        lambda node: F.coalesce(node["text"], node["hidden"]).contains(label),
    )
    return F.get("tables", label_node["table_no"])


def _texts(cell: Column) -> Column:
    return slice_array(F.col("nodes"), cell["first_node"], cell["n_nodes"])["text"]


def _single_node_text(cell: Column) -> Column:
    """Return the text of a single-node cell. This fast path for the common case avoids building intermediate arrays."""
    return null_to_empty(F.col("nodes")[cell["first_node"]]["text"])


def _raw_text(cell: Column) -> Column:
    return F.when(cell["n_nodes"] == 1, _single_node_text(cell)).otherwise(
        F.array_join(_texts(cell), "")
    )


def _trimmed_text(cell: Column, separator: str) -> Column:
    fragments = F.array_remove(F.transform(_texts(cell), trimmed), "")
    return F.when(cell["n_nodes"] == 1, trimmed(_single_node_text(cell))).otherwise(
        F.array_join(fragments, separator)
    )
