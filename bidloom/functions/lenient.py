"""A built-in lenient listing parser that also serves as an example of a custom one; see ``catalog.CustomParsers``."""

import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

from bidloom.functions import markup

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_CELLS, _TITLE_CELL = 6, 4
# Patterns for a tender ID (allowing a mixed-case organisation code) and for the detail link marker.
_TENDER_ID_RE = re.compile(r"\d{4}_[A-Za-z0-9]+_\d+_\d+")
_DETAIL_LINK_RE = re.compile("service=direct", re.IGNORECASE | re.ASCII)


def lenient_listing(html: str) -> Iterator[dict[str, str | None]]:
    """Parse tenders from a listing page that only loosely follows the standard layout.

    Any row with at least six direct cells is parsed, with or without a row marker; cells of nested tables do not affect
    cell positions. IDs and links may be in any case, and the detail link need not be the first link in the title cell.
    """
    nodes, anchors, cells, rows, _ = next(markup.outlines([html]))
    for direct_cells in markup.get_direct_cells(rows):
        if len(direct_cells) >= _MIN_CELLS:
            _, first_node, n_nodes, first_anchor, n_anchors = cells[
                direct_cells[_TITLE_CELL]
            ]
            texts = (
                text.strip()
                for text, *_ in nodes[first_node : first_node + n_nodes]
                if text
            )
            title = " ".join(filter(None, texts))
            links = (
                href
                for href, *_ in anchors[first_anchor : first_anchor + n_anchors]
                if href
            )
            yield {
                "title": title,
                "tender_id": "".join(_TENDER_ID_RE.findall(title)[-1:]),
                "href": next(filter(_DETAIL_LINK_RE.search, links), None),
            }
