"""Parse HTML into an outline of where a page's tables, rows, cells and anchors begin and end.

This is the only step that runs in Python: handling nesting with implied end tags requires a stack, which column
expressions lack. All interpretation (selecting rows, mapping captions to fields) is done in Spark on the outline.

An element's descendants are contiguous in document order, so it references them by a span (0-based ``first_*``
index and ``n_*`` count). The outline size therefore stays linear in the page size, however deeply tables are nested.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from html import unescape
from html.entities import html5
from itertools import zip_longest

# A node holds either ``text`` or, for comments, scripts, styles and the title, ``hidden``.
# An anchor's ``label`` is its first direct text node.
OUTLINE_SCHEMA = """
    nodes   array<struct<text: string, hidden: string, table_no: int>>,
    anchors array<struct<href: string, classes: string, disabled: boolean, label: string>>,
    cells   array<struct<classes: string, first_node: int, n_nodes: int, first_anchor: int, n_anchors: int>>,
    rows    array<struct<marker: string, first_cell: int, n_cells: int>>,
    tables  array<struct<classes: string, first_row: int, n_rows: int>>
"""

# Table nesting levels, raw text elements (content is not markup) and void elements (no content).
_OUTSIDE, _TABLE, _GROUP, _ROW, _CELL = range(5)
_TABLE_TAG_LEVELS = {
    "table": _TABLE,
    "tbody": _GROUP,
    "thead": _GROUP,
    "tfoot": _GROUP,
    "tr": _ROW,
    "td": _CELL,
    "th": _CELL,
}
_RAW_TEXT_ELEMENTS = ("script", "style", "title", "textarea")
_VOID_ELEMENTS = (
    "area",
    "base",
    "br",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
)
_COMMENT_TAG = "!"
_SINGLE_TOKEN_TAGS = {"", _COMMENT_TAG, *_RAW_TEXT_ELEMENTS, *_VOID_ELEMENTS}
# Tags that browsers ignore inside the body, and end tags that implicitly create an element if none is open.
_DOCUMENT_TAGS = {"html", "head", "body"}
_IMPLICITLY_OPENED_TAGS = {"p", "br"}
# The outline stores attributes only for these elements.
_ELEMENTS_WITH_PARSED_ATTRIBUTES = {"a", "table", "tr", "td"}

_REGEX_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
_TAG_REST_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?[^>=]*+)*+>?"""
_ELEMENT_PATTERN_TEMPLATE = (
    r"{0}(?=[\s/>])" + _TAG_REST_PATTERN + r".*?(?:</{0}(?=[\s/>])[^>]*>?|\Z)"
)
_RAW_TEXT_ELEMENT_PATTERN = "|".join(
    map(_ELEMENT_PATTERN_TEMPLATE.format, _RAW_TEXT_ELEMENTS)
)
_HEAD_ELEMENT_PATTERN = "|".join(
    map(
        _ELEMENT_PATTERN_TEMPLATE.format,
        ("script", "style", "title", "noscript", "noframes", "template"),
    )
)
_MARKUP_PATTERN = rf"/[a-z]{_TAG_REST_PATTERN}|{_RAW_TEXT_ELEMENT_PATTERN}|[a-z]{_TAG_REST_PATTERN}|!(?=--).*?(?:--!?>|\Z)|[!?/][^>]*>?"
# Most cells contain only text. These plain cells are matched as a single token and never pushed onto the stack.
_PLAIN_CELL_PATTERN = (
    rf"""(td(?>>| class="[^"]*+">|(?=\s){_TAG_REST_PATTERN}))([^<]*+)</td>"""
)
# A <tr> implies the </tr> directly before it. Tags without attributes are tried before the general patterns.
_TOKEN_RE = re.compile(
    rf"<(?:{_PLAIN_CELL_PATTERN}|(?:/tr><(?=tr[\s>])|)(tr>|/[a-z]++>|{_MARKUP_PATTERN}))",
    _REGEX_FLAGS,
)
_MARKUP_RE = re.compile(rf"<(?:{_MARKUP_PATTERN})", _REGEX_FLAGS)
# The head ends at its end tag, or at the first text or element that is not allowed in it.
_HEAD_RE = re.compile(
    rf"(?:[\s\ufeff]++|<(?:{_HEAD_ELEMENT_PATTERN}"
    rf"|(?:html|head|meta|link|base)(?=[\s/>]){_TAG_REST_PATTERN}|!(?=--).*?(?:--!?>|\Z)|[!?][^>]*>?))*+",
    _REGEX_FLAGS,
)
_TAG_RE = re.compile(
    rf"(/?)([a-z][^\s/>]*)({_TAG_REST_PATTERN})(.*?)(?:</\2(?=[\s/>])[^>]*>?)?\Z",
    _REGEX_FLAGS,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", _REGEX_FLAGS
)
_ENTITY_RE = re.compile(r"&(#\w++;?|\w++(?:;|(?!=)))", _REGEX_FLAGS)
_LONG_CHAR_REF_RE = re.compile(r"&#0*(\d{1,8})\d*", _REGEX_FLAGS)


def outlines(pages: Iterable[str | None]) -> Iterator[tuple]:
    """Parse each page into an ``OUTLINE_SCHEMA`` tuple. Tags repeat often, so parsed tags are kept in an LRU cache."""
    parse_tag = lru_cache(maxsize=512)(_parse_tag)
    return (_parse_outline(html or "", parse_tag) for html in pages)


def guarded_outlines(
    pages: Iterable[str | None], prepare: Callable[[str], str] | None = None
) -> Iterator[tuple]:
    """Like ``outlines``, with optional preprocessing and a trailing error field. Failed pages yield an empty outline."""
    parse_tag = lru_cache(maxsize=512)(_parse_tag)
    for html in pages:
        try:
            yield *_parse_outline(
                prepare(html or "") if prepare else html or "", parse_tag
            ), None
        except Exception as error:
            yield [], [], [], [], [], f"{type(error).__name__}: {error}"


def body_texts(
    pages: Iterable[str | None], phrases: Sequence[str] = ()
) -> Iterator[tuple[str]]:
    """Return each page's text nodes joined by spaces, excluding the head, comments, scripts and styles.

    If lower-case ``phrases`` are given, pages that cannot contain any of them skip parsing and yield an empty string.
    """

    def may_contain_phrase(body: str) -> bool:
        compact_text = "".join(_decode(_MARKUP_RE.sub(" ", body)).lower().split())
        return (
            any(phrase.replace(" ", "") in compact_text for phrase in phrases)
            or "<textarea" in body.lower()
        )

    bodies = (html[_HEAD_RE.match(html).end() :] if html else "" for html in pages)
    candidate_bodies = (
        body if not phrases or may_contain_phrase(body) else "" for body in bodies
    )
    return (
        (" ".join(node[0] for node in outline[0] if node[0]),)
        for outline in outlines(candidate_bodies)
    )


def get_direct_cells(rows: list[tuple]) -> list[list[int]]:
    """Return the indices of each outline row's direct cells, excluding the cells of nested rows."""
    direct_cells = [[] for _ in rows]
    open_rows = []
    cell_index = 0
    for row_index, (_, first_cell, n_cells) in enumerate([*rows, (None, math.inf, 0)]):
        while open_rows and cell_index < first_cell:
            parent_index, end = open_rows[-1]
            direct_cells[parent_index] += range(cell_index, min(end, first_cell))
            cell_index = max(cell_index, min(end, first_cell))
            if end <= first_cell:
                open_rows.pop()
        open_rows.append((row_index, first_cell + n_cells))
    return direct_cells


class _NonTableElementStack:
    """A stack of open non-table elements. Anchor entries also store their index in the page's anchor list."""

    def __init__(self):
        self.stack, self.counts = [], {}

    def open(self, name: str, anchor_index: int | None = None) -> None:
        self.stack.append((name, anchor_index))
        self.counts[name] = self.counts.get(name, 0) + 1

    def close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, along with its descendants."""
        n_open = self.counts.get(name)
        while n_open and self.counts[name] == n_open:
            self.counts[self.stack.pop()[0]] -= 1

    def close_all(self) -> None:
        if self.stack:
            self.stack, self.counts = [], {}

    def innermost_anchor(self) -> int | None:
        return self.stack[-1][1] if self.stack else None


class _TableNestingState:
    """Parser state that tracks open table elements, following browser rules for opening and closing them."""

    def __init__(self):
        self.nodes = []
        self.anchors = []
        self.cells = []
        self.rows = []
        self.tables = []
        self.level, self.table_no = _OUTSIDE, None
        self._open = []
        # Non-table elements open inside the innermost table element, and the saved stack outside each open table.
        self.others = _NonTableElementStack()
        self._outer_others = []

    def ignores(self, name: str, is_end_tag: bool, level: int) -> bool:
        """Return whether a browser would ignore this tag, merging the text on both sides of it into one node."""
        if level and is_end_tag:
            return self.level < level or self._open[level - self.level - 1][0] != name
        if level:
            return level > _TABLE and not self.level
        return (
            name in _DOCUMENT_TAGS
            or is_end_tag
            and not self.others.counts.get(name)
            and name not in _IMPLICITLY_OPENED_TAGS
        )

    def add_text(self, text: str) -> None:
        self.nodes.append((text, None, self.table_no))
        if (index := self.others.innermost_anchor()) is not None and self.anchors[
            index
        ][3] is None:
            self.anchors[index] = (*self.anchors[index][:3], text)

    def start(self, name: str, level: int, attributes: dict[str, str]) -> None:
        if level == _TABLE and self.level not in (_OUTSIDE, _CELL):
            self.close(_TABLE)
        if level == _TABLE or self.descend_to(level - 1):
            self._push(name, level, attributes)

    def start_row(self, marker: str | None) -> None:
        """Fast path of ``start`` for a row in a table with no open cell or non-table element."""
        rows, n_cells = self.rows, len(self.cells)
        if self.level == _ROW:
            _, _, _, index, previous_marker, first_cell, _ = self._open.pop()
            rows[index] = (previous_marker, first_cell, n_cells - first_cell)
        elif self.level == _TABLE:
            self._open.append(("tbody", _TABLE, self.table_no, 0, None, 0, 0))
        self._open.append(("tr", _GROUP, self.table_no, len(rows), marker, n_cells, 0))
        rows.append(None)
        self.level = _ROW

    def close_row(self) -> None:
        """Fast path of ``close`` for a row with no open descendants."""
        _, self.level, _, index, marker, first_cell, _ = self._open.pop()
        self.rows[index] = (marker, first_cell, len(self.cells) - first_cell)

    def start_cell(self, name: str, classes: str | None) -> None:
        """Fast path of ``start`` for a cell directly inside its row, with no open non-table element."""
        self._open.append(
            (
                name,
                _ROW,
                self.table_no,
                len(self.cells),
                classes,
                len(self.nodes),
                len(self.anchors),
            )
        )
        if name == "td":
            self.cells.append(None)
        self.level = _CELL

    def close_cell(self) -> None:
        """Fast path of ``close`` for a cell with no open descendants."""
        name, self.level, _, index, classes, first_node, first_anchor = self._open.pop()
        if name == "td":
            self.cells[index] = (
                classes,
                first_node,
                len(self.nodes) - first_node,
                first_anchor,
                len(self.anchors) - first_anchor,
            )

    def descend_to(self, level: int) -> bool:
        """Move to ``level`` by closing deeper elements or opening an implied ``tbody``/``tr``. Fails outside a table."""
        if self.level > level:
            self.close(level + 1)
        while _OUTSIDE < self.level < level:
            self._push("tbody" if self.level == _TABLE else "tr", self.level + 1, {})
        return self.level == level

    def close(self, level: int) -> None:
        """Close the innermost table's element at this level, along with its descendants."""
        self.others.close_all()
        for _ in range(self.level - level + 1):
            (
                name,
                self.level,
                self.table_no,
                index,
                attribute,
                first_child,
                first_anchor,
            ) = self._open.pop()
            if name == "tr":
                self.rows[index] = (
                    attribute,
                    first_child,
                    len(self.cells) - first_child,
                )
            elif name == "td":
                n_nodes = len(self.nodes) - first_child
                n_anchors = len(self.anchors) - first_anchor
                self.cells[index] = (
                    attribute,
                    first_child,
                    n_nodes,
                    first_anchor,
                    n_anchors,
                )
            elif name == "table":
                self.tables[index] = (
                    attribute,
                    first_child,
                    len(self.rows) - first_child,
                )
                self.others = self._outer_others.pop()

    def _push(self, name: str, level: int, attributes: dict[str, str]) -> None:
        """Open an element, appending a placeholder to preserve document order and recording its first child's index."""
        if name == "tr":
            siblings = self.rows
            children = self.cells
            attribute = attributes.get("id")
        elif name == "table":
            siblings = self.tables
            children = self.rows
            attribute = attributes.get("class")
            self._outer_others.append(self.others)
            self.others = _NonTableElementStack()
        else:
            siblings = self.cells if name == "td" else []
            children = self.nodes
            attribute = attributes.get("class")
        self._open.append(
            (
                name,
                self.level,
                self.table_no,
                len(siblings),
                attribute,
                len(children),
                len(self.anchors),
            )
        )
        self.level, self.table_no = level, (
            len(siblings) if level == _TABLE else self.table_no
        )
        siblings.append(None)
        self.others.close_all()


def _parse_outline(
    html: str, parse_tag: Callable
) -> tuple[list, list, list, list, list]:
    state, text_buffer = _TableNestingState(), []
    nodes, cells = state.nodes, state.cells
    tokens = iter(
        _TOKEN_RE.split(
            html.replace("\r\n", "\n").replace("\r", "\n") if "\r" in html else html
        )
    )
    in_plain_row = False
    for text, plain_cell, cell_text, markup in zip_longest(
        tokens, tokens, tokens, tokens, fillvalue=""
    ):
        # Fast path: most tokens are correctly nested plain cells and rows, which need no error recovery.
        if plain_cell and (
            in_plain_row
            or state.level == _ROW
            and not (text_buffer or state.others.stack)
        ):
            if text:
                nodes.append(
                    (_decode(text) if "&" in text else text, None, state.table_no)
                )
            cells.append((parse_tag(plain_cell)[3].get("class"), len(nodes), 1, 0, 0))
            nodes.append(
                (
                    _decode(cell_text) if "&" in cell_text else cell_text,
                    None,
                    state.table_no,
                )
            )
            continue
        name, is_end_tag, level, attributes, content = parse_tag(plain_cell or markup)
        if level == _ROW and (
            in_plain_row
            or (_ROW if is_end_tag else _TABLE) <= state.level <= _ROW
            and not (text_buffer or state.others.stack)
        ):
            if text:
                nodes.append(
                    (_decode(text) if "&" in text else text, None, state.table_no)
                )
            if is_end_tag:
                state.close_row()
            else:
                state.start_row(attributes.get("id"))
            in_plain_row = not is_end_tag
            continue
        in_plain_row = False
        if not (plain_cell and state.level) and state.ignores(name, is_end_tag, level):
            if text or cell_text:
                text_buffer += [
                    _decode(fragment) for fragment in (text, cell_text) if fragment
                ]
            continue
        if text_buffer:
            state.add_text("".join(text_buffer) + _decode(text))
            text_buffer = []
        elif text:
            state.add_text(_decode(text) if "&" in text else text)
        if plain_cell:
            if state.level != _ROW or state.others.stack:
                state.descend_to(_ROW)
                state.others.close_all()
            cells.append((attributes.get("class"), len(nodes), 1, 0, 0))
            nodes.append(
                (
                    _decode(cell_text) if "&" in cell_text else cell_text,
                    None,
                    state.table_no,
                )
            )
        elif level == _CELL and is_end_tag and not state.others.stack:
            state.close_cell()
        elif level and is_end_tag:
            state.close(level)
        elif level == _CELL and state.level == _ROW and not state.others.stack:
            state.start_cell(name, attributes.get("class"))
        elif level:
            state.start(name, level, attributes)
        elif is_end_tag:
            state.others.close(name)
        elif name == "a":
            state.others.close(name)
            state.others.open(name, len(state.anchors))
            state.anchors.append(
                (
                    attributes.get("href"),
                    attributes.get("class"),
                    "disabled" in attributes,
                    None,
                )
            )
        elif name not in _SINGLE_TOKEN_TAGS:
            state.others.open(name)
        elif name == "textarea":
            nodes.append((_decode(content), None, state.table_no))
        elif content:
            nodes.append((None, content, state.table_no))
    while state.level:
        state.close(_TABLE)
    return nodes, state.anchors, state.cells, state.rows, state.tables


def _parse_tag(markup: str) -> tuple[str, bool, int, dict[str, str], str]:
    """Parse the markup after a ``<`` into name, end tag flag, table level, attributes and raw content."""
    if markup.startswith("!--"):
        return _COMMENT_TAG, False, _OUTSIDE, {}, markup[3:].removesuffix("-->")
    tag = _TAG_RE.match(markup)
    if not tag or not tag[3].endswith(">"):
        return "", False, _OUTSIDE, {}, ""
    name = tag[2].lower()
    matches = (
        _ATTRIBUTE_RE.findall(tag[3])
        if name in _ELEMENTS_WITH_PARSED_ATTRIBUTES
        else []
    )
    attributes = {
        key.lower(): _ENTITY_RE.sub(_decode_attribute_entity, "".join(value))
        for key, *value in reversed(matches)
    }
    return name, bool(tag[1]), _TABLE_TAG_LEVELS.get(name, _OUTSIDE), attributes, tag[4]


def _decode(text: str) -> str:
    """Decode HTML entities.

    Numeric references are truncated to eight digits, which is already out of range, because ``unescape`` raises on
    references with thousands of digits.
    """
    return unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text) if "&#" in text else text)


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode only complete entities, so that a query string such as ``?a=1&copy=2&notice=3`` is preserved."""
    return (
        _decode(entity[0]) if entity[1][0] == "#" else html5.get(entity[1], entity[0])
    )
