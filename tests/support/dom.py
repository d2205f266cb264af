"""A minimal DOM built on the standard library's HTML parser, independent of bidloom's own parsing code."""

from html.parser import HTMLParser

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
HIDDEN_TAGS = {"script", "style", "title"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "thead", "tfoot"}


class Node:
    """A DOM node: either an element, or a ``#text`` or ``#comment`` node with its content in ``data``."""

    def __init__(self, tag, parent=None, attrs=(), data=""):
        self.tag = tag
        self.parent = parent
        self.data = data
        self.children = []
        self.attrs = {name: value or "" for name, value in reversed(attrs)}
        if parent:
            parent.children.append(self)

    def below(self, *tags):
        matches, stack = [], self.children[::-1]
        while stack:
            node = stack.pop()
            stack += node.children[::-1]
            if node.tag in tags:
                matches.append(node)
        return matches

    def nearest(self, tags, within=()):
        """Return this node or its closest ancestor matching ``tags``, or None. Stop at any tag in ``within``."""
        node = self
        while node and node.tag not in tags:
            node = None if node.tag in within else node.parent
        return node

    def texts(self):
        return [
            node.data
            for node in self.below("#text")
            if node.parent.tag not in HIDDEN_TAGS
        ]

    def has_class(self, name):
        return name in self.attrs.get("class", "").split()

    def first_href(self):
        return next(
            (
                anchor.attrs["href"]
                for anchor in self.below("a")
                if "href" in anchor.attrs
            ),
            None,
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.here = Node("#document")

    def handle_starttag(self, tag, attrs):
        table = self.here.nearest({"table"})
        if tag in CELL_TAGS | ROW_GROUP_TAGS | {"tr"}:
            if not table:
                return
            parent = table
            if tag not in ROW_GROUP_TAGS:
                parent = self.here.nearest(ROW_GROUP_TAGS, within={"table"}) or Node(
                    "tbody", parent
                )
            if tag in CELL_TAGS:
                parent = self.here.nearest({"tr"}, within={"table"}) or Node(
                    "tr", parent
                )
            self.here = parent
        elif (
            tag == "table"
            and table
            and not self.here.nearest(CELL_TAGS, within={"table"})
        ):
            self.here = table.parent
        elif tag == "a":
            self.handle_endtag("a")
        element = Node(tag, self.here, attrs)
        if tag not in VOID_TAGS:
            self.here = element

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        boundary_tags = (
            {"table"}
            if tag in CELL_TAGS | ROW_GROUP_TAGS | {"tr", "table"}
            else CELL_TAGS | {"table"}
        )
        if element := self.here.nearest({tag}, within=boundary_tags):
            self.here = element.parent

    def handle_data(self, data):
        if self.here.children and self.here.children[-1].tag == "#text":
            self.here.children[-1].data += data
        else:
            Node("#text", self.here, data=data)

    def handle_comment(self, data):
        Node("#comment", self.here, data=data)


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
