"""A small HTML tree for the per-page select step.

Pages are parsed with the standard library's ``html.parser`` into a light tree
so the select step can pick the few elements a job needs (a title, the cells
of some tables, a list of options). It is deliberately small: it returns raw
strings, and every rule about what those strings mean (header matching,
typing, dates, winners per key) is a Spark expression in the jobs.
"""

from __future__ import annotations

from html.parser import HTMLParser
from sys import intern

# Elements that never have content.
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"})
# Opening one of these closes an open element of the listed kinds first
# (the usual implied end tags of HTML), without leaving the enclosing table.
IMPLIED_END = {
    "p": {"p"},
    "li": {"li"},
    "option": {"option"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
SCOPE_TAGS = frozenset({"table", "ul", "ol", "select", "div", "body", "html"})
# Text inside these is kept on the node but left out of ``text``.
RAW_TEXT_TAGS = frozenset({"script", "style"})
CELL_TAGS = frozenset({"td", "th"})
# What elements without attributes share.
NO_ATTRS: dict = {}


class Node:
    """An element. It knows its children but not its parent, so a page's tree is freed as soon as it is let go."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    @property
    def id(self) -> str | None:
        return self.attrs.get("id")

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self, outside: str | None = None):
        """All descendant elements in document order (not including self), less those in an element of class ``outside``."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            if outside is None or outside not in node.classes:
                stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find_all(self, tag: str | None = None, id: str | None = None, cls: str | None = None,
                 attr: tuple[str, str] | None = None) -> list["Node"]:
        out = []
        for node in self.iter():
            if tag is not None and node.tag != tag:
                continue
            if id is not None and node.attrs.get("id") != id:
                continue
            if cls is not None and cls not in node.classes:
                continue
            if attr is not None and node.attrs.get(attr[0]) != attr[1]:
                continue
            out.append(node)
        return out

    def find(self, tag: str | None = None, id: str | None = None, cls: str | None = None,
             attr: tuple[str, str] | None = None, outside: str | None = None) -> "Node | None":
        for node in self.iter(outside):
            if tag is not None and node.tag != tag:
                continue
            if id is not None and node.attrs.get("id") != id:
                continue
            if cls is not None and cls not in node.classes:
                continue
            if attr is not None and node.attrs.get(attr[0]) != attr[1]:
                continue
            return node
        return None

    def child_elements(self, tag: str | None = None) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node) and (tag is None or c.tag == tag)]

    def text(self) -> str:
        """Concatenated text of all descendants, script and style excluded."""
        parts: list[str] = []
        stack: list = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            elif isinstance(item, tuple):
                parts.append(item[1])
            elif item is self or item.tag not in RAW_TEXT_TAGS:
                stack.extend(reversed(item.children))
        return "".join(parts)

    def own_texts(self) -> list[str]:
        """The direct text nodes of this element, in order."""
        return [c for c in self.children if isinstance(c, str)]

    def raw_text(self) -> str:
        """All text below this element, script text included."""
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
                continue
            stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        # The open elements, outermost first.
        self.path = [self.root]

    def _close_implied(self, tag: str) -> None:
        closes = IMPLIED_END.get(tag)
        if not closes:
            return
        target = None
        for depth in range(len(self.path) - 1, 0, -1):
            opened = self.path[depth].tag
            if opened in SCOPE_TAGS:
                break
            if opened in closes:
                target = depth
        if target is not None:
            self._close(target)

    def _close(self, depth: int) -> None:
        """Close the open elements from ``depth`` on; nothing is added to them any more."""
        del self.path[depth:]

    def _add(self, tag: str, attrs: list) -> Node:
        node = Node(intern(tag), {k: (v if v is not None else "") for k, v in attrs} if attrs else NO_ATTRS)
        self.path[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        node = self._add(tag, attrs)
        if tag not in VOID_TAGS:
            self.path.append(node)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        for depth in range(len(self.path) - 1, 0, -1):
            if self.path[depth].tag == tag:
                self._close(depth)
                break

    def handle_data(self, data):
        # The parser hands over text in pieces, broken at a bare "<"; they are one text node.
        siblings = self.path[-1].children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        else:
            siblings.append(data)


class _CellTextBuilder(_TreeBuilder):
    """Keeps of each closed cell without a table inside only its tag and text, as a tuple in its place."""

    def _close(self, depth: int) -> None:
        for at in range(len(self.path) - 1, depth - 1, -1):
            node = self.path[at]
            if node.tag in CELL_TAGS and node.find("table") is None:
                self.path[at - 1].children[-1] = (node.tag, node.text())
        super()._close(depth)


def _built(builder: _TreeBuilder, text: str) -> Node:
    builder.feed(text)
    builder.close()
    return builder.root


def parse_html(text: str) -> Node:
    """Parse ``text`` into a tree; malformed markup never raises."""
    return _built(_TreeBuilder(), text)


def table_texts(text: str) -> list[list[list[tuple[str, str]]]]:
    """Every table of a page in document order, as rows of (cell tag, cell text).

    A table may have very many rows, so its cells aren't kept as elements."""
    def cells(row: Node) -> list[tuple[str, str]]:
        return [c if isinstance(c, tuple) else (c.tag, c.text()) for c in row.children
                if isinstance(c, tuple) or (isinstance(c, Node) and c.tag in CELL_TAGS)]

    return [[cells(r) for r in rows_of_table(t)] for t in _built(_CellTextBuilder(), text).find_all("table")]


def cells_of_row(row: Node) -> list[Node]:
    return [c for c in row.children if isinstance(c, Node) and c.tag in CELL_TAGS]


def rows_of_table(table: Node) -> list[Node]:
    """The rows of ``table`` itself, not those of tables nested in it."""
    rows = []
    stack = list(reversed(table.child_elements()))
    while stack:
        node = stack.pop()
        if node.tag == "tr":
            rows.append(node)
        elif node.tag in ("thead", "tbody", "tfoot"):
            stack.extend(reversed(node.child_elements()))
    return rows
