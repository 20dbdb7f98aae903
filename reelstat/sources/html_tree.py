"""A minimal element tree over the standard library's HTML parser.

Stored pages are not well-formed XML, so Spark's ``xpath`` functions cannot read them.
This helper turns one page into nested ``Node`` objects (entities decoded, unclosed tags
tolerated) so the per-page extractors can walk it. It runs inside Arrow batches on the
executors, one page at a time.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def _items(self):
        """Descendant elements and text nodes in document order, walked without recursion."""
        stack = self.children[::-1]
        while stack:
            item = stack.pop()
            yield item
            if isinstance(item, Node):
                stack.extend(reversed(item.children))

    def elements(self):
        """Descendant elements in document order."""
        for item in self._items():
            if isinstance(item, Node):
                yield item

    def find_all(self, tag: str | None = None, cls: str | None = None, **attrs: str):
        for el in self.elements():
            if tag is not None and el.tag != tag:
                continue
            if cls is not None and cls not in el.classes():
                continue
            if any(el.attrs.get(k) != v for k, v in attrs.items()):
                continue
            yield el

    def find(self, tag: str | None = None, cls: str | None = None, **attrs: str) -> Node | None:
        return next(self.find_all(tag, cls, **attrs), None)

    def text_nodes(self) -> list[str]:
        """Text nodes under this element, in document order."""
        return [item for item in self._items() if isinstance(item, str)]

    def text(self) -> str:
        return "".join(self.text_nodes())

    def following_elements(self):
        """Elements after this one in document order (not its descendants)."""
        node = self
        while node.parent is not None:
            siblings = node.parent.children
            after = siblings[siblings.index(node) + 1 :]
            for sib in after:
                if isinstance(sib, Node):
                    yield sib
                    yield from sib.elements()
            node = node.parent


# An opening tag ends an unclosed element of these, looking up no further than the tags after them.
_ENDS = {
    "p": ({"p"}, {"td", "th", "li", "div", "table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.current = self.root

    def _end_unclosed(self, tag):
        ended, borders = _ENDS.get(tag, ((), ()))
        node = self.current if ended else None
        while node is not None and node.tag not in borders:
            if node.tag in ended:
                self.current = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        self._end_unclosed(tag)
        node = Node(tag, dict(attrs), self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Node(tag, dict(attrs), self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        if self.current.children and isinstance(self.current.children[-1], str):
            self.current.children[-1] += data
        else:
            self.current.children.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def segment(url: str | None, index: int, drop_query: bool = False) -> str | None:
    """Path segment ``index`` of a '/'-split link (``?query`` removed when asked)."""
    if url is None:
        return None
    parts = url.split("/")
    if index >= len(parts):
        return None
    value = parts[index]
    return value.split("?", 1)[0] if drop_query else value
