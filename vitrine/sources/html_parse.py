"""A small HTML reader for shop pages (standard-library ``html.parser``).

It builds a light element tree and answers the few selector questions the
extractors ask: elements by tag and class tokens, an element's attribute, and its
text.  Entities are decoded; ``<br>`` becomes a line break.  Used inside
``mapInPandas`` tasks, one page at a time.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}


class Node:
    # Elements don't know their parents: without cycles a page's tree is freed at once.
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs = tag, attrs
        self.children: list["Node | str"] = []

    @property
    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def find_all(self, tag: str | None = None, classes: tuple[str, ...] = (), attr: str | None = None):
        for n in self.iter():
            if tag and n.tag != tag:
                continue
            if classes and not set(classes) <= n.classes:
                continue
            if attr and attr not in n.attrs:
                continue
            yield n

    def find(self, tag: str | None = None, classes: tuple[str, ...] = (), attr: str | None = None):
        return next(self.find_all(tag, classes, attr), None)

    def child_elements(self, tag: str | None = None) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node) and (tag is None or c.tag == tag)]

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                parts.append(n)
            elif n.tag not in ("script", "style"):
                stack.extend(reversed(n.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {})
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Node(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def strip_text(s: str) -> str:
    """Trim Unicode white space at both ends."""
    return s.strip()


# Absolute links only: a scheme and a host.
ABSOLUTE_URL = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+")


def is_absolute_url(url: str | None) -> bool:
    return bool(url) and ABSOLUTE_URL.match(url) is not None
