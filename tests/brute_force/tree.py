"""A minimal DOM tree built with the standard library's HTML parser."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


class Comment(str):
    pass


@dataclass(eq=False)
class Element:
    tag: str
    attrs: dict
    parent: "Element | None" = None
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.walk()

    def find(self, tag=None, word=None, attrs=None):
        """Return descendants matching the given tag, CSS class (`word`) and attribute values."""
        return [
            node
            for node in self.walk()
            if isinstance(node, Element)
            and tag in (None, node.tag)
            and (word is None or word in (node.attrs.get("class") or "").split())
            and (attrs or {}).items() <= node.attrs.items()
        ]

    @property
    def comments(self):
        return [node for node in self.walk() if isinstance(node, Comment)]

    @property
    def text(self):
        return (
            " ".join("".join(node for node in self.walk() if type(node) is str).split())
            or None
        )

    @property
    def links(self):
        return [
            (a.attrs["href"] or "", a.text) for a in self.find("a") if "href" in a.attrs
        ]

    def around(self, tag):
        """Return the nearest ancestor with the given tag, or None."""
        if self.parent is None or self.parent.tag == tag:
            return self.parent
        return self.parent.around(tag)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("", {})

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(reversed(attrs)), self.current)
        self.current.children.append(element)
        if tag not in VOID_TAGS:
            self.current = element

    def handle_endtag(self, tag):
        if tag == self.current.tag:
            self.current = self.current.parent

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)

    def handle_comment(self, data):
        self.current.children.append(Comment(data))


def parse(html):
    builder = _TreeBuilder()
    builder.feed(str(html or ""))
    builder.close()
    return builder.root
