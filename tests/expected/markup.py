"""Parse HTML into element trees using the standard library's parser."""

from functools import cache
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


class Element:
    def __init__(self, tag, attributes):
        self.tag = tag
        self.attributes = {name: value or "" for name, value in attributes}
        self.children = []

    @property
    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    @property
    def href(self):
        return self.attributes.get("href")

    def all(self, tag=None, css=None):
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                classes = child.attributes.get("class", "").split()
                if tag in (None, child.tag) and (
                    css is None or css in classes or css == " ".join(classes)
                ):
                    matches.append(child)
                matches += child.all(tag, css)
        return matches

    def first(self, tag=None, css=None):
        """Return the first matching descendant, or an empty element if there is none."""
        return next(iter(self.all(tag, css)), Element(None, []))


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element(None, [])]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, attrs)
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


@cache
def tree(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
