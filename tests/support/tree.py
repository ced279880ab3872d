"""A simple, unoptimized DOM built on ``html.parser``, used as a reference for extraction tests."""

import re
from functools import cache
from html.parser import HTMLParser

_CLASS_PATTERN = r"\.([\w-]+)"
_VOID_TAGS = {"br", "hr", "img", "link", "meta"}
_IMPLIED_END_TAGS = {
    "p": ("p",),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
    "tbody": ("thead",),
    "nav": ("head",),
    "body": ("head",),
}


class Element:
    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.parent = parent
        self.content = []

    @property
    def children(self):
        return [node for node in self.content if isinstance(node, Element)]

    def descendants(self):
        for child in self.children:
            yield child
            yield from child.descendants()

    def raw_text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            node if isinstance(node, str) else node.raw_text() for node in self.content
        )

    def matches(self, selector):
        parent_selector, _, step = selector.rpartition(">")
        tag = re.match(r"\w*", step)[0]
        return (
            self.tag is not None
            and tag in ("", self.tag)
            and all(name in self.attributes for name in re.findall(r"\[(\w+)]", step))
            and set(self.attributes.get("class", "").split())
            >= set(re.findall(_CLASS_PATTERN, step))
            and all(
                self.parent.children.index(self) + 1 == int(n)
                for n in re.findall(r"\((\d+)", step)
            )
            and (not parent_selector or self.parent.matches(parent_selector))
        )

    def all(self, selector):
        return [element for element in self.descendants() if element.matches(selector)]

    def first(self, selector):
        return next(iter(self.all(selector)), None)

    def text(self, selector):
        element = self.first(selector)
        return element and element.raw_text().strip()

    def href(self, selector):
        element = self.first(selector)
        return element and element.attributes.get("href")


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element()

    def handle_starttag(self, tag, attributes):
        self._end(_IMPLIED_END_TAGS.get(tag, ()), stop_at=("table", "ul"))
        element = Element(tag, attributes, self.current)
        self.current.content.append(element)
        if tag not in _VOID_TAGS:
            self.current = element

    def handle_endtag(self, tag):
        self._end((tag,), stop_at=())

    def handle_data(self, data):
        self.current.content.append(data)

    def _end(self, tags, stop_at):
        element = self.current
        while element and element.tag not in tags + stop_at:
            element = element.parent
        if element and element.tag in tags:
            self.current = element.parent


@cache
def parse(html):
    builder = _TreeBuilder()
    builder.feed(re.sub(r"</?[A-Za-z][^>]*\Z", "", html or ""))
    builder.close()
    return builder.root
