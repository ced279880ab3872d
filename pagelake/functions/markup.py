"""Extract raw strings from a page of malformed HTML, which Spark's XML functions cannot parse.

This is the only per-page Python code. Casting, cleaning, filtering and joining all run in Spark.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection
from html import unescape
from itertools import compress, count

from pagelake.functions.selectors import SelectorStep

ROOT = 0

_MARKUP_PATTERN = re.compile(
    r"""<(?: /([a-zA-Z][^\s/>]*+)[^>]*+>                     # end tag
           | (((?i:script|style|title|textarea))(?![^\s/>])|[a-zA-Z][^\s/>]*+)
             (?:>|((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)++)>)  # start tag, attributes
             (?(3)(.*?)(?=</(?i:\3)[\s/>]|\Z))               # content that is not markup
           | !--(?:-?>|.*?(?:-->|\Z))                        # comment
           | [!?][^>]*+>?                                    # doctype or instruction
           | /?[a-zA-Z].*                                    # tag cut off by the end of the page
         )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Named entities in attributes require a semicolon, so query strings like "?a=1&copy=2" stay intact.
_ATTRIBUTE_ENTITY_PATTERN = re.compile(r"&#\w+;?|&\w+;")
_OVERSIZED_ENTITY_PATTERN = re.compile(r"&#[0-9]{100,};?")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PLAIN_TEXT_TAGS = frozenset({"title", "textarea"})
_IGNORED_END_TAGS = frozenset({"html", "body"})
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
_BLOCK_TAGS = frozenset(
    "address article aside blockquote dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split()
)
_TABLE_TAGS = frozenset({"table"})
_CELL_TAGS = frozenset({"td", "th", "caption"})
_ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot", "colgroup"})
_TABLE_PART_TAGS = _CELL_TAGS | _ROW_GROUP_TAGS | {"tr"}
_LIST_TAGS = frozenset({"ul", "ol", "menu", "dl"})

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, ({"p"}, _BLOCK_TAGS | _CELL_TAGS)),
    **dict.fromkeys(_CELL_TAGS, (_CELL_TAGS, _TABLE_TAGS | {"tr"})),
    **dict.fromkeys(_ROW_GROUP_TAGS, (_TABLE_PART_TAGS, _TABLE_TAGS)),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt", "p"}, _LIST_TAGS | _TABLE_TAGS)),
    "tr": (_CELL_TAGS | {"tr", "colgroup"}, _TABLE_TAGS),
    "li": ({"li", "p"}, _LIST_TAGS | _TABLE_TAGS),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, _BLOCK_TAGS | _CELL_TAGS),
}
# End tag -> scope boundaries it cannot cross. For all other end tags the boundary is a table.
_END_TAG_SCOPE_BOUNDARIES = {"li": _LIST_TAGS | _TABLE_TAGS}


class Page:
    """A parsed HTML page in which each element is identified by the index of its start tag."""

    def __init__(self, html: str):
        # The split alternates text with the five capture groups of a match. Entry n of each list
        # below belongs to tag n, and its text is the content between tag n and tag n + 1.
        parts = _MARKUP_PATTERN.split(html)
        self._texts = parts[0::6]
        self._attributes = ["", *parts[4::6]]
        size = len(self._texts)
        self._tags = [""] * size
        self._parents = [ROOT] * size
        self._positions = [0] * size
        self._ends = [size] * size
        self._by_tag = defaultdict(list)
        self._maybe_open = defaultdict(list)
        self._stacked = defaultdict(int)
        self._nest(end_tags=parts[1::6], start_tags=parts[2::6], contents=parts[5::6])

    def _nest(self, end_tags: list, start_tags: list, contents: list) -> None:
        """Set each element's parent, position and end. ``current`` is the innermost open one."""
        tags = self._tags
        parents = self._parents
        positions = self._positions
        ends = self._ends
        child_counts = [0] * len(tags)
        by_tag = self._by_tag
        current = ROOT
        for index, end_tag, tag in zip(count(1), end_tags, start_tags):
            if end_tag == tags[current] and end_tag not in _IGNORED_END_TAGS:
                ends[current], current = index, parents[current]
            elif tag:
                tag = tags[index] = tag.lower()
                if tags[current] == "head" and tag not in _HEAD_TAGS:
                    ends[current], current = index, parents[current]
                if tag in _IMPLIED_END_TAGS:
                    tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
                    if (
                        tags[current] in tags_to_close
                        or tags[current] not in boundary_tags
                    ):
                        current = self._close(
                            current, index, tags_to_close, boundary_tags
                        )
                elif tag in _PLAIN_TEXT_TAGS:
                    self._texts[index] = contents[index - 1]
                parents[index] = current
                positions[index] = child_counts[current] = child_counts[current] + 1
                by_tag[tag].append(index)
                if tag in _VOID_TAGS:
                    ends[index] = index
                else:
                    current = index
            elif end_tag and (tag := end_tag.lower()) not in _IGNORED_END_TAGS:
                boundary_tags = (tag, *_END_TAG_SCOPE_BOUNDARIES.get(tag, _TABLE_TAGS))
                current = self._close(current, index, (tag,), boundary_tags)

    def _close(
        self,
        current: int,
        index: int,
        tags_to_close: Collection,
        boundary_tags: Collection,
    ) -> int:
        """Close the outermost in-scope match of ``tags_to_close``; return the new current element.

        Only the elements being closed are visited, so building the tree is linear in page length.
        """
        stacks = [stack for stack in map(self._open, tags_to_close) if stack]
        if not stacks:
            return current
        boundary = current
        if self._tags[current] not in boundary_tags:
            boundary_stacks = map(self._open, self._by_tag.keys() & boundary_tags)
            boundary = max(
                (stack[-1] for stack in boundary_stacks if stack), default=ROOT
            )
        outermost = open_sentinel = len(self._ends)
        for stack in stacks:
            while stack and stack[-1] >= boundary:
                if self._ends[element := stack.pop()] == open_sentinel:
                    outermost = min(outermost, element)
        while current >= outermost:
            self._ends[current], current = index, self._parents[current]
        return current

    def _open(self, tag: str) -> list[int]:
        """Return a lazily updated stack containing all open elements of a tag, innermost on top."""
        stack = self._maybe_open[tag]
        elements = self._by_tag[tag]
        stack += elements[self._stacked[tag] :]
        self._stacked[tag] = len(elements)
        while stack and self._ends[stack[-1]] < len(self._ends):
            stack.pop()
        return stack

    def select(
        self, steps: tuple[SelectorStep, ...], scope: int, first_only: bool = False
    ) -> list[int]:
        """Return the matching descendants of ``scope`` in document order."""
        tag, position, classes, _ = steps[0]
        start = scope + 1
        end = self._ends[scope]
        matches = []
        if tag:
            tag_elements = self._by_tag[tag]
            candidates = tag_elements[
                bisect_left(tag_elements, start) : bisect_left(tag_elements, end)
            ]
        else:
            candidates = compress(count(start), self._tags[start:end])
        for name in classes:
            # A substring prefilter rules out most elements without parsing their attributes.
            candidates = [
                index for index in candidates if name in (self._attributes[index] or "")
            ]
        for element in candidates:
            if position in (0, self._positions[element]) and self._fits(element, steps):
                matches.append(element)
                if first_only:
                    break
        return matches

    def _fits(self, element: int, steps: tuple[SelectorStep, ...]) -> bool:
        for tag, position, classes, attributes in steps:
            if (position and position != self._positions[element]) or element == ROOT:
                return False
            if tag and tag != self._tags[element]:
                return False
            if classes or attributes:
                element_attrs = self.attributes(element)
                has_classes = classes.issubset(element_attrs.get("class", "").split())
                if not (has_classes and attributes.issubset(element_attrs)):
                    return False
            element = self._parents[element]
        return True

    def attributes(self, element: int) -> dict[str, str]:
        """Return the element's attributes with entities decoded, keeping the first per name."""
        attrs = {}
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            self._attributes[element] or ""
        ):
            value = double_quoted or single_quoted or unquoted
            if "&" in value:
                value = _ATTRIBUTE_ENTITY_PATTERN.sub(
                    lambda entity: _decode_entities(entity[0]), value
                )
            attrs.setdefault(name.lower(), value)
        return attrs

    def text(self, element: int) -> str:
        """Return all text in the element, joined without a separator, decoded and stripped."""
        fragments = self._texts[element : self._ends[element]]
        text = "".join(fragments)
        return (
            "".join(map(_decode_entities, fragments)) if "&" in text else text
        ).strip()

    def place(self, element: int) -> tuple[int, str, int]:
        """Return the element's parent, tag and 1-based position among its siblings."""
        return self._parents[element], self._tags[element], self._positions[element]


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except (
        ValueError
    ):  # A numeric entity exceeds Python's digit limit for int conversion.
        return unescape(_OVERSIZED_ENTITY_PATTERN.sub("\ufffd", text))
