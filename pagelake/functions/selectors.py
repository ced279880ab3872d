"""Supported selectors: ``tag``, ``*``, ``.class``, ``[attribute]``, ``:nth-child(n)``, ``>``."""

import re
from typing import NamedTuple

_IDENTIFIER_PATTERN = r"[A-Za-z_][\w-]*"
_STEP_PATTERN = re.compile(
    rf"(?:\*|({_IDENTIFIER_PATTERN}))?((?:\.{_IDENTIFIER_PATTERN}|\[{_IDENTIFIER_PATTERN}\])*)(?::nth-child\(([1-9]\d*)\))?"
)


class SelectorStep(NamedTuple):
    """Constraints on one element in a selector path. An empty field matches any element."""

    tag: str
    position: int
    classes: frozenset[str]
    attributes: frozenset[str]


def parse_selector(selector: str) -> tuple[SelectorStep, ...]:
    """Parse a selector into steps, ordered from the target element up through its ancestors."""
    steps = []
    for step_text in reversed(selector.split(">")):
        match = _STEP_PATTERN.fullmatch(step_text.strip())
        if not match or not match[0]:
            raise ValueError(
                f"Unsupported selector {selector!r}: write steps of the form "
                "tag.class[attribute]:nth-child(n), joined by '>'"
            )
        tag, filters, position = match.groups("")
        classes = frozenset(re.findall(rf"\.({_IDENTIFIER_PATTERN})", filters))
        attributes = frozenset(
            re.findall(rf"\[({_IDENTIFIER_PATTERN})", filters.lower())
        )
        steps.append(SelectorStep(tag.lower(), int(position or 0), classes, attributes))
    return tuple(steps)
