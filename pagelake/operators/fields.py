"""Declarative field definitions for HTML extraction.

A field is null if its selector matches nothing and empty if the match has no text. Without a
selector it reads the enclosing record's element. Unsupported selectors are rejected when the
field is declared, before any page is parsed.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from pagelake.functions.markup import Page
from pagelake.functions.selectors import parse_selector


class Field(ABC):
    """Base class for a value extracted from the first element that matches a selector."""

    data_type: DataType = StringType()

    def __init__(self, selector: str | None = None):
        self._steps = None if selector is None else parse_selector(selector)

    def read(self, page: Page, scope: int) -> object:
        """Extract the field's value within the ``scope`` element."""
        if self._steps is None:
            return self._value(page, scope)
        matches = page.select(self._steps, scope, first_only=True)
        return self._value(page, matches[0]) if matches else None

    @abstractmethod
    def _value(self, page: Page, element: int) -> object:
        """Extract the value from a matching element."""


class Text(Field):
    """The stripped text of the first match, excluding comments, scripts and styles."""

    def _value(self, page: Page, element: int) -> str:
        return page.text(element)


class Attribute(Field):
    """An attribute value of the first match, unchanged except for HTML entity decoding."""

    def __init__(self, name: str, selector: str | None = None):
        super().__init__(selector)
        self._name = name.lower()

    def _value(self, page: Page, element: int) -> str | None:
        return page.attributes(element).get(self._name)


class ScopedField(Field):
    """A wrapper that scopes another field to the first matching container."""

    def __init__(self, selector: str, field: Field):
        super().__init__(selector)
        self._field = field
        self.data_type = field.data_type

    def _value(self, page: Page, element: int) -> object:
        return self._field.read(page, element)


class FirstMatch(Field):
    """A struct of fields extracted from the first match."""

    def __init__(self, selector: str | None, fields: Mapping[str, Field]):
        super().__init__(selector)
        self._fields = tuple(fields.values())
        self.data_type = StructType(
            [StructField(name, field.data_type) for name, field in fields.items()]
        )

    def _value(self, page: Page, element: int) -> tuple:
        return tuple([field.read(page, element) for field in self._fields])


class AllMatches(FirstMatch):
    """An array with one struct of fields per match, in document order."""

    def __init__(self, selector: str, fields: Mapping[str, Field]):
        super().__init__(selector, fields)
        self.data_type = ArrayType(self.data_type)

    def read(self, page: Page, scope: int) -> list[tuple]:
        """Extract one struct per match within the ``scope`` element."""
        return [
            self._value(page, element) for element in page.select(self._steps, scope)
        ]
