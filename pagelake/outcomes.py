"""Outcome codes for pages and rows. All but ``OK`` and ``NOT_A_COURSE`` are rejection reasons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
NOT_A_COURSE = "not_a_course"  # a header or placeholder row, which is skipped silently

MISSING_PAGE = "missing_page"  # never fetched, or no response was received
HTTP_STATUS = "http_status"  # the response status was not 200
NO_MATCH = "no_match"  # the page has none of the expected entries, sections or tables
MISSING_FIELD = "missing_field"  # a required element or attribute is absent
BAD_INTEGER = "bad_integer"  # text that cannot be parsed as an integer
BAD_VALUE = "bad_value"  # text that cannot be cast to its declared non-integer type


def is_ok() -> Column:
    """Return whether a row's ``outcome`` is ``OK``, meaning it can be loaded."""
    return F.col("outcome") == OK
