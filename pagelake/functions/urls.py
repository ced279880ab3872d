"""Native expressions on URLs, which are compared as plain text and never normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prepend_base_url(base_url: Column | str, href: Column | str) -> Column:
    """The base followed by ``href``. Nothing is resolved, so an absolute link comes out broken."""
    return F.concat(F.lit(base_url), href)


def origin_of(url: Column | str) -> Column:
    """Scheme and host of a URL; null if it has no ``://``."""
    return F.nullif(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*", 0), F.lit(""))


def faculty_of(url: Column | str) -> Column:
    """The text between the third and the fourth slash; empty if the URL has fewer."""
    return F.regexp_extract(url, r"\A(?:[^/]*/){3}([^/]*)/", 1)


def folder_of(url: Column | str) -> Column:
    """The URL up to and including its last slash; empty if it has none."""
    return F.regexp_extract(url, r"(?s)\A.*/", 0)
