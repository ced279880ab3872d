"""Extract columns, records or section rows from a batch or streaming DataFrame of pages.

Each operator parses a page once, within its partition, without a shuffle. The ``html`` column is
dropped and all other columns are passed through.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pagelake.functions.markup import ROOT, Page
from pagelake.functions.urls import prepend_base_url
from pagelake.operators.fields import Attribute, AllMatches, Field, FirstMatch, Text
from pagelake.session import limit_page_batches

# Limits task memory: extracted fields are many times larger as Python objects than in Arrow.
_PAGES_PER_SLICE = 64


def with_fields(pages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Extract one column per field from each page. Null ``html`` is treated as an empty page."""
    limit_page_batches(pages.sparkSession)
    root_field = FirstMatch(None, fields)
    arrow_type = to_arrow_type(root_field.data_type)

    @F.arrow_udf(root_field.data_type)
    def read_fields(html: pa.Array) -> pa.Array:
        # Deduplicate so that redelivered and unchanged pages are parsed once per batch.
        first_indices = _first_occurrence_indices(html)
        chunks = []
        for start in range(0, len(first_indices.dictionary), _PAGES_PER_SLICE):
            row_indices = first_indices.dictionary.slice(
                start, _PAGES_PER_SLICE
            ).to_pylist()
            values = [
                root_field.read(Page(html[i].as_py() or ""), ROOT) for i in row_indices
            ]
            chunks.append(pa.array(values, arrow_type))
        return (
            pa.chunked_array(chunks, arrow_type)
            .combine_chunks()
            .take(first_indices.indices)
        )

    # The generator blocks predicate pushdown on extracted fields, which would parse the page twice.
    # Filters on other columns are still pushed down to the scan.
    return pages.select("*", F.inline_outer(F.array(read_fields("html")))).drop("html")


def records(pages: DataFrame, selector: str, fields: Mapping[str, Field]) -> DataFrame:
    """Extract one row per matching element, with a 1-based ``record_no``.

    A page with no matches is preserved as a single row with ``record_no`` 0.
    """
    return explode_with_position(
        with_fields(pages, {"records": AllMatches(selector, fields)}),
        "records",
        "record_no",
    )


def links(
    pages: DataFrame, base_url: Column | str, selector: str = "a[href]"
) -> DataFrame:
    """Extract one row per link with ``link_no``, ``href``, ``anchor_text`` and ``link_url``.

    ``link_url`` is ``href`` prefixed with ``base_url``.
    """
    anchors = records(
        pages, selector, {"href": Attribute("href"), "anchor_text": Text()}
    )
    return (
        anchors.where(F.col("record_no") > 0)
        .withColumnRenamed("record_no", "link_no")
        .withColumn("link_url", prepend_base_url(base_url, "href"))
    )


def explode_with_position(
    df: DataFrame, array_column: str, position_column: str
) -> DataFrame:
    """Explode a struct array with 1-based positions. An empty array yields a row at position 0."""
    return (
        df.select("*", F.posexplode_outer(array_column).alias("_index", "_item"))
        .select(
            "*",
            F.coalesce(F.col("_index") + 1, F.lit(0)).alias(position_column),
            "_item.*",
        )
        .drop(array_column, "_index", "_item")
    )


@dataclass(frozen=True)
class SectionLayout:
    """Selectors for page sections, headings and rows. ``kinds`` maps a label to its selector."""

    kinds: Mapping[str, str]
    heading: str
    row: str
    fields: Mapping[str, Field]


def with_sections(pages: DataFrame, layout: SectionLayout) -> DataFrame:
    """Extract each page's sections of all kinds into a ``sections`` array column."""
    section_fields = {
        "heading": Text(layout.heading),
        "rows": AllMatches(layout.row, layout.fields),
    }
    kind_columns = {kind: f"_kind_{index}" for index, kind in enumerate(layout.kinds)}

    def label_sections(kind: str) -> Column:
        return F.transform(
            kind_columns[kind],
            lambda section, index: F.struct(
                F.lit(kind).alias("section_kind"),
                (index + 1).alias("section_no"),
                section["heading"].alias("heading"),
                section["rows"].alias("rows"),
            ),
        )

    fields = {
        kind_columns[kind]: AllMatches(selector, section_fields)
        for kind, selector in layout.kinds.items()
    }
    return (
        with_fields(pages, fields)
        .withColumn("sections", F.concat(*map(label_sections, kind_columns)))
        .drop(*kind_columns.values())
    )


def explode_sections(pages: DataFrame) -> DataFrame:
    """Flatten ``sections`` into rows, each with its section's kind, number and heading.

    An empty section yields one row with ``row_no`` 0. A page with no sections yields one row with
    ``row_no`` 0 and a null ``section_kind``.
    """
    sections = pages.select("*", F.inline_outer("sections")).drop("sections")
    return explode_with_position(sections, "rows", "row_no")


def extract_section_rows(pages: DataFrame, layout: SectionLayout) -> DataFrame:
    """Extract the rows of every section. A row inside two sections is returned once for each."""
    return explode_sections(with_sections(pages, layout)).where(F.col("row_no") > 0)


def _first_occurrence_indices(html: pa.Array) -> pa.DictionaryArray:
    """Map each page to the first index with the same HTML, using digests to avoid copying text."""
    index_by_digest = {}
    digests = (sha256(page.as_buffer() or b"").digest() for page in html)
    first_indices = [
        index_by_digest.setdefault(digest, i) for i, digest in enumerate(digests)
    ]
    return pa.array(first_indices, pa.int64()).dictionary_encode()
