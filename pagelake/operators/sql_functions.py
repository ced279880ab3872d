"""Expose selector-based HTML extraction as a Spark SQL UDF."""

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pagelake.functions.markup import ROOT, Page
from pagelake.operators.fields import Attribute, AllMatches, Field, Text
from pagelake.session import limit_page_batches


def register_sql_functions(spark: SparkSession) -> None:
    """Register the SQL function ``html_records(html, record_selector, fields)``.

    ``fields`` maps names to selectors: ``'h1'`` reads text, ``'a@href'`` reads an attribute, and
    ``''`` or ``'@href'`` reads the record element itself. It returns one map of values per record::

        SELECT url, book['title']
        FROM pages LATERAL VIEW explode(html_records(html, 'ul>li', map('title', 'i'))) AS book
    """

    @F.arrow_udf("array<map<string,string>>")
    def html_records(html: pa.Array, selector: pa.Array, fields: pa.Array) -> pa.Array:
        specs = list(
            zip(selector.to_pylist(), map(tuple, fields.to_pylist()), strict=True)
        )
        record_fields = {spec: _build_record_field(*spec) for spec in set(specs)}
        results = []
        for text, spec in zip(html.to_pylist(), specs, strict=True):
            record_field = record_fields[spec]
            field_names = record_field.data_type.elementType.names
            records = record_field.read(Page(text or ""), ROOT)
            results.append(
                [list(zip(field_names, record, strict=True)) for record in records]
            )
        return pa.array(results, pa.list_(pa.map_(pa.string(), pa.string())))

    limit_page_batches(spark)
    spark.udf.register("html_records", html_records)


def _build_record_field(
    selector: str, fields: tuple[tuple[str, str], ...]
) -> AllMatches:
    return AllMatches(
        selector, {name: _field(field_spec) for name, field_spec in fields}
    )


def _field(field_spec: str) -> Field:
    selector, _, attribute = field_spec.partition("@")
    return (
        Attribute(attribute, selector or None) if attribute else Text(selector or None)
    )
