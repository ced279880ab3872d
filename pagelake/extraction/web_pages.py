"""CSS selector-based extraction jobs for web pages from any site."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.urls import origin_of
from pagelake.operators.extract import links, records, with_fields
from pagelake.operators.fields import Attribute, Field, ScopedField, Text
from pagelake.operators.pages import repartition_for_parsing
from pagelake.sources.tables import read_table

MENU_ITEM_FIELDS = {"label": Text("a[href]"), "href": Attribute("href", "a[href]")}

ARTICLE_FIELDS = {
    "title": Text("head>title"),
    "heading": ScopedField("article", Text("h1")),
    "advert": Text("div.ad"),
    "article_text": Text("article"),
    "footer": Text("footer"),
    "seventh_item": Text("nav>ul>li:nth-child(7)"),
}


def extract_records(
    spark: SparkSession,
    data_dir: str,
    *,
    selector: str = "nav>ul>li",
    fields: Mapping[str, Field] = MENU_ITEM_FIELDS,
) -> DataFrame:
    """Extract one record per element matching a selector; defaults to each page's menu items."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    return records(repartition_for_parsing(pages), selector, fields)


def extract_fields(
    spark: SparkSession, data_dir: str, *, fields: Mapping[str, Field] = ARTICLE_FIELDS
) -> DataFrame:
    """Extract the first match for each named field from every page; defaults to article fields."""
    return with_fields(
        repartition_for_parsing(read_table(spark, data_dir, "pages")), fields
    )


def extract_links(
    spark: SparkSession, data_dir: str, *, selector: str = "a[href]"
) -> DataFrame:
    """Extract every link from each page, prefixed with the page's origin (scheme and host)."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", origin_of("url").alias("origin"), "html"
    )
    return links(repartition_for_parsing(pages), F.col("origin"), selector).drop(
        "origin"
    )
