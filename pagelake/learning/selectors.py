"""Learn new selectors for course pages whose layout changed.

Values stored by earlier runs are looked up on each course's current page. Every element with a
matching value counts as a match for its selector, and matches are aggregated by layout. A layout
is identified by the classes of the page's main table and its row labels.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from pagelake.functions.courses import remove_leading_code
from pagelake.functions.markup import Page
from pagelake.functions.selectors import parse_selector
from pagelake.operators.extract import with_fields
from pagelake.operators.fields import Attribute, AllMatches, Field, FirstMatch
from pagelake.operators.joins import salted_join, bloom_filter_join
from pagelake.operators.pages import (
    FETCH_ORDER,
    get_latest_fetches,
    prepare_for_parsing,
)
from pagelake.plans.schemas import DETAIL_COLUMNS
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.plans.stored import get_current_courses
from pagelake.sources.tables import read_table
from pagelake.workspace import materialize

LAYOUT_COLUMNS = ["table_selector", "row_labels"]
# A stored value can match a cell on one page by coincidence, so a change needs more support.
MIN_MATCHES = 2

_ANY_ELEMENT = parse_selector("*")
_CLASS_NAME_PATTERN = r"(?<!\S)[A-Za-z_][\w-]*(?!\S)"
_LABEL_CELL_PATTERN = r"^tr:nth-child\((\d+)\)>td:nth-child\(1\)$"


class CellTexts(Field):
    """Maps every positional selector inside a table's rows to the text of its first match."""

    data_type = MapType(StringType(), StringType())

    def _value(self, page: Page, element: int) -> dict[str, str]:
        selectors, texts = {}, {}
        for descendant in page.select(_ANY_ELEMENT, element):
            parent, tag, position = page.place(descendant)
            if tag == "tr":
                selectors[descendant] = f"tr:nth-child({position})"
            elif parent in selectors:
                selectors[descendant] = (
                    f"{selectors[parent]}>{tag}:nth-child({position})"
                )
                texts.setdefault(selectors[descendant], page.text(descendant))
        return texts


_TABLE_FIELDS = {
    "tables": AllMatches("table", {"classes": Attribute("class"), "cells": CellTexts()})
}


def extract_page_layouts(
    course_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract the layout and ``cells`` of the largest table on each current page.

    ``read`` holds what the configured selectors extract. Text values are hashed in the parsing
    stage, so they are never shuffled or stored.
    """

    def hash_text(text: Column) -> Column:
        return F.when(
            text.isNotNull(), F.xxhash64(remove_leading_code(text, site.code_pattern))
        )

    fields = {
        **_TABLE_FIELDS,
        "read": FirstMatch(site.course_table, site.detail_fields()),
    }
    classes = F.regexp_extract_all("table.classes", F.lit(_CLASS_NAME_PATTERN), 0)
    labels = F.transform(
        F.map_entries(
            F.map_filter(
                "table.cells", lambda selector, _: selector.rlike(_LABEL_CELL_PATTERN)
            )
        ),
        lambda cell: F.concat_ws(
            "=", F.regexp_extract(cell["key"], _LABEL_CELL_PATTERN, 1), cell["value"]
        ),
    )
    fetches = (
        with_fields(prepare_for_parsing(course_pages), fields)
        .withColumn("table", _largest_table())
        .select(
            "url",
            *FETCH_ORDER,
            F.concat_ws(".", F.lit("table"), F.sort_array(classes)).alias(
                "table_selector"
            ),
            F.array_join(labels, " ").alias("row_labels"),
            F.transform_values("table.cells", lambda _, text: hash_text(text)).alias(
                "cells"
            ),
            F.struct(
                *(hash_text(F.col("read")[name]).alias(name) for name in DETAIL_COLUMNS)
            ).alias("read"),
        )
    )
    return (
        get_latest_fetches(fetches)
        .dropna(subset="cells")
        .withColumnRenamed("url", "course_url")
    )


def infer_selectors(
    layouts: DataFrame,
    stored_courses: DataFrame,
    site: Site = DEFAULT_SITE,
    min_matches: int = MIN_MATCHES,
) -> DataFrame:
    """Return the selector that matches the most stored values for each layout and field.

    ``examples`` counts the pages with a stored value, and the ``_matches`` columns count those on
    which the configured and learned selectors match it. No selector is learned without a match.
    ``needs_change`` is true if the learned selector has more than twice as many matches as the
    configured one and at least ``min_matches``, so a few outlier pages do not trigger it.
    """
    learned_matches = F.col("learned_matches")
    selector = F.col("selector")
    current_selector = F.col("current_selector")
    # A cell and its only child have the same text. Break ties toward the configured selector.
    sort_key = F.struct(
        "matches",
        _strip_row_selector(selector).startswith(_strip_row_selector(current_selector)),
        -F.length(selector),
        selector,
    )
    return (
        _count_selector_matches(layouts, stored_courses, site)
        .groupBy(*LAYOUT_COLUMNS, "field", "current_selector")
        .agg(
            F.max_by(selector, sort_key).alias("learned_selector"),
            *(
                F.sum(name).alias(name)
                for name in ("pages", "examples", "current_matches")
            ),
            F.max("matches").alias("learned_matches"),
        )
        .withColumn(
            "needs_change",
            (learned_matches > 2 * F.col("current_matches"))
            & (learned_matches >= min_matches),
        )
    )


def recovered_details(
    course_pages: DataFrame,
    stored_courses: DataFrame,
    site: Site = DEFAULT_SITE,
    min_matches: int = MIN_MATCHES,
) -> DataFrame:
    """Extract ``text`` with the learned selector for each page and field with a stale selector.

    The selector's support is ``learned_matches`` out of ``examples``. Affected pages are parsed a
    second time, and a leading course code is removed from the English name, as in a regular load.
    """
    layouts = materialize(extract_page_layouts(course_pages, site))
    changes = infer_selectors(layouts, stored_courses, site, min_matches).filter(
        "needs_change"
    )
    change = F.struct(
        "field", "table_selector", "learned_selector", "learned_matches", "examples"
    )
    affected_fetches = materialize(
        salted_join(
            layouts.select("course_url", "fetch_id", *LAYOUT_COLUMNS),
            changes,
            LAYOUT_COLUMNS,
        )
        .groupBy("course_url", "fetch_id")
        .agg(F.collect_list(change).alias("changes"))
    )
    text = F.try_element_at("cells", "learned_selector")
    is_name = F.col("field") == "course_name_en"
    cleaned_text = F.when(
        is_name, remove_leading_code(text, site.code_pattern)
    ).otherwise(text)
    pages = bloom_filter_join(
        course_pages.select("fetch_id", "html"), affected_fetches, "fetch_id"
    )
    return (
        with_fields(pages, _TABLE_FIELDS)
        .select(
            "course_url", _largest_table()["cells"].alias("cells"), F.inline("changes")
        )
        .withColumn("text", cleaned_text)
        .drop("cells")
        .distinct()
    )


def relearn_selectors(
    spark: SparkSession,
    data_dir: str,
    *,
    site: Site = DEFAULT_SITE,
    min_matches: int = MIN_MATCHES,
) -> DataFrame:
    """Learn selectors for each course page layout, using stored values as examples."""
    layouts = extract_page_layouts(read_table(spark, data_dir, "course_pages"), site)
    stored_courses = read_table(spark, data_dir, "stored_courses")
    return infer_selectors(layouts, stored_courses, site, min_matches)


def recover_course_details(
    spark: SparkSession,
    data_dir: str,
    *,
    site: Site = DEFAULT_SITE,
    min_matches: int = MIN_MATCHES,
) -> DataFrame:
    """Use relearned selectors to recover details left missing or incorrect by layout changes."""
    course_pages = read_table(spark, data_dir, "course_pages")
    stored_courses = read_table(spark, data_dir, "stored_courses")
    return recovered_details(course_pages, stored_courses, site, min_matches)


def _largest_table() -> Column:
    sizes = F.transform("tables.cells", F.size)
    return F.get("tables", F.array_position(sizes, F.array_max(sizes)).cast("int") - 1)


def _count_selector_matches(
    layouts: DataFrame, stored_courses: DataFrame, site: Site
) -> DataFrame:
    """Count ``matches`` per layout, field and selector.

    Page-level counts use only the first exploded row per page and field to avoid double counting.
    """
    stored_hash = F.col("stored")
    hashes = {
        name: F.when(F.col(name) != "", F.xxhash64(name)) for name in DETAIL_COLUMNS
    }
    hashed_courses = get_current_courses(
        stored_courses.withColumns(hashes), *DETAIL_COLUMNS
    )
    examples = F.array(
        *(
            F.struct(
                F.lit(name).alias("field"),
                F.lit(selector).alias("current_selector"),
                F.col("read")[name].alias("current_text"),
                F.col(name).alias("stored"),
            )
            for name, selector in site.detail_selectors().items()
        )
    )
    matching_selectors = F.map_keys(
        F.map_filter("cells", lambda _, cell_hash: cell_hash == stored_hash)
    )
    is_first = F.coalesce("vote_no", F.lit(0)) == 0
    return (
        layouts.join(hashed_courses, "course_url", "left")
        .select(*LAYOUT_COLUMNS, "cells", F.inline(examples))
        .select(
            "*", F.posexplode_outer(matching_selectors).alias("vote_no", "selector")
        )
        .groupBy(*LAYOUT_COLUMNS, "field", "current_selector", "selector")
        .agg(
            F.count_if(is_first).alias("pages"),
            F.count_if(is_first & stored_hash.isNotNull()).alias("examples"),
            F.count_if(is_first & (F.col("current_text") == stored_hash)).alias(
                "current_matches"
            ),
            F.count("selector").alias("matches"),
        )
    )


def _strip_row_selector(selector: Column) -> Column:
    return F.regexp_replace(selector, "^[^>]*>", "")
