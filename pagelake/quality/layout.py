"""Detect course page layout drift that would otherwise break selectors silently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import outcomes
from pagelake.functions.selectors import parse_selector
from pagelake.functions.urls import faculty_of
from pagelake.operators.fields import FirstMatch, Text
from pagelake.operators.pages import extract_current_fields
from pagelake.plans.courses import classify_details
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.sources.tables import read_table


def compute_coverage_by_faculty(
    course_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count current pages per faculty and field as missing the table, unmatched, blank or filled."""
    fields = site.detail_fields()
    pages = extract_current_fields(
        course_pages, {"table": FirstMatch(site.course_table, fields)}
    )
    is_table_missing = F.col("no_table")
    text = F.col("text")
    return (
        pages.withColumns({"faculty": faculty_of("url"), "no_table": F.isnull("table")})
        .select("faculty", "no_table", "table.*")
        .unpivot(["faculty", "no_table"], list(fields), "field", "text")
        .groupBy("faculty", "field")
        .agg(
            F.count("*").alias("page_count"),
            F.count_if(is_table_missing).alias("no_table"),
            F.count_if(~is_table_missing & text.isNull()).alias("unmatched"),
            F.count_if(text == "").alias("blank"),
            F.count_if(text != "").alias("filled"),
        )
    )


def find_shifted_pages(course_pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return current pages where a selected table row's label does not match its position."""
    positions = sorted(
        {
            parse_selector(selector)[-1].position
            for selector in site.detail_selectors().values()
        }
    )
    label_fields = {
        f"label_{n}": Text(f"tr:nth-child({n})>td:nth-child(1)") for n in positions
    }
    table_spec = FirstMatch(site.course_table, {**site.detail_fields(), **label_fields})
    row_labels = F.array(
        *(
            F.struct(
                F.lit(position).alias("position"), F.col("table")[name].alias("label")
            )
            for position, name in zip(positions, label_fields, strict=True)
        )
    )
    mismatched_labels = F.filter(
        row_labels,
        lambda row: ~row["label"].eqNullSafe(F.format_string("%d.", row["position"])),
    )
    return (
        extract_current_fields(course_pages, {"table": table_spec})
        .filter(F.isnotnull("table"))
        .withColumn("wrong", mismatched_labels)
        .filter(F.size("wrong") > 0)
        .select(
            "url",
            "fetch_id",
            F.col("wrong.position").alias("wrong_positions"),
            F.col("wrong")[0]["label"].alias("first_label"),
            (classify_details() == outcomes.OK).alias("loads_anyway"),
        )
    )


def selector_coverage(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report match counts for each course selector by faculty."""
    return compute_coverage_by_faculty(
        read_table(spark, data_dir, "course_pages"), site
    )


def shifted_course_tables(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Detect course pages where an added or removed row makes selectors match the wrong cells."""
    return find_shifted_pages(read_table(spark, data_dir, "course_pages"), site)
