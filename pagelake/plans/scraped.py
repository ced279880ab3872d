"""Jobs that process the queue of raw table rows scraped from program pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import outcomes
from pagelake.functions.courses import course_type_of, starts_with_code
from pagelake.functions.text import any_null, strip, to_integer
from pagelake.functions.urls import prepend_base_url
from pagelake.operators.joins import salted_join
from pagelake.operators.pages import get_latest_fetches, classify_fetch_failure
from pagelake.plans.curricula import semester_text, with_header
from pagelake.plans.schemas import (
    CURRICULA,
    HEADER_COLUMNS,
    DEFAULT_CATALOG_TARGET,
    REASON,
    CatalogTarget,
)
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.sinks.tables import Table, TableColumn
from pagelake.sources.tables import SCHEMAS, read_table
from pagelake.workspace import materialize

QUARANTINE = Table(
    "quarantined_rows",
    (
        TableColumn("item_id", "bigint", "The row's number in the queue"),
        REASON,
        TableColumn(
            "raw", f"struct<{SCHEMAS['scraped_rows']}>", "The row as it was queued"
        ),
    ),
)


def repair_scraped_rows(
    scraped_rows: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each item's trimmed and repaired code and name, with a ``repaired`` flag."""
    items = scraped_rows.select("item_id", "code_text", "name_text", "href").distinct()
    return with_header(_strip_text_columns(items), site).select(
        "item_id",
        "course_code",
        "course_name_mk",
        starts_with_code("name_text", site.code_pattern).alias("repaired"),
    )


def conformed_rows(scraped_rows: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return each item's outcome, with the curricula columns if valid or ``raw`` if rejected."""
    items = _strip_text_columns(
        scraped_rows.distinct().withColumn("raw", F.struct(*scraped_rows.columns))
    )
    typed_items = (
        with_header(items, site)
        .withColumn("course_type", course_type_of(F.col("is_elective")))
        .withColumns(
            {
                "study_program_name": F.col("program_text"),
                "study_program_duration": to_integer(F.col("duration_text")),
                "course_semester": to_integer(semester_text()),
            }
        )
    )
    required_columns = ("program_text", "duration_text", "href", semester_text())
    outcome = (
        F.when(any_null("code_text", "name_text"), outcomes.NOT_A_COURSE)
        .when(any_null(*required_columns), outcomes.MISSING_FIELD)
        .when(
            any_null("study_program_duration", "course_semester"), outcomes.BAD_INTEGER
        )
        .otherwise(outcomes.OK)
    )
    is_rejected = ~F.col("outcome").isin(outcomes.OK, outcomes.NOT_A_COURSE)
    return typed_items.withColumn("outcome", outcome).select(
        "item_id",
        "outcome",
        *(
            F.when(outcomes.is_ok(), F.col(name)).alias(name)
            for name in CURRICULA.column_names
        ),
        F.when(is_rejected, F.col("raw")).alias("raw"),
    )


def extract_course_headers(
    scraped_rows: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Filter a batch or streaming DataFrame to course rows and add repaired header columns."""
    return with_header(
        _strip_text_columns(
            scraped_rows.dropna(subset=["code_text", "name_text", "href"])
        ),
        site,
    )


def aggregate_headers(scraped_rows: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the item count, distinct program count and earliest ``queued_at`` per header."""
    items = scraped_rows.select(
        "item_id", "queued_at", "study_program_url", "code_text", "name_text", "href"
    ).distinct()
    return (
        extract_course_headers(items, site)
        .groupBy(HEADER_COLUMNS)
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("study_program_url").alias("programs"),
            F.min("queued_at").alias("first_queued_at"),
        )
    )


def join_linked_pages(
    scraped_rows: DataFrame, course_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Left join each scraped link to the latest fetch of its URL and add the fetch outcome."""
    course_url = prepend_base_url(site.base_url, "href").alias("course_url")
    links = scraped_rows.dropna(subset="href").select(
        "item_id", "study_program_url", course_url
    )
    fetch_metadata = course_pages.withColumn("html_length", F.length("html")).drop(
        "html"
    )
    latest_fetches = get_latest_fetches(fetch_metadata).select(
        F.col("url").alias("course_url"), "fetch_id", "status", "html_length"
    )
    return salted_join(
        links.distinct(), latest_fetches, "course_url", "left", count_in=links
    ).select(
        *links.columns,
        "fetch_id",
        "status",
        "html_length",
        classify_fetch_failure().otherwise(outcomes.OK).alias("outcome"),
    )


def repair_course_codes(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Move code prefixes from scraped course names into the code column."""
    return repair_scraped_rows(read_table(spark, data_dir, "scraped_rows"), site)


def conform_scraped_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    site: Site = DEFAULT_SITE,
    target: CatalogTarget = DEFAULT_CATALOG_TARGET,
) -> DataFrame:
    """Append valid scraped rows to curricula, quarantine invalid rows, and return all outcomes."""
    classified_rows = materialize(
        conformed_rows(read_table(spark, data_dir, "scraped_rows"), site)
    )
    warehouse = target.open(spark)
    curricula_table = target.tables().curricula
    warehouse.ensure(curricula_table, QUARANTINE)
    warehouse.append(curricula_table, classified_rows.filter(outcomes.is_ok()))
    warehouse.append(
        QUARANTINE,
        classified_rows.dropna(subset="raw").withColumnRenamed("outcome", "reason"),
    )
    return classified_rows.drop("raw")


def course_headers(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Aggregate scraped rows into the distinct headers for the course stage to fetch."""
    return aggregate_headers(read_table(spark, data_dir, "scraped_rows"), site)


def follow_course_links(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Join each scraped link to the latest fetch of its URL."""
    scraped_rows = read_table(spark, data_dir, "scraped_rows")
    return join_linked_pages(
        scraped_rows, read_table(spark, data_dir, "course_pages"), site
    )


def _strip_text_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: strip(name) for name in df.columns if name.endswith("_text")}
    )
