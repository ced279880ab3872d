"""Compact append-only tables by dropping rows superseded by reruns and refetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.operators.latest import last_by
from pagelake.operators.pages import FETCH_ORDER, union_fetch_histories, status_is_ok
from pagelake.plans.schemas import CURRICULA
from pagelake.sinks.folders import VersionedTable
from pagelake.sources.tables import PAGE_TABLES, read_table
from pagelake.workspace import resolve_output_folder


def compact_fetch_history(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per hop and URL, with the fetch count and last success time.

    The aggregation reads only the narrow columns, so the HTML is shuffled just once.
    """
    page_key = ["hop", "url"]
    fetch_stats = fetches.groupBy(page_key).agg(
        F.count_distinct("fetch_id").alias("fetches"),
        F.max(F.when(status_is_ok(), F.col("fetched_at"))).alias("last_ok_at"),
    )
    return last_by(fetches, page_key, FETCH_ORDER).join(fetch_stats, page_key)


def compact_curriculum_rows(stored_curricula: DataFrame) -> DataFrame:
    """Deduplicate curriculum rows, adding the first and last run and the run and row counts."""
    return stored_curricula.groupBy(CURRICULA.column_names).agg(
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        # run_id has low cardinality, and count_distinct would shuffle these wide rows again.
        F.size(F.collect_set("run_id")).cast("bigint").alias("runs"),
        F.count("*").alias("copies"),
    )


def compact_page_store(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compact the three fetch histories into a table with the latest fetch per hop and URL."""
    fetches = union_fetch_histories(
        [read_table(spark, data_dir, table) for table in PAGE_TABLES]
    )
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/current_pages"
    )
    compacted = table.replace(compact_fetch_history(fetches))
    return compacted.withColumn("html", F.length("html")).withColumnRenamed(
        "html", "html_length"
    )


def compact_curricula(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the curricula without the duplicates created by reruns."""
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/compacted_curricula"
    )
    return table.replace(
        compact_curriculum_rows(read_table(spark, data_dir, "stored_curricula"))
    )
