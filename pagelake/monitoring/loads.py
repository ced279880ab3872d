"""Per-run load volumes and cardinality estimates for sizing the next run."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.plans.schemas import HEADER_COLUMNS
from pagelake.plans.stored import get_run_start_times
from pagelake.sources.tables import read_table

TABLE_KEYS = {
    "stored_programs": ["study_program_url"],
    "stored_curricula": ["study_program_url", "course_url"],
    "stored_courses": ["course_url"],
}

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15

HOT_URL_MIN_SHARE = 0.01
# Enough counters to keep the frequent-items sketch error below a tenth of HOT_URL_MIN_SHARE.
_MAX_TRACKED_URLS = 4096


def summarize_load_history(
    crawl_runs: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Count appended rows, cumulative rows, distinct keys and new keys per run and table."""
    runs = get_run_start_times(crawl_runs)
    counts = reduce(
        DataFrame.unionByName,
        (
            _count_by_run(df, TABLE_KEYS[name], runs).withColumn(
                "table_name", F.lit(name)
            )
            for name, df in tables.items()
        ),
    )
    cumulative_rows = F.sum("rows_appended").over(
        Window.partitionBy("table_name").orderBy("run_id")
    )
    return (
        crawl_runs.withColumn("table_name", F.explode(F.lit(list(tables))))
        .join(counts, ["run_id", "table_name"], "left")
        .fillna(0)
        .select(
            "run_id",
            "table_name",
            "started_at",
            "rows_appended",
            cumulative_rows.alias("rows_total"),
            "distinct_keys",
            "new_keys",
        )
    )


def estimate_distinct_counts(stored_curricula: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct counts of headers and URLs.

    The table is scanned once. Only small per-run sketches are shuffled and merged.
    """
    # Hash first, because the sketch ignores empty strings.
    hashes = {"headers": F.xxhash64(*HEADER_COLUMNS), "urls": F.xxhash64("course_url")}
    sketches = stored_curricula.groupBy("run_id").agg(
        *(
            F.hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
            for name, value in hashes.items()
        )
    )
    cumulative_window = Window.orderBy("run_id")
    return sketches.select(
        "run_id",
        *(F.hll_sketch_estimate(name).alias(f"run_{name}") for name in hashes),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"total_{name}"
            )
            for name in hashes
        ),
    )


def find_hot_urls(stored_curricula: DataFrame) -> DataFrame:
    """Estimate which course URLs account for at least ``HOT_URL_MIN_SHARE`` of a run's rows.

    The threshold is lowered by the sketch's error margin to avoid false negatives.
    """
    threshold = 0.9 * HOT_URL_MIN_SHARE
    most_frequent = F.call_function(
        "approx_top_k",
        F.col("course_url"),
        F.lit(int(2 / HOT_URL_MIN_SHARE)),
        F.lit(_MAX_TRACKED_URLS),
    )
    return (
        stored_curricula.groupBy("run_id")
        .agg(most_frequent.alias("most_frequent"), F.count("*").alias("run_rows"))
        .select(
            "run_id",
            F.inline("most_frequent").alias("course_url", "listings"),
            "run_rows",
        )
        .filter(F.col("listings") >= F.col("run_rows") * threshold)
    )


def load_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how many rows and new keys each run appended to each table."""
    tables = {name: read_table(spark, data_dir, name) for name in TABLE_KEYS}
    return summarize_load_history(read_table(spark, data_dir, "crawl_runs"), tables)


def approx_distinct_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct course headers and URLs, to size the crawl frontier and stream state."""
    return estimate_distinct_counts(read_table(spark, data_dir, "stored_curricula"))


def approx_hot_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the course URLs that account for a large share of each run's listings."""
    return find_hot_urls(read_table(spark, data_dir, "stored_curricula"))


def _count_by_run(df: DataFrame, key_columns: list[str], runs: DataFrame) -> DataFrame:
    first_run_id = F.min("run_id").over(Window.partitionBy(key_columns))
    return (
        df.join(runs, "run_id", "left_semi")
        .groupBy(*key_columns, "run_id")
        .count()
        .withColumn("is_new", F.col("run_id") == first_run_id)
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("rows_appended"),
            F.count("*").alias("distinct_keys"),
            F.count_if("is_new").alias("new_keys"),
        )
    )
