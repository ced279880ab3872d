"""Diagnose missing pages: site outages, malformed links and fetches that were not stored."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pagelake.functions.urls import prepend_base_url
from pagelake.monitoring.traffic import deduplicate_attempts
from pagelake.operators.joins import salted_join
from pagelake.operators.pages import (
    get_latest_fetches,
    union_fetch_histories,
    status_is_ok,
)
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.sources.tables import PAGE_TABLES, read_table
from pagelake.workspace import materialize

_HOST_OR_SUFFIX_PATTERN = r"(?s)\Ahttps?://[^/]*|/*([?#].*)?\z"


@dataclass(frozen=True)
class OutageThresholds:
    """Outage detection settings. Failure thresholds are rates or probabilities, not counts."""

    # A minute is unhealthy if at least this fraction of its attempted URLs had a failure.
    min_failed_share: float = 0.4
    # Unhealthy minutes further apart than this belong to separate periods.
    max_gap_minutes: int = 15
    # Significance level for recovery: a period is also split if the combined results between two
    # unhealthy minutes are less likely than this during an outage.
    recovery_chance: float = 0.05
    # A period is an outage if its failures are less likely than this at the run's baseline rate.
    max_chance: float = 1e-5


DEFAULT_OUTAGE_THRESHOLDS = OutageThresholds()


def detect_outages(
    fetch_log: DataFrame, rules: OutageThresholds = DEFAULT_OUTAGE_THRESHOLDS
) -> DataFrame:
    """Find periods in each run when the site was unresponsive, failing or rate limiting.

    Detection counts distinct URLs, so retries of one dead page carry no extra weight. Totals cover
    every minute of a period, and ``normal_rate`` is the run's URL failure rate in healthy minutes.
    """
    is_failure = F.expr("status IS NULL OR status = 429 OR status >= 500")
    attempt_counts = materialize(
        deduplicate_attempts(fetch_log, "run_id", "url", "started_at", "status")
        .groupBy("run_id", F.date_trunc("minute", "started_at").alias("minute"), "url")
        .agg(F.count("*").alias("attempts"), F.count_if(is_failure).alias("failures"))
    )
    period_columns = ["run_id", "first_minute", "last_minute", "normal_rate"]
    totals = [F.sum(name).alias(name) for name in ("attempts", "failures")]
    baseline_rate = F.col("normal_rate")
    return (
        salted_join(
            attempt_counts,
            _find_suspect_minutes(attempt_counts, rules),
            ["run_id", "minute"],
        )
        .groupBy(*period_columns, "url")
        .agg(*totals)
        .groupBy(period_columns)
        .agg(*_url_count_aggregates(), *totals)
        .filter(F.col("failed_urls") > baseline_rate * F.col("urls"))
        .filter(
            _is_significant_failure_rate(
                F.col("failed_urls"), F.col("urls"), baseline_rate, rules.max_chance
            )
        )
    )


def suggest_link_repairs(
    scraped_rows: DataFrame, course_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find broken links that work once the host, query, fragment or trailing slash is removed."""
    working_urls = (
        get_latest_fetches(course_pages.drop("html"))
        .filter(status_is_ok())
        .select("url")
    )
    links = scraped_rows.filter(F.isnotnull("href")).select(
        prepend_base_url(site.base_url, "href").alias("course_url"),
        prepend_base_url(
            site.base_url, F.regexp_replace("href", _HOST_OR_SUFFIX_PATTERN, "")
        ).alias("repaired_url"),
        "study_program_url",
    )
    malformed_links = links.filter(F.col("course_url") != F.col("repaired_url"))
    broken_links = (
        malformed_links.groupBy("course_url", "repaired_url")
        .agg(F.count_distinct("study_program_url").alias("programs"))
        .join(working_urls.toDF("course_url"), "course_url", "left_anti")
    )
    repairable_links = salted_join(
        broken_links,
        working_urls.toDF("repaired_url"),
        "repaired_url",
        "left_semi",
        count_in=malformed_links,
    )
    return repairable_links.select(broken_links.columns)


def find_unstored_pages(
    fetch_log: DataFrame, fetches: DataFrame, crawl_runs: DataFrame
) -> DataFrame:
    """Find URLs the latest run logged as fetched that have no row stored since it started.

    A stored failure counts as stored, since the page tables still record the URL's outcome.
    """
    last_run_id = crawl_runs.agg(F.max("run_id")).scalar()
    run_start = crawl_runs.agg(F.max_by("started_at", "run_id")).scalar()
    logged_urls = (
        fetch_log.filter(status_is_ok() & (F.col("run_id") == last_run_id))
        .groupBy("url")
        .agg(F.max("started_at").alias("last_logged_at"))
    )
    stored_urls = fetches.groupBy("url").agg(
        F.max("fetched_at").alias("last_stored_at")
    )
    stored_at = F.col("last_stored_at")
    return logged_urls.join(stored_urls, "url", "left").filter(
        stored_at.isNull() | (stored_at < run_start)
    )


def crawl_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: OutageThresholds = DEFAULT_OUTAGE_THRESHOLDS
) -> DataFrame:
    """Find periods when many distinct URLs failed, to distinguish outages from broken pages."""
    return detect_outages(read_table(spark, data_dir, "fetch_log"), rules)


def broken_link_repairs(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Suggest working URLs for scraped course links that fail only because they are malformed."""
    scraped_rows = read_table(spark, data_dir, "scraped_rows")
    return suggest_link_repairs(
        scraped_rows, read_table(spark, data_dir, "course_pages"), site
    )


def unstored_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fetch log with the page tables to find pages fetched but not stored."""
    fetches = union_fetch_histories(
        [read_table(spark, data_dir, table) for table in PAGE_TABLES]
    )
    fetch_log = read_table(spark, data_dir, "fetch_log")
    return find_unstored_pages(
        fetch_log, fetches, read_table(spark, data_dir, "crawl_runs")
    )


def _find_suspect_minutes(
    attempt_counts: DataFrame, rules: OutageThresholds
) -> DataFrame:
    """Return each candidate outage's minutes, from its first unhealthy minute to its last.

    A run spans few minutes, so the window partitions stay small.
    """
    minute = F.col("minute")
    urls = F.col("urls")
    failed_urls = F.col("failed_urls")
    is_unhealthy = failed_urls >= rules.min_failed_share * urls
    unhealthy_minute = F.when(is_unhealthy, minute)
    run_window = Window.partitionBy("run_id")
    ordered_window = run_window.orderBy(minute)

    def sum_over_healthy_minutes(window: WindowSpec) -> list[Column]:
        return [
            F.sum(F.when(is_unhealthy, 0).otherwise(n)).over(window)
            for n in (failed_urls, urls)
        ]

    baseline_failures, baseline_urls = sum_over_healthy_minutes(run_window)
    previous_unhealthy = F.max(unhealthy_minute).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_max_gap = (
        F.timestamp_diff("minute", "last_bad", minute) > rules.max_gap_minutes
    )
    # At low traffic one minute is too small a sample to show recovery, so pool consecutive minutes.
    pooled_counts = sum_over_healthy_minutes(Window.partitionBy("run_id", "last_bad"))
    has_recovered = _is_significant_failure_rate(
        *pooled_counts, F.lit(rules.min_failed_share), rules.recovery_chance
    )
    period_window = Window.partitionBy("run_id", "period")
    return (
        attempt_counts.groupBy("run_id", minute)
        .agg(*_url_count_aggregates())
        .withColumn("normal_rate", (baseline_failures + 1) / (baseline_urls + 2))
        .withColumn("last_bad", previous_unhealthy)
        .withColumn("is_break", exceeds_max_gap | (~is_unhealthy & has_recovered))
        .withColumn("period", F.count_if("is_break").over(ordered_window))
        .withColumn("first_minute", F.min(unhealthy_minute).over(period_window))
        .withColumn("last_minute", F.max(unhealthy_minute).over(period_window))
        .filter(minute.between(F.col("first_minute"), F.col("last_minute")))
        .select("run_id", minute, "first_minute", "last_minute", "normal_rate")
    )


def _url_count_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("urls"), F.count_if(F.col("failures") > 0).alias(
        "failed_urls"
    )


def _is_significant_failure_rate(
    failures: Column, total: Column, rate: Column, alpha: float
) -> Column:
    """Test if ``failures / total`` deviates from ``rate`` at level ``alpha`` (Chernoff bound)."""

    def kl_term(count: Column, probability: Column) -> Column:
        return F.when(
            count > 0, count * F.log(count / (total * probability))
        ).otherwise(0)

    return kl_term(failures, rate) + kl_term(total - failures, 1 - rate) >= -math.log(
        alpha
    )
