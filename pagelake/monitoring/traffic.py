"""HTTP request cost and outcome metrics derived from the fetch log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.operators.ordering import with_running_sum
from pagelake.operators.pages import status_is_ok
from pagelake.sources.fetch import RETRYABLE_ERRORS
from pagelake.sources.tables import read_table

LATENCY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def deduplicate_attempts(fetch_log: DataFrame, *columns: str) -> DataFrame:
    """Select ``attempt_id`` and the given columns, dropping duplicates from redelivery."""
    return fetch_log.select("attempt_id", *columns).distinct()


def summarize_outcomes_by_run(fetch_log: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Aggregate requests, retried requests, attempts and elapsed time by run and final outcome."""
    attempts = deduplicate_attempts(
        fetch_log,
        "run_id",
        "request_id",
        "attempt_no",
        "status",
        "error_kind",
        "elapsed_ms",
    )
    # Null for retryable errors, whose outcome depends on the run's max_attempts.
    final_outcome = (
        F.when(status_is_ok(), "ok")
        .when(F.isnotnull("status"), "http_status")
        .when(F.col("error_kind").isin(*RETRYABLE_ERRORS), None)
        .otherwise("fatal")
    )
    last_attempt = F.max(
        F.struct("attempt_no", "attempt_id", final_outcome.alias("final_outcome"))
    )
    totals = [F.sum(name).alias(name) for name in ("attempts", "elapsed_ms")]
    outcome_totals = (
        attempts.groupBy("run_id", "request_id")
        .agg(
            last_attempt.alias("last"),
            F.count("*").alias("attempts"),
            F.sum(F.coalesce("elapsed_ms", F.lit(0))).alias("elapsed_ms"),
        )
        .groupBy("run_id", "last.attempt_no", "last.final_outcome")
        .agg(F.count("*").alias("requests"), *totals)
    )
    exhausted_outcome = F.when(
        F.col("attempt_no") >= F.col("max_attempts"), "exhausted"
    )
    retried_requests = F.when(F.col("attempt_no") > 1, F.col("requests")).otherwise(0)
    return (
        outcome_totals.join(
            crawl_runs.select("run_id", "max_attempts"), "run_id", "left"
        )
        .withColumn(
            "outcome",
            F.coalesce("final_outcome", exhausted_outcome, F.lit("unfinished")),
        )
        .groupBy("run_id", "outcome")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum(retried_requests).alias("retried"),
            *totals,
        )
    )


def find_repeated_requests(fetch_log: DataFrame) -> DataFrame:
    """Find URLs requested more than once in a run, with the bytes and time spent on repeats."""
    attempts = deduplicate_attempts(
        fetch_log,
        "run_id",
        "url",
        "request_id",
        "started_at",
        "body_bytes",
        "elapsed_ms",
    ).fillna(0, ["body_bytes", "elapsed_ms"])
    requests = attempts.groupBy("run_id", "url", "request_id").agg(
        F.min(F.struct("started_at", "attempt_id")).alias("start"),
        F.count("*").alias("attempts"),
        F.sum("body_bytes").alias("bytes"),
        F.sum("elapsed_ms").alias("ms"),
    )
    return (
        requests.groupBy("run_id", "url")
        .agg(
            F.count("*").alias("requests"),
            F.sum("attempts").alias("attempts"),
            F.min_by("request_id", "start").alias("first_request_id"),
            (F.sum("bytes") - F.min_by("bytes", "start")).alias("wasted_bytes"),
            (F.sum("ms") - F.min_by("ms", "start")).alias("wasted_ms"),
        )
        .filter(F.col("requests") > 1)
    )


def compute_peak_concurrency(fetch_log: DataFrame) -> DataFrame:
    """Compute attempts started and peak concurrency per minute, measured at attempt start times.

    Concurrency is a running sum over start and end events, which avoids a self-join.
    """
    attempts = deduplicate_attempts(
        fetch_log.filter("elapsed_ms > 0"), "started_at", "elapsed_ms"
    )
    start = F.unix_micros("started_at")
    end = start + F.col("elapsed_ms").cast("bigint") * 1000
    concurrency_deltas = (
        attempts.select(
            F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias("at", "step")
        )
        .groupBy("at")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") == 1).alias("started"),
        )
    )
    event_time = F.timestamp_micros("at")
    return (
        with_running_sum(concurrency_deltas, "in_flight", F.col("change"), [], ["at"])
        .filter(F.col("started") > 0)
        .groupBy(F.date_trunc("minute", event_time).alias("minute_start"))
        .agg(
            F.sum("started").alias("started"),
            F.max("in_flight").alias("peak_in_flight"),
            F.max_by(event_time, F.struct("in_flight", -F.col("at"))).alias("peak_at"),
        )
    )


def estimate_latency_percentiles(fetch_log: DataFrame) -> DataFrame:
    """Estimate latency percentiles per run and page kind."""
    url = F.col("url")
    page_kind = (
        F.when(url.contains("/subject/"), "course")
        .when(url.contains("/program/"), "program")
        .otherwise("index")
    )
    responses = fetch_log.dropna(subset=["status", "elapsed_ms"]).withColumn(
        "page_kind", page_kind
    )
    percentiles = F.percentile_approx(
        "elapsed_ms", [*LATENCY_QUANTILES.values()], _QUANTILE_ACCURACY
    )
    return (
        deduplicate_attempts(responses, "run_id", "page_kind", "elapsed_ms")
        .groupBy("run_id", "page_kind")
        .agg(
            F.count("*").alias("responses"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's request outcomes and costs under its retry settings."""
    fetch_log = read_table(spark, data_dir, "fetch_log")
    return summarize_outcomes_by_run(
        fetch_log, read_table(spark, data_dir, "crawl_runs")
    )


def redundant_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic wasted on duplicate requests for the same URL within a run."""
    return find_repeated_requests(read_table(spark, data_dir, "fetch_log"))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure site load as the peak number of in-flight requests in each minute."""
    return compute_peak_concurrency(read_table(spark, data_dir, "fetch_log"))


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per run and page kind, for tuning the request timeout."""
    return estimate_latency_percentiles(read_table(spark, data_dir, "fetch_log"))
