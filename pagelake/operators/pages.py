"""Look up pages in a fetch history and classify fetches as successful or failed.

A history has the columns ``fetch_id``, ``url``, ``fetched_at``, ``status`` and ``html``, and
any number of rows per URL.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake import outcomes
from pagelake.files import input_file_sizes
from pagelake.operators.extract import with_fields
from pagelake.operators.fields import Field
from pagelake.operators.latest import last_by

HTTP_OK = 200
FETCH_ORDER = ("fetched_at", "fetch_id")

# This much compressed HTML takes a few tenths of a second to parse, enough to justify a task.
_STORED_BYTES_PER_TASK = 80_000
# Larger files have several row groups, which Spark splits across tasks automatically.
_BYTES_PER_SPLIT = 128 * 2**20


def status_is_ok() -> Column:
    """Return whether ``status`` is HTTP 200; false if it is null (no response)."""
    return F.col("status").eqNullSafe(HTTP_OK)


def classify_fetch_failure() -> Column:
    """Return the fetch failure reason as a ``when`` chain for callers to extend."""
    status = F.col("status")
    return F.when(status.isNull(), outcomes.MISSING_PAGE).when(
        status != HTTP_OK, outcomes.HTTP_STATUS
    )


def nullify_error_bodies(fetches: DataFrame) -> DataFrame:
    """Set ``html`` to null for failed fetches, so it is neither shuffled nor parsed."""
    return fetches.withColumn("html", F.when(status_is_ok(), F.col("html")))


def union_fetch_histories(histories: Sequence[DataFrame]) -> DataFrame:
    """Union the histories, adding each one's 1-based position as the ``hop`` column."""
    numbered = (
        df.select(F.lit(hop).alias("hop"), "*") for hop, df in enumerate(histories, 1)
    )
    return reduce(DataFrame.unionByName, numbered)


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each URL, regardless of status."""
    return last_by(fetches, ["url"], FETCH_ORDER)


def prepare_for_parsing(fetches: DataFrame) -> DataFrame:
    """Nullify error bodies and prepare a history for parsing every fetch in its scan task.

    Superseded and unlinked fetches are parsed too. This costs extra local work, but selecting the
    latest fetch first would sort and shuffle all the HTML.
    """
    return repartition_for_parsing(
        nullify_error_bodies(fetches.select("url", *FETCH_ORDER, "status", "html"))
    )


def extract_current_fields(
    fetches: DataFrame, fields: Mapping[str, Field]
) -> DataFrame:
    """Extract fields from each URL's latest fetch if it succeeded, with no fallback to older ones."""
    return get_latest_fetches(with_fields(prepare_for_parsing(fetches), fields)).filter(
        status_is_ok()
    )


def lookup_current_pages(
    links: DataFrame, url_column: str, fetches: DataFrame
) -> DataFrame:
    """Return the ``status`` and content of the latest fetch for each distinct URL in ``links``.

    These columns are null if the URL was never fetched. Pass parsed fetches, so that only the
    extracted fields are shuffled.
    """
    url = F.col(url_column)
    distinct_urls = links.filter(url.isNotNull()).select(url.alias("url")).distinct()
    # The hint keeps Spark from broadcasting pages, whose size it estimates from compressed files.
    pages = distinct_urls.join(get_latest_fetches(fetches).hint("merge"), "url", "left")
    return pages.drop(*FETCH_ORDER).withColumnRenamed("url", url_column)


def repartition_for_parsing(
    pages: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition ``pages`` if they, or their upstream ``source``, come from a few small files.

    Spark sizes tasks by input bytes, but parsing costs far more per byte than it assumes. A
    larger table already uses every core and is not shuffled.
    """
    num_cores = pages.sparkSession.sparkContext.defaultParallelism
    file_sizes = (
        input_file_sizes(pages if source is None else source, most=num_cores - 1) or []
    )
    num_partitions = min(num_cores, sum(file_sizes) // _STORED_BYTES_PER_TASK)
    too_few_splits = (
        num_partitions > len(file_sizes)
        and sum(file_sizes) < num_cores * _BYTES_PER_SPLIT
    )
    return pages.repartition(num_partitions) if too_few_splits else pages
