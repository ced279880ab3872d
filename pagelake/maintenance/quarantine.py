"""Quarantine rejected course headers and replay them once a parseable page is available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import outcomes
from pagelake.extraction.site_pages import extract_fetch_details
from pagelake.operators.joins import salted_join
from pagelake.operators.pages import FETCH_ORDER
from pagelake.plans.schemas import (
    DETAIL_COLUMNS,
    HEADER_COLUMNS,
    DEFAULT_CATALOG_TARGET,
    CatalogTarget,
)
from pagelake.plans.scraped import extract_course_headers
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.sinks.folders import CommitStore, VersionedTable
from pagelake.sinks.tables import Table
from pagelake.sinks.warehouse import Warehouse
from pagelake.sources.tables import read_table
from pagelake.workspace import materialize, resolve_output_folder


def summarize_fetch_outcomes(
    course_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the ``first_outcome`` and the latest parseable fetch (``good``) per ``course_url``."""
    sort_key = F.struct(*FETCH_ORDER)
    details = F.struct("fetch_id", "detail_code", *DETAIL_COLUMNS)
    return (
        extract_fetch_details(course_pages, site)
        .groupBy(F.col("url").alias("course_url"))
        .agg(
            F.min_by("outcome", sort_key).alias("first_outcome"),
            F.max_by(details, F.when(outcomes.is_ok(), sort_key)).alias("good"),
        )
    )


def find_initial_rejects(headers: DataFrame, fetch_outcomes: DataFrame) -> DataFrame:
    """Return distinct headers whose first fetch is missing or unparseable, with a ``reason``."""
    reason = F.coalesce("first_outcome", F.lit(outcomes.MISSING_PAGE))
    return (
        salted_join(
            headers.distinct(), fetch_outcomes, "course_url", "left", count_in=headers
        )
        .select(*HEADER_COLUMNS, reason.alias("reason"))
        .filter(F.col("reason") != outcomes.OK)
    )


class Quarantine:
    """A table of rejected headers awaiting a parseable page, with a log of every replay.

    A replay first commits its decision, keyed by the quarantine table's version. If it fails
    between appending the courses and updating the quarantine, the next replay applies that same
    decision, so no course is lost or appended twice.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._spark = spark
        self.headers = VersionedTable(spark, f"{out_dir}/quarantined_headers")
        self._decisions = CommitStore(spark, f"{out_dir}/replays")

    def admit(self, rejected: DataFrame) -> None:
        """Add distinct headers with a ``reason``, skipping any that are or were quarantined.

        This is a no-op while a replay is unfinished; resubmit the headers once it completes.
        """
        incoming = rejected.select(
            *HEADER_COLUMNS, F.col("reason").alias("first_reason")
        )
        if self.headers.current() is None:
            self.headers.replace(incoming)
        elif not self._decisions.find(self._replay_name()):
            pending = self.headers.read()
            replay_paths = filter(
                None, map(self._decisions.find, self._decisions.names())
            )
            seen = pending.unionByName(
                self._spark.read.schema(pending.schema).parquet(*replay_paths)
            )
            self.headers.replace(
                pending.unionByName(incoming.join(seen, HEADER_COLUMNS, "left_anti"))
            )

    def replay(
        self, fetch_outcomes: DataFrame, warehouse: Warehouse, courses: Table
    ) -> DataFrame:
        """Move headers that now have a parseable page to ``courses``; return per-header results."""
        pending = self.headers.read()
        replay_name = self._replay_name()
        committed_path = self._decisions.find(replay_name)
        path = committed_path or self._decisions.write(
            replay_name, _retry_quarantined(pending, fetch_outcomes)
        )
        decision = self._spark.read.parquet(path)

        recovered = decision.filter("recovered").withColumn(
            "course_code", F.col("loaded_code")
        )
        warehouse.ensure(courses)
        warehouse.append_once(courses, replay_name, lambda: recovered)
        self.headers.replace(decision.filter("NOT recovered").select(pending.columns))
        return decision.select(
            *pending.columns, "recovered", "fetch_id", "loaded_code", "course_name_en"
        )

    def _replay_name(self) -> str:
        """Return a name that is unique across quarantines, as version folders have random names."""
        version = self.headers.current()
        return f"replay-{version.number}-{version.folder.rpartition('/')[2]}"


def replay_rejected_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    target: CatalogTarget = DEFAULT_CATALOG_TARGET,
) -> DataFrame:
    """Quarantine the initially rejected headers and load those that now have a parseable page."""
    fetch_outcomes = materialize(
        summarize_fetch_outcomes(read_table(spark, data_dir, "course_pages"), site)
    )
    headers = extract_course_headers(
        read_table(spark, data_dir, "scraped_rows"), site
    ).select(HEADER_COLUMNS)
    quarantine = Quarantine(spark, resolve_output_folder(spark, out_dir))
    quarantine.admit(find_initial_rejects(headers, fetch_outcomes))
    return quarantine.replay(
        fetch_outcomes, target.open(spark), target.tables().courses
    )


def _retry_quarantined(pending: DataFrame, fetch_outcomes: DataFrame) -> DataFrame:
    is_recovered = F.isnotnull("good")
    return salted_join(
        pending, fetch_outcomes.filter(is_recovered), "course_url", "left"
    ).select(
        *pending.columns,
        is_recovered.alias("recovered"),
        F.when(is_recovered, F.coalesce("good.detail_code", "course_code")).alias(
            "loaded_code"
        ),
        "good.*",
    )
