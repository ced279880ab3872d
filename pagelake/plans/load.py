"""Jobs that append a crawled catalog to warehouse tables.

By default, an invalid page or row does not fail the load. It is appended to the rejects table
with a reason, and only the rows that depend on it are skipped.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.plans.catalog import STAGES, Catalog
from pagelake.plans.schemas import DEFAULT_CATALOG_TARGET, CatalogTables, CatalogTarget
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.sinks.warehouse import LoadReport, Warehouse


class RejectedRowsError(RuntimeError):
    """Raised before any write when ``fail_on_rejects`` is set and the load has rejected rows."""


def append_catalog(
    catalog: Catalog,
    warehouse: Warehouse,
    tables: CatalogTables,
    run_name: str | None = None,
    fail_on_rejects: bool = False,
) -> list[LoadReport]:
    """Append programs, curricula, courses and rejects, each in a separate commit.

    Without ``run_name``, every call appends all rows again. With it, the load is idempotent and
    can be restarted at any point: tables that already committed the run are skipped, along with
    any hops that only those tables need.
    """
    if fail_on_rejects and (reject := catalog.rejects().first()):
        raise RejectedRowsError(f"{reject.stage}: {reject.reason} at {reject.url}")
    warehouse.ensure(*tables)
    df_builders = [
        *(partial(catalog.accepted, stage) for stage in STAGES),
        catalog.rejects,
    ]
    return [
        (
            warehouse.append_once(table, run_name, build_df)
            if run_name
            else warehouse.append(table, build_df())
        )
        for table, build_df in zip(tables, df_builders, strict=True)
    ]


def initialize_catalog(
    spark: SparkSession, *, target: CatalogTarget = DEFAULT_CATALOG_TARGET
) -> DataFrame:
    """Create the namespace and any missing catalog tables, leaving existing tables unchanged.

    Returns one row per column of the three tables, as reported by the Spark session catalog.
    """
    warehouse = target.open(spark)
    tables = target.tables()[: len(STAGES)]
    warehouse.ensure(*tables)
    return reduce(DataFrame.unionByName, map(warehouse.describe, tables))


def build_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    site: Site = DEFAULT_SITE,
    target: CatalogTarget = DEFAULT_CATALOG_TARGET,
    run_name: str | None = None,
    fail_on_rejects: bool = False,
) -> DataFrame:
    """Run all three hops and append study programs, curricula, courses and rejects.

    Returns one row per table with the reported number of rows written, plus the total row count
    and distinct URL count after the load.
    """
    warehouse = target.open(spark)
    tables = target.tables()
    catalog = Catalog.from_folder(spark, data_dir, site)
    reports = append_catalog(catalog, warehouse, tables, run_name, fail_on_rejects)
    url_columns = ("study_program_url", "course_url", "course_url", "url")
    summaries = (
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(report.rows).cast("bigint").alias("rows_written"),
            F.count("*").alias("rows_stored"),
            F.count_distinct(url_column).alias("distinct_urls"),
        )
        for table, report, url_column in zip(tables, reports, url_columns, strict=True)
    )
    return reduce(DataFrame.unionByName, summaries)


def load_study_programs(
    spark: SparkSession,
    data_dir: str,
    *,
    site: Site = DEFAULT_SITE,
    target: CatalogTarget = DEFAULT_CATALOG_TARGET,
) -> DataFrame:
    """Append the programs listed on index pages in the site's language; return the table."""
    return _load_hop(spark, data_dir, site, target, hop=1)


def load_curricula(
    spark: SparkSession,
    data_dir: str,
    *,
    site: Site = DEFAULT_SITE,
    target: CatalogTarget = DEFAULT_CATALOG_TARGET,
) -> DataFrame:
    """Append every program's mandatory and elective courses; return the table."""
    return _load_hop(spark, data_dir, site, target, hop=2)


def load_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    site: Site = DEFAULT_SITE,
    target: CatalogTarget = DEFAULT_CATALOG_TARGET,
) -> DataFrame:
    """Append distinct course headers enriched with course page details; return the table."""
    return _load_hop(spark, data_dir, site, target, hop=3)


def catalog_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    site: Site = DEFAULT_SITE,
    target: CatalogTarget = DEFAULT_CATALOG_TARGET,
) -> DataFrame:
    """Quarantine the rejected pages and rows from all three hops; return the rejects table."""
    warehouse = target.open(spark)
    table = target.tables().rejects
    warehouse.ensure(table)
    warehouse.append(table, Catalog.from_folder(spark, data_dir, site).rejects())
    return warehouse.read(table)


def _load_hop(
    spark: SparkSession, data_dir: str, site: Site, target: CatalogTarget, hop: int
) -> DataFrame:
    catalog = Catalog.from_folder(spark, data_dir, site, hops=hop)
    warehouse = target.open(spark)
    tables = target.tables()
    stage, table = STAGES[hop - 1], tables[hop - 1]
    warehouse.ensure(table, tables.rejects)
    warehouse.append(table, catalog.accepted(stage))
    warehouse.append(tables.rejects, catalog.rejects([stage]))
    return warehouse.read(table)
