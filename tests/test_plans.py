"""Test the physical plan properties that jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from pagelake.jobs import JOBS
from pagelake.operators.extract import records
from pagelake.operators.fields import Text
from pagelake.operators.latest import filter_latest_version
from pagelake.operators.pages import repartition_for_parsing
from pagelake.plans.site import DEFAULT_SITE
from pagelake.sources.fetch import DEFAULT_POLICY
from pagelake.sources.replay import LogReplay
from pagelake.sources.tables import read_table_stream, read_table
from pagelake.streaming.ingest import parse_new_sections


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def find_html_exchanges(formatted_plan):
    nodes = re.findall(r"\) (?:\w*Exchange|Sort)\b.*\nInput.*", formatted_plan)
    assert nodes
    return [node for node in nodes if re.search(r"\bhtml#", node)]


@pytest.mark.parametrize(
    "name",
    [
        "extract_records",
        "extract_fields",
        "extract_links",
        "extract_section_rows",
        "extract_from_sql",
        "course_details",
        "course_extra_fields",
        "header_page_mismatches",
        "selector_coverage",
        "shifted_course_tables",
        "relearn_selectors",
    ],
)
def test_job_parses_its_pages_once(spark, awkward_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert re.findall(r"\w+EvalPython", plan) == ["ArrowEvalPython"]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "extract_from_sql",
        "course_extra_fields",
        "selector_coverage",
        "relearn_selectors",
    ],
)
def test_latest_pages_are_selected_without_shuffling_html(
    spark, awkward_dir, plan_of, name
):
    assert (
        find_html_exchanges(plan_of(JOBS[name](spark, awkward_dir), "formatted")) == []
    )


def test_streamed_pages_are_parsed_once_without_shuffling_html(
    spark, awkward_dir, plan_of
):
    sections_df = parse_new_sections(
        read_table_stream(spark, awkward_dir, "program_pages", 1), DEFAULT_SITE
    )
    assert re.findall(r"\w*(?:Python|InArrow)", plan_of(sections_df)) == [
        "ArrowEvalPython"
    ]
    assert find_html_exchanges(plan_of(sections_df, "formatted")) == []


def test_filter_after_extraction_is_pushed_down_to_scan(spark, awkward_dir, plan_of):
    items_df = records(read_table(spark, awkward_dir, "pages"), "li", {"text": Text()})
    plan = plan_of(items_df.filter("page_id < 10 AND text != ''"))
    assert "LessThan(page_id,10)" in plan
    assert plan.count("EvalPython") == 1


@pytest.mark.parametrize(
    "name", ["prerequisite_edges", "professor_workload", "orphan_rows"]
)
def test_unused_course_content_column_is_pruned(spark, awkward_dir, plan_of, name):
    assert "course_content" not in plan_of(JOBS[name](spark, awkward_dir))


def test_log_replay_limits_attempts_before_shuffling_a_hot_url(
    spark, awkward_dir, plan_of
):
    log_df, pages_df = (
        read_table(spark, awkward_dir, t) for t in ("fetch_log", "course_pages")
    )
    requests_df = LogReplay(log_df, pages_df).prepare(
        pages_df.select("url"), DEFAULT_POLICY
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(requests_df))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_aqe_splits_skewed_join_in_latest_version_filter(spark, settings, plan_of):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(50_000).selectExpr(
        "id", "if(id % 3 > 0, 0, id) AS key", "sign(id) AS run"
    )
    latest_df = (
        filter_latest_version(df, "key", "run")
        .select("key", "id")
        .distinct()
        .agg(F.sum("id"))
    )
    latest_df.collect()
    assert "skew=true" in plan_of(latest_df)


def test_only_tables_with_few_files_are_repartitioned(
    spark, tmp_path, large_sample_dir, plan_of
):
    single_file_df = read_table(spark, large_sample_dir, "pages")
    single_file_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/many"
    )
    assert "Exchange" in plan_of(repartition_for_parsing(single_file_df))
    assert "Exchange" not in plan_of(
        repartition_for_parsing(spark.read.parquet(f"{tmp_path}/many"))
    )
