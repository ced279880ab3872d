from datetime import UTC, datetime

import pytest

from pagelake.cli import build_parser, build_job_kwargs, main
from pagelake.jobs import JOBS
from pagelake.sources.fetch import RetryPolicy
from tests.support.mini_site import write_mini_site


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr("pagelake.cli.build_session", lambda *_: spark)


def keywords(*argv):
    return build_job_kwargs(JOBS[argv[0]], vars(build_parser().parse_args(argv)))


def test_options_populate_config_objects():
    kwargs = keywords(
        "crawl_web", "in", "--attempts=5", "--base-url=https://a", "--tasks=2"
    )
    assert kwargs["policy"] == RetryPolicy(attempts=5)
    assert (kwargs["data_dir"], kwargs["site"].base_url, kwargs["tasks"]) == (
        "in",
        "https://a",
        2,
    )


def test_moment_option_is_parsed_as_iso_timestamp():
    kwargs = keywords("curricula_as_of", "in", "--moment", "2025-01-02T03:00Z")
    assert kwargs["moment"] == datetime(2025, 1, 2, 3, tzinfo=UTC)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(capsys.readouterr().out.split()) >= set(JOBS)


def test_job_loads_target_table_and_saves_result(spark, tmp_path):
    target_args = ["--warehouse", f"{tmp_path}/lake", "--namespace", "from_cli"]
    options = ["--study-programs-table", "programs", "--save", f"{tmp_path}/result"]
    main(
        [
            "load_study_programs",
            write_mini_site(tmp_path / "site"),
            *target_args,
            *options,
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/lake/from_cli/programs").count() == 2
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2
