from pagelake.cli import build_parser, build_job_kwargs
from pagelake.llm.jobs import JOBS
from pagelake.llm.minhash import Similarity


def test_cli_options_populate_corpus_job_config():
    options = build_parser(JOBS).parse_args(
        ["near_duplicates", "data", "--min-percent=90"]
    )
    assert build_job_kwargs(JOBS[options.job], vars(options)) == {
        "data_dir": "data",
        "similarity": Similarity(shingle_words=3, min_percent=90),
    }
