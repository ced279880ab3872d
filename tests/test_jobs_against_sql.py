"""Check that every job with a reference SQL file returns the same schema and rows as that query."""

from pathlib import Path

import pytest

import pagelake
from tests.support.tables import assert_matches_sql

SQL_QUERIES = {
    file.stem: file.read_text(encoding="utf-8")
    for file in sorted(Path(pagelake.__file__).parent.rglob("*.sql"))
}


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_job_matches_reference_sql(result_of, data_dir, name):
    assert_matches_sql(*result_of(name), SQL_QUERIES[name], data_dir)
