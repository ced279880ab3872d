"""Row-level catalogue tests. Counts on larger tables are checked against the job's SQL."""

import pytest

from pagelake.maintenance import consistent_catalog as published
from tests.support.stored_catalog import (
    courses,
    make_listing_rows,
    make_program_row,
    write_catalog,
)


@pytest.fixture
def data_dir(tmp_path):
    """Run 2 is missing one arts curriculum and half the law courses. Music has no program row."""
    return write_catalog(
        tmp_path / "data",
        programs=[
            *(
                make_program_row(run_id, faculty, "p")
                for run_id in (1, 1, 2)
                for faculty in ("arts", "law")
            ),
            make_program_row(2, "arts", "q"),
        ],
        curricula=[
            *make_listing_rows(1, "arts", "p", "AABSX"),
            *make_listing_rows(2, "arts", "p", "AS"),
            *make_listing_rows(1, "law", "p", "S"),
            *make_listing_rows(2, "law", "p", "SY"),
            *make_listing_rows(2, "music", "p", "S"),
        ],
        courses=[*courses(1, "ABSSU"), *courses(2, "ASX")],
    )


def test_rejects_out_of_range_min_course_percent(spark, data_dir):
    with pytest.raises(ValueError, match="from 0 to 100"):
        published.publish_consistent_catalog(spark, data_dir, min_course_percent=101)
