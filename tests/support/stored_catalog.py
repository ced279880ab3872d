"""Row builders for a small stored catalogue, and a pure-Python reference relational model."""

import re
from collections import defaultdict

from tests.support.pages import BASE
from tests.support.tables import read_rows, stored_course, write_tables


def program_url(faculty, name):
    return f"{BASE}/{faculty}/program/{name}/mk"


def course_url(code):
    return stored_course(code)["course_url"]


def make_program_row(run_id, faculty, name, title=None):
    return {
        "run_id": run_id,
        "study_program_name": title or name,
        "study_program_duration": 4,
        "study_program_url": program_url(faculty, name),
    }


def make_listing_rows(run_id, faculty, name, codes):
    row = make_program_row(run_id, faculty, name) | {
        "course_semester": 1,
        "course_type": "MANDATORY",
    }
    headers = (
        {"course_code": c, "course_name_mk": c, "course_url": course_url(c)}
        for c in codes
    )
    return [row | header for header in headers]


def courses(run_id, codes, **fields):
    return [
        stored_course(code, f"{code}{run_id}", **fields) | {"run_id": run_id}
        for code in codes
    ]


def write_catalog(data_dir, **tables):
    tables_with_ids = {
        f"stored_{name}": [row | {"row_id": row_id} for row_id, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    return write_tables(data_dir, **tables_with_ids)


def build_reference_model(data_dir, before_run=float("inf")):
    """Return the name and linked URLs of each program and course, keyed by entity type and URL."""

    def read_sorted_rows(table):
        rows = (row for row in read_rows(data_dir, table) if row["run_id"] < before_run)
        return sorted(rows, key=lambda row: (row["run_id"], row["row_id"]))

    model, urls_by_program_run = {}, defaultdict(set)
    for row in read_sorted_rows("stored_curricula"):
        urls = urls_by_program_run[row["study_program_url"], row["run_id"]]
        urls.add(row["course_url"])
        model["program", row["study_program_url"]] = None, sorted(urls)
        model["course", row["course_url"]] = None, []
    for row in read_sorted_rows("stored_programs"):
        key = "program", row["study_program_url"]
        model[key] = row["study_program_name"], model.get(key, (None, []))[1]
    latest_courses = {
        row["course_url"]: row for row in read_sorted_rows("stored_courses")
    }
    for url, row in latest_courses.items():
        codes = re.findall(r"F23L[1-3][SW]\d{3}", row["course_prerequisites"] or "")
        prereq_urls = {url[: url.rfind("/") + 1] + code for code in codes}
        model["course", url] = row["course_name_mk"], sorted(
            prereq_urls & latest_courses.keys()
        )
    return model
