"""Pure-Python reference implementation of the page-parsing jobs, used for expected results.

Each public method of :class:`PlainSite` is named after the job whose expected rows it returns.
"""

import re

from tests.support.pages import BASE
from tests.support.tree import parse

ENTRY_SELECTOR = "div>div>div>div>div>ul>li>div"
SECTION_SELECTORS = {
    "MANDATORY": ".col-md-6.col-sm-12",
    "ELECTIVE": ".col-md-12.col-sm-12",
}
COURSE_TABLE_SELECTOR = "table.table-striped.table.table-bordered.table-sm"
DETAIL_SELECTORS = {
    "course_name_en": "tr:nth-child(1)>td:nth-child(3)>p:nth-child(2)>span",
    "course_professors": "tr:nth-child(7)>td:nth-child(3)",
    "course_prerequisites": "tr:nth-child(8)>td:nth-child(3)",
    "course_competence": "tr:nth-child(9)>td:nth-child(2)>p:nth-child(3)",
    "course_content": "tr:nth-child(10)>td:nth-child(2)>p:nth-child(3)",
}


def parse_int(text):
    is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_valid else None


def repair_code_and_name(code, name):
    if not re.match(r"F23L[1-3][SW]\d{3}", name):
        return code, name
    prefix, _, remainder = name.partition(" ")
    return prefix.upper(), remainder


def extract_faculty(url):
    parts = url.split("/")
    return parts[3] if len(parts) > 4 else ""


def get_page_reject_reason(fetch, selectors):
    if fetch is None or fetch["status"] is None:
        return "missing_page"
    if fetch["status"] != 200:
        return "http_status"
    return (
        None
        if any(parse(fetch["html"]).first(sel) for sel in selectors)
        else "no_match"
    )


def extract_raw_rows(html):
    for course_type, selector in SECTION_SELECTORS.items():
        for section_no, section in enumerate(parse(html).all(selector), 1):
            heading = section.text("h3>span")
            for row_no, row in enumerate(section.all("tr"), 1):
                link_sel = "td:nth-child(2)>a"
                cells = (
                    row.text("td:nth-child(1)"),
                    row.text(link_sel),
                    row.href(link_sel),
                )
                yield course_type, section_no, row_no, heading, *cells, row.text(
                    "td:nth-child(3)"
                )


def parse_course_rows(fetch):
    """Return a program page's valid rows and any page-level or row-level reject reasons."""
    if reject_reason := get_page_reject_reason(fetch, SECTION_SELECTORS.values()):
        return [], [reject_reason]
    valid_rows, reject_reasons = [], []
    for course_type, _, _, heading, code, name, href, semester in extract_raw_rows(
        fetch["html"]
    ):
        if semester is None and course_type == "MANDATORY":
            semester = heading
        if code is None or name is None:
            continue
        if href is None or semester is None:
            reject_reasons.append("missing_field")
        elif parse_int(semester) is None:
            reject_reasons.append("bad_integer")
        else:
            valid_rows.append(
                (
                    *repair_code_and_name(code, name),
                    BASE + href,
                    parse_int(semester),
                    course_type,
                )
            )
    return valid_rows, reject_reasons


def parse_course_details(fetch):
    """Return a course page's parse outcome and a tuple of its code and five detail fields."""
    if reject_reason := get_page_reject_reason(fetch, [COURSE_TABLE_SELECTOR]):
        return reject_reason, (None,) * 6
    table = parse(fetch["html"]).first(COURSE_TABLE_SELECTOR)
    name, *other_fields = (
        table.text(selector) for selector in DETAIL_SELECTORS.values()
    )
    if None in (name, *other_fields[2:]):
        return "missing_field", (None,) * 6
    return "ok", (*repair_code_and_name(None, name), *other_fields)
