"""A test site with two programs and three courses, small enough to verify its catalogue by hand."""

from tests.support import pages
from tests.support.pages import BASE
from tests.support.tables import timestamp_at, write_tables

PROGRAM = pages.program_page(
    pages.mandatory_section(
        "1",
        pages.row("F23L1W001", "Алгебра", "/subject/1"),
        pages.row("OLD2", "F23L1W002 Веб дизајн", "/subject/2"),
        pages.row("F23L1S003", "Логика", "/subject/3", "2"),
        "<tr><td></td><td>Изборен предмет</td></tr>",
    ),
    pages.elective_section(pages.row("F23L1W002", "Веб дизајн", "/subject/2", "5")),
)

PAGES = {
    "/index": pages.index_page(
        pages.entry("/program/A/mk", " Информатика ", "4"),
        pages.entry("/program/A/en", "Informatics", "4"),
        pages.entry("/program/B/mk", "Мрежи", "3"),
    ),
    "/program/A/mk": PROGRAM,
    "/program/B/mk": PROGRAM,
    "/subject/1": pages.course_page("Algebra"),
    "/subject/2": pages.course_page("Web design"),
    "/subject/3": pages.course_page("F23L2S099 Logic"),
}


def write_mini_site(data_dir, overrides=None, start_paths=("/index",), **extra_tables):
    """Write the site's tables. ``overrides`` maps a path to new HTML or an HTTP error status."""
    tables = {"index_pages": [], "program_pages": [], "course_pages": []}
    for fetch_id, (path, page) in enumerate((PAGES | (overrides or {})).items()):
        page_type = {"program": "program", "subject": "course"}.get(
            path.split("/")[1], "index"
        )
        status, html = (page, None) if isinstance(page, int) else (200, page)
        tables[f"{page_type}_pages"].append(
            (fetch_id, BASE + path, timestamp_at(), status, html)
        )
    start_urls = list(enumerate(BASE + path for path in start_paths))
    return write_tables(data_dir, start_urls=start_urls, **tables, **extra_tables)
