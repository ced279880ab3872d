"""Generate a small random dataset with low cardinality, so ties, duplicates and nulls are common.

All names and the deliberately malformed texts and pages are synthetic.
"""

from itertools import count
from random import Random

from tests.support import pages
from tests.support.pages import BASE
from tests.support.tables import timestamp_at, write_tables

CODES = [f"F23L{1 + n % 3}W00{n}" for n in range(9)] + ["F23L1S٠١٢"]
MALFORMED_CODES = ["", "OLD1", "f23l1w001", "F23L1W0011"]
NAMES = ["", "Алгебра", "алгебра", "Логика", 'a "b"\nc']
# Two letters whose UTF-16 and code point orders differ, and one letter in NFD and NFC forms.
NAMES += ["\U0001d538", "\uff21", "е\u0300", "\u0450"]
PREFIXED_NAMES = [
    "F23L1W004 Спорт",
    "F23L1W004",
    "F23L1W004ab  Два",
    "\xa0F23L2S001\xa0x y\x1f",
]
INTEGERS = ["1", "2", "3", " 4\u3000", "+4", "04", "-1", "2147483647"]
INVALID_INTEGERS = ["", "4.0", "IV", "1_0", "٤", "2147483648", "\u200b4"]
PROFESSORS = [
    None,
    "",
    " , ",
    "А",
    "А, Б",
    "Б,\xa0А ,А",
    "а, Б, В",
    "В\x1c,\U0001d538,\uff21",
]
PROSE = ["", "...", "групи и полиња", "Групи-ГРУПИ 12", "мрежи_е\u0300 x²"]

INDEX_HREFS = [f"/{faculty}/index" for faculty in "abcdfghi"]
PROGRAM_HREFS = [f"/{faculty}/program/{n}/mk" for faculty in "ab" for n in range(4)] + [
    "/xmk"
]
COURSE_HREFS = [f"/{faculty}/subject/{code}" for faculty in "ab" for code in CODES]
COURSE_HREFS += ["/a/subject/", "/x", "", "https://mirror.example/a/subject/1"]
MALFORMED_HREFS = [
    template.format(href)
    for href in COURSE_HREFS[:4]
    for template in ("{}/", "{}?a=/#b", "http://c{}")
]
WEB_URLS = [None, "x", "a://b?c/d", "a://b"]
STATUSES = [200] * 8 + [404, 503, None]


def write_edge_case_site(data_dir, seed=4):
    """Write the dataset. The default seed covers every rejection reason in every load stage."""
    generator = _RandomSiteGenerator(seed)
    return write_tables(
        data_dir,
        crawl_runs=[
            (run, timestamp_at(days=15 * run), 10.0, 1 + run % 3, 1.0)
            for run in (1, 2, 3, 5, 6)
        ],
        start_urls=list(
            enumerate(BASE + href for href in [*INDEX_HREFS, "/a/index", "/gone"])
        ),
        index_pages=generator.fetches(INDEX_HREFS, generator.index_page),
        program_pages=generator.fetches(PROGRAM_HREFS, generator.program_page),
        course_pages=generator.fetches(COURSE_HREFS, generator.course_page),
        fetch_log=generator.redelivered([generator.attempt() for _ in range(300)]),
        scraped_rows=generator.redelivered(
            [generator.scraped_row() for _ in range(200)]
        ),
        stored_programs=[generator.stored_program() for _ in range(30)],
        stored_curricula=[generator.stored_listing() for _ in range(400)],
        stored_courses=[generator.stored_course() for _ in range(60)],
        pages=[
            (page_id, generator.pick(WEB_URLS), generator.web_page())
            for page_id in range(20)
        ],
    )


class _RandomSiteGenerator:
    def __init__(self, seed):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.ids = count(1)

    def several(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def redelivered(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 4)
        self.random.shuffle(rows)
        return rows

    def integer_text(self):
        return self.pick(INTEGERS * 3 + INVALID_INTEGERS + [None] * 4)

    def fetches(self, hrefs, make_page):
        def make_fetch():
            html = self.pick([make_page()] * 8 + [None, "", make_page()[:-300]])
            fetched_at = timestamp_at(days=self.pick([0, 0, 1, 8, 9]))
            return (
                next(self.ids),
                BASE + self.pick(hrefs),
                fetched_at,
                self.pick(STATUSES),
                html,
            )

        return self.redelivered([make_fetch() for _ in range(3 * len(hrefs))])

    def index_page(self):
        def make_entry():
            href = self.pick(
                PROGRAM_HREFS * 2 + [None, "/a/program/0/en", "/a/program/0/mk/"]
            )
            return pages.entry(href, self.pick(NAMES), self.integer_text())

        return pages.index_page(*self.several(make_entry, 12)) + pages.build_link(
            self.pick(INDEX_HREFS), ""
        )

    def program_page(self):
        def make_row():
            name = self.pick(NAMES + PREFIXED_NAMES)
            href = self.pick([*COURSE_HREFS, None])
            code = self.pick(MALFORMED_CODES)
            semester = self.pick([None, self.integer_text()])
            return pages.row(code, name, href, semester)

        def make_section():
            mandatory = pages.mandatory_section(
                self.integer_text(), *self.several(make_row, 5)
            )
            elective = pages.elective_section(
                *self.several(make_row, 3), inside=self.pick(["", mandatory])
            )
            return self.pick([mandatory, elective])

        return pages.program_page(*self.several(make_section, 4))

    def course_page(self):
        def make_book():
            year = f"<span class=year>{self.pick(INTEGERS + INVALID_INTEGERS)}</span>"
            parts = [
                "<span class=author> А </span>",
                self.pick(["<i>Наслов</i>", "<i></i>"]),
                year,
            ]
            return "<li>" + "".join(
                self.random.sample(parts, self.random.randint(1, 3))
            )

        table = pages.course_page(
            name_en=self.pick(["Algebra"] * 4 + ["", None, *PREFIXED_NAMES]),
            professors=self.pick([None, "", "А"]),
            content=self.pick(["x"] * 6 + ["", None]),
            season=self.pick(["Зимски", "зимски", None]),
            extra_row=self.random.random() < 0.1,
        )
        return f"{table}<ul class=literature>{''.join(self.several(make_book, 4))}</ul>"

    def web_page(self):
        links = [pages.build_link(href, " x ") for href in (None, "", "/a&amp;b")]
        items = self.several(lambda: f"<LI>{self.pick(links)}", 9)
        article_variants = ["<article>", "<article><h1>h</h1></article>"]
        articles = self.several(lambda: self.pick(article_variants), 2)
        html = f"<head><title>t</title><nav><ul>{''.join(items)}</ul></nav>{''.join(articles)}<p>z"
        return self.pick([html] * 5 + [None, ""])

    def attempt(self):
        return (
            next(self.ids),
            self.random.randrange(40),
            self.random.randint(1, 6),
            BASE + self.pick(COURSE_HREFS + PROGRAM_HREFS[:2]),
            self.random.randint(1, 4),
            timestamp_at(seconds=self.random.randrange(0, 1500, 10)),
            self.pick([None, -5, 0, 1, 10_000, 10_001, 20_000, 400_000, 2**31 - 1]),
            self.pick([200, 404, 404, 404, 503, None, None]),
            self.pick(
                [None, None, None, "timeout", "client_error", "decode_error", "Timeout"]
            ),
            self.pick([None, 0, 1000]),
        )

    def scraped_row(self):
        return (
            next(self.ids),
            timestamp_at(minutes=self.random.randrange(5)),
            BASE + self.pick(PROGRAM_HREFS),
            self.pick([*NAMES, None]),
            self.integer_text(),
            self.pick([True, False, None]),
            self.integer_text(),
            self.pick([*MALFORMED_CODES, " OLD1\n", None]),
            self.pick([*NAMES, *PREFIXED_NAMES, None]),
            self.pick([*COURSE_HREFS, *MALFORMED_HREFS, "/unfetched", None]),
            self.integer_text(),
        )

    def stored_program(self):
        duration = self.pick([0, 2, 4, 4, 5, 2**31 - 1])
        url = BASE + self.pick([*PROGRAM_HREFS, "/a/program/old/mk", "/e/program/1/mk"])
        return (
            next(self.ids),
            self.random.randint(1, 5),
            self.pick(NAMES[:3]),
            duration,
            url,
        )

    def stored_listing(self):
        return (
            *self.stored_program(),
            self.pick(CODES[:2] + MALFORMED_CODES),
            self.pick(NAMES),
            BASE + self.pick(COURSE_HREFS + COURSE_HREFS[:4] * 8),
            self.pick([0, 1, 2, 2, 3, 10]),
            self.pick(["MANDATORY", "ELECTIVE", "ELECTIVE", "elective"]),
        )

    def stored_course(self):
        href = self.pick(COURSE_HREFS)
        prerequisites = self.pick(["", ", ", " или "]).join(
            self.several(lambda: self.pick(CODES), 2)
        )
        return (
            next(self.ids),
            self.random.randint(1, 5),
            self.pick([href[-9:]] * 12 + CODES[:2] + MALFORMED_CODES),
            self.pick([href] * 20 + NAMES),
            self.pick(["", "Algebra"]),
            self.pick([BASE + href] * 20 + [href[-9:]]),
            self.pick(PROFESSORS),
            self.pick([prerequisites] * 5 + [None]),
            self.pick(PROSE),
            self.pick(PROSE),
        )
