"""Site-specific crawl and extraction configuration."""

from dataclasses import dataclass

from pagelake.functions.courses import COURSE_CODE, ELECTIVE, MANDATORY
from pagelake.operators.extract import SectionLayout
from pagelake.operators.fields import Attribute, Field, Text


@dataclass(frozen=True)
class Site:
    """The site's base URL, conventions and CSS selectors for its three page layouts."""

    base_url: str = "https://uni.example"
    language_suffix: str = "mk"
    code_pattern: str = COURSE_CODE

    # Index page: one entry per study program.
    entry: str = "div>div>div>div>div>ul>li>div"
    entry_link: str = "a[href]"
    entry_name: str = "span:nth-child(1)"
    entry_duration: str = "span:nth-child(2)"

    # Program page: sections with a heading and one table row per course.
    mandatory_section: str = ".col-md-6.col-sm-12"
    elective_section: str = ".col-md-12.col-sm-12"
    section_heading: str = "h3>span"
    row: str = "tr"
    row_code: str = "td:nth-child(1)"
    row_link: str = "td:nth-child(2)>a"
    row_semester: str = "td:nth-child(3)"

    # Course page: table cells selected by position, and the page's self-referencing link.
    course_table: str = "table.table-striped.table.table-bordered.table-sm"
    name_mk: str = "tr:nth-child(1)>td:nth-child(3)>p:nth-child(1)>b"
    name_en: str = "tr:nth-child(1)>td:nth-child(3)>p:nth-child(2)>span"
    code: str = "tr:nth-child(2)>td:nth-child(3)>p>span"
    academic_year: str = (
        "tr:nth-child(6)>td:nth-child(2)>p:nth-child(2)>span:nth-child(1)"
    )
    season: str = "tr:nth-child(6)>td:nth-child(2)>p:nth-child(2)>span:nth-child(2)"
    professors: str = "tr:nth-child(7)>td:nth-child(3)"
    prerequisites: str = "tr:nth-child(8)>td:nth-child(3)"
    competence: str = "tr:nth-child(9)>td:nth-child(2)>p:nth-child(3)"
    content: str = "tr:nth-child(10)>td:nth-child(2)>p:nth-child(3)"
    page_link: str = "head>link:nth-child(7)"

    def entry_fields(self) -> dict[str, Field]:
        """Return the fields to extract from an index entry."""
        return {
            "program_text": Text(self.entry_name),
            "duration_text": Text(self.entry_duration),
            "href": Attribute("href", self.entry_link),
        }

    def sections(self) -> SectionLayout:
        """Return the section layout used to parse a program page."""
        return SectionLayout(
            kinds={MANDATORY: self.mandatory_section, ELECTIVE: self.elective_section},
            heading=self.section_heading,
            row=self.row,
            fields={
                "code_text": Text(self.row_code),
                "name_text": Text(self.row_link),
                "href": Attribute("href", self.row_link),
                "semester_text": Text(self.row_semester),
            },
        )

    def detail_selectors(self) -> dict[str, str]:
        """Return the CSS selectors for course details, keyed by output column name."""
        return {
            "course_name_en": self.name_en,
            "course_professors": self.professors,
            "course_prerequisites": self.prerequisites,
            "course_competence": self.competence,
            "course_content": self.content,
        }

    def detail_fields(self) -> dict[str, Field]:
        """Return the fields to extract from a course page's HTML table."""
        return {
            name: Text(selector) for name, selector in self.detail_selectors().items()
        }


DEFAULT_SITE = Site()
