"""Table schemas for the course catalog."""

from dataclasses import dataclass
from typing import NamedTuple

from pagelake.sinks.tables import Table, TableColumn
from pagelake.sinks.warehouse import Target

_CODE = TableColumn(
    "course_code", comment="Course code, such as F23L2W041; not validated"
)
_NAME = TableColumn(
    "course_name_mk", comment="Course name as the program page lists it"
)
_URL = TableColumn(
    "course_url", comment="Address of the course page; relates the tables"
)

STUDY_PROGRAMS = Table(
    "study_programs",
    (
        TableColumn(
            "study_program_name", comment="Program name as the index page lists it"
        ),
        TableColumn("study_program_duration", "int", "Length of the program in years"),
        TableColumn("study_program_url", comment="Address of the program page"),
    ),
)

CURRICULA = STUDY_PROGRAMS.named("curricula").with_columns(
    _CODE,
    _NAME,
    _URL,
    TableColumn(
        "course_semester", "int", "Semester in which the program places the course"
    ),
    TableColumn("course_type", comment="MANDATORY or ELECTIVE"),
)

COURSES = Table(
    "courses",
    (
        _CODE,
        _NAME,
        TableColumn("course_name_en", comment="English name from the course page"),
        _URL,
        TableColumn(
            "course_professors", comment="Teachers, separated by commas", required=False
        ),
        TableColumn(
            "course_prerequisites", comment="Entry conditions, as text", required=False
        ),
        TableColumn(
            "course_competence", comment="What a student can do after the course"
        ),
        TableColumn("course_content", comment="The topics that the course covers"),
    ),
)

REASON = TableColumn("reason", comment="Why the page or row could not be loaded")

REJECTS = Table(
    "rejects",
    (
        TableColumn("stage", comment="The table that was being loaded"),
        TableColumn("url", comment="Address of the page that was being read"),
        REASON,
    ),
)

# Composite key of a course to fetch. A URL listed under two names produces two headers.
HEADERS = Table("course_headers", (_CODE, _NAME, _URL))
HEADER_COLUMNS = HEADERS.column_names
# Columns extracted from the course page to enrich a header.
DETAIL_COLUMNS = [name for name in COURSES.column_names if name not in HEADER_COLUMNS]


class CatalogTables(NamedTuple):
    """The four output tables of a load, in write order."""

    study_programs: Table
    curricula: Table
    courses: Table
    rejects: Table


@dataclass(frozen=True)
class CatalogTarget(Target):
    """The destination and table names for a catalog load."""

    study_programs_table: str = STUDY_PROGRAMS.name
    curricula_table: str = CURRICULA.name
    courses_table: str = COURSES.name
    rejects_table: str = REJECTS.name

    def tables(self) -> CatalogTables:
        """Return the table definitions with their configured names."""
        return CatalogTables(
            STUDY_PROGRAMS.named(self.study_programs_table),
            CURRICULA.named(self.curricula_table),
            COURSES.named(self.courses_table),
            REJECTS.named(self.rejects_table),
        )


DEFAULT_CATALOG_TARGET = CatalogTarget()
