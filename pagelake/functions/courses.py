"""Native column expressions for course codes, course types and seasons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Current course code format: accreditation year, level 1 to 3, winter or summer, three digits.
COURSE_CODE = r"F23L[1-3][SW]\p{Nd}{3}"

# Stored values for course types and seasons, and the site's label for the winter semester.
MANDATORY, ELECTIVE = "MANDATORY", "ELECTIVE"
WINTER, SUMMER = "WINTER", "SUMMER"
WINTER_LABEL = "Зимски"


def starts_with_code(text: Column | str, pattern: str = COURSE_CODE) -> Column:
    """Return whether the text starts with a course code; false for null."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})")).eqNullSafe(True)


def extract_leading_code(name: Column, pattern: str = COURSE_CODE) -> Column:
    """Return the uppercased first word if the name starts with a course code, otherwise null."""
    return F.when(
        starts_with_code(name, pattern), F.upper(F.substring_index(name, " ", 1))
    )


def remove_leading_code(name: Column, pattern: str = COURSE_CODE) -> Column:
    """Remove a leading course code, if any, keeping the text after the first space untrimmed."""
    remainder = F.coalesce(F.get(F.split(name, " ", 2), 1), F.lit(""))
    return F.when(starts_with_code(name, pattern), remainder).otherwise(name)


def course_type_of(is_elective: Column) -> Column:
    """Map the elective flag to a course type, treating null as mandatory."""
    return F.when(is_elective, ELECTIVE).otherwise(MANDATORY)


def season_of(text: Column) -> Column:
    """Map a season label to winter if it exactly matches ``WINTER_LABEL``, otherwise to summer."""
    return F.when(text == WINTER_LABEL, WINTER).otherwise(SUMMER)
