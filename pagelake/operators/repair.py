"""Move course codes that editors entered as a name prefix into the code column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.functions.courses import (
    COURSE_CODE,
    extract_leading_code,
    remove_leading_code,
)


def repair_code_prefix(
    rows: DataFrame, code_column: str, name_column: str, pattern: str = COURSE_CODE
) -> DataFrame:
    """Move the name's first word into the code column if the name starts with ``pattern``.

    The repair is applied once, so a second code stays in the name. Other rows keep their code,
    even if it is invalid.
    """
    name = F.col(name_column)
    return rows.withColumns(
        {
            code_column: F.coalesce(extract_leading_code(name, pattern), code_column),
            name_column: remove_leading_code(name, pattern),
        }
    )
