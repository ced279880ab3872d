"""Native Spark expressions for cleaning and tokenizing scraped text."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace, including non-breaking spaces. Spark's trim() removes only U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_SEPARATOR_PATTERN = r"[^\p{L} \p{M}\p{Nd}]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"[{WHITESPACE}]+", " "))


def to_integer(text: Column) -> Column:
    """Cast optionally signed ASCII digits to a 32-bit integer; return null for anything else."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def any_null(*columns: Column | str) -> Column:
    """Return whether any of the columns is null. Empty strings do not count as null."""
    return reduce(or_, map(F.isnull, columns), F.lit(False))


def comma_separated(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, stripped, non-empty items."""
    items = F.transform(F.split(text, ","), strip)
    return F.array_distinct(F.array_remove(items, ""))


def terms(*texts: Column | str) -> Column:
    """Tokenize into lowercase terms: maximal runs of letters, combining marks or decimal digits."""
    # Replace separators first, because a letter's lowercase form can depend on what follows it.
    normalized = F.regexp_replace(F.concat_ws(" ", *texts), _SEPARATOR_PATTERN, " ")
    return F.array_remove(F.split(F.lower(normalized), " "), "")


def term_counts(*texts: Column | str) -> Column:
    """Return a struct of ``term`` and ``occurrences`` for each distinct term in :func:`terms`."""

    def run_length_encode(sorted_terms: Column) -> Column:
        def build_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, i: F.struct(
                    F.get(sorted_terms, end).alias("term"),
                    (end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1)))
                    .cast("bigint")
                    .alias("occurrences"),
                ),
            )

        run_ends = F.transform(
            sorted_terms,
            lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i),
        )
        return _evaluate_once(
            F.filter(run_ends, lambda end: end.isNotNull()), build_counts
        )

    return _evaluate_once(F.sort_array(terms(*texts)), run_length_encode)


def digest(*columns: str) -> Column:
    """Hash with SHA-256 to compare long texts without shuffling them. Null differs from empty."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` for every array element."""
    return F.transform(F.array(value), func)[0]
