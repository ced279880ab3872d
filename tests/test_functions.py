import sys

from pyspark.sql import functions as F

from pagelake.functions.courses import course_type_of, season_of
from pagelake.functions.text import (
    WHITESPACE,
    comma_separated,
    digest,
    strip,
    term_counts,
    terms,
    to_integer,
)
from pagelake.functions.urls import faculty_of, folder_of, origin_of
from pagelake.operators.repair import repair_code_prefix


def assert_maps(spark, column_fn, expected, data_type="string"):
    df = spark.createDataFrame([(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected


def test_strip_removes_exactly_unicode_whitespace(spark):
    assert set(WHITESPACE) == set(filter(str.isspace, map(chr, range(sys.maxunicode))))
    padded = f"{WHITESPACE}a \xa0b{WHITESPACE}"
    assert_maps(
        spark, strip, {padded: "a \xa0b", "\u200ba": "\u200ba", " ": "", None: None}
    )


def test_to_integer(spark):
    valid = {"4": 4, "+4": 4, "-1": -1, "0000000000004": 4, "-2147483648": -(2**31)}
    invalid = [
        "",
        "+",
        "4.0",
        "4\n",
        "\x014",
        "1_0",
        "٤",
        "4 години",
        "2147483648",
        None,
    ]
    assert_maps(spark, to_integer, valid | dict.fromkeys(invalid))


def test_comma_separated(spark):
    assert_maps(
        spark, comma_separated, {"b,\xa0a ,,b, B": ["b", "a", "B"], " ": [], None: None}
    )


def test_terms_tokenizes_before_lowercasing(spark):
    expected = {
        "Веб-ДИЗАЈН 2_е\u0300, x²": ["веб", "дизајн", "2", "е\u0300", "x"],
        "ΟΔΟΣ.Α İI": ["οδος", "α", "i\u0307i"],
        "...": [],
    }
    assert_maps(spark, terms, expected)


def test_digest_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    rows = [(None, ""), ("", None), ("", ""), (None, None), ("ab", "c"), ("a", "bc")]
    digests_df = spark.createDataFrame(rows * 2, "a string, b string").select(
        digest("a", "b")
    )
    assert digests_df.distinct().count() == len(rows)


def test_url_parts(spark):
    faculties = {"https://u/f/x/y": "f", "https://u/f": "", "a//b//c": "", "": ""}
    assert_maps(spark, faculty_of, faculties)
    assert_maps(
        spark, folder_of, {"https://u/f/x?a": "https://u/f/", "u/f/": "u/f/", "x": ""}
    )
    origins = {
        "a://b/c": "a://b",
        "a://b?c/": "a://b",
        "a://b": "a://b",
        "b/c": None,
        None: None,
    }
    assert_maps(spark, origin_of, origins)


def test_season_and_course_type_fall_back_to_defaults(spark):
    assert_maps(
        spark, season_of, {"Зимски": "WINTER", "зимски": "SUMMER", None: "SUMMER"}
    )
    course_types = {True: "ELECTIVE", False: "MANDATORY", None: "MANDATORY"}
    assert_maps(spark, course_type_of, course_types, "boolean")


def run_code_repair(spark, names, **options):
    df = spark.createDataFrame(
        [(n, "OLD", n) for n in names], "given string, c string, n string"
    )
    result_df = repair_code_prefix(df, "c", "n", **options)
    return {input_name: (code, name) for input_name, code, name in result_df.collect()}


def test_repair_code_prefix(spark):
    expected = {
        "F23L1W004 Спорт и здравје": ("F23L1W004", "Спорт и здравје"),
        "F23L1W004": ("F23L1W004", ""),
        "F23L1W004  Два": ("F23L1W004", " Два"),
        "F23L1W004abß Име": ("F23L1W004ABSS", "Име"),
        "F23L1W٠٠٤ x": ("F23L1W٠٠٤", "x"),
        "F23L1W004\xa0Веб дизајн": ("F23L1W004\xa0ВЕБ", "дизајн"),
        "F23L1W004 F23L2S001 x": ("F23L1W004", "F23L2S001 x"),
    }
    unchanged_names = [
        "f23l1w004 x",
        "F23L4W004 x",
        "x F23L1W004",
        "x\nF23L1W004",
        "",
        None,
    ]
    expected |= {name: ("OLD", name) for name in unchanged_names}
    assert run_code_repair(spark, expected) == expected


def test_repair_accepts_custom_code_pattern(spark):
    expected = {"cs101 Logic": ("CS101", "Logic"), "Logic ee1": ("OLD", "Logic ee1")}
    assert run_code_repair(spark, expected, pattern=r"cs\d+|ee\d+") == expected


def test_term_counts_list_each_term_once(spark):
    expected = {
        "b A, a-b; Б b б c": [("a", 2), ("b", 3), ("c", 1), ("б", 2)],
        "one": [("one", 1)],
        "?!": [],
        None: [],
    }
    assert_maps(spark, term_counts, expected)
