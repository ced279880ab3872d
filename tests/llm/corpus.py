"""Small synthetic corpora for the tests."""

import random
import re
import string

SCHEMA = "doc_id bigint, text string, source string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne su ta ri po ü é ñ vo da fi".split()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def find_word_matches(text):
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_words(text):
    return [match[0] for match in find_word_matches(text)]


def make_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def make_sentence(seed, words=12):
    return " ".join(make_words(seed, words)) + "."


def make_prose(seed, lines=6, words=12):
    return "\n".join(
        make_sentence(f"{seed}/{line_index}", words) for line_index in range(lines)
    )


def make_document_rows(texts):
    return [(doc_id, text, f"source{doc_id % 3}") for doc_id, text in enumerate(texts)]


def make_documents_df(spark, texts):
    return spark.createDataFrame(make_document_rows(texts), SCHEMA).coalesce(2)


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n",
    "one",
    "Two WORDS\n",
    "no break   İstanbul ÉCOLE \U0001f600 nul\x00byte\r\nwindows line.\r\n",
    "x" * 30_000,
    "again " * 3_000,
    make_prose("long", lines=3_000),
]

# Covers nulls in every column, duplicate rows, and two different texts with the same ID.
EDGE_CASE_ROWS = [
    *make_document_rows(EDGE_CASE_TEXTS),
    (None, make_prose("no id"), "source0"),
    (None, None, None),
    (100, make_prose("twice"), None),
    (100, make_prose("twice"), None),
    (101, make_prose("first of two"), "source1"),
    (101, make_prose("second of two"), "source1"),
]
