from collections import Counter

import pyarrow.parquet as pq
import pytest

from pagelake.llm.jobs import quality_rules
from pagelake.llm.quality import clean_lines, drop_low_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_words,
    make_prose,
    split_on_whitespace,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic lines mapped to the rule each one fails, or None if it passes.
LABELLED_LINES = {
    "Home | About us | Contact": "navigation",
    "News » World » Europe": "navigation",
    "« Previous page": "navigation",
    "Skip to main content": "navigation",
    "We use cookies to improve this site.": "boilerplate",
    "© 2020 Nobody. All rights reserved.": "boilerplate",
    "text text text goes goes goes here here here.": "boilerplate",
    "Related articles": "punctuation",
    "BUY!! NOW!! and save $$$ on everything that you see in this shop!!": "punctuation",
    " ".join(make_words("keywords", 120)): "punctuation",
    "Yes.": None,
    "He said: “Go home!”": None,
    "これは文です。": None,
    "a long line of wrapped prose may well end in the middle of": None,
    "": None,
}


def plain_measures(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def extract_metrics(rows_by_id):
    return {
        doc_id: tuple(row[name] for name in METRIC_COLUMNS)
        for doc_id, row in rows_by_id.items()
    }


@pytest.fixture(scope="module")
def sample_result(spark, sample_dir):
    return collect_by_id(quality_rules(spark, sample_dir))


def test_sample_metrics_match_reference(sample_result, sample_texts):
    assert extract_metrics(sample_result) == {
        n: plain_measures(t) for n, t in sample_texts.items()
    }


def test_kept_flag_matches_labels_unless_base_rules_fail(sample_result, sample_dir):
    for label in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist():
        row = sample_result[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_edge_case_metrics_match_reference(spark):
    ngram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        f"{ngram} x {ngram}",
        "a\na\n \n \na \nA",
        "a " * 9,
    ]
    result = collect_by_id(clean_lines(make_documents_df(spark, texts)))
    assert extract_metrics(result) == dict(enumerate(map(plain_measures, texts)))
    assert [(result[n].clean_text, result[n].kept) for n in (0, 1)] == [
        (None, False),
        ("", False),
    ]


def test_failing_lines_are_removed_and_counted_by_rule(spark):
    before = make_prose(1, lines=20)
    after = make_prose(2, lines=20)
    texts = [f"{before}\n{line}\n{after}" for line in LABELLED_LINES]
    result = collect_by_id(clean_lines(make_documents_df(spark, texts)))
    for doc_id, (line, rule) in enumerate(LABELLED_LINES.items()):
        row = result[doc_id]
        failed_rules = [
            name
            for name in set(LABELLED_LINES.values())
            if name and row[f"n_{name}_lines"]
        ]
        assert failed_rules == ([rule] if rule else []), line
        assert row.clean_text == (f"{before}\n{after}" if rule else texts[doc_id])
        assert row.kept


def test_drops_document_when_cleaning_removes_too_much_text(spark):
    menus = [" | ".join(make_words(seed, 8)) for seed in range(5)]
    texts = ["\n".join([make_prose(0), *menus]), "\n".join([menus[0], make_prose(1)])]
    assert [
        tuple(row)
        for row in drop_low_quality(make_documents_df(spark, texts)).collect()
    ] == [(1, make_prose(1), "source1")]
