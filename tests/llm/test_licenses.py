import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelake.llm.jobs import license_scan
from pagelake.llm.license_rules import RULES
from pagelake.llm.licenses import _flag_suppressed_detections, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    reference_words,
    make_prose,
)

BASE_LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Text: CC-BY-SA 3.0; pictures: CC BY": ["cc-by", "cc-by-sa"],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    (
        "# the GNU General Public License as published by\n# the Free Software Foundation, either "
        "version 3 of the License, or\n# (at your option) any later version."
    ): ["gpl-3.0-or-later"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Wir kommen mit. Submit licenses to the Apache helicopter, acc by noon.": [],
}


def reference_base_scan(text):
    words = reference_words(text)
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_LABELS.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_base_phrases_match_reference_scan(
    spark, sample_dir, sample_texts, tmp_path, corpus
):
    data_dir, texts = sample_dir, sample_texts
    if corpus == "odd":
        texts = dict(
            enumerate([*EDGE_CASE_TEXTS, *NOTICES, "MIT", "license", "cc by " * 2_000])
        )
        data_dir = str(tmp_path)
        make_documents_df(spark, texts.values()).write.parquet(
            f"{data_dir}/documents.parquet"
        )
    result = collect_by_id(license_scan(spark, data_dir))
    expected = {doc_id: reference_base_scan(text) for doc_id, text in texts.items()}
    assert {doc_id: row[1:6] for doc_id, row in result.items()} == expected
    for row in result.values():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_most_specific_rule_determines_license(spark):
    texts = [f"{make_prose(0)}\n{notice}\n{make_prose(1)}" for notice in NOTICES]
    result = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert {notice: result[n].licenses for n, notice in enumerate(NOTICES)} == NOTICES
    assert [
        (texts[1][d.start : d.end], d.suppressed) for d in result[1].detections
    ] == [
        ("CC BY-NC 4.0", False),
        ("CC BY", True),
    ]


def test_keyword_prefilter_has_no_false_negatives():
    @settings(deadline=None, max_examples=12, database=None, derandomize=True)
    @given(st.data())
    def check_rule(rule, data):
        match = data.draw(st.from_regex(re.compile(rule.pattern), fullmatch=True))
        assert " ".join(reference_words(match)) == match
        assert set(match.split()) & set(rule.keywords.split())

    assert len(RULES) > 250
    for rule in RULES:
        check_rule(rule)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(1, 5), st.integers(1, 3)), max_size=8
    )
)
def test_suppression_matches_pairwise_comparison(detections):
    spans = [(start, start + size, priority) for start, size, priority in detections]
    spans.sort(key=lambda span: (span[0], -span[1], -span[2]))

    def suppresses(candidate, target):
        (start, end, priority), (target_start, target_end, target_priority) = (
            spans[candidate],
            spans[target],
        )
        if start <= target_start and target_end <= end:
            return priority >= target_priority and candidate < target
        is_contained = target_start <= start and end <= target_end
        return (
            priority > target_priority
            and start < target_end
            and target_start < end
            and not is_contained
        )

    indices = range(len(spans))
    expected = [
        any(suppresses(candidate, target) for candidate in indices)
        for target in indices
    ]
    assert (
        _flag_suppressed_detections(
            *np.array(spans, np.int64).reshape(-1, 3).T
        ).tolist()
        == expected
    )
