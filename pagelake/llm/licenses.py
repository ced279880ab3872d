"""Detect licenses using an ordered list of signature rules.

Each rule is a regular expression over normalized words, so matching ignores case, punctuation,
comment markers and line wrapping. A rule only runs on texts that contain one of its keywords. This
prefilter is a single vectorized lookup per batch, and most texts need no regex matching at all.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.llm.arrays import sizes_to_bounds, build_list_array, build_struct_array
from pagelake.llm.documents import FieldArrays, make_text_udf, with_struct_fields
from pagelake.llm.license_rules import RULES, LicenseRule
from pagelake.llm.words import ALPHANUMERIC, SPAN_FIELDS, Pieces, TextBatch

_DETECTION_SCHEMA = (
    f"n_words bigint, detections array<struct<{SPAN_FIELDS}, "
    "rule: bigint, label: string, priority: bigint, suppressed: boolean>>"
)


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``score`` columns without a shuffle.

    Words are alphanumeric runs with ASCII letters lowercased. Each detection holds its span, its
    ``rule`` index, and that rule's ``label`` and ``priority``. A detection is ``suppressed`` if it
    is contained in another of equal or higher priority (e.g. "CC BY" in "CC BY-NC 4.0"), or if it
    overlaps a higher-priority detection without containing it. Ties go to the earlier rule.

    ``licenses`` holds the sorted, distinct labels of the unsuppressed detections, and ``score`` is
    their maximum priority divided by 100. Null or empty texts have no detections and a score of 0.
    """
    scan_udf = make_text_udf(_LicenseScanner(rules).scan, _DETECTION_SCHEMA)
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return with_struct_fields(documents, scan_udf("text")).withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "score": F.coalesce(F.array_max(unsuppressed["priority"]), F.lit(0)) / 100,
        }
    )


class _LicenseScanner:
    def __init__(self, rules: Sequence[LicenseRule]):
        self._labels = pa.array([rule.label for rule in rules], pa.string())
        self._priorities = np.array([rule.priority for rule in rules], np.int64)
        # Every word is preceded by a space, so matches start and end on word boundaries.
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?![^ ])".encode()) for rule in rules
        ]
        rules_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords.split():
                rules_by_keyword[keyword.encode()].append(rule_id)
        self._keywords = pa.array(rules_by_keyword, pa.large_binary())
        self._gated = list(rules_by_keyword.values())

    def scan(self, batch: pa.Array) -> FieldArrays:
        words = TextBatch.of(batch, lower=True).words(ALPHANUMERIC)
        starts, ends, rule_ids = (
            np.array(list(self._matches(words)), np.int64).reshape(-1, 3).T
        )
        order = np.lexsort((rule_ids, -self._priorities[rule_ids], -ends, starts))
        starts = starts[order]
        ends = ends[order]
        rule_ids = rule_ids[order]
        detections = build_struct_array(
            **words.spans(starts, ends),
            rule=rule_ids,
            label=self._labels.take(rule_ids),
            priority=self._priorities[rule_ids],
            suppressed=_flag_suppressed_detections(
                starts, ends, self._priorities[rule_ids]
            ),
        )
        return {
            "n_words": words.counts,
            "detections": build_list_array(
                words.text_of(starts), len(batch), detections
            ),
        }

    def _matches(self, words: Pieces) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, rule_id)`` for each match, using batch-wide word indices."""
        values = words.values()
        keyword_ids = pc.index_in(values, self._keywords).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(keyword_ids >= 0)
        hits = set(
            zip(words.text_of(hit_indices).tolist(), keyword_ids[hit_indices].tolist())
        )
        candidates = {
            (text_id, rule_id)
            for text_id, keyword_id in hits
            for rule_id in self._gated[keyword_id]
        }

        word_list = pa.LargeListArray.from_arrays([0, len(values)], values)
        joined = (
            b" " + pc.binary_join(word_list, pa.scalar(b" ", values.type))[0].as_py()
        )
        word_offsets = sizes_to_bounds(words.ends - words.starts + 1)
        text_offsets = word_offsets[words.bounds].tolist()
        for text_id, rule_id in candidates:
            for match in self._patterns[rule_id].finditer(
                joined, text_offsets[text_id], text_offsets[text_id + 1]
            ):
                yield *word_offsets.searchsorted(match.span()), rule_id


def _flag_suppressed_detections(
    starts: np.ndarray, ends: np.ndarray, priorities: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the suppressed detections.

    Input must be sorted by start, then descending length, descending priority and rule index.
    """
    suppressed = np.zeros(len(starts), bool)
    for priority in np.unique(priorities):
        # Running maximum end of the preceding detections with equal or higher priority.
        max_ends = np.maximum.accumulate(np.append(0, ends * (priorities >= priority)))[
            :-1
        ]
        should_suppress = max_ends >= ends
        # A higher-priority detection that crosses either boundary overlaps without being contained.
        is_higher_priority = priorities > priority
        max_ends = np.maximum.accumulate(np.append(0, ends[is_higher_priority]))
        for boundary in (starts, ends):
            should_suppress |= (
                max_ends[np.searchsorted(starts[is_higher_priority], boundary)]
                > boundary
            )
        suppressed |= should_suppress & (priorities == priority)
    return suppressed
