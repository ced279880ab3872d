"""Line-level quality filtering: remove non-prose lines, then filter documents by how much was removed."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.llm.arrays import (
    GOLDEN_RATIO_64,
    build_list_array,
    parent_indices,
    local_indices,
    rolling_hashes,
    run_start_mask,
    segment_sums,
)
from pagelake.llm.documents import (
    FieldArrays,
    apply_preserving_columns,
    make_text_udf,
    with_struct_fields,
)
from pagelake.llm.words import NON_SPACE, Pieces, TextBatch, make_byte_mask

_SYMBOL_CHARS = make_byte_mask("#*$%&|<>")
_NOISE_CHARS = make_byte_mask("#*$%&<>!?^~")
_PUNCTUATION_CHARS = make_byte_mask(".,;:!?")
_SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]」]*\s*$"""
_MENU_SEPARATOR_PATTERN = r"\||\s[>»›·•/]\s"

# Navigation link text, matched against the whole line.
NAVIGATION_PATTERNS = (
    r"(skip|jump) to (main )?(content|navigation|search)",
    r"(go )?back( to (the )?(top|home|overview))?",
    r"(read|learn|show|load|see) more",
    r"(next|previous) (page|post|article)",
    r"(log|sign) ?(in|out|up)",
    r"share (this|on) \w+",
    r"page \d+ of \d+",
    r"click here",
)

# Phrases common in site boilerplate, such as cookie banners and legal notices.
BOILERPLATE_PATTERNS = (
    r"all rights reserved",
    r"(we use|site uses|accept( all)?|use of) cookies",
    r"(cookie|privacy) (policy|settings)",
    r"terms (of (use|service)|and conditions)",
    r"(enable|requires) javascript",
    r"javascript (is|must be) (disabled|enabled|required)",
    r"your browser (does not support|is out of date)",
    r"(subscribe to|sign up for) our newsletter",
    r"follow us on",
    r"lorem ipsum",
)

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_navigation_lines bigint, n_boilerplate_lines bigint, "
    "n_punctuation_lines bigint, removed_chars bigint, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    # Shorter lines must end with terminal punctuation. Longer ones may be hard-wrapped prose.
    fragment_words: int = 8
    # Longer lines with no punctuation are treated as keyword lists.
    unpunctuated_words: int = 100
    max_noise_percent: int = 10
    menu_item_words: int = 4
    notice_words: int = 30
    # A line counts as boilerplate if a higher percentage of its words repeat the previous word.
    max_echo_percent: int = 50
    navigation: tuple[str, ...] = NAVIGATION_PATTERNS
    boilerplate: tuple[str, ...] = BOILERPLATE_PATTERNS

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_removed_percent: int = 30


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document. Does not shuffle.

    Words are split on ASCII whitespace. These columns describe the original text:

    - ``n_words``, ``word_chars`` (total word length in code points) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an n-gram that occurs more than once in the text;
    - ``base_failed``: the text is too short or too repetitive, regardless of the line rules.

    A line that fails a rule is removed and counted under the first of ``n_navigation_lines``,
    ``n_boilerplate_lines`` and ``n_punctuation_lines`` that applies; blank lines are preserved. A
    document is also rejected if ``removed_chars``, the word characters in the removed lines, is too
    large a fraction of ``word_chars``. Null or empty text has zero counts, is left unchanged and is
    rejected as too short.
    """
    metrics = make_text_udf(partial(_compute_quality_metrics, rules), _METRICS_SCHEMA)(
        "text"
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    exceeds_removal_limit = 100 * F.col(
        "removed_chars"
    ) > rules.max_removed_percent * F.col("word_chars")
    return with_struct_fields(documents, metrics).withColumns(
        {
            "clean_text": F.coalesce("clean_text", "text"),
            "base_failed": base_failed,
            "kept": ~base_failed & ~exceeds_removal_limit,
        }
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`clean_lines`, with ``text`` set to the cleaned text."""
    return apply_preserving_columns(
        documents,
        lambda df: clean_lines(df, rules)
        .filter("kept")
        .withColumn("text", F.col("clean_text")),
    )


def _compute_quality_metrics(rules: QualityRules, batch: pa.Array) -> FieldArrays:
    texts = TextBatch.of(batch)
    words = texts.words(NON_SPACE)
    lines = texts.lines()
    line_texts = lines.values().cast(pa.string())
    line_word_bounds = np.append(
        np.searchsorted(words.starts, lines.starts), len(words.starts)
    )
    n_words = np.diff(line_word_bounds)
    n_chars = segment_sums(
        texts.code_points(words.starts, words.ends), line_word_bounds
    )
    hashes = words.hashes()
    n_adjacent_repeats = segment_sums(
        ~run_start_mask(hashes) & (local_indices(line_word_bounds) > 0),
        line_word_bounds,
    )

    failures = _flag_line_failures(rules, lines, line_texts, n_words, n_chars)
    failures["boilerplate"] |= (
        100 * n_adjacent_repeats > rules.max_echo_percent * n_words
    )
    is_removed = np.zeros(len(line_texts), bool)
    counts = {}
    for rule, fails_rule in failures.items():
        counts[f"n_{rule}_lines"] = segment_sums(fails_rule & ~is_removed, lines.bounds)
        is_removed |= fails_rule
    valid_lines = build_list_array(
        parent_indices(lines.bounds)[~is_removed],
        len(batch),
        line_texts.filter(~is_removed),
    )
    is_modified = segment_sums(is_removed, lines.bounds) > 0
    return counts | {
        "n_words": words.counts,
        "word_chars": segment_sums(n_chars, lines.bounds),
        "n_symbols": texts.count(_SYMBOL_CHARS, texts.bounds[:-1], texts.bounds[1:]),
        "n_dup_lines": segment_sums(
            _flag_duplicate_lines(lines, line_texts) & (n_words > 0), lines.bounds
        ),
        "n_repeat_words": _count_repeated_words(
            hashes, words.bounds, rules.repeat_window
        ),
        "removed_chars": segment_sums(n_chars * is_removed, lines.bounds),
        # Most texts are unchanged; return null for those to avoid serializing them back to the JVM.
        "clean_text": pc.if_else(is_modified, pc.binary_join(valid_lines, "\n"), None),
    }


def _flag_line_failures(
    rules: QualityRules,
    lines: Pieces,
    line_texts: pa.Array,
    n_words: np.ndarray,
    n_chars: np.ndarray,
) -> dict[str, np.ndarray]:
    def matches_any(*patterns: str, template: str = "{}") -> np.ndarray:
        if not patterns:
            return np.zeros(len(line_texts), bool)
        pattern = template.format("|".join(patterns))
        is_match = pc.match_substring_regex(line_texts, pattern, ignore_case=True)
        return is_match.to_numpy(zero_copy_only=False)

    n_separators = pc.count_substring_regex(
        line_texts, _MENU_SEPARATOR_PATTERN
    ).to_numpy()
    is_menu = (n_separators > 1) & (
        n_words - n_separators <= rules.menu_item_words * (n_separators + 1)
    )
    n_noise_chars = lines.texts.count(_NOISE_CHARS, lines.starts, lines.ends)
    is_noisy = (n_noise_chars > 2) & (
        100 * n_noise_chars > rules.max_noise_percent * n_chars
    )
    is_fragment = (n_words > 0) & (n_words < rules.fragment_words)
    has_punctuation = (
        lines.texts.count(_PUNCTUATION_CHARS, lines.starts, lines.ends) > 0
    )
    is_keyword_list = (n_words > rules.unpunctuated_words) & ~has_punctuation
    return {
        "navigation": is_menu
        | matches_any(*rules.navigation, template=r"^\PL*({})\PL*$"),
        "boilerplate": (n_words <= rules.notice_words)
        & matches_any(*rules.boilerplate),
        "punctuation": is_noisy
        | (is_fragment | is_keyword_list) & ~matches_any(_SENTENCE_END_PATTERN),
    }


def _flag_duplicate_lines(lines: Pieces, line_texts: pa.Array) -> np.ndarray:
    keys = (
        parent_indices(lines.bounds) * len(line_texts)
        + line_texts.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(line_texts), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_words(
    word_hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the words covered by n-grams that repeat within a text, compared by 64-bit hash."""
    doc_indices = parent_indices(bounds)
    hashes = (
        rolling_hashes(word_hashes, bounds, ngram_size)
        + doc_indices.view(np.uint64) * GOLDEN_RATIO_64
    )
    starts = np.flatnonzero(
        np.arange(len(doc_indices)) + ngram_size <= bounds[doc_indices + 1]
    )
    starts = starts[np.argsort(hashes[starts])]
    is_run_start = run_start_mask(hashes[starts])
    repeated_starts = starts[~(is_run_start & np.roll(is_run_start, -1))]
    coverage_deltas = np.zeros(len(doc_indices) + 1, np.int64)
    coverage_deltas[repeated_starts] += 1
    coverage_deltas[repeated_starts + ngram_size] -= 1
    return segment_sums(np.cumsum(coverage_deltas[:-1]) > 0, bounds)
