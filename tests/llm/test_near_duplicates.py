import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pagelake.llm import candidate_pairs, near_duplicates
from pagelake.llm.documents import with_struct_fields
from pagelake.llm.jobs import near_duplicates as near_duplicates_job
from pagelake.llm.minhash import Similarity
from pagelake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_documents_df,
    make_words,
    ascii_lower,
    make_prose,
    split_on_whitespace,
)
from tests.support.metrics import measured

TRIGRAM_SIMILARITY = Similarity(shingle_words=3, min_percent=85)


def shingles(text, width):
    words = split_on_whitespace(ascii_lower(text))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_groups(texts, similarity):
    """Group near-duplicates by brute-force pairwise Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (a, small), (b, large) in combinations(
        sorted(shingle_sets.items(), key=lambda s: len(s[1])), 2
    ):
        if small and 100 * len(small) >= similarity.min_percent * len(large):
            overlap = len(small & large)
            if 100 * overlap >= similarity.min_percent * (
                len(small) + len(large) - overlap
            ):
                merged = groups[a] | groups[b]
                groups |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingle_sets[n]), min(group), n == min(group))
        for n, group in groups.items()
    )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def apply_random_edits(words, num_edits, rng):
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_sorted_rows(
        near_duplicates_job(spark, sample_dir)
    ) == reference_groups(sample_texts, TRIGRAM_SIMILARITY)


@pytest.mark.parametrize("max_strays", [1, 1_000])
def test_clusters_chains_and_edge_cases_match_brute_force_with_small_tiles(
    spark, monkeypatch, max_strays
):
    monkeypatch.setattr(candidate_pairs, "TILE_SIDE", 8)
    monkeypatch.setattr(candidate_pairs, "MAX_STRAYS", max_strays)
    rng = random.Random(1)
    base = make_words(0, 150)
    chain_words = make_words(1, 700)
    cluster = [base] + [
        apply_random_edits(base, rng.randint(0, 7), rng) for _ in range(150)
    ]
    # Each document is a near-duplicate of its neighbours only, so no single hub connects them all.
    chain = [chain_words[start : start + 200] for start in range(0, 500, 12)]
    at_threshold = [make_words(2, count) for count in (102, 87)]
    below_threshold = [make_words(3, count) for count in (102, 86)]
    texts = [
        " ".join(words) for words in cluster + chain + at_threshold + below_threshold
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "TWO words", "words two"]
    rng.shuffle(texts)
    result_df = near_duplicate_groups(
        make_documents_df(spark, texts), TRIGRAM_SIMILARITY
    )
    assert collect_sorted_rows(result_df) == reference_groups(
        dict(enumerate(texts)), TRIGRAM_SIMILARITY
    )


def make_templated_pages(num_pages, unique_word_count=lambda: 300):
    template = make_words("template", 1_700)
    return [
        template + make_words(page, unique_word_count()) for page in range(num_pages)
    ]


def test_pages_sharing_a_template_match_brute_force(spark):
    rng = random.Random(2)
    pages = make_templated_pages(130, lambda: rng.randint(190, 420))
    pages += [apply_random_edits(page, rng.randint(35, 55), rng) for page in pages[:40]]
    texts = [" ".join(words) for words in pages]
    expected = reference_groups(dict(enumerate(texts)), Similarity())
    assert 20 < len({component for _, _, component, _ in expected}) < 150
    assert (
        collect_sorted_rows(near_duplicate_groups(make_documents_df(spark, texts)))
        == expected
    )


def test_cost_scales_linearly_with_templated_page_count(spark, tmp_path, monkeypatch):
    """Any two pages have a Jaccard similarity of 0.74."""
    original_confirmed = near_duplicates._confirmed
    candidate_counts = {150: 0, 300: 0}
    bytes_sent = {}

    def confirmed_spy(pairs_df, *args):
        candidate_counts[num_pages] += pairs_df.count()
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    for num_pages in candidate_counts:
        texts = [" ".join(words) for words in make_templated_pages(num_pages)]
        with measured(spark, tmp_path) as metrics:
            groups = near_duplicate_groups(
                make_documents_df(spark, texts), TRIGRAM_SIMILARITY
            ).collect()
        assert [row.kept for row in groups] == [True] * num_pages
        bytes_sent[num_pages] = metrics.total["bytes_to_python"]
        assert 0 < candidate_counts[num_pages] < 10 * num_pages and bytes_sent[
            num_pages
        ] < 3 * len("".join(texts).encode())
    assert bytes_sent[300] == pytest.approx(2 * bytes_sent[150], rel=0.1)


def test_parity_filter_accepts_pairs_at_threshold_and_rejects_long_pairs_just_below(
    spark,
):
    pairs = []
    for size in (600, 1_030, 2_100, 4_096, 30_000):
        words = [f"{size}.{i}" for i in range(size + 2)]
        pairs += [
            (words, words[size * 15 // 100 :], True),
            (words, words[size // 4 :], False),
        ]
    pairs_df = spark.createDataFrame(
        [(" ".join(a), " ".join(b), is_similar) for a, b, is_similar in pairs],
        ["a", "b", "near"],
    ).select(
        *(TRIGRAM_SIMILARITY.signature(F.col(side)).alias(side) for side in "ab"),
        "near",
    )
    total_size = F.col("a.size") + F.col("b.size")
    passes_filter = TRIGRAM_SIMILARITY.parities_agree(
        F.col("a.parities"), F.col("b.parities"), total_size
    )
    assert set(collect_sorted_rows(pairs_df.select("near", passes_filter))) == {
        (True, True),
        (False, False),
    }


def test_original_text_is_compared_only_for_documents_trimmed_from_it(spark):
    essay = make_prose("essay", lines=30)
    other = make_prose("other", lines=30)
    suffixes = [make_prose(f"tail {i}", lines=2) for i in range(3)]
    originals = [
        other,
        essay,
        f"{essay}\n{suffixes[0]}",
        f"{essay}\n",
        essay,
        f"{other}\n{suffixes[2]}",
    ]
    trimmed_df = make_documents_df(
        spark, [None, essay, suffixes[0], "", suffixes[1], suffixes[2]]
    ).filter("doc_id > 0")
    deduplicated_df = drop_near_duplicates(
        trimmed_df, uncut=make_documents_df(spark, originals)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4, 5]


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(spark):
    pairs = []
    for seed, size in enumerate([20, 100, 500, 520, 600, 1_000, 4_000] * 12):
        words = [f"{seed}.{i}" for i in range(size + 2)]
        max_diff = size * 15 // 100
        pairs += [
            (words, words[max_diff:], True),
            (words, words[size * 2 // 5 :], False),
        ]
        pairs += [(words[max_diff // 2 :], words[: -(max_diff - max_diff // 2)], True)]
        pairs += [(words[size // 5 :], words[: -(size // 5)], False)]
    pairs_df = spark.createDataFrame(
        [(" ".join(a), " ".join(b), is_similar) for a, b, is_similar in pairs],
        ["a", "b", "near"],
    )
    for side in "ab":
        pairs_df = with_struct_fields(
            pairs_df, TRIGRAM_SIMILARITY.signature(F.col(side))
        ).select(
            *pairs_df.columns,
            *TRIGRAM_SIMILARITY.sketch_columns(side),
            F.col("buckets").alias(f"{side}_buckets"),
        )
    result_df = pairs_df.select(
        "near",
        TRIGRAM_SIMILARITY.sketches_agree("a", "b"),
        TRIGRAM_SIMILARITY.texts_agree(F.col("a"), F.col("b")),
        F.col("near") & F.arrays_overlap("a_buckets", "b_buckets"),
    )
    assert set(collect_sorted_rows(result_df)) == {(True,) * 4, (False,) * 4}


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = make_prose(0, lines=20)
    other = make_prose(1)
    expected = [(3, text, "a"), (None, other, "a"), (8, None, None), (9, "", "a")]
    rows = [
        (None, text, "a"),
        (3, text, "a"),
        (4, f"{text} more", "b"),
        (None, other, "a"),
        *expected,
    ]
    result_df = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_duplicate_rows_with_a_near_duplicate_do_not_fan_out(spark):
    text = make_prose(0, lines=20)
    rows = [(3, text, "a"), (3, text, "a"), (None, f"{text} more", "b")]
    groups = near_duplicate_groups(
        spark.createDataFrame(rows, SCHEMA).coalesce(1)
    ).collect()
    assert sorted(groups, key=str) == [
        (3, 236, 3, True),
        (3, 236, 3, True),
        (None, 237, 3, False),
    ]


def test_deduplication_shuffles_text_once(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drop_near_duplicates(
        make_documents_df(spark, [make_prose(0), make_prose(1)])
    ).explain("formatted")
    exchanges = re.findall(r"\) Exchange\b.*\nInput.*", capsys.readouterr().out)
    # The text is shuffled either as a column or inside the partial first() aggregate for its key.
    text_pattern = re.compile(r"\btext#|\[key#\d+, first#")
    assert (
        len([exchange for exchange in exchanges if text_pattern.search(exchange)]) == 1
    )
